"""DuckDB statements of what the topic report jobs return (test oracles)."""

TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, kafka_partition, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       count(DISTINCT kafka_offset) AS distinct_offsets,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing_offsets,
       count(*) - count(DISTINCT kafka_offset) AS redelivered,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM topic_records GROUP BY topic, kafka_partition
"""

TOPIC_DEDUP_REDELIVERED_SQL = """
WITH positions AS (
  SELECT kafka_partition, kafka_offset, count(*) AS copies,
         any_value(record_key) AS record_key, any_value(record_value) AS record_value
  FROM topic_records GROUP BY kafka_partition, kafka_offset
)
SELECT p.kafka_partition, p.kafka_offset, p.copies,
       EXISTS (SELECT 1 FROM positions e
               WHERE e.kafka_partition = p.kafka_partition AND e.kafka_offset < p.kafka_offset
                 AND e.record_key = p.record_key AND e.record_value = p.record_value) AS is_retry
FROM positions p
"""

APPROX_HOT_KEYS_EXACT_SQL = """
SELECT record_key, count(*) AS est_records, count(*) / (SELECT count(*) FROM topic_records) AS est_share
FROM topic_records GROUP BY record_key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM topic_records)
"""
