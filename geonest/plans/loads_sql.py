"""DuckDB statements of what the load-batch jobs return (test oracles)."""

SKIP_EMPTY_BATCHES_SQL = r"""
SELECT batch_id, min(target) AS target, count(*) AS lines,
       count(*) FILTER (WHERE line IS NOT NULL
                          AND NOT regexp_matches(line, '^[\s\x{1C}-\x{1F}\x{85}\p{Z}]*$')) AS nonblank_lines,
       CASE WHEN count(*) FILTER (WHERE line IS NOT NULL
                          AND NOT regexp_matches(line, '^[\s\x{1C}-\x{1F}\x{85}\p{Z}]*$')) = 0
            THEN 'skipped_empty' ELSE 'loaded' END AS outcome
FROM load_batches GROUP BY batch_id
"""
