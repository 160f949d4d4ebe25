"""Membership changes whose payloads are in Avro binary encoding, decoded by registered schema.

A payload begins with a zero byte and the id of its writer's schema in four
bytes.  Every record is decoded to the fields of the newest schema, or keeps a
reason: ``tombstone`` (no value), ``framing`` (no such beginning),
``unknown_schema``, or ``malformed`` (cut off, too long, or not as its schema says).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geonest.functions.avro import decode, sql_type
from geonest.plans.snapshots import latest_documents
from geonest.sources.tables import read_table, snapshots
from geonest.sources.topic import decoded_records

POSITION = ("topic", "kafka_partition", "kafka_offset")
KEPT = (*POSITION, "record_key", "broker_ts", "schema_id")
HEADER_BYTES = 5


def decode_binary_records(records: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each position of ``records``: its fields under the newest schema, or the reason why it has none.

    ``schemas(schema_id, version, schema_text)`` is a registry's list for one
    subject; there are as many passes over the records as it has schemas.
    """
    known = [(r.schema_id, json.loads(r.schema_text)) for r in schemas.orderBy("version").collect()]
    newest = known[-1][1]
    framed = F.octet_length("record_value") >= HEADER_BYTES
    framed = framed & (F.hex(F.substring("record_value", 1, 1)) == "00")
    schema_id = F.when(framed, F.conv(F.hex(F.substring("record_value", 2, 4)), 16, 10).cast("long"))
    rows = records.select(*POSITION, "record_key", "broker_ts", "record_value", schema_id.alias("schema_id"))

    is_known = F.coalesce(F.col("schema_id").isin([i for i, _ in known]), F.lit(False))
    reason = F.when(F.col("record_value").isNull(), "tombstone").when(F.col("schema_id").isNull(), "framing").otherwise("unknown_schema")
    nothing = [F.lit(None).cast(sql_type(f["type"])).alias(f["name"]) for f in newest["fields"]]
    found = rows.where(~is_known).select(*KEPT, reason.alias("reason"), *nothing)
    for own_id, writer in known:
        own, whole, fields = decode(rows.where(F.col("schema_id") == own_id), "record_value", HEADER_BYTES + 1, writer, newest)
        reason = F.when(~whole, "malformed")
        names = [f["name"] for f in newest["fields"]]
        found = found.unionByName(own.select(*KEPT, reason.alias("reason"), *[F.when(whole, c).alias(n) for c, n in zip(fields, names)]))
    # Copies are dropped as typed columns, which take less room in the shuffle than payloads.
    return found.dropDuplicates(list(POSITION))


def topic_avro_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the binary topic, decoded or with the reason why it isn't."""
    return decode_binary_records(read_table(spark, data_dir, "binary_topic_records"), read_table(spark, data_dir, "registered_schemas"))


def _last_judgement(decoded: DataFrame, order: tuple[str, ...], name: str) -> DataFrame:
    """What the last change of each pair says: ``member`` or ``absent``, and its time."""
    last = F.max(F.struct("event_time", *order, "op")).alias("last")
    pairs = decoded.where("aglomeracao_id is not null and municipio_id is not null")
    found = pairs.groupBy("aglomeracao_id", F.col("municipio_id").cast("long").alias("municipio_id")).agg(last)
    judged = F.when(F.col("last.op") == "upsert", "member").otherwise("absent")
    return found.select("aglomeracao_id", "municipio_id", judged.alias(f"in_{name}"), F.col("last.event_time").alias(f"{name}_time"))


def membership_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memberships that one of snapshots, JSON topic and binary topic affirms and another denies.

    An agglomeration's latest snapshot denies every municipality that it doesn't list.
    """
    pair = ["aglomeracao_id", "municipio_id"]
    json_changes = decoded_records(read_table(spark, data_dir, "topic_records"), dedupe=False)
    in_json = _last_judgement(json_changes, ("broker_ts", "kafka_partition", "kafka_offset"), "json")
    in_binary = _last_judgement(topic_avro_decode(spark, data_dir).where("reason is null"), ("broker_ts", *POSITION), "binary")
    latest = latest_documents(snapshots(spark, data_dir)).select(F.col("id").alias("aglomeracao_id"), F.col("extracted_at").alias("snapshot_time"), F.col("municipios.id").alias("ids"))
    listed = latest.select("aglomeracao_id", F.explode(F.col("ids").cast("array<long>")).alias("municipio_id")).where("municipio_id is not null").distinct()
    found = listed.withColumn("listed", F.lit(True)).join(in_json, pair, "full").join(in_binary, pair, "full")
    found = found.join(latest.select("aglomeracao_id", "snapshot_time").distinct(), "aglomeracao_id", "left")
    in_snapshot = F.when(F.col("listed"), "member").when(F.col("snapshot_time").isNotNull(), "absent")
    found = found.withColumn("in_snapshot", in_snapshot)
    judgements = F.array("in_snapshot", "in_json", "in_binary")
    conflict = F.array_contains(F.array_compact(judgements), "member") & F.array_contains(F.array_compact(judgements), "absent")
    return found.where(conflict).select(*pair, "in_snapshot", "in_json", "in_binary", "snapshot_time", "json_time", "binary_time")
