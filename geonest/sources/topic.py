"""Decoding membership change records read from the message topic.

A record is identified by its position (``kafka_partition``, ``kafka_offset``);
redelivered copies share the position and are one record.  Its value is a JSON
payload whose registered schema versions are 1 and 2 (2 adds ``populacao``
and ``area_km2``).  A record *decodes* when its schema is registered, its value
is a JSON object, ``op`` is ``upsert`` or ``delete``, ``event_time`` is an
ISO-8601 UTC time, ``aglomeracao_id`` is a JSON string and ``municipio_id`` a
32-bit JSON integer.  Otherwise it is set aside with the first reason that
applies: ``tombstone``, ``unknown_schema``, ``malformed``, ``missing_field``,
``type``.

Payloads are parsed once into a VARIANT; every check and field is a built-in
expression, so decoding is a narrow projection usable in batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geonest.functions import json as J

REGISTERED_SCHEMAS = (1, 2)
OPS = ("upsert", "delete")
POSITION = ("kafka_partition", "kafka_offset")
# ISO-8601 date-time in UTC: 'Z' or a zero offset, optional fraction.
ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]00:?00)$"

DECODED_COLUMNS = (
    "kafka_partition", "kafka_offset", "record_key", "schema_id", "op", "event_time",
    "aglomeracao_id", "aglomeracao_nome", "municipio_id", "municipio_nome", "uf_id",
    "uf_sigla", "populacao", "area_km2", "broker_ts",
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("record_value", T.StringType()),
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]
)


def iso_utc_timestamp(text: Column) -> Column:
    """The timestamp of an ISO-8601 UTC text, null when the text is not one."""
    return F.when(text.rlike(ISO_UTC), text.try_cast("timestamp"))


PAYLOAD_FIELDS = (
    "op", "event_time", "aglomeracao_id", "aglomeracao_nome", "municipio_id", "municipio_nome",
    "uf_id", "uf_sigla", "populacao", "area_km2",
)


def _text(field: Column) -> Column:
    return F.when(J.is_string(field), F.try_variant_get(field, "$", "string"))


def _int(field: Column, lo: int, hi: int, type_: str) -> Column:
    return F.when(J.is_integer(field, lo, hi), F.try_variant_get(field, "$", type_))


def with_decode(records: DataFrame) -> DataFrame:
    """Add ``reason`` and the decoded payload fields (the payload is walked once)."""
    parsed = J.computed_once(records.withColumn("_v", J.parse(F.col("record_value"))))
    fields = parsed.select("*", J.is_object(F.col("_v")).alias("_obj"), J.fields_of(F.col("_v"), PAYLOAD_FIELDS).alias("_p"))

    def f(name: str) -> Column:
        return F.col(f"_p.{name}")

    op = F.when(J.is_string(f("op")), F.try_variant_get(f("op"), "$", "string"))
    event_time = F.when(J.is_string(f("event_time")), iso_utc_timestamp(F.try_variant_get(f("event_time"), "$", "string")))
    required = ("op", "event_time", "aglomeracao_id", "municipio_id")
    missing = ~F.coalesce(
        F.col("_p").isNotNull() & F.expr(" AND ".join(
            f"(_p.`{n}` IS NOT NULL AND NOT is_variant_null(_p.`{n}`))" for n in required)),
        F.lit(False),
    )
    wrong_type = (
        ~F.coalesce(op.isin(*OPS), F.lit(False))
        | event_time.isNull()
        | ~J.is_string(f("aglomeracao_id"))
        | ~J.is_int32(f("municipio_id"))
    )
    reason = (
        F.when(F.col("record_value").isNull(), F.lit("tombstone"))
        .when(~F.coalesce(F.col("schema_id").isin(*REGISTERED_SCHEMAS), F.lit(False)), F.lit("unknown_schema"))
        .when(~F.col("_obj"), F.lit("malformed"))
        .when(missing, F.lit("missing_field"))
        .when(wrong_type, F.lit("type"))
    )
    v2 = F.col("schema_id") == 2
    decoded = fields.select(
        *records.columns,
        reason.alias("reason"),
        op.alias("op"),
        event_time.alias("event_time"),
        _text(f("aglomeracao_id")).alias("aglomeracao_id"),
        _text(f("aglomeracao_nome")).alias("aglomeracao_nome"),
        _int(f("municipio_id"), J.INT32_MIN, J.INT32_MAX, "int").alias("municipio_id"),
        _text(f("municipio_nome")).alias("municipio_nome"),
        _int(f("uf_id"), J.INT32_MIN, J.INT32_MAX, "int").alias("uf_id"),
        _text(f("uf_sigla")).alias("uf_sigla"),
        F.when(v2, _int(f("populacao"), -(2**63), 2**63 - 1, "bigint")).alias("populacao"),
        F.when(v2 & J.is_number(f("area_km2")), F.try_variant_get(f("area_km2"), "$", "double")).alias("area_km2"),
    )
    return J.computed_once(decoded)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per position (redelivered copies are identical rows)."""
    return records.dropDuplicates(list(POSITION))


def decoded_records(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records that decode, with the typed payload columns."""
    base = distinct_records(records) if dedupe else records
    return with_decode(base).where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def quarantined_records(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records that do not decode, with the reason and the raw value."""
    base = distinct_records(records) if dedupe else records
    return with_decode(base).where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "record_key", "schema_id", "reason", "record_value"
    )


def read_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest"
) -> DataFrame:
    """A streaming DataFrame over a live topic, in the stored record layout.

    Needs the Spark Kafka connector on the classpath.  The schema version is
    taken from the ``schema_id`` record header.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
        .load()
    )
    schema_header = F.filter(F.col("headers"), lambda h: h["key"] == "schema_id")
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
        F.get(schema_header, 0)["value"].cast("string").try_cast("int").alias("schema_id"),
        F.col("timestamp").alias("broker_ts"),
    )
