"""Appending to and reading from a SQL store over JDBC.

Writes append by column name in bounded batches, one connection per task;
an empty batch is skipped.  Reads split the table into parallel range slices
on a numeric column (Spark adds ``OR col IS NULL`` to the first slice, so rows
with a null key are read too).  The bounds come from one ``MIN``/``MAX``
query pushed to the store.

JDBC appends are at-least-once under task retries; tables that must hold each
row once need a key the store deduplicates on.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batch_size: int = 1000,
    num_partitions: int | None = None,
) -> bool:
    """Append ``df`` to an existing table; returns False (and warns) for an empty batch."""
    if df.isEmpty():
        log.warning("empty batch for %s: nothing written", table)
        return False
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
    return True


def read_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel slices of ``column``."""
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc").option("url", url)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .options(**props).load().first()
    )
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (
        reader.option("partitionColumn", column)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(int(bounds["hi"]) + 1))
        .option("numPartitions", str(num_partitions))
        .load()
    )
