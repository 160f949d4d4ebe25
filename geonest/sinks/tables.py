"""Catalog tables for the flat agglomeration rows: definition and appends.

Two destinations mirror the two stores the registry loads:

* the *segment* table: every flat column as a plain dimension, append-only,
  no key (``CREATE TABLE ... USING parquet``);
* the *keyed* table: text columns with declared widths, a non-unique key on
  ``aglomeracao_id`` and hash buckets on it (``CLUSTERED BY ... SORTED BY ...
  INTO n BUCKETS``), so grouping or joining on the key needs no shuffle and a
  point lookup reads one bucket.

Creation is repeatable: an existing table with the same columns is kept, one
with different columns is an error (``CREATE TABLE IF NOT EXISTS`` alone would
silently accept it).  Appends match columns by name, then insert, so a batch
with reordered columns lands correctly.  Nothing deduplicates: appending a
batch twice stores it twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geonest.schema import FLAT_COLUMNS, FLAT_KEY, FLAT_NAMES, spark_ddl_columns
from geonest.sources.ndjson import width_violation

log = logging.getLogger(__name__)


class TableMismatchError(ValueError):
    """An existing table's columns differ from the declared ones."""


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def _check_columns(spark: SparkSession, table: str, expected: tuple[str, ...]) -> None:
    actual = tuple(spark.table(table).columns)
    if actual != expected:
        raise TableMismatchError(f"{table} has columns {actual}, expected {expected}")


def create_segment_table(spark: SparkSession, table: str, location: str | None = None) -> str:
    """The append-only segment table of flat rows (plain types, no key)."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({spark_ddl_columns()}) USING parquet{loc}"
    )
    _check_columns(spark, table, FLAT_NAMES)
    return table


def create_keyed_table(
    spark: SparkSession, table: str, location: str | None = None, buckets: int = 8
) -> str:
    """The keyed table: widths declared, bucketed and sorted by ``aglomeracao_id``."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({spark_ddl_columns(widths=True)}) USING parquet "
        f"CLUSTERED BY ({FLAT_KEY}) SORTED BY ({FLAT_KEY}) INTO {buckets} BUCKETS{loc}"
    )
    _check_columns(spark, table, FLAT_NAMES)
    return table


def conform_to_table(df: DataFrame, columns=FLAT_COLUMNS) -> DataFrame:
    """Match columns by name and cast to the declared types; a missing column is an error."""
    missing = [c.name for c in columns if c.name not in df.columns]
    if missing:
        raise TableMismatchError(f"batch lacks columns {missing}")
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in columns])


def split_by_width(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows within the declared widths, wider rows with ``reason = 'width'``)."""
    flagged = df.withColumn("_wide", width_violation())
    accepted = flagged.where(~F.col("_wide")).drop("_wide")
    rejected = flagged.where(F.col("_wide")).drop("_wide").withColumn("reason", F.lit("width"))
    return accepted, rejected


def append(df: DataFrame, table: str, skip_empty: bool = True) -> bool:
    """Append a batch by column name.  An empty batch warns and writes nothing.

    Returns whether anything was written.
    """
    batch = conform_to_table(df)
    if skip_empty and batch.isEmpty():
        log.warning("empty batch for %s: nothing written", table)
        return False
    batch.write.insertInto(table)
    return True
