"""File destinations: partitioned Parquet lake folders and UTF-8 NDJSON files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geonest.functions.json import encode_row
from geonest.schema import FLAT_NAMES


STORED = "_stored_"


def write_lake(df: DataFrame, uri: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write Parquet to any Hadoop URI (``s3a://``, ``hdfs://``, local), optionally partitioned.

    A folder name can't tell empty text from null, so the files hold a copy of
    the columns that partition them, from which ``read_lake`` restores both.
    """
    writer = df.withColumns({STORED + c: F.col(c) for c in partition_by}).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(uri)


def read_lake(
    spark: SparkSession, uri: str, schema: T.StructType | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read a lake folder.  With ``schema``, partition columns take its types (text stays text).

    Columns named in ``partition_by`` come back as they were written.
    """
    reader = spark.read
    if schema is not None:
        copies = [T.StructField(STORED + c, schema[c].dataType) for c in partition_by]
        reader = reader.schema(T.StructType([*schema.fields, *copies]))
    df = reader.parquet(uri)
    # A value other than null or empty text is the folder's, so that filters on it still skip folders.
    return df.withColumns({c: F.coalesce(c, STORED + c) for c in partition_by}).drop(*[STORED + c for c in partition_by])


def ndjson_lines(df: DataFrame, columns: Sequence[str] = FLAT_NAMES) -> DataFrame:
    """One JSON object per row with exactly ``columns``; nulls written as null."""
    return df.select(encode_row(columns).alias("json_line"))


def write_ndjson(df: DataFrame, path: str, columns: Sequence[str] = FLAT_NAMES) -> None:
    """Write UTF-8 NDJSON files, one object per row (non-ASCII left unescaped)."""
    ndjson_lines(df, columns).write.option("encoding", "UTF-8").text(path)


def read_ndjson_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("json_line"))
