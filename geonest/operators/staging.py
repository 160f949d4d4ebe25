"""Staging a computed table once so later steps share it.

The loader of the registry hands the transformed rows to each sink.  Here the
result is written once as Parquet under the run's shared folder and every later
step reads that copy: the source is computed once, lineage is cut, and the
files outlive any executor.  Nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from geonest.session import run_dir

# Zstandard reads and writes pages in small pieces. Parquet's usual Snappy keeps two buffers of a
# whole page for each writer and reader outside the heap, and does not give them back.
COMPRESSION = "zstd"
# Rows after which the writer looks at a page's size; the usual 100 make huge pages of large values.
ROWS_BETWEEN_LOOKS = 4


def stage(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (to ``path`` or a fresh run folder) and read it back."""
    spark = df.sparkSession
    target = path or run_dir(spark, label)
    writer = df.write.mode("errorifexists").option("parquet.page.size.row.check.min", ROWS_BETWEEN_LOOKS)
    writer.parquet(target, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(target)


@contextmanager
def own_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder for tables that only one computation needs; at its end the folder is removed."""
    folder = run_dir(spark, label)
    try:
        yield folder
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)
