"""Full-text search in job logs through an index that lasts and grows.

The index has two Parquet tables.  ``records`` holds the parsed log records,
``postings`` one row for each distinct term of a record's event.  Postings are
split by a hash of the term, so a search opens the files of its own terms only.

Lines are indexed as a stream: its checkpoint remembers which ones are in the
index, so a later run, also one of another process, adds only what is new.  Each
micro-batch has a partition of its own, which a replay replaces.  A line that
was shipped twice may be stored twice; a search returns it once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geonest.functions.text import nfc, terms, trim_ws
from geonest.plans.search import query_terms
from geonest.session import run_dir
from geonest.sources.logs import LOG_COLUMNS, LOG_POSITION, log_records
from geonest.streaming.jobs import BATCH_COL, run_available, table_stream

RECORDS = "log_file string, line_no long, ts timestamp, level string, event string, logger string, filename string, lineno int"
POSTINGS = "term string, level string, log_file string, line_no long"
TERM_PARTS = 64


def term_part(term: Column) -> Column:
    """The part of the postings that holds a term."""
    return F.pmod(F.xxhash64(term), F.lit(TERM_PARTS)).cast("int")


def read_records(spark: SparkSession, index: str) -> DataFrame:
    return spark.read.schema(f"{RECORDS}, {BATCH_COL} long").parquet(f"{index}/records")


def read_postings(spark: SparkSession, index: str) -> DataFrame:
    return spark.read.schema(f"{POSTINGS}, {BATCH_COL} long, part int").parquet(f"{index}/postings")


def add_lines(index: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds log lines to the index."""

    def write(rows: DataFrame, folder: str, batch_id: int, *parts: str) -> None:
        out = rows.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("overwrite")
        out.option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL, *parts).parquet(f"{index}/{folder}")

    def run(lines: DataFrame, batch_id: int) -> None:
        write(log_records(lines), "records", batch_id)
        own = read_records(lines.sparkSession, index).where(F.col(BATCH_COL) == batch_id)
        found = own.select(F.explode(F.array_distinct(terms(nfc(F.col("event"))))).alias("term"), "level", *LOG_POSITION)
        # Rebalancing splits the part of a very frequent term over several tasks.
        spread = found.withColumn("part", term_part(F.col("term"))).hint("rebalance", "part")
        write(spread.sortWithinPartitions("part", "term", "level"), "postings", batch_id, "part")

    return run


def index_lines(lines: DataFrame, index: str, checkpoint: str) -> None:
    """Add the streamed ``lines`` that came since the last run with this ``checkpoint``."""
    spark = lines.sparkSession
    for folder, columns, parts in (("records", RECORDS, [BATCH_COL]), ("postings", POSTINGS, [BATCH_COL, "part"])):
        # Without rows, this only makes the folder if it isn't there.
        empty = spark.createDataFrame([], ", ".join([columns, *[f"{p} long" for p in parts]]))
        empty.write.mode("append").partitionBy(*parts).parquet(f"{index}/{folder}")
    writer = lines.writeStream.foreachBatch(add_lines(index)).option("checkpointLocation", checkpoint)
    run_available(writer.trigger(availableNow=True).start())


def search_logs(spark: SparkSession, index: str, query: str, level: str | None = None) -> DataFrame:
    """Indexed records whose event has all terms of ``query``, at ``level`` or, without one, at any.

    Case, word order and Unicode form don't matter.  A query without terms finds nothing.
    """
    records = read_records(spark, index)
    wanted = query_terms(spark, query, nfc).select("term", term_part(F.col("term")).alias("part")).collect()
    if not wanted:
        return records.select(*LOG_COLUMNS).limit(0)
    postings = read_postings(spark, index).where(F.col("part").isin([w.part for w in wanted]) & F.col("term").isin([w.term for w in wanted]))
    if level is not None:
        same_level = F.col("level") == F.lower(trim_ws(F.lit(level)))
        records, postings = records.where(same_level), postings.where(same_level)
    # Copies of a line are equal, so any batch that has it will do.
    lines = postings.groupBy(*LOG_POSITION).agg(F.collect_set("term").alias("found"), F.min(BATCH_COL).alias(BATCH_COL))
    hits = lines.where(F.size("found") == len(wanted)).drop("found")
    return records.join(hits, [*LOG_POSITION, BATCH_COL]).select(*LOG_COLUMNS)


def log_search_lasting_index(
    spark: SparkSession,
    data_dir: str,
    query: str = "segment ingest",
    level: str | None = "error",
    index: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Bring the index up to date with the stored log lines, then search it.

    Without ``index`` and ``checkpoint`` the index is a new one.  With those of
    an earlier run, only lines that came since are added.
    """
    base = run_dir(spark, "log_index")
    index, checkpoint = index or f"{base}/index", checkpoint or f"{base}/checkpoint"
    index_lines(table_stream(spark, data_dir, "app_log_lines", max_files), index, checkpoint)
    return search_logs(spark, index, query, level)
