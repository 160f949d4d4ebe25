"""A lasting cube of membership changes and their delay, fed by the change stream.

Each micro-batch leaves one cell for each agglomeration, state and day among the
records that it added, under the batch's id, so a replay replaces its cells.
Every coarser answer is summed from the cells; records are not read again.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geonest.functions.dates import utc_date
from geonest.operators.aggregates import grouping_sets_summary
from geonest.session import run_dir
from geonest.sources.tables import read_table
from geonest.sources.topic import decoded_records
from geonest.streaming.jobs import run_available, start_topic_ingest, table_stream

CELLS = "aglomeracao_id string, uf_id int, day date, upserts long, deletes long, delay_sum decimal(38,0), delay_max long"
DIMENSIONS = ("aglomeracao_id", "uf_id", "day")
# All subsets of the dimensions, each under its columns' names joined by commas.
SUBSETS = {",".join(s): s for n in range(len(DIMENSIONS) + 1) for s in combinations(DIMENSIONS, n)}


def change_cells(decoded: DataFrame) -> DataFrame:
    """Changes by kind and their delay in microseconds, per agglomeration, state and UTC day of the event."""
    delay = F.unix_micros("broker_ts") - F.unix_micros("event_time")
    return decoded.groupBy("aglomeracao_id", "uf_id", utc_date(F.col("event_time")).alias("day")).agg(
        F.count_if(F.col("op") == "upsert").alias("upserts"),
        F.count_if(F.col("op") == "delete").alias("deletes"),
        # A decimal, as many long delays exceed 64 bits.
        F.sum(delay.cast("decimal(20,0)")).cast("decimal(38,0)").alias("delay_sum"),
        F.max(delay).alias("delay_max"),
    )


def answer_all(cells: DataFrame) -> DataFrame:
    """Counts and delays in seconds for every subset of the dimensions, from the stored cells."""
    sums = [F.sum(c).alias(c) for c in ("upserts", "deletes", "delay_sum")] + [F.max("delay_max").alias("delay_max")]
    # Cells of all batches are combined first, so that each is repeated once per subset and not once per batch too.
    whole = cells.groupBy(*DIMENSIONS).agg(*sums)
    # Without cells, the subset without dimensions has a row of nulls.
    found = grouping_sets_summary(whole, SUBSETS, DIMENSIONS, sums, "dims").where("upserts is not null")
    mean = F.col("delay_sum").cast("double") / (F.col("upserts") + F.col("deletes")) / 1e6
    return found.select("dims", *DIMENSIONS, "upserts", "deletes", mean.alias("delay_avg"), (F.col("delay_max") / 1e6).alias("delay_max"))


def stream_change_cube(
    spark: SparkSession, data_dir: str, target: str | None = None, checkpoint: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Every combination of agglomeration, state and day, answered from the cube of the streamed topic.

    With the ``target`` and ``checkpoint`` of an earlier run, also one of another
    process, only new records are read and added to the cube found there.
    """
    base = run_dir(spark, "change_cube")
    target, checkpoint = target or f"{base}/cube", checkpoint or f"{base}/checkpoint"
    schema = decoded_records(read_table(spark, data_dir, "topic_records").limit(0)).schema
    records = table_stream(spark, data_dir, "topic_records", max_files)
    run_available(
        start_topic_ingest(records, f"{target}/decoded", f"{target}/quarantine", checkpoint, schema, (f"{target}/cells", change_cells))
    )
    return answer_all(spark.read.schema(CELLS).parquet(f"{target}/cells"))
