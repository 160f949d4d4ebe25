"""Membership intervals kept from the change stream, corrected when events arrive late.

Each micro-batch adds its events to the stored ones and derives the intervals of
the touched memberships again, from all their events.  Both go into files of
their own (``_batch=<id>``), so a replayed batch replaces itself and nothing is
rewritten.  A reader takes each membership's intervals from the last batch that
touched it.

The result depends on the set of events only: not on their order of arrival, on
copies, or on where the stream stops and goes on, also in another process.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geonest.session import run_dir
from geonest.sources.topic import decoded_records
from geonest.streaming.jobs import BATCH_COL, run_available, table_stream

PAIR = ("aglomeracao_id", "municipio_id")
EVENTS = "aglomeracao_id string, municipio_id int, event_time timestamp, op string, broker_ts timestamp, kafka_partition int, kafka_offset long"
INTERVALS = "aglomeracao_id string, municipio_id int, valid_from timestamp, valid_to timestamp"
# Stored events are split by membership, so that a batch reads the parts that it touches.
PARTS = 64
ARRIVAL = ("broker_ts", "kafka_partition", "kafka_offset")


def deciding_events(events: DataFrame) -> DataFrame:
    """Of events of one membership at one time, the last to arrive."""
    last = F.max(F.struct(*ARRIVAL, "op")).alias("last")
    found = events.groupBy(*PAIR, "event_time").agg(last)
    return found.select(*PAIR, "event_time", "last.op", *[f"last.{c}" for c in ARRIVAL])


def intervals(events: DataFrame) -> DataFrame:
    """Validity intervals of each membership: an upsert opens one if none is open, a delete closes it."""
    in_time = Window.partitionBy(*PAIR).orderBy("event_time")
    before = F.coalesce(F.lag("op").over(in_time), F.lit("delete"))
    changes = events.withColumn("before", before).where(F.col("op") != F.col("before"))
    spans = changes.withColumn("valid_to", F.lead("event_time").over(in_time))
    return spans.where("op = 'upsert'").select(*PAIR, F.col("event_time").alias("valid_from"), "valid_to")


def merge_history(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges topic records into the history under ``target``."""

    def write(rows: DataFrame, folder: str, batch_id: int, *parts: str) -> None:
        out = rows.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("overwrite")
        out.option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL, *parts).parquet(f"{target}/{folder}")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = F.pmod(F.xxhash64(*PAIR), F.lit(PARTS)).cast("int")
        own = deciding_events(decoded_records(batch, dedupe=False)).withColumn("part", part)
        write(own.repartition("part"), "events", batch_id, "part")
        stored = spark.read.schema(f"{EVENTS}, {BATCH_COL} long, part int").parquet(f"{target}/events")
        own = stored.where(F.col(BATCH_COL) == batch_id)
        touched = own.select(*PAIR).distinct()
        parts = [r.part for r in own.select("part").distinct().collect()]
        known = stored.where((F.col(BATCH_COL) <= batch_id) & F.col("part").isin(parts))
        found = intervals(deciding_events(known.join(touched, list(PAIR), "left_semi")))
        # A touched membership without intervals has a row that says so, which hides its earlier ones.
        write(touched.join(found, list(PAIR), "left"), "intervals", batch_id)

    return run


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """The stored intervals: ``aglomeracao_id, municipio_id, valid_from, valid_to``, the latter null while open."""
    stored = spark.read.schema(f"{INTERVALS}, {BATCH_COL} long").parquet(f"{target}/intervals")
    last = stored.groupBy(*PAIR).agg(F.max(BATCH_COL).alias(BATCH_COL))
    return stored.join(last, [*PAIR, BATCH_COL]).where("valid_from is not null").select(*PAIR, "valid_from", "valid_to")


def continue_history(records: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Start merging the streamed ``records`` that came since the last run with this ``checkpoint``."""
    spark = records.sparkSession
    for folder, columns, parts in (("events", f"{EVENTS}, {BATCH_COL} long, part int", [BATCH_COL, "part"]), ("intervals", f"{INTERVALS}, {BATCH_COL} long", [BATCH_COL])):
        # Without rows, this only makes the folder if it isn't there.
        spark.createDataFrame([], columns).write.mode("append").partitionBy(*parts).parquet(f"{target}/{folder}")
    writer = records.writeStream.foreachBatch(merge_history(target)).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def stream_membership_history(
    spark: SparkSession, data_dir: str, target: str | None = None, checkpoint: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Membership history from the stored topic, read as a stream.

    With the ``target`` and ``checkpoint`` of an earlier run, also one of another
    process, only new records are read and merged into the history found there.
    """
    base = run_dir(spark, "member_history")
    target, checkpoint = target or f"{base}/history", checkpoint or f"{base}/checkpoint"
    run_available(continue_history(table_stream(spark, data_dir, "topic_records", max_files), target, checkpoint))
    return read_history(spark, target)
