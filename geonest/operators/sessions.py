"""Sessionisation that stays parallel when one key holds a large share of events.

A session of a key is a maximal run of its events, in time order, in which each
gap to the previous event is shorter than ``gap``.  Computing it with one
window per key would put a hot key's events into a single task.  Instead:

1. events are cut into (key, time chunk) pieces and sessions are found inside
   each piece with window functions (many small partitions);
2. one summary row per piece says how many local sessions it has and whether
   its first session continues the previous piece's last one (the gap between
   the previous piece's last event and this piece's first event);
3. a running sum over the pieces of a key (a window over pieces, not events)
   turns local session numbers into global ones;
4. the per-session figures are plain aggregates with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_sessions(
    events: DataFrame, key: str, ts: str, gap_seconds: int, chunk: str = "1 hour"
) -> DataFrame:
    """Add ``session_id`` (0-based, per key, in time order) to every event."""
    gap_us = gap_seconds * 1_000_000
    pieces = events.withColumn("_chunk", F.window(F.col(ts), chunk)["start"]).withColumn(
        "_us", F.unix_micros(F.col(ts))
    )
    in_piece = Window.partitionBy(key, "_chunk").orderBy("_us")
    prev = F.lag("_us").over(in_piece)
    starts = pieces.withColumn(
        "_new", F.when(prev.isNull() | (F.col("_us") - prev >= gap_us), 1).otherwise(0)
    )
    local = starts.withColumn(
        "_local", F.sum("_new").over(in_piece.rowsBetween(Window.unboundedPreceding, 0)) - 1
    )
    summary = local.groupBy(key, "_chunk").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.sum("_new").alias("_n")
    )
    by_piece = Window.partitionBy(key).orderBy("_chunk")
    prev_last = F.lag("_last").over(by_piece)
    merges = F.when(prev_last.isNotNull() & (F.col("_first") - prev_last < gap_us), 1).otherwise(0)
    summary = summary.withColumn("_m", merges)
    offsets = summary.withColumn(
        "_offset",
        F.coalesce(
            F.sum(F.col("_n") - F.col("_m")).over(by_piece.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(key, "_chunk", "_offset", "_m")
    joined = local.join(offsets, [key, "_chunk"])
    session_id = F.col("_offset") + F.col("_local") - F.col("_m")
    return joined.withColumn("session_id", session_id.cast("bigint")).drop(
        "_chunk", "_us", "_new", "_local", "_offset", "_m"
    )
