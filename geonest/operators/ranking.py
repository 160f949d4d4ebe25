"""Ordering operators: distributed positions and top-k.

``with_position`` numbers a whole DataFrame 1..n in a given order without
moving every row into one task: rows are range-partitioned on the order keys,
numbered inside each partition, and shifted by the row counts of the
partitions before them (a table with one row per partition).

``top_k`` keeps the first k rows in an order.  Spark plans ``orderBy().limit()``
as ``TakeOrderedAndProject``: each task keeps its own k best rows and only
those reach the final merge, so memory is bounded by k, not by the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geonest.session import checkpoint_root


def with_position(
    df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add a 1-based ``name`` column numbering the rows of ``df`` by ``order``.

    ``order`` must be a total order (include a unique key) for the numbering to
    be deterministic.
    """
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # After a range shuffle and a sort inside each partition, the generated id
    # holds the partition index in its upper bits and the row's place in the
    # partition in its lower 33 bits.
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    local = ranged.select(
        "*",
        F.shiftright("_mid", 33).alias("_pid"),
        (F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("_local"),
    ).drop("_mid")
    # Materialise once in the shared checkpoint folder so that the counts and
    # the numbered rows see the same partitioning.
    checkpoint_root(df.sparkSession)
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (
            F.sum("_n").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("_offset"),
    )
    # One row per partition: always small enough to broadcast.
    numbered = local.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int")
    )
    return numbered.drop("_pid", "_local", "_offset")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order), numbered 1..k."""
    best = df.orderBy(*order).limit(k)
    # At most k rows remain, so one window partition is bounded by k.
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_at_most(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    k: int,
    salt_col: str,
    salts: int = 64,
    name: str = "rank",
) -> DataFrame:
    """Rows whose ``rank()`` by ``value`` descending within ``groups`` is at most ``k``.

    Equal values share a rank and the next rank skips (1, 1, 3).  A group can
    be very large, so ranking runs in two steps: first within (group, salt
    bucket), keeping bucket ranks up to k -- every row of global rank <= k has
    bucket rank <= k, and so do all rows above it -- then within the group over
    the few survivors, which gives their exact global rank.
    """
    bucket = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts))
    salted = df.withColumn("_salt", bucket)
    in_bucket = Window.partitionBy(*groups, "_salt").orderBy(F.col(value).desc())
    survivors = salted.withColumn("_r", F.rank().over(in_bucket)).where(F.col("_r") <= k)
    in_group = Window.partitionBy(*groups).orderBy(F.col(value).desc())
    ranked = survivors.withColumn(name, F.rank().over(in_group).cast("int"))
    return ranked.where(F.col(name) <= k).drop("_salt", "_r")
