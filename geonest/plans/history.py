"""Membership history across snapshots: change data and validity intervals.

For each agglomeration id its snapshots are its distinct extraction times in
order; a snapshot's members are the distinct non-null municipality ids of all
its rows (an empty or null list is a snapshot without members).  The snapshot
sequence is tiny per id (weekly extractions), so windows over snapshots are
cheap; membership rows are only ever joined on (id, time, municipality), which
spreads a very large agglomeration over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geonest.session import run_dir
from geonest.sources.tables import snapshots as snapshot_table


def snapshot_sequence(docs: DataFrame) -> DataFrame:
    """(aglomeracao_id, extracted_at, seq, prev_at, next_at) per distinct snapshot."""
    snaps = (
        docs.where(F.col("id").isNotNull())
        .select(F.col("id").alias("aglomeracao_id"), "extracted_at")
        .distinct()
    )
    order = Window.partitionBy("aglomeracao_id").orderBy("extracted_at")
    return snaps.select(
        "aglomeracao_id",
        "extracted_at",
        F.row_number().over(order).alias("seq"),
        F.lag("extracted_at").over(order).alias("prev_at"),
        F.lead("extracted_at").over(order).alias("next_at"),
    )


def snapshot_members(docs: DataFrame) -> DataFrame:
    """Distinct (aglomeracao_id, extracted_at, municipio_id) members."""
    return (
        docs.where(F.col("id").isNotNull())
        .select(F.col("id").alias("aglomeracao_id"), "extracted_at", F.explode("municipios").alias("m"))
        .select("aglomeracao_id", "extracted_at", F.col("m.id").alias("municipio_id"))
        .where(F.col("municipio_id").isNotNull())
        .distinct()
    )


def membership_changes(docs: DataFrame) -> DataFrame:
    """'added' and 'removed' members of each snapshot against the one before."""
    seq = snapshot_sequence(docs)
    members = snapshot_members(docs)
    keyed = members.join(seq, ["aglomeracao_id", "extracted_at"])
    before = members.select(
        "aglomeracao_id", F.col("extracted_at").alias("prev_at"), "municipio_id"
    )
    added = keyed.where(F.col("prev_at").isNotNull()).join(
        before, ["aglomeracao_id", "prev_at", "municipio_id"], "left_anti"
    ).select("aglomeracao_id", "extracted_at", "municipio_id", F.lit("added").alias("change"))
    after = members.select("aglomeracao_id", F.col("extracted_at").alias("next_at"), "municipio_id")
    removed = keyed.where(F.col("next_at").isNotNull()).join(
        after, ["aglomeracao_id", "next_at", "municipio_id"], "left_anti"
    ).select(
        "aglomeracao_id", F.col("next_at").alias("extracted_at"), "municipio_id",
        F.lit("removed").alias("change"),
    )
    return added.unionByName(removed)


def snapshot_membership_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities added to or removed from each agglomeration between snapshots."""
    return membership_changes(snapshot_table(spark, data_dir))


def membership_intervals(docs: DataFrame) -> DataFrame:
    """Maximal runs of consecutive snapshots holding each member (gaps and islands)."""
    seq = snapshot_sequence(docs)
    members = snapshot_members(docs).join(seq.select("aglomeracao_id", "extracted_at", "seq"),
                                          ["aglomeracao_id", "extracted_at"])
    run = Window.partitionBy("aglomeracao_id", "municipio_id").orderBy("seq")
    islands = members.withColumn("_island", F.col("seq") - F.row_number().over(run))
    spans = islands.groupBy("aglomeracao_id", "municipio_id", "_island").agg(
        F.min("extracted_at").alias("valid_from"), F.max("seq").alias("_last")
    )
    following = seq.select("aglomeracao_id", (F.col("seq") - 1).alias("_last"),
                           F.col("extracted_at").alias("valid_to"))
    return spans.join(following, ["aglomeracao_id", "_last"], "left").select(
        "aglomeracao_id", "municipio_id", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def merge_history(history: DataFrame, intervals: DataFrame) -> DataFrame:
    """Merge freshly derived intervals into a history table.

    Intervals that ended are closed (their ``valid_to`` is set), new ones are
    opened, and unchanged ones are kept once: the key is (aglomeracao_id,
    municipio_id, valid_from) and the fresh derivation wins.
    """
    key = ["aglomeracao_id", "municipio_id", "valid_from"]
    kept = history.join(intervals.select(*key), key, "left_anti")
    return kept.unionByName(intervals.select(*history.columns))


def membership_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every membership, merged into a history table."""
    fresh = membership_intervals(snapshot_table(spark, data_dir))
    path = run_dir(spark, "membership_history")
    empty = spark.createDataFrame([], fresh.schema)
    merge_history(empty, fresh).write.parquet(path)
    return spark.read.schema(fresh.schema).parquet(path)
