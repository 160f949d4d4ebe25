"""Mixing sources to target weights, without sorting documents.

A source's target is a number of words.  Whole passes over the source come
first; the rest of the target is taken from the documents with the lowest
hashes.  The hash below which documents are taken comes from histograms: words
are summed by source and hash bucket, the bucket in which the target falls is
split into finer buckets, and so on until single hashes are left.  The hash
depends on the document alone, so that reruns agree and a larger target keeps
the documents of a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geonest.llm.words import n_words
from geonest.operators.staging import stage
from geonest.sources.tables import read_table

WEIGHTS = (5, 2, 1)
# Words to take, as a share of all words, and the most passes over one source.
BUDGET = 1.5
MOST_PASSES = 2.0
# A hash has LEVELS digits of BUCKETS values each.
BUCKETS = 4096
LEVELS = 3


def source_targets(sizes: DataFrame, weights: Sequence[int], budget: float, most_passes: float) -> DataFrame:
    """``sizes(source, source_size)`` with each source's ``target`` in words.

    Sources weigh ``weights`` in turn, by code point and null last.  A target
    above ``most_passes`` times the source's size stops there, and the excess
    goes to the others by weight.  So a target is the smaller of that limit and
    weight times a common level; the level follows from the sources in the
    order in which they reach their limits.  There is one row per source here,
    never one per document.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.get(F.lit(list(weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))))
    limit = F.col("source_size") * F.lit(float(most_passes))
    sized = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", limit)
    by_reach = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = by_reach.rowsBetween(Window.unboundedPreceding, -1)
    after = by_reach.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(budget))
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # The first source that stays below its limit sets the level of all.
    levels = sized.withColumn("level", level).withColumn(
        "common", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)
    )
    target = F.least("limit", F.coalesce(F.col("common.level") * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    budget: float = BUDGET,
    most_passes: float = MOST_PASSES,
) -> DataFrame:
    """Per row of ``docs(doc_id, text, source)``: ``doc_id, size, source_size, target, copies``.

    ``size`` is the number of words, ``copies`` how often the mix takes the
    document.  A document without words, or of a source without words, is taken
    as often as its hash says and adds nothing.  Rows with equal ``doc_id`` and
    size are taken alike.
    """
    digits = F.pmod(F.xxhash64("doc_id", "size"), F.lit(BUCKETS**LEVELS))
    sized = docs.select("doc_id", "source", n_words(F.col("text")).alias("size"))
    sized = stage(sized.withColumn("hash", digits), "document-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, budget, most_passes)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cut = targets.withColumn("passes", passes.cast("int")).select(
        "*", (F.col("target") - F.col("passes") * F.col("source_size")).alias("open"), F.lit(0).cast("long").alias("below")
    )
    cut = stage(cut, "mix-targets")
    for level in range(LEVELS):
        cut = stage(_refined(sized, cut, BUCKETS ** (LEVELS - 1 - level)), "mix-thresholds")
    chosen = sized.join(cut, sized.source.eqNullSafe(cut.source)).drop(cut.source)
    copies = F.col("passes") + (F.col("hash") < F.col("below")).cast("int")
    return chosen.select("doc_id", "size", "source_size", "target", copies.alias("copies"))


def _refined(sized: DataFrame, cut: DataFrame, width: int) -> DataFrame:
    """``cut`` with ``below`` moved up by whole buckets of ``width`` hashes while they fit into ``open``."""
    inside = (F.col("hash") >= F.col("below")) & (F.col("hash") < F.col("below") + F.lit(width * BUCKETS))
    words = sized.join(cut.select(F.col("source").alias("name"), "below"), F.col("source").eqNullSafe(F.col("name")) & inside)
    words = words.groupBy("name", F.floor((F.col("hash") - F.col("below")) / width).alias("bucket")).agg(F.sum("size").alias("words"))
    up_to = Window.partitionBy("name").orderBy("bucket")
    filled = words.withColumn("sum", F.sum("words").over(up_to)).join(
        cut.select(F.col("source").alias("of"), "open"), F.col("name").eqNullSafe(F.col("of"))
    )
    fits = F.col("sum") <= F.col("open")
    last = width == 1
    # At single hashes, the document at the boundary is taken if that comes nearer to the target.
    if last:
        fits = F.col("sum") - F.col("words") / 2 <= F.col("open")
    crossed = filled.groupBy("name").agg(
        F.coalesce(F.min(F.when(~fits, F.col("bucket"))), F.lit(BUCKETS)).alias("whole"),
        F.coalesce(F.max(F.when(fits, F.col("sum"))), F.lit(0)).alias("taken"),
    )
    moved = cut.join(crossed, F.col("source").eqNullSafe(F.col("name")), "left")
    whole, taken = F.coalesce("whole", F.lit(0)), F.coalesce("taken", F.lit(0))
    return moved.select(
        "source", "source_size", "target", "passes", (F.col("open") - taken).alias("open"), (F.col("below") + whole * width).cast("long").alias("below")
    )


def take(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of ``docs`` as often as ``mix(doc_id, copies)`` takes them, with their own columns."""
    wanted = mix.where("copies > 0").groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("mixed_copies"))
    rows = docs.join(wanted, docs.doc_id.eqNullSafe(F.col("mixed_id")))
    return rows.select(*docs.columns, F.explode(F.sequence(F.lit(1), "mixed_copies")).alias("mixed_copy")).drop("mixed_copy")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document, next to its source's size and target."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
