"""Removing passages of several lines that other documents have already.

Each line with text is keyed together with the next one, and so is every pair
of neighbours in a passage, wherever the passage begins or ends and however
short it is.  A pair that occurs again anywhere is removed after a comparison
byte by byte with the occurrence that is kept, the one in the smallest document
id.  Thus a repeated passage goes from its first line to its last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geonest.llm.words import settled
from geonest.operators.staging import stage
from geonest.sources.tables import read_table


def _pairs(docs: DataFrame) -> DataFrame:
    """``doc_id, at, n, key`` for each line with text and the next such line: ``n`` lines from line ``at`` (from 0).

    Blank lines between the two belong to the pair.  They make no pair with a
    line of text, as a single line is no passage.
    """
    lines = settled(docs.select("doc_id", F.split("text", "\n").alias("lines")))
    full = F.filter(F.transform("lines", lambda line, i: F.when(line.rlike(r"\S"), i)), lambda i: i.isNotNull())
    rows = settled(lines.select("doc_id", F.transform("lines", lambda line: F.xxhash64(line)).alias("h"), full.alias("full")))
    starts = F.slice("full", 1, F.greatest(F.size("full") - 1, F.lit(0)))
    spans = F.transform(starts, lambda at, j: F.struct(at.alias("at"), (F.get("full", j + 1) - at + 1).alias("n")))
    rows = settled(rows.select("doc_id", "h", spans.alias("spans")))
    keyed = F.transform("spans", lambda s: F.struct(s["at"].alias("at"), s["n"].alias("n"), F.xxhash64(F.slice("h", s["at"] + 1, s["n"])).alias("key")))
    return settled(rows.select("doc_id", keyed.alias("keyed"))).select("doc_id", F.inline("keyed"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` without repeated passages, and ``removed_lines``, their number of lines.

    A passage has two lines with text or more.  A null text stays null.  A text
    made of repeated passages alone becomes empty.  ``doc_id`` must identify a
    row; a row without one is left as it is.
    """
    docs = docs.select("doc_id", "text")
    pairs = stage(_pairs(docs.where("doc_id is not null and text is not null")), "line-pairs")
    again = pairs.groupBy("key").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "at", "n")).alias("kept"))
    again = again.where("times > 1").groupBy("kept.doc_id").agg(F.collect_list(F.struct("key", "kept")).alias("again"))
    passage = lambda lines, at, n: F.array_join(F.slice(lines, at + 1, n), "\n")
    wording = settled(docs.join(again, "doc_id").select(F.split("text", "\n").alias("lines"), "again"))
    wording = wording.select("lines", F.explode("again").alias("a"))
    wording = wording.select("a.key", "a.kept", passage("lines", F.col("a.kept.at"), F.col("a.kept.n")).alias("wording"))

    # Within one document, a copy that overlaps the kept lines is no second occurrence.
    apart = (F.col("doc_id") != F.col("kept.doc_id")) | (F.col("at") >= F.col("kept.at") + F.col("kept.n"))
    spare = pairs.join(wording, "key").where(apart)
    spare = spare.groupBy("doc_id").agg(F.collect_list(F.struct("at", "n", "wording")).alias("spare"))
    rows = settled(docs.join(spare, "doc_id", "left").select("doc_id", "text", F.split("text", "\n").alias("lines"), "spare"))
    same = F.filter("spare", lambda s: passage("lines", s["at"], s["n"]) == s["wording"])
    gone = F.array_distinct(F.flatten(F.transform(same, lambda s: F.sequence(s["at"], s["at"] + s["n"] - 1))))
    rows = settled(rows.select("doc_id", "text", "lines", gone.alias("gone")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    rest = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    return rows.select(
        "doc_id",
        F.when(F.size("gone") > 0, rest).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages of several lines that an earlier document has."""
    return without_repeated_passages(read_table(spark, data_dir, "documents"))
