"""From a raw collection of documents to token ids for training, in five stages.

Each stage takes all documents that the one before kept.  Its result is written
as Parquet and read again, so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geonest.llm.decontamination import without_contaminated
from geonest.llm.jaccard_join import near_duplicate_groups
from geonest.llm.quality_classifier import score
from geonest.llm.source_mixing import mix_sources, take
from geonest.llm.token_output import token_digest
from geonest.operators.id_filter import split_by_ids
from geonest.operators.staging import stage
from geonest.sources.tables import read_table


def keep_trusted_style(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like trusted text of their language."""
    scored = score(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, scored.where("not kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates (5-word n-grams, similarity from 0.8)."""
    groups = near_duplicate_groups(docs, words=5, percent=80, common_share=0.002)
    return _without(docs, groups.where("doc_id > component_id"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that contain benchmark passages."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take(docs, mix_sources(docs))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Position, length and checksum of each document's token ids in the files written."""
    return token_digest(docs)


STAGES = [
    ("quality classifier", keep_trusted_style),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix_to_target_weights),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``dropped``."""
    return split_by_ids(docs, dropped.select("doc_id"))[1]
