"""Groups of nearly equal documents in the stored collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geonest.llm.jaccard_join import near_duplicate_groups
from geonest.sources.tables import read_table


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of 3-word n-grams of each document and the smallest document it is linked to at 0.9 or more."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, words=3, percent=90)
