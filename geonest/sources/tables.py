"""Readers for the stored Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Stored inputs of the registry: raw documents, responses, batches, streams, logs.
REGISTRY_TABLES = (
    "agglomeration_docs",
    "api_responses",
    "load_batches",
    "topic_records",
    "app_log_lines",
    "municipality_stats_csv",
    "federal_units",
    "macro_regions",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agglomeration_docs")


def federal_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "federal_units")


def macro_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "macro_regions")
