"""Jobs over fetched registry API responses (``api_responses``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from geonest.functions import json as J
from geonest.operators.flatten import flatten
from geonest.operators.staging import stage
from geonest.schema import FLAT_NAMES
from geonest.sources.responses import (
    body_stats,
    decode_responses,
    latest_successful,
    with_body_checks,
)
from geonest.sources.tables import read_table

# Declared keys per object level of a registry document.
DECLARED_KEYS = {
    "document": ("id", "nome", "municipios"),
    "municipio": ("id", "nome", "UF"),
    "municipio.UF": ("id", "sigla", "nome", "regiao"),
    "municipio.UF.regiao": ("id", "sigla", "nome"),
}


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def decode_response_bodies(
    spark: SparkSession, data_dir: str, on_invalid: str = "quarantine"
) -> DataFrame:
    """One typed nested document per object element of every valid 200 body."""
    return decode_responses(responses(spark, data_dir), on_invalid=on_invalid).documents


@dataclass
class Extraction:
    """Result of the extraction job: the staged flat table and its side outputs."""

    flat: DataFrame
    quarantine: DataFrame
    non_ok: DataFrame
    metrics: dict


def extract_flat(
    raw: DataFrame, on_invalid: str = "fail", stage_label: str | None = "extract"
) -> Extraction:
    """Decode the latest successful response per URL and flatten it.

    The flat table (``response_id`` plus the ten columns) is staged once, so
    every later load reads the same files; the documents extracted and rows
    produced are observed while staging.
    """
    latest = latest_successful(raw)
    decoded = decode_responses(latest, on_invalid=on_invalid)
    docs_obs = Observation("documents")
    documents = decoded.documents.observe(docs_obs, F.count(F.lit(1)).alias("documents"))
    flat = flatten(documents, keep=("response_id",)).select("response_id", *FLAT_NAMES)
    rows_obs = Observation("rows")
    flat = flat.observe(rows_obs, F.count(F.lit(1)).alias("rows"))
    metrics: dict = {}
    if stage_label is not None:
        flat = stage(flat, stage_label)
        metrics = {"documents": docs_obs.get["documents"], "rows": rows_obs.get["rows"]}
    return Extraction(flat, decoded.quarantine, decoded.non_ok, metrics)


def fetch_flatten_agglomerations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extraction job over stored responses, quarantining invalid bodies."""
    return extract_flat(responses(spark, data_dir), on_invalid="quarantine").flat


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per response: documents extracted, flat rows they produce, and validity."""
    return body_stats(responses(spark, data_dir))


def response_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch outcomes per (http_status, content_type)."""
    raw = responses(spark, data_dir)
    unparseable = F.col("body").isNull() | J.parse(F.col("body")).isNull()
    grouped = raw.groupBy("http_status", "content_type").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("request_url").alias("distinct_urls"),
        F.count(F.when(unparseable, 1)).alias("unparseable"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    return grouped.select(
        "http_status",
        "content_type",
        "responses",
        "distinct_urls",
        (F.col("responses") - F.col("distinct_urls")).alias("refetches"),
        "unparseable",
        "first_fetch",
        "last_fetch",
    )


def _undeclared(level: str, obj: F.Column) -> F.Column:
    """Array of (key_path, case_only) structs for keys of ``obj`` not declared at ``level``."""
    declared = DECLARED_KEYS[level]
    declared_arr = F.array(*[F.lit(k) for k in declared])
    declared_lower = F.array(*[F.lit(k.lower()) for k in declared])
    keys = F.coalesce(J.object_keys(obj), F.array().cast("array<string>"))
    extra = F.filter(keys, lambda k: ~F.array_contains(declared_arr, k))
    return F.transform(
        extra,
        lambda k: F.struct(
            F.concat(F.lit(level + "."), k).alias("key_path"),
            F.array_contains(declared_lower, F.lower(k)).alias("case_only"),
        ),
    )


def schema_drift_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undeclared keys (exact case) in successful array bodies, per key path."""
    checked = with_body_checks(responses(spark, data_dir)).where(F.col("parsed_array"))
    docs = checked.select("response_id", F.explode("_elements").alias("_doc")).where(
        J.is_object(F.col("_doc"))
    )
    members = docs.select(
        "response_id", F.explode(J.array_or_empty(F.col("_doc"), "$.municipios")).alias("_m")
    ).where(J.is_object(F.col("_m")))
    doc_keys = docs.select("response_id", F.explode(_undeclared("document", F.col("_doc"))).alias("k"))
    member_keys = members.select(
        "response_id",
        F.explode(
            F.concat(
                _undeclared("municipio", F.col("_m")),
                _undeclared("municipio.UF", J.get(F.col("_m"), "$.UF")),
                _undeclared("municipio.UF.regiao", J.get(F.col("_m"), "$.UF.regiao")),
            )
        ).alias("k"),
    )
    occurrences = doc_keys.unionByName(member_keys).select("response_id", "k.key_path", "k.case_only")
    return occurrences.groupBy("key_path").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("response_id").alias("responses"),
        F.first("case_only").alias("case_only"),
    )
