"""Decoding registry API responses into nested documents.

Input rows carry one HTTP response each (``response_id``, ``request_url``,
``fetched_at``, ``http_status``, ``content_type``, ``body``).  A successful body
is a JSON array of agglomeration documents.  Rules:

* keys match case-sensitively (``uf`` is not ``UF``), unknown keys are ignored
  and missing keys are null;
* a body is *invalid* when it does not parse, is not an array, or any declared
  integer (municipality, state or region id) holds a JSON string or a value
  outside the 32-bit range; an invalid body yields no document;
* by default an invalid body fails the job; with ``on_invalid="quarantine"`` it
  is set aside with its reason instead.

Each body is parsed once into a VARIANT and checked and bound from it with
higher-order functions over its elements: one narrow projection per response,
no shuffle and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geonest.functions import json as J
from geonest.schema import DOCUMENT_STRUCT

DOCUMENT_DDL = J.ddl(DOCUMENT_STRUCT)


class InvalidResponseError(ValueError):
    """Raised when a response body cannot be decoded and quarantine is off."""


def _element_has_bad_int(doc: Column) -> Column:
    def bad_member(m: Column) -> Column:
        return (
            J.bad_int32(J.get(m, "$.id"))
            | J.bad_int32(J.get(m, "$.UF.id"))
            | J.bad_int32(J.get(m, "$.UF.regiao.id"))
        )

    return F.exists(J.array_or_empty(doc, "$.municipios"), bad_member)


def with_body_checks(responses: DataFrame, ok_status: int = 200) -> DataFrame:
    """Add ``_v`` (parsed body), ``_elements``, ``parsed_array`` and ``reason``.

    ``reason`` is null for a valid successful body, else one of ``status``
    (not a success), ``unparseable``, ``not_array`` or ``type``.  A body too
    large for one VARIANT that is no array counts as ``unparseable``.
    """
    v = F.when(J.fits_variant(F.col("body")), J.parse(F.col("body")))
    staged = J.computed_once(
        responses.withColumn("_v", v).withColumn(
            "_elements", J.elements(F.col("body"), F.col("_v"))
        )
    )
    parsed_array = (F.col("http_status") == ok_status) & F.col("_elements").isNotNull()
    bad_ints = F.exists(F.col("_elements"), _element_has_bad_int)
    reason = (
        F.when(F.col("http_status") != ok_status, F.lit("status"))
        .when(F.col("_v").isNull() & F.col("_elements").isNull(), F.lit("unparseable"))
        .when(F.col("_elements").isNull(), F.lit("not_array"))
        .when(bad_ints, F.lit("type"))
    )
    return staged.withColumn("parsed_array", parsed_array).withColumn("reason", reason)


def documents_from_checked(checked: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """One row per object element of each valid body, bound to the document schema."""
    valid = checked.where(F.col("reason").isNull())
    exploded = valid.select(*keep, F.posexplode("_elements").alias("doc_index", "_doc"))
    objects = exploded.where(J.is_object(F.col("_doc")))
    bound = objects.select(
        *keep,
        F.col("doc_index").cast("int").alias("doc_index"),
        F.try_variant_get(F.col("_doc"), "$", DOCUMENT_DDL).alias("_d"),
    )
    return bound.select(
        *keep,
        "doc_index",
        F.col("_d.id").alias("id"),
        F.col("_d.nome").alias("nome"),
        F.size("_d.municipios").cast("int").alias("n_municipios"),
        F.col("_d.municipios").alias("municipios"),
    ).withColumn(
        "n_municipios", F.when(F.col("municipios").isNull(), None).otherwise(F.col("n_municipios"))
    )


@dataclass
class DecodedResponses:
    documents: DataFrame  # response_id, doc_index, id, nome, n_municipios, municipios
    quarantine: DataFrame  # successful responses whose body is invalid, with the reason
    non_ok: DataFrame  # responses with an error status


def decode_responses(
    responses: DataFrame, on_invalid: str = "fail", ok_status: int = 200
) -> DecodedResponses:
    """Decode every successful body; fail on, or quarantine, invalid bodies."""
    if on_invalid not in ("fail", "quarantine"):
        raise ValueError("on_invalid must be 'fail' or 'quarantine'")
    checked = with_body_checks(responses, ok_status)
    quarantine = checked.where(
        (F.col("http_status") == ok_status) & F.col("reason").isNotNull()
    ).select("response_id", "request_url", "fetched_at", "reason", "body")
    non_ok = checked.where(F.col("http_status") != ok_status).select(
        "response_id", "request_url", "fetched_at", "http_status", "content_type"
    )
    if on_invalid == "fail":
        bad = quarantine.select("response_id", "reason").limit(1).collect()
        if bad:
            raise InvalidResponseError(
                f"response {bad[0]['response_id']} has an invalid body ({bad[0]['reason']})"
            )
    return DecodedResponses(documents_from_checked(checked), quarantine, non_ok)


def latest_successful(responses: DataFrame, ok_status: int = 200) -> DataFrame:
    """Per request_url, the latest successful response (ties: larger response_id).

    The choice is made on a body-free projection (a partial aggregate per
    URL); the winners are then semi-joined back, so bodies are shuffled at
    most once.
    """
    ok = responses.where(F.col("http_status") == ok_status)
    winners = ok.groupBy("request_url").agg(
        F.max(F.struct("fetched_at", "response_id"))["response_id"].alias("response_id")
    )
    return ok.join(winners.select("response_id"), "response_id", "left_semi")


def body_stats(responses: DataFrame, ok_status: int = 200) -> DataFrame:
    """Per response: object documents, their summed list lengths and validity."""
    checked = with_body_checks(responses, ok_status)
    objects = F.filter(F.col("_elements"), lambda e: J.is_object(e))
    lengths = F.transform(
        objects, lambda e: F.coalesce(F.size(F.try_variant_get(e, "$.municipios", "array<variant>")), F.lit(0))
    )
    documents = F.when(F.col("parsed_array"), F.size(objects).cast("bigint"))
    flat_rows = F.when(
        F.col("parsed_array"),
        F.aggregate(lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + F.greatest(x, F.lit(0))),
    )
    return checked.select(
        "response_id",
        "http_status",
        documents.alias("documents"),
        flat_rows.alias("flat_rows"),
        (F.col("parsed_array") & F.col("reason").isNull()).alias("valid"),
    )
