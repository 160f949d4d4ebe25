"""Results stay whole on unusual input: large bodies, repeated keys, reloads, other time zones."""

from __future__ import annotations

from pyspark.sql import functions as F
from geonest.sinks.files import read_lake, write_lake
from geonest.sources.responses import decode_responses

RESPONSE = "response_id long, request_url string, fetched_at timestamp, http_status int, content_type string, body string"


def _responses(spark, *bodies):
    return spark.createDataFrame([(i, "u", None, 200, "application/json", b) for i, b in enumerate(bodies)], RESPONSE)


def test_a_repeated_key_keeps_its_last_value(spark):
    docs = decode_responses(_responses(spark, '[{"id": "1", "id": "2", "municipios": []}]')).documents
    assert [r["id"] for r in docs.collect()] == ["2"]


def test_a_body_beyond_the_size_of_a_variant_is_decoded(spark):
    one = '{"id": "7", "nome": "' + "x" * 1000 + '", "municipios": [{"id": 1}]},'
    body = F.concat(F.lit("["), F.repeat(F.lit(one), 20_000), F.lit('"{}", {"id": "8"}]'))
    docs = decode_responses(_responses(spark, "").withColumn("body", body), "quarantine").documents
    counts = {r["id"]: r["count"] for r in docs.groupBy("id").count().collect()}
    assert counts == {"7": 20_000, "8": 1}


def test_partition_values_tell_empty_text_from_null(spark, tmp_path):
    df = spark.createDataFrame([(1, ""), (2, None), (3, "01"), (4, "a/b")], "n int, part string")
    write_lake(df, str(tmp_path / "lake"), ["part"])
    back = read_lake(spark, str(tmp_path / "lake"), df.schema, ["part"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
