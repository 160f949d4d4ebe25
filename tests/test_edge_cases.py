"""Edge cases on small rows built by the tests (all names and values are made up)."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from compare import spark_bag

from geonest.operators.flatten import flatten, nest
from geonest.operators.ranking import rank_at_most, top_k, with_position
from geonest.operators.sessions import assign_sessions
from geonest.schema import DOCUMENT_STRUCT, FLAT_NAMES
from geonest.sinks.files import ndjson_lines
from geonest.sinks.tables import (
    TableMismatchError,
    append,
    create_database,
    create_keyed_table,
    create_segment_table,
    split_by_width,
)
from geonest.sources.responses import InvalidResponseError, body_stats, decode_responses
from geonest.sources.topic import quarantined_records, with_decode

# Made-up documents covering every shape of the municipality list.
EDGE_DOCS = [
    {"id": "00001", "nome": "complete", "municipios": [{"id": 1, "nome": "São João",
     "UF": {"id": 35, "sigla": "SP", "nome": "São Paulo", "regiao": {"id": 3, "sigla": "SE", "nome": "Sudeste"}}}]},
    {"id": "00002", "nome": "empty array", "municipios": []},
    {"id": "00003", "nome": "null array", "municipios": None},
    {"id": "00004", "nome": "missing array"},
    {"id": "00005", "nome": "null element", "municipios": [None]},
    {"id": "00006", "nome": "no state", "municipios": [{"id": 2, "nome": "B"}]},
    {"id": "00007", "nome": "no region", "municipios": [{"id": 3, "nome": "C", "UF": {"id": 9, "sigla": "XX", "nome": "X"}}]},
    {"id": "00008", "nome": "repeat, extra key", "municipios": [{"id": 4, "nome": "D", "extra": 1}, {"id": 4, "nome": "D"}]},
]


@pytest.fixture(scope="module")
def edge_docs(spark):
    body = json.dumps(EDGE_DOCS)
    responses = spark.createDataFrame(
        [(1, "u1", dt.datetime(2026, 1, 5), 200, "application/json", body)],
        "response_id long, request_url string, fetched_at timestamp, http_status int, content_type string, body string",
    )
    return decode_responses(responses, on_invalid="fail").documents


def test_flatten_inner_and_outer(edge_docs):
    inner = flatten(edge_docs)
    assert inner.count() == 6
    assert sorted(r["aglomeracao_id"] for r in inner.collect()) == [
        "00001", "00005", "00006", "00007", "00008", "00008"]
    assert flatten(edge_docs, outer=True).count() == 9
    regions = {r["regiao_nome"]: r["n"] for r in inner.groupBy("regiao_nome").agg(F.count("*").alias("n")).collect()}
    assert regions == {"Sudeste": 1, None: 5}


def test_null_struct_levels_keep_the_row(edge_docs):
    rows = {r["aglomeracao_id"]: r for r in flatten(edge_docs).collect()}
    assert rows["00006"]["uf_id"] is None and rows["00006"]["municipio_id"] == 2
    assert rows["00007"]["uf_sigla"] == "XX" and rows["00007"]["regiao_id"] is None
    assert rows["00005"]["municipio_id"] is None


def test_nest_then_flatten_is_identity(edge_docs):
    flat = flatten(edge_docs)
    again = flatten(nest(flat).select("id", "nome", "municipios"))
    assert spark_bag(again.select(*FLAT_NAMES)) == spark_bag(flat.select(*FLAT_NAMES))


def _responses(spark, bodies):
    return spark.createDataFrame(
        [(i, f"u{i}", dt.datetime(2026, 1, 5), status, "application/json", body)
         for i, (status, body) in enumerate(bodies)],
        "response_id long, request_url string, fetched_at timestamp, http_status int, content_type string, body string",
    )


# Made-up bodies: each breaks exactly one rule.
BAD_BODIES = {
    "quoted id": '[{"id": "1", "municipios": [{"id": "7", "nome": "a"}]}]',
    "out of range": '[{"id": "1", "municipios": [{"id": 3000000000}]}]',
    "quoted state id": '[{"id": "1", "municipios": [{"id": 7, "UF": {"id": "35"}}]}]',
    "fraction": '[{"id": "1", "municipios": [{"id": 7, "UF": {"id": 35, "regiao": {"id": 1.5}}}]}]',
    "truncated": '[{"id": "1", "municipios": [{"id": 7',
    "not an array": '{"id": "1"}',
    "html": "<html><body>busy</body></html>",
}


def test_invalid_bodies_are_quarantined(spark):
    good = '[{"id": "00001", "nome": "a", "municipios": [{"id": 1, "uf": {"id": 2}}]}, null, 5, {"id": 7}]'
    raw = _responses(spark, [(200, good)] + [(200, b) for b in BAD_BODIES.values()] + [(500, "oops")])
    decoded = decode_responses(raw, on_invalid="quarantine")
    docs = decoded.documents.collect()
    assert [(d["response_id"], d["doc_index"], d["id"]) for d in docs] == [(0, 0, "00001"), (0, 3, "7")]
    assert docs[0]["municipios"][0]["UF"] is None  # lower-case 'uf' is not 'UF'
    assert docs[1]["n_municipios"] is None
    reasons = {r["response_id"]: r["reason"] for r in decoded.quarantine.collect()}
    assert reasons == {1: "type", 2: "type", 3: "type", 4: "type", 5: "unparseable", 6: "not_array", 7: "unparseable"}
    assert [r["response_id"] for r in decoded.non_ok.collect()] == [8]


def test_invalid_body_fails_by_default(spark):
    raw = _responses(spark, [(200, BAD_BODIES["quoted id"])])
    with pytest.raises(InvalidResponseError):
        decode_responses(raw)


def test_body_stats(spark):
    raw = _responses(spark, [
        (200, '[{"municipios": [null, {"id": 1}]}, {"municipios": "x"}, 3]'),
        (200, BAD_BODIES["quoted id"]),
        (404, "[]"),
        (200, "[]"),
    ])
    got = {r["response_id"]: (r["documents"], r["flat_rows"], r["valid"]) for r in body_stats(raw).collect()}
    assert got == {0: (2, 2, True), 1: (1, 1, False), 2: (None, None, False), 3: (0, 0, True)}


def test_topic_reasons(spark):
    good = {"op": "upsert", "event_time": "2026-01-05T10:00:00.123456Z", "aglomeracao_id": "1", "municipio_id": 7}
    cases = [
        (None, 1), (json.dumps(good), 3), (json.dumps(good), None), ("{bad", 1), ("[1]", 2),
        (json.dumps({**good, "op": None}), 1), (json.dumps({k: v for k, v in good.items() if k != "event_time"}), 1),
        (json.dumps({**good, "op": "merge"}), 1), (json.dumps({**good, "event_time": "yesterday"}), 1),
        (json.dumps({**good, "aglomeracao_id": 1}), 1), (json.dumps({**good, "municipio_id": "7"}), 1),
        (json.dumps(good), 2),
    ]
    df = spark.createDataFrame(
        [("t", 0, i, "k", v, s, dt.datetime(2026, 1, 5)) for i, (v, s) in enumerate(cases)],
        "topic string, kafka_partition int, kafka_offset long, record_key string, record_value string, "
        "schema_id int, broker_ts timestamp",
    )
    reasons = {r["kafka_offset"]: r["reason"] for r in quarantined_records(df).collect()}
    assert reasons == {0: "tombstone", 1: "unknown_schema", 2: "unknown_schema", 3: "malformed", 4: "malformed",
                       5: "missing_field", 6: "missing_field", 7: "type", 8: "type", 9: "type", 10: "type"}
    decoded = with_decode(df).where(F.col("reason").isNull()).collect()
    assert [r["kafka_offset"] for r in decoded] == [11]
    assert decoded[0]["event_time"] == dt.datetime(2026, 1, 5, 10, 0, 0, 123456)


def test_json_lines_round_trip(spark, edge_docs):
    flat = flatten(edge_docs).withColumn("aglomeracao_id", F.lit("00042"))
    lines = [json.loads(r["json_line"]) for r in ndjson_lines(flat).collect()]
    assert all(list(line) == list(FLAT_NAMES) for line in lines)
    assert {line["aglomeracao_id"] for line in lines} == {"00042"}
    assert any(line["municipio_nome"] == "São João" for line in lines)
    back = spark.createDataFrame([tuple(line[c] for c in FLAT_NAMES) for line in lines], flat.schema)
    assert spark_bag(back) == spark_bag(flat)


def test_tables_are_repeatable_and_append_by_name(spark, tmp_path, edge_docs):
    db = "edge_tables"
    create_database(spark, db, str(tmp_path / "db"))
    seg = create_segment_table(spark, f"{db}.seg", str(tmp_path / "seg"))
    create_segment_table(spark, f"{db}.seg", str(tmp_path / "seg"))
    keyed = create_keyed_table(spark, f"{db}.keyed", str(tmp_path / "keyed"), buckets=4)
    flat = flatten(edge_docs)
    reordered = flat.select(*reversed(FLAT_NAMES))
    assert append(reordered, seg)
    assert append(flat, seg)
    assert spark.table(seg).count() == 2 * flat.count()
    assert not append(flat.limit(0), seg)
    wide = flat.withColumn("uf_sigla", F.concat(F.coalesce("uf_sigla", F.lit("")), F.lit("ABC")))
    accepted, rejected = split_by_width(flat.unionByName(wide))
    append(accepted, keyed)
    assert spark.table(keyed).count() == flat.count()
    assert rejected.count() == flat.count()
    spark.sql(f"CREATE TABLE {db}.other (x INT) USING parquet LOCATION '{tmp_path / 'other'}'")
    with pytest.raises(TableMismatchError):
        create_segment_table(spark, f"{db}.other")


def test_positions_and_top_k_match_sorting(spark):
    rng = random.Random(7)
    data = [(i, rng.randint(0, 20), rng.choice(["a", "b", None])) for i in range(500)]
    df = spark.createDataFrame(data, "id int, v int, g string")
    order = [F.col("v").desc(), F.col("id").asc()]
    expected = sorted(data, key=lambda r: (-r[1], r[0]))
    got = sorted(with_position(df, order, partitions=7).collect(), key=lambda r: r["position"])
    assert [r["id"] for r in got] == [r[0] for r in expected]
    assert [r["position"] for r in got] == list(range(1, 501))
    top = top_k(df, order, 5).orderBy("position").collect()
    assert [r["id"] for r in top] == [r[0] for r in expected[:5]]


def test_rank_at_most_with_ties_and_a_hot_group(spark):
    rng = random.Random(3)
    data = [("hot" if i % 3 else f"g{i % 5}", i, rng.randint(0, 6)) for i in range(3000)]
    df = spark.createDataFrame(data, "g string, id int, v int")
    got = {(r["g"], r["id"]): r["rank"] for r in rank_at_most(df, ["g"], "v", 5, "id", salts=16).collect()}
    expected = {}
    for g in {r[0] for r in data}:
        items = [(i, v) for gg, i, v in data if gg == g]
        for i, v in items:
            rank = 1 + sum(1 for _, o in items if o > v)
            if rank <= 5:
                expected[(g, i)] = rank
    assert got == expected


def test_sessions_across_chunk_boundaries(spark):
    base = dt.datetime(2026, 1, 5, 9, 50)
    gaps_min = [0, 20, 25, 29, 30, 5, 200, 1, 29, 29, 29]
    times, t = [], base
    for g in gaps_min:
        t = t + dt.timedelta(minutes=g)
        times.append(t)
    df = spark.createDataFrame([("k", ts) for ts in times] + [("z", base)], "key string, ts timestamp")
    got = assign_sessions(df, "key", "ts", 1800).where(F.col("key") == "k").orderBy("ts").collect()
    expected, sid = [], 0
    for i, g in enumerate(gaps_min):
        if i and g >= 30:
            sid += 1
        expected.append(sid)
    assert [r["session_id"] for r in got] == expected


def test_flatten_plan_is_narrow(spark, small_dir):
    from geonest.plans.snapshots import flat_rows

    plan = flat_rows(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_plan_and_pushdown(spark, small_dir, tmp_path):
    from geonest.plans.snapshots import flat_rows, top_agglomerations_by_members

    plan = top_agglomerations_by_members(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    path = str(tmp_path / "flat")
    flat_rows(spark, small_dir).write.parquet(path)
    filtered = spark.read.parquet(path).where(F.col("uf_sigla") == "SP").select("municipio_nome")
    text = filtered._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(uf_sigla), EqualTo(uf_sigla,SP)]" in text
    assert "ReadSchema: struct<municipio_nome:string,uf_sigla:string>" in text


def test_document_schema_is_declared():
    assert [f.name for f in DOCUMENT_STRUCT.fields] == ["id", "nome", "municipios"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_grouped_counts_aggregate_before_the_shuffle(spark, small_dir):
    from geonest.plans import snapshots

    text = _plan(snapshots.members_per_region(spark, small_dir))
    assert "partial_count" in text
    assert text.index("partial_count") > text.index("Exchange")


def test_registry_api_fetch_on_executors(spark, tmp_path):
    from geonest.sources.responses import decode_responses
    from geonest.sources.rest import RegistryApiDataSource, fetch_pages

    # Made-up pages served from files.
    pages = []
    for i in range(3):
        path = tmp_path / f"page{i}.json"
        path.write_text(json.dumps([{"id": f"0000{i}", "nome": "Á", "municipios": [{"id": i}]}]), encoding="utf-8")
        pages.append(path.as_uri())
    urls = spark.createDataFrame([(u,) for u in pages], "request_url string")
    fetched = fetch_pages(urls, partitions=2).collect()
    assert sorted(r["request_url"] for r in fetched) == sorted(pages)
    assert all(r["http_status"] == 200 for r in fetched)
    spark.dataSource.register(RegistryApiDataSource)
    read = spark.read.format("registry_api").option("urls", " ".join(pages)).load()
    responses = read.withColumn("response_id", F.monotonically_increasing_id())
    docs = decode_responses(responses).documents
    assert sorted(r["id"] for r in docs.collect()) == ["00000", "00001", "00002"]


def test_documented_sql_matches_the_dataframe_jobs(spark, small_dir):
    from geonest.plans import registry_sql, snapshots

    table = registry_sql.save_flat_table(spark, small_dir)
    flat = spark_bag(snapshots.flat_rows(spark, small_dir))

    def sql(name, **kw):
        return spark_bag(registry_sql.documented(spark, table, name, **kw))

    assert sql("count_all") == spark_bag(snapshots.count_all_rows(spark, small_dir))
    assert sql("members_per_region") == spark_bag(snapshots.members_per_region(spark, small_dir))
    assert sql("members_per_region_sorted") == sql("members_per_region")
    preview = sql("preview")
    assert sum(preview.values()) == min(10, sum(flat.values())) and not preview - flat
    top = spark_bag(snapshots.top_agglomerations_by_members(spark, small_dir).drop("position"))
    assert sorted(c for _, c in sql("top_agglomerations")) == sorted(c for _, c in top)
    by_bare_name = registry_sql.documented_by_bare_name(spark, table, "count_all")
    assert spark_bag(by_bare_name) == sql("count_all")
    assert spark.catalog.currentDatabase() == "default"


def test_one_failed_sink_does_not_stop_the_other(spark, edge_docs, tmp_path):
    from geonest.plans.pipeline import SinkFailure, Targets, load_all, prepare_targets

    good = prepare_targets(spark, str(tmp_path / "targets"))
    broken = Targets(good.database, good.segment, "missing_db.missing_table", good.rejected_path)
    staged = flatten(edge_docs)
    report = {r["sink"]: r for r in load_all(staged, broken, raise_on_failure=False).collect()}
    assert report["segment"]["status"] == "ok" and report["segment"]["rows_loaded"] == staged.count()
    assert report["keyed"]["status"].startswith("failed")
    with pytest.raises(SinkFailure) as failure:
        load_all(staged, broken)
    assert {r["sink"] for r in failure.value.report.collect()} == {"segment", "keyed"}


def test_empty_stage_still_creates_both_tables(spark, edge_docs, tmp_path):
    from geonest.plans.pipeline import load_all, prepare_targets

    targets = prepare_targets(spark, str(tmp_path / "targets"))
    report = {r["sink"]: tuple(r) for r in load_all(flatten(edge_docs).limit(0), targets).collect()}
    assert report == {"segment": ("segment", 0, 0, "ok"), "keyed": ("keyed", 0, 0, "ok")}
    assert spark.table(targets.segment).count() == 0 and spark.table(targets.keyed).count() == 0


def test_default_mode_fails_on_an_invalid_stored_body(spark, mid_dir):
    from geonest.sources.responses import InvalidResponseError, decode_responses
    from geonest.sources.tables import read_table

    raw = read_table(spark, mid_dir, "api_responses")
    if decode_responses(raw, on_invalid="quarantine").quarantine.isEmpty():
        pytest.skip("no invalid body in this data set")
    with pytest.raises(InvalidResponseError):
        decode_responses(raw)
