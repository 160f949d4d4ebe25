"""More jobs compared with brute-force Python, laws and bounds over the stored tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

import brute_force as ref
from compare import norm, spark_bag

from geonest.plans import history, pipeline, responses, search, snapshots


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return f"{data_root}/{request.param}"


def flat10(data):
    return bag(ref.flat_rows(data))


def test_schema_drift_keys(spark, data):
    declared = {
        "document": {"id", "nome", "municipios"}, "municipio": {"id", "nome", "UF"},
        "municipio.UF": {"id", "sigla", "nome", "regiao"}, "municipio.UF.regiao": {"id", "sigla", "nome"},
    }
    occ, resp = Counter(), defaultdict(set)

    def visit(level, obj, rid):
        if not isinstance(obj, dict):
            return
        for k in obj:
            if k not in declared[level]:
                occ[f"{level}.{k}"] += 1
                resp[f"{level}.{k}"].add(rid)

    for r in ref.rows(data, "api_responses"):
        if r["http_status"] != 200:
            continue
        elements, _ = ref.body_elements(r["body"])
        if elements is None:
            continue
        for d in elements:
            visit("document", d, r["response_id"])
            ms = d.get("municipios") if isinstance(d, dict) else None
            for m in ms if isinstance(ms, list) else []:
                visit("municipio", m, r["response_id"])
                uf = m.get("UF") if isinstance(m, dict) else None
                visit("municipio.UF", uf, r["response_id"])
                visit("municipio.UF.regiao", uf.get("regiao") if isinstance(uf, dict) else None, r["response_id"])
    expected = [
        (p, n, len(resp[p]), p.rsplit(".", 1)[1].lower() in {k.lower() for k in declared[p.rsplit(".", 1)[0]]})
        for p, n in occ.items()
    ]
    assert spark_bag(responses.schema_drift_keys(spark, data)) == bag(expected)


def test_text_search_names(spark, data):
    names = defaultdict(set)
    for d in ref.rows(data, "agglomeration_docs"):
        if d["id"] is not None and d["nome"] is not None:
            names[("agglomeration", d["id"])].add(ref.nfc(d["nome"]).lower().strip())
    for f in ref.flat_rows(data):
        if f[2] is not None and f[3] is not None:
            names[("municipality", str(f[2]))].add(ref.nfc(f[3]).lower().strip())
    query = set(ref.name_terms(ref.nfc("São Porto Nova").lower().strip()))
    scored = []
    for (kind, doc), ns in names.items():
        tf = Counter(t for n in ns for t in ref.name_terms(n))
        matched = [t for t in query if tf[t]]
        if matched:
            scored.append((-len(matched), -sum(tf[t] for t in matched), kind, doc))
    scored.sort()
    expected = [(i + 1, kind, doc, -m, -t) for i, (m, t, kind, doc) in enumerate(scored[:10])]
    assert spark_bag(search.text_search_names(spark, data)) == bag(expected)


def test_json_lines_parse_back_to_flat_rows(spark, data):
    lines = [json.loads(r["json_line"]) for r in pipeline.json_encode_rows(spark, data).collect()]
    assert all(list(d) == list(ref.FLAT) for d in lines)
    assert bag(tuple(d[c] for c in ref.FLAT) for d in lines) == flat10(data)


def test_lake_round_trip(spark, data):
    assert spark_bag(pipeline.lake_partitioned_write(spark, data)) == flat10(data)


def test_append_rerun_doubles(spark, data):
    expected = flat10(data)
    assert spark_bag(pipeline.append_batch_rerun(spark, data)) == Counter({k: 2 * v for k, v in expected.items()})


def _within_widths(row) -> bool:
    return all(row[i] is None or len(row[i]) <= ref.WIDTHS[c] for i, c in enumerate(ref.FLAT) if c in ref.WIDTHS)


def test_bucketed_key_lookup(spark, data):
    expected = bag(r for r in ref.flat_rows(data) if r[0] == "90000301" and _within_widths(r))
    assert spark_bag(pipeline.bucketed_key_lookup(spark, data)) == expected


def test_sink_reconciliation(spark, data):
    flat = ref.flat_rows(data)
    keyed = sum(1 for r in flat if _within_widths(r))
    got = {r["sink"]: tuple(r)[1:] for r in pipeline.sink_reconciliation(spark, data).collect()}
    assert got == {"segment": (len(flat), len(flat), len(flat), 0, 0), "keyed": (len(flat), keyed, keyed, 0, 0)}


def test_fan_out_law(spark, data):
    staged = len(ref.fetch_flatten(data))
    got = {r["sink"]: r for r in pipeline.fan_out_load_two_sinks(spark, data).collect()}
    for sink in ("segment", "keyed"):
        assert got[sink]["status"] == "ok"
        assert got[sink]["rows_loaded"] + got[sink]["rows_rejected"] == staged
    assert got["segment"]["rows_rejected"] == 0



def test_membership_history_intervals(spark, data):
    snaps, members = defaultdict(set), defaultdict(set)
    for d in ref.rows(data, "agglomeration_docs"):
        if d["id"] is None:
            continue
        at = ref.utc_naive(d["extracted_at"])
        snaps[d["id"]].add(at)
        for m in d["municipios"] or []:
            if m and m.get("id") is not None:
                members[(d["id"], at)].add(m["id"])
    expected = []
    for agg, times in snaps.items():
        order = sorted(times)
        mids = {m for t in order for m in members[(agg, t)]}
        for mid in mids:
            start = None
            for i, t in enumerate(order):
                present = mid in members[(agg, t)]
                if present and start is None:
                    start = t
                if not present and start is not None:
                    expected.append((agg, mid, start, t, False))
                    start = None
            if start is not None:
                expected.append((agg, mid, start, None, True))
    assert spark_bag(history.membership_history_intervals(spark, data)) == bag(expected)


def test_nest_flat_rows_round_trip(spark, data):
    nested = snapshots.nest_flat_rows(spark, data)
    assert nested.count() == nested.select("id", "nome").distinct().count()
    from geonest.operators.flatten import flatten

    assert spark_bag(flatten(nested.select("id", "nome", "municipios"))) == flat10(data)


def test_approx_distinct_within_bounds(spark, data):
    exact = defaultdict(set)
    for f in ref.flat_rows(data):
        exact[f[9]].add(f[2]) if f[2] is not None else exact[f[9]]
    got = {r["regiao_nome"]: r["est_municipalities"] for r in
           snapshots.approx_distinct_municipalities(spark, data).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= max(1, 0.05 * len(ids))


def test_limited_outputs_are_sub_multisets(spark, data):
    flat = flat10(data)
    preview = spark_bag(snapshots.preview_limit(spark, data))
    assert sum(preview.values()) == min(10, sum(flat.values()))
    assert not preview - flat
    code = min(ref.rows(data, "federal_units"), key=lambda u: u["uf_id"])["sigla"]
    pairs = Counter((r[3], r[1]) for r in ref.flat_rows(data) if r[5] == code)
    got = spark_bag(snapshots.filter_by_state_code(spark, data))
    assert sum(got.values()) == min(20, sum(pairs.values())) and not got - pairs
    groups = dict(spark_bag(snapshots.members_per_region(spark, data)))
    limited = spark_bag(snapshots.members_per_region_limit(spark, data))
    assert sum(limited.values()) == min(10, len(groups)) and not limited - Counter(groups)


def test_log_top_messages(spark, data):
    import re

    counts, errors = Counter(), Counter()
    for r in ref.log_records(data):
        template = None if r["event"] is None else re.sub(r"[0-9]+", "#", r["event"])
        counts[template] += 1
        errors[template] += r["level"] == "error"
    ordered = sorted(counts, key=lambda t: (-counts[t], t is None, t or ""))[:10]
    expected = [(i + 1, t, counts[t], errors[t]) for i, t in enumerate(ordered)]
    from geonest.plans import logs

    assert spark_bag(logs.log_top_messages(spark, data)) == bag(expected)
