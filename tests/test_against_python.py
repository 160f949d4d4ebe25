"""Jobs without a SQL statement, compared with brute-force Python over the stored tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

import brute_force as ref
from compare import norm, spark_bag
from geonest.plans import graph, logs, responses, search, snapshots


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return f"{data_root}/{request.param}"


def test_flatten_matches_python(spark, data):
    expected = bag(ref.flat_rows(data))
    assert spark_bag(snapshots.flat_rows(spark, data)) == expected


def test_decode_response_bodies(spark, data):
    got = spark_bag(responses.decode_response_bodies(spark, data))
    assert got == bag(ref.decoded_documents(data))


def test_fetch_flatten_agglomerations(spark, data):
    got = spark_bag(responses.fetch_flatten_agglomerations(spark, data))
    assert got == bag(ref.fetch_flatten(data))


def test_stage_row_counts(spark, data):
    assert spark_bag(responses.stage_row_counts(spark, data)) == bag(ref.stage_row_counts(data))


def test_log_error_spikes(spark, data):
    import datetime as dt

    records = ref.log_records(data)
    hours = Counter(r["ts"].replace(minute=0, second=0, microsecond=0) for r in records)
    errors = Counter(r["ts"].replace(minute=0, second=0, microsecond=0) for r in records if r["level"] == "error")
    lo, hi = min(hours), max(hours)
    series = []
    h = lo
    while h <= hi:
        series.append(h)
        h += dt.timedelta(hours=1)
    expected = []
    for i, h in enumerate(series):
        prev = [errors[p] for p in series[max(0, i - 24):i]]
        base = sum(prev) / len(prev) if prev else None
        spike = base is not None and errors[h] >= 5 and errors[h] > 3 * base
        expected.append((h, hours[h], errors[h], base, spike))
    assert spark_bag(logs.log_error_spikes(spark, data)) == bag(expected)


def test_connected_components(spark, data):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(set)
    for f in ref.flat_rows(data):
        if f[2] is not None:
            parent.setdefault(f[2], f[2])
            if f[0] is not None:
                groups[f[0]].add(f[2])
    for members in groups.values():
        members = list(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for m in parent:
        comp[find(m)].append(m)
    expected = [(m, min(ms), len(ms)) for ms in comp.values() for m in ms]
    assert spark_bag(graph.graph_connected_municipalities(spark, data)) == bag(expected)


def test_text_search_documents(spark, data):
    docs = ref.rows(data, "documents")
    query = set(ref.name_terms("thing nicht mente".lower()))
    scored = []
    for d in docs:
        if d["text"] is None:
            continue
        terms = Counter(ref.name_terms(d["text"].lower()))
        matched = [t for t in query if terms[t]]
        if matched:
            scored.append((-len(matched), -sum(terms[t] for t in matched), d["doc_id"]))
    scored.sort()
    expected = [(i + 1, doc, -m, -tf) for i, (m, tf, doc) in enumerate(scored[:10])]
    assert spark_bag(search.text_search_documents(spark, data)) == bag(expected)


def test_text_index_names(spark, data):
    names = defaultdict(set)
    for d in ref.rows(data, "agglomeration_docs"):
        if d["id"] is not None and d["nome"] is not None:
            names[("agglomeration", d["id"])].add(ref.nfc(d["nome"]).lower().strip())
    for f in ref.flat_rows(data):
        if f[2] is not None and f[3] is not None:
            names[("municipality", str(f[2]))].add(ref.nfc(f[3]).lower().strip())
    tf = Counter()
    for (kind, doc), ns in names.items():
        for n in ns:
            for t in ref.name_terms(n):
                tf[(t, kind, doc)] += 1
    assert spark_bag(search.text_index_names(spark, data)) == bag(k + (v,) for k, v in tf.items())
