"""Rows picked by ids equal those of plain joins, also where the filters take other ids for listed ones."""

from __future__ import annotations

import pytest

from geonest.operators import id_filter
from geonest.operators.id_filter import possible_rows, split_by_ids


@pytest.mark.parametrize("bits", [64, 1 << 25])
def test_split_equals_membership(spark, monkeypatch, bits):
    monkeypatch.setattr(id_filter, "FILTER_BITS", bits)
    keys = [None, None, -7, 0, 2**62, *range(1, 300), 5, 6]
    rows = spark.createDataFrame([(k, f"text {i}") for i, k in enumerate(keys)], "doc_id long, text string")
    listed = {-7, 5, 2**62, *range(100, 140), 1000}
    ids = spark.createDataFrame([(k,) for k in [None, 5, *listed]], "doc_id long")
    inside, outside = ([tuple(r) for r in part.collect()] for part in split_by_ids(rows, ids))
    expected = [(k, f"text {i}") for i, k in enumerate(keys)]
    assert sorted(inside) == sorted(r for r in expected if r[0] in listed)
    assert sorted(outside, key=str) == sorted((r for r in expected if r[0] not in listed), key=str)
    assert {tuple(r) for r in possible_rows(rows, ids).collect()} >= set(inside)


def test_no_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (None, "b")], "doc_id long, text string")
    inside, outside = split_by_ids(rows, rows.select("doc_id").limit(0))
    assert (inside.count(), outside.count()) == (0, 2)
    inside, outside = split_by_ids(rows.limit(0), rows.select("doc_id"))
    assert (inside.count(), outside.count()) == (0, 0)


def test_few_other_rows_pass(spark):
    """Nearly all rows are settled where they are read; only what the filter mistakes is left for a join."""
    rows = spark.range(100_000).withColumnRenamed("id", "doc_id")
    found = possible_rows(rows, rows.where("doc_id % 5 = 0"))
    assert 20_000 <= found.count() < 20_500
