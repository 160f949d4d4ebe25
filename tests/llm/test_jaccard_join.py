"""The n-gram Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet as pq
import pytest

from geonest.llm.jaccard_join import _portions, near_duplicate_groups, pack_keys, sets_that_meet
from geonest.llm.prefix_tree import PrefixTree
from geonest.llm.shingles import shingle_sets
from geonest.operators.staging import stage
from geonest.session import run_dir

SCHEMA = "doc_id long, text string, lang string, n_shingles int, component_id string"


def grams(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def expected(rows, n, percent):
    sets = [grams(text, n) for _, text in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                group[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted((doc_id, len(sets[i]), least[root(i)]) for i, (doc_id, _) in enumerate(rows))


def made_up_rows(seed):
    """Families of edited copies, a passage that many texts share, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=12))
    texts = ["", None, " \t\n", "One", "one", "a b", "A  b", "É b", "é b", "x " * 50, "long " + "y z " * 3000]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([4, 12, 40, 150]))
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy) + (f"\n{passage}" if rng.random() < 0.5 else ""))
    rng.shuffle(texts)
    return list(enumerate(texts, start=5))


@pytest.mark.parametrize("words,percent,largest,share", [(3, 90, 4000, None), (5, 80, 4000, 0.2), (2, 80, 4, None)])
def test_groups_equal_brute_force(spark, words, percent, largest, share):
    rows = made_up_rows(words)
    docs = spark.createDataFrame([(i, t, None, 1, "x") for i, t in rows], SCHEMA).repartition(3)
    found = near_duplicate_groups(docs, words, percent, share, largest)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, words, percent)


def test_no_rows_and_rows_without_id(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b c", None, 1, "x"), (1, "a b c", None, 1, "x"), (1, "d e f", None, 1, "x")], SCHEMA)
    found = near_duplicate_groups(rows, 3).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (1, 1), (1, 1)]


def test_shingles_do_not_cross_texts():
    texts = pa.array(["a b", "c", None, "", "a b c", "b c", " c "])
    sets = [tuple(s) for s in shingle_sets(texts, 1)]
    assert [len(s) for s in sets] == [2, 1, 0, 0, 3, 2, 1]
    assert sets[1] == sets[6] and set(sets[0]) < set(sets[4])


def test_tree_finds_all_similar_sets():
    rng = np.random.default_rng(3)
    for _ in range(60):
        base = rng.integers(0, 40, 30)
        sets = {}
        for _ in range(12):
            copy = base[: rng.integers(1, 31)].copy()
            copy[rng.integers(0, len(copy), 2)] = rng.integers(0, 99, 2)
            found = np.unique(copy).astype(np.uint64)
            sets[found.tobytes()] = found
        sets = list(sets.values())
        tree = PrefixTree(sets)
        for i, a in enumerate(sets):
            near = {j for j, b in enumerate(sets) if 100 * len(np.intersect1d(a, b)) >= 70 * len(np.union1d(a, b))}
            assert set(tree.similar(i, 70).tolist()) == near


def test_packed_keys_are_small_and_find_all_that_meet():
    rng = np.random.default_rng(5)
    sets = [rng.integers(0, 1 << 64, 100, dtype=np.uint64) for _ in range(400)]
    for i in range(0, 300, 3):
        sets[i + 1][7] = sets[i][3]
    packs = [pack_keys(sets[:150], 1000, 9), pack_keys(sets[150:], 1150, 9)]
    assert sum(len(p) for pack in packs for p in pack["packed"].to_pylist()) == 8 * 400 * 100
    table = pa.Table.from_batches(packs)
    links = set()
    for slot in range(9):
        own = sets_that_meet(table.filter(pa.compute.equal(table["slot"], slot)))
        links |= {(r["a"], r["b"]) for r in own.to_pylist()}
    assert links == {(1000 + i + 1, 1000 + i) for i in range(0, 300, 3)}


def test_large_family_is_split_before_sets_are_compared(spark):
    rng = np.random.default_rng(7)
    sets = [np.unique(rng.integers(0, 1 << 63, 300, dtype=np.uint64)) for _ in range(60)]
    # Each set has a copy with a few other elements; nothing else is alike, though all are in one family.
    sets += [np.unique(np.concatenate([s[12:], rng.integers(0, 1 << 63, 10, dtype=np.uint64)])) for s in sets]
    rows = [(i, 0, s.view(np.int64).tolist()) for i, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "set_id long, family long, elements array<long>")
    grouped, _ = _portions(table, 80, 10)
    portions = {}
    for row in grouped.select("set_id", "family", "i", "j").collect():
        portions.setdefault((row.family, row.i, row.j), set()).add(row.set_id)
    # The pair of the set that all are compared with first is found there.
    assert len(portions) >= 59 and all(len(p) == 2 and max(p) - min(p) == 60 for p in portions.values())


def test_keys_and_sets_are_gone_when_groups_are_known(spark):
    docs = spark.createDataFrame([(i, f"a b c d e {i // 2}") for i in range(8)], "doc_id long, text string")
    runs = Path(run_dir(spark, "x").removeprefix("file:")).parent
    before = set(runs.glob("*"))
    found = near_duplicate_groups(docs, 3)
    left = [path.name for path in set(runs.glob("*")) - before]
    assert left and not [name for name in left if name.startswith(("shingle-", "family-sets"))]
    assert sorted(r.component_id for r in found.collect()) == [0, 0, 2, 2, 4, 4, 6, 6]


def test_staged_tables_use_zstandard(spark):
    folder = run_dir(spark, "codec")
    stage(spark.range(5), "codec", folder)
    file = next(Path(folder.removeprefix("file:")).glob("*.parquet"))
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
