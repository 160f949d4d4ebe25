"""Perplexity under the n-gram model against plain Python; most texts are made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from geonest.llm.ngram_model import train
from geonest.llm.quality_classifier import perplexity, score, trusted_texts

SCHEMA = "doc_id long, text string, lang string, perplexity string, gram int"


def expected_perplexity(trained, text, order):
    """Interpolated modified Kneser-Ney, computed for one byte at a time."""
    start = b"\0" * (order - 1)
    counts = {order: Counter()}
    for t in trained:
        data = start + t.encode()
        counts[order].update(data[i : i + order] for i in range(len(data) - order + 1))
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(gram[1:] for gram in counts[k + 1])
    tables = {}
    for k, found in counts.items():
        n = [sum(c == i for c in found.values()) for i in (1, 2, 3, 4)]
        less = [0.5, 0.75, 0.9]
        if all(n):
            y = n[0] / (n[0] + 2 * n[1])
            less = [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.05), i - 0.05) for i in (1, 2, 3)]
        total, taken = defaultdict(int), defaultdict(float)
        for gram, c in found.items():
            total[gram[:-1]] += c
            taken[gram[:-1]] += less[min(c, 3) - 1]
        tables[k] = found, less, total, taken

    def p(gram):
        if not gram:
            return 1 / 256
        found, less, total, taken = tables[len(gram)]
        context = gram[:-1]
        if context not in total:
            return p(gram[1:])
        c = found[gram]
        own = (c - less[min(c, 3) - 1]) / total[context] if c else 0
        return own + taken[context] / total[context] * p(gram[1:])

    data = start + text.encode()
    return math.exp(-sum(math.log(p(data[i : i + order])) for i in range(len(data) - order + 1)) / len(text.encode()))


@pytest.mark.parametrize("order", [1, 3, 5])
def test_perplexity_equals_plain_python(spark, order):
    rng = random.Random(order)
    words = ["the", "éa", "on", "tion", "in", "was"]
    trained = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(15)]
    texts = ["a", "the on", "ZZZ ###", "é", "tion " * 50, None, "", trained[0], "the on"]
    model = train(spark.createDataFrame([(t,) for t in trained], "text string").repartition(3), order)
    docs = spark.createDataFrame([(i if i else None, t, "xx", "y", 1) for i, t in enumerate(texts)], SCHEMA).repartition(2)
    found = {r.doc_id or 0: r.perplexity for r in perplexity(docs, model, order).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        if text:
            assert found[i] == pytest.approx(expected_perplexity(trained, text, order), rel=1e-4)
        else:
            assert found[i] is None


def test_only_trusted_texts_train(spark):
    docs = spark.createDataFrame([(i, f"text {i}", None, "", 1) for i in range(3000)] + [(None, "none", None, "", 1)], SCHEMA)
    good = spark.createDataFrame([(i,) for i in range(0, 4000, 7)], "doc_id long")
    found = trusted_texts(docs, good)
    assert sorted(r.doc_id for r in found.collect()) == list(range(0, 3000, 7))


def test_documents_without_trusted_text(spark):
    docs = spark.createDataFrame([(1, "a b", None, "", 1), (1, None, "x", "", 1), (2, "", "x", "", 1)], SCHEMA)
    labels = spark.createDataFrame([(9, 1, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    assert sorted(r.kept for r in score(docs, labels).collect()) == [False, False, True]
    assert score(docs.limit(0), labels).count() == 0


def test_held_out_labels(spark, mid_dir):
    """Good documents that had no part in training stay; those of junk go."""
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    half = labels.where("doc_id % 2 = 0")
    found = score(docs, half).join(labels.where("doc_id % 2 = 1"), "doc_id")
    shares = found.groupBy("quality", "toxic").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {(r.quality, r.toxic): r.kept for r in shares}
    assert kept[1, 0] > 0.95
    assert kept[0, 0] < 0.35
