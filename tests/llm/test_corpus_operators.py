"""Corpus operators against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import io
import os
import random
import re
import zlib

import numpy as np
import pytest

from geonest.llm import decontamination, language_id, license_scan, line_dedup, plane_files, quality_classifier
from geonest.llm import quality_rules, sharding, source_mixing, token_output

SCHEMA = "doc_id long, text string, lang string, source string, n_words int"
RNG = random.Random(5)
WORDS = [f"w{i}" for i in range(60)]
PASSAGE = " ".join(RNG.choices(WORDS, k=20))
TEXTS = [None, "", " \n\t", "One", "É a", "a b c " * 40, f"x y {PASSAGE}. End", PASSAGE.upper(), "## $$ %%\n## $$ %%\n\n"]
TEXTS += [" ".join(RNG.choices(WORDS, k=n)) for n in (5, 30, 200, 5000)] + [f"{PASSAGE}\n{PASSAGE}"] * 2
ROWS = [(i, t, RNG.choice(["en", "fr", None]), RNG.choice(["s1", "s2", "S3", None]), 1) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(2)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_rule_counts(docs, empty):
    found = {r.doc_id: r for r in quality_rules.measure(docs).collect()}
    for doc_id, text, *_ in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if len(words) < 1000 else set()
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\f\r")]
        row = found[doc_id]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
    assert quality_rules.measure(empty).count() == 0


def test_binomial_tail_is_exact(spark):
    from math import comb

    from pyspark.sql import functions as F

    cases = [(10, 0), (50, 3), (400, 20)]
    rows = spark.createDataFrame(cases, "n long, k long")
    for row in rows.select("n", "k", quality_rules.binomial_tail(F.col("n"), F.col("k"), 0.05).alias("p")).collect():
        exact = sum(comb(row.n, i) * 0.05**i * 0.95 ** (row.n - i) for i in range(row.k + 1))
        assert row.p == pytest.approx(exact, rel=1e-9)


def test_strata_with_few_labels_get_rules(spark):
    # Of 100 words with 500 characters: bad documents have symbols or long repeats, and in "b" good ones repeat as well.
    rows, labels = [], []
    for stratum, n_good in [("a", 240), ("b", 240), (None, 240), ("few", 50)]:
        made = [(1, 0, 20 if stratum == "b" and i % 10 == 0 else 0) for i in range(n_good)] + [(0, 60, 0)] * 10 + [(0, 0, 25)] * 5
        for quality, symbols, repeats in made:
            labels.append((len(rows), quality))
            rows.append((len(rows), stratum, 100, 500, symbols, repeats, 0))
    schema = "doc_id long, stratum string, n_words long, word_chars long, n_symbols long, n_repeat_words long, n_shouts long"
    found = quality_rules.safe_cutoffs(spark.createDataFrame(rows, schema), spark.createDataFrame(labels, "doc_id long, quality int"))
    both = {"symbol_share": 0.1, "repeat_share": 0.2}
    expected = {(s, rule, cutoff) for s in ("a", None) for rule, cutoff in both.items()} | {("b", "symbol_share", 0.1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_benchmark_hits(spark, docs, empty):
    items = [(1, PASSAGE), (2, "One"), (3, None), (4, "..."), (5, PASSAGE + " more"), (6, "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    found = {r.doc_id: r for r in decontamination.contamination(docs, benchmark).collect()}
    for doc_id, text, *_ in ROWS:
        words, hit, seen = plain(text), set(), set()
        for item, item_text in items:
            own = plain(item_text)
            n = min(13, len(own))
            windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
            for i in range(len(words) - n + 1) if n else []:
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    seen.add(item)
        row = found[doc_id]
        assert (row.n_words, row.positions, set(row.items)) == (len(words), sorted(hit), seen)
    assert decontamination.contamination(empty, benchmark).count() == 0
    cut = {r.doc_id: r.text for r in decontamination.without_benchmark_words(docs, benchmark).collect()}
    assert cut[6] == "x y. End" and cut[0] is None


def test_mix_reaches_targets(spark, empty):
    rows = [(i, "w " * RNG.randint(0, 30), None, RNG.choice(["a", "b", "b", "b", "b", "c", None]), 1) for i in range(600)]
    mixed = source_mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    size = {i: len(t.split()) for i, t, *_ in rows}
    source = {i: s for i, _, _, s, _ in rows}
    assert len(mixed) == 600 and all(r.size == size[r.doc_id] and 0 <= r.copies <= 2 for r in mixed)
    names = ["a", "b", "c", None]
    own = {s: sum(n for i, n in size.items() if source[i] == s) for s in names}
    weight, target, left = dict(zip(names, [5, 2, 1, 5])), dict.fromkeys(names, 0.0), 1.5 * sum(own.values())
    while left > 1e-6:
        open_names = [s for s in names if target[s] < 2 * own[s] - 1e-9]
        total = sum(weight[s] for s in open_names)
        given = {s: min(2 * own[s] - target[s], left * weight[s] / total) for s in open_names}
        left -= sum(given.values())
        for s, n in given.items():
            target[s] += n
    for s in names:
        taken = [r for r in mixed if source[r.doc_id] == s]
        assert taken[0].target == pytest.approx(target[s], abs=1e-3)
        assert abs(sum(r.size * r.copies for r in taken) - target[s]) <= 30
    assert source_mixing.mix_sources(empty).count() == 0


def test_few_documents_move_when_a_shard_goes():
    shards = [f"s{i}" for i in range(10)]
    before, after = sharding.slot_owners(shards, 1009), sharding.slot_owners(shards[:-1], 1009)
    assert max(map(before.count, range(10))) - min(map(before.count, range(10))) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.2 * 1009


def test_every_row_is_placed(docs):
    from pyspark.sql import functions as F

    assert sharding.place(docs, F.col("source"), ["a", "b"], 101).groupBy("source").agg(F.count_distinct("shard")).where("`count(DISTINCT shard)` > 1").count() == 0


def test_licence_notices(spark, empty):
    notices = spark.createDataFrame(license_scan.NOTICES, "license string, text string")
    filler = " ".join(RNG.choices(WORDS, k=25))
    rows = [(i, f"{filler[: 7 * i]} {text.upper()}; {filler}", None, None, 1) for i, (_, text) in enumerate(license_scan.NOTICES)]
    found = license_scan.scan_notices(spark.createDataFrame(rows + [(99, filler, None, None, 1), (98, None, None, None, 1)], SCHEMA), notices)
    assert {(r.doc_id, r.license) for r in found.collect()} == {(i, name) for i, (name, _) in enumerate(license_scan.NOTICES)}
    assert license_scan.scan_notices(empty, notices).count() == 0


def test_repeated_passages_go_once(spark, empty):
    shared = [f"shared line {i}" for i in range(30)]
    rows = [(i, "\n".join([f"own {i} {k}" for k in range(i)] + shared + [f"end {i}"]), None, None, 1) for i in range(1, 5)]
    rows += [(9, None, None, None, 1), (10, "", None, None, 1)]
    found = {r.doc_id: r for r in line_dedup.without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].text == rows[0][1] and found[9].text is None and found[10].text == ""
    for i in (2, 3, 4):
        assert found[i].text.split("\n") == [f"own {i} {k}" for k in range(i)] + [f"end {i}"]
        assert found[i].removed_lines == 30
    assert line_dedup.without_repeated_passages(empty).count() == 0


def test_short_passages_go_between_any_neighbours(spark):
    passages = {n: [f"passage {n} line {k}" for k in range(n)] for n in range(2, 7)}
    texts, expected = [], []
    for i in range(4):
        own = [f"own {i} {n}" for n in range(2, 8)]
        texts.append("\n".join(x for n in passages for x in [own[n - 2], *passages[n]]) + f"\n{own[5]}")
        expected.append(texts[0] if i == 0 else "\n".join(own))
    # Single lines stay, with blank ones beside them too; a passage keeps the blank lines within.
    texts += ["one\n\n\nq\n\nr", "one\n\n\ntwo", "q\n\nr\n\n\nthree", "a\na\na", "b\nc\nb\nc\nd"]
    expected += [texts[4], texts[5], "\n\nthree", "a\na\na", "b\nc\nd"]
    found = line_dedup.without_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.text for r in found.orderBy("doc_id").collect()] == expected


@pytest.mark.parametrize("bits", [False, True])
def test_plane_files_round_trip(bits):
    rng = np.random.default_rng(2)
    rows = [(None if i == 3 else i - 5, rng.integers(0, 1 << 32, n, dtype=np.uint32).tobytes()) for i, n in enumerate([0, 1, 7, 300_000, 0, 9])]
    file = io.BytesIO()
    writer = plane_files.PlaneWriter(file, bits)
    for doc_id, ids in rows:
        writer.add(doc_id, ids)
    writer.close()
    assert list(plane_files.PlaneReader(file).documents()) == rows


def test_token_ids_equal_the_tokenizer(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_output.TOKENIZER_FILE))
    found, start = {r.doc_id: r for r in token_output.token_digest(docs).collect()}, 0
    for doc_id, text, *_ in ROWS:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        assert tuple(found[doc_id])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_output.token_digest(empty).count() == 0


def test_word_ids_equal_those_of_the_whole_text():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_output.TOKENIZER_FILE))
    letters = [chr(c) for c in range(0x300) if chr(c).isalpha()]
    texts = ["İstanbul", "in İSTANBUL, İ.", *[f"a{x}b {x}!" for x in letters]]
    texts += [f"a{chr(c)}b {chr(c)} c" for c in range(0x3001) if chr(c).isspace()]
    found = token_output.WordEncoder(tokenizer.to_str())(texts)
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_languages_of_held_out_texts(spark, empty):
    vocabulary = {"aa": "the of and that with", "bb": "der die und nicht für", "cc": "él los que año con"}
    rows = [(i, " ".join(RNG.choices(vocabulary[k].split(), k=40)), k, None, 1) for i in range(90) for k in [list(vocabulary)[i % 3]]]
    network = language_id.train(spark.createDataFrame(rows[:60], SCHEMA))
    tested = spark.createDataFrame(rows[60:] + [(900, None, None, None, 1), (901, "12 !", None, None, 1)], SCHEMA)
    found = {r.doc_id: r.lang_pred for r in language_id.predict(tested, network).collect()}
    assert found.pop(900) == found.pop(901) == "und"
    assert sum(found[i] == lang for i, _, lang, *_ in rows[60:]) >= 28
    assert language_id.train(empty) is None


def test_perplexity_tells_noise_from_trusted_text(spark, empty):
    rows = [(i, " ".join(RNG.choices(["reading", "the", "open", "letter", "again"], k=60)), "en", None, 1) for i in range(60)]
    noise = [(i, "".join(RNG.choices("#$%&QXZ09<>", k=300)), "en", None, 1) for i in range(60, 70)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    found = quality_classifier.score(spark.createDataFrame(rows + noise + [(99, None, None, None, 1)], SCHEMA), labels).collect()
    kept = {r.doc_id for r in found if r.kept}
    assert len(found) == 71 and len(kept & set(range(60))) >= 55 and not kept & {*range(60, 70), 99}
    assert quality_classifier.score(empty, labels).count() == 0
