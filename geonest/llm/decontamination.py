"""Finding and removing benchmark passages in training documents.

Items of the benchmark are cut into windows of consecutive words.  Hashes of
their first words are a broadcast set that every position of every document is
looked up in; each hit is verified word by word over the whole window.  A benchmark beyond
``BROADCAST_WINDOWS`` windows is joined by hash instead of broadcast.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geonest.llm.words import with_window_hashes
from geonest.operators.id_filter import split_by_ids
from geonest.operators.staging import stage
from geonest.sources.tables import read_table

WINDOW = 13
BROADCAST_WINDOWS = 2_000_000
# Digits, ASCII letters and all characters beyond ASCII make up words.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def plain_words(text: Column) -> Column:
    """Words without case (of A-Z) and punctuation."""
    spaced = F.translate(
        F.coalesce(text, F.lit("")), ascii_uppercase + SEPARATORS, ascii_lowercase + " " * len(SEPARATORS)
    )
    return F.array_remove(F.split(spaced, " "), "")


def _key_words(length: int) -> int:
    """Number of a window's first words that are looked up, a power of two; the rest is verified."""
    return 1 << (length.bit_length() - 1)


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id, length, key, item_words`` for every window of ``benchmark(item_id, text)``.

    An item of fewer words than a window is one window; an item without words
    has none.
    """
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    items = items.withColumn("length", F.least(F.size("w"), F.lit(window)))
    starts = F.explode(F.sequence(F.lit(1), F.size("w") - F.col("length") + 1))
    cut = items.select("item_id", "length", "w", starts.alias("start"))
    cut = cut.select("item_id", "length", F.slice("w", F.col("start"), F.col("length")).alias("item_words")).distinct()
    cut = stage(cut.withColumn("h", _hashes(F.col("item_words"))), "item-windows")
    lengths = [r[0] for r in cut.select("length").distinct().collect()] or [window]
    keyed = [
        with_window_hashes(cut.where(F.col("length") == n), "h", _key_words(n), "k").withColumn("key", F.get("k", F.lit(0)))
        for n in lengths
    ]
    return reduce(DataFrame.unionByName, keyed).select("item_id", "length", "key", "item_words")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per ``doc_id``: ``n_words``, the hit words' ``positions`` (from 0) and the ``items`` found.

    A word is hit if it lies in any occurrence of a window.  A null text has no
    words.  Rows that repeat a ``doc_id`` are reported once, with the most
    words of any and the hits of all.
    """
    items = stage(benchmark_windows(benchmark, window), "benchmark-windows")
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    lengths = [r[0] for r in items.select("length").distinct().collect()] or [window]
    split = docs.select("doc_id", plain_words(F.col("text")).alias("w"))
    hashed = split.select("doc_id", "w", _hashes(F.col("w")).alias("h"))
    for n in lengths:
        hashed = with_window_hashes(hashed, "h", _key_words(n), f"windows_{n}")
    # The first element stands for the document itself, so that it is kept without a hit.
    kinds = [F.struct(F.lit(0).alias("l"), F.array(F.lit(0).cast("long")).alias("keys"))]
    kinds += [F.struct(F.lit(n).alias("l"), F.col(f"windows_{n}").alias("keys")) for n in lengths]
    looked_up = hashed.select("doc_id", "w", F.explode(F.array(*kinds)).alias("kind"))
    looked_up = looked_up.select("doc_id", "w", F.col("kind.l").alias("l"), F.posexplode("kind.keys").alias("at", "k"))
    same = (F.col("k") == F.col("key")) & (F.col("l") == F.col("length"))
    verified = F.slice("w", F.col("at") + 1, F.col("l")) == F.col("item_words")
    hits = looked_up.join(items, same, "left").where((F.col("l") == 0) | verified)
    hits = hits.select("doc_id", F.when(F.col("l") == 0, F.size("w")).alias("n"), "l", "at", "item_id", "length")
    hit = F.when(F.col("length").isNotNull(), F.struct("at", "l"))
    found = hits.groupBy("doc_id").agg(
        F.max("n").cast("long").alias("n_words"), F.collect_set(hit).alias("spans"), F.collect_set("item_id").alias("items")
    )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["l"] - 1)))
    return found.select("doc_id", "n_words", F.array_sort(F.array_distinct(covered)).alias("positions"), "items")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words are hit."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the contaminated documents."""
    found = contamination(docs, benchmark, window)
    bad = found.where(is_contaminated(F.size("positions"), F.col("n_words"))).select("doc_id")
    return split_by_ids(docs, bad)[1]


def without_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every hit word cut out of the text, and the rest unchanged."""
    found = contamination(docs, benchmark, window).where(F.size("positions") > 0)
    hit = stage(found.select(F.col("doc_id").alias("hit_id"), "positions"), "hit-words")
    joined = docs.join(hit, docs.doc_id == F.col("hit_id"), "left")
    # Each piece is a word with the separators before it; the separators after the last word remain.
    word = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
    pieces = F.regexp_extract_all("text", F.lit(rf"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*{word}"), F.lit(0))
    kept = F.array_join(F.filter(pieces, lambda p, i: ~F.array_contains("positions", i)), "")
    rest = F.regexp_extract("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*$", 0)
    text = F.when(F.col("positions").isNull(), F.col("text")).otherwise(F.concat(kept, rest))
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document, and whether it counts as contaminated."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.size("positions").cast("long")
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )
