"""Interpolated modified Kneser-Ney model of byte n-grams, as a table that Spark computes and keeps.

An n-gram is a number: its length in the top byte, its bytes below.  The table
has a row for each n-gram of the training texts, of any length up to the
model's order, so the model grows with them; no task or driver holds it whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geonest.llm.shingles import text_blocks
from geonest.operators.staging import stage

# Longest n-gram that fits below the top byte.
MOST = 7
LENGTH_AT = 56
# Bytes of text whose n-grams a task holds at once; each takes some dozens of bytes meanwhile.
TEXT_BYTES = 250_000


def text_ngrams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """The n-gram that ends at each byte of several texts; zero bytes stand before a text."""
    lengths = np.diff(offsets)
    padded = np.zeros(len(data) + (order - 1) * len(lengths), dtype=np.uint64)
    at = np.arange(len(data)) + (order - 1) * np.repeat(np.arange(1, len(lengths) + 1), lengths)
    padded[at] = data
    grams = np.full(len(data), order << LENGTH_AT, dtype=np.uint64)
    for k in range(order):
        grams |= padded[at - k] << np.uint64(8 * k)
    return grams.view(np.int64)


def _mask(length: int) -> int:
    return (1 << (8 * length)) - 1


def suffix_of(gram, order: int):
    """The n-gram (number, array or column of one length) without its first byte."""
    if isinstance(gram, Column):
        return gram.bitwiseAND(F.lit(_mask(order - 1))).bitwiseOR(F.lit((order - 1) << LENGTH_AT))
    return (gram & _mask(order - 1)) | ((order - 1) << LENGTH_AT)


def context_of(gram, order: int):
    """The n-gram without its last byte."""
    if isinstance(gram, Column):
        return F.shiftright(gram, 8).bitwiseAND(F.lit(_mask(order - 1))).bitwiseOR(F.lit((order - 1) << LENGTH_AT))
    return ((gram >> 8) & _mask(order - 1)) | ((order - 1) << LENGTH_AT)


def asked_ngrams(grams: np.ndarray, order: int) -> np.ndarray:
    """All n-grams whose rows may be needed for the probabilities of ``grams``, in order."""
    found = [grams]
    for k in range(order, 1, -1):
        found.append(np.unique(np.concatenate([suffix_of(found[-1], k), context_of(found[-1], k)])))
    return np.sort(np.concatenate([np.zeros(1, np.int64), *found]))


def train(texts: DataFrame, order: int) -> DataFrame:
    """``gram, log_p, log_rest`` from every text of ``texts(text)``.

    ``log_p`` is the log probability of the n-gram's last byte after the others
    (null if it was never found there); ``log_rest`` what the n-gram, as a
    context, leaves to bytes that never followed it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0), TEXT_BYTES):
                grams, n = np.unique(text_ngrams(data, offsets, order), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n.astype(np.int64))], ["gram", "n"])

    counted = texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = {order: stage(counted, "ngram-counts")}
    for k in range(order - 1, 0, -1):
        # Below the highest order, an n-gram counts once for each byte found before it.
        counts[k] = stage(counts[k + 1].groupBy(suffix_of(F.col("gram"), k + 1).alias("gram")).agg(F.count("*").alias("n")), "ngram-counts")
    spark = texts.sparkSession
    lower = spark.createDataFrame([(0, 1 / 256)], "gram long, p double")
    tables = []
    for k in range(1, order + 1):
        less = _discount(counts[k])
        grams = counts[k].select("gram", "n", less.alias("less"), context_of(F.col("gram"), k).alias("context"), suffix_of(F.col("gram"), k).alias("suffix"))
        contexts = stage(grams.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("less") / F.sum("n")).alias("rest")), "ngram-contexts")
        below = lower.select(F.col("gram").alias("suffix"), F.col("p").alias("below"))
        p = (F.col("n") - F.col("less")) / F.col("total") + F.col("rest") * F.col("below")
        found = stage(grams.join(contexts, "context").join(below, "suffix").select("gram", p.alias("p")), "ngram-probabilities")
        tables += [
            found.select("gram", F.log("p").cast("float").alias("log_p"), F.lit(None).cast("float").alias("log_rest")),
            contexts.select(F.col("context").alias("gram"), F.lit(None).cast("float").alias("log_p"), F.log("rest").cast("float").alias("log_rest")),
        ]
        lower = found
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table)
    return stage(rows.groupBy("gram").agg(F.max("log_p").alias("log_p"), F.max("log_rest").alias("log_rest")), "ngram-model")


def _discount(counts: DataFrame) -> Column:
    """What to take from n-grams found once, twice, and three times or more."""
    n = counts.agg(*[F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]).first()
    less = [0.5, 0.75, 0.9]
    if all(n):
        y = n[0] / (n[0] + 2 * n[1])
        less = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3)]
    return F.when(F.col("n") == 1, less[0]).when(F.col("n") == 2, less[1]).otherwise(less[2])


def log_probabilities(grams: np.ndarray, order: int, rows: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Log probabilities of ``grams``, from the model's rows ``(gram, log_p, log_rest)`` for them, sorted; NaN is null."""
    known, log_p, log_rest = rows
    total = np.zeros(len(grams))
    left = np.arange(len(grams))
    for k in range(order, 0, -1):
        at, seen = _find(known, grams)
        p = np.where(seen, log_p[at], np.nan)
        done = ~np.isnan(p)
        total[left[done]] += p[done]
        left, grams = left[~done], grams[~done]
        at, seen = _find(known, context_of(grams, k))
        total[left] += np.nan_to_num(np.where(seen, log_rest[at], 0.0))
        grams = suffix_of(grams, k)
    total[left] -= np.log(256)
    return total


def _find(known: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    return at, known[at] == grams
