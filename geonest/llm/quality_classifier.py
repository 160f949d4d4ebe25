"""Keeping documents that read like trusted text.

A Kneser-Ney model of byte n-grams is trained on all trusted texts.  It is a
table, joined in shards by n-gram.  Documents ask for probabilities in large
blocks: a block sends each of its n-grams once, however often it occurs, and
gets the model's rows for them back.  The texts travel compressed.  A document
is kept up to a limit set by the median and an upper quantile of the perplexity
that trusted texts of its language have which were held out of the training.
"""

from __future__ import annotations

import bz2
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geonest.llm.ngram_model import TEXT_BYTES, asked_ngrams, log_probabilities, text_ngrams, train
from geonest.llm.shingles import text_blocks
from geonest.operators.id_filter import split_by_ids
from geonest.operators.staging import stage
from geonest.sources.tables import read_table

ORDER = 4
QUANTILE = 0.995
# Room above the quantile, as a share of its distance from the median: few texts say little about rare ones.
MARGIN = 0.5
HELD_OUT = 4
# With fewer held-out texts a language takes twice the median of all its documents.
LEAST_HELD_OUT = 20
BLOCK_BYTES = 32_000_000
PACKED = "block long, ids array<long>, langs array<string>, sizes array<long>, texts binary, asked array<long>"


def trusted_texts(docs: DataFrame, good: DataFrame) -> DataFrame:
    """Rows of ``docs(doc_id, text)`` whose id is in ``good(doc_id)``; hardly any text is shuffled for that."""
    return split_by_ids(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), good)[0]


def perplexity(docs: DataFrame, model: DataFrame, order: int = ORDER) -> DataFrame:
    """``doc_id, lang, perplexity`` for each row of ``docs(doc_id, lang, text)``; null for a null or empty text."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, asked, kinds = TaskContext.get().partitionId() << 33, 0, np.empty(0, np.int64), None

        def row(ids, langs, sizes, texts, asked) -> pa.RecordBatch:
            columns = [[block], [ids], [langs], [sizes], [texts], [asked]]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["block", "ids", "langs", "sizes", "texts", "asked"])

        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(2), TEXT_BYTES):
                own = batch.slice(first, end - first)
                asked = np.union1d(asked, text_ngrams(data, offsets, order))
                yield row(*(own.column(i).to_pylist() for i in (0, 1)), np.diff(offsets), bz2.compress(data.tobytes()), None)
                size += len(data)
                if size > BLOCK_BYTES:
                    yield row(None, None, None, None, asked_ngrams(asked, order))
                    block, size, asked = block + 1, 0, np.empty(0, np.int64)
        if size:
            yield row(None, None, None, None, asked_ngrams(asked, order))

    def look_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        known = answers["gram"].to_numpy()
        by_gram = np.argsort(known)
        rows = tuple(c[by_gram] for c in (known, answers["log_p"].to_numpy(), answers["log_rest"].to_numpy()))
        found = []
        for sizes, packed in zip(texts["sizes"].to_pylist(), texts["texts"].to_pylist()):
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
            data = np.frombuffer(bz2.decompress(packed), dtype=np.uint8)
            grams, at = np.unique(text_ngrams(data, offsets, order), return_inverse=True)
            logs = log_probabilities(grams, order, rows)[at] if len(known) else np.full(len(data), -np.log(256))
            sums = np.diff(np.concatenate([[0], np.cumsum(logs)])[offsets])
            with np.errstate(invalid="ignore", divide="ignore"):
                found.append(np.exp(-sums / np.array(sizes)))
        score = pa.array(np.concatenate(found), from_pandas=True)
        ids, langs = (pa.array([x for own in texts[c].to_pylist() for x in own], k) for c, k in (("ids", pa.int64()), ("langs", pa.string())))
        return pa.table({"doc_id": ids, "lang": langs, "perplexity": score})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string"))
    packed = stage(rows.mapInArrow(pack, PACKED), "text-blocks")
    asked = packed.where("asked is not null").select(F.col("block").alias("asked_by"), F.explode("asked").alias("gram"))
    answers = asked.join(model, "gram").groupBy("asked_by")
    texts = packed.where("texts is not null").select("block", "ids", "langs", "sizes", "texts")
    return texts.groupBy("block").cogroup(answers).applyInArrow(look_up, "doc_id long, lang string, perplexity double")


def score(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, kept`` for each row of ``docs(doc_id, text, lang)``.

    Trusted are texts that ``labels(doc_id, quality, toxic)`` calls good and not
    toxic.  Where a language has few of them, its limit is twice the median of all
    its documents; without any trusted text all documents with text are kept.  A null or empty text
    has no perplexity and is not kept.  Each row is judged by its own text,
    also if ids repeat or are null.
    """
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    # One in HELD_OUT trusted texts has no part in the training, so that the limits fit texts that the model doesn't know.
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    model = train(trusted_texts(docs.select("doc_id", "text"), good.where(~held_out)), ORDER)
    scored = stage(perplexity(docs, model), "perplexity")
    trusted = scored.join(good.where(held_out), "doc_id", "left_semi")
    at = F.percentile_approx("perplexity", F.array(F.lit(0.5), F.lit(quantile)), F.lit(10_000))
    own = F.when(F.count("perplexity") >= LEAST_HELD_OUT, F.get(at, 1) + MARGIN * (F.get(at, 1) - F.get(at, 0)))
    limits = trusted.groupBy("lang").agg(own.alias("own"))
    medians = scored.groupBy("lang").agg(F.percentile_approx("perplexity", F.lit(0.5)).alias("median"))
    limits = medians.join(limits, medians.lang.eqNullSafe(limits.lang), "left")
    limits = stage(limits.select(medians.lang.alias("of"), F.coalesce("own", 2 * F.col("median")).alias("threshold")), "perplexity-limits")
    scored = scored.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left")
    kept = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))
    return scored.select("doc_id", "lang", "perplexity", "threshold", kept.alias("kept"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is kept."""
    return score(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
