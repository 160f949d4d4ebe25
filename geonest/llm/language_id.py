"""Predicting the language of whole texts with a byte network trained on labelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geonest.llm.byte_network import WINDOW, ByteNetwork
from geonest.sources.tables import read_table

# The network is fitted on about this many texts of each language, and on three places of each.
TEXTS_PER_LANGUAGE = 1500
PLACES = 3
UNKNOWN = "und"


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork | None:
    """A network for the languages of ``labelled(text, lang)``; None without labelled text.

    Texts are chosen by their hash.  Rows without a text, a letter or a language
    are left out.
    """
    usable = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("text", "lang")
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts_per_language / n))])
    chosen = usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20))
    room = F.greatest(F.length("text") - WINDOW, F.lit(0))
    places = [F.substring("text", (room * k / (PLACES - 1)).cast("int") + 1, F.lit(WINDOW)) for k in range(PLACES)]
    rows = chosen.select("lang", F.explode(F.array_distinct(F.array(*places))).alias("text")).orderBy("lang", "text").toPandas()
    network = ByteNetwork(sorted(counts))
    labels = rows["lang"].map({lang: i for i, lang in enumerate(network.classes)}).to_numpy()
    network.fit([t.encode() for t in rows["text"]], labels)
    return network


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs(doc_id, text)``.

    A text that is null or has no letter is ``und``, with score 0, and so is
    every text if there is no network.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).to_pylist()
            known = [i for i, t in enumerate(texts) if t is not None and shared.value is not None]
            names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            if known:
                chosen, scores[known] = shared.value.predict([texts[i] for i in known])
                names[known] = np.array(shared.value.classes, dtype=object)[chosen]
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    lettered = docs.select(F.col("doc_id").cast("long"), F.when(has_letter(F.col("text")), F.col("text")).alias("text"))
    return lettered.mapInArrow(apply, "doc_id long, lang_pred string, score double")


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 4 == 2


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    network = train(docs.where(~_held_out(F.col("doc_id"))))
    return predict(docs, network).select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
