"""Finding licence notices in documents.

Overlapping windows of a few words run over each text.  A window's MinHash
values, one for each band, are looked up among those of the notices' windows.
The number of bands follows from the similarity at which a window should meet
its like and the probability wanted for that.  A notice that was met is then
compared exactly: the share of its shingles that stand in the passage around.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geonest.llm.decontamination import plain_words
from geonest.llm.words import settled, with_window_hashes
from geonest.operators.staging import stage
from geonest.sources.tables import read_table

# Common notices: licence identifier and wording. Case and punctuation don't matter.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
]
SHINGLE = 2
# Shingles in a window, and shingles from one window of a text to the next.
WINDOW = 3
STRIDE = 2
SIMILARITY = 0.8
PROBABILITY = 0.99
CONTAINED = 0.9


def n_bands(similarity: float = SIMILARITY, probability: float = PROBABILITY) -> int:
    """Bands of one MinHash value so that windows of this similarity share one with this probability."""
    return max(1, ceil(log(1 - probability) / log(1 - similarity) - 1e-9)) if similarity < 1 else 1


def _with_bands(df: DataFrame, stride: int, bands: int) -> DataFrame:
    """``df(s)`` with the column ``bands``: for each band the MinHash values of the windows over the shingles ``s``."""
    last = F.greatest(F.size("s") - WINDOW, F.lit(0))
    starts = F.when(F.size("s") > 0, F.sequence(F.lit(0), last, F.lit(stride))).otherwise(F.array().cast("array<int>"))

    def values(band: int) -> Column:
        # Flipping the same bits of all hashes orders them anew, as another hash function would.
        flip = F.lit((0x9E3779B97F4A7C15 * (band + 1)) % (1 << 63))
        return F.transform(starts, lambda i: F.least(*[F.get("s", i + k).bitwiseXOR(flip) for k in range(WINDOW)]))

    return df.withColumn("bands", F.array(*[values(band) for band in range(bands)]))


def _with_shingles(df: DataFrame) -> DataFrame:
    df = df.withColumn("h", F.transform(plain_words(F.col("text")), lambda w: F.xxhash64(w)))
    return with_window_hashes(df, "h", SHINGLE, "s").drop("h", "text")


def scan_notices(docs: DataFrame, notices: DataFrame, contained: float = CONTAINED, bands: int | None = None) -> DataFrame:
    """``doc_id, license, containment, position`` for each licence noticed in ``docs(doc_id, text)``.

    ``notices(license, text)`` should have five words or more each; shorter ones
    can fall between two windows.  ``containment`` is the best of all wordings
    and places, ``position`` the first word at which a window met it.  A text
    that is null or of one word has no shingle and no notice.
    """
    bands = bands or n_bands()
    known = _with_bands(_with_shingles(notices.select("license", "text")), 1, bands)
    known = settled(known).select("license", F.array_distinct("s").alias("notice"), F.explode(F.array_distinct(F.flatten("bands"))).alias("key"))
    known = stage(known, "licence-windows")
    windows = _with_bands(_with_shingles(docs.select("doc_id", "text")), STRIDE, bands)
    windows = settled(windows).select("doc_id", "s", F.explode("bands").alias("values"))
    windows = windows.select("doc_id", "s", F.posexplode("values").alias("at", "key"))
    met = windows.join(known, "key")
    at, length = F.col("at") * STRIDE, F.size("notice")
    start = F.greatest(at - length, F.lit(0))
    passage = F.slice("s", start + 1, 2 * length + WINDOW)
    share = F.size(F.array_intersect("notice", passage)) / length
    met = met.select("doc_id", "license", share.alias("containment"), at.alias("position")).where(F.col("containment") >= contained)
    return met.groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("position").alias("position"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, with the share of each notice's wording found."""
    rows = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in NOTICES])
    notices = spark.range(1).select(F.inline(rows))
    return scan_notices(read_table(spark, data_dir, "documents"), notices)
