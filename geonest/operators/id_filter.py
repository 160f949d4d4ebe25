"""Picking rows of a wide table by a list of ids, without shuffling the table.

Two bit filters of fixed size go to where the rows are read.  The first marks
the ids of the list.  It also lets some others pass; the second marks those.
Only rows that both mark are joined with the list, and they are few however
many rows and ids there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geonest.operators.staging import stage

# Bits of a filter: 4 MB, in maps of the size that Spark's bitmap functions have.
FILTER_BITS = 1 << 25
BITMAP_BITS = 32_768


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(FILTER_BITS)) + 1


def _bitmaps(ids: DataFrame, key: str) -> DataFrame:
    """``map_no, bits``: the filter that marks ``ids``."""
    at = _place(key)
    bits = F.call_function("bitmap_construct_agg", F.call_function("bitmap_bit_position", at))
    return ids.groupBy(F.call_function("bitmap_bucket_number", at).alias("map_no")).agg(bits.alias("bits"))


def _marked(rows: DataFrame, key: str, maps: DataFrame, name: str) -> DataFrame:
    """``rows`` with the column ``name``: whether the filter marks the row's id; never for null."""
    at = F.call_function("bitmap_bit_position", _place(key))
    found = rows.join(F.broadcast(maps), F.call_function("bitmap_bucket_number", _place(key)) == F.col("map_no"), "left")
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.getbit(byte, (at % 8).cast("int")) == 1
    return found.withColumn(name, F.coalesce(bit & F.col(key).isNotNull(), F.lit(False))).drop("map_no", "bits")


def possible_rows(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """All rows whose ``key`` is in ``ids``, and few others: for use before a join with ``ids``."""
    return _marked(rows, key, stage(_bitmaps(ids, key), "id-filter"), "_listed").where("_listed").drop("_listed")


def split_by_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` is in the column ``key`` of ``ids``, and all other rows, among them those without a key."""
    ids = stage(ids.select(F.col(key).cast("long")).where(F.col(key).isNotNull()).distinct(), "listed-ids")
    listed = stage(_bitmaps(ids, key), "id-filter")
    others = _marked(rows.select(key), key, listed, "_listed").where("_listed").join(ids, key, "left_anti")
    unsure = stage(_bitmaps(others, key), "id-filter")
    marked = _marked(_marked(rows, key, listed, "_listed"), key, unsure, "_unsure")
    both = marked.where("_listed and _unsure")
    inside = marked.where("_listed and not _unsure").unionByName(both.join(ids, key, "left_semi"))
    outside = marked.where("not _listed").unionByName(both.join(ids, key, "left_anti"))
    return inside.select(*rows.columns), outside.select(*rows.columns)
