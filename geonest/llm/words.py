"""Column expressions over the words of a text; all of them run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space separates words.
SPACE = r"[ \t-\r]+"


def words(text: Column) -> Column:
    """The text's words in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def settled(df: DataFrame) -> DataFrame:
    """``df`` with its columns computed here, once.

    A filter on a column is otherwise pushed down as the column's whole
    expression, which a lambda function would evaluate for every item.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def with_window_hashes(df: DataFrame, hashes: str, length: int, name: str) -> DataFrame:
    """``df`` with the hash of every window of ``length`` consecutive items of ``hashes``.

    Each pass doubles the items covered, so a window takes a few steps instead
    of one for every item.  Windows that would pass the end are left out.  Each
    pass is a column of its own, as a nested expression would be evaluated anew
    for every item.
    """
    df, covered = df.withColumn(name, F.col(hashes)), 1
    while covered < length:
        step = min(covered, length - covered)
        df = df.withColumn(name, _joined(F.col(name), step))
        covered += step
    return df


def _joined(hashes: Column, step: int) -> Column:
    """Each item hashed with the one ``step`` further on."""
    last = F.size(hashes) - step
    pairs = F.transform(F.sequence(F.lit(0), last - 1), lambda i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + step)))
    return F.when(last > 0, pairs).otherwise(F.array().cast("array<long>"))
