"""Text normalisation and tokenisation expressions.

Spark SQL has no Unicode normalisation function, so NFC is a vectorised pandas
UDF (Arrow batches, one ``str.normalize`` call per batch).  Callers apply it to
*distinct* values after a partial aggregation wherever they can, which keeps the
Python step to a small fraction of the rows.  Everything else (trimming, case
folding, white-space collapsing, tokenising) is a built-in JVM expression.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space, as Unicode defines it: ASCII space, tab and line breaks, the
# information separators U+001C..U+001F, NEXT LINE U+0085 and the space,
# line and paragraph separators (category Z).
WHITESPACE_CLASS = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"
# A term is a maximal run of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each value; nulls stay null."""
    return s.str.normalize("NFC")


@F.pandas_udf(T.BooleanType())
def is_nfc(s: pd.Series) -> pd.Series:
    """True when the value is already in NFC form; null for null."""
    normalised = s.str.normalize("NFC")
    out = normalised == s
    return out.where(s.notna(), None)


def trim_ws(col: Column) -> Column:
    """Remove white space at both ends (Unicode-aware, unlike SQL ``trim``)."""
    return F.regexp_replace(col, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def collapse_ws(col: Column) -> Column:
    """Replace each inner run of white space by one space."""
    return F.regexp_replace(col, rf"{WHITESPACE_CLASS}+", " ")


def is_untrimmed(col: Column) -> Column:
    """True when the value has white space at either end."""
    return col.rlike(rf"^{WHITESPACE_CLASS}|{WHITESPACE_CLASS}$")


def terms(col: Column) -> Column:
    """Array of terms (maximal runs of letters and digits) of a lower-cased text."""
    return F.regexp_extract_all(F.lower(col), F.lit(TERM_PATTERN), 0)


def char_length(col: Column) -> Column:
    """Length in Unicode code points (Spark's ``char_length``)."""
    return F.char_length(col)
