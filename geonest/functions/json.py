"""JSON expressions: strict typing checks over VARIANT values, and encoding.

A body is parsed once with ``try_parse_json`` into a VARIANT.  The variant keeps
the JSON type of every value, which Spark's schema-bound JSON reader does not
(it silently accepts ``"7"`` or nulls ``3000000000`` in an integer field).  So
validation asks the variant for the real JSON type of each declared integer,
and binding casts the same variant to the declared struct.  Both stay in the
JVM: no Python touches a body.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


# A VARIANT holds no text longer than this many bytes for certain.
VARIANT_BYTES = 16 * 1024 * 1024


def parse(text: Column) -> Column:
    """The text parsed to a VARIANT, or null when it is not valid JSON.

    An object that repeats a key keeps the key's last value, for which the
    session's setting for VARIANT parsing is switched on.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text)


def fits_variant(text: Column) -> Column:
    return F.octet_length(text) <= VARIANT_BYTES


def elements(text: Column, parsed: Column) -> Column:
    """The elements of a JSON array as VARIANTs; null when the text is no array.

    ``parsed`` is the VARIANT of a text that fits into one.  A larger text is
    read element by element.
    """
    return F.when(~fits_variant(text), F.from_json(text, "array<variant>")).otherwise(F.try_variant_get(parsed, "$", "array<variant>"))


def get(v: Column, path: str, type_: str = "variant") -> Column:
    """``try_variant_get``: the value at ``path`` cast to ``type_``, null when absent or mismatched."""
    return F.try_variant_get(v, path, type_)


def json_kind(v: Column) -> Column:
    """The JSON kind of a variant: OBJECT, ARRAY, STRING, BIGINT, DECIMAL, DOUBLE, BOOLEAN or VOID."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_object(v: Column) -> Column:
    return v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")


def is_array(v: Column) -> Column:
    return v.isNotNull() & F.schema_of_variant(v).startswith("ARRAY")


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def is_present(v: Column) -> Column:
    """The key exists and holds something other than JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def is_integer(v: Column, lo: int | None = None, hi: int | None = None) -> Column:
    """A JSON integer (not a quoted number, not a fraction) within [lo, hi]."""
    ok = v.isNotNull() & (F.schema_of_variant(v) == "BIGINT")
    if lo is not None or hi is not None:
        as_long = F.try_variant_get(v, "$", "bigint")
        if lo is not None:
            ok = ok & (as_long >= F.lit(lo))
        if hi is not None:
            ok = ok & (as_long <= F.lit(hi))
    return ok


def is_int32(v: Column) -> Column:
    return is_integer(v, INT32_MIN, INT32_MAX)


def bad_int32(v: Column) -> Column:
    """A present, non-null value that is not a 32-bit JSON integer."""
    return is_present(v) & ~is_int32(v)


def is_string(v: Column) -> Column:
    return v.isNotNull() & (F.schema_of_variant(v) == "STRING")


def is_number(v: Column) -> Column:
    return v.isNotNull() & F.schema_of_variant(v).rlike(r"^(BIGINT|DECIMAL|DOUBLE|FLOAT)")


def array_or_empty(v: Column, path: str = "$") -> Column:
    """The array at ``path`` as ``array<variant>``; empty when missing or not an array."""
    return F.coalesce(F.try_variant_get(v, path, "array<variant>"), F.array().cast("array<variant>"))


def fields_of(v: Column, names) -> Column:
    """The named top-level fields of a JSON object as a struct of VARIANTs, in one walk.

    A missing key gives a null field, a JSON null a VARIANT null; keys match
    case-sensitively.  Null when ``v`` is not an object.
    """
    struct_type = "struct<" + ",".join(f"`{n}`:variant" for n in names) + ">"
    return F.try_variant_get(v, "$", struct_type)


def object_keys(v: Column) -> Column:
    """Keys of a JSON object (null when ``v`` is not an object)."""
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))


def encode_row(cols: Iterable[str]) -> Column:
    """One JSON object per row with exactly ``cols``; nulls written as ``null``."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def ddl(dtype: T.DataType) -> str:
    """A type as the DDL string ``try_variant_get`` takes."""
    return dtype.simpleString()


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` behind a one-row-per-row generator, so its columns are computed once.

    Catalyst pushes a filter below a projection by inlining the projected
    expressions into the condition; for a parse (a VARIANT or CSV parse
    referenced by many fields) that evaluates the parse again for every
    reference.  A filter cannot move below a generator whose output it reads,
    so later filters on parsed fields see the computed values.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
