"""Table specifications of the agglomeration registry.

One spec per table: column names, Spark types and, for text columns of the
keyed SQL table, the declared width in characters.  The nested document schema,
the flat ``StructType`` and the DDL of every destination are all derived from
these specs so that they never drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Nested document of the registry API: an agglomeration with its municipalities,
# each carrying its state (key "UF", upper case) and the state's region.
REGION_STRUCT = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("sigla", T.StringType()),
        T.StructField("nome", T.StringType()),
    ]
)
STATE_STRUCT = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("sigla", T.StringType()),
        T.StructField("nome", T.StringType()),
        T.StructField("regiao", REGION_STRUCT),
    ]
)
MUNICIPALITY_STRUCT = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("nome", T.StringType()),
        T.StructField("UF", STATE_STRUCT),
    ]
)
MUNICIPALITIES_TYPE = T.ArrayType(MUNICIPALITY_STRUCT)
DOCUMENT_STRUCT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("nome", T.StringType()),
        T.StructField("municipios", MUNICIPALITIES_TYPE),
    ]
)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    path: str  # dotted path inside the nested document
    width: int | None = None  # declared VARCHAR width in characters, text only


# The ten-column flat table: one row per (agglomeration, municipality element).
FLAT_COLUMNS: tuple[Column, ...] = (
    Column("aglomeracao_id", T.StringType(), "id", 10),
    Column("aglomeracao_nome", T.StringType(), "nome", 200),
    Column("municipio_id", T.IntegerType(), "m.id"),
    Column("municipio_nome", T.StringType(), "m.nome", 200),
    Column("uf_id", T.IntegerType(), "m.UF.id"),
    Column("uf_sigla", T.StringType(), "m.UF.sigla", 2),
    Column("uf_nome", T.StringType(), "m.UF.nome", 100),
    Column("regiao_id", T.IntegerType(), "m.UF.regiao.id"),
    Column("regiao_sigla", T.StringType(), "m.UF.regiao.sigla", 5),
    Column("regiao_nome", T.StringType(), "m.UF.regiao.nome", 100),
)
FLAT_NAMES: tuple[str, ...] = tuple(c.name for c in FLAT_COLUMNS)
FLAT_INT_NAMES: tuple[str, ...] = tuple(
    c.name for c in FLAT_COLUMNS if isinstance(c.dtype, T.IntegerType)
)
FLAT_TEXT_NAMES: tuple[str, ...] = tuple(
    c.name for c in FLAT_COLUMNS if isinstance(c.dtype, T.StringType)
)
FLAT_WIDTHS: dict[str, int] = {c.name: c.width for c in FLAT_COLUMNS if c.width}
FLAT_STRUCT = T.StructType([T.StructField(c.name, c.dtype) for c in FLAT_COLUMNS])

# Name of the key column of the keyed (bucketed) table.
FLAT_KEY = "aglomeracao_id"

# The offline segment table declares every field as a plain dimension.
SEGMENT_FIELD_TYPES = {T.StringType: "STRING", T.IntegerType: "INT"}


def spark_ddl_columns(columns: tuple[Column, ...] = FLAT_COLUMNS, widths: bool = False) -> str:
    """Column list for ``CREATE TABLE``; with ``widths`` text becomes ``VARCHAR(n)``."""
    parts = []
    for c in columns:
        if isinstance(c.dtype, T.StringType):
            sql_type = f"VARCHAR({c.width})" if widths and c.width else "STRING"
        else:
            sql_type = c.dtype.simpleString().upper()
        parts.append(f"`{c.name}` {sql_type}")
    return ", ".join(parts)


def segment_field_spec(columns: tuple[Column, ...] = FLAT_COLUMNS) -> list[dict]:
    """The ``{name, dataType}`` dimension list of the offline segment table."""
    return [
        {"name": c.name, "dataType": SEGMENT_FIELD_TYPES[type(c.dtype)]} for c in columns
    ]
