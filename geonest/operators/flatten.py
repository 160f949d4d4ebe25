"""Flattening nested agglomeration documents, and the inverse nesting.

Flattening is one ``Generate`` (explode) and one ``Project``: narrow, no shuffle,
fully inside whole-stage code generation.  The path-to-name mapping comes from
``schema.FLAT_COLUMNS``.

Semantics kept from the registry loader:

* inner mode: a null, empty or missing ``municipios`` list yields no row;
* a null *element* yields one row with null municipality, state and region;
* a null ``UF`` or ``UF.regiao`` nulls the columns below it and keeps the row;
* repeated elements give repeated rows; text is passed through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geonest.schema import FLAT_COLUMNS, FLAT_NAMES


def flat_projection(element: str = "m") -> list[Column]:
    """The ten flat columns read from a document row holding an exploded element."""
    cols = []
    for c in FLAT_COLUMNS:
        path = c.path if not c.path.startswith("m.") else element + c.path[1:]
        cols.append(F.col(path).cast(c.dtype).alias(c.name))
    return cols


def flatten(
    docs: DataFrame,
    keep: Sequence[str] = (),
    outer: bool = False,
    array_col: str = "municipios",
) -> DataFrame:
    """One row per element of ``array_col``, with the ten flat columns.

    ``keep`` names parent columns carried to every output row (for example
    ``extracted_at``).  ``outer=True`` keeps a parent with a null or empty list
    as one row whose element columns are null.
    """
    gen = F.explode_outer if outer else F.explode
    exploded = docs.select(
        F.col("id"), F.col("nome"), *[F.col(k) for k in keep], gen(array_col).alias("m")
    )
    return exploded.select(*flat_projection("m"), *[F.col(k) for k in keep])


def municipality_element(prefix: str = "") -> Column:
    """A nested municipality element built from flat columns (structs always present)."""
    p = prefix
    return F.struct(
        F.col(f"{p}municipio_id").alias("id"),
        F.col(f"{p}municipio_nome").alias("nome"),
        F.struct(
            F.col(f"{p}uf_id").alias("id"),
            F.col(f"{p}uf_sigla").alias("sigla"),
            F.col(f"{p}uf_nome").alias("nome"),
            F.struct(
                F.col(f"{p}regiao_id").alias("id"),
                F.col(f"{p}regiao_sigla").alias("sigla"),
                F.col(f"{p}regiao_nome").alias("nome"),
            ).alias("regiao"),
        ).alias("UF"),
    )


def nest(flat: DataFrame) -> DataFrame:
    """Rebuild nested documents: one row per (aglomeracao_id, aglomeracao_nome).

    Grouping keys compare nulls as equal (``groupBy`` semantics).  Each flat row
    becomes one element, repeats kept.  The list of one agglomeration is built
    in one group by definition of the output; partial aggregation combines the
    elements map-side before the shuffle.
    """
    grouped = flat.groupBy("aglomeracao_id", "aglomeracao_nome").agg(
        F.collect_list(municipality_element()).alias("municipios")
    )
    return grouped.select(
        F.col("aglomeracao_id").alias("id"),
        F.col("aglomeracao_nome").alias("nome"),
        F.size("municipios").cast("int").alias("n_municipios"),
        F.col("municipios"),
    )


def select_flat(df: DataFrame) -> DataFrame:
    """Just the ten flat columns, in table order."""
    return df.select(*FLAT_NAMES)
