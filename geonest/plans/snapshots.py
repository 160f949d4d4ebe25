"""Jobs over the stored nested snapshots (``agglomeration_docs``).

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.  The
flat table is derived with ``operators.flatten`` (narrow, no shuffle); the
documented registry queries (preview, filter, count, grouped counts, top-k)
run over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geonest.operators.aggregates import count_by
from geonest.operators.flatten import flatten, nest
from geonest.operators.ranking import top_k, with_position
from geonest.operators.staging import stage
from geonest.schema import FLAT_NAMES
from geonest.sources.tables import federal_units, macro_regions, snapshots


def flat_rows(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ten-column flat table of every stored snapshot row (repeats kept)."""
    return flatten(snapshots(spark, data_dir), keep=keep)


def flatten_stored_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every snapshot row, keep its extraction time, and write the flat table."""
    return stage(flat_rows(spark, data_dir, keep=("extracted_at",)), "flat_snapshots")


def flatten_outer_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten keeping documents with a null or empty list as one all-null row."""
    return flatten(snapshots(spark, data_dir), outer=True)


def preview_limit(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` flat rows, all columns (``SELECT * ... LIMIT n``)."""
    return flat_rows(spark, data_dir).limit(n)


def filter_by_state_code(
    spark: SparkSession, data_dir: str, code: str | None = None, n: int = 20
) -> DataFrame:
    """Up to ``n`` (municipio_nome, aglomeracao_nome) pairs with ``uf_sigla = code``.

    Without a code, the state of the smallest ``uf_id`` in the state dimension
    is used; it is joined in as a one-row table instead of being collected.
    """
    flat = flat_rows(spark, data_dir)
    if code is not None:
        matched = flat.where(F.col("uf_sigla") == F.lit(code))
    else:
        first_state = (
            federal_units(spark, data_dir).orderBy("uf_id").limit(1).select(F.col("sigla"))
        )
        matched = flat.join(F.broadcast(first_state), flat["uf_sigla"] == first_state["sigla"])
    return matched.select("municipio_nome", "aglomeracao_nome").limit(n)


def count_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total flat rows: the summed list lengths, computed without exploding."""
    docs = snapshots(spark, data_dir)
    lengths = F.coalesce(F.size("municipios"), F.lit(0))
    lengths = F.when(F.col("municipios").isNull(), F.lit(0)).otherwise(lengths)
    return docs.agg(F.coalesce(F.sum(lengths), F.lit(0)).cast("bigint").alias("total"))


def members_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality rows per exact region name (null is a group), unordered."""
    return count_by(flat_rows(spark, data_dir).select("regiao_nome"), ["regiao_nome"])


def members_per_region_limit(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` region groups with their totals (grouping without ordering)."""
    return members_per_region(spark, data_dir).limit(n)


def members_per_region_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """All region groups numbered by total descending, ties by name, null last."""
    groups = members_per_region(spark, data_dir)
    order = [F.col("total").desc(), F.col("regiao_nome").asc_nulls_last()]
    return with_position(groups, order).select("position", "regiao_nome", "total")


def top_agglomerations_by_members(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` agglomeration *names* with most rows (ids sharing a name merge)."""
    groups = count_by(
        flat_rows(spark, data_dir).select("aglomeracao_nome"), ["aglomeracao_nome"], "qtd_municipios"
    )
    order = [F.col("qtd_municipios").desc(), F.col("aglomeracao_nome").asc_nulls_last()]
    return top_k(groups, order, k).select("position", "aglomeracao_nome", "qtd_municipios")


def dedupe_flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct flat row (nulls equal), with its number of copies."""
    return count_by(flat_rows(spark, data_dir), list(FLAT_NAMES), "copies")


def latest_documents(docs: DataFrame) -> DataFrame:
    """The stored rows of each agglomeration's latest extraction; rows without an id have none."""
    docs = docs.where(F.col("id").isNotNull())
    latest = docs.groupBy("id").agg(F.max("extracted_at").alias("extracted_at"))
    return docs.join(latest, ["id", "extracted_at"], "left_semi")


def latest_snapshot_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten only each agglomeration's latest snapshot, dropping identical rows.

    The latest time per id is a partial aggregate over document rows; the join
    back happens at document level (a few rows per id), before exploding, so
    a very large agglomeration does not skew it.
    """
    return flatten(latest_documents(snapshots(spark, data_dir)), keep=("extracted_at",)).distinct()


def nest_flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild nested documents from the flat rows (inverse of flattening)."""
    return nest(flat_rows(spark, data_dir))


def lookup_join_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decorate flat rows with the official state and region names (left join)."""
    units = federal_units(spark, data_dir).select(
        F.col("uf_id").alias("_dim_uf_id"),
        F.col("sigla").alias("dim_uf_sigla"),
        F.col("nome").alias("dim_uf_nome"),
        F.col("regiao_id").alias("_dim_regiao_id"),
    )
    regions = macro_regions(spark, data_dir).select(
        F.col("regiao_id").alias("_dim_regiao_id"), F.col("nome").alias("dim_regiao_nome")
    )
    dim = units.join(regions, "_dim_regiao_id", "left")
    flat = flat_rows(spark, data_dir).select("aglomeracao_id", "municipio_id", "uf_id", "uf_sigla")
    joined = flat.join(dim, flat["uf_id"] == dim["_dim_uf_id"], "left")
    return joined.select(
        "aglomeracao_id", "municipio_id", "uf_id", "uf_sigla",
        "dim_uf_sigla", "dim_uf_nome", "dim_regiao_nome",
    )


def state_dimension_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat rows per (uf_id, kind of disagreement with the state dimension)."""
    units = federal_units(spark, data_dir).select(
        F.col("uf_id").alias("_uf_id"),
        F.col("sigla").alias("_sigla"),
        F.col("nome").alias("_nome"),
        F.col("regiao_id").alias("_regiao_id"),
    )
    flat = flat_rows(spark, data_dir).select("uf_id", "uf_sigla", "uf_nome", "regiao_id")
    joined = flat.join(units, flat["uf_id"] == units["_uf_id"], "left")
    kind = (
        F.when(F.col("uf_id").isNull(), "missing_state")
        .when(F.col("_uf_id").isNull(), "unknown_state")
        .when(~F.col("uf_sigla").eqNullSafe(F.col("_sigla")), "sigla")
        .when(~F.col("uf_nome").eqNullSafe(F.col("_nome")), "nome")
        .when(~F.col("regiao_id").eqNullSafe(F.col("_regiao_id")), "regiao")
        .otherwise("ok")
    )
    return count_by(joined.select("uf_id", kind.alias("kind")), ["uf_id", "kind"], "rows")


def multi_agglomeration_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities found in two or more distinct agglomerations."""
    pairs = (
        flat_rows(spark, data_dir)
        .select("municipio_id", "aglomeracao_id")
        .where(F.col("municipio_id").isNotNull() & F.col("aglomeracao_id").isNotNull())
        .distinct()
    )
    per = pairs.groupBy("municipio_id").agg(
        F.count(F.lit(1)).alias("agglomerations"),
        F.sort_array(F.collect_list("aglomeracao_id")).alias("aglomeracao_ids"),
    )
    return per.where(F.col("agglomerations") >= 2)


def approx_distinct_municipalities(
    spark: SparkSession, data_dir: str, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct municipalities per region name."""
    return (
        flat_rows(spark, data_dir)
        .groupBy("regiao_nome")
        .agg(F.approx_count_distinct("municipio_id", rsd).cast("bigint").alias("est_municipalities"))
    )

