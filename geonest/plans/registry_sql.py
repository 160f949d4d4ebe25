"""The registry's documented SQL, run through ``spark.sql`` over a catalog table.

The flat rows are saved as a catalog table in a database of their own; the
documented statements (preview, filter by state code, total count, rows per
region with and without ordering, top agglomeration names) then run as plain
Spark SQL, by bare name after ``USE`` or by qualified name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geonest.plans.snapshots import flat_rows
from geonest.session import fresh_database, run_dir
from geonest.sinks.tables import create_database

TABLE = "agglomeration_rows"

# The documented statements, with {t} standing for the table name.
DOCUMENTED_SQL = {
    "preview": "SELECT * FROM {t} LIMIT 10",
    "filter_by_state_code": "SELECT municipio_nome, aglomeracao_nome FROM {t} WHERE uf_sigla = '{code}' LIMIT 20",
    "count_all": "SELECT COUNT(*) AS total FROM {t}",
    "members_per_region": "SELECT regiao_nome, COUNT(*) AS total FROM {t} GROUP BY regiao_nome",
    "members_per_region_limit": "SELECT regiao_nome, COUNT(*) AS total FROM {t} GROUP BY regiao_nome LIMIT 10",
    "members_per_region_sorted": (
        "SELECT regiao_nome, COUNT(*) AS total FROM {t} GROUP BY regiao_nome ORDER BY total DESC"
    ),
    "top_agglomerations": (
        "SELECT aglomeracao_nome, COUNT(*) AS qtd_municipios FROM {t} "
        "GROUP BY aglomeracao_nome ORDER BY qtd_municipios DESC LIMIT 10"
    ),
}


def save_flat_table(spark: SparkSession, data_dir: str) -> str:
    """Save the flat rows as a catalog table; returns its qualified name."""
    database = fresh_database(spark, "registry_sql")
    create_database(spark, database, f"{run_dir(spark, 'registry_sql')}/{database}.db")
    qualified = f"`{database}`.{TABLE}"
    flat_rows(spark, data_dir).write.saveAsTable(qualified)
    return qualified


def documented(spark: SparkSession, table: str, name: str, code: str = "SP") -> DataFrame:
    """One documented statement against ``table``."""
    return spark.sql(DOCUMENTED_SQL[name].format(t=table, code=code))


def documented_by_bare_name(spark: SparkSession, qualified: str, name: str) -> DataFrame:
    """Run a statement by bare table name under ``USE <database>``; the session's
    current database is restored afterwards (the plan is resolved on creation)."""
    database = qualified.split(".")[0].strip("`")
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        df = documented(spark, TABLE, name)
        df.schema
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return df


def registry_sql_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per region, largest first, as documented, through ``spark.sql`` by bare name."""
    qualified = save_flat_table(spark, data_dir)
    return documented_by_bare_name(spark, qualified, "members_per_region_sorted")
