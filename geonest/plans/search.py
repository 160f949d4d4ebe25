"""Full-text search: postings tables and ranked term matching.

A postings table holds (term, document, tf).  Building it is one explode of
each text's terms and a partial aggregate on (term, document); searching is a
broadcast join of the few query terms against the postings, a per-document
aggregate and a top-k.  Query text goes through the same Spark expressions as
the indexed text, so both sides are normalised identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geonest.functions.text import nfc, terms, trim_ws
from geonest.operators.ranking import top_k
from geonest.plans.snapshots import flat_rows
from geonest.session import run_dir
from geonest.sources.tables import read_table, snapshots

DEFAULT_NAME_QUERY = "São Porto Nova"
DEFAULT_DOCUMENT_QUERY = "thing nicht mente"


def normalise_name(col: F.Column) -> F.Column:
    """NFC form, lower-cased, trimmed."""
    return trim_ws(F.lower(nfc(col)))


def name_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_kind, doc_id, name): distinct raw names per agglomeration and municipality."""
    aggl = (
        snapshots(spark, data_dir)
        .where(F.col("id").isNotNull() & F.col("nome").isNotNull())
        .select(F.lit("agglomeration").alias("doc_kind"), F.col("id").alias("doc_id"),
                F.col("nome").alias("name"))
    )
    munis = (
        flat_rows(spark, data_dir)
        .where(F.col("municipio_id").isNotNull() & F.col("municipio_nome").isNotNull())
        .select(F.lit("municipality").alias("doc_kind"),
                F.col("municipio_id").cast("string").alias("doc_id"),
                F.col("municipio_nome").alias("name"))
    )
    return aggl.unionByName(munis).distinct()


def name_postings(docs: DataFrame) -> DataFrame:
    """Postings over the distinct normalised names of each document."""
    normalised = docs.select("doc_kind", "doc_id", normalise_name(F.col("name")).alias("name")).distinct()
    exploded = normalised.select("doc_kind", "doc_id", F.explode(terms(F.col("name"))).alias("term"))
    return exploded.groupBy("term", "doc_kind", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


def text_index_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the postings table of agglomeration and municipality names."""
    path = run_dir(spark, "name_postings")
    name_postings(name_documents(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path).select("term", "doc_kind", "doc_id", "tf")


def query_terms(spark: SparkSession, query: str, normalise=None) -> DataFrame:
    """The distinct terms of a query string, through the same expressions as the index."""
    q = spark.createDataFrame([(query,)], T.StructType([T.StructField("q", T.StringType())]))
    text = normalise(F.col("q")) if normalise else F.col("q")
    return q.select(F.explode(terms(text)).alias("term")).distinct()


def rank_matches(postings: DataFrame, qterms: DataFrame, doc_keys: list[str], k: int) -> DataFrame:
    """Documents by matched query terms, then summed tf, then ``doc_keys``; top ``k``."""
    hits = postings.join(F.broadcast(qterms), "term")
    scored = hits.groupBy(*doc_keys).agg(
        F.count_distinct("term").cast("int").alias("matched_terms"),
        F.sum("tf").cast("bigint").alias("tf_sum"),
    )
    order = [F.col("matched_terms").desc(), F.col("tf_sum").desc(), *[F.col(c).asc() for c in doc_keys]]
    return top_k(scored, order, k)


def text_search_names(
    spark: SparkSession, data_dir: str, query: str = DEFAULT_NAME_QUERY, k: int = 10
) -> DataFrame:
    """The ``k`` best agglomeration or municipality names for the query terms."""
    postings = name_postings(name_documents(spark, data_dir))
    ranked = rank_matches(postings, query_terms(spark, query, normalise_name), ["doc_kind", "doc_id"], k)
    return ranked.select("position", "doc_kind", "doc_id", "matched_terms", "tf_sum")


def document_postings(documents: DataFrame) -> DataFrame:
    """(term, doc_id, tf) over the lower-cased whole text of every document."""
    exploded = documents.where(F.col("text").isNotNull()).select(
        "doc_id", F.explode(terms(F.col("text"))).alias("term")
    )
    return exploded.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


def text_search_documents(
    spark: SparkSession, data_dir: str, query: str = DEFAULT_DOCUMENT_QUERY, k: int = 10
) -> DataFrame:
    """Rank the shared document collection by matched query terms, then tf."""
    path = run_dir(spark, "document_postings")
    document_postings(read_table(spark, data_dir, "documents")).write.parquet(path)
    postings = spark.read.parquet(path)
    ranked = rank_matches(postings, query_terms(spark, query), ["doc_id"], k)
    return ranked.select("position", "doc_id", "matched_terms", "tf_sum")
