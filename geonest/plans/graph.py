"""Graph tables over the flat rows: edges, vertices, components, state adjacency.

The graph links municipalities to agglomerations (``member_of``) and states
(``in_state``), and states to regions (``in_region``).  Connected components
of municipalities (linked through shared agglomerations) are found by min-label
propagation over the bipartite municipality-agglomeration edges: each round is
two partial aggregates (min label per agglomeration, then per municipality),
a join, and a pointer jump, so a very large agglomeration is combined map-side
instead of gathered in one task.  Each round's labels are checkpointed to the shared
checkpoint folder to cut lineage, and rounds stop when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geonest.plans.snapshots import flat_rows
from geonest.session import checkpoint_root, run_dir

EDGE_COLUMNS = ("src_kind", "src_id", "relation", "dst_kind", "dst_id")


def edges(flat: DataFrame) -> DataFrame:
    """Distinct typed edges, ids as text."""
    def edge(src_kind, src, relation, dst_kind, dst):
        return flat.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(
            F.lit(src_kind).alias("src_kind"), F.col(src).cast("string").alias("src_id"),
            F.lit(relation).alias("relation"),
            F.lit(dst_kind).alias("dst_kind"), F.col(dst).cast("string").alias("dst_id"),
        )

    return (
        edge("municipality", "municipio_id", "member_of", "agglomeration", "aglomeracao_id")
        .unionByName(edge("municipality", "municipio_id", "in_state", "state", "uf_id"))
        .unionByName(edge("state", "uf_id", "in_region", "region", "regiao_id"))
        .distinct()
    )


def vertices(edge_table: DataFrame) -> DataFrame:
    """One row per distinct (kind, id) touched by an edge."""
    src = edge_table.select(F.col("src_kind").alias("kind"), F.col("src_id").alias("id"))
    dst = edge_table.select(F.col("dst_kind").alias("kind"), F.col("dst_id").alias("id"))
    return src.unionByName(dst).distinct()


def graph_vertices_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge table of the registry graph; the vertex table is written beside it."""
    base = run_dir(spark, "graph")
    edge_table = edges(flat_rows(spark, data_dir))
    edge_table.write.parquet(f"{base}/edges")
    saved = spark.read.parquet(f"{base}/edges")
    vertices(saved).write.parquet(f"{base}/vertices")
    return saved


def connected_components(members: DataFrame, node: str, group: str) -> DataFrame:
    """Per ``node``: ``component_id`` (smallest node of its component) and ``component_size``.

    ``members`` holds (node, group) pairs, group possibly null; nodes sharing a
    group are linked.  Nodes without a group are their own component.
    """
    spark = members.sparkSession
    checkpoint_root(spark)
    nodes = members.where(F.col(node).isNotNull()).select(node).distinct()
    pairs = members.where(F.col(node).isNotNull() & F.col(group).isNotNull()).select(node, group).distinct()
    pairs = pairs.checkpoint(eager=True)
    labels = nodes.select(node, F.col(node).alias("label")).checkpoint(eager=True)
    while True:
        group_min = pairs.join(labels, node).groupBy(group).agg(F.min("label").alias("glabel"))
        offered = pairs.join(group_min, group).groupBy(node).agg(F.min("glabel").alias("offer"))
        proposed = labels.join(offered, node, "left").select(
            node, F.least(F.col("label"), F.coalesce("offer", F.col("label"))).alias("_new"), "label"
        )
        # Pointer jumping: a node also takes the label of its label, which
        # halves label chains each round (rounds grow with the log of the
        # diameter, not the diameter).  Labels stay inside the component.
        hop = proposed.select(F.col(node).alias("_via"), F.col("_new").alias("_hop"))
        updated = proposed.join(hop, proposed["_new"] == hop["_via"], "left").select(
            node,
            F.least(F.col("_new"), F.coalesce("_hop", F.col("_new"))).alias("label"),
            (F.least(F.col("_new"), F.coalesce("_hop", F.col("_new"))) < F.col("label")).alias("_changed"),
        ).checkpoint(eager=True)
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        node, F.col("label").alias("component_id"), "component_size"
    )


def graph_connected_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of municipalities linked by shared agglomerations in any snapshot."""
    flat = flat_rows(spark, data_dir).select("municipio_id", "aglomeracao_id")
    return connected_components(flat, "municipio_id", "aglomeracao_id")


def graph_state_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of states spanned by common agglomerations, with how many they share.

    After de-duplication an agglomeration contributes at most one row per
    state it spans, so the self-join emits at most (states choose 2) pairs per
    agglomeration, bounded by the state dimension rather than by the rows.
    """
    spans = (
        flat_rows(spark, data_dir)
        .where(F.col("aglomeracao_id").isNotNull() & F.col("uf_id").isNotNull())
        .select("aglomeracao_id", "uf_id").distinct()
    )
    a = spans.select("aglomeracao_id", F.col("uf_id").alias("uf_a"))
    b = spans.select("aglomeracao_id", F.col("uf_id").alias("uf_b"))
    pairs = a.join(b, "aglomeracao_id").where(F.col("uf_a") < F.col("uf_b"))
    return pairs.groupBy("uf_a", "uf_b").agg(F.count(F.lit(1)).alias("shared_agglomerations"))

