"""Graph transforms: node set, edge filtering, symmetrizing, loops, degrees.

Edges are ``(src, dst)`` rows; a node table is ``(node_id)``.  All operators
are set operations and partial aggregations, so a hub that receives a tenth
of all citations only ever meets map-side combined counts, never one task
holding its edge list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIONS = ("cite", "cite_by", "self_loop")


def node_set(labels: DataFrame) -> DataFrame:
    """The papers of the node table; ``node_id`` is unique there."""
    return labels.select("node_id")


def known_edges(citations: DataFrame, nodes: DataFrame) -> DataFrame:
    """Citation rows whose endpoints are both papers, repeats kept."""
    ids = nodes.select("node_id")
    return (citations
            .join(ids.withColumnRenamed("node_id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("node_id", "dst"), "dst", "left_semi"))


def tag_dangling(citations: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every citation row with ``reason``: NULL when both endpoints are papers,
    else which endpoint is unknown (``src``, ``dst`` or ``both``)."""
    ids = nodes.select("node_id")
    tagged = (citations
              .join(ids.select(F.col("node_id").alias("src"), F.lit(True).alias("_s")), "src", "left")
              .join(ids.select(F.col("node_id").alias("dst"), F.lit(True).alias("_d")), "dst", "left"))
    reason = (F.when(F.col("_s").isNull() & F.col("_d").isNull(), "both")
              .when(F.col("_s").isNull(), "src")
              .when(F.col("_d").isNull(), "dst"))
    return tagged.withColumn("reason", reason).drop("_s", "_d")


def distinct_pairs(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").distinct()


def to_bidirected(edges: DataFrame) -> DataFrame:
    """Add every reverse edge and collapse parallel edges.  Idempotent."""
    e = edges.select("src", "dst")
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def add_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Append one ``(v, v)`` per node, keeping every existing row."""
    loops = nodes.select(F.col("node_id").alias("src"), F.col("node_id").alias("dst"))
    return edges.select("src", "dst").unionByName(loops)


def prepared_graph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Symmetrize, collapse, then add one loop per node.

    Rows carry ``copy``: 1 for the added loop of a node that already cites
    itself (its second ``(v, v)`` row), else 0, so every row has a unique key
    ``(src, dst, copy)`` for keyed sampling.
    """
    sym = to_bidirected(edges).withColumn("copy", F.lit(0))
    self_cited = (edges.filter(F.col("src") == F.col("dst"))
                  .select(F.col("src").alias("node_id")).distinct()
                  .withColumn("copy", F.lit(1)))
    loops = (nodes.select("node_id").join(self_cited, "node_id", "left")
             .select(F.col("node_id").alias("src"), F.col("node_id").alias("dst"),
                     F.coalesce(F.col("copy"), F.lit(0)).alias("copy")))
    return sym.unionByName(loops)


def degrees(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """In- and out-degree of every node, zeros included, in one aggregation.

    Each edge contributes (dst, in 1) and (src, out 1); each node contributes
    (node, 0, 0) so isolated nodes appear without a join.
    """
    contrib = edges.select(
        F.explode(F.array(
            F.struct(F.col("dst").alias("node_id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            F.struct(F.col("src").alias("node_id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        )).alias("c")).select("c.*")
    zeros = nodes.select("node_id", F.lit(0).alias("i"), F.lit(0).alias("o"))
    return (contrib.unionByName(zeros).groupBy("node_id")
            .agg(F.sum("i").cast("long").alias("in_degree"),
                 F.sum("o").cast("long").alias("out_degree")))


def typed_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Forward (cite), reverse (cite_by) and loop (self_loop) relations."""
    pairs = distinct_pairs(edges)
    cite = pairs.withColumn("rel", F.lit("cite"))
    cite_by = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"),
                           F.lit("cite_by").alias("rel"))
    loops = nodes.select(F.col("node_id").alias("src"), F.col("node_id").alias("dst"),
                         F.lit("self_loop").alias("rel"))
    return cite.unionByName(cite_by).unionByName(loops)


def graph_summary(citations: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row of graph sizes; every count is a partial aggregate."""
    tagged = tag_dangling(citations, nodes)
    edges = tagged.filter(F.col("reason").isNull()).select("src", "dst")
    row_counts = tagged.agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_edges"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_dangling"),
        F.count(F.when(F.col("reason").isNull() & (F.col("src") == F.col("dst")), 1))
        .alias("n_self_citations"))
    n_distinct = distinct_pairs(edges).agg(F.count(F.lit(1)).alias("n_distinct_edges"))
    deg = degrees(edges, nodes).agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.count(F.when((F.col("in_degree") == 0) & (F.col("out_degree") == 0), 1)).alias("n_isolated"))
    # three one-row aggregates joined on a constant key
    one = F.lit(1).alias("_k")
    out = (deg.select("*", one).join(row_counts.select("*", one), "_k")
           .join(n_distinct.select("*", one), "_k"))
    return out.select(
        F.col("n_nodes").cast("long"), F.col("n_edges").cast("long"),
        F.col("n_distinct_edges").cast("long"), F.col("n_self_citations").cast("long"),
        F.col("n_dangling").cast("long"), F.col("n_isolated").cast("long"),
        ((F.col("n_edges") + F.col("n_nodes")) / F.col("n_nodes")).alias("mean_degree_with_loops"))


def degree_histogram(deg: DataFrame) -> DataFrame:
    long_form = deg.select("node_id", F.explode(F.array(
        F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
        F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
    )).alias("d")).select("d.*")
    return long_form.groupBy("direction", "degree").agg(F.count(F.lit(1)).alias("n_nodes"))


def degree_quantiles(deg: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999),
                     accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches, merged map-side)."""
    qs = list(quantiles)
    agg = deg.agg(F.percentile_approx("in_degree", qs, accuracy).alias("in_q"),
                  F.percentile_approx("out_degree", qs, accuracy).alias("out_q"))
    rows = agg.select(F.explode(F.array(
        F.struct(F.lit("in").alias("direction"), F.col("in_q").alias("v")),
        F.struct(F.lit("out").alias("direction"), F.col("out_q").alias("v")),
    )).alias("d")).select("d.direction", F.posexplode("d.v").alias("i", "value"))
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    return rows.select("direction", q_arr.getItem(F.col("i")).alias("quantile"),
                       F.col("value").cast("long"))


def top_cited(deg: DataFrame, ids: DataFrame, k: int = 100) -> DataFrame:
    """The k most cited nodes, ties to the smaller id, with external ids.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only
    k rows per partition move; the k winners are then joined to the id map.
    """
    top = (deg.select("node_id", "in_degree")
           .orderBy(F.col("in_degree").desc(), F.col("node_id")).limit(k))
    one_id = ids.select("node_id", "paper_id").distinct()
    return (top.join(one_id, "node_id", "left")
            .select(F.row_number().over(  # a window over the k winners only
                Window.orderBy(F.col("in_degree").desc(), F.col("node_id"))).cast("int").alias("rank"),
                "node_id", "paper_id", "in_degree"))


def class_homophily(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Share of non-loop edges whose endpoints share a valid label, per source label."""
    lab = labels.select("node_id", "label_valid").filter(F.col("label_valid").isNotNull())
    e = (edges.filter(F.col("src") != F.col("dst"))
         .join(lab.select(F.col("node_id").alias("src"), F.col("label_valid").alias("ls")), "src")
         .join(lab.select(F.col("node_id").alias("dst"), F.col("label_valid").alias("ld")), "dst"))
    return (e.groupBy(F.col("ls").alias("label"))
            .agg(F.count(F.lit(1)).alias("n_edges"),
                 F.count(F.when(F.col("ls") == F.col("ld"), 1)).alias("n_same"))
            .withColumn("share", F.col("n_same") / F.col("n_edges")))
