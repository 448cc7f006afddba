"""Graph jobs: ingest, symmetrize, loops, degrees and graph statistics.

Each job takes ``(spark, data_dir)``; the ``*_SQL`` constants state the same
results in plain SQL over the stored tables and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparknode.operators import graph as G
from sparknode.plans.common import Tables, materialize, output_dir, report

# SQL building blocks shared by the oracles below.
NODES_CTE = "nodes AS (SELECT node_id FROM paper_labels)"
EDGES_CTE = ("edges AS (SELECT c.src, c.dst FROM citations c "
             "WHERE c.src IN (SELECT node_id FROM nodes) AND c.dst IN (SELECT node_id FROM nodes))")
PAIRS_CTE = "pairs AS (SELECT DISTINCT src, dst FROM edges)"
SYM_CTE = "sym AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges)"
PREPARED_CTE = ("prepared AS (SELECT src, dst FROM sym UNION ALL "
                "SELECT node_id, node_id FROM nodes)")
DEGREES_CTE = """degrees AS (
  SELECT n.node_id,
         (SELECT count(*) FROM edges e WHERE e.dst = n.node_id) AS in_degree,
         (SELECT count(*) FROM edges e WHERE e.src = n.node_id) AS out_degree
  FROM nodes n)"""
GRAPH_CTES = f"WITH {NODES_CTE}, {EDGES_CTE}"


def graph_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep citation rows whose endpoints are both papers; quarantine the rest.

    One scan tags every row and one write splits it by outcome, so clean and
    quarantined rows always add up to the input.
    """
    t = Tables(spark, data_dir)
    out = output_dir(spark, "graph_ingest", out_dir)
    tagged = G.tag_dangling(t.citations, t.nodes).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    tagged.write.partitionBy("outcome").parquet(out + "/citations")
    written = spark.read.parquet(out + "/citations")
    counts = {r["outcome"]: r["n"] for r in
              written.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
    report(spark, out, "graph_ingest", kept=counts.get("clean", 0),
           quarantined=counts.get("quarantine", 0))
    return written.filter(F.col("outcome") == "clean").select("src", "dst", "loaded_at")


GRAPH_INGEST_SQL = f"""{GRAPH_CTES}
SELECT src, dst, loaded_at FROM citations
WHERE src IN (SELECT node_id FROM nodes) AND dst IN (SELECT node_id FROM nodes)"""


def to_bidirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected citation graph: every edge both ways, each pair once."""
    t = Tables(spark, data_dir)
    return G.to_bidirected(t.edges)


TO_BIDIRECTED_SQL = f"{GRAPH_CTES}, {SYM_CTE} SELECT src, dst FROM sym"


def add_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citation edges between known papers, repeats kept, plus one (v, v) row per paper."""
    t = Tables(spark, data_dir)
    return G.add_self_loops(t.edges, t.nodes)


ADD_SELF_LOOPS_SQL = f"""{GRAPH_CTES}
SELECT src, dst FROM edges UNION ALL SELECT node_id, node_id FROM nodes"""


def prepared_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   n_buckets: int | None = None) -> DataFrame:
    """The training graph, written in ranges of ``dst`` and sorted, so that a filter on
    targets skips files; the rows of a hub may spread over several ranges."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, "prepared_graph", out_dir)
    n = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (t.prepared.repartitionByRange(n, "dst", "src").sortWithinPartitions("dst", "src")
     .write.parquet(out + "/prepared"))
    return spark.read.parquet(out + "/prepared").select("src", "dst")


PREPARED_GRAPH_SQL = f"{GRAPH_CTES}, {SYM_CTE}, {PREPARED_CTE} SELECT src, dst FROM prepared"


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In- and out-degree of every paper; also the count features."""
    t = Tables(spark, data_dir)
    return G.degrees(t.edges, t.nodes)


NODE_DEGREES_SQL = f"{GRAPH_CTES}, {DEGREES_CTE} SELECT node_id, in_degree, out_degree FROM degrees"


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the citation graph: papers, edges, distinct pairs, self-citations, dangling and isolated."""
    t = Tables(spark, data_dir)
    return G.graph_summary(t.citations.select("src", "dst"), t.nodes)


GRAPH_SUMMARY_SQL = f"""{GRAPH_CTES}, {DEGREES_CTE}
SELECT (SELECT count(*) FROM nodes) AS n_nodes,
       (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges)) AS n_distinct_edges,
       (SELECT count(*) FROM edges WHERE src = dst) AS n_self_citations,
       (SELECT count(*) FROM citations) - (SELECT count(*) FROM edges) AS n_dangling,
       (SELECT count(*) FROM degrees WHERE in_degree = 0 AND out_degree = 0) AS n_isolated,
       ((SELECT count(*) FROM edges) + (SELECT count(*) FROM nodes))::DOUBLE
         / (SELECT count(*) FROM nodes) AS mean_degree_with_loops"""


def typed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph as cite, cite_by and self_loop relations for multi-relation models."""
    t = Tables(spark, data_dir)
    return G.typed_edges(t.edges, t.nodes)


TYPED_EDGES_SQL = f"""{GRAPH_CTES}, {PAIRS_CTE}
SELECT src, dst, 'cite' AS rel FROM pairs
UNION ALL SELECT dst, src, 'cite_by' FROM pairs
UNION ALL SELECT node_id, node_id, 'self_loop' FROM nodes"""


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many papers have each in- and out-degree."""
    t = Tables(spark, data_dir)
    return G.degree_histogram(G.degrees(t.edges, t.nodes))


DEGREE_HISTOGRAM_SQL = f"""{GRAPH_CTES}, {DEGREES_CTE}
SELECT 'in' AS direction, in_degree AS degree, count(*) AS n_nodes FROM degrees GROUP BY 1, 2
UNION ALL
SELECT 'out', out_degree, count(*) FROM degrees GROUP BY 1, 2"""


def degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate degree quantiles (0.5 to 0.999) for sizing fanouts and spotting skew."""
    t = Tables(spark, data_dir)
    return G.degree_quantiles(G.degrees(t.edges, t.nodes))


def top_cited_papers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The most cited papers with external ids and citation counts."""
    t = Tables(spark, data_dir)
    return G.top_cited(G.degrees(t.edges, t.nodes), t.paper_ids, k)


TOP_CITED_PAPERS_SQL = f"""{GRAPH_CTES}, {DEGREES_CTE},
ranked AS (SELECT node_id, in_degree,
                  row_number() OVER (ORDER BY in_degree DESC, node_id) AS rank FROM degrees)
SELECT r.rank::INTEGER AS rank, r.node_id, i.paper_id, r.in_degree
FROM ranked r
LEFT JOIN (SELECT DISTINCT node_id, paper_id FROM paper_ids WHERE paper_id IS NOT NULL) i
  USING (node_id)
WHERE r.rank <= 100"""


def class_homophily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per citing category, how many non-loop citations stay within the category."""
    t = Tables(spark, data_dir)
    return G.class_homophily(t.edges, t.labels)


CLASS_HOMOPHILY_SQL = f"""{GRAPH_CTES},
lab AS (SELECT node_id, label FROM paper_labels WHERE label BETWEEN 0 AND 22)
SELECT s.label, count(*) AS n_edges, count(*) FILTER (WHERE s.label = d.label) AS n_same,
       count(*) FILTER (WHERE s.label = d.label)::DOUBLE / count(*) AS share
FROM edges e JOIN lab s ON s.node_id = e.src JOIN lab d ON d.node_id = e.dst
WHERE e.src <> e.dst
GROUP BY s.label"""
