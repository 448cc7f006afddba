"""Feature jobs: ingest, moments, z-scores, PCA and the model input recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparknode.operators import features as FE
from sparknode.operators import graph as G
from sparknode.plans.common import Tables, materialize, output_dir, report
from sparknode.plans.graph_jobs import DEGREES_CTE, EDGES_CTE, NODES_CTE
from sparknode.session import work_dir

FINITE = "list_bool_and(list_transform({c}, lambda x: NOT isnan(x) AND NOT isinf(x)))"
BASE_CTE = f"""base AS (
  SELECT DISTINCT node_id, features::DOUBLE[] AS x FROM paper_features
  WHERE node_id IN (SELECT node_id FROM nodes) AND features IS NOT NULL
    AND len(features) = 300 AND {FINITE.format(c="features")})"""
EMB_CTE = f"""emb AS (
  SELECT DISTINCT node_id, embedding::DOUBLE[] AS e FROM embedding_sets
  WHERE set_id = 1 AND node_id IN (SELECT node_id FROM nodes) AND embedding IS NOT NULL
    AND len(embedding) = 64 AND {FINITE.format(c="embedding")})"""


def zscore_sql(src: str, out: str) -> str:
    """CTEs turning ``{src}(node_id, x)`` into ``{out}(node_id, z)``."""
    return f"""{out}_long AS (SELECT node_id, generate_subscripts(x, 1) AS dim, unnest(x) AS v FROM {src}),
{out}_st AS (SELECT dim, avg(v) AS m, stddev_pop(v) AS s FROM {out}_long GROUP BY dim),
{out} AS (SELECT node_id, list(CASE WHEN s = 0 THEN 0 ELSE (v - m) / s END ORDER BY dim) AS z
          FROM {out}_long JOIN {out}_st USING (dim) GROUP BY node_id)"""


def _base(t: Tables) -> DataFrame:
    return FE.base_vectors(t.read("paper_features"), t.nodes)


def _emb(t: Tables, set_id: int = 1) -> DataFrame:
    return FE.embedding_vectors(t.read("embedding_sets"), t.nodes, set_id)


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dimension count, mean and population deviation of the valid base features."""
    return FE.moments(_base(Tables(spark, data_dir)), "features")


FEATURE_MOMENTS_SQL = f"""WITH {NODES_CTE}, {BASE_CTE},
long AS (SELECT node_id, generate_subscripts(x, 1) - 1 AS dim, unnest(x) AS v FROM base)
SELECT dim::INTEGER AS dim, count(*) AS n, avg(v) AS mean, stddev_pop(v) AS std
FROM long GROUP BY dim"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base features z-scored per dimension over all papers with a valid vector."""
    return FE.standardize(_base(Tables(spark, data_dir)), "features")


STANDARDIZE_FEATURES_SQL = f"""WITH {NODES_CTE}, {BASE_CTE}, {zscore_sql("base", "zs")}
SELECT node_id, z AS features FROM zs"""


def pca_features(spark: SparkSession, data_dir: str, k: int = 196) -> DataFrame:
    """The 196 leading principal components of the base features, centred and sign-fixed."""
    return FE.pca(_base(Tables(spark, data_dir)), "features", k)


def concat_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Base features followed by the first embedding set, for papers that have both."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, "concat_features", out_dir)
    base, emb = _base(t), _emb(t)
    result = materialize(FE.concat_blocks(base, emb, "features", "embedding"), out + "/features")
    _report_missing(spark, t, result, out, "concat_features")
    return result


def _report_missing(spark, t: Tables, result: DataFrame, out: str, name: str) -> None:
    missing = t.nodes.join(result.select("node_id"), "node_id", "left_anti")
    report(spark, out, name, rows=result.count(), nodes_lacking_a_block=missing.count())


CONCAT_FEATURES_SQL = f"""WITH {NODES_CTE}, {BASE_CTE}, {EMB_CTE}
SELECT node_id, list_concat(x, e) AS features FROM base JOIN emb USING (node_id)"""


def feature_blocks(t: Tables, set_id: int | None = 1) -> DataFrame:
    """The joined input blocks, written once for all fits.  ``set_id`` chooses the
    embedding set; None leaves embeddings out, and a set without rows is an error."""
    emb = None if set_id is None else _emb(t, set_id)
    if emb is not None and emb.isEmpty():
        raise ValueError(f"embedding set {set_id} has no rows")
    blocks = FE.join_blocks(_base(t), emb, G.degrees(t.edges, t.nodes))

    def vectors(kind):
        return {c: F.col(c).cast(f"array<{kind}>") for c in ("base", "emb")}

    # both tables hold floats, so writing floats loses nothing
    return materialize(blocks.withColumns(vectors("float")), work_dir(t.spark, "feature-blocks")) \
        .withColumns(vectors("double"))


def _assemble(spark: SparkSession, data_dir: str, recipe: str, out_dir: str | None,
              name: str, set_id: int | None = 1) -> DataFrame:
    t = Tables(spark, data_dir)
    out = output_dir(spark, name, out_dir)
    result = materialize(FE.assemble(feature_blocks(t, set_id), recipe), out + "/features")
    _report_missing(spark, t, result, out, name)
    return result


def assemble_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Default model input: standardize(base ‖ embedding) ‖ raw degrees."""
    return _assemble(spark, data_dir, "default", out_dir, "assemble_features")


def assemble_features_alt(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Alternative input: standardize(base ‖ degrees) ‖ unscaled embedding."""
    return _assemble(spark, data_dir, "alt", out_dir, "assemble_features_alt")


def assemble_features_pca(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Default input with the base block reduced to 196 principal components."""
    return _assemble(spark, data_dir, "pca", out_dir, "assemble_features_pca")


def assemble_features_alt_pca(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              set_id: int | None = 2) -> DataFrame:
    """Alternative input with standardized base features and raw degrees reduced to 196
    principal components, then the unscaled embedding of the chosen set, if any."""
    return _assemble(spark, data_dir, "alt_pca", out_dir, "assemble_features_alt_pca", set_id)


_ASSEMBLY_CTES = f"""{NODES_CTE}, {EDGES_CTE}, {DEGREES_CTE}, {BASE_CTE}, {EMB_CTE},
both_ AS (SELECT node_id, x, e, [in_degree::DOUBLE, out_degree::DOUBLE] AS d
          FROM base JOIN emb USING (node_id) JOIN degrees USING (node_id))"""

ASSEMBLE_FEATURES_SQL = f"""WITH {_ASSEMBLY_CTES},
xin AS (SELECT node_id, list_concat(x, e) AS x FROM both_), {zscore_sql("xin", "zs")}
SELECT node_id, list_concat(z, d) AS features FROM zs JOIN both_ USING (node_id)"""

ASSEMBLE_FEATURES_ALT_SQL = f"""WITH {_ASSEMBLY_CTES},
xin AS (SELECT node_id, list_concat(x, d) AS x FROM both_), {zscore_sql("xin", "zs")}
SELECT node_id, list_concat(z, e) AS features FROM zs JOIN both_ USING (node_id)"""


def feature_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate base vectors: keep one 300-wide finite vector per known paper,
    quarantine the rest with a reason, report papers without a vector."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, "feature_ingest", out_dir)
    tagged = FE.tag_vectors(t.read("paper_features"), "features", t.nodes, FE.BASE_WIDTH)
    tagged.filter(F.col("reason").isNotNull()).write.parquet(out + "/quarantine")
    clean = (tagged.filter(F.col("reason").isNull())
             .select("node_id", F.col("features").cast("array<double>").alias("features"))
             .dropDuplicates(["node_id"]))
    result = materialize(clean, out + "/features")
    q = spark.read.parquet(out + "/quarantine")
    reasons = {r["reason"]: r["n"] for r in q.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    missing = t.nodes.join(result, "node_id", "left_anti").count()
    report(spark, out, "feature_ingest", rows=result.count(), quarantined=reasons,
           nodes_without_vector=missing)
    return result


FEATURE_INGEST_SQL = f"WITH {NODES_CTE}, {BASE_CTE} SELECT node_id, x AS features FROM base"


def embedding_set_ingest(spark: SparkSession, data_dir: str, set_id: int = 1,
                         out_dir: str | None = None) -> DataFrame:
    """Load one numbered embedding set, checking one uniform width."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, "embedding_set_ingest", out_dir)
    chosen = t.read("embedding_sets").filter(F.col("set_id") == set_id)
    widths = [r["w"] for r in chosen.filter(F.col("embedding").isNotNull())
              .groupBy(F.size("embedding").alias("w")).agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.col("n").desc()).collect()]
    if not widths:
        raise ValueError(f"embedding set {set_id} is empty")
    width = FE.EMBED_WIDTH
    tagged = FE.tag_vectors(chosen.select("node_id", "embedding"), "embedding", t.nodes, width)
    tagged.filter(F.col("reason").isNotNull()).write.parquet(out + "/quarantine")
    clean = (tagged.filter(F.col("reason").isNull())
             .select("node_id", F.col("embedding").cast("array<double>").alias("embedding"))
             .dropDuplicates(["node_id"]))
    result = materialize(clean, out + "/embeddings")
    missing = t.nodes.join(result, "node_id", "left_anti").count()
    report(spark, out, "embedding_set_ingest", set_id=set_id, widths_seen=widths,
           rows=result.count(), quarantined=spark.read.parquet(out + "/quarantine").count(),
           nodes_missing_from_set=missing)
    return result


EMBEDDING_SET_INGEST_SQL = f"WITH {NODES_CTE}, {EMB_CTE} SELECT node_id, e AS embedding FROM emb"
