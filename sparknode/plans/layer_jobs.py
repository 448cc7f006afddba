"""One-layer jobs with fixed formula weights.

Each job runs a single graph layer over the first four base-feature values
of every paper, on the prepared graph restricted to papers that have a base
vector.  The weights follow ``W_k[i][j] = ((7i + 3j + 5k) mod 11 - 5) / 10``
(bias ``b_k[i] = W_k[i][0]``), so results are reproducible and checkable
against a dense computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparknode.functions.vectors import array_lit, elu, linear, vadd, vscale
from sparknode.operators import features as FE
from sparknode.operators import graph as G
from sparknode.operators import layers as LY
from sparknode.operators import sampling as SA
from sparknode.plans.common import Tables
from sparknode.plans.feature_jobs import BASE_CTE
from sparknode.plans.graph_jobs import NODES_CTE
from sparknode.plans.label_jobs import LAB_CTE
from sparknode.plans.sampling_jobs import SEEDS_CTE

WIDTH = 4
RELS = list(G.RELATIONS)


def W(k, rows=WIDTH, cols=WIDTH):
    return LY.formula_weight(k, rows, cols).tolist()


def b(k, rows=WIDTH):
    return LY.formula_bias(k, rows).tolist()


class LayerInputs:
    """``h`` (first four base values) and the prepared graph on papers having it."""

    def __init__(self, spark: SparkSession, data_dir: str):
        t = Tables(spark, data_dir)
        self.t = t
        base = FE.base_vectors(t.read("paper_features"), t.nodes)
        self.h = base.select("node_id", F.slice("features", 1, WIDTH).alias("h"))
        self.nodes = self.h.select("node_id")
        self.edges = G.known_edges(t.citations.select("src", "dst"), self.nodes)
        self.graph = G.prepared_graph(self.edges, self.nodes)

    def typed(self) -> DataFrame:
        return G.typed_edges(self.edges, self.nodes)


def _w_sql(k: int, i: int, j: str) -> str:
    """SQL for the formula weight ``W_k[i][j]``."""
    return f"(((7 * {i} + 3 * {j} + 5 * {k}) % 11) - 5) / 10.0"


# Papers with a base vector, their first four values, and the prepared graph
# (distinct pairs both ways plus one loop per paper) on those papers.
LAYER_CTES = f"""{NODES_CTE}, {BASE_CTE},
h AS (SELECT node_id, x[1:4] AS h FROM base),
hedges AS (SELECT src, dst FROM citations
           WHERE src IN (SELECT node_id FROM h) AND dst IN (SELECT node_id FROM h)),
prep AS (SELECT src, dst FROM (SELECT src, dst FROM hedges UNION SELECT dst, src FROM hedges)
         UNION ALL SELECT node_id, node_id FROM h),
nb AS (SELECT p.dst AS node_id, [avg(s.h[1]), avg(s.h[2]), avg(s.h[3]), avg(s.h[4])] AS m
       FROM prep p JOIN h s ON s.node_id = p.src GROUP BY p.dst)"""

NEIGHBOR_MEAN_SQL = f"WITH {LAYER_CTES} SELECT node_id, m AS value FROM nb"

SAGE_CONV_SQL = f"""WITH {LAYER_CTES}
SELECT node_id, list_transform(range(4), lambda i: {_w_sql(2, "i", "0")}
         + list_sum(list_transform(range(4), lambda j:
             {_w_sql(0, "i", "j")} * h[j + 1] + {_w_sql(1, "i", "j")} * m[j + 1]))) AS value
FROM nb JOIN h USING (node_id)"""


GCN_CONV_SQL = f"""WITH {LAYER_CTES},
deg AS (SELECT node_id, (SELECT count(*) FROM prep WHERE src = h.node_id) AS out_n,
               (SELECT count(*) FROM prep WHERE dst = h.node_id) AS in_n FROM h),
agg AS (SELECT p.dst AS node_id,
               [sum(s.h[1] / sqrt(a.out_n * b.in_n)), sum(s.h[2] / sqrt(a.out_n * b.in_n)),
                sum(s.h[3] / sqrt(a.out_n * b.in_n)), sum(s.h[4] / sqrt(a.out_n * b.in_n))] AS a
        FROM prep p JOIN h s ON s.node_id = p.src
        JOIN deg a ON a.node_id = p.src JOIN deg b ON b.node_id = p.dst GROUP BY p.dst)
SELECT node_id, list_transform(range(4), lambda i: {_w_sql(1, "i", "0")}
         + list_sum(list_transform(range(4), lambda j: {_w_sql(0, "i", "j")} * a[j + 1]))) AS value
FROM agg"""


ATTENTION_CTES = f"""{LAYER_CTES},
prepc AS (SELECT src, dst, 0 AS copy FROM (SELECT src, dst FROM hedges UNION SELECT dst, src FROM hedges)
          UNION ALL
          SELECT node_id, node_id,
                 CASE WHEN node_id IN (SELECT src FROM hedges WHERE src = dst) THEN 1 ELSE 0 END FROM h),
z AS (SELECT node_id, list_transform(range(4), lambda i:
        list_sum(list_transform(range(4), lambda j: {_w_sql(0, "i", "j")} * h[j + 1]))) AS z FROM h),
zs AS (SELECT node_id, z,
              list_sum(list_transform(range(4), lambda j: {_w_sql(1, "0", "j")} * z[j + 1])) AS sl,
              list_sum(list_transform(range(4), lambda j: {_w_sql(2, "0", "j")} * z[j + 1])) AS sr FROM z),
e AS (SELECT p.src, p.dst, p.copy, a.z,
             CASE WHEN a.sl + b.sr > 0 THEN a.sl + b.sr ELSE 0.2 * (a.sl + b.sr) END AS e
      FROM prepc p JOIN zs a ON a.node_id = p.src JOIN zs b ON b.node_id = p.dst),
ex AS (SELECT src, dst, copy, z, exp(e - max(e) OVER (PARTITION BY dst)) AS x FROM e),
att AS (SELECT src, dst, copy, z, x / sum(x) OVER (PARTITION BY dst) AS alpha FROM ex)"""

EDGE_SOFTMAX_SQL = f"WITH {ATTENTION_CTES} SELECT src, dst, copy::INTEGER AS copy, alpha FROM att"

GAT_CONV_SQL = f"""WITH {ATTENTION_CTES},
agg AS (SELECT dst AS node_id, [sum(alpha * z[1]), sum(alpha * z[2]), sum(alpha * z[3]), sum(alpha * z[4])] AS a
        FROM att GROUP BY dst)
SELECT node_id, list_transform(range(4), lambda i: {_w_sql(3, "i", "0")} + a[i + 1]) AS value FROM agg"""


RELATION_CTES = f"""{LAYER_CTES},
rel AS (SELECT src, dst, 0 AS r FROM (SELECT DISTINCT src, dst FROM hedges)
        UNION ALL SELECT dst, src, 1 FROM (SELECT DISTINCT src, dst FROM hedges)
        UNION ALL SELECT node_id, node_id, 2 FROM h),
rm AS (SELECT p.dst AS node_id, p.r, [avg(s.h[1]), avg(s.h[2]), avg(s.h[3]), avg(s.h[4])] AS m
       FROM rel p JOIN h s ON s.node_id = p.src GROUP BY p.dst, p.r),
mm AS (SELECT node_id, r, list_transform(range(4), lambda i:
         list_sum(list_transform(range(4), lambda j: {_w_sql("(3 * r + 1)", "i", "j")} * m[j + 1]))) AS v
       FROM rm)"""

RELATION_CONV_SQL = f"""WITH {RELATION_CTES},
msum AS (SELECT node_id, [sum(v[1]), sum(v[2]), sum(v[3]), sum(v[4])] AS v FROM mm GROUP BY node_id)
SELECT node_id, list_transform(range(4), lambda i:
         list_sum(list_transform(range(3), lambda q:
           list_sum(list_transform(range(4), lambda j: {_w_sql("(3 * q)", "i", "j")} * h[j + 1]))
           + {_w_sql("(3 * q + 2)", "i", "0")}))
         + coalesce(v[i + 1], 0)) AS value
FROM h LEFT JOIN msum USING (node_id)"""


GATED_RESIDUAL_SQL = f"""WITH {LAYER_CTES},
sg AS (SELECT node_id, h, list_transform(range(4), lambda i: {_w_sql(2, "i", "0")}
         + list_sum(list_transform(range(4), lambda j:
             {_w_sql(0, "i", "j")} * h[j + 1] + {_w_sql(1, "i", "j")} * m[j + 1]))) AS nw
       FROM nb JOIN h USING (node_id)),
g AS (SELECT node_id, h, nw, 1 / (1 + exp(-(list_sum(list_transform(range(4), lambda j:
        {_w_sql(4, "0", "j")} * nw[j + 1])) + {_w_sql(4, "1", "0")}))) AS gate FROM sg)
SELECT node_id, gate, list_transform(range(4), lambda i: h[i + 1] + gate * nw[i + 1]) AS value FROM g"""


def _mlp_sql(k: int, x: str) -> str:
    """``ELU((W_k x + b_(k+1)) / sqrt(1 + 1e-5))`` as a DuckDB list expression."""
    pre = (f"(({_w_sql(k + 1, 'i', '0')} + list_sum(list_transform(range(4), lambda j: "
           f"{_w_sql(k, 'i', 'j')} * {x}[j + 1]))) / sqrt(1 + 1e-5))")
    return f"list_transform(range(4), lambda i: CASE WHEN {pre} > 0 THEN {pre} ELSE exp({pre}) - 1 END)"


CLASSIFIER_HEAD_SQL = f"""WITH {NODES_CTE}, {BASE_CTE},
h AS (SELECT node_id, x[1:4] AS h FROM base),
g AS (SELECT node_id, list_transform(range(4), lambda i: h[i + 1] + 0.618 ^ 2 * y[i + 1]) AS g
      FROM (SELECT node_id, h, {_mlp_sql(0, "h")} AS y FROM h)),
f AS (SELECT node_id, list_transform(range(4), lambda i: g[i + 1] + 0.618 ^ 3 * y[i + 1]) AS f
      FROM (SELECT node_id, g, {_mlp_sql(2, "g")} AS y FROM g))
SELECT node_id, list_transform(range(23), lambda i: {_w_sql(5, "i", "0")}
         + list_sum(list_transform(range(4), lambda j: {_w_sql(4, "i", "j")} * f[j + 1]))) AS logits
FROM f"""


def _dims(expr: str, agg: str, over: str = "") -> str:
    """``[agg(expr[1]) over, ..., agg(expr[4]) over]``."""
    return "[" + ", ".join(f"{agg}({expr}[{d}]){over}" for d in range(1, 5)) + "]"


BATCH_NORM_SQL = f"""WITH {NODES_CTE}, {BASE_CTE}, {LAB_CTE}, {SEEDS_CTE},
h AS (SELECT node_id, x[1:4] AS h FROM base),
sh AS (SELECT s.batch_id, s.node_id, h.h FROM seeds s JOIN h USING (node_id)),
st AS (SELECT batch_id, {_dims("h", "avg")} AS mu, {_dims("h", "var_pop")} AS v FROM sh GROUP BY batch_id)
SELECT batch_id, node_id,
       list_transform(range(4), lambda i: (h[i + 1] - mu[i + 1]) / sqrt(v[i + 1] + 1e-5)) AS value
FROM sh JOIN st USING (batch_id)"""

_ELU_Y = ("list_transform(range(4), lambda i: CASE WHEN {p} > 0 THEN {p} ELSE exp({p}) - 1 END)")
_SKIP_PRE = (f"({_w_sql(6, 'i', '0')} + list_sum(list_transform(range(8), lambda j: "
             f"{_w_sql(5, 'i', 'j')} * list_concat(m, h)[j + 1])))")

SKIP_CONCAT_SQL = f"""WITH {LAYER_CTES},
yy AS (SELECT node_id, {_ELU_Y.format(p=_SKIP_PRE)} AS y FROM nb JOIN h USING (node_id)),
ys AS (SELECT node_id, y, {_dims("y", "avg", " OVER ()")} AS mu, {_dims("y", "var_pop", " OVER ()")} AS v
       FROM yy)
SELECT node_id, list_transform(range(4), lambda i: (y[i + 1] - mu[i + 1]) / sqrt(v[i + 1] + 1e-5)) AS value
FROM ys"""


RELATION_ATTENTION_SQL = f"""WITH {RELATION_CTES},
hq AS (SELECT node_id, h, unnest(range(3)) AS q FROM h),
oo AS (SELECT hq.node_id, hq.q, list_transform(range(4), lambda i:
         list_sum(list_transform(range(4), lambda j: {_w_sql("(3 * q)", "i", "j")} * h[j + 1]))
         + {_w_sql("(3 * q + 2)", "i", "0")} + coalesce(mm.v[i + 1], 0)) AS o
       FROM hq LEFT JOIN mm ON mm.node_id = hq.node_id AND mm.r = hq.q),
sc AS (SELECT node_id, o, list_sum(list_transform(range(4), lambda j: {_w_sql(9, "0", "j")} * o[j + 1]))
                          + {_w_sql(9, "1", "0")} AS s FROM oo),
be AS (SELECT node_id, o, exp(s - max(s) OVER (PARTITION BY node_id)) AS x FROM sc),
bb AS (SELECT node_id, o, x / sum(x) OVER (PARTITION BY node_id) AS beta FROM be)
SELECT node_id, [sum(beta * o[1]), sum(beta * o[2]), sum(beta * o[3]), sum(beta * o[4])] AS value
FROM bb GROUP BY node_id"""


BATCH_NORM_RUNNING_STATS_SQL = f"""WITH RECURSIVE {NODES_CTE}, {BASE_CTE}, {LAB_CTE}, {SEEDS_CTE},
h AS (SELECT node_id, x[1:4] AS h FROM base),
sh AS (SELECT s.batch_id, h.h FROM seeds s JOIN h USING (node_id)),
st AS (SELECT (row_number() OVER (ORDER BY batch_id) - 1)::BIGINT AS k, count(*) AS n,
              {_dims("h", "avg")} AS mu, {_dims("h", "var_samp")} AS v
       FROM sh GROUP BY batch_id),
run(k, mean, var) AS (
  SELECT -1::BIGINT, [0.0, 0.0, 0.0, 0.0]::DOUBLE[], [1.0, 1.0, 1.0, 1.0]::DOUBLE[]
  UNION ALL
  SELECT st.k, list_transform(range(4), lambda i: 0.9 * run.mean[i + 1] + 0.1 * st.mu[i + 1]),
         CASE WHEN st.n >= 2 THEN list_transform(range(4), lambda i: 0.9 * run.var[i + 1] + 0.1 * st.v[i + 1])
              ELSE run.var END
  FROM run JOIN st ON st.k = run.k + 1),
last AS (SELECT mean, var FROM run ORDER BY k DESC LIMIT 1)
SELECT d::INTEGER AS dim, mean[d + 1] AS running_mean, var[d + 1] AS running_var
FROM (SELECT mean, var, unnest(range(4)) AS d FROM last)"""


def neighbor_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the neighbours' first four features over the prepared graph."""
    x = LayerInputs(spark, data_dir)
    return LY.neighbor_mean(x.graph, x.h, WIDTH).select("node_id", F.col("m").alias("value"))


def sage_conv(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean-aggregation layer with fixed formula weights."""
    x = LayerInputs(spark, data_dir)
    return LY.sage_conv(x.graph, x.h, W(0), W(1), b(2))


def gcn_conv(spark: SparkSession, data_dir: str) -> DataFrame:
    """One graph convolution with symmetric degree normalization and fixed formula weights."""
    x = LayerInputs(spark, data_dir)
    return LY.gcn_conv(x.graph, x.h, W(0), b(1))


def edge_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attention weight of every prepared-graph row, normalized over its target's in-rows."""
    x = LayerInputs(spark, data_dir)
    out = LY.edge_softmax(x.graph, x.h, W(0), W(1)[0], W(2)[0])
    return out.select("src", "dst", F.col("copy").cast("int"), "alpha")


def gat_conv(spark: SparkSession, data_dir: str) -> DataFrame:
    """One attention head over the prepared graph with fixed formula weights."""
    x = LayerInputs(spark, data_dir)
    return LY.gat_conv(x.graph, x.h, W(0), W(1)[0], W(2)[0], b(3))


def _relation_outputs(x: LayerInputs) -> DataFrame:
    w_self = {r: W(3 * i) for i, r in enumerate(RELS)}
    w_nb = {r: W(3 * i + 1) for i, r in enumerate(RELS)}
    bias = {r: b(3 * i + 2) for i, r in enumerate(RELS)}
    return LY.relation_outputs(x.typed(), x.h, w_self, w_nb, bias, RELS)


def relation_conv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean aggregation with separate weights for cite, cite_by and self_loop, summed."""
    return LY.relation_sum(_relation_outputs(LayerInputs(spark, data_dir)), RELS)


def relation_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-relation layer outputs combined by a softmax over relation scores."""
    outs = _relation_outputs(LayerInputs(spark, data_dir))
    return LY.relation_attention(outs, RELS, W(9)[0], W(9)[1][0])


def _seed_h(x: LayerInputs) -> DataFrame:
    batches = SA.seed_batches(SA.train_seeds(x.t.labels), 1024, 0)
    return batches.select("batch_id", "node_id").join(x.h, "node_id")


def batch_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each seed's first four features with its batch's own mean and population variance."""
    x = LayerInputs(spark, data_dir)
    return LY.batch_norm_train(_seed_h(x), WIDTH).select("batch_id", "node_id", "value")


def batch_norm_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean and variance after feeding the seed batches in order, momentum 0.1."""
    x = LayerInputs(spark, data_dir)
    seeds = _seed_h(x)
    stats = seeds.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(F.col("h")[i]) for i in range(WIDTH)]).alias("mean"),
        F.array(*[F.coalesce(F.var_samp(F.col("h")[i]), F.lit(0.0)) for i in range(WIDTH)]).alias("var"))
    return LY.running_norm_stats(stats, WIDTH)


def gated_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-aggregation layer added to its input through a per-paper sigmoid gate."""
    x = LayerInputs(spark, data_dir)
    new = LY.sage_conv(x.graph, x.h, W(0), W(1), b(2)).withColumnRenamed("value", "new")
    j = x.h.join(new, "node_id")
    gate, value = LY.gated_residual("h", "new", W(4)[0], W(4)[1][0])
    return j.select("node_id", gate.alias("gate"), value.alias("value"))


def skip_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour mean and own vector concatenated, projected, ELU, normalized over all papers."""
    x = LayerInputs(spark, data_dir)
    m = LY.neighbor_mean(x.graph, x.h, WIDTH)
    j = x.h.join(m, "node_id")
    y = F.transform(linear(F.concat("m", "h"), W(5, WIDTH, 2 * WIDTH), b(6)), elu)
    return LY.global_norm(j.select("node_id", y.alias("y")), WIDTH, "y").select("node_id", "value")


def classifier_head(spark: SparkSession, data_dir: str, n_layers: int = 2,
                    n_classes: int = 23) -> DataFrame:
    """Residual head in scoring mode with running statistics (mean 0, var 1)."""
    x = LayerInputs(spark, data_dir)
    norm = 1.0 / (1.0 + LY.BN_EPS) ** 0.5

    def mlp(col, k):
        return F.transform(linear(col, W(k), b(k + 1)), lambda v: elu(v * F.lit(norm)))

    g = vadd("h", vscale(mlp(F.col("h"), 0), 0.618 ** n_layers))
    df = x.h.select("node_id", g.alias("g"))
    f = vadd("g", vscale(mlp(F.col("g"), 2), 0.618 ** (n_layers + 1)))
    logits = linear(f, W(4, n_classes, WIDTH), b(5, n_classes))
    return df.select("node_id", logits.alias("logits"))


def gat_conv_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two attention heads over the prepared graph: averaged, as between the layers of
    a label-input model, and concatenated, as in a plain one."""
    x = LayerInputs(spark, data_dir)
    heads = [(W(4 * k), W(4 * k + 1)[0], W(4 * k + 2)[0]) for k in range(2)]
    out = LY.gat_heads(x.graph, x.h, heads, [b(3), b(7)]).select(
        "node_id", F.transform("heads", lambda o: F.transform(o, lambda v: F.greatest(v, F.lit(0.0)))).alias("o"))
    return out.select("node_id", vscale(vadd(F.col("o")[0], F.col("o")[1]), 0.5).alias("averaged"),
                      F.flatten("o").alias("concatenated"))


def relation_gat_conv(spark: SparkSession, data_dir: str) -> DataFrame:
    """An attention head per relation (cite, cite_by, self_loop), the relations then
    weighed by a softmax over their scores."""
    x = LayerInputs(spark, data_dir)
    typed, outputs = x.typed(), x.nodes
    for r, name in enumerate(RELS):
        one = LY.gat_conv(typed.filter(F.col("rel") == name), x.h, W(4 * r), W(4 * r + 1)[0], W(4 * r + 2)[0],
                          b(4 * r + 3)).withColumnRenamed("value", "_v")
        outputs = outputs.join(one, "node_id", "left").withColumn(
            f"o_{name}", F.coalesce("_v", array_lit(b(4 * r + 3)))).drop("_v")
    return LY.relation_attention(outputs, RELS, W(12)[0], 0.0)


def relation_gcn_conv(spark: SparkSession, data_dir: str) -> DataFrame:
    """A graph convolution of half width for citing and one for being cited, side by side."""
    x = LayerInputs(spark, data_dir)
    cite = G.distinct_pairs(x.edges)
    cited_by = cite.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    first, second = (LY.gcn_conv(edges, x.h, W(2 * r, 2), b(2 * r + 1, 2)).withColumnRenamed("value", f"o{r}")
                     for r, edges in enumerate((cite, cited_by)))
    return first.join(second, "node_id").select("node_id", F.concat("o0", "o1").alias("value"))


def plain_classifier_head(spark: SparkSession, data_dir: str, n_classes: int = 23) -> DataFrame:
    """Classifier head without residuals in training mode: two batch normalizations
    with learned scale and shift, over all papers as one batch."""
    x = LayerInputs(spark, data_dir)

    def norm(df, col, k):
        return LY.global_norm(df, WIDTH, col, scale=[1 + g for g in W(k)[0]], shift=W(k)[1])

    hidden = norm(x.h, "h", 6).select("node_id", linear("value", W(0), b(1)).alias("y"))
    return norm(hidden, "y", 7).select("node_id", linear(
        F.transform("value", elu), W(4, n_classes, WIDTH), b(5, n_classes)).alias("logits"))
