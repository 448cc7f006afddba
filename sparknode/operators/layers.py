"""Graph layers as joins and partial aggregations over ``(node_id, h)`` tables.

Node states are ``array<double>``.  A layer projects node-wise first when
that narrows the vector (sums and means commute with the linear map), joins
the messages to the edges on ``src``, and sums them per ``dst`` with one
``sum`` per dimension, which Spark combines map-side.  Softmax over a node's
incoming edges is a max and a sum per ``dst``, each an aggregate joined back,
never a window holding a hub's edge list.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparknode.functions.vectors import (dot, gather_dims, leaky_relu, linear, sigmoid, sum_dims,
                                         vadd, vscale)

BN_EPS = 1e-5


def formula_weight(k: int, rows: int, cols: int) -> np.ndarray:
    """Fixed test weights ``W_k[i][j] = ((7i + 3j + 5k) mod 11 - 5) / 10``."""
    i = np.arange(rows)[:, None]
    j = np.arange(cols)[None, :]
    return ((7 * i + 3 * j + 5 * k) % 11 - 5) / 10.0


def formula_bias(k: int, rows: int) -> np.ndarray:
    return formula_weight(k, rows, 1)[:, 0]


def _msg(edges: DataFrame, h: DataFrame, col: str) -> DataFrame:
    return edges.join(h.select(F.col("node_id").alias("src"), F.col(col).alias("_x")), "src")


def neighbor_sum(edges: DataFrame, h: DataFrame, width: int, col: str = "h",
                 weight: str | None = None) -> DataFrame:
    """``(node_id, s, n)``: the (optionally weighted) sum of source vectors
    over rows into each node, and the number of rows."""
    m = _msg(edges, h, col)
    x = F.col("_x") if weight is None else F.transform("_x", lambda v: v * F.col(weight))
    agg = m.withColumn("_x", x).groupBy("dst").agg(
        *sum_dims("_x", width), F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("dst").alias("node_id"), gather_dims(width).alias("s"), "n")


def neighbor_mean(edges: DataFrame, h: DataFrame, width: int, col: str = "h") -> DataFrame:
    """Mean of ``h_u`` over rows ``u -> v``, with multiplicity; nodes with no
    row get no output row."""
    s = neighbor_sum(edges, h, width, col)
    return s.select("node_id", F.transform("s", lambda x: x / F.col("n")).alias("m"), "n")


def sage_conv(edges: DataFrame, h: DataFrame, w_self, w_nb, bias, col: str = "h") -> DataFrame:
    """``W_self h_v + W_nb mean(h_u) + b``; an empty mean is zero."""
    width = len(w_nb[0])
    m = neighbor_mean(edges, h, width, col)
    j = h.select("node_id", F.col(col).alias("_h")).join(m, "node_id", "left")
    zero = F.array(*[F.lit(0.0)] * width)
    mm = F.coalesce(F.col("m"), zero)
    return j.select("node_id", vadd(linear("_h", w_self, bias), linear(mm, w_nb)).alias("value"))


def graph_degrees(edges: DataFrame) -> DataFrame:
    """In- and out-row counts of a graph, as (node_id, in_n, out_n)."""
    c = edges.select(F.explode(F.array(
        F.struct(F.col("dst").alias("node_id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("node_id"), F.lit(0).alias("i"), F.lit(1).alias("o")))).alias("c"))
    return c.select("c.*").groupBy("node_id").agg(F.sum("i").alias("in_n"), F.sum("o").alias("out_n"))


def gcn_conv(edges: DataFrame, h: DataFrame, weight, bias, col: str = "h",
             norm: str = "both") -> DataFrame:
    """``b + sum_u W h_u / sqrt(out(u) in(v))`` with degrees floored at 1.
    ``norm='right'`` divides by ``in(v)`` only and ``'none'`` just sums."""
    width = len(weight)
    deg = graph_degrees(edges)
    z = h.join(deg, "node_id", "left").select(
        "node_id",
        F.coalesce(F.col("in_n"), F.lit(0)).alias("in_n"),
        (F.transform(linear(col, weight), lambda x: x / F.sqrt(F.greatest(
            F.coalesce(F.col("out_n"), F.lit(0)), F.lit(1)).cast("double")))
         if norm == "both" else linear(col, weight)).alias("_z"))
    s = neighbor_sum(edges, z, width, "_z")
    j = z.select("node_id", "in_n").join(s, "node_id", "left")
    din = F.greatest(F.col("in_n"), F.lit(1)).cast("double")
    scale = {"both": F.lit(1.0) / F.sqrt(din), "right": F.lit(1.0) / din, "none": F.lit(1.0)}[norm]
    zero = F.array(*[F.lit(0.0)] * width)
    agg = F.transform(F.coalesce(F.col("s"), zero), lambda x: x * scale)
    return j.select("node_id", vadd(agg, F.array(*[F.lit(float(b)) for b in bias])).alias("value"))


def _head_states(h: DataFrame, heads, col: str) -> DataFrame:
    """Per node and head ``(W, a_l, a_r)``: ``_z = W h``, ``_sl = a_l.z`` and ``_sr = a_r.z``."""
    z = h.select("node_id", F.array(*[linear(col, w) for w, _, _ in heads]).alias("_z"))
    return z.select("node_id", "_z",
                    F.array(*[dot(F.col("_z")[k], a) for k, (_, a, _) in enumerate(heads)]).alias("_sl"),
                    F.array(*[dot(F.col("_z")[k], a) for k, (_, _, a) in enumerate(heads)]).alias("_sr"))


def _attention(edges: DataFrame, z: DataFrame, n_heads: int, slope: float) -> tuple[DataFrame, DataFrame]:
    """Edges with their source's ``_sl`` (one entry per head), and per target ``_sr``
    and ``_top``, the largest score into it.

    An edge scores ``LeakyReLU(_sl of u + _sr of v)``.  That grows with the source's
    term, so the largest score into a node follows from the largest source term, a
    partial aggregate.
    """
    sent = edges.join(z.select(F.col("node_id").alias("src"), "_sl"), "src")
    top = sent.groupBy("dst").agg(F.array(*[F.max(F.col("_sl")[k]) for k in range(n_heads)]).alias("_t"))
    goals = top.join(z.select(F.col("node_id").alias("dst"), "_sr"), "dst").select(
        "dst", "_sr", F.zip_with("_t", "_sr", lambda t, r: leaky_relu(t + r, slope)).alias("_top"))
    return sent, goals


def _shares(slope: float):
    """Per head, the exponential of an edge's score less the target's largest."""
    scores = F.zip_with("_sl", "_sr", lambda x, y: leaky_relu(x + y, slope))
    return F.zip_with(scores, "_top", lambda e, m: F.exp(e - m))


def _salted_sum(rows: DataFrame, sums: dict) -> DataFrame:
    """Sums per ``dst``, first over parts of its rows, so that the join before may
    split a hub's rows over tasks."""
    parts = rows.withColumn("_part", F.pmod(F.xxhash64("src"), F.lit(16))).groupBy("dst", "_part") \
        .agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    return parts.groupBy("dst").agg(*[F.sum(name).alias(name) for name in sums])


def edge_softmax(edges: DataFrame, h: DataFrame, weight, a_l, a_r, col: str = "h",
                 slope: float = 0.2) -> DataFrame:
    """Attention weight of every edge, normalized over the target's in-edges."""
    sent, goals = _attention(edges, _head_states(h, [(weight, a_l, a_r)], col), 1, slope)
    total = _salted_sum(sent.join(goals, "dst").withColumn("_ex", _shares(slope)[0]), {"_sum": F.col("_ex")})
    keep = [c for c in edges.columns if c not in ("src", "dst")]
    return sent.join(goals.join(total, "dst"), "dst").select(
        "src", "dst", *keep, (_shares(slope)[0] / F.col("_sum")).alias("alpha"))


def attend(edges: DataFrame, z: DataFrame, n_heads: int, width: int, slope: float = 0.2) -> DataFrame:
    """``(node_id, heads)``: for every head the sum of ``alpha_uv z_u``, normalized after
    summing.  ``z`` has ``_z``, ``_sl`` and ``_sr`` per node, as arrays over heads.

    Edges are weighed before they meet the vectors, which are then summed where they
    are: only weights and partial sums move, not a vector per edge."""
    sent, goals = _attention(edges, z, n_heads, slope)
    weighed = sent.join(goals, "dst").select("src", "dst", _shares(slope).alias("_ex"))
    rows = weighed.join(z.select(F.col("node_id").alias("src"), "_z"), "src")
    sums = [F.sum(F.col("_ex")[k]).alias(f"_t{k}") for k in range(n_heads)]
    sums += [F.sum(F.col("_ex")[k] * F.col("_z")[k][i]).alias(f"_s{k}_{i}") for k in range(n_heads) for i in range(width)]
    total = rows.groupBy("dst").agg(*sums)
    return total.select(F.col("dst").alias("node_id"), F.array(*[
        F.array(*[F.col(f"_s{k}_{i}") / F.col(f"_t{k}") for i in range(width)]) for k in range(n_heads)]).alias("heads"))


def gat_heads(edges: DataFrame, h: DataFrame, heads, biases, col: str = "h", slope: float = 0.2) -> DataFrame:
    """``(node_id, heads)``: for every head ``(W, a_l, a_r)`` the vector ``b + sum alpha_uv z_u``."""
    found = attend(edges, _head_states(h, heads, col), len(heads), len(heads[0][0]), slope)
    return found.select("node_id", F.array(*[
        F.array(*[F.col("heads")[k][i] + F.lit(float(b)) for i, b in enumerate(bias)])
        for k, bias in enumerate(biases)]).alias("heads"))


def gat_conv(edges: DataFrame, h: DataFrame, weight, a_l, a_r, bias, col: str = "h") -> DataFrame:
    """One attention head."""
    return gat_heads(edges, h, [(weight, a_l, a_r)], [bias], col).select(
        "node_id", F.col("heads")[0].alias("value"))


def relation_messages(typed: DataFrame, h: DataFrame, w_nb: dict, rels, col: str = "h") -> DataFrame:
    """Per (node, relation): ``W_nb[rel] @ mean(h_u)`` over that relation's rows."""
    width = len(next(iter(w_nb.values()))[0])
    m = _msg(typed, h, col).groupBy("dst", "rel").agg(*sum_dims("_x", width),
                                                    F.count(F.lit(1)).alias("n"))
    mean = gather_dims(width, scale=F.lit(1.0) / F.col("n"))
    proj = None
    for r in rels:
        term = linear(mean, w_nb[r])
        proj = F.when(F.col("rel") == r, term) if proj is None else proj.when(F.col("rel") == r, term)
    return m.select(F.col("dst").alias("node_id"), "rel", proj.alias("msg"))


def relation_outputs(typed: DataFrame, h: DataFrame, w_self: dict, w_nb: dict, bias: dict,
                     rels, col: str = "h") -> DataFrame:
    """``(node_id, o_<rel>...)`` with ``o_r = W_self[r] h_v + W_nb[r] m_r + b_r``,
    the mean taken as 0 where a node has no row of that relation."""
    width = len(next(iter(w_self.values())))
    msgs = relation_messages(typed, h, w_nb, rels, col)
    wide = msgs.groupBy("node_id").agg(*[
        F.first(F.when(F.col("rel") == r, F.col("msg")), ignorenulls=True).alias(f"_m_{r}")
        for r in rels])
    zero = F.array(*[F.lit(0.0)] * width)
    j = h.select("node_id", F.col(col).alias("_h")).join(wide, "node_id", "left")
    return j.select("node_id", *[
        vadd(linear("_h", w_self[r], bias[r]), F.coalesce(F.col(f"_m_{r}"), zero)).alias(f"o_{r}")
        for r in rels])


def relation_sum(outputs: DataFrame, rels, how: str = "sum") -> DataFrame:
    """Reduce per-relation outputs element-wise: ``sum``, ``mean``, ``max``,
    ``min``, or ``stack`` (concatenated in relation order)."""
    cols = [F.col(f"o_{r}") for r in rels]
    if how == "stack":
        return outputs.select("node_id", F.concat(*cols).alias("value"))
    reducers = {"sum": lambda a, b: a + b, "mean": lambda a, b: a + b,
                "max": lambda a, b: F.greatest(a, b), "min": lambda a, b: F.least(a, b)}
    if how not in reducers:
        raise ValueError(f"unknown relation aggregate {how!r}")
    total = cols[0]
    for c in cols[1:]:
        total = F.zip_with(total, c, reducers[how])
    if how == "mean":
        total = vscale(total, 1.0 / len(cols))
    return outputs.select("node_id", total.alias("value"))


def relation_attention(outputs: DataFrame, rels, w, c: float) -> DataFrame:
    """Score each relation's vector, softmax across relations, weighted sum."""
    scores = [dot(f"o_{r}", w) + F.lit(float(c)) for r in rels]
    mx = F.greatest(*scores) if len(scores) > 1 else scores[0]
    exps = [F.exp(s - mx) for s in scores]
    total = exps[0]
    for x in exps[1:]:
        total = total + x
    out = None
    for r, x in zip(rels, exps):
        term = vscale(f"o_{r}", x / total)
        out = term if out is None else vadd(out, term)
    return outputs.select("node_id", out.alias("value"))


def batch_norm_train(df: DataFrame, width: int, by: str = "batch_id", col: str = "h",
                     eps: float = BN_EPS) -> DataFrame:
    """Normalize with each group's own mean and population variance."""
    stats = df.groupBy(by).agg(*[F.avg(F.col(col)[i]).alias(f"_mu{i}") for i in range(width)],
                               *[F.var_pop(F.col(col)[i]).alias(f"_v{i}") for i in range(width)])
    j = df.join(stats, by)
    vals = [(F.col(col)[i] - F.col(f"_mu{i}")) / F.sqrt(F.col(f"_v{i}") + F.lit(eps))
            for i in range(width)]
    return j.select(*[c for c in df.columns if c != col], F.array(*vals).alias("value"))


def global_norm(df: DataFrame, width: int, col: str, eps: float = BN_EPS, scale=None, shift=None) -> DataFrame:
    """Normalize each dimension over all rows (population variance), then apply
    a learned ``scale`` and ``shift`` per dimension."""
    scale, shift = scale or [1.0] * width, shift or [0.0] * width
    row = df.agg(*[F.avg(F.col(col)[i]).alias(f"m{i}") for i in range(width)],
                 *[F.var_pop(F.col(col)[i]).alias(f"v{i}") for i in range(width)]).first()
    if row["m0"] is None:  # no rows
        return df.withColumn("value", F.col(col))
    mean = [row[f"m{i}"] for i in range(width)]
    inv = [scale[i] / float(np.sqrt(row[f"v{i}"] + eps)) for i in range(width)]
    return df.withColumn("value", F.array(*[(F.col(col)[i] - F.lit(mean[i])) * F.lit(inv[i]) + F.lit(shift[i])
                                           for i in range(width)]))


def gated_residual(prev: str, new: str, w, c: float):
    """``prev + sigmoid(w . new + c) * new``, as (gate, value) expressions."""
    gate = sigmoid(dot(new, w) + F.lit(float(c)))
    return gate, vadd(prev, F.transform(new, lambda x: x * gate))


def running_norm_stats(stats: DataFrame, width: int, momentum: float = 0.1) -> DataFrame:
    """Running mean and variance after feeding batches in ``batch_id`` order.

    ``stats`` has one row per batch: ``batch_id``, ``n``, ``mean`` and the
    unbiased ``var``.  The update ``r <- (1 - m) r + m x`` unrolls to a
    weighted sum: batch k of K gets weight ``m (1 - m)^(K-1-k)`` and the start
    values (mean 0, variance 1) keep ``(1 - m)^K``.  A batch of one row moves
    the mean but not the variance.  The window runs over the per-batch table,
    one row per batch.
    """
    keep = 1.0 - momentum
    later = Window.orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing)
    has_var = F.when(F.col("n") >= 2, 1).otherwise(0)
    ranked = (stats
              .withColumn("_lm", F.coalesce(F.count(F.lit(1)).over(later), F.lit(0)))
              .withColumn("_lv", F.coalesce(F.sum(has_var).over(later), F.lit(0))))
    wm = F.lit(momentum) * F.pow(F.lit(keep), F.col("_lm"))
    wv = F.when(F.col("n") >= 2, F.lit(momentum) * F.pow(F.lit(keep), F.col("_lv"))) \
        .otherwise(F.lit(0.0))
    agg = ranked.agg(*[F.sum(wm * F.col("mean")[i]).alias(f"m{i}") for i in range(width)],
                     *[F.sum(wv * F.col("var")[i]).alias(f"v{i}") for i in range(width)],
                     F.sum(has_var).alias("Kv"))
    start = F.pow(F.lit(keep), F.col("Kv"))
    return agg.select(F.posexplode(F.array(*[
        F.struct(F.col(f"m{i}").alias("running_mean"), (start + F.col(f"v{i}")).alias("running_var"))
        for i in range(width)])).alias("dim", "s")).select(
        F.col("dim").cast("int"), "s.running_mean", "s.running_var")
