"""Scoring papers with a trained graph network, given its weights.

A network is a chain of joins: a layer multiplies every node's vector by its
matrices, sums the narrow products over the rows into each node, and the last
map turns states into class scores.  Matrix products run on Arrow batches; sums
are partial aggregates per dimension.  The second layer is computed for the
scored nodes alone.  Weights are a table of named parameters of fixed size.

All three kinds take node features followed by the vector of the node's known
label, have two layers joined by a gated residual, and normalize with the
moments that training left behind.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparknode.operators import layers as LY

GOLDEN = 0.618        # weight of the head's residual blocks, to the power of their depth
LAYERS = 2
PARAMS = "name string, shape array<int>, values array<double>"


def save_parameters(spark: SparkSession, params: dict, path: str) -> None:
    """Store named arrays as a table."""
    rows = [(name, list(np.shape(value)), np.ravel(value).astype(float).tolist()) for name, value in params.items()]
    spark.createDataFrame(rows, PARAMS).coalesce(1).write.parquet(path)


def load_parameters(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """The named arrays of a network; their size doesn't depend on the graph."""
    return {row["name"]: np.array(row["values"]).reshape(row["shape"])
            for row in spark.read.schema(PARAMS).parquet(path).collect()}


def on_vectors(function, *columns) -> Column:
    """Apply ``function`` to whole batches of vectors: it takes one matrix per column,
    with a row per node, and returns a matrix."""
    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    @F.arrow_udf("array<double>")
    def run(*batch: pa.Array) -> pa.Array:
        if not len(batch[0]):
            return pa.array([], pa.list_(pa.float64()))
        out = np.ascontiguousarray(function(*map(matrix, batch)))
        ends = np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()))

    return run(*[F.col(c) if isinstance(c, str) else c for c in columns])


def _relu(x):
    return np.maximum(x, 0)


def _elu(x):
    return np.where(x > 0, x, np.expm1(np.minimum(x, 0)))


class _Maps:
    """The node-wise parts of a network, as functions of matrices."""

    def __init__(self, params: dict[str, np.ndarray]):
        self.params = params

    def affine(self, x, name: str):
        return x @ self.params[f"{name}.weight"].T + self.params[f"{name}.bias"]

    def norm(self, x, name: str):
        """Batch normalization with stored moments; a layer that has none saved is
        as it was before training, with mean 0 and variance 1."""
        mean, var, scale, shift = (self.params.get(f"{name}.{part}", default) for part, default in (
            ("mean", 0.0), ("var", 1.0), ("scale", 1.0), ("shift", 0.0)))
        return (x - mean) / np.sqrt(var + LY.BN_EPS) * scale + shift

    def skip(self, layer: int, found, own):
        """What a layer found, next to the node's own state, back at the hidden width."""
        name = f"skip{layer}"
        return self.norm(_elu(self.affine(np.hstack([found, own]), name)), f"{name}.norm")

    def gated(self, old, new):
        return old + new / (1 + np.exp(-self.affine(new, "gate")))

    def residual_head(self, state):
        state = self.norm(state, "last.norm")
        for depth, name in enumerate(("head1", "head2"), LAYERS):
            state = state + GOLDEN ** depth * _elu(self.norm(self.affine(state, name), f"{name}.norm"))
        return self.affine(state, "classes")

    def plain_head(self, state):
        state = self.norm(state, "last.norm")
        return self.affine(_elu(self.norm(self.affine(state, "head1"), "head1.norm")), "classes")


def _into(graph: DataFrame, targets: DataFrame) -> DataFrame:
    """The rows of the graph that end in a target."""
    return graph.join(targets.select(F.col("node_id").alias("dst")), "dst", "left_semi")


def score_sage(graph: DataFrame, inputs: DataFrame, targets: DataFrame, params: dict, save) -> DataFrame:
    """Mean aggregation: a node's own product plus the mean product of its neighbours.

    ``graph`` has a row into every node, ``inputs`` is (node_id, x), ``targets`` the
    nodes to score.  ``save(df, name)`` writes an intermediate table.  Returns
    (node_id, logits).
    """
    maps = _Maps(params)

    def layer(rows, nodes, col, number, wanted):
        sent = nodes.select("node_id", on_vectors(lambda x: x @ params[f"layer{number}.neighbors"].T, col).alias("_sent"))
        width = len(params[f"layer{number}.neighbors"])
        mean = LY.neighbor_mean(rows, sent, width, "_sent")
        return nodes.join(wanted, "node_id", "left_semi").join(mean, "node_id").select(
            "node_id", col, on_vectors(lambda x, m: maps.affine(x, f"layer{number}") + m, col, "m").alias("s"))

    first = save(layer(graph, inputs, "x", 0, inputs).select("node_id", on_vectors(_relu, "s").alias("h")), "first-layer")
    second = layer(_into(graph, targets), first, "h", 1, targets)
    return second.select("node_id", on_vectors(lambda h, s: maps.residual_head(maps.gated(h, s)), "h", "s").alias("logits"))


def score_gcn(graph: DataFrame, inputs: DataFrame, targets: DataFrame, params: dict, save) -> DataFrame:
    """Graph convolution: the sum of the neighbours' products, each divided by the root of
    both ends' degrees.  Arguments and result as in :func:`score_sage`."""
    maps = _Maps(params)
    degrees = save(LY.graph_degrees(graph), "degrees")

    def layer(rows, nodes, col, number, wanted):
        weight = params[f"layer{number}.weight"]
        sent = nodes.join(degrees, "node_id").select("node_id", on_vectors(
            lambda x, n: x @ weight.T / np.sqrt(n), col, F.array(F.col("out_n").cast("double"))).alias("_sent"))
        found = LY.neighbor_sum(rows, sent, len(weight), "_sent").select("node_id", "s")
        return nodes.join(wanted, "node_id", "left_semi").join(found, "node_id").join(degrees, "node_id").select(
            "node_id", col, on_vectors(lambda x, s, n: maps.skip(number, _relu(
                s / np.sqrt(n) + params[f"layer{number}.bias"]), x), col, "s", F.array(F.col("in_n").cast("double"))).alias("s"))

    first = save(layer(graph, inputs, "x", 0, inputs).select("node_id", on_vectors(_relu, "s").alias("h")), "first-layer")
    second = layer(_into(graph, targets), first, "h", 1, targets)
    return second.select("node_id", on_vectors(lambda h, s: maps.residual_head(maps.gated(h, s)), "h", "s").alias("logits"))


def score_gat(graph: DataFrame, inputs: DataFrame, targets: DataFrame, params: dict, save) -> DataFrame:
    """Attention: per head, the neighbours' products weighed by how well both ends match;
    heads are averaged.  Arguments and result as in :func:`score_sage`."""
    maps = _Maps(params)
    heads = len({name.split(".")[1] for name in params if name.startswith("layer0.head")})

    def layer(rows, nodes, col, number, wanted):
        result = nodes.join(wanted, "node_id", "left_semi")
        for head in range(heads):
            weight, source, target, bias = (params[f"layer{number}.head{head}.{part}"] for part in (
                "weight", "source", "target", "bias"))
            states = save(nodes.select("node_id", on_vectors(lambda x: x @ weight.T, col).alias("_z")).select(
                "node_id", F.array("_z").alias("_z"), on_vectors(lambda z: z @ source.T, "_z").alias("_sl"),
                on_vectors(lambda z: z @ target.T, "_z").alias("_sr")), f"layer-{number}-head-{head}")
            found = LY.attend(rows, states, 1, len(weight)).select("node_id", on_vectors(
                lambda s: _relu(s + bias), F.col("heads")[0]).alias(f"_o{head}"))
            result = result.join(found, "node_id")
        return result.select("node_id", col, on_vectors(
            lambda x, *found: maps.skip(number, sum(found) / heads, x), col, *[f"_o{k}" for k in range(heads)]).alias("s"))

    first = save(layer(graph, inputs, "x", 0, inputs).select("node_id", F.col("s").alias("h")), "first-layer")
    second = layer(_into(graph, targets), first, "h", 1, targets)
    return second.select("node_id", on_vectors(lambda h, s: maps.plain_head(maps.gated(h, s)), "h", "s").alias("logits"))
