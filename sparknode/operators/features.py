"""Feature engineering: validation, moments, z-scores, PCA and assembly.

Per-dimension statistics are one vector aggregate with map-side partial
states, so the shuffle carries one small state per partition however many
papers there are.  Only the fitted statistics (a few numbers per dimension) reach the
driver, to be applied as literal arrays in a narrow map.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparknode.functions.vectors import is_finite_array

BASE_WIDTH = 300
EMBED_WIDTH = 64


def tag_vectors(df: DataFrame, col: str, nodes: DataFrame, width: int) -> DataFrame:
    """Add ``reason``: NULL for a valid row, else why it is rejected."""
    known = nodes.select("node_id", F.lit(True).alias("_known"))
    tagged = df.join(known, "node_id", "left")
    reason = (F.when(F.col("_known").isNull(), "unknown node")
              .when(F.col(col).isNull(), "null")
              .when(F.size(col) != width, "wrong width")
              .when(~F.coalesce(is_finite_array(col), F.lit(False)), "non-finite"))
    return tagged.withColumn("reason", reason).drop("_known")


def valid_vectors(df: DataFrame, col: str, nodes: DataFrame, width: int) -> DataFrame:
    """One valid ``array<double>`` per known node.  Repeated rows of a node
    are copies, so any one of them stands for the node."""
    known = nodes.select("node_id")
    return (df.join(known, "node_id", "left_semi")
            .filter(F.col(col).isNotNull() & (F.size(col) == width) & is_finite_array(col))
            .select("node_id", col)
            .dropDuplicates(["node_id"])  # moves the values as they are stored
            .select("node_id", F.col(col).cast("array<double>").alias(col)))


def base_vectors(paper_features: DataFrame, nodes: DataFrame, width: int = BASE_WIDTH) -> DataFrame:
    return valid_vectors(paper_features, "features", nodes, width)


def embedding_vectors(embedding_sets: DataFrame, nodes: DataFrame, set_id: int = 1,
                      width: int = EMBED_WIDTH) -> DataFrame:
    chosen = embedding_sets.filter(F.col("set_id") == set_id).select("node_id", "embedding")
    return valid_vectors(chosen, "embedding", nodes, width)


def moments(df: DataFrame, col: str = "features") -> DataFrame:
    """``(dim, n, mean, std)`` per dimension, population deviation.

    One vector aggregate (Spark ML's ``Summarizer``) folds whole vectors per
    partition and merges the partial states, so no row is exploded per
    dimension and the shuffle carries one small state per partition.
    """
    stats = df.select(Summarizer.metrics("mean", "variance", "count").summary(
        array_to_vector(col)).alias("s"))
    n = F.col("s.count")
    pop_var = F.transform(vector_to_array("s.variance"),
                          lambda v: F.greatest(v * (n - 1) / n, F.lit(0.0)))
    return (stats.select(n.alias("n"), F.arrays_zip(vector_to_array("s.mean").alias("m"),
                                                     pop_var.alias("v")).alias("z"))
            .select("n", F.posexplode("z").alias("dim", "mv"))
            .select(F.col("dim").cast("int"), F.col("n").cast("long"),
                    F.col("mv.m").alias("mean"), F.sqrt("mv.v").alias("std")))


def fit_moments(df: DataFrame, col: str) -> tuple[list[float], list[float]]:
    rows = sorted(moments(df, col).collect(), key=lambda r: r["dim"])
    return [r["mean"] for r in rows], [r["std"] for r in rows]


def apply_standardize(df: DataFrame, col: str, mean: list[float], std: list[float],
                      out: str | None = None) -> DataFrame:
    """``(x - mean) / std`` per dimension; 0 where std is 0."""
    mean_a = F.lit([float(m) for m in mean])
    inv_a = F.lit([0.0 if s == 0 else 1.0 / float(s) for s in std])
    z = F.transform(col, lambda x, i: (x - F.element_at(mean_a, i + 1)) * F.element_at(inv_a, i + 1))
    return df.withColumn(out or col, z)


def standardize(df: DataFrame, col: str = "features", out: str | None = None) -> DataFrame:
    mean, std = fit_moments(df, col)
    return apply_standardize(df, col, mean, std, out)


def pca(df: DataFrame, col: str = "features", k: int = 196, least: float = 0.0) -> DataFrame:
    """Project centred vectors on the top-k covariance eigenvectors, each
    signed so that its largest-magnitude entry is positive (no whitening).
    Components whose eigenvalue is under ``least`` of the largest are 0.

    The covariance is a distributed Gram aggregation inside Spark ML; only the
    d x k component matrix comes back to fix signs.
    """
    mean, _ = fit_moments(df, col)
    mean_a = F.lit([float(m) for m in mean])
    centred = df.withColumn("_c", array_to_vector(
        F.transform(col, lambda x, i: x - F.element_at(mean_a, i + 1))))
    model = PCA(k=k, inputCol="_c", outputCol="_p").fit(centred)
    comps = model.pc.toArray()  # d x k
    signs = [1.0 if comps[int(np.argmax(np.abs(comps[:, j]))), j] >= 0 else -1.0
             for j in range(comps.shape[1])]
    shares = model.explainedVariance.toArray()
    signs = [0.0 if share < least * shares[0] else sign for sign, share in zip(signs, shares)]
    sign_a = F.lit(signs)
    projected = model.transform(centred)
    return (projected.withColumn(col, F.transform(vector_to_array("_p"),
                                                  lambda x, i: x * F.element_at(sign_a, i + 1)))
            .drop("_c", "_p"))


def concat_blocks(left: DataFrame, right: DataFrame, left_col: str, right_col: str,
                  out: str = "features") -> DataFrame:
    """Inner join two vector blocks per node and concatenate them."""
    return (left.select("node_id", F.col(left_col).alias("_l"))
            .join(right.select("node_id", F.col(right_col).alias("_r")), "node_id")
            .select("node_id", F.concat("_l", "_r").alias(out)))


def degree_block(deg: DataFrame) -> DataFrame:
    return deg.select("node_id", F.array(F.col("in_degree").cast("double"),
                                         F.col("out_degree").cast("double")).alias("deg"))


def join_blocks(base: DataFrame, emb: DataFrame | None, deg: DataFrame) -> DataFrame:
    """(node_id, base, emb, deg) of the nodes that have a base vector and, unless
    ``emb`` is None, an embedding."""
    joined = base.select("node_id", F.col("features").alias("base"))
    if emb is None:
        joined = joined.withColumn("emb", F.array().cast("array<double>"))
    else:
        joined = joined.join(emb.select("node_id", F.col("embedding").alias("emb")), "node_id")
    return joined.join(degree_block(deg), "node_id")


def assemble(blocks: DataFrame, recipe: str = "default", pca_k: int = 196) -> DataFrame:
    """Model input vectors from the table of :func:`join_blocks`, which is read
    once per fit and is best written first.

    ``default``: standardize(base ‖ emb) ‖ degrees.
    ``alt``: standardize(base ‖ degrees) ‖ emb (embeddings unscaled).
    ``pca``: standardize(pca(base) ‖ emb) ‖ degrees.
    ``alt_pca``: pca(standardize(base) ‖ degrees) ‖ emb.
    """
    if recipe == "pca":
        blocks = pca(blocks, "base", pca_k)
    if recipe in ("default", "pca"):
        x, rest = standardize(blocks.withColumn("x", F.concat("base", "emb")), "x"), "deg"
    elif recipe == "alt":
        x, rest = standardize(blocks.withColumn("x", F.concat("base", "deg")), "x"), "emb"
    elif recipe == "alt_pca":
        x = standardize(blocks, "base").withColumn("x", F.concat("base", "deg"))
        x, rest = pca(x, "x", pca_k, least=1e-9), "emb"
    else:
        raise ValueError(f"unknown recipe {recipe!r}")
    return x.select("node_id", F.concat("x", rest).alias("features"))
