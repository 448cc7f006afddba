"""Jobs that score papers with given network weights, and train the linear classifier."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparknode.functions.vectors import argmax
from sparknode.operators import features as FE
from sparknode.operators import loge
from sparknode.operators import networks as NW
from sparknode.operators import splits as SP
from sparknode.plans.common import Tables, materialize, output_dir, report
from sparknode.plans.feature_jobs import feature_blocks
from sparknode.plans.train_jobs import known_labels
from sparknode.sources import sinks

HIDDEN = 64
N_CLASSES = 23


def example_weight(k: int, rows: int, cols: int) -> np.ndarray:
    """Fixed weights ``W_k[i][j] = ((13ij + 31i + 17j + 7k) mod 101 - 50) / (30 sqrt(cols))``,
    which stand in for trained ones."""
    i, j = np.arange(rows)[:, None], np.arange(cols)[None, :]
    return ((13 * i * j + 31 * i + 17 * j + 7 * k) % 101 - 50) / (30 * np.sqrt(cols))


def _affine(name: str, k: int, rows: int, cols: int) -> dict:
    weight = example_weight(k, rows, cols)
    return {f"{name}.weight": weight, f"{name}.bias": weight[:, 0]}


def example_parameters(kind: str, width: int) -> dict[str, np.ndarray]:
    """A full set of parameters for a network of ``kind`` over inputs of ``width`` values."""
    params = _affine("head1", 20, HIDDEN, HIDDEN) | _affine("classes", 22, N_CLASSES, HIDDEN)
    if kind != "gat":
        params |= _affine("head2", 21, HIDDEN, HIDDEN) | _affine("gate", 4, 1, HIDDEN)
    if kind == "sage":
        for layer, k, cols in ((0, 0, width), (1, 2, HIDDEN)):
            params |= _affine(f"layer{layer}", k, HIDDEN, cols)
            params[f"layer{layer}.neighbors"] = example_weight(k + 1, HIDDEN, cols)
    elif kind == "gcn":
        for layer, k, cols in ((0, 0, width), (1, 2, HIDDEN)):
            params |= _affine(f"layer{layer}", k, HIDDEN, cols) | _affine(f"skip{layer}", k + 1, HIDDEN, HIDDEN + cols)
    elif kind == "gat":
        params |= _affine("gate", 18, 1, HIDDEN)
        for layer, cols in ((0, width), (1, HIDDEN)):
            params |= _affine(f"skip{layer}", 16 + layer, HIDDEN, HIDDEN + cols)
            for head in (0, 1):
                k = 8 * layer + 4 * head
                own = _affine("", k, HIDDEN, cols) | {".source": example_weight(k + 1, 1, HIDDEN),
                                                      ".target": example_weight(k + 2, 1, HIDDEN)}
                params |= {f"layer{layer}.head{head}{part}": value for part, value in own.items()}
    return params


def _score(spark: SparkSession, data_dir: str, kind: str, score, max_norm: float | None,
           weights_dir: str | None, out_dir: str | None) -> DataFrame:
    t = Tables(spark, data_dir)
    name = f"score_label_{kind}"
    out = output_dir(spark, name, out_dir)

    def save(df: DataFrame, table: str) -> DataFrame:
        return materialize(df, os.path.join(out, "steps", table))

    tokens = SP.phase_tokens(t.labels).select("node_id", F.col("score_token").alias("token"))
    known = SP.embed_labels(tokens, SP.formula_label_table(spark), max_norm).select("node_id", "label_vec")
    inputs = save(FE.assemble(feature_blocks(t)).join(known, "node_id").select(
        "node_id", F.concat("features", "label_vec").alias("x")), "inputs")
    if weights_dir is None:
        weights_dir = os.path.join(out, "weights")
        first = inputs.first()
        NW.save_parameters(spark, example_parameters(kind, len(first["x"]) if first else 0), weights_dir)
    with_vector = inputs.select("node_id")
    graph = save(t.prepared.join(with_vector.withColumnRenamed("node_id", "src"), "src", "left_semi")
                 .join(with_vector.withColumnRenamed("node_id", "dst"), "dst", "left_semi"), "graph")
    test = t.labels.filter("split = 'test'").select("node_id")
    logits = score(graph, inputs, test, NW.load_parameters(spark, weights_dir), save)
    sinks.write_logits(logits, f"{out}/logits")
    result = spark.read.parquet(f"{out}/logits").select("node_id", "logits")
    report(spark, out, name, scored=result.count(), weights=weights_dir,
           test_papers_without_features=test.join(with_vector, "node_id", "left_anti").count())
    return result


def score_label_sage(spark: SparkSession, data_dir: str, weights_dir: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Score the test papers with a mean-aggregation network that also reads the known
    labels.  ``weights_dir`` is a saved parameter table; without one, fixed example weights
    are saved and used."""
    return _score(spark, data_dir, "sage", NW.score_sage, 1.0, weights_dir, out_dir)


def score_label_gcn(spark: SparkSession, data_dir: str, weights_dir: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """The same with a graph-convolution network."""
    return _score(spark, data_dir, "gcn", NW.score_gcn, 1.0, weights_dir, out_dir)


def score_label_gat(spark: SparkSession, data_dir: str, weights_dir: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """The same with a two-head attention network, whose label vectors keep their length."""
    return _score(spark, data_dir, "gat", NW.score_gat, None, weights_dir, out_dir)


def fit_loge_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        report_every: int = 10) -> DataFrame:
    """Train a linear classifier on the log-damped cross-entropy of the train papers, save
    its weights with the means and deviations of its inputs, and write the scores of the
    validation and test papers.  Loss and validation accuracy are reported on the way.
    Returns a row of weights per class; the last weight is that of the constant 1."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, "fit_loge_classifier", out_dir)
    vectors = materialize(FE.assemble(feature_blocks(t)), f"{out}/vectors")
    train = vectors.join(known_labels(t.labels, "train"), "node_id")
    mean, std = FE.fit_moments(train, "features")

    def scaled(rows):
        return FE.apply_standardize(rows, "features", mean, std, "x").withColumn("x", F.concat("x", F.array(F.lit(1.0))))

    rows = materialize(scaled(train).select("x", "label"), f"{out}/rows")
    others = t.labels.filter("split IN ('val', 'test')").select("node_id", "split", "label_valid")
    held_out = materialize(scaled(vectors).join(others, "node_id").select("node_id", "split", "label_valid", "x"),
                           f"{out}/held-out")

    def scores(weights):
        return held_out.withColumn("logits", NW.on_vectors(lambda x: x @ weights.T, "x"))

    def progress(step, loss, weights):
        if step % report_every == 0:
            accuracy = scores(weights).filter("split = 'val' AND label_valid IS NOT NULL").agg(
                F.avg((argmax("logits") == F.col("label_valid")).cast("double"))).first()[0]
            report(spark, out, "progress", step=step, loss=loss, validation_accuracy=accuracy)

    weights = loge.fit(rows, len(mean) + 1, N_CLASSES, report=progress)
    NW.save_parameters(spark, {"weights": weights, "mean": np.array(mean), "std": np.array(std)}, f"{out}/model")
    sinks.write_logits(scores(weights).select("node_id", "logits"), f"{out}/logits")
    return spark.createDataFrame([(label, row.tolist()) for label, row in enumerate(weights)],
                                 "label int, weights array<double>")
