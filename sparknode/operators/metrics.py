"""Scores, losses, accuracy and training-history analytics.

Scores are ``(run_id, node_id, logits array<double>)``.  Per-row maths uses
built-in array functions (max-shifted log-sum-exp, arg-max); every per-run
figure is a partial aggregate.  History rules that walk a run epoch by epoch
fold over that run's validation rows, which are bounded by its epoch limit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparknode.functions.labels import class_letter
from sparknode.functions.vectors import argmax, is_finite_array, logsumexp

LOGE_EPS = 1.0 - math.log(2.0)


def clean_scores(run_logits: DataFrame, n_classes: int = 23) -> DataFrame:
    """Rows with non-null logits of ``n_classes`` finite values, one per (run, node)."""
    return (run_logits
            .filter(F.col("logits").isNotNull() & (F.size("logits") == n_classes)
                    & is_finite_array("logits"))
            .select("run_id", "node_id", F.col("logits").cast("array<double>").alias("logits"))
            .dropDuplicates(["run_id", "node_id"]))


def cross_entropy_col(logits: str | Column = "logits", label: str | Column = "label") -> Column:
    z = F.col(logits) if isinstance(logits, str) else logits
    y = F.col(label) if isinstance(label, str) else label
    return logsumexp(z) - F.element_at(z, y + F.lit(1))


def loge_col(ce: Column) -> Column:
    """``ln(eps + CE) - ln(eps)``, eps = 1 - ln 2: a log-damped cross-entropy."""
    return F.log1p(ce / F.lit(LOGE_EPS))


def with_prediction(scores: DataFrame) -> DataFrame:
    return scores.withColumn("pred", argmax("logits"))


def evaluated(scores: DataFrame, labels: DataFrame, split: str = "val") -> DataFrame:
    """Scores of papers in ``split`` with a valid label, as ``label``."""
    lab = labels.filter((F.col("split") == split) & F.col("label_valid").isNotNull()) \
        .select("node_id", F.col("label_valid").alias("label"))
    return scores.join(lab, "node_id")


def run_cross_entropy(ev: DataFrame) -> DataFrame:
    return ev.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"),
                                    F.avg(cross_entropy_col()).alias("cross_entropy"))


def run_loge(ev: DataFrame) -> DataFrame:
    return ev.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"),
                                    F.avg(loge_col(cross_entropy_col())).alias("loge_loss"))


def predict_class(scores: DataFrame) -> DataFrame:
    p = with_prediction(scores)
    return p.select("run_id", "node_id", "pred", class_letter("pred").alias("pred_letter"))


def accuracy(ev: DataFrame, by: list[str]) -> DataFrame:
    correct = (argmax("logits") == F.col("label")).cast("long")
    return (ev.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sum(correct).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n")))


def confusion(ev: DataFrame) -> DataFrame:
    return (ev.withColumn("pred", argmax("logits"))
            .groupBy("run_id", "label", "pred").agg(F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------------- histories

def latest_log(log: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the row with the latest ``logged_at`` per key (max_by, map-side)."""
    latest = F.max_by(F.struct("loss", "accuracy", "logged_at"), "logged_at").alias("_r")
    return log.groupBy(*keys).agg(latest).select(*keys, "_r.loss", "_r.accuracy", "_r.logged_at")


def train_rows(log: DataFrame) -> DataFrame:
    return latest_log(log.filter(F.col("phase") == "train"), ["run_id", "epoch", "step"])


def val_rows(log: DataFrame) -> DataFrame:
    return latest_log(log.filter(F.col("phase") == "val"), ["run_id", "epoch"])


def running_loss(log: DataFrame, every: int = 10) -> DataFrame:
    """Mean batch loss so far within each epoch, reported every ``every`` steps.
    A window per (run, epoch) holds one epoch's steps, bounded by epoch size."""
    tr = train_rows(log)
    w = Window.partitionBy("run_id", "epoch").orderBy("step").rowsBetween(
        Window.unboundedPreceding, 0)
    return (tr.withColumn("running_loss", F.avg("loss").over(w))
            .filter(F.col("step") % every == 0)
            .select("run_id", "epoch", "step", "running_loss", "accuracy"))


def _walk_history(history: Column, better, patience: int) -> Column:
    """Fold a run's sorted ``array<struct<epoch, v>>`` with the early-stopping rule.

    State: best value, best epoch, counter, stop epoch, rows considered.  Rows
    after the stop leave the state unchanged.
    """
    init = F.struct(F.lit(None).cast("double").alias("best"),
                    F.lit(None).cast("int").alias("best_epoch"),
                    F.lit(0).alias("counter"),
                    F.lit(None).cast("int").alias("stop_epoch"),
                    F.lit(0).cast("long").alias("n"))

    def step(acc, x):
        stopped = acc["stop_epoch"].isNotNull()
        first = acc["n"] == 0
        improve = first | better(x["v"], acc["best"])
        counter = F.when(improve, F.lit(0)).otherwise(acc["counter"] + 1)
        new = F.struct(
            F.when(improve, x["v"]).otherwise(acc["best"]).alias("best"),
            F.when(improve, x["epoch"]).otherwise(acc["best_epoch"]).alias("best_epoch"),
            counter.alias("counter"),
            F.when(counter >= patience, x["epoch"]).alias("stop_epoch"),
            (acc["n"] + 1).alias("n"))
        return F.when(stopped, acc).otherwise(new)

    return F.aggregate(history, init, step)


def _not_nan(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def accuracy_rule(value: Column, best: Column) -> Column:
    """A value at or above the best so far improves, so the latest tie wins."""
    return _not_nan(value) & _not_nan(best) & (value >= best)


def loss_rule(delta: float):
    def better(value: Column, best: Column) -> Column:
        return _not_nan(value) & _not_nan(best) & (value <= best - F.lit(float(delta)))
    return better


def early_stopping(vals: DataFrame, value_col: str, better, patience: int = 10) -> DataFrame:
    """Best and stop epoch per run from its validation rows.

    Each run contributes one sorted array of at most ``epochs`` entries.
    """
    hist = vals.groupBy("run_id").agg(F.array_sort(F.collect_list(
        F.struct(F.col("epoch"), F.col(value_col).alias("v")))).alias("h"))
    return stopping_points(hist, better, patience)


def stopping_points(histories: DataFrame, better, patience: int = 10) -> DataFrame:
    """Best and stop epoch of ``histories (run_id, h)``, where ``h`` holds a
    run's ``struct<epoch, v>`` entries in epoch order."""
    walked = histories.select("run_id", _walk_history(F.col("h"), better, patience).alias("s"))
    return walked.select("run_id", F.col("s.best_epoch").alias("best_epoch"),
                         F.col("s.best").alias("best_value"),
                         F.col("s.stop_epoch").alias("stop_epoch"),
                         F.col("s.n").alias("n_val_epochs"))


def training_curves(log: DataFrame) -> DataFrame:
    tr = (train_rows(log).groupBy("run_id", "epoch")
          .agg(F.avg("loss").alias("train_loss"), F.avg("accuracy").alias("train_accuracy")))
    va = val_rows(log).select("run_id", "epoch", F.col("loss").alias("val_loss"),
                              F.col("accuracy").alias("val_accuracy"))
    return tr.join(va, ["run_id", "epoch"], "full")
