"""A linear classifier trained on the log-damped cross-entropy.

The loss of a row is ``ln(e + CE) - ln e`` with ``e = 1 - ln 2``: mistakes far off
pull less than under plain cross-entropy, so wrong labels do less harm.  Each step
is one pass over the rows: every task adds up the gradient of its rows, Spark adds
up the tasks, and the driver moves the weights, whose number is fixed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPSILON = 1 - np.log(2)
MEMORY = 10           # earlier steps that shape the next one
PARTS = 64            # groups of tasks whose sums are added up first


def loss_and_gradient(weights: np.ndarray, x: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Sums over the rows of ``x``, whose last column is 1."""
    scores = x @ weights.T
    scores -= scores.max(axis=1, keepdims=True)
    chances = np.exp(scores)
    total = chances.sum(axis=1, keepdims=True)
    entropy = np.log(total[:, 0]) - scores[np.arange(len(x)), labels]
    chances /= total
    chances[np.arange(len(x)), labels] -= 1
    return float(np.log1p(entropy / EPSILON).sum()), (chances / (EPSILON + entropy)[:, None]).T @ x


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def total_loss(rows: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean loss over ``rows`` (x, label), and its gradient."""
    def run(batches):
        loss, gradient, n = 0.0, np.zeros_like(weights), 0
        for batch in batches:
            if batch.num_rows:
                more, slope = loss_and_gradient(weights, _matrix(batch.column(0)), batch.column(1).to_numpy())
                loss, gradient, n = loss + more, gradient + slope, n + batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([[n, loss, *gradient.ravel().tolist()]])], ["sums"])

    sums = rows.select("x", "label").mapInArrow(run, "sums array<double>") \
        .select(F.pmod(F.spark_partition_id(), F.lit(PARTS)).alias("part"), array_to_vector("sums").alias("sums"))
    parts = sums.groupBy("part").agg(Summarizer.sum(F.col("sums")).alias("sums"))
    n, loss, *gradient = parts.agg(Summarizer.sum(F.col("sums"))).first()[0].toArray()
    return loss / n, np.reshape(gradient, weights.shape) / n


def _direction(gradient: np.ndarray, steps: list) -> np.ndarray:
    """The gradient, turned and scaled by how it changed over the last steps (L-BFGS)."""
    way, shares = -gradient, []
    for move, change in reversed(steps):
        shares.append((move @ way) / (move @ change))
        way = way - shares[-1] * change
    if steps:
        move, change = steps[-1]
        way = way * (move @ change) / (change @ change)
    for (move, change), share in zip(steps, reversed(shares)):
        way = way + (share - (change @ way) / (move @ change)) * move
    return way


def fit(rows: DataFrame, width: int, classes: int, decay: float = 1e-4, enough: float = 1e-3,
        most_steps: int = 200, report=lambda step, loss, weights: None) -> np.ndarray:
    """Weights (classes x width) for ``rows`` (x, label).

    Minimizes the mean loss plus half of ``decay`` times the squared weights, until no
    entry of the slope is above ``enough``.  ``report`` is called after each step.
    ``rows`` is read once a step or slightly more, so write it first.
    """
    def measure(flat):
        loss, gradient = total_loss(rows, flat.reshape(classes, width))
        return loss, loss + decay / 2 * flat @ flat, gradient.ravel() + decay * flat

    flat = np.zeros(classes * width)
    loss, goal, slope = measure(flat)
    steps: list = []
    for step in range(most_steps):
        report(step, loss, flat.reshape(classes, width))
        if np.abs(slope).max() <= enough:
            break
        way = _direction(slope, steps)
        if way @ slope >= 0:
            steps, way = [], -slope
        size = 1.0 if steps else min(1.0, 1 / np.abs(slope).sum())
        while True:
            next_loss, next_goal, next_slope = measure(flat + size * way)
            if next_goal <= goal + 1e-4 * size * (way @ slope) or size < 1e-8:
                break
            size /= 2
        move, change = size * way, next_slope - slope
        if move @ change > 1e-12:
            steps = [*steps, (move, change)][-MEMORY:]
        flat, loss, goal, slope = flat + move, next_loss, next_goal, next_slope
    return flat.reshape(classes, width)
