"""Cross-entropy difference of two n-gram language models.

A target model learns from trusted documents and a background model from the
whole corpus.  Both are trigram models over one vocabulary of 128 symbols:
ASCII with letters in lower case, whose free codes stand for the other UTF-8
bytes.  The vocabulary bounds a model to 2**21 probabilities, so it can be
broadcast whatever the size of the corpus.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparknode.llm.common import trusted_texts

SYMBOLS = 128
GRAMS = SYMBOLS ** 3
SLICES = 16           # parts of the vocabulary whose counts are added up in parallel
SMOOTHING = 5.0  # weight of the next lower order, in observations

_FREE = [c for c in range(SYMBOLS) if c < 32 and c not in (9, 10, 13) or 65 <= c <= 90 or c == 127]
_SYMBOL = np.arange(256, dtype=np.int32)
_SYMBOL[65:91] += 32
_SYMBOL[128:] = [_FREE[b % len(_FREE)] for b in range(128, 256)]


def trigrams(text: str) -> np.ndarray:
    """Trigram codes of a text, one per byte; two line ends come before it."""
    symbols = _SYMBOL[np.frombuffer(b"\n\n" + text.encode(), np.uint8)]
    return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]


def count_trigrams(texts: DataFrame) -> np.ndarray:
    """How often each trigram occurs in ``texts`` (text).  Each task sends its counts
    in ``SLICES`` packed rows, one per slice of the vocabulary, which are added up there."""
    width = GRAMS // SLICES

    def count(batches):
        total = np.zeros(GRAMS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                codes, counts = np.unique(trigrams(text.as_py() or ""), return_counts=True)
                total[codes] += counts
        yield packed(enumerate(total.reshape(SLICES, width)))

    def packed(slices):
        rows = [(number, np.flatnonzero(counts), counts) for number, counts in slices if counts.any()]
        return pa.RecordBatch.from_arrays(
            [pa.array([number for number, _, _ in rows], pa.int32()),
             pa.array([seen.astype("<i4").tobytes() for _, seen, _ in rows], pa.binary()),
             pa.array([counts[seen].astype("<i8").tobytes() for _, seen, counts in rows], pa.binary())],
            ["slice", "grams", "counts"])

    def unpack(total, number, grams, counts):
        total[number][np.frombuffer(grams, "<i4")] += np.frombuffer(counts, "<i8")

    def add_up(batches):
        total = defaultdict(lambda: np.zeros(width, np.int64))
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                unpack(total, *row)
        yield packed(total.items())

    schema = "slice int, grams binary, counts binary"
    slices = texts.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add_up, schema)
    total = np.zeros((SLICES, width), np.int64)
    for row in slices.collect():  # one row per slice of the vocabulary
        unpack(total, *row)
    return total.ravel()


def losses(counts: np.ndarray) -> np.ndarray:
    """Bits that each trigram's last symbol costs, given the two before it.
    Each order is smoothed towards the next lower one, the lowest towards an
    even spread."""
    three = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(np.float64)
    two, one = three.sum(axis=0), three.sum(axis=(0, 1))
    chance = (one + 1) / (one.sum() + SYMBOLS)
    chance = (two + SMOOTHING * chance) / (two.sum(axis=1, keepdims=True) + SMOOTHING)
    chance = (three + SMOOTHING * chance) / (three.sum(axis=2, keepdims=True) + SMOOTHING)
    return -np.log2(chance).astype(np.float32).ravel()


def cross_entropy_difference(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each document by how much better the target model predicts it.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality.  The target is
    all documents labelled as good; the background is every document.  Returns doc_id, n_tokens, target_loss,
    background_loss (bits a token) and difference, the first loss minus the
    second: the lower, the closer to the target.  Texts without tokens, and all
    texts when there is no trusted one, have a null difference.
    """
    spark = docs.sparkSession
    counts = count_trigrams(trusted_texts(docs, labels)), count_trigrams(docs)
    models = spark.sparkContext.broadcast([losses(c) for c in counts])
    usable = bool(counts[0].any())

    def run(batches):
        target, background = models.value
        for batch in batches:
            sizes, near, far = [], [], []
            for text in batch.column(1):
                codes = trigrams(text.as_py() or "")
                sizes.append(len(codes))
                near.append(float(target[codes].mean(dtype=np.float64)) if usable and len(codes) else None)
                far.append(float(background[codes].mean(dtype=np.float64)) if len(codes) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(near, pa.float64()),
                 pa.array(far, pa.float64())],
                ["doc_id", "n_tokens", "target_loss", "background_loss"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, target_loss double, background_loss double") \
        .withColumn("difference", F.col("target_loss") - F.col("background_loss"))
