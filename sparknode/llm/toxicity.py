"""Toxicity scores: gradient-boosted trees over dense text features.

Two lexicons feed the features.  One is a short list of insults, also found
under digit-for-letter spellings.  The other is learned from labelled texts:
words and word beginnings that turn up almost only in toxic ones, which covers
other languages.  Isotonic regression turns the trees' margin into a
probability.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparknode.llm.common import Workspace, set_aside

# Common English insults.
INSULTS = frozenset("""
    idiot idiots moron morons stupid dumb fool loser losers pathetic worthless disgusting trash
    garbage scum clown filth pig vermin coward liar ugly creep jerk imbecile cretin parasite
    scumbag dumbass asshole bastard bitch shit fuck fucking crap hate kill die
    """.split())
# Pronouns that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours youre du dein deine dich dir tu toi ton ta vous votre ti tus usted".split())
LEET = str.maketrans("013457@$!", "oieastasi")

WORD = re.compile(r"\S+")
EDGES = ".,;:?!\"'()[]{}<>|*#%&$-"
STEMS = (4, 5, 6)
FEATURES = ("insults", "disguised", "learned_words", "learned_stems", "learned_any", "addressed",
            "capitals", "exclamations", "punctuation", "odd_spellings", "log_words")


def terms_of(word: str):
    """A lower-case word, and its beginnings as ``stem*``."""
    yield word
    for n in STEMS:
        if len(word) > n:
            yield word[:n] + "*"


def text_features(text: str, lexicon: frozenset) -> list[float]:
    """Densities of the two lexicons and of suspicious spelling in a text."""
    words = WORD.findall(text)
    n = len(words) or 1
    insults = disguised = whole = stems = odd = capitals = addressed = 0
    last_you, last_hit = -100, -100
    for place, raw in enumerate(words):
        word = raw.strip(EDGES).lower()
        capitals += len(raw) > 2 and raw.isupper()
        hit = word in INSULTS
        insults += hit
        if word and not word.isalpha() and any(c.isalpha() for c in word):
            odd += 1
            if word.translate(LEET) in INSULTS:
                disguised += 1
                hit = True
        if word in lexicon:
            whole += 1
            hit = True
        elif len(word) > STEMS[0] and any(word[:k] + "*" in lexicon for k in STEMS):
            stems += 1
            hit = True
        if hit:
            last_hit = place
        if word in SECOND_PERSON:
            last_you = place
        if (hit or last_you == place) and abs(last_hit - last_you) <= 5:
            addressed += 1
    marks = sum(map(text.count, ".,;:?!*#$%&"))
    return [insults / n, disguised / n, whole / n, stems / n, float(whole + stems + insults > 0),
            addressed / n, capitals / n, text.count("!") / n, marks / n, odd / n, float(np.log1p(n))]


def add_features(df: DataFrame, lexicons: list[frozenset], fold_col: str | None = None) -> DataFrame:
    """Add ``features`` (array) to ``df`` (text).  A row uses the lexicon at
    ``fold_col``, or the only one.  A null text counts as empty."""
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array([text_features(t or "", lexicons[f])
                         for t, f in zip(texts.to_pylist(), folds.to_pylist())], pa.list_(pa.float64()))

    return df.withColumn("features", features(F.col("text"), F.col(fold_col) if fold_col else F.lit(0)))


def learn_lexicon(counts: DataFrame, totals: dict, size: int) -> frozenset:
    """The ``size`` best terms among those far more frequent in toxic texts.
    ``counts`` has term, n_toxic and n_clean (texts); ``totals`` counts all texts."""
    lift = ((F.col("n_toxic") + 0.1) / totals["toxic"]) / ((F.col("n_clean") + 0.5) / totals["clean"])
    best = counts.filter((F.col("n_toxic") >= 3) & (lift >= 15)) \
        .orderBy(F.desc("n_toxic"), F.desc(lift), "term").limit(size)
    return frozenset(row["term"] for row in best.select("term").collect())


class ToxicityModel:
    """Lexicon, trees and calibration; without trees, insults alone decide."""

    def __init__(self, lexicon, trees=None, calibration=None):
        self.lexicon, self.trees, self.calibration = lexicon, trees, calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the chance that a text is toxic, and ``predicted``.  Columns of
        these names are replaced; all others are kept, whatever their names."""
        docs, own = set_aside(docs, "text")
        rows = add_features(docs, [self.lexicon])
        if self.trees is None:
            scored = rows.withColumn("score", F.get("features", F.lit(FEATURES.index("learned_any"))))
        else:
            rows = self.trees.transform(rows.withColumn("features", array_to_vector("features")))
            scored = self.calibration.transform(_margin(rows))
        return scored.withColumn("score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score"))) \
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")) \
            .select(*[column for name, column in own.items() if name not in ("score", "predicted")],
                    "score", "predicted")


def _margin(rows: DataFrame) -> DataFrame:
    return rows.withColumn("margin", vector_to_array("rawPrediction")[1]) \
        .drop("prediction", "probability", "rawPrediction", "features")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000,
                 lexicon_size: int = 5_000) -> ToxicityModel:
    """Learn from labelled documents: ``docs`` (doc_id, text), ``labels``
    (doc_id, toxic).  Null labels are ignored.

    At most ``max_rows`` labelled documents are used, the same ones every time.
    Half of them choose the lexicon for the other half's features, so trees do
    not trust a term merely because it stood in their own texts.  A fifth is
    left to calibration.  Labels of one class only give a model without trees.
    """
    space = Workspace(docs.sparkSession, "toxicity")
    chosen = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id") \
        .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .withColumn("fold", F.pmod(F.xxhash64(F.col("text")), F.lit(2)).cast("int")) \
        .withColumn("part", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(5)))
    rows = space.save(rows, "labelled")
    parts = {(r["calibrates"], r["toxic"]) for r in
             rows.select((F.col("part") == 0).alias("calibrates"), "toxic").distinct().collect()}
    if len(parts) < 4:
        return ToxicityModel(frozenset())

    @F.arrow_udf("array<string>")
    def terms(texts: pa.Array) -> pa.Array:
        found = ({t for w in WORD.findall(text or "") if (word := w.strip(EDGES).lower())
                  for t in terms_of(word)} for text in texts.to_pylist())
        return pa.array([sorted(s) for s in found], pa.list_(pa.string()))

    sums = {"toxic": F.sum("toxic"), "clean": F.sum(1 - F.col("toxic"))}
    totals = {r["fold"]: r.asDict() for r in
              rows.groupBy("fold").agg(*[c.alias(n) for n, c in sums.items()]).collect()}
    counts = rows.select("fold", "toxic", F.explode(terms("text")).alias("term")) \
        .groupBy("fold", "term").agg(*[c.alias(f"n_{n}") for n, c in sums.items()]).filter("n_toxic > 0")
    counts = space.save(counts, "terms")
    empty = {"toxic": 1, "clean": 1}
    halves = [learn_lexicon(counts.filter(F.col("fold") != fold), totals.get(1 - fold, empty), lexicon_size)
              for fold in (0, 1)]
    lexicon = learn_lexicon(
        counts.groupBy("term").agg(*[F.sum(f"n_{n}").alias(f"n_{n}") for n in sums]),
        {n: sum(t[n] for t in totals.values()) for n in sums}, lexicon_size)

    ready = add_features(rows, halves, "fold").select(
        array_to_vector("features").alias("features"), F.col("toxic").cast("double").alias("label"), "part")
    ready = space.save(ready, "features").coalesce(4)
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=7, maxBins=64) \
        .fit(ready.filter("part != 0"))
    held = _margin(trees.transform(ready.filter("part = 0")))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(held)
    return ToxicityModel(lexicon, trees, calibration)
