"""Splits, folds and label inputs.

Label visibility is the central correctness rule of label-input models: a
token is ``label + 1`` for a visible label and ``0`` for a hidden one, so 0
never means class 0.  The literal ``collapsed`` encoding, where a hidden
label shares token 1 with class 0, is kept for parity runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparknode.functions.hashing import h32, uniform
from sparknode.functions.ranking import hash_rank

DEFAULT_SEED = 367


def split_masks(labels: DataFrame) -> DataFrame:
    valid = F.col("label_valid").isNotNull()
    train = F.coalesce((F.col("split") == "train") & valid, F.lit(False))
    val = F.coalesce((F.col("split") == "val") & valid, F.lit(False))
    test = F.coalesce(F.col("split") == "test", F.lit(False))
    return labels.select("node_id", train.alias("train_mask"), val.alias("val_mask"),
                         test.alias("test_mask"), (train | val).alias("train_val_mask"))


def stratified_kfold(labels: DataFrame, k: int = 10, fold: int = 0,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Pool train and val papers with a valid label and deal each class over
    ``k`` folds in hash order, continuing the fold cycle from class to class.

    Ranks come from :func:`hash_rank`, so even the largest class is numbered
    by many tasks; the per-class offsets come from a 23-row count table.
    """
    if not 0 <= fold < k:
        raise ValueError(f"fold must lie in 0..{k - 1}, got {fold}")
    pool = (labels.filter(F.col("split").isin("train", "val") & F.col("label_valid").isNotNull())
            .select("node_id", F.col("label_valid").alias("label"))
            .withColumn("h", h32(seed, "fold", F.col("node_id"))))
    ranked = hash_rank(pool, ["label"], "h", ["node_id"], few_keys=True)
    sizes = pool.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select("label", F.coalesce(F.sum("n").over(
        Window.orderBy("label").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("offset"))
    fold_col = ((F.col("offset") + F.col("rank0")) % k).cast("int")
    return (ranked.join(F.broadcast(offsets), "label")  # one row per class
            .select("node_id", "label", fold_col.alias("fold"))
            .withColumn("split", F.when(F.col("fold") == fold, "val").otherwise("train")))


def split_summary(labels: DataFrame) -> DataFrame:
    s = F.col("split")
    return labels.agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.count(F.when(s == "train", 1)).alias("n_train"),
        F.count(F.when(s == "val", 1)).alias("n_val"),
        F.count(F.when(s == "test", 1)).alias("n_test"),
        F.count(F.when(s.isNull(), 1)).alias("n_unsplit"),
        F.count("label_valid").alias("n_labelled"),
        F.count(F.when(s.isin("train", "val") & F.col("label_valid").isNull(), 1))
        .alias("n_train_unlabelled"))


def class_balance(labels: DataFrame) -> DataFrame:
    split = F.coalesce(F.col("split"), F.lit("none")).alias("split")
    counts = (labels.filter(F.col("label_valid").isNotNull())
              .groupBy(split, F.col("label_valid").alias("label")).agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("split").agg(F.sum("n").alias("_t"))
    return counts.join(totals, "split").select("split", "label", "n",
                                               (F.col("n") / F.col("_t")).alias("share"))


def token(visible, label="label_valid", encoding: str = "default"):
    """Input token of a label under a visibility predicate."""
    lab = F.col(label)
    if encoding == "default":
        return F.when(visible & lab.isNotNull(), lab + 1).otherwise(F.lit(0)).cast("int")
    if encoding == "collapsed":
        return (F.when(visible & lab.isNotNull(), lab).otherwise(F.lit(0)) + 1).cast("int")
    raise ValueError(f"unknown encoding {encoding!r}")


def phase_tokens(labels: DataFrame, encoding: str = "default") -> DataFrame:
    """Validation tokens (train labels visible) and scoring tokens (train and val)."""
    s = F.col("split")
    return labels.select("node_id",
                         token(s == "train", encoding=encoding).alias("validate_token"),
                         token(s.isin("train", "val"), encoding=encoding).alias("score_token"))


def perturb_tokens(df: DataFrame, n_classes: int = 23, rate: float = 0.15, epoch: int = 0,
                   seed: int = DEFAULT_SEED, col: str = "token") -> DataFrame:
    """Replace about ``rate`` of tokens (hidden ones too) by a uniform class token."""
    u = uniform(seed, "noise", epoch, F.col("node_id"))
    draw = (F.lit(1) + F.pmod(h32(seed, "noisy", epoch, F.col("node_id")), F.lit(n_classes))).cast("int")
    return df.withColumn("noisy_token", F.when(u < rate, draw).otherwise(F.col(col)))


def formula_label_table(spark, n_tokens: int = 24, width: int = 64) -> DataFrame:
    """A fixed token table ``E[t][j] = ((7t + 3j) mod 11 - 5) / 10`` for tests
    and reproducible runs; trained models supply their own table."""
    rows = [(t, [((7 * t + 3 * j) % 11 - 5) / 10.0 for j in range(width)]) for t in range(n_tokens)]
    return spark.createDataFrame(rows, "token int, vec array<double>")


def cap_norm(table: DataFrame, max_norm: float = 1.0) -> DataFrame:
    """Rescale rows longer than ``max_norm`` to that length."""
    norm = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda a, x: a + x * x))
    return table.withColumn("vec", F.when(norm > max_norm, F.transform(
        "vec", lambda x: x * F.lit(max_norm) / norm)).otherwise(F.col("vec")))


def embed_labels(tokens: DataFrame, table: DataFrame, max_norm: float | None = 1.0,
                 col: str = "token") -> DataFrame:
    """Attach the table row of each token.  The table has one row per token
    (C + 1 rows), which is what makes broadcasting it safe."""
    t = cap_norm(table, max_norm) if max_norm is not None else table
    return tokens.join(F.broadcast(t.select(F.col("token").alias(col), F.col("vec").alias("label_vec"))),
                       col, "left")

