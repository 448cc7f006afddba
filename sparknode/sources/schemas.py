"""Explicit schemas of the stored tables; nothing is inferred at read time."""

from pyspark.sql import types as T

PAPER_LABELS = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("split", T.StringType()),
])

PAPER_IDS = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("paper_id", T.StringType()),
])

PAPER_FEATURES = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

EMBEDDING_SETS = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("set_id", T.IntegerType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

CITATIONS = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

TRAIN_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("n_layers", T.IntegerType()),
    T.StructField("hidden_dim", T.IntegerType()),
    T.StructField("fanouts", T.ArrayType(T.IntegerType())),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("need_val", T.BooleanType()),
    T.StructField("label_noise", T.BooleanType()),
    T.StructField("warm_start_from", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
])

TRAIN_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("phase", T.StringType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

RUN_LOGITS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("logits", T.ArrayType(T.FloatType())),
])

FOLD_LOGITS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("logits", T.ArrayType(T.FloatType())),
])

SCHEMAS = {
    "paper_labels": PAPER_LABELS,
    "paper_ids": PAPER_IDS,
    "paper_features": PAPER_FEATURES,
    "embedding_sets": EMBEDDING_SETS,
    "citations": CITATIONS,
    "train_runs": TRAIN_RUNS,
    "train_log": TRAIN_LOG,
    "run_logits": RUN_LOGITS,
    "fold_logits": FOLD_LOGITS,
}
