"""Label and split jobs: ingest, masks, folds, counts and label tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparknode.operators import splits as SP
from sparknode.plans.common import Tables, materialize, output_dir, report

H_SQL = "('0x' || substr(md5({s}), 1, 8))::BIGINT"
LAB_CTE = """lab AS (SELECT node_id, CASE WHEN label BETWEEN 0 AND 22 THEN label END AS label, split
               FROM paper_labels)"""


def label_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalise unknown labels to NULL (test labels always), keep the split,
    quarantine train/val papers that cannot be trained or scored against."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, "label_ingest", out_dir)
    clean = t.labels.select(
        "node_id",
        F.when(F.col("split") == "test", F.lit(None).cast("int")).otherwise(F.col("label_valid"))
        .alias("label"), "split")
    result = materialize(clean, out + "/nodes")
    bad = result.filter(F.col("split").isin("train", "val") & F.col("label").isNull())
    bad.write.parquet(out + "/quarantine")
    per_split = {str(r["split"]): r["n"] for r in
                 result.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    report(spark, out, "label_ingest", per_split=per_split,
           quarantined=spark.read.parquet(out + "/quarantine").count())
    return result


LABEL_INGEST_SQL = f"""WITH {LAB_CTE}
SELECT node_id, CASE WHEN split = 'test' THEN NULL ELSE label END AS label, split FROM lab"""


def paper_id_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One external id per paper; conflicting and unusable rows quarantined."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, "paper_id_ingest", out_dir)
    known = t.nodes.select("node_id", F.lit(True).alias("_k"))
    raw = t.read("paper_ids").join(known, "node_id", "left")
    reason = (F.when(F.col("_k").isNull(), "unknown node")
              .when(F.col("paper_id").isNull(), "null id"))
    tagged = raw.withColumn("reason", reason).drop("_k")
    usable = tagged.filter(F.col("reason").isNull()).select("node_id", "paper_id").distinct()
    n_ids = usable.groupBy("node_id").agg(F.count(F.lit(1)).alias("_n"))
    usable = usable.join(n_ids, "node_id")
    result = materialize(usable.filter(F.col("_n") == 1).select("node_id", "paper_id"), out + "/ids")
    quarantine = (tagged.filter(F.col("reason").isNotNull())
                  .unionByName(usable.filter(F.col("_n") > 1).select(
                      "node_id", "paper_id", F.lit("conflicting ids").alias("reason"))))
    quarantine.write.parquet(out + "/quarantine")
    shared = result.groupBy("paper_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").count()
    report(spark, out, "paper_id_ingest", rows=result.count(),
           quarantined=spark.read.parquet(out + "/quarantine").count(),
           papers_without_id=t.nodes.join(result, "node_id", "left_anti").count(),
           ids_shared_by_papers=shared)
    return result


PAPER_ID_INGEST_SQL = """WITH usable AS (
  SELECT DISTINCT node_id, paper_id FROM paper_ids
  WHERE paper_id IS NOT NULL AND node_id IN (SELECT node_id FROM paper_labels))
SELECT node_id, min(paper_id) AS paper_id FROM usable GROUP BY node_id HAVING count(*) = 1"""


def split_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation, test and train-plus-validation flags per paper."""
    return SP.split_masks(Tables(spark, data_dir).labels)


SPLIT_MASKS_SQL = f"""WITH {LAB_CTE}
SELECT node_id,
       coalesce(split = 'train' AND label IS NOT NULL, false) AS train_mask,
       coalesce(split = 'val' AND label IS NOT NULL, false) AS val_mask,
       coalesce(split = 'test', false) AS test_mask,
       coalesce(split IN ('train', 'val') AND label IS NOT NULL, false) AS train_val_mask
FROM lab"""


def stratified_kfold(spark: SparkSession, data_dir: str, fold: int = 0, k: int = 10) -> DataFrame:
    """Ten stratified folds over train and val papers with a keyed shuffle; one fold validates."""
    return SP.stratified_kfold(Tables(spark, data_dir).labels, k=k, fold=fold)


STRATIFIED_KFOLD_SQL = f"""WITH {LAB_CTE},
pool AS (SELECT node_id, label, {H_SQL.format(s="'367:fold:' || node_id")} AS h
         FROM lab WHERE split IN ('train', 'val') AND label IS NOT NULL),
ranked AS (SELECT node_id, label,
                  row_number() OVER (PARTITION BY label ORDER BY h, node_id) AS r FROM pool),
offs AS (SELECT label, coalesce(sum(count(*)) OVER (ORDER BY label
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
         FROM pool GROUP BY label)
SELECT node_id, label, ((off + r - 1) % 10)::INTEGER AS fold,
       CASE WHEN (off + r - 1) % 10 = 0 THEN 'val' ELSE 'train' END AS split
FROM ranked JOIN offs USING (label)"""


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of papers per split, labelled papers, and train/val papers lacking a label."""
    return SP.split_summary(Tables(spark, data_dir).labels)


SPLIT_SUMMARY_SQL = f"""WITH {LAB_CTE}
SELECT count(*) AS n_nodes,
       count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'val') AS n_val,
       count(*) FILTER (WHERE split = 'test') AS n_test,
       count(*) FILTER (WHERE split IS NULL) AS n_unsplit,
       count(label) AS n_labelled,
       count(*) FILTER (WHERE split IN ('train', 'val') AND label IS NULL) AS n_train_unlabelled
FROM lab"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers per split and category, with each category's share of the split."""
    return SP.class_balance(Tables(spark, data_dir).labels)


CLASS_BALANCE_SQL = f"""WITH {LAB_CTE},
c AS (SELECT coalesce(split, 'none') AS split, label, count(*) AS n FROM lab
      WHERE label IS NOT NULL GROUP BY 1, 2)
SELECT split, label, n, n::DOUBLE / sum(n) OVER (PARTITION BY split) AS share FROM c"""


def label_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and scoring label tokens (label + 1 when visible, 0 when hidden)."""
    return SP.phase_tokens(Tables(spark, data_dir).labels)


LABEL_TOKENS_SQL = f"""WITH {LAB_CTE}
SELECT node_id,
       (CASE WHEN split = 'train' AND label IS NOT NULL THEN label + 1 ELSE 0 END)::INTEGER
         AS validate_token,
       (CASE WHEN split IN ('train', 'val') AND label IS NOT NULL THEN label + 1 ELSE 0 END)::INTEGER
         AS score_token
FROM lab"""


def label_tokens_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same tokens in the literal encoding where a hidden label shares class 0's token."""
    return SP.phase_tokens(Tables(spark, data_dir).labels, encoding="collapsed")


LABEL_TOKENS_COLLAPSED_SQL = f"""WITH {LAB_CTE}
SELECT node_id,
       (CASE WHEN split = 'train' AND label IS NOT NULL THEN label ELSE 0 END + 1)::INTEGER
         AS validate_token,
       (CASE WHEN split IN ('train', 'val') AND label IS NOT NULL THEN label ELSE 0 END + 1)::INTEGER
         AS score_token
FROM lab"""


def perturb_labels(spark: SparkSession, data_dir: str, rate: float = 0.15,
                   epoch: int = 0) -> DataFrame:
    """Scoring tokens with about 15% replaced by a keyed uniform class token."""
    tokens = SP.phase_tokens(Tables(spark, data_dir).labels) \
        .select("node_id", F.col("score_token").alias("token"))
    return SP.perturb_tokens(tokens, rate=rate, epoch=epoch)


PERTURB_LABELS_SQL = f"""WITH {LAB_CTE},
tok AS (SELECT node_id, (CASE WHEN split IN ('train', 'val') AND label IS NOT NULL
                              THEN label + 1 ELSE 0 END)::INTEGER AS token FROM lab)
SELECT node_id, token,
       CASE WHEN ({H_SQL.format(s="'367:noise:0:' || node_id")} + 0.5) / 4294967296.0 < 0.15
            THEN (1 + {H_SQL.format(s="'367:noisy:0:' || node_id")} % 23)::INTEGER
            ELSE token END AS noisy_token
FROM tok"""


def embed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each paper's scoring label token and its norm-capped embedding row."""
    tokens = SP.phase_tokens(Tables(spark, data_dir).labels) \
        .select("node_id", F.col("score_token").alias("token"))
    return SP.embed_labels(tokens, SP.formula_label_table(spark)).select("node_id", "token", "label_vec")


EMBED_LABELS_SQL = f"""WITH {LAB_CTE},
tok AS (SELECT node_id, (CASE WHEN split IN ('train', 'val') AND label IS NOT NULL
                              THEN label + 1 ELSE 0 END)::INTEGER AS token FROM lab),
raw AS (SELECT t AS token,
               list_transform(range(64), lambda j: ((7 * t + 3 * j) % 11 - 5) / 10.0) AS v
        FROM range(24) r(t)),
capped AS (SELECT token, CASE WHEN sqrt(list_sum(list_transform(v, lambda x: x * x))) > 1
                              THEN list_transform(v, lambda x: x / sqrt(list_sum(list_transform(v, lambda y: y * y))))
                              ELSE v END AS v FROM raw)
SELECT node_id, token, v::DOUBLE[] AS label_vec FROM tok JOIN capped USING (token)"""
