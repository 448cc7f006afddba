"""Submission and score-export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparknode.functions.labels import class_letter
from sparknode.operators import metrics as M
from sparknode.plans.common import Tables, materialize, output_dir, report
from sparknode.plans.graph_jobs import EDGES_CTE, NODES_CTE, PREPARED_CTE, SYM_CTE
from sparknode.sources import sinks


def neighbor_votes(prepared: DataFrame, labels: DataFrame, targets: DataFrame) -> DataFrame:
    """Most common visible label among each target's in-neighbours, ties to
    the lower class, 0 when none.  ``max(struct(count, -label))`` picks the
    winner inside a partial aggregation, so hubs never gather in one task."""
    visible = labels.filter(F.col("split").isin("train", "val") & F.col("label_valid").isNotNull()) \
        .select(F.col("node_id").alias("src"), F.col("label_valid").alias("label"))
    votes = (prepared.select("src", "dst")
             .join(targets.select(F.col("node_id").alias("dst")), "dst", "left_semi")
             .join(visible, "src")
             .groupBy("dst", "label").agg(F.count(F.lit(1)).alias("n")))
    best = votes.groupBy("dst").agg(F.max(F.struct("n", (-F.col("label")).alias("neg"))).alias("b"))
    return (targets.select("node_id")
            .join(best.select(F.col("dst").alias("node_id"), (-F.col("b.neg")).alias("cls")),
                  "node_id", "left")
            .select("node_id", F.coalesce("cls", F.lit(0)).alias("cls")))


def neighbor_vote_submission(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Label each test paper by its neighbours' known labels and write the
    submission (external id, letter)."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, "neighbor_vote_submission", out_dir)
    tests = t.labels.filter(F.col("split") == "test").select("node_id")
    pred = neighbor_votes(t.prepared, t.labels, tests)
    result = materialize(
        pred.join(t.paper_ids, "node_id", "left")
        .select("node_id", F.col("paper_id").alias("id"), class_letter("cls").alias("label")),
        out + "/result")
    sinks.write_submission(result, out + "/submission")
    report(spark, out, "neighbor_vote_submission",
           test_papers=result.count(), without_external_id=result.filter(F.col("id").isNull()).count())
    return result


NEIGHBOR_VOTE_SUBMISSION_SQL = f"""WITH {NODES_CTE}, {EDGES_CTE}, {SYM_CTE}, {PREPARED_CTE},
lab AS (SELECT node_id, CASE WHEN label BETWEEN 0 AND 22 THEN label END AS label, split
        FROM paper_labels),
votes AS (
  SELECT e.dst AS node_id, s.label, count(*) AS n
  FROM prepared e
  JOIN lab s ON s.node_id = e.src AND s.split IN ('train', 'val') AND s.label IS NOT NULL
  JOIN lab d ON d.node_id = e.dst AND d.split = 'test'
  GROUP BY 1, 2),
best AS (SELECT * FROM votes
         QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY n DESC, label) = 1),
ids AS (SELECT DISTINCT node_id, paper_id FROM paper_ids WHERE paper_id IS NOT NULL)
SELECT d.node_id, i.paper_id AS id, chr(65 + coalesce(b.label, 0)) AS label
FROM lab d LEFT JOIN best b USING (node_id) LEFT JOIN ids i USING (node_id)
WHERE d.split = 'test'"""


def submission_from_logits(spark: SparkSession, data_dir: str, run_id: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Arg-max letters of one run's saved test scores, joined to external ids.
    Without ``run_id`` the run with the most saved scores is used."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, "submission_from_logits", out_dir)
    logits = t.read("run_logits")
    run_id = run_id or default_run(logits)
    scores = M.clean_scores(logits.filter(F.col("run_id") == run_id))
    tests = t.labels.filter(F.col("split") == "test").select("node_id")
    scored = scores.join(tests, "node_id", "left_semi")
    result = materialize(
        M.with_prediction(scored).join(t.paper_ids, "node_id", "left")
        .select("node_id", F.col("paper_id").alias("id"), class_letter("pred").alias("label")),
        out + "/result")
    sinks.write_submission(result, out + "/submission")
    n_missing = tests.join(result, "node_id", "left_anti").count()
    report(spark, out, "submission_from_logits", run_id=run_id, rows=result.count(),
           test_papers_without_scores=n_missing)
    return result


def default_run(run_logits: DataFrame) -> str:
    """The run with the most saved score rows (ties to the smaller id)."""
    row = (run_logits.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), "run_id").first())
    if row is None:
        raise ValueError("no saved scores")
    return row["run_id"]


SCORES_CTE = """scores AS (
  SELECT DISTINCT run_id, node_id, logits::DOUBLE[] AS logits FROM run_logits
  WHERE logits IS NOT NULL AND len(logits) = 23
    AND list_bool_and(list_transform(logits, lambda x: NOT isnan(x) AND NOT isinf(x))))"""
DEFAULT_RUN_CTE = """run AS (SELECT run_id FROM run_logits GROUP BY run_id
                      ORDER BY count(*) DESC, run_id LIMIT 1)"""
ARGMAX_SQL = "list_position(logits, list_max(logits)) - 1"

SUBMISSION_FROM_LOGITS_SQL = f"""WITH {SCORES_CTE}, {DEFAULT_RUN_CTE},
ids AS (SELECT DISTINCT node_id, paper_id FROM paper_ids WHERE paper_id IS NOT NULL)
SELECT s.node_id, i.paper_id AS id, chr(65 + ({ARGMAX_SQL})::INTEGER) AS label
FROM scores s JOIN run r USING (run_id)
JOIN paper_labels p ON p.node_id = s.node_id AND p.split = 'test'
LEFT JOIN ids i ON i.node_id = s.node_id"""


def logits_export(spark: SparkSession, data_dir: str, run_id: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """One run's scores as Parquet with ids, and as wide CSV in id order."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, "logits_export", out_dir)
    logits = t.read("run_logits")
    run_id = run_id or default_run(logits)
    mine = logits.filter(F.col("run_id") == run_id)
    good = mine.filter(F.col("logits").isNotNull() & (F.size("logits") == 23)) \
        .select("node_id", F.col("logits").cast("array<double>").alias("logits")).distinct()
    sinks.write_logits(good, out + "/logits")
    stored = spark.read.parquet(out + "/logits")
    sinks.write_wide_logits(stored, out + "/logits_wide")
    wrong = mine.filter(F.col("logits").isNotNull() & (F.size("logits") != 23)).count()
    report(spark, out, "logits_export", run_id=run_id, wrong_width_rows=wrong)
    return sinks.wide_logits(stored).orderBy("node_id")


LOGITS_EXPORT_SQL = f"""WITH {DEFAULT_RUN_CTE},
good AS (SELECT DISTINCT node_id, logits::DOUBLE[] AS logits FROM run_logits
         WHERE run_id = (SELECT run_id FROM run) AND logits IS NOT NULL AND len(logits) = 23)
SELECT node_id, {", ".join(f"logits[{i + 1}] AS class_{i}" for i in range(23))}
FROM good ORDER BY node_id"""
