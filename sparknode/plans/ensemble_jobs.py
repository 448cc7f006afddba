"""Jobs over the saved scores of many runs: averaging them, and smoothing them over the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparknode.functions.labels import class_letter
from sparknode.functions.vectors import argmax, logsumexp
from sparknode.operators import classifier as CL
from sparknode.operators import metrics as M
from sparknode.plans.common import Tables, materialize, output_dir, report
from sparknode.sources import sinks

CLASSES = range(CL.N_CLASSES)


def mean_scores(scores: DataFrame) -> DataFrame:
    """(node_id, n_runs, logits, label): the mean of all runs' scores per paper and
    the class with the largest one, ties to the lowest."""
    means = scores.groupBy("node_id").agg(F.count("*").alias("n_runs"),
                                          F.array(*[F.avg(F.col("logits")[i]) for i in CLASSES]).alias("logits"))
    return means.withColumn("label", argmax("logits"))


def all_scores(t: Tables) -> DataFrame:
    """Valid scores of the finished runs and of the cross-validation runs."""
    return M.clean_scores(t.read("run_logits")).unionByName(M.clean_scores(t.read("fold_logits")))


def ensemble_logits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Average the saved scores of all runs per paper and predict from the average.
    Also writes the accuracy and cross-entropy of the average and of each run on
    validation papers, and each cross-validation run's accuracy on its own fold."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, "ensemble_logits", out_dir)
    scores = all_scores(t)
    result = materialize(mean_scores(scores), f"{out}/logits")
    average = result.select(F.lit("average").alias("run_id"), "node_id", "logits")
    judged = M.evaluated(scores.unionByName(average), t.labels)
    judged.groupBy("run_id").agg(
        F.count("*").alias("n"), F.avg((argmax("logits") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(M.cross_entropy_col()).alias("cross_entropy")).write.parquet(f"{out}/run_quality")
    runs = t.read("fold_logits").select("run_id", "model", "fold").distinct()
    known = t.labels.filter(F.col("split").isin("train", "val") & F.col("label_valid").isNotNull()) \
        .select("node_id", F.col("label_valid").alias("label"))
    M.accuracy(M.clean_scores(t.read("fold_logits")).join(runs, "run_id").join(known, "node_id"),
               ["model", "fold"]).write.parquet(f"{out}/fold_quality")
    report(spark, out, "ensemble_logits", papers=result.count())
    return result


def smoothed_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None, rounds: int = 10,
                        pull: float = 0.5) -> DataFrame:
    """Spread known labels and averaged scores over the citation graph, then label the
    test papers.  In each round, a paper without a known label moves to the mean of its
    own start values and its neighbours' values, weighted by ``pull``."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, "smoothed_submission", out_dir)
    odds = mean_scores(all_scores(t)).select("node_id", F.transform(
        "logits", lambda z: F.exp(z - logsumexp("logits"))).alias("odds"))
    known = F.when(F.col("split").isin("train", "val"), F.col("label_valid"))
    start = materialize(t.labels.select("node_id", "split", known.alias("known")).join(odds, "node_id", "left").select(
        "node_id", "split", F.col("known").isNotNull().alias("fixed"),
        F.when(F.col("known").isNotNull(), F.array(*[(F.col("known") == i).cast("double") for i in CLASSES]))
        .otherwise(F.coalesce("odds", F.array_repeat(F.lit(0.0), CL.N_CLASSES))).alias("p0")), f"{out}/start")
    pairs = CL.citation_pairs(t.edges)
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    moving = materialize(both.join(start.filter("not fixed").select(F.col("node_id").alias("dst")), "dst",
                                   "left_semi"), f"{out}/pairs")
    values = start.select("node_id", F.col("p0").alias("p"))
    for step in range(rounds):
        means = moving.join(values.withColumnRenamed("node_id", "src"), "src").groupBy("dst").agg(
            F.array(*[F.avg(F.col("p")[i]) for i in CLASSES]).alias("mean")).withColumnRenamed("dst", "node_id")
        mixed = F.zip_with("p0", "mean", lambda a, b: (1 - pull) * a + pull * b)
        values = materialize(start.join(means, "node_id", "left").select(
            "node_id", F.coalesce(mixed, "p0").alias("p")), f"{out}/round-{step + 1}")
    top = F.array_max("p")
    first = F.array_position(F.transform("p", lambda v: v >= top - 1e-9), True) - 1
    tests = start.filter("split = 'test'").select("node_id")
    result = materialize(values.join(tests, "node_id", "left_semi").join(t.paper_ids, "node_id", "left").select(
        "node_id", F.col("paper_id").alias("id"), class_letter(first.cast("int")).alias("label"),
        top.alias("score")), f"{out}/result")
    sinks.write_submission(result, f"{out}/submission")
    return result
