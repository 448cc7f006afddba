"""Streaming jobs run to completion over the tables as they stand.

Each job starts a Structured Streaming query with an ``availableNow``
trigger, waits for it to drain the source, and returns the table it keeps.
Run again with the same ``out_dir``, a job resumes from its checkpoint and
processes only rows it has not seen.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparknode.plans.common import Tables, output_dir, report
from sparknode.plans.graph_jobs import GRAPH_CTES
from sparknode.plans.metric_jobs import walk_sql
from sparknode.streaming import intake as S


def streaming_citation_intake(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Append arriving citation rows between known papers; quarantine the rest."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, "streaming_citation_intake", out_dir)
    S.citation_intake(S.read_stream(spark, data_dir, "citations"), t.nodes, out)
    written = spark.read.parquet(os.path.join(out, "citations"))
    counts = {r["outcome"]: r["n"] for r in
              written.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
    report(spark, out, "streaming_citation_intake", appended=counts.get("clean", 0),
           quarantined=counts.get("quarantine", 0))
    return written.filter(F.col("outcome") == "clean").select("src", "dst", "loaded_at")


STREAMING_CITATION_INTAKE_SQL = f"""{GRAPH_CTES}
SELECT src, dst, loaded_at FROM citations
WHERE src IN (SELECT node_id FROM nodes) AND dst IN (SELECT node_id FROM nodes)"""


def streaming_degree_upsert(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Keep per-paper degrees current as citation rows stream in."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, "streaming_degree_upsert", out_dir)
    S.degree_upsert(S.read_stream(spark, data_dir, "citations"), t.nodes, out)
    return S.latest_degrees(spark, out)


def daily_citation_intake(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Rows, citing and cited papers per UTC day of arrival, counted over a stream."""
    out = output_dir(spark, "daily_citation_intake", out_dir)
    S.daily_intake(S.read_stream(spark, data_dir, "citations"), out)
    return S.daily_counts(spark, out)


DAILY_CITATION_INTAKE_SQL = """SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_rows,
       count(DISTINCT src) AS n_citing, count(DISTINCT dst) AS n_cited
FROM citations GROUP BY 1"""


def streaming_early_stopping_monitor(spark: SparkSession, data_dir: str,
                                     out_dir: str | None = None) -> DataFrame:
    """Follow validation logs as a stream and keep each run's best and stop epoch."""
    out = output_dir(spark, "streaming_early_stopping_monitor", out_dir)
    S.early_stopping_monitor(S.read_stream(spark, data_dir, "train_log"), out)
    return S.monitor_status(spark, out)


STREAMING_EARLY_STOPPING_MONITOR_SQL = walk_sql("accuracy", "o.v >= w.best") + """
SELECT run_id, best_epoch::INTEGER AS best_epoch, best AS best_accuracy,
       stop_epoch::INTEGER AS stop_epoch FROM final"""
