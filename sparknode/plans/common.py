"""Shared loading and output helpers for the jobs."""

from __future__ import annotations

import json
import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparknode.functions.labels import valid_label
from sparknode.operators import graph as G
from sparknode.session import work_dir
from sparknode.sources.readers import read_table

log = logging.getLogger("sparknode")


class Tables:
    """Lazy access to the stored tables and the views every job derives."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        # A join's partitioning on one key must not serve a grouping on more keys:
        # a hub paper's rows would then stay in one task.
        spark.conf.set("spark.sql.requireAllClusterKeysForDistribution", "true")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def labels(self) -> DataFrame:
        """Node table with ``label_valid`` (class 0..22 or NULL)."""
        return self.read("paper_labels").withColumn("label_valid", valid_label("label"))

    @cached_property
    def nodes(self) -> DataFrame:
        return G.node_set(self.labels)

    @cached_property
    def citations(self) -> DataFrame:
        return self.read("citations")

    @cached_property
    def edges(self) -> DataFrame:
        return G.known_edges(self.citations.select("src", "dst"), self.nodes)

    @cached_property
    def prepared(self) -> DataFrame:
        return G.prepared_graph(self.edges, self.nodes)

    @cached_property
    def paper_ids(self) -> DataFrame:
        """One external id per paper (repeated identical rows collapse)."""
        return self.read("paper_ids").filter(F.col("paper_id").isNotNull()) \
            .select("node_id", "paper_id").distinct()


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table (cuts lineage).  A
    ``path`` that exists is an error, so no earlier output is lost."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or work_dir(spark, job)


def report(spark: SparkSession, path: str, name: str, **counts) -> dict:
    """Log a job's counts and append them, as a line of JSON, to its report.  A
    stream that goes on after a restart adds a line."""
    log.info("%s: %s", name, counts)
    text = json.dumps(counts, default=str, sort_keys=True)
    spark.createDataFrame([(text,)], "report string").coalesce(1).write \
        .mode("append").text(f"{path}/_report_{name}")
    return counts
