"""Table readers: one Parquet table per name under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sparknode.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name`` with its explicit schema; projection and filters reach the scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
