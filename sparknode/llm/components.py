"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparknode.llm.common import Workspace


def _contract(links: DataFrame, large: bool) -> DataFrame:
    """Connect neighbours of each node to the smallest node around it: the
    larger neighbours if ``large``, else the smaller ones and the node itself."""
    if large:
        sides = links.select("a", "b").union(links.select("b", "a")).toDF("a", "b")
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = sides.groupBy("a").agg(F.min("b").alias("low")) \
        .withColumn("low", F.least("a", "low"))
    joined = sides.join(lowest, "a")
    if large:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .union(lowest.select("a", "low"))
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame, space: Workspace, name: str) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b) that is not itself
    the smallest of its component, which names the component.

    Links never leave the cluster; the driver compares a count and a checksum
    to see that nothing moves any more.
    """
    def fingerprint(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .filter("a != b").distinct()
    links = space.save(links, f"{name}-0")
    before, step = fingerprint(links), 0
    while True:
        step += 1
        links = space.save(_contract(_contract(links, True), False), f"{name}-{step}")
        after = fingerprint(links)
        if after == before:
            return links.toDF("node", "component")
        before = after
