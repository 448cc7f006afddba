"""Splitting a corpus into shards of nearly equal bytes, equal texts together.

Texts are dealt by hash over a fixed number of ordered atomic groups.  The
smallest feasible shard capacity over the group sizes is found by binary
search with a greedy check, and the order is cut there.  The driver handles
one number per group, whatever the size of the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparknode.llm.common import Workspace


def minimax_cuts(sizes, parts: int) -> list[int]:
    """First group of each part but the first, for the contiguous partition of
    ``sizes`` into at most ``parts`` parts whose largest part is smallest.

    A group larger than the capacity under trial is a part of its own, so one
    giant group does not leave the other parts uneven.
    """
    ends = np.cumsum(np.array(sizes, dtype=np.int64))
    if not len(ends):
        return []

    def greedy(capacity):
        cuts, first, done = [], 0, 0
        while True:
            cut = int(np.searchsorted(ends, done + capacity, side="right"))
            first = max(cut, first + 1)
            if first >= len(ends):
                return cuts
            cuts.append(first)
            done = int(ends[first - 1])
            if len(cuts) == parts:
                return None

    low, high = 0, int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if greedy(middle) is None:
            low = middle + 1
        else:
            high = middle
    return greedy(low)


def assign_shards(docs: DataFrame, shards: int = 16, groups: int = 65_536) -> DataFrame:
    """Shard and slot of every document.

    Returns doc_id, size (UTF-8 bytes plus one), text_crc32, shard and slot
    (gapless from 0 in each shard, by doc_id).  A null text counts as empty.
    Equal texts share a shard, so a text whose copies make up more than a
    shard's share makes its shard that large; the others stay even.  Extra columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("_group"))
    space = Workspace(docs.sparkSession, "shards")
    rows = space.save(rows, "rows")
    sizes = [0] * groups
    for group, size in rows.groupBy("_group").agg(F.sum("size")).collect():
        sizes[group] = size
    cuts = minimax_cuts(sizes, shards)
    shard = sum(((F.col("_group") >= cut).cast("int") for cut in cuts), F.lit(0))
    # Rows are numbered inside range partitions, which split a large shard, and
    # shifted by the rows of the same shard in earlier partitions.
    ordered = rows.select("doc_id", "size", "text_crc32", shard.alias("shard")) \
        .repartitionByRange("shard", "doc_id", "text_crc32") \
        .sortWithinPartitions("shard", "doc_id", "text_crc32") \
        .withColumn("_row", F.monotonically_increasing_id()) \
        .withColumn("_part", F.spark_partition_id())
    ordered = space.save(ordered, "ordered")
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("shard", "_part").agg(F.min("_row").alias("_first"),
                                                   F.count("*").alias("_n")) \
        .withColumn("_shift", F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first"))
    return ordered.join(starts.select("shard", "_part", "_shift"), ["shard", "_part"]) \
        .select("doc_id", "size", "text_crc32", "shard",
                (F.col("_row") + F.col("_shift")).alias("slot"))
