"""Merkle manifest of a dataset: one hash tree per source, and one over the sources.

Documents are ranked within their source.  The digits of a rank say where its leaf
hangs: grouping the digit columns away, one after another, nests the nodes of a
level inside those of the next.  Groups end at blocks of ``SPAN`` leaves, so no row
grows with the data.  The roots of the blocks are the leaves of the next, far
smaller table.  On the way down, each block's nested nodes are unfolded into
one proof per leaf without a join; blocks get the proof above them by their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparknode.llm.common import Workspace

ARITY = 3
DIGITS = 6
SPAN = ARITY ** DIGITS


def digest(*values):
    """Lowercase hex SHA-256 of the values, one after another."""
    return F.sha2(F.concat(*values), 256)


def field(column):
    """``-`` for null, else the value behind its number of UTF-8 bytes, so that
    different rows never read the same."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def numbered(rows: DataFrame, space: Workspace, group: str, order: list[str]) -> DataFrame:
    """Add ``rank``, from 0 by ``order`` within ``group``, and ``n``, the size of the
    group.  Rows are sorted in ranges, which split a large group, and shifted by the
    rows of the group in earlier ranges."""
    placed = space.save(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                        .withColumn("_row", F.monotonically_increasing_id())
                        .withColumn("_part", F.spark_partition_id()), "ordered")
    parts = placed.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    same = Window.partitionBy(group)
    before = same.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_n").over(same).alias("n"))
    return placed.join(parts, [group, "_part"]).withColumn("rank", F.col("_row") + F.col("_shift")) \
        .drop("_row", "_part", "_shift")


def _fold_blocks(nodes: DataFrame) -> DataFrame:
    """Nest ``nodes (tree, rank, n, hash, item)`` into one row per block of ``SPAN``
    ranks: (tree, block, n, node), where a node has its hash and its children.  A
    level that has a single node left is the root and passes through unchanged."""
    digits = [F.expr(f"cast(rank div {ARITY ** level} % {ARITY} AS int)").alias(f"_d{level}") for level in range(DIGITS)]
    rows = nodes.select("tree", F.expr(f"rank div {SPAN}").alias("block"), "n", *digits,
                        F.struct("hash", "item").alias("node")).repartition("tree", "block")
    for level in range(DIGITS):
        above = [f"_d{higher}" for higher in range(level + 1, DIGITS)]
        rows = rows.groupBy("tree", "block", "n", *above).agg(F.sort_array(F.collect_list(
            F.struct(F.col(f"_d{level}").alias("digit"), "node"))).alias("kids"))
        hashes = F.transform("kids", lambda kid: kid["node"]["hash"])
        joined = F.when(F.col("n") > ARITY ** level, F.sha2(F.array_join(hashes, ""), 256)).otherwise(hashes[0])
        rows = rows.select("tree", "block", "n", *above, F.struct(joined.alias("hash"), "kids").alias("node"))
    return rows


def _unfold_block(node, levels: int, above):
    """The leaves under a node as an array of (item, hash, path)."""
    if not levels:
        return F.array(F.struct(node["item"].alias("item"), node["hash"].alias("hash"), above.alias("path")))

    def one(kid, at):
        def hashes(first, count):
            return F.array_join(F.transform(F.slice(node["kids"], first, count), lambda k: k["node"]["hash"]), "")

        step = F.struct(hashes(F.lit(1), at).alias("left"), hashes(at + 2, F.lit(ARITY)).alias("right"))
        path = F.when(F.col("n") > ARITY ** (levels - 1), F.concat(F.array(step), above)).otherwise(above)
        return _unfold_block(kid["node"], levels - 1, path)

    return F.flatten(F.transform(node["kids"], one))


def hash_trees(nodes: DataFrame, space: Workspace):
    """Build the trees of ``nodes (tree, rank, n, hash, item)``, with ``rank`` from 0
    to n - 1 in each tree.  Returns the roots (tree, hash), and a function that turns
    (tree, above, ...), a proof above each root, into (item, hash, path, ...) per leaf."""
    levels = []
    while True:
        blocks = space.save(_fold_blocks(nodes), f"blocks-{len(levels)}")
        levels.append(blocks)
        if blocks.filter(F.col("n") > SPAN).isEmpty():
            break
        nodes = blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("n") / SPAN).alias("n"),
                              F.col("node.hash").alias("hash"), F.struct("tree", "block").alias("item"))

    def proofs(above: DataFrame) -> DataFrame:
        kept = [name for name in above.columns if name not in ("tree", "above")]
        above = above.withColumn("block", F.lit(0).cast("long"))
        for level in reversed(range(len(levels))):
            leaves = levels[level].join(above, ["tree", "block"]).select(
                *kept, F.explode(_unfold_block(F.col("node"), DIGITS, F.col("above"))).alias("leaf"))
            above = leaves.select("leaf.*", *kept)
            if level:
                above = space.save(above.select("item.*", F.col("path").alias("above"), *kept), f"above-{level}")
        return above

    return levels[-1].select("tree", F.col("node.hash").alias("hash")), proofs


def fold(leaf, path):
    """The root that a leaf and the siblings on its path give."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def manifest(rows: DataFrame, key: str, source: str, space_name: str = "manifest") -> DataFrame:
    """Prove that each row belongs to the dataset.

    ``rows`` has ``key`` and ``source``, a ``leaf`` hash per row and any other columns.
    Leaves are ordered by key within their source (null first, repeated keys by leaf)
    and every three neighbours, or what is left at the end, hash to one node until a
    single one remains.  The sources' roots, ordered by source with null first, are
    joined up in the same way.  A lone leaf is its own root.

    Returns the columns of ``rows`` in a struct ``item``, and subroot, root and path:
    per level the hashes of the siblings to the left and right, as text.
    """
    space = Workspace(rows.sparkSession, space_name)
    # a text that is never null and sorts like the source
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    items = rows.select(tree.alias("tree"), F.col(key).alias("_key"), F.col("leaf").alias("hash"),
                        F.struct(*rows.columns).alias("item"))
    ranked = numbered(space.save(items, "leaves"), space, "tree", ["_key", "hash"])
    subroots, proofs = hash_trees(ranked, space)

    tops = Workspace(rows.sparkSession, space_name)
    sources = numbered(subroots.select(F.lit("").alias("_all"), "tree", "hash"), tops, "_all", ["tree"])
    roots, top_proofs = hash_trees(sources.select(F.col("_all").alias("tree"), "rank", "n", "hash",
                                                  F.struct("tree").alias("item")), tops)
    above = top_proofs(roots.select("tree", F.array().cast("array<struct<left: string, right: string>>").alias("above"),
                                    F.col("hash").alias("root")))
    return proofs(above.select("item.tree", F.col("path").alias("above"), F.col("hash").alias("subroot"), "root")) \
        .select("item", "subroot", "root", "path")
