"""Exact top-k search over binary codes by multi-index hashing.

A 64-bit code is cut into segments, and every segment is a key to the codes
that hold it.  A query probes segment values in growing distance.  After radius
``r`` in all ``m`` segments, every code within ``m * (r + 1) - 1`` bits has been
seen: a code further away than ``r`` in each segment differs in at least
``m * (r + 1)`` bits.  A query is done when its k-th best lies within that.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparknode.llm.common import Workspace

BITS = 64


def sign_codes(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, code) with one bit per sign of the first 64 components.  Missing and
    short vectors have no code and are left out; a NaN component counts as 0."""
    bits = [F.shiftleft((F.coalesce(F.get(vector_col, F.lit(i)), F.lit(0.0)) > 0)
                        .__and__(~F.isnan(F.get(vector_col, F.lit(i)))).cast("long"), i)
            for i in range(BITS)]
    code = bits[0]
    for bit in bits[1:]:
        code = code.bitwiseOR(bit)
    return df.filter((F.size(vector_col) >= BITS) & F.col(id_col).isNotNull()) \
        .select(F.col(id_col).cast("long").alias("id"), code.alias("code"))


def _segments(code, bits: int):
    """The (segment number, value) structs of a code."""
    return F.array(*[F.struct(F.lit(s).alias("segment"), F.shiftrightunsigned(code, s * bits)
                              .bitwiseAND((1 << bits) - 1).alias("value"))
                     for s in range(BITS // bits)])


def _nearest(found: DataFrame, need: int) -> DataFrame:
    """Per query code, the nearest codes that hold its ``need`` nearest ids.
    Codes at one distance come in the order of their smallest ids.  A code is
    left out for the ids of others only if these are closer: at one distance,
    the ids of several codes may alternate."""
    query = Window.partitionBy("query")
    order = query.orderBy("distance", "first_id")
    return found.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= need) \
        .withColumn("_ahead", F.coalesce(F.sum(F.size("ids")).over(
            query.orderBy("distance").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        .filter(F.col("_ahead") < need).drop("_rank", "_ahead")


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10, segment_bits: int = 16) -> DataFrame:
    """The ``k`` rows nearest to each query in Hamming distance, itself excluded.

    Both inputs have id and code.  Returns query_id, rank (from 1), neighbor_id
    and distance; equal distances are ranked by id.  A query has fewer
    neighbours only if there are fewer rows.  ``segment_bits`` is 8, 16 or 32
    and should be near log2 of the number of distinct codes.  Repeated rows are
    one row, and rows with equal codes are looked up once.
    """
    space = Workspace(rows.sparkSession, "hamming-search")
    need = k + 1  # a query may find itself
    by_id = Window.partitionBy("code").orderBy("id")
    codes = rows.distinct().withColumn("_n", F.row_number().over(by_id)).filter(F.col("_n") <= need) \
        .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    codes = space.save(codes.withColumn("first_id", F.get("ids", F.lit(0))), "codes")
    index = space.save(codes.select("code", "ids", "first_id", F.inline(_segments(F.col("code"), segment_bits))),
                       "index")
    open_ = space.save(queries.select(F.col("code").alias("query")).distinct()
                       .withColumn("bound", F.lit(BITS)), "queries")
    segments, best = BITS // segment_bits, None
    for radius in range(segment_bits + 1):
        masks = [sum(1 << bit for bit in bits) for bits in combinations(range(segment_bits), radius)]
        probes = open_.select("query", "bound", F.inline(_segments(F.col("query"), segment_bits))) \
            .withColumn("mask", F.explode(F.lit(masks).cast("array<long>"))) \
            .withColumn("value", F.col("value").bitwiseXOR(F.col("mask"))).drop("mask")
        differs = F.col("query").bitwiseXOR(F.col("code"))
        apart = [F.bit_count(F.shiftrightunsigned(differs, s * segment_bits)
                             .bitwiseAND((1 << segment_bits) - 1)) for s in range(segments)]
        # A pair is met once: in the first of the segments where it is closest.
        first = F.array_position(F.array(*apart), F.least(*apart)) - 1
        p, x = probes.alias("p"), index.alias("x")
        # Spark's size estimate ignores the masks, so it would broadcast all probes.
        met = p.hint("merge").join(x, (F.col("p.segment") == F.col("x.segment")) & (F.col("p.value") == F.col("x.value"))
                     & (F.bit_count(differs) <= F.col("bound"))
                     & (F.least(*apart) == radius) & (first == F.col("p.segment"))) \
            .select("query", F.bit_count(differs).alias("distance"), "first_id", "ids")
        best = space.save(_nearest(met if best is None else best.unionByName(met), need), f"best-{radius}")
        reached = best.groupBy("query").agg(F.sum(F.size("ids")).alias("n"), F.max("distance").alias("far"))
        covered = segments * (radius + 1) - 1
        open_ = space.save(
            open_.select("query").join(reached, "query", "left")
            .withColumn("bound", F.when(F.col("n") >= need, F.col("far")).otherwise(BITS))
            .filter(F.col("bound") > covered).select("query", "bound"), f"open-{radius}")
        if open_.isEmpty():
            break
    near = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).distinct() \
        .join(best, "query").select("query_id", "distance", F.explode("ids").alias("neighbor_id")) \
        .filter("query_id != neighbor_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbor_id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "neighbor_id", "distance")
