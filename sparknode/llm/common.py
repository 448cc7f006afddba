"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparknode.session import work_dir
from sparknode.sources.readers import table_path

# Words are separated by spaces and the control characters tab to carriage return.
GAP = r"[ \x09-\x0D]"
WORD = r"[^ \x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A text-corpus table (documents, labels, embeddings) under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


class Workspace:
    """Intermediate tables of one job, written to a fresh folder that every
    executor can reach.  Writing cuts the lineage, so a lost executor costs
    only the tasks since the last written table."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = work_dir(spark, job)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.path, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame, *used: str):
    """``docs`` with all columns but those ``used`` under private names, so that an
    operator's own columns meet no others, and the columns that restore the names."""
    names = {c: c if c in used else f"_own_{i}" for i, c in enumerate(docs.columns)}
    return (docs.select(*[docs[f"`{c}`"].alias(name) for c, name in names.items()]),
            {c: F.col(name).alias(c) for c, name in names.items()})


def let(value, body):
    """Bind ``value`` to a lambda variable, so that ``body`` may use it many
    times while it is computed once per row."""
    return F.transform(F.array(value), body)[0]


def words_of(text):
    """The words of a text column, as an array; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


SMALLEST_SIEVE, LARGEST_SIEVE = 1 << 20, 1 << 25  # bits


def sieve(df: DataFrame, column: str, members: int = 0):
    """A test that passes every value of ``column`` and few others, to thin out a
    large table before a join.  It keeps one bit per hash value, eight or more for
    each of the ``members`` expected, up to a fixed size of a few megabytes.  With
    more values it passes more, and the join still decides.
    """
    bits = min(max(SMALLEST_SIEVE, 1 << (8 * members).bit_length()), LARGEST_SIEVE)
    place = F.xxhash64(column).bitwiseAND(bits - 1)
    cells = dict(df.groupBy(F.shiftright(place, 5).alias("cell")).agg(F.bit_or(F.call_function(
        "shiftleft", F.lit(1).cast("long"), place.bitwiseAND(31).cast("int")))).collect())
    # one string instead of one literal per cell; Spark folds it to a constant array
    table = F.split(F.lit(",".join(str(cells.get(c, 0)) for c in range(bits >> 5))), ",") \
        .cast("array<long>")

    def passes(value):
        at = F.xxhash64(value).bitwiseAND(bits - 1)
        return F.getbit(F.get(table, F.shiftright(at, 5).cast("int")), at.bitwiseAND(31).cast("int")) == 1

    return passes


def trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text) of every document labelled as good quality.  Only documents that pass a
    sieve of the trusted ids are shuffled, and the join is the same at every size."""
    good = labels.filter("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    passes = sieve(good, "doc_id", good.count())
    return docs.select("doc_id", "text").filter(passes(F.col("doc_id"))) \
        .join(good.hint("merge"), "doc_id", "left_semi").select("text")
