"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  Stages are written as Parquet and
read again, so a stage that fails or loses executors starts from its input.

All stages but the last return the columns they were given, whatever their names.
Null and empty texts fail the quality rules; repeated rows are near-duplicates of
each other; an empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparknode.llm import near_dups, packing, pii, quality, toxicity
from sparknode.llm.common import Workspace, read_corpus_table, set_aside
from sparknode.llm.jobs import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the toxicity model rejects.  It learns from the
    labelled documents that are still there."""
    model = toxicity.fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    docs, own = set_aside(docs, "doc_id", "text")
    return model.score(docs).filter("predicted = 0").select(*own.values())


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that fail the quality rules."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    docs, own = set_aside(docs, "doc_id", "text")
    return quality.quality_rules(docs, labels).filter("kept").select(*own.values())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.  Rows that repeat a
    kept doc_id are reduced to one."""
    groups = near_dups.near_duplicates(docs, shingle_words=5, percent=80)
    groups = Workspace(spark, "kept-documents").save(groups, "groups")
    dropped = groups.filter("not kept").select("doc_id").distinct()
    repeated = groups.filter("kept").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    once = docs.join(dropped.union(repeated), "doc_id", "left_anti")
    return once.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts; n_chars follows."""
    kinds = dict(docs.dtypes)
    docs, own = set_aside(docs, "doc_id", "text")
    own["text"] = F.col("sanitized").alias("text")
    if "n_chars" in own:
        own["n_chars"] = F.length("sanitized").cast(kinds["n_chars"]).alias("n_chars")
    return pii.find_personal_data(docs).select(*own.values())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"), 1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    space = Workspace(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = space.save(stage(spark, docs, sf_dir), name)
    return docs
