"""Whole corpus jobs: each reads its tables under a data folder and returns one
row per document, piece or neighbour, with digests in place of long values."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparknode.llm import (bpe, credentials, hamming_search, lm_scoring, merkle, near_dups, packing,
                           phrases, pii, quality, sharding, token_shards, toxicity)
from sparknode.llm.common import Workspace, read_corpus_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or else in the folder that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _span_list(spans):
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings, by sign code, of every hundredth embedding."""
    rows = hamming_search.sign_codes(read_corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return hamming_search.top_k(rows.filter("id % 100 = 0"), rows, k=10)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict per document."""
    judged = quality.quality_rules(_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels"))
    return judged.drop("text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text, decode it again, and report both by digest."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = bpe.decode(bpe.encode(_documents(spark, data_dir), ranks), ranks)
    return coded.select("doc_id", F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_dups.near_duplicates(_documents(spark, data_dir), shingle_words=4, percent=80)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the fixed formats, and all spans."""
    found = credentials.scan_secrets(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*credentials.BASE_KINDS))
    counts = [_count("secrets", kind) for kind in credentials.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_span_list(base), 256).alias("base_sha256"),
                        _span_list("secrets").alias("spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts of the fixed formats, and all spans."""
    found = pii.find_personal_data(_documents(spark, data_dir))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    counts = [_count("spans", kind) for kind, _, _ in pii.FORMATS]
    return found.select("doc_id", *counts, F.sha2(_span_list(base), 256).alias("base_sha256"),
                        _span_list("spans").alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    pieces = packing.pack(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken"), 1024)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much closer each document is to trusted text than to the corpus."""
    return lm_scoring.cross_entropy_difference(_documents(spark, data_dir),
                                               read_corpus_table(spark, data_dir, "labels"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, equal texts together."""
    return sharding.assign_shards(_documents(spark, data_dir), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees a fifth of the labels."""
    def held_out():
        return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0

    docs = _documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    scored = toxicity.fit_toxicity(docs, labels).score(docs)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of two or three words that stand out most in each language."""
    return phrases.collocations(read_corpus_table(spark, data_dir, "documents"), longest=3, least=10, top=2000)


def dataset_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash every document into a tree per source and one over all sources, and check
    each document against the root.  To show that the check notices changes, the
    line ends of every second document, by the hash of its id, are deleted first."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def leaf(text):
        return merkle.digest(*(merkle.field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")),
                             merkle.field(text))

    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    own = leaf(F.col("text"))
    rows = docs.select("doc_id", "source", own.alias("leaf"), F.when(
        tampered & F.contains("text", F.lit("\n")), leaf(F.translate("text", "\n", ""))).alias("changed"))
    proofs = merkle.manifest(rows, "doc_id", "source")
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    folded = merkle.fold(F.coalesce("item.changed", "item.leaf"), F.col("path"))
    return proofs.select("item.doc_id", "item.leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files, and read every document back."""
    path = os.path.join(Workspace(spark, "token-files").path, "shards")
    shards = token_shards.write_shards(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken"), path)
    return token_shards.read_documents(shards).select(
        "doc_id", "start", F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
