"""Document quality rules: fixed counts, then an n-gram likelihood ratio.

The ratio compares two multinomials over hashed word n-grams, one of trusted
documents and one of the raw corpus.  A document whose n-grams are, on average,
much rarer in trusted text than in the corpus is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparknode.llm.common import GAP, WORD, let, trusted_texts, words_of

SYMBOLS = "[#*$%&|<>]"
BUCKETS = 1 << 16
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PRIOR = 10  # n-grams that each bucket is taken to have in both, before counting


def word_hashes(words):
    return F.transform(words, lambda w: F.xxhash64(w))


def _repeated_words(hashes):
    """Words lying in three-word windows that occur twice or more.

    If any window repeats, windows are sorted together with their positions, so
    that equal ones are neighbours.  Sorted again by position, each repeated
    window adds the words up to the next one, three at most.
    """
    def repeated(windows):
        placed = F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i")))
        return let(F.sort_array(placed), lambda s: F.sort_array(F.transform(F.filter(
            s, lambda x, i: (x["w"] == F.get(s, i + 1)["w"]) | (x["w"] == F.get(s, i - 1)["w"])),
            lambda x: x["i"])))

    def covered(places):
        return F.aggregate(F.transform(places, lambda x, i: F.least(
            F.lit(3), F.coalesce(F.get(places, i + 1) - x, F.lit(3)))), F.lit(0), lambda a, x: a + x)

    windows = F.transform(F.slice(hashes, 1, F.size(hashes) - 2),
                          lambda x, i: F.xxhash64(x, F.get(hashes, i + 1), F.get(hashes, i + 2)))
    return F.when(F.size(hashes) < 4, F.lit(0)).otherwise(let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(let(repeated(w), covered))))


def _counts(text, hashes) -> dict:
    """The counts that the fixed rules use, from a text and its word hashes."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    counts = {
        "n_words": F.size(hashes),
        "word_chars": F.length(text) - F.regexp_count(text, F.lit(GAP)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeated_words(hashes),
    }
    return {name: value.cast("long") for name, value in counts.items()}


def _judged(text, score, least_ratio: float):
    """All results for a text, as one struct.  Values that are used repeatedly are
    bound to lambda variables: as columns, a later filter on the verdict would
    make Spark compute them again for every word."""
    def verdict(v):
        failed = (v["n_words"] < 50) | (100 * v["n_repeat_words"] > 50 * v["n_words"])
        return F.struct(*[v[name].alias(name) for name in (*COUNTS, "score")], failed.alias("base_failed"),
                        (~failed & (v["score"] >= least_ratio)).alias("kept"))

    return let(word_hashes(words_of(text)), lambda h: let(F.struct(
        *[value.alias(name) for name, value in _counts(text, h).items()], score(h).alias("score")), verdict))


def _bucket(hash_):
    return hash_.bitwiseAND(BUCKETS - 1).cast("int")


def ngram_hashes(hashes, text):
    """Hashes of a text's n-grams: its single words, given by their hashes, the
    pairs of neighbouring words, which tell prose from its words in any order,
    and the pairs of neighbouring runs of marks, which show menus, shouting and
    stray symbols.  The last word and the last run are followed by none."""
    # other bits of the first word than of the second, so that the order counts
    pairs = F.transform(hashes, lambda x, i: F.shiftrightunsigned(x, 16).bitwiseXOR(
        F.coalesce(F.get(hashes, i + 1), F.lit(0))))
    marks = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\p{L}\p{N}\s]+"), F.lit(0))
    return F.concat(hashes, pairs, let(marks, lambda m: F.transform(
        m, lambda x, i: F.xxhash64(x, F.get(m, i + 1)))))


def bucket_ratios(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row with ``ratios``: for each bucket, the log of its share among the
    trusted documents' n-grams over its share in the corpus.  Both counts start
    at ``PRIOR``, so rare n-grams stay near 0.  The array has a fixed length and
    holds zeros if no document is trusted."""
    def counted(texts, name):
        return texts.select(F.explode(let(word_hashes(words_of(F.col("text"))), lambda h: ngram_hashes(
            h, F.col("text")))).alias("_hash")) \
            .groupBy(_bucket(F.col("_hash")).alias("bucket")).agg(F.count("*").alias(name))

    counts = counted(docs, "n").join(counted(trusted_texts(docs, labels), "good"), "bucket", "left")
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    filled = every.join(counts, "bucket", "left").fillna(0)
    cells = filled.agg(F.try_divide(F.sum("good"), F.sum("n")).alias("share"),
                       F.array_sort(F.collect_list(F.struct("bucket", "n", "good"))).alias("cells"))
    return cells.select(F.when(F.coalesce("share", F.lit(0)) == 0, F.array_repeat(F.lit(0.0), BUCKETS))
                        .otherwise(F.transform("cells", lambda c: F.log(
                            (c["good"] / F.col("share") + PRIOR) / (c["n"] + PRIOR)))).alias("ratios"))


def quality_rules(docs: DataFrame, labels: DataFrame, least_ratio: float = -0.5) -> DataFrame:
    """Judge every document of ``docs`` (doc_id, text and any other columns).

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (words in
    three-word windows found twice or more), base_failed, score and kept; columns
    of these names are replaced.  ``score`` is the log-likelihood ratio per n-gram
    between the trusted documents (all that are labelled quality 1) and the corpus.  The fixed rules fail texts of under 50 words and texts with
    over half of their words repeated.  A document is kept if they pass and its
    score is at least ``least_ratio``.  A null text has no words, scores 0 and fails.
    """
    (ratios,), = bucket_ratios(docs, labels).collect()
    # one string instead of one literal per bucket; Spark folds it to a constant array
    ratios = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")

    def mean_ratio(hashes):
        total = F.aggregate(hashes, F.lit(0.0), lambda a, x: a + F.get(ratios, _bucket(x)))
        return F.when(F.size(hashes) == 0, F.lit(0.0)).otherwise(total / F.size(hashes))

    text = F.coalesce("text", F.lit(""))
    judged = _judged(text, lambda h: let(ngram_hashes(h, text), mean_ratio), least_ratio)
    names = (*COUNTS, "base_failed", "score", "kept")
    return docs.withColumn("_judged", judged) \
        .withColumns({name: F.col(f"_judged.{name}") for name in names}).drop("_judged")
