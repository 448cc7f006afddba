"""Frequent phrases that occur together more often than their parts suggest.

Each task gathers the texts of a language into shards and builds an FM-index
over the word ids of each: the word before every occurrence, in suffix order,
and the word after it, in the order of the reversed text.  Extending the
intervals of all phrases by one word, first to the left and then to the right,
gives every phrase up to a length with its count.  The counts are summed over the
shards, and all that follows works on the frequent phrases alone.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparknode.llm.common import Workspace

SHARD_BYTES = 4 << 20    # text that a task holds before it indexes the largest language
BREAK = b"\xff"          # stands for the end of a piece; no UTF-8 text has this byte
SCALE = 1_000_000
CODEC = pa.Codec("zstd")
COLUMNS = {"block": pa.int32(), "size": pa.int64(), "n": pa.int64(), "packed": pa.binary()}

_BYTES = bytearray(range(256))
_BYTES[ord("A"):ord("Z") + 1] = range(ord("a"), ord("z") + 1)
for _mark in b".,;:!?\n\x0b\x0c\r":
    _BYTES[_mark] = BREAK[0]
_BYTES = bytes(_BYTES)


class PhraseIndex:
    """FM-index of a sequence of word ids in both directions; id 0 ends a piece."""

    def __init__(self, ids: np.ndarray, depth: int):
        self.kinds = int(ids.max()) + 1
        self.first = np.zeros(self.kinds + 1, np.int64)  # rows of smaller words, for each word
        np.cumsum(np.bincount(ids, minlength=self.kinds), out=self.first[1:])
        self.before = np.roll(ids, 1)[np.argsort(ids)]
        self.after = np.roll(ids, -1)[self._backward_order(ids, depth)]

    @staticmethod
    def _backward_order(ids: np.ndarray, depth: int) -> np.ndarray:
        """Positions sorted by the last ``depth`` words or more, read backwards."""
        rank, known = ids, 1
        while True:
            key = rank * (int(rank.max()) + 1) + np.roll(rank, known)
            order = np.argsort(key)
            known *= 2
            if known >= depth:
                return order
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)

    def extend(self, symbols: np.ndarray, low: np.ndarray, size: np.ndarray):
        """All one-word extensions of the phrases with rows ``low`` to ``low + size``:
        the phrase extended, the word, the count, and how many of the phrase's
        rows have a smaller word."""
        ends = np.cumsum(size)
        rows = np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - ends + size, size)
        keys, counts = np.unique(np.repeat(np.arange(len(low)), size) * self.kinds + symbols[rows],
                                 return_counts=True)
        parent, word = np.divmod(keys, self.kinds)
        return parent, word, counts, np.cumsum(counts) - counts - (ends - size)[parent]

    def phrases(self, longest: int):
        """Yield, for each length up to ``longest``, the word ids of all phrases
        (one array per place) and their counts."""
        words = np.arange(1, self.kinds)
        low, size = self.first[1:-1], np.diff(self.first)[1:]
        yield [words], size
        if longest < 2:
            return
        parent, word, size, smaller = self.extend(self.before, low, size)
        low = low[parent] + smaller
        inside = word > 0
        places, low, size = [word[inside], words[parent[inside]]], low[inside], size[inside]
        yield places, size
        for length in range(3, longest + 1):
            if length > 3:  # rows of the last extension, from the rank of its last word
                low = self.first[places[-1]] + self._rank(places[-1], parent_low)
            parent_low = low
            parent, word, size, _ = self.extend(self.after, low, size)
            inside = word > 0
            parent, size = parent[inside], size[inside]
            places, parent_low = [p[parent] for p in places] + [word[inside]], parent_low[parent]
            yield places, size

    def _rank(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each word stands in ``after`` before a row."""
        if not hasattr(self, "_sorted"):
            self._sorted = np.sort(self.after * len(self.after) + np.arange(len(self.after)))
        return np.searchsorted(self._sorted, word * len(self.after) + row) - self.first[word]


def shard_phrases(text: bytes, longest: int, blocks: int) -> pa.Table:
    """All phrases of one shard with their counts, as one row per block.  A phrase's
    block depends on its words alone, so its counts from all shards meet there.  The
    phrase '' counts all words."""
    coded = pa.array([BREAK, *text.split(), BREAK], pa.binary()).dictionary_encode()
    words = coded.dictionary.slice(1).cast(pa.string())
    if not len(words):
        return pa.table({name: pa.array([], kind) for name, kind in COLUMNS.items()})
    ids = coded.indices.to_numpy().astype(np.int64)
    hashes = hash_array(words.to_numpy(zero_copy_only=False))
    found, sizes, places = [pa.array([""])], [np.array([np.count_nonzero(ids)])], [np.zeros(1, np.uint64)]
    for parts, counts in PhraseIndex(ids, longest - 1).phrases(longest):
        found.append(pc.binary_join_element_wise(*[words.take(pa.array(p - 1)) for p in parts], " "))
        sizes.append(counts)
        places.append(np.zeros(len(counts), np.uint64))
        for p in parts:
            places[-1] = places[-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[p - 1]
    block = (np.concatenate(places) >> np.uint64(32)) % np.uint64(blocks)
    order = np.argsort(block.astype(np.uint16 if blocks < 1 << 16 else np.uint32), kind="stable")
    block, counts = block[order], np.concatenate(sizes)[order].astype("<i8")
    phrase = pa.chunked_array(found).cast(pa.large_string()).combine_chunks().take(pa.array(order))
    ends = np.frombuffer(phrase.buffers()[1], np.int64)[:len(phrase) + 1]
    letters = memoryview(phrase.buffers()[2])
    firsts = np.flatnonzero(np.diff(block, prepend=blocks)).tolist()
    rows = []
    for i, j in zip(firsts, [*firsts[1:], len(block)]):
        plain = b"".join([np.diff(ends[i:j + 1]).astype("<u4").tobytes(), counts[i:j].tobytes(), letters[ends[i]:ends[j]]])
        rows.append((int(block[i]), len(plain), j - i, CODEC.compress(plain, asbytes=True)))
    return pa.table({name: pa.array(column, kind) for column, (name, kind) in zip(zip(*rows), COLUMNS.items())})


def block_phrases(size: int, n: int, packed: bytes) -> pa.Table:
    """The phrases and counts in a block row."""
    plain = CODEC.decompress(packed, size)
    ends = np.concatenate([[0], np.cumsum(np.frombuffer(plain, "<u4", n), dtype=np.int64)])
    phrase = pa.LargeStringArray.from_buffers(n, pa.py_buffer(ends), plain.slice(12 * n))
    return pa.table({"phrase": phrase, "n": np.frombuffer(plain, "<i8", n, 4 * n)})


def _parts(text: bytes):
    """Cut a long text between pieces."""
    at = 0
    while len(text) - at > SHARD_BYTES:
        cut = text.find(BREAK, at + SHARD_BYTES)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut
    yield text[at:]


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """(lang, phrase, n): every phrase of up to ``longest`` words that occurs ``least``
    times in its language, with that number, and all words as phrase ''.

    Most phrases are rare, so they travel packed, a block of them in a row, and
    become rows of their own only after their counts are summed and found frequent.
    There are four blocks to a shuffle partition; one at a time is held in memory.
    """
    blocks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def index(batches):
        held, sizes = defaultdict(list), defaultdict(int)

        def shard(lang):
            sizes.pop(lang)
            table = shard_phrases(b" ".join(held.pop(lang)), longest, blocks)
            return table.add_column(0, "lang", pa.repeat(pa.scalar(lang, pa.string()), len(table))).to_batches()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part in _parts((text.as_py() or "").encode().translate(_BYTES)):
                    held[lang].append(part.replace(BREAK, b" \xff ") + b" \xff ")
                    sizes[lang] += len(held[lang][-1])
                    if sum(sizes.values()) > SHARD_BYTES:
                        yield from shard(max(sizes, key=sizes.get))
        for lang in list(held):
            yield from shard(lang)

    def add_up(batches):
        def frequent(lang, tables):
            total = pa.concat_tables(tables).group_by("phrase").aggregate([("n", "sum")])
            total = total.filter(pc.or_(pc.greater_equal(total["n_sum"], least), pc.equal(total["phrase"], "")))
            table = pa.table({"lang": pa.repeat(pa.scalar(lang, pa.string()), len(total)),
                              "phrase": total["phrase"].cast(pa.string()), "n": total["n_sum"]})
            return table.combine_chunks().to_batches()

        key, tables = None, []
        for batch in batches:
            for row in zip(*batch.columns):
                lang, block, *packed = (value.as_py() for value in row)
                if (lang, block) != key and tables:
                    yield from frequent(key[0], tables)
                    tables = []
                key = lang, block
                tables.append(block_phrases(*packed))
        if tables:
            yield from frequent(key[0], tables)

    packed = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text") \
        .mapInArrow(index, "lang string, block int, size long, n long, packed binary")
    return packed.repartition("lang", "block").sortWithinPartitions("lang", "block") \
        .mapInArrow(add_up, "lang string, phrase string, n long")


def _between(first, count):
    """``count`` words of a phrase's word array from place ``first``, as a phrase."""
    return F.array_join(F.slice("_w", first, count), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    ``docs`` has text and lang (null: ``und``).  Texts are lower-cased (A-Z), cut
    into pieces at ``.,;:!?`` and line ends and into words at spaces and tabs; a
    phrase lies within a piece.  Candidates are phrases of 2 to ``longest`` words
    that occur ``least`` times.  A candidate cut in two scores a * a / (l * r)
    millionths, rounded down, from its own count and those of its parts; its lowest
    cut counts, the first of equal ones.  A candidate that lies in a longer one with
    ``covered_percent`` of its count is left out.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score,
    ordered by score, a and phrase.  Null and empty texts have no words, repeated
    rows count each time, and extra columns are ignored.
    """
    space = Workspace(docs.sparkSession, "collocations")
    counts = space.save(phrase_counts(docs, longest, least), "counts")
    candidates = counts.withColumn("_w", F.split("phrase", " ")).withColumn("words", F.size("_w")).filter("words > 1")

    inner = candidates.filter("words > 2").select("lang", "n", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
            F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: _between(at, size))))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("n").alias("_longer"))
    own = candidates.join(longer, ["lang", "phrase"], "left") \
        .filter(100 * F.coalesce("_longer", F.lit(0)) < covered_percent * F.col("n"))

    def count_of(side):
        return counts.filter("phrase != ''").select("lang", F.col("phrase").alias(f"_{side}"), F.col("n").alias(side))

    cuts = own.select("lang", "phrase", F.col("n").alias("a"), "_w", F.explode(
        F.sequence(F.lit(1), F.col("words") - 1)).alias("k")) \
        .select("lang", "phrase", "a", "k", _between(F.lit(1), F.col("k")).alias("_l"),
                _between(F.col("k") + 1, F.size("_w")).alias("_r")) \
        .join(count_of("l"), ["lang", "_l"]).join(count_of("r"), ["lang", "_r"])
    wide = {side: F.col(side).cast("decimal(15,0)") for side in "alr"}
    score = F.call_function("div", wide["a"] * wide["a"] * F.lit(SCALE).cast("decimal(7,0)"), wide["l"] * wide["r"])
    scored = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("_cut")) \
        .select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    total = counts.filter("phrase = ''").select("lang", "n")
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
