"""Token ids in grammar-compressed shards, with random access.

Re-Pair: frequent pairs of neighbouring ids are replaced by new symbols, then
pairs of those, as long as that shortens the shard.  A shard stores what is left of its
sequence, the pair behind each symbol and the number of ids that it stands for.
These lengths lead to any stretch of the shard, of which only the symbols
around it are unpacked.

Shards are rows of a Parquet table: Spark commits its files as a whole, so a task
that runs again leaves nothing behind.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparknode.llm.bpe import encode_text, load_encoding

END_OF_DOCUMENT = 0
SHARD_IDS = 1 << 20
LEAST = 8             # a rule takes twelve bytes and saves four with each use

SCHEMA = ("part int, first long, doc_ids array<long>, ends array<long>, symbols binary, "
          "base long, pairs binary, lengths binary")


class Grammar(NamedTuple):
    """Symbols from ``base`` on stand for ``pairs[symbol - base]``, which unfold to
    ``lengths[symbol - base]`` ids; smaller ones are ids themselves."""

    symbols: np.ndarray
    base: int
    pairs: np.ndarray
    lengths: np.ndarray

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        sizes = np.ones(len(symbols), np.int64)
        long = np.flatnonzero(symbols >= self.base)
        sizes[long] = self.lengths[symbols[long] - self.base]
        return sizes


def _frequent_pairs(symbols: np.ndarray, turn: int):
    """Places of frequent pairs that do not overlap, with a number for each kind of
    pair and the kinds themselves.  Where frequent pairs overlap, the more frequent
    one goes first.  Pairs are counted by hash; of pairs that share a hash, one is
    taken and the others wait for the next turn, which hashes differently."""
    bits = max(8, len(symbols).bit_length())
    code = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
    factor = np.uint64((0x9E3779B97F4A7C15 * (2 * turn + 1)) % 2 ** 64)
    place = ((code ^ code >> np.uint64(29)) * factor >> np.uint64(64 - bits)).astype(np.int64)
    weight = np.bincount(place, minlength=1 << bits)[place]
    weight = np.where(weight >= LEAST, weight << bits | place, -1)
    # in a run of one id, pairs start at every second place
    repeats = np.flatnonzero((code[1:] == code[:-1])) + 1
    if len(repeats):
        starts = np.where(np.diff(repeats, prepend=-1) != 1, repeats, 0)
        weight[repeats[(repeats - np.maximum.accumulate(starts)) % 2 == 0]] = -1
    best = weight >= 0
    best[1:] &= weight[1:] > weight[:-1]
    best[:-1] &= weight[:-1] > weight[1:]
    at = np.flatnonzero(best)
    code, place = code[at], place[at]
    kind = np.zeros(1 << bits, np.uint64)
    kind[place] = code
    same = kind[place] == code
    at, place = at[same], place[same]
    often = np.bincount(place, minlength=1 << bits) >= LEAST
    number = np.cumsum(often) - 1
    taken = often[place]
    return at[taken], number[place[taken]], kind[often]


def compress(ids: np.ndarray) -> Grammar:
    """Replace pairs that occur ``LEAST`` times or more, in turns, until a turn
    shortens the sequence by less than a fiftieth."""
    symbols = ids.astype(np.uint32)
    base = int(symbols.max()) + 1 if len(symbols) else 1
    grammar = Grammar(symbols, base, np.zeros((0, 2), np.uint32), np.zeros(0, np.int64))
    for turn in count():
        if len(symbols) < 2 * LEAST:
            break
        at, number, kinds = _frequent_pairs(symbols, turn)
        if not len(kinds):
            break
        pairs = np.stack([kinds >> np.uint64(32), kinds & np.uint64(2 ** 32 - 1)], axis=1).astype(np.uint32)
        symbols[at] = base + len(grammar.pairs) + number
        before, symbols = len(symbols), np.delete(symbols, at + 1)
        lengths = grammar.sizes(pairs[:, 0]) + grammar.sizes(pairs[:, 1])
        grammar = Grammar(symbols, base, np.concatenate([grammar.pairs, pairs]),
                          np.concatenate([grammar.lengths, lengths]))
        if len(symbols) > 0.98 * before:
            break
    return grammar


def unfold(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop``.  Each turn splits the symbols that reach
    into this stretch into their pairs."""
    symbols = grammar.symbols
    ends = np.cumsum(grammar.sizes(symbols))
    total = int(ends[-1]) if len(ends) else 0
    stop = total if stop is None else min(stop, total)
    ids = np.zeros(max(stop - start, 0), np.uint32)
    if not len(ids):
        return ids
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    symbols = symbols[first:last]
    at = ends[first:last] - grammar.sizes(symbols) - start
    while len(symbols):
        plain = symbols < grammar.base
        inside = plain & (at >= 0) & (at < len(ids))
        ids[at[inside]] = symbols[inside]
        left, right = grammar.pairs[symbols[~plain] - grammar.base].T
        at = at[~plain]
        symbols, at = np.concatenate([left, right]), np.concatenate([at, at + grammar.sizes(left)])
        if start or stop < total:
            reach = (at < len(ids)) & (at + grammar.sizes(symbols) > 0)
            symbols, at = symbols[reach], at[reach]
    return ids


def write_shards(docs: DataFrame, rank_file: str, path: str) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text; other columns are ignored) and write them to
    ``path`` as compressed shards, in ascending order of doc_id.

    An end-of-document id follows each text; a null or empty text is that id alone.
    A shard holds whole documents of about ``SHARD_IDS`` ids together; a longer document
    has a larger shard.  Null doc_ids come first, and rows that repeat a doc_id follow
    one another, ordered by text.  Returns the written table.
    """
    def pack(part, first, held):
        ids = np.concatenate([ids for _, ids in held])
        grammar = compress(ids)
        ends = np.cumsum([len(own) for _, own in held])
        row = {"part": part, "first": first, "doc_ids": [doc_id for doc_id, _ in held], "ends": ends.tolist(),
               "symbols": grammar.symbols.astype("<u4").tobytes(), "base": grammar.base,
               "pairs": grammar.pairs.astype("<u4").tobytes(), "lengths": grammar.lengths.astype("<u8").tobytes()}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("ends", pa.list_(pa.int64())), ("symbols", pa.binary()), ("base", pa.int64()),
            ("pairs", pa.binary()), ("lengths", pa.binary())])), first + len(ids)

    def run(batches):
        encoding = load_encoding(rank_file)
        end = np.array([END_OF_DOCUMENT], "<u4")
        part, first, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append((doc_id, np.concatenate([encode_text(encoding, text.as_py() or ""), end])))
                size += len(held[-1][1])
                if size >= SHARD_IDS:
                    shard, first = pack(part, first, held)
                    held, size = [], 0
                    yield shard
        if held:
            yield pack(part, first, held)[0]

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, SCHEMA).write.parquet(path)
    return docs.sparkSession.read.schema(SCHEMA).parquet(path)


def stored_grammar(symbols: bytes, base: int, pairs: bytes, lengths: bytes) -> Grammar:
    """The grammar in a shard's columns."""
    return Grammar(np.frombuffer(symbols, "<u4"), base, np.frombuffer(pairs, "<u4").reshape(-1, 2),
                   np.frombuffer(lengths, "<u8").astype(np.int64))


def part_starts(shards: DataFrame) -> dict[int, int]:
    """Where each part of a shard table begins in the whole sequence; a table has as
    many parts as tasks wrote it."""
    sizes = shards.groupBy("part").agg(F.max(F.col("first") + F.element_at("ends", -1)).alias("n")).collect()
    starts, total = {}, 0
    for part, n in sorted(sizes):
        starts[part] = total
        total += n
    return starts


def read_documents(shards: DataFrame) -> DataFrame:
    """(doc_id, start, token_ids) of every document in a shard table: where it starts
    in the whole sequence, and its ids as little-endian unsigned 32-bit integers."""
    starts = shards.sparkSession.sparkContext.broadcast(part_starts(shards))

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                part, first, doc_ids, ends, *stored = (column[i].as_py() for column in batch.columns)
                ids = unfold(stored_grammar(*stored)).astype("<u4")
                begins = np.array([0, *ends[:-1]], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(begins + starts.value[part] + first),
                     pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())],
                    ["doc_id", "start", "token_ids"])

    return shards.select("part", "first", "doc_ids", "ends", "symbols", "base", "pairs", "lengths") \
        .mapInArrow(run, "doc_id long, start long, token_ids binary")


def read_stretches(shards: DataFrame, stretches: DataFrame) -> DataFrame:
    """Read parts of documents without unpacking the rest of their shards.

    ``stretches`` has doc_id, start and length within the document; what lies outside
    it is left out.  Returns doc_id, start and token_ids.
    """
    def run(batches):
        for batch in batches:
            doc_ids, starts, lengths, froms, tos, *stored = (column.to_pylist() for column in batch.columns)
            found = []
            for start, length, low, high, *grammar in zip(starts, lengths, froms, tos, *stored):
                start = min(low + start, high)
                found.append(unfold(stored_grammar(*grammar), start, min(start + length, high)).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                             ["doc_id", "start", "token_ids"])

    # find the shard of each stretch before its columns are read
    places = shards.select("part", "first", F.posexplode("doc_ids").alias("_i", "doc_id"), "ends") \
        .select("part", "first", "doc_id", F.when(F.col("_i") > 0, F.get("ends", F.col("_i") - 1)).otherwise(0).alias("_from"),
                F.get("ends", "_i").alias("_to"))
    return stretches.join(places, "doc_id").join(shards, ["part", "first"]) \
        .select("doc_id", "start", "length", "_from", "_to", "symbols", "base", "pairs", "lengths") \
        .mapInArrow(run, "doc_id long, start long, token_ids binary")
