"""Packing tokenized documents into fixed-length training sequences.

Harmonic packing: a piece of ``n`` tokens belongs to the class of bins that
take ``capacity // n`` pieces, and a bin is closed when it has that many.
Workers fill their bins independently, so packing needs no shuffle.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sparknode.llm.bpe import encode_text, load_encoding

END_OF_DOCUMENT = 0
ROWS_PER_BATCH = 4096

SCHEMA = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def cut_tail(length: int, capacity: int, slack: int = 2) -> list[int]:
    """Cut a tail shorter than ``capacity`` into pieces that fit their class.

    A piece stays whole when it falls short of its class's share of a bin by at
    most ``slack`` tokens.  Otherwise the next smaller share is cut off it.
    Each cut leaves far less than it took, so a tail has three pieces or so.
    """
    pieces = []
    while length:
        per_bin = capacity // length
        share = capacity // per_bin
        if share - length > slack:
            share = capacity // (per_bin + 1)
        pieces.append(min(share, length))
        length -= pieces[-1]
    return pieces


class _Packer:
    """The open bins of one worker: at most one per class, each under ``capacity`` tokens."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity = capacity
        self.next_id = first_id
        self.open = defaultdict(list)
        self.rows = []

    def close(self, pieces) -> None:
        """Write out one sequence made of ``pieces``."""
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id, ids) -> None:
        total, start = len(ids), 0
        full = total // self.capacity
        for n in [self.capacity] * full + cut_tail(total % self.capacity, self.capacity):
            per_bin = self.capacity // n
            bin_ = self.open[per_bin]
            bin_.append((doc_id, start, ids[start:start + n], total))
            start += n
            if len(bin_) == per_bin:
                self.close(self.open.pop(per_bin))

    def finish(self) -> None:
        """Lay the pieces of unfilled bins end to end, cut them at the capacity
        and what is left at powers of two, which need no padding."""
        rest = [piece for bin_ in self.open.values() for piece in bin_]
        left = sum(len(p[2]) for p in rest)
        self.open.clear()
        rest.reverse()
        while left:
            room = min(self.capacity, 1 << (left.bit_length() - 1))
            left -= room
            sequence = []
            while room:
                doc_id, start, ids, total = rest.pop()
                if len(ids) > room:
                    rest.append((doc_id, start + room, ids[room:], total))
                    ids = ids[:room]
                sequence.append((doc_id, start, ids, total))
                room -= len(ids)
            self.close(sequence)

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack(docs: DataFrame, rank_file: str, capacity: int = 1024) -> DataFrame:
    """Pack ``docs`` (doc_id, text; other columns are ignored) into sequences.

    ``capacity`` is a power of two.  Each document becomes its token ids plus
    an end-of-document id; a null or empty text is that id alone.  Returns one
    row per piece: its document, where it starts there, its ids (packed
    little-endian unsigned 32-bit), the document's length, and its sequence and
    offset.  Sequences are full but for a few tokens, or have a power of two as
    length.  Repeated rows are packed like any others.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def pack_partition(batches):
        encoding = load_encoding(rank_file)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)
        end = np.array([END_OF_DOCUMENT], "<u4")
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, np.concatenate([encode_text(encoding, text.as_py() or ""), end]))
                if len(packer.rows) >= ROWS_PER_BATCH:
                    yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select("doc_id", "text").mapInArrow(pack_partition, SCHEMA)
