"""Byte-level BPE encoding and decoding with a local rank file.

Token ids travel as binary columns of little-endian unsigned 32-bit integers,
the layout training shards use: four bytes a token and no per-token objects.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Splits a text into the pieces that are merged separately.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# No piece of SPLIT_PATTERN runs from a non-space character into white space,
# so a text may be cut between the two without changing any piece.
SAFE_CUT = re.compile(r"\S[ \n]")
CHUNK_CHARS = 200_000


@lru_cache(maxsize=4)
def load_encoding(rank_file: str):
    """The encoder of a rank file (lines of base64 token bytes and rank);
    loaded once per Python worker.  Every executor must be able to read it."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def safe_chunks(text: str, size: int = CHUNK_CHARS):
    """Cut a long text at safe boundaries into parts of about ``size``
    characters; a stretch without such a boundary stays whole."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size - 1)
        if cut is None:
            break
        yield text[start:cut.start() + 1]
        start = cut.start() + 1
    yield text[start:]


def encode_text(encoding, text: str) -> np.ndarray:
    """Token ids of a text; strings that look like special tokens are plain text."""
    if len(text) <= CHUNK_CHARS:
        return np.array(encoding.encode_ordinary(text), dtype="<u4")
    return np.concatenate([np.array(encoding.encode_ordinary(part), dtype="<u4")
                           for part in safe_chunks(text)])


def encode(df: DataFrame, rank_file: str, text_col: str = "text",
           ids_col: str = "token_ids") -> DataFrame:
    """Add ``ids_col``, the packed token ids of ``text_col``.

    A null or empty text has no tokens (an empty binary value).  An existing
    column named ``ids_col`` is replaced; all others are kept.
    """
    @F.arrow_udf("binary")
    def encode_column(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(rank_file)
        return pa.array([encode_text(encoding, t).tobytes() if t else b""
                         for t in texts.to_pylist()], pa.binary())

    return df.withColumn(ids_col, encode_column(F.col(text_col)))


def decode(df: DataFrame, rank_file: str, ids_col: str = "token_ids",
           bytes_col: str = "decoded") -> DataFrame:
    """Add ``bytes_col``, the raw bytes that the packed ids stand for.

    Bytes, not text: a sequence cut in the middle of a character still decodes
    without loss.  Null ids decode to no bytes.
    """
    @F.arrow_udf("binary")
    def decode_column(packed: pa.Array) -> pa.Array:
        encoding = load_encoding(rank_file)
        return pa.array([encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist()) if ids else b""
                         for ids in packed.to_pylist()], pa.binary())

    return df.withColumn(bytes_col, decode_column(F.col(ids_col)))
