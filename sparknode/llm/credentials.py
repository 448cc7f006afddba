"""Secret scanning: fixed formats, and hard-to-guess values in credential contexts.

The strength of a value is the cost of guessing it, in bits: the cheapest way to
split it into known words, dates, repeats, keyboard walks and spans that must be
tried character by character.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Formats that are secrets whatever their strength, in the order of their kinds.
ASSIGNMENT = re.compile(
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_STRING = re.compile(r"[0-9a-f]{32,}")
BASE_KINDS = ("assign", "access", "hex")

# Other words that announce a credential, also at the end of a longer name; their
# values count if hard to guess.  An authentication scheme may stand before the value.
CONTEXT = re.compile(
    r"(?i:(?:pwd|pass|passphrase|passcode|credentials?|bearer|authorization|private_?key"
    r"|access_?key|signing_?key|auth|login)[\"']?\x20*[:=]\x20*[\"']?"
    r"(?:(?:basic|bearer|digest|negotiate|token|api-?key)\x20+)?)([^\s\"'<>,;]{8,})", re.A)

KEY_ROWS = ("`1234567890-=", "\tqwertyuiop[]\\", "\tasdfghjkl;'", "\tzxcvbnm,./")
DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
                  r"|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:(?:19|20)?\d\d)"
                  r"|(?:19|20)\d\d")
REPEAT = re.compile(r"(.{1,8}?)\1{2,}", re.S)
LEET = str.maketrans("@4301!$57", "aaeoiisst")
MAX_WORD = 24

_KEYS = {key: (row, place) for row, keys in enumerate(KEY_ROWS)
         for place, key in enumerate(keys) if key != "\t"}


@lru_cache(maxsize=2)
def word_ranks(rank_file: str) -> dict[str, int]:
    """Words by frequency rank: the letter-only tokens of a BPE rank file, whose
    ranks follow how common a token is."""
    words: dict[str, int] = {}
    with open(rank_file, "rb") as lines:
        for token in (base64.b64decode(line.split()[0]) for line in lines):
            word = token.strip().lower()
            if len(word) >= 3 and word.isalpha():
                words.setdefault(word.decode("ascii"), len(words) + 1)
    return words


def _character_bits(c: str) -> float:
    return log2(10 if c.isdigit() else 26 if c.isalpha() and c.isascii() else 33)


def _walk_ends(value: str) -> dict[int, tuple[int, float]]:
    """Longest keyboard walk from each position where one starts: end and bits."""
    steps = [None] * len(value)
    for i in range(1, len(value)):
        a, b = _KEYS.get(value[i - 1]), _KEYS.get(value[i])
        if a and b and a != b and abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1:
            steps[i] = (b[0] - a[0], b[1] - a[1])
    found, i = {}, 0
    while i < len(value):
        end = i + 1
        while end < len(value) and steps[end]:
            end += 1
        if end - i >= 4:
            turns = sum(steps[k] != steps[k - 1] for k in range(i + 2, end))
            found[i] = end, log2(len(_KEYS)) + log2(8) * (turns + 1) + log2(end - i)
        i = end
    return found


def guess_bits(value: str, words: dict[str, int]) -> float:
    """Bits to guess ``value``, over its cheapest segmentation.

    ``best[i]`` is the cost of the first ``i`` characters.  Every segment costs
    one bit on top of its own guesses.  Time grows linearly with the length.
    """
    lower = value.lower()
    plain = lower.translate(LEET)
    walks = _walk_ends(lower)
    repeats = {m.start(): m for m in REPEAT.finditer(value)}
    best = [0.0] + [float("inf")] * len(value)

    def reach(start, end, bits):
        best[end] = min(best[end], best[start] + bits)

    for i, c in enumerate(value):
        reach(i, i + 1, _character_bits(c))
        for end in range(i + 3, min(i + MAX_WORD, len(value)) + 1):
            rank = words.get(plain[i:end])
            if rank:
                spelled = 1 + (value[i:end] != lower[i:end]) + (plain[i:end] != lower[i:end])
                reach(i, end, log2(rank + 1) + spelled)
        if c.isdigit() and (date := DATE.match(value, i)):
            reach(i, date.end(), log2(365 * 120) + 1)
        if i in walks:
            reach(i, walks[i][0], walks[i][1] + 1)
        if i in repeats:
            unit = repeats[i][1]
            reach(i, repeats[i].end(),
                  sum(map(_character_bits, unit)) + log2(len(repeats[i][0]) // len(unit)) + 1)
    return best[-1]


def find_secrets(text: str, words: dict[str, int], least_bits: float) -> list[tuple]:
    """(kind, start, end, bits) of the secrets in a text, by start, then kind."""
    found = []
    for m in ASSIGNMENT.finditer(text):
        if len(m[2]) >= 8:
            found.append(("assign", m.start(), m.end(), guess_bits(m[2], words)))
    for m in ACCESS_KEY.finditer(text):
        if len(m[0]) >= 16:
            found.append(("access", m.start(), m.end(), None))
    for m in HEX_STRING.finditer(text):
        found.append(("hex", m.start(), m.end(), None))
    taken = [(start, end) for _, start, end, _ in found]
    for m in CONTEXT.finditer(text):
        start, end = m.span(1)
        if not any(a < end and start < b for a, b in taken):
            bits = guess_bits(m[1], words)
            if bits >= least_bits:
                found.append(("strong", start, end, bits))
    kinds = (*BASE_KINDS, "strong")
    return sorted(found, key=lambda s: (s[1], kinds.index(s[0])))


def scan_secrets(df: DataFrame, word_file: str, least_bits: float = 45.0,
                 text_col: str = "text", out: str = "secrets") -> DataFrame:
    """Add ``out``: an array of (kind, start, end, bits) for the secrets in a text.

    Positions count characters, with the end exclusive.  Kinds ``assign``,
    ``access`` and ``hex`` are fixed formats; ``strong`` is a value in another
    credential context that takes at least ``least_bits`` bits to guess.  A null
    or empty text has none.  An existing column ``out`` is replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                               ("end", pa.int64()), ("bits", pa.float64())]))

    @F.arrow_udf("array<struct<kind:string,start:long,end:long,bits:double>>")
    def scan(texts: pa.Array) -> pa.Array:
        words = word_ranks(word_file)
        names = ("kind", "start", "end", "bits")
        return pa.array([[dict(zip(names, s)) for s in find_secrets(t, words, least_bits)] if t else []
                         for t in texts.to_pylist()], kind)

    return df.withColumn(out, scan(F.col(text_col)))
