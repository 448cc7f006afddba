"""Deterministic keyed hashing.

Spark's ``rand()`` depends on how rows are partitioned, so a rerun after an
executor loss could draw differently.  Every random choice in this library is
instead a function of its keys: ``h(s)`` is the integer value of the first
eight hex digits of ``md5(s)``, a number in ``[0, 2**32)`` that DuckDB and
Python reproduce exactly.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = float(2 ** 32)


def h32(*parts) -> Column:
    """``h(p0 ':' p1 ':' ...)`` as a long column; parts are columns or literals."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    text = F.concat_ws(":", *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def h32_text(text: Column) -> Column:
    """``h`` of an already built string column."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def uniform(*parts) -> Column:
    """A draw in (0, 1) keyed by the parts: ``(h + 0.5) / 2**32``."""
    return (h32(*parts).cast("double") + F.lit(0.5)) / F.lit(TWO_32)


def h32_py(text: str) -> int:
    """Python twin of :func:`h32` for driver-side checks."""
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)


def fast_h32(*parts) -> Column:
    """A cheaper keyed hash in [0, 2**32) (xxhash64 of the parts), for
    internal draws that no external tool needs to reproduce."""
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.pmod(F.xxhash64(*cols), F.lit(2 ** 32))
