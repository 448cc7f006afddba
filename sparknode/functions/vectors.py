"""Vector maths on ``array<double>`` columns, kept JVM-side.

Small fixed matrices become plain arithmetic expressions, which whole-stage
code generation compiles; element-wise work uses ``transform``/``zip_with``;
vector sums are one ``sum`` per dimension so that they get map-side partial
aggregation instead of collecting neighbour lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def array_lit(values: Sequence[float]) -> Column:
    """A literal ``array<double>``."""
    return F.array(*[F.lit(float(v)) for v in values])


def to_doubles(col: str | Column) -> Column:
    return _c(col).cast("array<double>")


def is_finite_array(col: str | Column) -> Column:
    """True when no element is NaN or infinite (NULL arrays give NULL)."""
    return F.forall(_c(col), lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def linear(col: str | Column, weight: Sequence[Sequence[float]],
           bias: Sequence[float] | None = None) -> Column:
    """``W @ v + b`` for a small literal matrix, as codegen-friendly arithmetic."""
    v = _c(col)
    rows = []
    for i, w_row in enumerate(weight):
        term = F.lit(float(bias[i]) if bias is not None else 0.0)
        for j, w in enumerate(w_row):
            if w != 0.0:
                term = term + F.lit(float(w)) * v.getItem(j)
        rows.append(term)
    return F.array(*rows)


def dot(col: str | Column, weight: Sequence[float]) -> Column:
    v = _c(col)
    term = F.lit(0.0)
    for j, w in enumerate(weight):
        if w != 0.0:
            term = term + F.lit(float(w)) * v.getItem(j)
    return term


def vadd(a: str | Column, b: str | Column) -> Column:
    return F.zip_with(_c(a), _c(b), lambda x, y: x + y)


def vscale(col: str | Column, s: Column | float) -> Column:
    s = s if isinstance(s, Column) else F.lit(float(s))
    return F.transform(_c(col), lambda x: x * s)


def sum_dims(col: str | Column, width: int, prefix: str = "_s") -> list[Column]:
    """One ``sum(v[i])`` aggregate per dimension, named ``{prefix}{i}``."""
    v = _c(col)
    return [F.sum(v.getItem(i)).alias(f"{prefix}{i}") for i in range(width)]


def gather_dims(width: int, prefix: str = "_s", scale: Column | None = None) -> Column:
    """Rebuild an array from per-dimension columns, optionally scaled."""
    parts = [F.col(f"{prefix}{i}") for i in range(width)]
    if scale is not None:
        parts = [p * scale for p in parts]
    return F.array(*parts)


def logsumexp(col: str | Column) -> Column:
    """``ln sum exp(z)`` with the maximum subtracted first, so 1e3 is safe."""
    z = _c(col)
    m = F.array_max(z)
    return m + F.log(F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))


def argmax(col: str | Column) -> Column:
    """0-based position of the largest value, ties to the lowest position."""
    z = _c(col)
    return (F.array_position(z, F.array_max(z)) - F.lit(1)).cast("int")


def elu(x: Column) -> Column:
    return F.when(x > 0, x).otherwise(F.expm1(x))


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def leaky_relu(x: Column, slope: float = 0.2) -> Column:
    return F.when(x > 0, x).otherwise(x * F.lit(slope))
