"""Numeric column expressions: flags, bands, clamps, transforms and vector maths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelcast.functions.common import as_col


def binarize(c: Column | str) -> Column:
    """1 when the value is positive, else 0 (null gives 0)."""
    return F.when(as_col(c) > 0, F.lit(1)).otherwise(F.lit(0))


def positive(c: Column | str) -> Column:
    """True for values strictly above 0 and not NaN (NaN compares above 0 in Spark)."""
    x = as_col(c)
    return (x > 0) & ~F.isnan(x.cast("double"))


def in_band(c: Column | str, lo: int | None, hi: int) -> Column:
    """True when ``lo <= c <= hi``; a band without a lower bound takes every value up to ``hi``."""
    x = as_col(c)
    return x <= hi if lo is None else x.between(lo, hi)


def band_flags(c: Column | str, bands: Sequence[tuple[int | None, int]]) -> list[Column]:
    """One 0/1 flag per band."""
    return [F.when(in_band(c, lo, hi), F.lit(1)).otherwise(F.lit(0)) for lo, hi in bands]


def band_index(c: Column | str, bands: Sequence[tuple[int | None, int]]) -> Column:
    """Index of the first band holding the value, null when none does."""
    x = as_col(c)
    expr = None
    for i, (lo, hi) in enumerate(bands):
        cond = in_band(x, lo, hi)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def row_max(*cols: Column | str) -> Column:
    """Largest of several columns, skipping nulls."""
    return F.greatest(*[as_col(c) for c in cols])


def cap(c: Column | str, upper: float = 100) -> Column:
    """Upper clamp; null stays null."""
    x = as_col(c)
    return F.when(x > upper, F.lit(upper)).otherwise(x)


def power_transform(c: Column | str, kind: str) -> Column:
    """Response transforms compared in the pricing experiment.

    ``raw``, ``sqrt``, ``log`` (natural), ``reciprocal`` and
    ``reciprocal_sqrt``.  Division by zero gives null instead of raising.
    """
    x = as_col(c).cast("double")
    if kind == "raw":
        return x
    if kind == "sqrt":
        return F.sqrt(x)
    if kind == "log":
        return F.ln(x)
    if kind == "reciprocal":
        return F.try_divide(F.lit(1.0), x)
    if kind == "reciprocal_sqrt":
        return F.try_divide(F.lit(1.0), F.sqrt(x))
    raise ValueError(f"unknown transform {kind!r}")


def relu(c: Column | str) -> Column:
    """Rectifier of a number: the value when positive, else 0; null stays null."""
    x = as_col(c)
    return F.when(x.isNull(), F.lit(None)).when(x > 0, x).otherwise(F.lit(0.0))


def relu_array(c: Column | str) -> Column:
    """Elementwise rectifier of an array column, as doubles; null elements stay null."""
    return F.transform(as_col(c), lambda v: relu(v.cast("double")))


def affine_pattern(c: Column | str, pattern: Sequence[float], bias: float) -> Column:
    """``sum_i x_i * W_i + b`` where ``W`` repeats ``pattern`` along the vector.

    Null elements contribute nothing; a null vector gives null.  Runs as a
    native higher-order function, so it stays inside generated code.
    """
    x = as_col(c)
    pat = F.array(*[F.lit(float(w)) for w in pattern])
    n = len(pattern)
    weighted = F.transform(
        x,
        lambda v, i: F.coalesce(v.cast("double") * F.element_at(pat, (i % n) + 1), F.lit(0.0)),
    )
    total = F.aggregate(weighted, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(x.isNotNull(), total + F.lit(float(bias)))


def affine(c: Column | str, weights: Sequence[Sequence[float]], bias: Sequence[float]) -> Column:
    """``x @ W + b`` for a fixed weight matrix: returns an array with one value per output."""
    x = as_col(c)
    outs = []
    for j, b in enumerate(bias):
        col_j = F.array(*[F.lit(float(row[j])) for row in weights])
        prod = F.zip_with(x, col_j, lambda a, w: F.coalesce(a.cast("double") * w, F.lit(0.0)))
        outs.append(F.aggregate(prod, F.lit(0.0), lambda acc, v: acc + v) + F.lit(float(b)))
    return F.when(x.isNotNull(), F.array(*outs))


def scale_to_range(c: Column | str, lo: Column, hi: Column, upper: float = 10.0) -> Column:
    """``(x - lo) / (hi - lo) * upper``; null when ``hi == lo`` or the value is null."""
    x = as_col(c).cast("double")
    return F.try_divide(x - lo, hi - lo) * F.lit(upper)
