"""Exact and approximate quantiles of a column.

Exact quantiles use the rank rule of the outlier fences: among the values that
are neither NULL nor NaN (``n`` of them, repeats counted, infinities included),
the ``p`` quantile is the value at 1-based rank ``ceil(p * n)`` in ascending
order. No interpolation: the result is a value that occurs.

A global sort or a single-task percentile would hold every value in one
place, so the rank is found by histogram refinement instead, with ordinary
grouped aggregations whose output size is bounded:

1. One pass groups the values by an order-preserving coarse key (the value
   rounded to its first binary digits), with count, min and max per key. Cumulative counts locate the bucket holding each target rank.
2. A bucket whose min equals its max answers the rank. A bucket with at most
   ``max_collect`` rows is fetched as (value, count) pairs and the rank is
   picked exactly. A larger bucket is split into ``buckets`` equal-width
   sub-buckets between its min and max in one more pass, and so on.

Every pass is a partial aggregation (map-side combine), so a hot value or key
costs nothing extra, and the driver only ever receives bounded histograms.
Each pass filters the input to the brackets still open, which Parquet scans
push down.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The first pass rounds values to so many binary digits: so many that a bucket of speeds
# or directions, which have one or two decimals, mostly holds one value and ends the search.
_DIGITS = 13
# Subtracting what this factor adds leaves a double's first digits (Veltkamp's splitting).
_SPLITTER = 2.0 ** (53 - _DIGITS) + 1.0
# Beyond this size the factor could exceed what a double holds.
_HUGE = 2.0**900


def _coarse_key(x: Column) -> Column:
    """``x`` rounded to its first binary digits, so it never decreases as ``x`` grows (NULL for NULL)."""
    scaled = x * _SPLITTER
    # Huge values share a bucket with those of the same sign; infinities keep their own.
    return F.when(F.abs(x) < _HUGE, scaled - (scaled - x)).when(F.abs(x) == float("inf"), x).otherwise(F.signum(x) * _HUGE)


def target_rank(p: float, n: int) -> int:
    """1-based rank ``ceil(p * n)``, at least 1, computed exactly."""
    return max(1, math.ceil(Fraction(str(p)) * n))


@dataclass
class _Bracket:
    rank: int  # target rank over all values
    below: int  # values smaller than ``lo``
    lo: float
    hi: float
    count: int  # values in [lo, hi]
    value: float | None = None
    done: bool = False


@dataclass(frozen=True)
class QuantileResult:
    n: int  # values neither NULL nor NaN
    rows: int  # all rows, NULL and NaN included
    values: tuple  # one per probability; None when n == 0


def _locate(histogram, bracket: _Bracket, offset: int) -> None:
    """Narrow ``bracket`` to the histogram bucket holding its rank.

    ``histogram`` is a list of (key, count, min, max) sorted by key and
    covering exactly the values of the bracket; ``offset`` is the number of
    values below the histogram.
    """
    running = offset
    for _key, count, lo, hi in histogram:
        if running + count >= bracket.rank:
            bracket.below, bracket.lo, bracket.hi, bracket.count = running, lo, hi, count
            if lo == hi:
                bracket.value, bracket.done = lo, True
            return
        running += count
    raise AssertionError("rank beyond the histogram")


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities=(0.25, 0.75),
    max_collect: int = 50_000,
    buckets: int = 1024,
) -> QuantileResult:
    """Exact rank-rule quantiles of ``column`` (see the module notes)."""
    x = F.col(column)
    values = df.select(F.when(x.isNotNull() & ~F.isnan(x), x).alias("x"))
    vx = F.col("x")

    first = (
        values.groupBy(_coarse_key(vx).alias("key"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count(vx).alias("n"), F.min(vx), F.max(vx))
        .collect()
    )
    rows = sum(r["rows"] for r in first)
    histogram = sorted(
        ((r["key"], r["n"], r[3], r[4]) for r in first if r["key"] is not None),
        key=lambda h: h[0],
    )
    n = sum(h[1] for h in histogram)
    if n == 0:
        return QuantileResult(0, rows, tuple(None for _ in probabilities))

    brackets = [_Bracket(target_rank(p, n), 0, 0.0, 0.0, n) for p in probabilities]
    for b in brackets:
        _locate(histogram, b, 0)

    valid = values.where(vx.isNotNull())
    while not all(b.done for b in brackets):
        open_ = [b for b in brackets if not b.done]
        small = [b for b in open_ if b.count <= max_collect]
        large = [b for b in open_ if b.count > max_collect]
        if small:
            _resolve_by_values(valid, vx, small)
        if large:
            _refine(valid, vx, large, buckets)
    return QuantileResult(n, rows, tuple(b.value for b in brackets))


def _distinct_intervals(brackets):
    # Brackets come from disjoint buckets, so two brackets are either the
    # same interval or disjoint ones.
    return sorted({(b.lo, b.hi) for b in brackets})


def _resolve_by_values(valid: DataFrame, vx: Column, brackets) -> None:
    intervals = _distinct_intervals(brackets)
    inside = None
    for lo, hi in intervals:
        cond = vx.between(F.lit(lo), F.lit(hi))
        inside = cond if inside is None else inside | cond
    pairs = sorted(
        (r[0], r[1]) for r in valid.where(inside).groupBy(vx).agg(F.count(F.lit(1))).collect()
    )
    for b in brackets:
        running = b.below
        for value, count in pairs:
            if value < b.lo or value > b.hi:
                continue
            if running + count >= b.rank:
                b.value, b.done = value, True
                break
            running += count
        if not b.done:
            raise AssertionError("rank beyond the collected values")


def _refine(valid: DataFrame, vx: Column, brackets, buckets: int) -> None:
    intervals = _distinct_intervals(brackets)
    key = None
    for i, (lo, hi) in enumerate(intervals):
        width = F.lit(hi) - F.lit(lo)
        sub = F.floor((vx - F.lit(lo)) / width * buckets)
        sub = F.least(F.greatest(sub, F.lit(0)), F.lit(buckets - 1)) + i * buckets
        cond = vx.between(F.lit(lo), F.lit(hi))
        key = F.when(cond, sub) if key is None else key.when(cond, sub)
    hist = (
        valid.select(key.cast("long").alias("key"), vx)
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)), F.min(vx), F.max(vx))
        .collect()
    )
    hist = sorted((r[0], r[1], r[2], r[3]) for r in hist)
    for b in brackets:
        i = intervals.index((b.lo, b.hi))
        part = [h for h in hist if i * buckets <= h[0] < (i + 1) * buckets]
        _locate(part, b, b.below)
