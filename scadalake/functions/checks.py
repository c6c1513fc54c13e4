"""Row-level quality predicates of a reading.

Each returns a non-NULL boolean column, so it can be counted with
``count_if`` or multiplied into a weighted sum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from scadalake.config import CRITICAL_COLUMNS, MEASURES, TIMESTAMP, VALID_RANGES
from scadalake.functions.dates import event_date


def _any(conditions) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def critical_null(columns=CRITICAL_COLUMNS) -> Column:
    """True when any critical field is NULL (NaN is not NULL)."""
    return _any(F.col(c).isNull() for c in columns)


def invalid_date(column=TIMESTAMP) -> Column:
    """True when the timestamp text yields no calendar date (NULL included)."""
    return event_date(column).isNull()


def out_of_range(ranges=None) -> Column:
    """True when a measure lies outside its valid range.

    Bounds are valid values. NaN sorts above every number in Spark, so a NaN
    measure is out of range; a NULL measure is not, by itself.
    """
    ranges = VALID_RANGES if ranges is None else ranges
    # Each measure's test is made non-NULL on its own, so a NULL in one
    # measure never hides another measure's failure.
    return _any(
        F.coalesce((F.col(c) < lo) | (F.col(c) > hi), F.lit(False))
        for c, (lo, hi) in ranges.items()
    )


def any_nan(columns=MEASURES) -> Column:
    """True when any measure is NaN (NULL is not NaN)."""
    return _any(F.coalesce(F.isnan(F.col(c)), F.lit(False)) for c in columns)
