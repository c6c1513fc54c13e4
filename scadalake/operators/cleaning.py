"""Cleaning of readings into the silver layer.

Silver is three steps, in this order:

1. ``deduplicate``: keep one copy of rows equal in all five reading columns
   (NULL equals NULL, NaN equals NaN, timestamp text compared exactly).
   Rows sharing turbine and time but differing in a measure all stay.
2. ``impute_group_mean``: a NULL measure takes its turbine's mean of that
   measure over all deduplicated rows (outliers included). One NaN makes the
   mean NaN; a turbine with no value keeps NULL. Non-NULL values never change.
3. ``drop_outliers``: for each fence column in order, keep rows inside the
   inclusive fence ``[q1 - k*iqr, q3 + k*iqr]`` computed over the rows that
   survived the previous columns; NULL and NaN fail. Fences are global, not
   per turbine.

The group means are computed by a grouped aggregation (partial sums before the
shuffle) and joined back, rather than by a window over each turbine, so a hot
turbine is never gathered into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scadalake import storage
from scadalake.config import DEFAULT, IQR_MULTIPLIER, MEASURES, READING_COLUMNS, TURBINE_ID, WarehouseConfig
from scadalake.operators.joins import join_group_stats
from scadalake.operators.quantiles import exact_quantiles


def deduplicate(df: DataFrame, columns=READING_COLUMNS) -> DataFrame:
    """One row per distinct combination of ``columns`` (other columns dropped)."""
    return df.select(*columns).dropDuplicates()


def _mean_name(c: str) -> str:
    return f"__mean_{c}"


def group_means(df: DataFrame, key: str = TURBINE_ID, columns=MEASURES) -> DataFrame:
    """Per ``key``: the mean of each column over its non-NULL values."""
    return df.groupBy(key).agg(*[F.avg(c).alias(_mean_name(c)) for c in columns])


def impute_group_mean(df: DataFrame, key: str = TURBINE_ID, columns=MEASURES) -> DataFrame:
    """Fill NULLs of ``columns`` with the mean of their ``key`` group."""
    joined = join_group_stats(df, group_means(df, key, columns), [key], how="left", null_safe=True)
    filled = {c: F.coalesce(F.col(c), F.col(_mean_name(c))) for c in columns}
    return joined.select(*[filled.get(c, F.col(c)).alias(c) for c in df.columns])


def imputation_audit(df: DataFrame, key: str = TURBINE_ID, columns=MEASURES) -> DataFrame:
    """Per key and measure: rows, null_rows and the fill value.

    Columns: turbine_id, measure, rows, null_rows, fill_value.
    """
    stats = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__nulls_{c}") for c in columns],
        *[F.avg(c).alias(_mean_name(c)) for c in columns],
    )
    per_measure = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("measure"),
                    F.col(f"__nulls_{c}").alias("null_rows"),
                    F.col(_mean_name(c)).alias("fill_value"),
                )
                for c in columns
            ]
        )
    )
    return stats.select(key, "rows", per_measure.alias("m")).select(
        key, "m.measure", "rows", "m.null_rows", "m.fill_value"
    )


@dataclass(frozen=True)
class Fence:
    """One IQR fence step."""

    step: int
    measure: str
    n: int
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None
    kept_rows: int | None = None


def fence_for(df: DataFrame, column: str, k: float = IQR_MULTIPLIER, step: int = 1) -> tuple[Fence, int]:
    """The inclusive IQR fence of ``column`` over ``df``, and ``df``'s row count."""
    result = exact_quantiles(df, column, (0.25, 0.75))
    q1, q3 = result.values
    if result.n == 0:
        return Fence(step, column, 0, None, None, None, None), result.rows
    iqr = q3 - q1
    return Fence(step, column, result.n, q1, q3, q1 - k * iqr, q3 + k * iqr), result.rows


def inside(column: str, fence: Fence):
    """Rows inside the fence; NULL and NaN fail, and no bound keeps nothing."""
    if fence.lower is None:
        return F.lit(False)
    return F.col(column).between(F.lit(fence.lower), F.lit(fence.upper))


def drop_outliers(
    df: DataFrame, columns=MEASURES, k: float = IQR_MULTIPLIER, count_last: bool = False
) -> tuple[DataFrame, list[Fence]]:
    """Sequential fences over ``columns``; returns the survivors and the fences.

    Each fence is computed on the rows that survived the fences before it, so
    the column order matters. ``kept_rows`` of each step is the next step's
    row count; the last step's is counted only with ``count_last``.
    """
    current = df
    fences: list[Fence] = []
    for step, column in enumerate(columns, start=1):
        fence, rows = fence_for(current, column, k, step)
        if fences:
            fences[-1] = _with_kept(fences[-1], rows)
        fences.append(fence)
        current = current.where(inside(column, fence))
    if count_last and fences:
        fences[-1] = _with_kept(fences[-1], current.count())
    return current, fences


def _with_kept(fence: Fence, kept: int) -> Fence:
    return Fence(fence.step, fence.measure, fence.n, fence.q1, fence.q3, fence.lower, fence.upper, kept)


def filled_readings(df: DataFrame, config: WarehouseConfig = DEFAULT) -> DataFrame:
    """Steps 1 and 2 of silver: distinct rows with group-mean fills.

    The distinct rows are written once: the means are computed from them, and
    each later pass scans them again.
    """
    distinct = storage.materialize(deduplicate(df, config.reading_columns), "distinct")
    return impute_group_mean(distinct, config.entity, config.measures)


def clean_distinct(
    distinct: DataFrame, config: WarehouseConfig = DEFAULT, fence_columns=None, count_last: bool = False
) -> tuple[DataFrame, list[Fence]]:
    """The silver transform of rows that are already distinct and stored."""
    fence_columns = config.fence_columns if fence_columns is None else fence_columns
    filled = impute_group_mean(distinct, config.entity, config.measures)
    return drop_outliers(filled, fence_columns, config.iqr_multiplier, count_last)


def clean(
    df: DataFrame, config: WarehouseConfig = DEFAULT, fence_columns=None, count_last: bool = False
) -> tuple[DataFrame, list[Fence]]:
    """The silver transform: deduplicate, fill, then sequential outlier fences.

    Every fence pass and the final filter scan the filled rows again.
    """
    fence_columns = config.fence_columns if fence_columns is None else fence_columns
    filled = filled_readings(df, config)
    return drop_outliers(filled, fence_columns, config.iqr_multiplier, count_last)
