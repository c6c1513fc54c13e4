"""Quality checks of bronze readings and the validation gate.

The five checks of a load:

========  ===============  =============================================
severity  check            failing rows
========  ===============  =============================================
warning   duplicates       rows beyond the first copy of a five-column row
error     critical_nulls   NULL timestamp, turbine_id or power_output
warning   invalid_dates    timestamp text with no calendar date
warning   out_of_range     a measure outside its valid range (NaN is out)
warning   nan_values       NaN in any measure
========  ===============  =============================================

``audit`` computes all five counts in one action: rows are grouped on their
five columns first (the partial aggregation collapses repeats before the
shuffle), and each check is a weighted sum over the groups. Only an error
stops a load; warnings remove nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scadalake.config import CRITICAL_COLUMNS, MEASURES, READING_COLUMNS, VALID_RANGES
from scadalake.functions.checks import any_nan, critical_null, invalid_date, out_of_range
from scadalake.functions.dates import date_key

# Check names with their severities, in report order.
CHECKS = (
    ("duplicates", "warning"),
    ("critical_nulls", "error"),
    ("invalid_dates", "warning"),
    ("out_of_range", "warning"),
    ("nan_values", "warning"),
)

REPORT_SCHEMA = "check string, severity string, failed_rows bigint"


def _counts(df: DataFrame, **conditions) -> DataFrame:
    """One row: total_rows and a count per named condition."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(cond).alias(name) for name, cond in conditions.items()],
    )


def duplicate_counts(df: DataFrame, columns=READING_COLUMNS) -> DataFrame:
    """One row: total_rows, distinct_rows, surplus_rows over ``columns``.

    Rows are equal when all columns agree, NULL matching NULL and NaN
    matching NaN.
    """
    per_row = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    totals = per_row.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return totals.withColumn("surplus_rows", F.col("total_rows") - F.col("distinct_rows"))


def critical_null_counts(df: DataFrame, columns=CRITICAL_COLUMNS) -> DataFrame:
    """One row: total_rows, critical_null_rows."""
    return _counts(df, critical_null_rows=critical_null(columns))


def invalid_date_counts(df: DataFrame) -> DataFrame:
    """One row: total_rows, invalid_date_rows."""
    return _counts(df, invalid_date_rows=invalid_date())


def range_counts(df: DataFrame, ranges=None) -> DataFrame:
    """One row: total_rows, out_of_range_rows."""
    return _counts(df, out_of_range_rows=out_of_range(ranges))


def nan_counts(df: DataFrame, columns=MEASURES) -> DataFrame:
    """One row: total_rows, nan_rows."""
    return _counts(df, nan_rows=any_nan(columns))


def out_of_range_rows(df: DataFrame, ranges=None) -> DataFrame:
    """The rows failing the range check, all columns unchanged."""
    return df.where(out_of_range(ranges))


@dataclass(frozen=True)
class Audit:
    """Counts of one audit of a reading table."""

    total_rows: int
    distinct_rows: int
    critical_nulls: int
    invalid_dates: int
    out_of_range: int
    nan_values: int

    @property
    def duplicates(self) -> int:
        return self.total_rows - self.distinct_rows

    @property
    def passed(self) -> bool:
        return self.critical_nulls == 0

    def failed_rows(self) -> dict:
        return {
            "duplicates": self.duplicates,
            "critical_nulls": self.critical_nulls,
            "invalid_dates": self.invalid_dates,
            "out_of_range": self.out_of_range,
            "nan_values": self.nan_values,
        }


def distinct_with_copies(df: DataFrame, columns=READING_COLUMNS) -> DataFrame:
    """One row per distinct combination of ``columns`` with its number of copies."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def audit(df: DataFrame, columns=READING_COLUMNS, ranges=None) -> Audit:
    """All five checks in one action over ``df``."""
    return audit_grouped(distinct_with_copies(df, columns), ranges)


def audit_grouped(per_row: DataFrame, ranges=None) -> Audit:
    """All five checks from distinct rows with their ``copies`` counts."""
    ranges = VALID_RANGES if ranges is None else ranges

    def weighted(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0)).cast("bigint")

    row = per_row.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        weighted(critical_null()).alias("critical_nulls"),
        weighted(invalid_date()).alias("invalid_dates"),
        weighted(out_of_range(ranges)).alias("out_of_range"),
        weighted(any_nan()).alias("nan_values"),
    ).first()
    return Audit(**{k: int(row[k]) for k in row.asDict()})


def report_frame(spark, result: Audit) -> DataFrame:
    """The audit as a five-row table: check, severity, failed_rows."""
    failed = result.failed_rows()
    rows = [(name, severity, failed[name]) for name, severity in CHECKS]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


class ValidationError(ValueError):
    """Raised when a load has rows with NULL critical fields."""

    def __init__(self, result: Audit, report: DataFrame | None = None):
        super().__init__(
            f"NULL values in critical fields: {result.critical_nulls} rows fail the load"
        )
        self.result = result
        self.report = report


def validate(df: DataFrame) -> tuple[DataFrame, DataFrame, Audit]:
    """The validation gate: returns (input unchanged, report, audit).

    Raises ``ValidationError`` (carrying the report) when any row has a NULL
    critical field.
    """
    result = audit(df)
    report = report_frame(df.sparkSession, result)
    if not result.passed:
        raise ValidationError(result, report)
    return df, report, result


def scorecard_by_day(df: DataFrame, columns=READING_COLUMNS, ranges=None) -> DataFrame:
    """Quality counts per turbine and date key (NULL date key is its own group).

    Columns: turbine_id, date_key, total_rows, surplus_rows, out_of_range_rows,
    nan_rows, null_speed_rows, null_direction_rows.
    """
    per_row = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))

    def weighted(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0)).cast("bigint")

    return (
        per_row.withColumn("date_key", date_key())
        .groupBy("turbine_id", "date_key")
        .agg(
            F.sum("copies").cast("bigint").alias("total_rows"),
            (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("surplus_rows"),
            weighted(out_of_range(ranges)).alias("out_of_range_rows"),
            weighted(any_nan()).alias("nan_rows"),
            weighted(F.col("wind_speed").isNull()).alias("null_speed_rows"),
            weighted(F.col("wind_direction").isNull()).alias("null_direction_rows"),
        )
    )
