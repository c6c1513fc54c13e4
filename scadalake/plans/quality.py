"""Named queries over the raw readings: quality checks and delivery profiles.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; the SQL
constants state the same results for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scadalake import storage
from scadalake.config import QUALITY_TABLE
from scadalake.functions.dates import date_key
from scadalake.operators import analytics, quality
from scadalake.plans import data, jobs
from scadalake.plans.sql_common import ANY_NAN_SQL, OUT_OF_RANGE_SQL, date_key_sql, event_date_sql
from scadalake.sources.tables import TableStore


def duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, distinct and surplus rows over the five reading columns."""
    return quality.duplicate_counts(data.readings(spark, data_dir))


DUPLICATE_CHECK_SQL = """
SELECT CAST(sum(copies) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS surplus_rows
FROM (SELECT count(*) AS copies FROM turbine_readings
      GROUP BY timestamp, turbine_id, wind_speed, wind_direction, power_output)
"""


def invalid_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose timestamp text names no calendar date."""
    return quality.invalid_date_counts(data.raw_readings(spark, data_dir))


INVALID_DATE_CHECK_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE {event_date_sql()} IS NULL) AS BIGINT) AS invalid_date_rows
FROM turbine_readings
"""


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a measure outside its physical range."""
    return quality.range_counts(data.raw_readings(spark, data_dir))


RANGE_CHECK_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE {OUT_OF_RANGE_SQL}) AS BIGINT) AS out_of_range_rows
FROM turbine_readings
"""


def nan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with NaN in any measure."""
    return quality.nan_counts(data.raw_readings(spark, data_dir))


NAN_CHECK_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE {ANY_NAN_SQL}) AS BIGINT) AS nan_rows
FROM turbine_readings
"""


def out_of_range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows failing the range check, for review."""
    return quality.out_of_range_rows(data.raw_readings(spark, data_dir))


OUT_OF_RANGE_ROWS_SQL = f"SELECT * FROM turbine_readings WHERE {OUT_OF_RANGE_SQL}"


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation gate's five checks with severity and failing rows.

    The gate keeps the report as a table and passes the readings on to bronze;
    readings with a critical NULL stop there.
    """
    store = TableStore(spark, storage.new_workspace(spark, "quality"))
    try:
        jobs.publish_bronze(data.readings(spark, data_dir), store)
    except quality.ValidationError as stopped:
        store.write(stopped.report, QUALITY_TABLE)
    return store.read(QUALITY_TABLE)


QUALITY_REPORT_SQL = f"""
WITH g AS (
  SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, count(*) AS copies
  FROM turbine_readings GROUP BY ALL),
c AS (
  SELECT sum(copies) - count(*) AS duplicates,
         COALESCE(sum(copies) FILTER (WHERE timestamp IS NULL OR turbine_id IS NULL OR power_output IS NULL), 0) AS critical_nulls,
         COALESCE(sum(copies) FILTER (WHERE {event_date_sql()} IS NULL), 0) AS invalid_dates,
         COALESCE(sum(copies) FILTER (WHERE {OUT_OF_RANGE_SQL}), 0) AS out_of_range,
         COALESCE(sum(copies) FILTER (WHERE {ANY_NAN_SQL}), 0) AS nan_values
  FROM g)
SELECT 'duplicates' AS "check", 'warning' AS severity, CAST(duplicates AS BIGINT) AS failed_rows FROM c
UNION ALL SELECT 'critical_nulls', 'error', CAST(critical_nulls AS BIGINT) FROM c
UNION ALL SELECT 'invalid_dates', 'warning', CAST(invalid_dates AS BIGINT) FROM c
UNION ALL SELECT 'out_of_range', 'warning', CAST(out_of_range AS BIGINT) FROM c
UNION ALL SELECT 'nan_values', 'warning', CAST(nan_values AS BIGINT) FROM c
"""


def quality_scorecard_turbine_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts per turbine and date key."""
    return quality.scorecard_by_day(data.readings(spark, data_dir))


QUALITY_SCORECARD_TURBINE_DAY_SQL = f"""
WITH g AS (
  SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, count(*) AS copies
  FROM turbine_readings GROUP BY ALL)
SELECT turbine_id, {date_key_sql()} AS date_key,
       CAST(sum(copies) AS BIGINT) AS total_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS surplus_rows,
       CAST(COALESCE(sum(copies) FILTER (WHERE {OUT_OF_RANGE_SQL}), 0) AS BIGINT) AS out_of_range_rows,
       CAST(COALESCE(sum(copies) FILTER (WHERE {ANY_NAN_SQL}), 0) AS BIGINT) AS nan_rows,
       CAST(COALESCE(sum(copies) FILTER (WHERE wind_speed IS NULL), 0) AS BIGINT) AS null_speed_rows,
       CAST(COALESCE(sum(copies) FILTER (WHERE wind_direction IS NULL), 0) AS BIGINT) AS null_direction_rows
FROM g GROUP BY 1, 2
"""


def date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct timestamp text with its yyyyMMdd key (NULL when no date)."""
    stamps = data.raw_readings(spark, data_dir).select("timestamp").distinct()
    return stamps.select("timestamp", date_key("timestamp").alias("date_key"))


DATE_KEYS_SQL = f"""
SELECT timestamp, {date_key_sql()} AS date_key FROM (SELECT DISTINCT timestamp FROM turbine_readings)
"""


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings delivered in more than one version of their measures."""
    return analytics.conflicting_readings(data.raw_readings(spark, data_dir))


CONFLICTING_READINGS_SQL = """
WITH v AS (
  SELECT turbine_id, timestamp, count(*) AS copies, min(load_ts) AS f, max(load_ts) AS l
  FROM turbine_readings GROUP BY turbine_id, timestamp, wind_speed, wind_direction, power_output)
SELECT turbine_id, timestamp, CAST(count(*) AS BIGINT) AS versions, CAST(sum(copies) AS BIGINT) AS rows,
       min(f) AS first_load_ts, max(l) AS last_load_ts
FROM v GROUP BY turbine_id, timestamp HAVING count(*) >= 2
"""


def late_rows_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late deliveries per turbine and event day."""
    return analytics.late_rows_by_day(data.raw_readings(spark, data_dir))


LATE_ROWS_BY_DAY_SQL = f"""
WITH r AS (
  SELECT turbine_id, {event_date_sql()} AS event_date,
         CAST(timezone('UTC', load_ts) AS DATE) AS load_date
  FROM turbine_readings)
SELECT turbine_id, strftime(event_date, '%Y%m%d') AS date_key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE date_diff('day', event_date, load_date) >= 2) AS BIGINT) AS late_rows,
       CAST(max(date_diff('day', event_date, load_date)) AS INTEGER) AS max_delay_days
FROM r WHERE event_date IS NOT NULL GROUP BY 1, 2
"""


def orphan_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbine ids that send readings but have no registry row."""
    return analytics.orphan_turbines(data.raw_readings(spark, data_dir), data.table(spark, data_dir, data.TURBINES))


ORPHAN_TURBINES_SQL = """
SELECT turbine_id, CAST(count(*) AS BIGINT) AS rows, min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts
FROM turbine_readings r
WHERE NOT EXISTS (SELECT 1 FROM turbines t WHERE t.turbine_id = r.turbine_id)
GROUP BY turbine_id
"""


def approx_distinct_turbines_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: exact rows and an estimate of distinct reporting turbines."""
    return analytics.approx_distinct_per_day(data.raw_readings(spark, data_dir))


def approx_daily_power_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine-day: exact rows and an approximate median power."""
    return analytics.approx_daily_median(data.raw_readings(spark, data_dir))
