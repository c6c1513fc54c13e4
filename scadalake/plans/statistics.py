"""Named queries of daily statistics and anomalies over the fact table.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; the SQL
constants state the same results for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scadalake import storage
from scadalake.config import ANOMALY_TABLE
from scadalake.operators import analytics, warehouse
from scadalake.plans import data, jobs
from scadalake.plans.sql_common import event_date_sql, with_fact
from scadalake.sources.tables import TableStore


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily min, max and mean power per turbine."""
    return analytics.daily_summary(data.fact_rows(spark, data_dir))


DAILY_SUMMARY_SQL = with_fact(
    """SELECT turbine_id, date_key, min(power_output) AS min_power_output,
       max(power_output) AS max_power_output, avg(power_output) AS avg_power_output
FROM fact GROUP BY turbine_id, date_key"""
)


def daily_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine-day: rows, mean and sample standard deviation of power."""
    return analytics.daily_baseline(data.fact_rows(spark, data_dir))


DAILY_BASELINE_SQL = with_fact(
    """SELECT turbine_id, date_key, CAST(count(*) AS BIGINT) AS rows, avg(power_output) AS mean_power_output,
       stddev_samp(power_output) AS stddev_power_output
FROM fact GROUP BY turbine_id, date_key"""
)

_BASELINE_CTE = """, baseline AS (
  SELECT turbine_id, date_key, avg(power_output) AS mean_power_output, stddev_samp(power_output) AS stddev_power_output
  FROM fact WHERE date_key IS NOT NULL GROUP BY turbine_id, date_key),
joined AS (
  SELECT f.turbine_id, f.date_key, f.timestamp, f.power_output, b.mean_power_output, b.stddev_power_output
  FROM fact f JOIN baseline b ON f.turbine_id = b.turbine_id AND f.date_key = b.date_key)
"""
_FLAG = (
    "(power_output > mean_power_output + 2 * stddev_power_output "
    "OR power_output < mean_power_output - 2 * stddev_power_output)"
)


def baseline_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dated fact row with its turbine-day mean and deviation."""
    return analytics.baseline_join(data.fact_rows(spark, data_dir))


BASELINE_JOIN_SQL = with_fact(_BASELINE_CTE + "SELECT * FROM joined")


def power_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sigma anomalies, written as the anomaly table (full overwrite) and read back."""
    store = TableStore(spark, storage.new_workspace(spark, "anomalies"))
    store.write(analytics.sigma_anomalies(data.fact_rows(spark, data_dir)), ANOMALY_TABLE)
    return store.read(ANOMALY_TABLE)


POWER_ANOMALIES_SQL = with_fact(
    _BASELINE_CTE
    + f"SELECT turbine_id, date_key, power_output, mean_power_output, stddev_power_output FROM joined WHERE {_FLAG}"
)


def anomaly_rate_by_turbine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine: dated rows, anomalies and the anomaly rate."""
    return analytics.anomaly_rate(data.fact_rows(spark, data_dir))


ANOMALY_RATE_BY_TURBINE_SQL = with_fact(
    _BASELINE_CTE
    + f"""SELECT turbine_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {_FLAG}) AS BIGINT) AS anomalies,
       count(*) FILTER (WHERE {_FLAG}) / count(*) AS anomaly_rate
FROM joined GROUP BY turbine_id"""
)


def daily_summary_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily power statistics per wind farm."""
    return analytics.daily_summary_by_site(data.fact_rows(spark, data_dir), data.table(spark, data_dir, data.TURBINES))


DAILY_SUMMARY_BY_SITE_SQL = with_fact(
    """SELECT t.site_id, f.date_key, CAST(count(DISTINCT f.turbine_id) AS BIGINT) AS turbines,
       CAST(count(*) AS BIGINT) AS rows, avg(f.power_output) AS avg_power_output,
       max(f.power_output) AS max_power_output
FROM fact f LEFT JOIN turbines t ON t.turbine_id = f.turbine_id
WHERE f.date_key IS NOT NULL GROUP BY t.site_id, f.date_key"""
)


def power_curve_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean power per turbine and 1 m/s wind-speed bin."""
    return analytics.power_curve(data.fact_rows(spark, data_dir))


POWER_CURVE_BINS_SQL = with_fact(
    """SELECT turbine_id, CAST(floor(wind_speed) AS INTEGER) AS speed_bin, CAST(count(*) AS BIGINT) AS rows,
       avg(wind_speed) AS avg_wind_speed, avg(power_output) AS avg_power_output
FROM fact GROUP BY 1, 2"""
)


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly power statistics per turbine through the time dimension."""
    fact = data.fact_rows(spark, data_dir)
    return analytics.monthly_summary(fact, warehouse.time_dimension(fact))


MONTHLY_SUMMARY_SQL = with_fact(
    f""", dim_time AS (
  SELECT DISTINCT strftime(d, '%Y%m%d') AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
  FROM (SELECT {event_date_sql()} AS d FROM fact))
SELECT f.turbine_id, t.year, t.month, CAST(count(*) AS BIGINT) AS rows, min(f.power_output) AS min_power_output,
       max(f.power_output) AS max_power_output, avg(f.power_output) AS avg_power_output
FROM fact f JOIN dim_time t ON f.date_key = t.date_key GROUP BY 1, 2, 3"""
)


def statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse job, then the statistics job on the stored fact;
    return the published daily summary."""
    store = TableStore(spark, storage.new_workspace(spark, "statistics"))
    jobs.build_warehouse(data.raw_readings(spark, data_dir), store)
    summary, _ = jobs.compute_statistics(store)
    return summary


STATISTICS_JOB_SQL = DAILY_SUMMARY_SQL


def turbine_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each turbine-day's ten-minute slots holding a fact reading."""
    return analytics.availability(data.fact_rows(spark, data_dir))


TURBINE_AVAILABILITY_SQL = with_fact(
    """, timed AS (
  SELECT turbine_id, date_key,
         TRY_CAST(regexp_extract(timestamp, '^\\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 1) AS INTEGER) AS h,
         TRY_CAST(regexp_extract(timestamp, '^\\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 2) AS INTEGER) AS m,
         TRY_CAST(regexp_extract(timestamp, '^\\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})', 3) AS INTEGER) AS s
  FROM fact WHERE date_key IS NOT NULL),
slotted AS (
  SELECT turbine_id, date_key,
         CASE WHEN h < 24 AND m < 60 AND s < 60 THEN CAST(floor((h * 3600 + m * 60 + s) / 600) AS INTEGER) END AS slot
  FROM timed)
SELECT turbine_id, date_key, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT slot) AS BIGINT) AS slots,
       count(DISTINCT slot) / 144.0 AS availability
FROM slotted GROUP BY turbine_id, date_key"""
)


def power_curve_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine-day spread of power around the turbine's power curve."""
    return analytics.power_curve_residuals(data.fact_rows(spark, data_dir))


POWER_CURVE_RESIDUALS_SQL = with_fact(
    """, curve AS (
  SELECT turbine_id, CAST(floor(wind_speed) AS INTEGER) AS speed_bin, avg(power_output) AS c
  FROM fact GROUP BY 1, 2)
SELECT f.turbine_id, f.date_key, CAST(count(*) AS BIGINT) AS rows, avg(f.power_output - c.c) AS mean_residual,
       stddev_samp(f.power_output - c.c) AS stddev_residual
FROM fact f JOIN curve c ON f.turbine_id = c.turbine_id AND CAST(floor(f.wind_speed) AS INTEGER) = c.speed_bin
WHERE f.date_key IS NOT NULL GROUP BY 1, 2"""
)


def degradation_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine, since when it produces less than its own power curve promises."""
    return analytics.degradation_onset(power_curve_residuals(spark, data_dir))


DEGRADATION_ONSET_SQL = (
    POWER_CURVE_RESIDUALS_SQL.replace("SELECT f.turbine_id, f.date_key", ", daily AS (SELECT f.turbine_id, f.date_key")
    + """),
days AS (
  SELECT turbine_id, mean_residual AS v, count(*) OVER part AS n1, sum(mean_residual) OVER part AS sum1,
         lead(date_key) OVER (PARTITION BY turbine_id ORDER BY date_key) AS onset,
         count(*) OVER (PARTITION BY turbine_id) AS n, sum(mean_residual) OVER (PARTITION BY turbine_id) AS total
  FROM daily WINDOW part AS (PARTITION BY turbine_id ORDER BY date_key ROWS UNBOUNDED PRECEDING)),
splits AS (
  SELECT *, sum1 / n1 AS m1, (total - sum1) / (n - n1) AS m2, (sum1 / n1 - (total - sum1) / (n - n1)) * sqrt(n1 * (n - n1) / n) AS fall
  FROM days WHERE n1 >= 7 AND n - n1 >= 7),
best AS (SELECT * FROM splits QUALIFY row_number() OVER (PARTITION BY turbine_id ORDER BY fall DESC, n1) = 1),
spread AS (
  SELECT b.turbine_id, sqrt(sum((d.v - CASE WHEN d.n1 <= b.n1 THEN b.m1 ELSE b.m2 END) ^ 2) / (any_value(b.n) - 2)) AS s
  FROM best b JOIN days d ON b.turbine_id = d.turbine_id GROUP BY 1)
SELECT turbine_id, CAST(n AS BIGINT) AS days, CAST(strptime(onset, '%Y%m%d') AS DATE) AS onset, m1 AS mean_before, m2 AS mean_after,
       fall / s AS score, fall / s > 4 AS degraded
FROM best JOIN spread USING (turbine_id) WHERE s >= 0.001"""
)
