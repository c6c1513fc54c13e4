"""Named queries of the silver layer: deduplication, gap filling, quartiles
and outlier fences.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; the SQL
constants state the same results for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scadalake import storage
from scadalake.config import DEFAULT, MEASURES, POWER_OUTPUT, READING_COLUMNS, TURBINE_ID
from scadalake.operators import cleaning
from scadalake.operators.quantiles import exact_quantiles
from scadalake.plans import data, jobs
from scadalake.plans.sql_common import FILLED_CTES, fence_ctes, number, with_filled, with_silver
from scadalake.sources.tables import TableStore

QUARTILE_SCHEMA = "measure string, n bigint, q1 double, q3 double"
FENCE_SCHEMA = "step int, measure string, n bigint, q1 double, q3 double, lower double, upper double, kept_rows bigint"


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct five-column reading."""
    return cleaning.deduplicate(data.readings(spark, data_dir))


DEDUPLICATE_READINGS_SQL = (
    "SELECT DISTINCT timestamp, turbine_id, wind_speed, wind_direction, power_output FROM turbine_readings"
)


def impute_turbine_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated readings with NULL measures filled by turbine means."""
    return cleaning.filled_readings(data.readings(spark, data_dir))


IMPUTE_TURBINE_MEANS_SQL = with_filled(
    "SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output FROM filled"
)


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine and measure: deduplicated rows, NULL rows and the fill value."""
    return cleaning.imputation_audit(cleaning.deduplicate(data.readings(spark, data_dir)))


IMPUTATION_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT turbine_id, '{m}' AS measure, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {m} IS NULL) AS BIGINT) AS null_rows, avg({m}) AS fill_value
FROM (SELECT DISTINCT timestamp, turbine_id, wind_speed, wind_direction, power_output FROM turbine_readings)
GROUP BY turbine_id"""
    for m in MEASURES
)


def _quartile_rows(df: DataFrame, measures=MEASURES) -> list[tuple]:
    rows = []
    for m in measures:
        result = exact_quantiles(df, m, (0.25, 0.75))
        rows.append((m, result.n, *result.values))
    return rows


def exact_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rank-rule quartiles of each measure over all raw rows."""
    raw = data.readings(spark, data_dir)
    return spark.createDataFrame(_quartile_rows(raw), QUARTILE_SCHEMA)


EXACT_QUARTILES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS measure, CAST(count({number(m)}) AS BIGINT) AS n,
       quantile_disc({number(m)}, 0.25) AS q1, quantile_disc({number(m)}, 0.75) AS q3
FROM turbine_readings"""
    for m in MEASURES
)


def approx_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of each measure in one pass (rank error <= n / accuracy)."""
    raw = data.readings(spark, data_dir)
    values = {m: F.when(~F.isnan(m), F.col(m)) for m in MEASURES}
    found = raw.agg(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.count(value).alias("n"),
                F.percentile_approx(value, [0.25, 0.75], accuracy).alias("quartiles"),
            ).alias(m)
            for m, value in values.items()
        ]
    )
    rows = found.select(F.explode(F.array(*MEASURES)).alias("own"))
    return rows.select(
        "own.measure", "own.n", F.get("own.quartiles", F.lit(0)).alias("approx_q1"), F.get("own.quartiles", F.lit(1)).alias("approx_q3")
    )


def iqr_fence_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows (all columns) inside the inclusive 1.5 IQR power fence."""
    raw = data.raw_readings(spark, data_dir)
    fence, _ = cleaning.fence_for(raw, POWER_OUTPUT)
    return raw.where(cleaning.inside(POWER_OUTPUT, fence))


_POWER_FENCE, _POWER_FENCED = fence_ctes("turbine_readings", [POWER_OUTPUT], "p")
IQR_FENCE_POWER_SQL = f"WITH {_POWER_FENCE}\nSELECT * FROM {_POWER_FENCED}"


def _fence_frame(spark: SparkSession, fences) -> DataFrame:
    rows = [(f.step, f.measure, f.n, f.q1, f.q3, f.lower, f.upper, f.kept_rows) for f in fences]
    return spark.createDataFrame(rows, FENCE_SCHEMA)


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three sequential silver fences with quartiles and survivors."""
    _, fences = cleaning.clean(data.readings(spark, data_dir), DEFAULT, count_last=True)
    return _fence_frame(spark, fences)


def _outlier_fences_sql() -> str:
    ctes, _ = fence_ctes("filled", MEASURES, "s")
    steps = []
    sources = ["filled", "s1", "s2"]
    for i, m in enumerate(MEASURES, start=1):
        steps.append(
            f"""SELECT {i} AS step, '{m}' AS measure,
       (SELECT CAST(count({number(m)}) AS BIGINT) FROM {sources[i - 1]}) AS n,
       q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT CAST(count(*) AS BIGINT) FROM s{i}) AS kept_rows
FROM sq{i}"""
        )
    return f"WITH {FILLED_CTES},\n{ctes}\n" + "\nUNION ALL\n".join(steps)


OUTLIER_FENCES_SQL = _outlier_fences_sql()


def outliers_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw five-column rows (not deduplicated or filled) surviving the three
    sequential fences."""
    survivors, _ = cleaning.drop_outliers(data.readings(spark, data_dir), MEASURES)
    return survivors


_RAW_FENCES, _RAW_FENCED = fence_ctes("raw", MEASURES, "r")
OUTLIERS_SEQUENTIAL_SQL = (
    "WITH raw AS (SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output FROM turbine_readings),\n"
    f"{_RAW_FENCES}\nSELECT * FROM {_RAW_FENCED}"
)


def outliers_power_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, filled rows inside the power fence only."""
    survivors, _ = data.silver_rows(spark, data_dir, DEFAULT, fence_columns=[POWER_OUTPUT])
    return survivors


_FILLED_POWER, _FILLED_POWER_OUT = fence_ctes("filled", [POWER_OUTPUT], "fp")
OUTLIERS_POWER_ONLY_SQL = f"WITH {FILLED_CTES},\n{_FILLED_POWER}\nSELECT * FROM {_FILLED_POWER_OUT}"


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver layer, written partitioned by turbine and read back."""
    store = TableStore(spark, storage.new_workspace(spark, "silver"))
    silver, _ = jobs.publish_silver(data.readings(spark, data_dir), store)
    return silver


SILVER_TRANSFORM_SQL = with_silver("SELECT * FROM silver")


def silver_loss_by_turbine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine: input rows, distinct rows and silver rows."""
    readings = data.readings(spark, data_dir)
    per_row = readings.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    arrived = per_row.groupBy(TURBINE_ID).agg(
        F.sum("copies").alias("input_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    silver, _ = data.silver_rows(spark, data_dir)
    kept = silver.groupBy(TURBINE_ID).agg(F.count(F.lit(1)).alias("silver_rows"))
    return arrived.join(kept, TURBINE_ID, "left").select(
        TURBINE_ID, "input_rows", "distinct_rows", F.coalesce("silver_rows", F.lit(0)).alias("silver_rows")
    )


SILVER_LOSS_BY_TURBINE_SQL = with_silver(
    """, arrived AS (
  SELECT turbine_id, CAST(sum(c) AS BIGINT) AS input_rows, CAST(count(*) AS BIGINT) AS distinct_rows
  FROM (SELECT turbine_id, count(*) AS c FROM turbine_readings
        GROUP BY timestamp, turbine_id, wind_speed, wind_direction, power_output) GROUP BY turbine_id),
kept AS (SELECT turbine_id, count(*) AS silver_rows FROM silver GROUP BY turbine_id)
SELECT a.turbine_id, a.input_rows, a.distinct_rows, CAST(COALESCE(k.silver_rows, 0) AS BIGINT) AS silver_rows
FROM arrived a LEFT JOIN kept k ON a.turbine_id = k.turbine_id"""
)
