"""Statistics over the fact table.

All aggregates are grouped aggregations that Spark computes partially before
the shuffle, so a hot turbine or day only adds map-side work. Where a query
joins facts to a registry or a dimension, the facts are aggregated to the
turbine-day grain first and only that small table is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scadalake.config import DAY_KEYS, POWER_OUTPUT, SIGMA_MULTIPLIER, TIMESTAMP, TURBINE_ID, WIND_SPEED
from scadalake.functions.dates import date_key, event_date, format_date_key, load_date, seconds_of_day
from scadalake.operators.joins import join_group_stats
from scadalake.operators.shares import dealt


def daily_summary(fact: DataFrame, keys=DAY_KEYS, measure: str = POWER_OUTPUT) -> DataFrame:
    """Per turbine-day: min, max and mean of ``measure`` (NULL date_key is a group)."""
    return fact.groupBy(*keys).agg(
        F.min(measure).alias(f"min_{measure}"),
        F.max(measure).alias(f"max_{measure}"),
        F.avg(measure).alias(f"avg_{measure}"),
    )


def daily_baseline(fact: DataFrame, keys=DAY_KEYS, measure: str = POWER_OUTPUT) -> DataFrame:
    """Per turbine-day: rows, mean and sample standard deviation of ``measure``.

    The deviation is NULL for a one-row group.
    """
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(measure).alias(f"mean_{measure}"),
        F.stddev_samp(measure).alias(f"stddev_{measure}"),
    )


def with_baseline(fact: DataFrame, keys=DAY_KEYS, measure: str = POWER_OUTPUT) -> DataFrame:
    """Each dated fact row with its group's rows, mean and standard deviation.

    A window over the group: one scan and one shuffle. A group holds one
    turbine's readings of one day, so even a busy turbine is spread by day.
    """
    day = Window.partitionBy(*keys)
    return fact.where(F.col("date_key").isNotNull()).select(
        *keys,
        TIMESTAMP,
        measure,
        F.avg(measure).over(day).alias(f"mean_{measure}"),
        F.stddev_samp(measure).over(day).alias(f"stddev_{measure}"),
        F.count(F.lit(1)).over(day).alias("rows"),
    )


def baseline_join(fact: DataFrame, keys=DAY_KEYS, measure: str = POWER_OUTPUT) -> DataFrame:
    """Columns: turbine_id, date_key, timestamp, power_output, mean, stddev."""
    return with_baseline(fact, keys, measure).drop("rows")


def sigma_flag(measure: str = POWER_OUTPUT, k: float = SIGMA_MULTIPLIER):
    """True when ``measure`` lies strictly more than k deviations from the mean.

    Needs the group's ``rows``: among n values none can lie further than
    (n - 1) / sqrt(n) deviations away, so with k = 2 five rows never qualify.
    That and equal values are ruled out here, since the rounded mean may
    differ from values that are all the same.
    """
    value, mean, sd, rows = F.col(measure), F.col(f"mean_{measure}"), F.col(f"stddev_{measure}"), F.col("rows")
    possible = (sd > 0) & (rows - 1 > k * F.sqrt(rows))
    return F.coalesce(possible & ((value > mean + k * sd) | (value < mean - k * sd)), F.lit(False))


def sigma_anomalies(fact: DataFrame, keys=DAY_KEYS, measure: str = POWER_OUTPUT, k: float = SIGMA_MULTIPLIER) -> DataFrame:
    """Dated fact rows beyond k sample deviations of their turbine-day mean.

    Columns: turbine_id, date_key, power_output, mean_power_output,
    stddev_power_output. Equal anomalous readings give repeated rows.
    """
    return (
        with_baseline(fact, keys, measure)
        .where(sigma_flag(measure, k))
        .select(*keys, measure, f"mean_{measure}", f"stddev_{measure}")
    )


def anomaly_rate(fact: DataFrame, keys=DAY_KEYS, measure: str = POWER_OUTPUT, k: float = SIGMA_MULTIPLIER) -> DataFrame:
    """Per turbine: dated rows, anomalies and their share."""
    flagged = with_baseline(fact, keys, measure).withColumn("__flag", sigma_flag(measure, k))
    return (
        flagged.groupBy(TURBINE_ID)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("__flag").alias("anomalies"))
        .withColumn("anomaly_rate", F.col("anomalies") / F.col("rows"))
    )


def _day_partials(fact: DataFrame, measure: str = POWER_OUTPUT) -> DataFrame:
    """Dated facts aggregated to turbine-day: rows, sum, min, max."""
    return (
        fact.where(F.col("date_key").isNotNull())
        .groupBy(TURBINE_ID, "date_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(measure).alias("total"),
            F.min(measure).alias("low"),
            F.max(measure).alias("high"),
        )
    )


def daily_summary_by_site(fact: DataFrame, turbines: DataFrame, measure: str = POWER_OUTPUT) -> DataFrame:
    """Per site and day: turbines, rows, mean and max of ``measure``.

    A turbine without a registry row or a site falls in the NULL site.
    """
    sites_of = turbines.select(F.col("turbine_id").alias("__tid"), "site_id")
    days = _day_partials(fact, measure)
    located = days.join(sites_of, F.col(TURBINE_ID).cast("long") == F.col("__tid"), "left")
    return located.groupBy("site_id", "date_key").agg(
        F.count(F.lit(1)).alias("turbines"),
        F.sum("rows").alias("rows"),
        (F.sum("total") / F.sum("rows")).alias(f"avg_{measure}"),
        F.max("high").alias(f"max_{measure}"),
    )


def monthly_summary(fact: DataFrame, dim_time: DataFrame, measure: str = POWER_OUTPUT) -> DataFrame:
    """Per turbine, year and month through the time dimension: rows, min, max, mean."""
    days = _day_partials(fact, measure)
    months = dim_time.select("date_key", "year", "month")
    return (
        days.join(months, "date_key", "inner")
        .groupBy(TURBINE_ID, "year", "month")
        .agg(
            F.sum("rows").alias("rows"),
            F.min("low").alias(f"min_{measure}"),
            F.max("high").alias(f"max_{measure}"),
            (F.sum("total") / F.sum("rows")).alias(f"avg_{measure}"),
        )
    )


def power_curve(fact: DataFrame, speed: str = WIND_SPEED, measure: str = POWER_OUTPUT) -> DataFrame:
    """Per turbine and whole-m/s speed bin: rows, mean speed, mean power."""
    return (
        fact.withColumn("speed_bin", F.floor(F.col(speed)).cast("int"))
        .groupBy(TURBINE_ID, "speed_bin")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(speed).alias(f"avg_{speed}"),
            F.avg(measure).alias(f"avg_{measure}"),
        )
    )


def late_rows_by_day(raw: DataFrame, min_delay_days: int = 2) -> DataFrame:
    """Per turbine and event day: rows, late rows and the greatest delay in days.

    A row is late when the UTC date of its load is at least ``min_delay_days``
    after its event date. Rows without an event date are left out.
    """
    delay = F.datediff(load_date("load_ts"), F.col("__event"))
    return (
        raw.select(TURBINE_ID, event_date(TIMESTAMP).alias("__event"), "load_ts")
        .where(F.col("__event").isNotNull())
        .withColumn("__delay", delay)
        .groupBy(TURBINE_ID, date_key_of("__event"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("__delay") >= min_delay_days).alias("late_rows"),
            F.max("__delay").cast("int").alias("max_delay_days"),
        )
    )


def date_key_of(date_col: str):
    """``date_key`` text of a date column."""
    return format_date_key(F.col(date_col)).alias("date_key")


def conflicting_readings(raw: DataFrame) -> DataFrame:
    """Turbine readings delivered in more than one version.

    Groups by turbine and exact timestamp text; a version is a distinct
    measure triple (NULL equals NULL, NaN equals NaN). Rows are dealt by
    reading once, and versions and readings are both counted in that layout.
    """
    versions = dealt(raw, raw.count(), TURBINE_ID, TIMESTAMP).groupBy(TURBINE_ID, TIMESTAMP, "wind_speed", "wind_direction", POWER_OUTPUT).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("load_ts").alias("first"),
        F.max("load_ts").alias("last"),
    )
    return (
        versions.groupBy(TURBINE_ID, TIMESTAMP)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("copies").alias("rows"),
            F.min("first").alias("first_load_ts"),
            F.max("last").alias("last_load_ts"),
        )
        .where(F.col("versions") >= 2)
    )


def orphan_turbines(raw: DataFrame, turbines: DataFrame) -> DataFrame:
    """Turbine ids in readings with no registry row: rows and load-time range.

    Readings are aggregated per turbine before the anti-join.
    """
    per_turbine = raw.groupBy(TURBINE_ID).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("load_ts").alias("first_load_ts"),
        F.max("load_ts").alias("last_load_ts"),
    )
    known = turbines.select(F.col("turbine_id").alias("__tid"))
    return per_turbine.join(known, F.col(TURBINE_ID).cast("long") == F.col("__tid"), "left_anti")


def preview(df: DataFrame, order_by, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a total order (NULLs first): a top-k, not a sort."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def approx_distinct_per_day(
    raw: DataFrame, column: str = TURBINE_ID, rsd: float = 0.01, name: str = "approx_turbines"
) -> DataFrame:
    """Per date key: exact rows and an estimate of distinct ``column`` values."""
    return (
        raw.select(column, date_key(TIMESTAMP).alias("date_key"))
        .where(F.col("date_key").isNotNull())
        .groupBy("date_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(column, rsd).alias(name),
        )
    )


def approx_daily_median(raw: DataFrame, measure: str = POWER_OUTPUT, accuracy: int = 10_000) -> DataFrame:
    """Per turbine-day: exact rows and an approximate median of ``measure``.

    Uses bounded-memory quantile summaries per group (rank error at most
    rows / accuracy), so a hot turbine-day does not grow any task's memory.
    """
    return (
        raw.select(TURBINE_ID, date_key(TIMESTAMP).alias("date_key"), measure)
        .where(F.col("date_key").isNotNull() & F.col(measure).isNotNull() & ~F.isnan(measure))
        .groupBy(TURBINE_ID, "date_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx(measure, 0.5, accuracy).alias("approx_median"),
        )
    )


def availability(fact: DataFrame, slot_minutes: int = 10) -> DataFrame:
    """Per turbine-day: rows, occupied time slots and their share of the day.

    A slot is a ``slot_minutes`` interval of the wall-clock day; it is occupied
    when a dated fact row's time of day falls in it (rows without a valid time
    of day occupy none). Slots are counted by a two-level aggregation, so a
    high-rate logger only adds map-side work.
    """
    per_day = 24 * 60 // slot_minutes
    slots = (
        fact.where(F.col("date_key").isNotNull())
        .select(TURBINE_ID, "date_key", F.floor(seconds_of_day(TIMESTAMP) / (slot_minutes * 60)).cast("int").alias("slot"))
        .groupBy(TURBINE_ID, "date_key", "slot")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        slots.groupBy(TURBINE_ID, "date_key")
        .agg(F.sum("rows").alias("rows"), F.count("slot").alias("slots"))
        .withColumn("availability", F.col("slots") / F.lit(float(per_day)))
    )


def power_curve_residuals(
    fact: DataFrame, speed: str = WIND_SPEED, measure: str = POWER_OUTPUT
) -> DataFrame:
    """Per turbine-day: rows, mean and sample deviation of each dated reading's
    power minus its turbine's mean power in the same 1 m/s speed bin.

    The curve (one row per turbine and bin, over all fact rows) is joined back
    from a table of its own; a drifting mean flags a degrading turbine.
    """
    binned = fact.withColumn("speed_bin", F.floor(F.col(speed)).cast("int"))
    curve = binned.groupBy(TURBINE_ID, "speed_bin").agg(F.avg(measure).alias("__curve"))
    dated = binned.where(F.col("date_key").isNotNull()).select(TURBINE_ID, "date_key", "speed_bin", measure)
    joined = join_group_stats(dated, curve, [TURBINE_ID, "speed_bin"], how="inner")
    residual = F.col(measure) - F.col("__curve")
    return joined.groupBy(TURBINE_ID, "date_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(residual).alias("mean_residual"),
        F.stddev_samp(residual).alias("stddev_residual"),
    )


def degradation_onset(
    residuals: DataFrame, min_days: int = 7, least_deviation: float = 0.001, limit: float = 4.0, value: str = "mean_residual"
) -> DataFrame:
    """Per turbine, the day on which its output most clearly fell below its own power curve.

    ``residuals`` has one row per turbine-day (``power_curve_residuals``). Each
    split of a turbine's days into an earlier and a later part of at least
    ``min_days`` is weighed by the drop of the mean between them, relative to
    what chance allows for parts of their sizes; the clearest one counts, the
    earliest if several are equal. ``score`` is that drop in standard deviations
    of the days around their part's mean, and ``degraded`` tells whether it
    exceeds ``limit``. Turbines with fewer days, or without any deviation, are
    left out. Only daily values are sorted, never readings.
    """
    by_day = Window.partitionBy(TURBINE_ID).orderBy("date_key")
    so_far, every = by_day.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy(TURBINE_ID)
    v = F.col(value)
    days = residuals.select(
        TURBINE_ID,
        F.count("*").over(so_far).alias("n1"),
        F.sum(v).over(so_far).alias("sum1"),
        F.lead("date_key").over(by_day).alias("onset"),
        F.count("*").over(every).alias("days"),
        F.sum(v).over(every).alias("sum"),
        F.sum(v * v).over(every).alias("squares"),
    )
    n2 = F.col("days") - F.col("n1")
    parts = days.where((F.col("n1") >= min_days) & (n2 >= min_days)).select(
        "*", n2.alias("n2"), (F.col("sum1") / F.col("n1")).alias("m1"), ((F.col("sum") - F.col("sum1")) / n2).alias("m2")
    )
    drop = (F.col("m1") - F.col("m2")) * F.sqrt(F.col("n1") * F.col("n2") / F.col("days"))
    best = parts.withColumn("drop", drop).groupBy(TURBINE_ID).agg(F.max_by(F.struct(*parts.columns, "drop"), F.struct("drop", -F.col("n1"))).alias("b")).select("b.*")
    around = F.col("squares") - F.col("n1") * F.col("m1") * F.col("m1") - F.col("n2") * F.col("m2") * F.col("m2")
    deviation = F.sqrt(F.greatest(around, F.lit(0.0)) / (F.col("days") - 2))
    return (
        best.withColumn("deviation", deviation)
        .where(F.col("deviation") >= least_deviation)
        .select(
            TURBINE_ID,
            "days",
            F.to_date("onset", "yyyyMMdd").alias("onset"),
            F.col("m1").alias("mean_before"),
            F.col("m2").alias("mean_after"),
            (F.col("drop") / F.col("deviation")).alias("score"),
            (F.col("drop") / F.col("deviation") > limit).alias("degraded"),
        )
    )
