"""Reports on turbines and wind farms: outages, capacity factors and wind roses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scadalake.config import POWER_OUTPUT, TIMESTAMP, TURBINE_ID, VALID_RANGES
from scadalake.functions.dates import wall_clock

_DAY_SECONDS = 86_400


def turbine_outages(readings: DataFrame, longest_gap: int = 3_600) -> DataFrame:
    """Gaps of more than ``longest_gap`` seconds between a turbine's readings.

    Readings without a date and time of day are left out. Gaps are found
    within each turbine's days; those over midnight join the last time of a
    day to the first of the turbine's next day with readings. So no task gets
    all readings of a busy turbine.
    """
    times = readings.select(TURBINE_ID, wall_clock().alias("at")).where("at IS NOT NULL").distinct()
    times = times.withColumn("day", F.floor(F.col("at") / _DAY_SECONDS))
    within = times.withColumn("before", F.lag("at").over(Window.partitionBy(TURBINE_ID, "day").orderBy("at")))
    days = times.groupBy(TURBINE_ID, "day").agg(F.min("at").alias("at"), F.max("at").alias("last"))
    across = days.withColumn("before", F.lag("last").over(Window.partitionBy(TURBINE_ID).orderBy("day")))
    gaps = within.select(TURBINE_ID, "before", "at").unionByName(across.select(TURBINE_ID, "before", "at"))
    length = F.col("at") - F.col("before")
    return gaps.where(length > longest_gap).select(
        TURBINE_ID,
        F.timestamp_seconds("before").alias("outage_start"),
        F.timestamp_seconds("at").alias("outage_end"),
        length.alias("outage_seconds"),
    )


def counting_turbines(turbines: DataFrame, ratings: DataFrame) -> DataFrame:
    """Turbines with a site and a usable rated power: turbine_id, site_id, rated_power."""
    usable = ratings.where((F.col("rated_power") > 0) & (F.col("rated_power") < float("inf")))
    return turbines.where("site_id IS NOT NULL").join(usable, "turbine_id").select("turbine_id", "site_id", "rated_power")


def capacity_factors(fact: DataFrame, turbines: DataFrame, ratings: DataFrame) -> DataFrame:
    """Energy of each wind farm and day as a share of what its rated power allows.

    Only turbines with a site and a usable rated power count. One that is
    silent on a day produced nothing, but its rated power still counts.
    """
    counting = counting_turbines(turbines, ratings)
    per_site = counting.groupBy("site_id").agg(F.count("*").alias("turbines"), (F.sum("rated_power") * 24).alias("rated_energy"))
    days = fact.where("date_key IS NOT NULL").groupBy(TURBINE_ID, "date_key").agg((F.avg(POWER_OUTPUT) * 24).alias("energy"))
    produced = (
        days.join(counting.select(F.col("turbine_id").alias("counting"), "site_id"), F.col(TURBINE_ID).cast("long") == F.col("counting"))
        .groupBy("site_id", "date_key")
        .agg(F.count("*").alias("reporting_turbines"), F.sum("energy").alias("energy"))
    )
    return produced.join(per_site, "site_id").select(
        "site_id",
        "date_key",
        "turbines",
        "reporting_turbines",
        "energy",
        "rated_energy",
        (F.col("energy") / F.col("rated_energy")).alias("capacity_factor"),
    )


def wind_roses(distinct: DataFrame, turbines: DataFrame, sectors: int = 12) -> DataFrame:
    """How often and how strongly the wind blows from each sector, per wind farm.

    Readings are added up by turbine and sector before the registry is joined.
    Turbines without a site form one farm with a null id.
    """
    valid = F.lit(True)
    for column in ("wind_speed", "wind_direction"):
        valid = valid & F.col(column).between(*VALID_RANGES[column])
    width = 360 / sectors
    sector = F.pmod(F.floor((F.col("wind_direction") + width / 2) / width), F.lit(sectors)).cast("int")
    per_turbine = distinct.where(valid).groupBy(TURBINE_ID, sector.alias("sector")).agg(F.count("*").alias("readings"), F.sum("wind_speed").alias("speed"))
    sites = turbines.select(F.col("turbine_id").alias("registered"), "site_id")
    per_site = (
        per_turbine.join(sites, F.col(TURBINE_ID).cast("long") == F.col("registered"), "left")
        .groupBy("site_id", "sector")
        .agg(F.sum("readings").alias("readings"), F.sum("speed").alias("speed"))
    )
    whole = F.sum("readings").over(Window.partitionBy("site_id"))
    return per_site.select(
        "site_id",
        "sector",
        "readings",
        (F.col("readings") / whole).alias("share"),
        (F.col("speed") / F.col("readings")).alias("avg_wind_speed"),
    )
