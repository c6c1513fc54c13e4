"""The gold star schema: one fact and two dimensions.

* fact: every silver row with a surrogate ``record_sid`` and its ``date_key``
  (NULL when the timestamp names no date; such rows stay).
* time dimension: one row per observed date (plus one all-NULL row when some
  fact row has no date); gaps are not filled.
* turbine dimension: one row per turbine of the fact, with attributes
  ``unknown`` unless a registry is given.

The dimensions are distinct projections (partial aggregation, tiny shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scadalake.config import MEASURES, TIMESTAMP, TURBINE_ID, UNKNOWN
from scadalake.functions.dates import date_key, event_date, format_date_key, trimmed

FACT_COLUMNS = ("record_sid", TURBINE_ID, *MEASURES, TIMESTAMP, "date_key")
TIME_COLUMNS = ("date_key", "date", "year", "month", "day", "day_of_week", "quarter")
TURBINE_DIM_COLUMNS = (TURBINE_ID, "location", "manufacturer", "capacity")


def with_surrogate_key(df: DataFrame, name: str = "record_sid") -> DataFrame:
    """Add a unique, non-NULL long key (not consecutive, not stable across runs)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def fact_table(silver: DataFrame) -> DataFrame:
    """The fact rows: record_sid, turbine_id, measures, timestamp, date_key."""
    return with_surrogate_key(silver).withColumn("date_key", date_key(TIMESTAMP)).select(*FACT_COLUMNS)


def time_dimension(rows: DataFrame, timestamp: str = TIMESTAMP) -> DataFrame:
    """One row per distinct event date of ``rows`` with its calendar parts.

    day_of_week runs from 1 (Sunday) to 7 (Saturday).
    """
    d = F.col("date")
    return (
        rows.select(event_date(timestamp).alias("date"))
        .distinct()
        .select(
            format_date_key(d).alias("date_key"),
            d,
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            F.dayofmonth(d).alias("day"),
            F.dayofweek(d).alias("day_of_week"),
            F.quarter(d).alias("quarter"),
        )
    )


def entity_dimension(rows: DataFrame, key: str = TURBINE_ID) -> DataFrame:
    """One row per distinct turbine with placeholder attributes."""
    return rows.select(key).distinct().select(
        key,
        F.lit(UNKNOWN).alias("location"),
        F.lit(UNKNOWN).alias("manufacturer"),
        F.lit(UNKNOWN).alias("capacity"),
    )


def star(silver: DataFrame, dimension_source: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(fact, time dimension, turbine dimension) of a silver table.

    Dimensions come from the fact unless ``dimension_source`` is given (for
    example the rows before outlier removal), in which case a member may have
    no facts.
    """
    fact = fact_table(silver)
    source = fact if dimension_source is None else dimension_source
    return fact, time_dimension(source), entity_dimension(source)


def enriched_turbine_dimension(dim: DataFrame, turbines: DataFrame, sites: DataFrame) -> DataFrame:
    """The turbine dimension with attributes from the registry and the sites.

    location is the trimmed site name, manufacturer the trimmed registry text,
    capacity the MW rating as decimal text; each is ``unknown`` when missing.
    Registry and sites are pre-projected to the few columns needed.
    """
    registry = turbines.select(
        F.col("turbine_id").alias("__tid"),
        "site_id",
        trimmed("manufacturer").alias("__manufacturer"),
        F.col("capacity_mw").cast("double").cast("string").alias("__capacity"),
    )
    site_names = sites.select(F.col("site_id").alias("__sid"), trimmed("site_name").alias("__location"))
    enriched = (
        dim.select(TURBINE_ID)
        .join(registry, F.col(TURBINE_ID).cast("long") == F.col("__tid"), "left")
        .join(site_names, F.col("site_id") == F.col("__sid"), "left")
    )
    return enriched.select(
        TURBINE_ID,
        F.coalesce("__location", F.lit(UNKNOWN)).alias("location"),
        F.coalesce("__manufacturer", F.lit(UNKNOWN)).alias("manufacturer"),
        F.coalesce("__capacity", F.lit(UNKNOWN)).alias("capacity"),
    )
