"""Access to a data folder holding the raw tables as ``<name>.parquet``.

Named queries take ``(spark, data_dir)``; these helpers read the raw tables
and derive the shared intermediate layers (silver rows, fact rows) lazily,
without publishing tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scadalake.config import DEFAULT, WarehouseConfig
from scadalake.operators import cleaning, warehouse
from scadalake.sources.readings import reading_columns

READINGS = "turbine_readings"
LINES = "reading_lines"
TURBINES = "turbines"
SITES = "sites"
RATINGS = "turbine_ratings"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the raw reading table, with load columns."""
    return table(spark, data_dir, READINGS)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five reading columns of the raw table."""
    return reading_columns(raw_readings(spark, data_dir))


def silver_rows(spark: SparkSession, data_dir: str, config: WarehouseConfig = DEFAULT, fence_columns=None):
    """(silver rows, fences) of the raw table, unpublished."""
    return cleaning.clean(readings(spark, data_dir), config, fence_columns)


def fact_rows(spark: SparkSession, data_dir: str, config: WarehouseConfig = DEFAULT) -> DataFrame:
    """The fact rows of the warehouse job, unpublished (record_sid included)."""
    silver, _ = silver_rows(spark, data_dir, config)
    return warehouse.fact_table(silver)
