"""The three batch jobs of the warehouse.

``build_warehouse``
    load readings, run the validation gate, then publish bronze and silver
    (partitioned by turbine) and the gold fact and dimensions. The audit runs
    before anything is written; when a row has a NULL critical field the job
    raises ``ValidationError`` and writes nothing. Every table is replaced in
    full, so a rerun after a stop leaves the same tables as one clean run.
    The input is scanned twice: once grouped on its five columns (the distinct
    rows with their copy counts are written to the checkpoint folder and feed
    both the audit and the silver transform) and once for the bronze write.
    Each layer is read back from its table before the next is derived.

``compute_statistics``
    from the stored fact, publish the daily power summary and the two-sigma
    anomaly table.

``train_models``
    from the stored fact, fit the linear power model and the low-output
    logistic model on an 80% split and save both, replacing earlier copies.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scadalake import storage
from scadalake.config import (
    ANOMALY_TABLE,
    BRONZE_TABLE,
    DEFAULT,
    DIM_TIME_TABLE,
    DIM_TURBINE_TABLE,
    FACT_TABLE,
    FEATURES,
    LINEAR_MODEL,
    LOGISTIC_MODEL,
    MEASURES,
    POWER_OUTPUT,
    QUALITY_TABLE,
    SILVER_TABLE,
    SPLIT_SEED,
    SPLIT_WEIGHTS,
    SUMMARY_TABLE,
    TIMESTAMP,
    TURBINE_ID,
    WarehouseConfig,
)
from scadalake.operators import analytics, cleaning, ml, quality, warehouse
from scadalake.sources.readings import READING_SCHEMA, reading_columns
from scadalake.sources.tables import TableStore

FACT_SCHEMA = T.StructType(
    [
        T.StructField("record_sid", T.LongType(), False),
        T.StructField(TURBINE_ID, T.IntegerType(), True),
        *[T.StructField(c, T.DoubleType(), True) for c in MEASURES],
        T.StructField(TIMESTAMP, T.StringType(), True),
        T.StructField("date_key", T.StringType(), True),
    ]
)

# Columns that decide which side of the repeatable split a fact row is on. They
# never change between runs, as record_sid and the last digits of filled
# measures may.
SPLIT_KEY = (TURBINE_ID, TIMESTAMP)

COEFFICIENT_SCHEMA = "model string, coef_speed double, coef_direction double, intercept double, train_rows bigint"


@dataclass
class WarehouseResult:
    audit: quality.Audit
    report: DataFrame
    fences: list
    fact: DataFrame


def gate(readings: DataFrame, config: WarehouseConfig = DEFAULT) -> tuple[DataFrame, DataFrame, quality.Audit]:
    """Group the readings once on their five columns, audit them, and stop on
    critical NULLs.

    Returns (distinct readings, report, audit). The distinct readings (with
    their copy counts) are written to the checkpoint folder: the audit and the
    silver transform both start from them, so the input is grouped only once.
    Raises ``ValidationError`` before any table is written.
    """
    grouped = quality.distinct_with_copies(reading_columns(readings), config.reading_columns)
    distinct = storage.materialize(grouped, "distinct")
    result = quality.audit_grouped(distinct, config.valid_ranges)
    report = quality.report_frame(readings.sparkSession, result)
    if not result.passed:
        raise quality.ValidationError(result, report)
    return distinct.drop("copies"), report, result


def publish_bronze(readings: DataFrame, store: TableStore, config: WarehouseConfig = DEFAULT):
    """Gate and write the bronze table; returns (bronze table, report, audit)."""
    _, report, result = gate(readings, config)
    _write_bronze(readings, report, store, config)
    return store.read(BRONZE_TABLE, READING_SCHEMA), report, result


def _write_bronze(readings: DataFrame, report: DataFrame, store: TableStore, config: WarehouseConfig) -> None:
    store.write(report, QUALITY_TABLE)
    store.write(reading_columns(readings), BRONZE_TABLE, partition_by=config.partition_by)


def publish_silver(bronze: DataFrame, store: TableStore, config: WarehouseConfig = DEFAULT, distinct: DataFrame | None = None):
    """Clean bronze into the silver table; returns (silver table, fences).

    ``distinct`` (the stored distinct rows of bronze, from ``gate``) saves
    grouping bronze again.
    """
    if distinct is None:
        silver, fences = cleaning.clean(bronze, config)
    else:
        silver, fences = cleaning.clean_distinct(distinct, config)
    store.write(silver, SILVER_TABLE, partition_by=config.partition_by)
    return store.read(SILVER_TABLE, READING_SCHEMA), fences


def publish_gold(silver: DataFrame, store: TableStore) -> DataFrame:
    """Write the fact, then both dimensions from the stored fact; returns the fact."""
    store.write(warehouse.fact_table(silver), FACT_TABLE)
    fact = store.read(FACT_TABLE, FACT_SCHEMA)
    store.write(warehouse.time_dimension(fact), DIM_TIME_TABLE)
    store.write(warehouse.entity_dimension(fact), DIM_TURBINE_TABLE)
    return fact


def publish_bronze_and_silver(readings: DataFrame, store: TableStore, config: WarehouseConfig = DEFAULT):
    """The layers before gold, from readings grouped once; returns (silver table, report, audit, fences)."""
    with storage.finished_job(store.spark):
        distinct, report, result = gate(readings, config)
        _write_bronze(readings, report, store, config)
        bronze = store.read(BRONZE_TABLE, READING_SCHEMA)
        silver, fences = publish_silver(bronze, store, config, distinct)
        return silver, report, result, fences


def build_warehouse(readings: DataFrame, store: TableStore, config: WarehouseConfig = DEFAULT) -> WarehouseResult:
    """Bronze, silver and gold from raw readings (see the module notes)."""
    with storage.finished_job(store.spark):
        silver, report, result, fences = publish_bronze_and_silver(readings, store, config)
        fact = publish_gold(silver, store)
        return WarehouseResult(result, report, fences, fact)


def read_fact(store: TableStore) -> DataFrame:
    return store.read(FACT_TABLE, FACT_SCHEMA)


def compute_statistics(store: TableStore, config: WarehouseConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Publish the daily summary and the anomaly table from the stored fact."""
    fact = read_fact(store)
    store.write(analytics.daily_summary(fact), SUMMARY_TABLE)
    store.write(analytics.sigma_anomalies(fact, k=config.sigma), ANOMALY_TABLE)
    return store.read(SUMMARY_TABLE), store.read(ANOMALY_TABLE)


def labelled(fact: DataFrame, config: WarehouseConfig = DEFAULT) -> DataFrame:
    return fact.withColumn("label", ml.low_output_label(threshold=config.low_output_threshold))


def training_split(fact: DataFrame, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """The repeatable 80/20 split of fact rows used by training and scoring."""
    return ml.split(fact, SPLIT_WEIGHTS, seed, key_columns=SPLIT_KEY)


def train_models(store: TableStore, model_root: str, config: WarehouseConfig = DEFAULT) -> DataFrame:
    """Fit and save both models on the training split of the stored fact.

    Returns one row per model: model, coef_speed, coef_direction, intercept,
    train_rows.
    """
    fact = labelled(read_fact(store), config)
    train, _ = training_split(fact)
    train_rows = train.count()
    # The logistic fit is many short passes, which leave cores to the linear one.
    with ThreadPoolExecutor(2) as pool:
        linear, logistic = pool.map(lambda fit: fit(train), (ml.fit_linear, ml.fit_logistic))
    ml.save_model(linear, f"{model_root}/{LINEAR_MODEL}")
    ml.save_model(logistic, f"{model_root}/{LOGISTIC_MODEL}")
    rows = [
        ("linear", *ml.coefficients(linear), train_rows),
        ("logistic", *ml.coefficients(logistic), train_rows),
    ]
    return store.spark.createDataFrame(rows, COEFFICIENT_SCHEMA)


def score_readings(readings: DataFrame, model_root: str) -> DataFrame:
    """The five columns of all readings with what the saved models expect of them.

    ``expected_power``, ``low_output_probability`` and ``low_output`` (1 if that
    probability is above one half) are NULL if speed or direction isn't a finite
    number.
    """
    usable = [(F.abs(F.col(c)) < float("inf")) & ~F.isnan(c) for c in FEATURES]

    def score(model) -> Column:
        *slopes, intercept = ml.coefficients(model)
        return F.when(usable[0] & usable[1], sum((F.lit(slope) * F.col(c) for slope, c in zip(slopes, FEATURES)), F.lit(intercept)))

    odds = score(ml.load_logistic(f"{model_root}/{LOGISTIC_MODEL}"))
    return reading_columns(readings).select(
        "*",
        score(ml.load_linear(f"{model_root}/{LINEAR_MODEL}")).alias("expected_power"),
        (1 / (1 + F.exp(-odds))).alias("low_output_probability"),
        F.when(odds.isNotNull(), (odds > 0).cast("int")).alias("low_output"),
    )


def build_power_fenced_warehouse(readings: DataFrame, store: TableStore, config: WarehouseConfig = DEFAULT) -> WarehouseResult:
    """All layers and the daily statistics, with outliers judged by power alone.

    The dimensions list all dates and turbines seen before outliers were removed,
    so some may have no facts. Speeds and directions can be missing or out of range.
    """
    with storage.finished_job(store.spark):
        distinct, report, result = gate(readings, config)
        _write_bronze(readings, report, store, config)
        filled = storage.materialize(cleaning.impute_group_mean(distinct, config.entity, config.measures), "filled")
        silver, fences = cleaning.drop_outliers(filled, (POWER_OUTPUT,), config.iqr_multiplier)
        store.write(silver, SILVER_TABLE, partition_by=config.partition_by)
        fact, time, turbines = warehouse.star(store.read(SILVER_TABLE, READING_SCHEMA), dimension_source=filled)
        for table, name in ((fact, FACT_TABLE), (time, DIM_TIME_TABLE), (turbines, DIM_TURBINE_TABLE)):
            store.write(table, name)
        compute_statistics(store, config)
        return WarehouseResult(result, report, fences, read_fact(store))
