"""Fixed settings of the turbine warehouse.

The values below are the domain rules every job shares; operators take them
as arguments so other fleets can pass their own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The five columns of a reading, in the order CSV fields bind to them.
TIMESTAMP = "timestamp"
TURBINE_ID = "turbine_id"
WIND_SPEED = "wind_speed"
WIND_DIRECTION = "wind_direction"
POWER_OUTPUT = "power_output"

READING_COLUMNS = (TIMESTAMP, TURBINE_ID, WIND_SPEED, WIND_DIRECTION, POWER_OUTPUT)
MEASURES = (WIND_SPEED, WIND_DIRECTION, POWER_OUTPUT)

# Fields whose NULL stops a load.
CRITICAL_COLUMNS = (TIMESTAMP, TURBINE_ID, POWER_OUTPUT)

# Physical ranges of the measures; both bounds are valid values.
VALID_RANGES = {
    WIND_SPEED: (0.0, 100.0),
    WIND_DIRECTION: (0.0, 360.0),
    POWER_OUTPUT: (0.0, 5000.0),
}

# Outlier fence: keep q1 - 1.5 * iqr <= x <= q3 + 1.5 * iqr.
IQR_MULTIPLIER = 1.5
QUARTILES = (0.25, 0.75)

# Anomaly rule: power more than two sample standard deviations from the
# turbine-day mean.
SIGMA_MULTIPLIER = 2.0

# Low-output classifier label: power strictly below this value.
LOW_OUTPUT_THRESHOLD = 100.0

# Train/test split of the models.
SPLIT_WEIGHTS = (0.8, 0.2)
SPLIT_SEED = 42

# Model features and target.
FEATURES = (WIND_SPEED, WIND_DIRECTION)

# Keys of the daily grain.
DAY_KEYS = (TURBINE_ID, "date_key")

# Published table names of the three layers.
BRONZE_TABLE = "bronze_turbine_data"
SILVER_TABLE = "silver_turbine_data"
FACT_TABLE = "gold_fact_turbine_metrics"
DIM_TIME_TABLE = "gold_dim_time"
DIM_TURBINE_TABLE = "gold_dim_turbine"
SUMMARY_TABLE = "gold_daily_summary"
ANOMALY_TABLE = "gold_anomalies"
QUALITY_TABLE = "bronze_quality_report"

# Model folder names.
LINEAR_MODEL = "linear_regression"
LOGISTIC_MODEL = "logistic_regression"

# Placeholder for dimension attributes that are not known.
UNKNOWN = "unknown"


@dataclass(frozen=True)
class WarehouseConfig:
    """Names and thresholds of one warehouse; defaults describe the turbine fleet."""

    reading_columns: tuple = READING_COLUMNS
    measures: tuple = MEASURES
    entity: str = TURBINE_ID
    critical_columns: tuple = CRITICAL_COLUMNS
    valid_ranges: dict = field(default_factory=lambda: dict(VALID_RANGES))
    iqr_multiplier: float = IQR_MULTIPLIER
    fence_columns: tuple = MEASURES
    sigma: float = SIGMA_MULTIPLIER
    low_output_threshold: float = LOW_OUTPUT_THRESHOLD
    partition_by: tuple = (TURBINE_ID,)
    table_format: str = "parquet"


DEFAULT = WarehouseConfig()
