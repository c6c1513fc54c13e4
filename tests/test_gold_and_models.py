"""Star schema, statistics, anomalies and models on hand-built rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scadalake.operators import analytics, warehouse
from scadalake.plans import jobs
from scadalake.sources.readings import READING_SCHEMA
from scadalake.sources.tables import TableStore
from scadalake.operators.quality import ValidationError


def readings(spark, rows):
    return spark.createDataFrame(rows, READING_SCHEMA)


def test_bad_timestamps_stay_in_fact_with_one_null_time_row(spark):
    silver = readings(spark, [("N/A", 1, 1.0, 1.0, float(p)) for p in (1, 1, 1, 1, 1, 7)])
    fact, dim_time, dim_turbine = warehouse.star(silver)
    assert fact.where(F.col("date_key").isNull()).count() == 6
    assert [tuple(r) for r in dim_time.collect()] == [(None,) * 7]
    assert dim_turbine.count() == 1
    summary = analytics.daily_summary(fact).collect()
    assert len(summary) == 1 and summary[0].date_key is None
    assert analytics.sigma_anomalies(fact).count() == 0


def test_surrogate_keys_are_unique_in_any_partitioning(spark):
    silver = readings(spark, [(f"2024-01-{d:02d}", d % 3, 1.0, 1.0, 1.0) for d in range(1, 29)])
    for parts in (1, 4):
        keys = warehouse.fact_table(silver.repartition(parts)).select("record_sid").collect()
        values = [r.record_sid for r in keys]
        assert None not in values and len(set(values)) == len(values) == 28


def test_weekday_runs_from_sunday(spark):
    silver = readings(spark, [(d, 1, 1.0, 1.0, 1.0) for d in ("2022-03-06", "2022-03-01", "2022-12-31")])
    got = {r.date_key: (r.day_of_week, r.quarter) for r in warehouse.time_dimension(silver).collect()}
    assert got == {"20220306": (1, 1), "20220301": (3, 1), "20221231": (7, 4)}


def _fact(spark, powers, day="2024-01-01", turbine=1):
    return warehouse.fact_table(readings(spark, [(f"{day} 00:{i:02d}:00", turbine, 1.0, 1.0, float(p)) for i, p in enumerate(powers)]))


def test_two_sigma_includes_the_row_under_test(spark):
    flagged = analytics.sigma_anomalies(_fact(spark, [1.0, 1, 1, 1, 1, 7])).collect()
    assert [r.power_output for r in flagged] == [7.0]
    assert math.isclose(flagged[0].mean_power_output, 2.0)
    assert math.isclose(flagged[0].stddev_power_output, 2.449490, rel_tol=1e-6)
    assert analytics.sigma_anomalies(_fact(spark, [1.0, 1, 1, 1, 1000])).count() == 0
    assert analytics.sigma_anomalies(_fact(spark, [5.0])).count() == 0
    assert analytics.sigma_anomalies(_fact(spark, [3.0] * 10)).count() == 0


def test_baseline_deviation_is_null_for_one_row(spark):
    row = analytics.daily_baseline(_fact(spark, [5.0])).first()
    assert row.rows == 1 and row.stddev_power_output is None


def test_anomaly_rate_counts_turbines_without_anomalies(spark):
    fact = _fact(spark, [1.0, 1, 1, 1, 1, 7]).unionByName(_fact(spark, [2.0, 2.0], turbine=2))
    rates = {r.turbine_id: (r.rows, r.anomalies) for r in analytics.anomaly_rate(fact).collect()}
    assert rates == {1: (6, 1), 2: (2, 0)}


def test_warehouse_job_writes_nothing_when_gate_fails(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    bad = readings(spark, [("2024-01-01", 1, 1.0, 1.0, None)])
    try:
        jobs.build_warehouse(bad, store)
        raise AssertionError("gate should fail")
    except ValidationError as err:
        assert err.result.critical_nulls == 1
    assert not (tmp_path / "wh").exists()


def test_warehouse_rerun_replaces_every_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    rows = [(f"2024-01-0{d} 00:00:00", t, float(d + t), 90.0, float(10 * d)) for d in range(1, 8) for t in (1, 2)]
    raw = readings(spark, rows)
    first = jobs.build_warehouse(raw, store).fact.drop("record_sid").collect()
    second = jobs.build_warehouse(raw, store).fact.drop("record_sid").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert store.read("bronze_turbine_data").count() == len(rows)
    models = jobs.train_models(store, str(tmp_path / "models"))
    assert {r.model for r in models.collect()} == {"linear", "logistic"}
    summary, anomalies = jobs.compute_statistics(store)
    assert summary.count() == 14 and anomalies.count() == 0
