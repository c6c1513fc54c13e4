"""Outages, capacity factors and wind roses on small made-up readings."""

from __future__ import annotations

import random
from datetime import date, timedelta

from scadalake.operators import fleet
from scadalake.operators.analytics import degradation_onset
from scadalake.plans import silver
from tests.test_rules import readings


def test_outages_within_a_day_and_over_midnight(spark):
    times = [
        "2024-01-01 10:00:00",
        " 2024-01-01T11:00:00Z",
        "2024-01-01 12:00:01",
        "2024-01-01 23:30:00",
        "2024-01-04 00:10:00",
        "2024-01-04 00:10:00",
        "2024-01-04",
        "N/A",
    ]
    found = fleet.turbine_outages(readings(spark, [(t, 1, None, 1.0, 1.0) for t in times] + [(times[0], 2, 1.0, 1.0, 1.0)]))
    rows = sorted((str(r.outage_start), str(r.outage_end), r.outage_seconds) for r in found.select(
        found.outage_start.cast("string"), found.outage_end.cast("string"), "outage_seconds").collect())
    assert rows == [
        ("2024-01-01 11:00:00", "2024-01-01 12:00:01", 3601),
        ("2024-01-01 12:00:01", "2024-01-01 23:30:00", 41399),
        ("2024-01-01 23:30:00", "2024-01-04 00:10:00", 175200),
    ]


def test_silent_turbines_lower_the_capacity_factor(spark):
    fact = spark.createDataFrame([(1, "20240101", 50.0), (1, "20240101", 150.0), (3, "20240101", 9.0), (1, None, 9.0)], "turbine_id int, date_key string, power_output double")
    turbines = spark.createDataFrame([(1, 7), (2, 7), (3, None), (4, 7)], "turbine_id long, site_id long")
    ratings = spark.createDataFrame([(1, 200.0), (2, 300.0), (3, 100.0), (4, None)], "turbine_id long, rated_power double")
    [row] = fleet.capacity_factors(fact, turbines, ratings).collect()
    assert tuple(row) == (7, "20240101", 2, 1, 2400.0, 12000.0, 0.2)


def test_wind_sectors_are_centred(spark):
    turbines = spark.createDataFrame([(1, 7)], "turbine_id long, site_id long")
    rows = [(str(k), 1, 4.0, direction, 1.0) for k, direction in enumerate((0.0, 14.9, 15.0, 344.9, 345.0, 360.0, 361.0, float("nan"), None))]
    found = {(r.site_id, r.sector): (r.readings, round(r.share, 3), r.avg_wind_speed) for r in fleet.wind_roses(readings(spark, rows), turbines).collect()}
    assert found == {(7, 0): (4, 0.667, 4.0), (7, 1): (1, 0.167, 4.0), (7, 11): (1, 0.167, 4.0)}


def test_approximate_quartiles_of_a_measure_without_values(spark, tmp_path):
    readings(spark, [("2024-01-01", 1, None, float("nan"), 3.0)]).write.parquet(str(tmp_path / "turbine_readings.parquet"))
    rows = {r.measure: (r.n, r.approx_q1, r.approx_q3) for r in silver.approx_quartiles(spark, str(tmp_path)).collect()}
    assert rows == {"wind_speed": (0, None, None), "wind_direction": (0, None, None), "power_output": (1, 3.0, 3.0)}


def test_degradation_is_found_near_its_first_day(spark):
    """Turbine 1 loses output from day 41 on, 2 gains some, 3 is steady and 4 too new."""
    made = random.Random(3)
    shift = {1: lambda day: -30 * (day > 40), 2: lambda day: 30 * (day > 40), 3: lambda day: 0, 4: lambda day: -50 * (day > 6)}
    first = date(2024, 1, 1)
    rows = [
        (turbine, f"{first + timedelta(day - 1):%Y%m%d}", made.gauss(0, 10) + own(day))
        for turbine, own in shift.items()
        for day in range(1, 14 if turbine == 4 else 91)
    ]
    found = {row.turbine_id: row for row in degradation_onset(spark.createDataFrame(rows, "turbine_id int, date_key string, mean_residual double")).collect()}
    assert sorted(found) == [1, 2, 3]
    assert found[1].degraded and abs((found[1].onset - date(2024, 2, 10)).days) <= 2
    assert not found[2].degraded and not found[3].degraded
