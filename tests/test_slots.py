"""The ten-minute grid on small made-up readings."""

from __future__ import annotations

import math
import random

import pytest

from scadalake.operators import slots
from tests.test_rules import readings


def test_short_gaps_lie_on_a_line_and_long_ones_stay_open(spark):
    rows = [
        ("2024-01-01 23:41:00", 1, 4.0, None, 100.0),
        ("2024-01-01 23:49:59", 1, 6.0, None, 300.0),
        ("2024-01-02 00:10:00", 1, 999.0, None, -1.0),
        ("2024-01-02 00:20:00", 1, 9.0, None, float("nan")),
        ("2024-01-02 00:40:00", 1, 9.0, None, 800.0),
        ("2024-01-02 01:50:00", 1, None, None, 0.0),
        ("N/A", 1, 1.0, None, 1.0),
    ]
    found = slots.ten_minute_series(readings(spark, rows))
    found = found.withColumn("slot_start", found.slot_start.cast("string")).orderBy("slot_start").collect()
    assert [(str(r.slot_start)[5:16], r.readings, r.wind_speed, r.power_output, r.power_filled) for r in found] == [
        ("01-01 23:40", 2, 5.0, 200.0, False),
        ("01-01 23:50", 0, 6.0, 300.0, True),
        ("01-02 00:00", 0, 7.0, 400.0, True),
        ("01-02 00:10", 1, 8.0, 500.0, True),
        ("01-02 00:20", 1, 9.0, 600.0, True),
        ("01-02 00:30", 0, 9.0, 700.0, True),
        ("01-02 00:40", 1, 9.0, 800.0, False),
        ("01-02 01:50", 1, None, 0.0, False),
    ]


def test_an_outage_of_days_costs_what_the_neighbour_made(spark):
    """The neighbour runs at half load, but at full load in the slot in which the outage begins."""
    neighbour = [(f"2024-01-0{day} {hour:02}:{minute}0:00", 2, None, None, 100.0 if (day, hour, minute) != (1, 22, 0) else 200.0)
                 for day in (1, 2, 3) for hour in range(24) for minute in range(6)]
    silent = [("2024-01-01 22:00:00", 1, None, None, 1.0), ("2024-01-03 01:05:00", 1, None, None, 1.0)]
    turbines = spark.createDataFrame([(1, 7), (2, 7)], "turbine_id long, site_id long")
    ratings = spark.createDataFrame([(1, 1000.0), (2, 200.0)], "turbine_id long, rated_power double")
    [row] = slots.outage_losses(readings(spark, neighbour + silent), turbines, ratings).collect()
    assert (row.turbine_id, row.neighbour_slots, row.expected_load) == (1, 11 + 144 + 6, 0.5)
    assert row.lost_energy == pytest.approx(0.5 * 1000 * (27 + 5 / 60))


def _km(a, b):
    """Distance by the angle between two directions from the Earth's centre."""
    (la, lo), (lb, lp) = ([math.radians(x) for x in place] for place in (a, b))
    return 6371 * math.acos(min(1, math.sin(la) * math.sin(lb) + math.cos(la) * math.cos(lb) * math.cos(lo - lp)))


def test_the_nearest_turbine_is_found_anywhere_on_earth(spark):
    """Near and far turbines, also over the date line, at a pole and on the other side of the Earth."""
    made = random.Random(5)
    places = {1: (0.0, 179.99), 2: (0.0, -179.98), 3: (89.9, 10.0), 4: (89.9, -170.0), 5: (-60.0, 0.0), 6: (55.0, 8.0), 7: (55.0, 8.0), 8: (55.0, 8.01)}
    places |= {n: (made.uniform(-80, 80), made.uniform(-180, 180)) for n in range(9, 40)}
    times = [f"2024-01-01 0{hour}:00:00" for hour in range(8)]
    speeds = {(t, n): made.choice([None, float("nan"), 150.0, 5.0 + n]) for t in times for n in places}
    speeds |= {("2024-01-02 00:00:00", 5): None, ("2024-01-02 00:01:00", 99): 3.0}
    turbines = spark.createDataFrame([(n, *place) for n, place in places.items()], "turbine_id long, latitude double, longitude double")
    found = slots.speeds_from_neighbours(readings(spark, [(t, n, speed, None, 1.0) for (t, n), speed in speeds.items()]), turbines).collect()
    empty = {at for at, speed in speeds.items() if speed is None or math.isnan(speed)}
    assert len(found) == len(empty) and {(row.timestamp, row.turbine_id) for row in found} == empty
    for row in found:
        donors = [(round(_km(places[row.turbine_id], places[n]), 3), n) for (t, n), speed in speeds.items()
                  if t == row.timestamp and n != row.turbine_id and speed is not None and speed <= 100]
        if donors:
            km, donor = min(donors)
            assert (row.donor_id, row.wind_speed) == (donor, 5.0 + donor)
            assert row.distance_km == pytest.approx(km, abs=0.01)
        else:
            assert (row.donor_id, row.distance_km, row.wind_speed) == (None, None, None)


def test_few_turbines_are_searched_at_once(spark, monkeypatch):
    widths, search = [], slots._nearest
    monkeypatch.setattr(slots, "_nearest", lambda *given: widths.append(given[-1]) or search(*given))
    turbines = spark.createDataFrame([(n, 50.0 + n, 8.0) for n in range(5)], "turbine_id long, latitude double, longitude double")
    rows = readings(spark, [("2024-01-01 00:00:00", n, None if n == 2 else float(n), None, 1.0) for n in (0, 2, 3)])
    assert [(row.donor_id, row.wind_speed) for row in slots.speeds_from_neighbours(rows, turbines).collect()] == [(3, 3.0)]
    assert len(widths) == 1
