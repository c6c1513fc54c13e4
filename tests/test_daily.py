"""The daily run, compared with a warehouse built at once from the same files."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from scadalake import storage
from scadalake.config import DIM_TIME_TABLE, DIM_TURBINE_TABLE, FACT_TABLE, SILVER_TABLE
from scadalake.plans import daily, jobs, landing
from scadalake.sources import SnapshotStore, TableStore, reading_columns
from tests.conftest import close_rows

HEADER = "timestamp,turbine_id,wind_speed,wind_direction,power_output"


def _lines(seed: int, power: int) -> list[str]:
    made = random.Random(seed)
    return [
        f"2024-03-{made.randrange(1, 4):02d} 10:{made.randrange(60):02d}:00,{made.randrange(3)},{made.choice(['', 5, 6.5, 8, 40])},{made.choice(['', 10, 90])},{power + made.randrange(90)}"
        for _ in range(60)
    ]


@pytest.fixture
def root(tmp_path):
    first = _lines(1, 100)
    files = {
        "in/load_date=2024-03-02/a.csv": first,
        "in/load_date=2024-03-03/b.csv": _lines(2, 120),
        "in/load_date=2024-03-03/bad.csv": [*_lines(3, 100), ",1,1,1,1"],
        "in/load_date=2024-03-04/a_resent.csv": first,
        "in/load_date=2024-13-04/late.csv": _lines(4, 400)[:20],
        "in/load_date=2024-03-05/bad.csv": ["2024-03-05,1,1,1,"],
    }
    for name, lines in files.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join([HEADER, *lines]) + "\n")
    return str(tmp_path / "landing")


def _tables(store):
    """The layers, without the surrogate key."""
    return {name: [tuple(row) for row in store.read(name).drop("record_sid").select(*columns).collect()] for name, columns in _COLUMNS.items()}


_COLUMNS = {
    SILVER_TABLE: ["timestamp", "turbine_id", "wind_speed", "wind_direction", "power_output"],
    FACT_TABLE: ["timestamp", "turbine_id", "wind_speed", "wind_direction", "power_output", "date_key"],
    DIM_TIME_TABLE: ["date_key", "date", "year", "month", "day", "day_of_week", "quarter"],
    DIM_TURBINE_TABLE: ["turbine_id", "location", "manufacturer", "capacity"],
}


def test_layers_equal_a_full_build_after_each_run(spark, root, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "warehouse"))
    days = daily.pending_load_dates(spark, root, store)
    assert days == [None, date(2024, 3, 2), date(2024, 3, 3), date(2024, 3, 4), date(2024, 3, 5)]
    for day in days:
        daily.load_day(spark, root, store, day)
        whole = TableStore(spark, storage.new_workspace(spark, "whole"))
        jobs.build_warehouse(reading_columns(landing.committed_bronze(store)), whole)
        own, expected = _tables(store), _tables(whole)
        assert all(close_rows(own[name], expected[name]) for name in expected)

    report = {row.load_date: tuple(row)[1:] for row in daily.load_report(store).collect()}
    assert [report[day][:3] for day in days] == [(1, 0, 20), (1, 0, 80), (1, 1, 140), (1, 0, 200), (0, 1, 200)]
    facts = 0
    for day in days:
        rows, new, dropped = report[day][3:]
        facts += new - dropped
        assert rows == facts and min(new, dropped) >= 0
    # The first readings become outliers once there are more of the others.
    assert report[days[1]][5] > 0 and report[days[3]][4:] == report[days[4]][4:] == (0, 0)

    # Every file is known now, so nothing is left to load.
    versions = store.versions()
    daily.load_day(spark, root, store, days[1])
    daily.load_pending_days(spark, root, store)
    assert store.versions() == versions


def test_a_stop_at_any_write_leaves_the_last_run(spark, root, tmp_path, monkeypatch):
    store = SnapshotStore(spark, str(tmp_path / "warehouse"))
    daily.load_day(spark, root, store, date(2024, 3, 2))
    before = _tables(store)
    write, writes = SnapshotStore.write, []

    def stopping(self, df, name, *args, **options):
        if len(writes) == stop:
            raise RuntimeError("stopped")
        writes.append(name)
        write(self, df, name, *args, **options)

    monkeypatch.setattr(SnapshotStore, "write", stopping)
    for stop in (1, 4, 7):
        writes.clear()
        with pytest.raises(RuntimeError, match="stopped"):
            daily.load_day(spark, root, store, date(2024, 3, 3))
        assert store.versions() == [1] and close_rows(_tables(store)[FACT_TABLE], before[FACT_TABLE])
    monkeypatch.undo()
    daily.load_day(spark, root, store, date(2024, 3, 3))
    assert [row.bronze_rows for row in daily.load_report(store).orderBy("bronze_rows").collect()] == [60, 120]
    assert landing.committed_bronze(store).count() == 120


def test_equal_readings_share_an_id(spark):
    nan = float("nan")
    rows = [("a", 1, None, 1.0, 0.0), ("a", 1, None, 1.0, -0.0), ("a", 1, 1.0, None, 0.0), ("a", None, nan, 1.0, 0.0), (None, 1, nan, 1.0, 0.0)]
    readings = spark.createDataFrame(rows, daily.READING_SCHEMA)
    assert readings.select(daily.reading_id().alias("id")).groupBy("id").count().agg(F.sum("count"), F.count("*")).first() == (5, 4)


def test_a_run_writes_few_files_for_many_turbines(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "warehouse"))
    rows = spark.range(300).selectExpr("id AS turbine_id", "id * 2.0 AS power_output")
    for _ in range(2):
        store.write(rows, "readings", partition_by=("turbine_id",), mode="append")
    assert store.read("readings").where("power_output = turbine_id * 2").count() == 600
    assert len(list((tmp_path / "warehouse" / "readings").rglob("*.parquet"))) <= 8
