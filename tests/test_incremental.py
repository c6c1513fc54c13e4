"""Incremental loads: restarts, repeated merges and final results."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from scadalake import storage
from scadalake.functions.dates import load_date
from scadalake.operators import cleaning
from scadalake.operators.quality import ValidationError
from scadalake.plans import incremental, jobs
from scadalake.sources.readings import READING_SCHEMA
from scadalake.sources.tables import TableStore
from tests.conftest import close_rows
from tests.test_rules import readings


def test_stopped_bronze_run_leaves_no_visible_rows_and_rerun_loads_once(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "turbine_readings.parquet"))
    dates = incremental.pending_dates(raw, None)
    raw = incremental.rows_loaded_between(raw, dates[0], dates[9])
    store = TableStore(spark, str(tmp_path / "wh"))
    first = incremental.load_bronze_batches(raw, store, max_batches=2)
    # A run stopped after its bronze write but before its commit: rows of the
    # next batch are written under a run id the batch log never records.
    pending = incremental.pending_dates(raw, first[-1])[:1]
    orphan = incremental.rows_loaded_between(raw, pending[0], pending[0])
    store.write(
        orphan.select(*READING_SCHEMA.fieldNames(), "load_ts", load_date("load_ts").alias("load_date"), F.lit("stopped").alias("run_id")),
        incremental.INCREMENTAL_BRONZE,
        partition_by=("turbine_id",),
        mode="append",
    )
    visible = incremental.committed_bronze(store)
    assert visible.count() == incremental.rows_loaded_between(raw, first[0], first[-1]).count()
    while incremental.load_bronze_batches(raw, store, max_batches=5):
        pass
    got = incremental.committed_bronze(store).collect()
    expected = raw.select(*READING_SCHEMA.fieldNames(), "load_ts").collect()
    assert close_rows(got, expected)


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.sql(f"CREATE VIEW turbine_readings AS SELECT * FROM read_parquet('{folder}/turbine_readings.parquet')")
    return con


def test_incremental_queries_equal_full_results(spark, small_dir):
    for name in ("silver_upsert_latest", "incremental_daily_summary", "silver_incremental_refresh"):
        df = getattr(incremental, name)(spark, small_dir)
        ref = _duck(small_dir).sql(getattr(incremental, name.upper() + "_SQL"))
        assert df.columns == ref.columns, name
        assert close_rows(df.collect(), ref.fetchall()), name


def test_silver_equals_a_full_rebuild_after_every_load_date(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "turbine_readings.parquet"))
    store = TableStore(spark, str(tmp_path / "wh"))
    first, *others = incremental.pending_dates(raw, None)[:3]
    for day in (first, *others):
        silver = incremental.refresh_silver(incremental.rows_loaded_between(raw, day, day), store)
        rebuilt, _ = cleaning.clean(incremental.rows_loaded_between(raw, first, day).select(*READING_SCHEMA.fieldNames()))
        assert close_rows(silver.collect(), rebuilt.collect())


def test_a_refresh_only_appends_unknown_readings(spark, tmp_path):
    """Made-up readings; equal ones may differ in how they write zero and NaN."""
    nan = float("nan")
    store = TableStore(spark, str(tmp_path / "wh"))
    folder = tmp_path / "wh" / incremental.SILVER_READINGS
    first = [("2024-01-01", 1, 0.0, None, nan), ("2024-01-02", 1, 5.0, 1.0, 2.0), ("2024-01-02", 1, 5.0, 1.0, 2.0), (None, None, None, None, None)]
    incremental.refresh_silver(readings(spark, first), store)
    files = {path.name for path in folder.glob("*.parquet")}
    incremental.refresh_silver(readings(spark, [("2024-01-01", 1, -0.0, None, -nan), *first[1:], ("2024-01-02", 1, 5.0, 1.0, 3.0), ("2024-01-02", 1, 5.0, 1.0, 3.0)]), store)
    assert files <= {path.name for path in folder.glob("*.parquet")}
    assert store.read(incremental.SILVER_READINGS).count() == 4


def test_merging_a_batch_again_changes_nothing(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "turbine_readings.parquet"))
    store = TableStore(spark, str(tmp_path / "wh"))
    dates = incremental.pending_dates(raw, None)
    batch = incremental.rows_loaded_between(raw, dates[0], dates[3])
    incremental.merge_daily_summary(batch, store)
    once = incremental.incremental_summary(store).collect()
    incremental.merge_daily_summary(batch, store)
    assert close_rows(incremental.incremental_summary(store).collect(), once)
    incremental.merge_latest(batch, store)
    latest = incremental.latest_readings(store).collect()
    incremental.merge_latest(batch, store)
    assert close_rows(incremental.latest_readings(store).collect(), latest)


def test_jobs_leave_no_copies_behind(spark, tmp_path):
    rows = readings(spark, [(f"2024-01-01 00:{k:02d}:00", 1, 5.0, None if k else 9.0, 100.0) for k in range(20)])
    folder = storage.checkpoint_root(spark).removeprefix("file:") + "/scadalake"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    jobs.build_warehouse(rows, TableStore(spark, str(tmp_path / "warehouse")))
    assert set(os.listdir(folder)) <= before
    with pytest.raises(ValidationError):
        jobs.build_warehouse(readings(spark, [(None, 1, 1.0, 1.0, 1.0)]), TableStore(spark, str(tmp_path / "other")))
    assert set(os.listdir(folder)) <= before
