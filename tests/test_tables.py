"""Table stores: path tables and catalog tables behave alike."""

from __future__ import annotations

import os
import uuid

import pytest

from scadalake.plans import incremental, jobs
from scadalake.sources.readings import READING_SCHEMA
from scadalake.sources.tables import CatalogTableStore, TableStore, many_files_per_task
from tests.conftest import close_rows

ROWS = [
    (f"2024-01-0{d} 00:00:00", t, float(d + t), 90.0, float(10 * d))
    for d in range(1, 8)
    for t in (1, 2)
] + [("2024-01-01 00:00:00", 1, float("nan"), None, 5.0)]


@pytest.fixture(params=["path", "catalog"])
def store(request, spark, tmp_path):
    if request.param == "path":
        return TableStore(spark, str(tmp_path / "tables"))
    return CatalogTableStore(spark, f"scadalake_{uuid.uuid4().hex[:8]}")


def test_partitioned_overwrite_keeps_rows_and_column_order(spark, store):
    df = spark.createDataFrame(ROWS, READING_SCHEMA)
    for _ in range(2):
        store.write(df, "bronze", partition_by=("turbine_id",))
    back = store.read("bronze", READING_SCHEMA)
    assert back.columns == READING_SCHEMA.fieldNames()
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_partition_replacement_touches_only_new_partitions(spark, store):
    df = spark.createDataFrame(ROWS, READING_SCHEMA)
    store.write(df, "t", partition_by=("turbine_id",))
    store.write(df.where("turbine_id = 2").limit(1), "t", partition_by=("turbine_id",), replace_partitions=True)
    counts = {r.turbine_id: r["count"] for r in store.read("t", READING_SCHEMA).groupBy("turbine_id").count().collect()}
    assert counts == {1: 8, 2: 1}


def test_warehouse_job_runs_on_either_store(spark, store, tmp_path):
    result = jobs.build_warehouse(spark.createDataFrame(ROWS, READING_SCHEMA), store)
    assert result.fact.count() == 14
    summary, _ = jobs.compute_statistics(store)
    assert summary.count() == 14


def test_latest_version_merge_is_the_same_on_both_stores(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "turbine_readings.parquet"))
    dates = incremental.pending_dates(raw, None)
    results = []
    for store in (TableStore(spark, str(tmp_path / "p")), CatalogTableStore(spark, f"merge_{uuid.uuid4().hex[:8]}")):
        incremental.merge_latest(incremental.rows_loaded_between(raw, dates[0], dates[6]), store)
        incremental.merge_latest(incremental.rows_loaded_between(raw, dates[4], dates[12]), store)
        results.append(incremental.latest_readings(store).collect())
    assert close_rows(results[0], results[1])


def test_a_table_made_from_many_small_files_has_few(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    for k in range(300):
        (tmp_path / "notes" / f"{k}.txt").write_text(f"{k}\n")
    store = TableStore(spark, str(tmp_path / "tables"))
    notes = spark.read.text(str(tmp_path / "notes"))

    def files_written() -> int:
        store.write(notes, "notes")
        return len(list((tmp_path / "tables" / "notes").glob("*.parquet")))

    before = files_written()
    with many_files_per_task(spark):
        assert files_written() <= spark.sparkContext.defaultParallelism + 1 < before
    assert files_written() == before
    assert store.read("notes").distinct().count() == 300
