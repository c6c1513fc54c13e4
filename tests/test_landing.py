"""File-by-file ingestion of landing CSV files."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scadalake.plans import landing
from scadalake.sources.readings import read_readings_csv
from scadalake.sources.tables import CatalogTableStore, TableStore

HEADER = "timestamp,turbine_id,wind_speed,wind_direction,power_output\n"


def _landing(tmp_path):
    # Made-up landing files: one clean, one with a missing turbine id.
    root = tmp_path / "landing"
    (root / "load_date=2024-01-01").mkdir(parents=True)
    (root / "load_date=2024-01-01" / "good.csv").write_text(HEADER + "2024-01-01 00:00:00,1,5,90,100\n2024-01-01 00:10:00,1,6,90,200\n")
    (root / "load_date=2024-01-01" / "bad.csv").write_text(HEADER + "2024-01-01 00:00:00,,5,90,100\n2024-01-01 00:10:00,2,6,90,200\n")
    return root


def test_ingestion_loads_passing_files_once_and_quarantines_the_rest(spark, tmp_path):
    root = _landing(tmp_path)
    store = TableStore(spark, str(tmp_path / "wh"))
    first = {r.file_name: (r.data_rows, r.critical_null_rows, r.status) for r in landing.ingest_landing_files(spark, str(root), store).collect()}
    assert first == {
        "load_date=2024-01-01/good.csv": (2, 0, "loaded"),
        "load_date=2024-01-01/bad.csv": (2, 1, "quarantined"),
    }
    assert landing.ingest_landing_files(spark, str(root), store).count() == 0
    assert landing.committed_bronze(store).count() == 2
    quarantined = {r.file_name: bytes(r.content) for r in landing.quarantined_files(store).collect()}
    assert quarantined == {"load_date=2024-01-01/bad.csv": (root / "load_date=2024-01-01" / "bad.csv").read_bytes()}

    # A new file, and the same content under another name, are both loaded.
    (root / "load_date=2024-01-01" / "good_resent.csv").write_text((root / "load_date=2024-01-01" / "good.csv").read_text())
    again = landing.ingest_landing_files(spark, str(root), store).collect()
    assert [(r.file_name, r.status) for r in again] == [("load_date=2024-01-01/good_resent.csv", "loaded")]
    assert landing.committed_bronze(store).count() == 4


def test_rows_of_an_uncommitted_run_stay_invisible(spark, tmp_path):
    root = _landing(tmp_path)
    store = TableStore(spark, str(tmp_path / "wh"))
    landing.ingest_landing_files(spark, str(root), store)
    stray = landing.committed_bronze(store).limit(1).withColumn("ingest_batch", F.lit("stopped-run"))
    store.write(stray, landing.INGEST_BRONZE_TABLE, partition_by=("turbine_id",), mode="append")
    assert landing.committed_bronze(store).count() == 2


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_file_names_with_special_characters(spark, tmp_path, kind):
    # Made-up files; each bad one lacks a turbine id.
    root = tmp_path / "land ing"
    root.mkdir()
    for name in ("a b", "50%", "x+y", "p%20q", "[z]", "ü"):
        (root / f"{name} good.csv").write_text(HEADER + "2024-01-01 00:00:00,1,5,90,100\n")
        (root / f"{name} bad.csv").write_text(HEADER + "2024-01-01 00:00:00,,5,90,100\n")
    store = TableStore(spark, str(tmp_path / "wh")) if kind == "folder" else CatalogTableStore(spark, "landing_names")
    found = {r.file_name: (r.data_rows, r.status) for r in landing.ingest_landing_files(spark, str(root), store).collect()}
    assert found == {path.name: (1, "quarantined" if "bad" in path.name else "loaded") for path in root.iterdir()}
    assert landing.committed_bronze(store).count() == 6
    assert landing.ingest_landing_files(spark, str(root), store).count() == 0


def test_a_stopped_run_leaves_no_doubled_file(spark, tmp_path, monkeypatch):
    root = _landing(tmp_path)
    store = TableStore(spark, str(tmp_path / "wh"))
    write = store.write

    def stop_before_manifest(df, name, **options):
        if name == landing.MANIFEST_TABLE:
            raise RuntimeError("stopped")
        write(df, name, **options)

    monkeypatch.setattr(store, "write", stop_before_manifest)
    with pytest.raises(RuntimeError):
        landing.ingest_landing_files(spark, str(root), store)
    monkeypatch.undo()
    landing.ingest_landing_files(spark, str(root), store)
    assert landing.committed_bronze(store).count() == 2
    assert landing.quarantined_files(store).count() == 1


def test_blank_lines_are_rows_and_line_one_is_the_header(spark, tmp_path):
    """Line 1 is skipped whatever it says; every other line is a row."""
    (tmp_path / "a.csv").write_text("\n1 March,7,5.5,180,1000\n\n   \nb,8\n\n")
    (tmp_path / "b.csv").write_text('timestamp,turbine_id\n"2024-03-01, noon",9,1,2,3,4\n')
    (tmp_path / "c.csv").write_text("")
    (tmp_path / "d.csv").write_text("only a header")
    rows = sorted(map(tuple, read_readings_csv(spark, str(tmp_path)).collect()), key=str)
    nothing = (None,) * 4
    expected = [("1 March", 7, 5.5, 180.0, 1000.0), (None, *nothing), ("   ", *nothing), ("b", 8, None, None, None), (None, *nothing), ("2024-03-01, noon", 9, 1.0, 2.0, 3.0)]
    assert rows == sorted(expected, key=str)


def test_long_files_lose_one_header_however_they_are_split(spark, tmp_path):
    lines = [f"t,{k},1,2,3" for k in range(20_000)]
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text("\n".join(["t,-1,1,2,3", *lines]) + "\n")
    size = "spark.sql.files.maxPartitionBytes"
    previous = spark.conf.get(size)
    spark.conf.set(size, 30_000)
    try:
        readings = read_readings_csv(spark, str(tmp_path))
        assert readings.rdd.getNumPartitions() > 4
        assert readings.agg(F.count("*"), F.min("turbine_id"), F.sum("turbine_id")).first() == (40_000, 0, 2 * sum(range(20_000)))
    finally:
        spark.conf.set(size, previous)


def test_headers_go_without_passing_lines_through_python(spark, tmp_path, monkeypatch):
    # Made-up files of one name, each with a header and one reading.
    monkeypatch.setattr(DataFrame, "mapInArrow", None)
    for day in range(1, 6):
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}" / "export.csv").write_text(f"t,-1,1,2,3\nt,{day},1,2,3\n")
    readings = read_readings_csv(spark, str(tmp_path), with_file_path=True)
    found = sorted((row.turbine_id, row.file_path.split("/")[-2]) for row in readings.collect())
    assert found == [(day, f"day={day}") for day in range(1, 6)]
