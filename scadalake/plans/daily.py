"""The daily run of the warehouse, one load date at a time.

``load_day`` takes the new CSV files of one load date, sets files with critical
NULLs aside, and brings every layer up to date. All tables of a run are published
together (see ``SnapshotStore``): after a stop at any point the warehouse still
shows the last finished run, and the next run takes the same files again.

Turbine means and outlier fences move with every new reading, so older readings
may enter or leave the facts. Silver is therefore derived again from all distinct
readings. These are kept in a table of their own, to which a run only adds the
readings that it doesn't know yet, so raw rows are read once. A run that brings
no new reading leaves silver and gold as they are.

A reading is identified by its five columns. The report of a run tells how many
readings became facts and how many ceased to be.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scadalake import storage
from scadalake.config import DEFAULT, READING_COLUMNS, SILVER_TABLE, WarehouseConfig
from scadalake.operators import cleaning
from scadalake.plans import jobs, landing
from scadalake.sources.readings import READING_SCHEMA
from scadalake.sources.snapshots import SnapshotStore

READINGS_TABLE = "distinct_readings"
FACT_READINGS_TABLE = "fact_readings"
REPORT_TABLE = "load_report"

_ID = T.StructField("reading_id", T.BinaryType())
_READINGS_SCHEMA = T.StructType([*READING_SCHEMA.fields, _ID])
_ID_SCHEMA = T.StructType([_ID])
REPORT_SCHEMA = "load_date date, files_loaded long, files_quarantined long, bronze_rows long, fact_rows long, new_facts long, dropped_facts long"


def load_date_of(file_name: Column) -> Column:
    """The date in a file's folder ``load_date=YYYY-MM-DD``; NULL without a valid one."""
    return F.regexp_extract(file_name, r"(?:^|/)load_date=(\d{4}-\d{2}-\d{2})/", 1).try_cast("date")


def reading_id(columns=READING_COLUMNS) -> Column:
    """A digest that is the same for equal readings; NULLs, NaNs and both zeros equal each other."""
    # Adding zero turns a negative zero into a positive one.
    values = [F.col(f.name) + 0.0 if isinstance(f.dataType, T.DoubleType) else F.col(f.name) for f in READING_SCHEMA if f.name in columns]
    return F.unhex(F.md5(F.to_json(F.struct(*values), {"ignoreNullFields": "false"})))


def pending_load_dates(spark: SparkSession, landing_root: str, store: SnapshotStore) -> list[date | None]:
    """The load dates that have new files, oldest first; None stands for files without one and comes first."""
    files = landing.new_files(spark, landing_root, store)
    days = [row[0] for row in files.select(load_date_of(F.col("file_name"))).distinct().collect()]
    return sorted(days, key=lambda day: (day is not None, day))


def load_day(spark: SparkSession, landing_root: str, store: SnapshotStore, day: date | None, config: WarehouseConfig = DEFAULT) -> None:
    """Load the new files of one load date and publish all layers with them.

    Without a new file nothing changes.
    """
    wanted = load_date_of(F.col("file_name")).eqNullSafe(F.lit(day).cast("date"))
    with storage.finished_job(spark), store.transaction():
        files = storage.materialize(landing.new_files(spark, landing_root, store).where(wanted), "day-files")
        if files.isEmpty():
            return
        files = landing.ingest_landing_files(spark, landing_root, store, config, files=files)
        loaded = F.col("status") == "loaded"
        files_loaded, files_quarantined = files.agg(F.count_if(loaded), F.count_if(~loaded)).first()
        bronze_rows = landing.manifest(store).where(loaded).agg(F.coalesce(F.sum("data_rows"), F.lit(0))).first()[0]

        before = storage.materialize(store.read(FACT_READINGS_TABLE, _ID_SCHEMA), "facts-before")
        if _add_readings(store) or not store.exists(SILVER_TABLE):
            _publish_layers(store, config)
        facts = store.read(FACT_READINGS_TABLE, _ID_SCHEMA)
        fact_rows, rows_before = facts.count(), before.count()
        new = facts.join(before, "reading_id", "left_anti").count()
        report = (day, files_loaded, files_quarantined, bronze_rows, fact_rows, new, rows_before + new - fact_rows)
        store.write(spark.createDataFrame([report], REPORT_SCHEMA), REPORT_TABLE, mode="append")


def _add_readings(store: SnapshotStore) -> int:
    """Add this run's unknown readings to the distinct ones; returns how many there are."""
    rows = store.appended(landing.INGEST_BRONZE_TABLE, READING_SCHEMA)
    rows = storage.materialize(cleaning.deduplicate(rows).withColumn("reading_id", reading_id()), "run-readings")
    # The few new ids are looked up in the many old ones, which needn't be shuffled for that.
    known = store.read(READINGS_TABLE, _READINGS_SCHEMA).select("reading_id").join(rows.select("reading_id"), "reading_id", "left_semi")
    new = storage.materialize(rows.join(known, "reading_id", "left_anti"), "new-readings")
    count = new.count()
    if count:
        store.write(new, READINGS_TABLE, mode="append")
    return count


def _publish_layers(store: SnapshotStore, config: WarehouseConfig) -> None:
    """Derive silver, the facts and the dimensions from all distinct readings."""
    readings = store.read(READINGS_TABLE, _READINGS_SCHEMA)
    silver, _ = cleaning.clean_distinct(readings, config)
    silver = storage.materialize(silver, "silver-readings")
    store.write(silver.select("reading_id"), FACT_READINGS_TABLE)
    store.write(silver.select(*READING_COLUMNS), SILVER_TABLE, partition_by=config.partition_by)
    jobs.publish_gold(store.read(SILVER_TABLE, READING_SCHEMA), store)


def load_pending_days(spark: SparkSession, landing_root: str, store: SnapshotStore, config: WarehouseConfig = DEFAULT) -> None:
    """One run for each load date with new files, oldest first."""
    for day in pending_load_dates(spark, landing_root, store):
        load_day(spark, landing_root, store, day, config)


def load_report(store: SnapshotStore) -> DataFrame:
    """One row per run: its files, the rows in bronze and in the fact after it, and the facts that came and went."""
    return store.read(REPORT_TABLE)
