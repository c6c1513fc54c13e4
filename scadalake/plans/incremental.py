"""Incremental loading by load date.

Raw readings arrive in batches: a batch is every row whose load instant falls
on one UTC calendar date. The jobs below take the batches after the last one
committed, in date order, and merge them into their tables:

``load_bronze_batches``
    append the rows of each batch to bronze, tagged with the id of the run that
    wrote them. The batch log then records the load date with that run id, which
    commits it: ``committed_bronze`` shows only rows whose (load date, run) is in
    the log, so rows of a run stopped before its commit stay invisible and the
    rerun loads the batch exactly once. Batches land in a few files each and are
    then filed by turbine together: a file for each turbine and load date would
    make more files than the rows are worth.
``merge_latest``
    upsert rows into a table holding the latest delivered version of each
    (turbine, timestamp text): the version with the greatest load instant,
    then the greatest source file (then, deterministically, the greatest
    measures, a value beating NULL). The table is partitioned by event day and
    a merge rewrites only the days its rows touch.
``merge_daily_summary``
    keep the distinct five-column readings seen so far (partitioned by event
    day) and a daily power summary recomputed, for the turbine-days of the
    batch only, from those distinct readings. A reading re-sent in a later
    batch counts once, and merging a batch again changes nothing.
``refresh_silver``
    append the batch's unknown readings to the distinct ones, then rebuild silver
    from them: turbine means and the global fences move with every batch, so
    silver is recomputed in full (from the distinct readings, without re-reading
    or re-deduplicating the raw history). As all of them are read each time, they
    are kept in a table of their own that isn't partitioned.

Bronze commits every batch on its own. A merge may take several pending batches
at once (a job that was down for a while catches up in one run); its tables then
equal those of merging the batches one by one.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scadalake import storage
from scadalake.config import (
    DEFAULT,
    MEASURES,
    POWER_OUTPUT,
    READING_COLUMNS,
    SILVER_TABLE,
    TIMESTAMP,
    TURBINE_ID,
    WarehouseConfig,
)
from scadalake.functions.dates import date_key, load_date
from scadalake.operators import cleaning
from scadalake.operators.shares import dealt, tasks_for
from scadalake.plans import data
from scadalake.plans.sql_common import date_key_sql, with_silver
from scadalake.sources.readings import READING_SCHEMA
from scadalake.sources.tables import TableStore

INCREMENTAL_BRONZE = "bronze_incremental"
LANDED_BRONZE = "bronze_incremental_landed"
LATEST_TABLE = "silver_latest_readings"
DISTINCT_STATE = "distinct_readings"
SILVER_READINGS = "silver_distinct_readings"
INCREMENTAL_SUMMARY = "gold_daily_summary_incremental"

# Marks the runs that write batches as they came.
_LANDED = "landed-"

_EPOCH = date(1970, 1, 1)
LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def _with(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(fields))


_DATE_KEY = T.StructField("date_key", T.StringType())
_PART = T.StructField("part", T.StringType())
_UNDATED_PARTS = 64
BRONZE_BATCH_SCHEMA = _with(
    READING_SCHEMA,
    T.StructField("load_ts", T.TimestampType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("run_id", T.StringType()),
)
DISTINCT_SCHEMA = _with(READING_SCHEMA, _DATE_KEY, _PART)


class BatchLog:
    """Committed load dates of one incremental table, with the committing run."""

    def __init__(self, store: TableStore, table: str):
        self.store = store
        self.name = f"{table}__batches"

    def last(self) -> date | None:
        if not self.store.exists(self.name):
            return None
        return self.store.read(self.name, LOG_SCHEMA).agg(F.max("load_date")).first()[0]

    def commit(self, dates: list[date], run_id: str = "") -> None:
        now = datetime.now(timezone.utc)
        log = self.store.spark.createDataFrame([(d, run_id, now) for d in dates], LOG_SCHEMA)
        self.store.write(log.coalesce(1), self.name, mode="append")

    def committed(self) -> DataFrame:
        """Each load date with the run that wrote its rows last."""
        return self.store.read(self.name, LOG_SCHEMA).groupBy("load_date").agg(F.max_by("run_id", "committed_at").alias("run_id"))

    def landed(self) -> dict[date, str]:
        """The load dates that are committed, but not yet filed by turbine, with their runs."""
        return {row.load_date: row.run_id for row in self.committed().where(F.col("run_id").startswith(_LANDED)).collect()}


def pending_dates(raw: DataFrame, after: date | None) -> list[date]:
    """Load dates present in ``raw`` after ``after``, ascending (one per calendar day)."""
    if after is not None:
        # A range on the stored column, so that scans skip what is loaded already.
        raw = raw.where(F.col("load_ts") >= F.timestamp_micros(F.lit(_micros(after + timedelta(days=1)))))
    return sorted(r.d for r in raw.select(load_date("load_ts").alias("d")).distinct().collect())


def _micros(d: date) -> int:
    return (d - _EPOCH).days * 86_400_000_000


def rows_loaded_between(raw: DataFrame, first: date, last: date) -> DataFrame:
    """Rows whose UTC load date lies in [first, last]; a range on ``load_ts``
    that Parquet scans push down."""
    start = F.timestamp_micros(F.lit(_micros(first)))
    end = F.timestamp_micros(F.lit(_micros(last + timedelta(days=1))))
    return raw.where((F.col("load_ts") >= start) & (F.col("load_ts") < end))


def _with_part(df: DataFrame) -> DataFrame:
    """Add the partition of the merged tables that a row belongs to.

    That is its event day. Rows without one are spread by turbine, so that a
    merge doesn't rewrite all undated rows ever loaded.
    """
    undated = F.concat(F.lit("undated-"), F.pmod(F.xxhash64(TURBINE_ID), F.lit(_UNDATED_PARTS)).cast("string"))
    return df.withColumn("part", F.coalesce("date_key", undated))


def _parts_of(df: DataFrame) -> list[str]:
    """The partitions that a batch's rows belong to."""
    return [row.part for row in df.select("part").distinct().collect()]


def load_bronze_batches(raw: DataFrame, store: TableStore, max_batches: int | None = None) -> list[date]:
    """Append the next load dates to the incremental bronze table, each as a
    batch that is committed on its own; returns the dates.

    The raw rows are read once and dealt by load date, so each batch reads its
    own rows only. Batches are small next to a cluster, so several are written
    at a time; they are committed in date order.
    """
    spark, log = store.spark, BatchLog(store, INCREMENTAL_BRONZE)
    dates = pending_dates(raw, log.last())[:max_batches]
    if dates:
        run_id = _LANDED + uuid.uuid4().hex
        with storage.scratch(spark) as space, ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
            batches = space.location("bronze-batches")
            rows = rows_loaded_between(raw, dates[0], dates[-1]).select(*READING_COLUMNS, "load_ts", load_date("load_ts").alias("load_date"))
            rows.hint("rebalance", "load_date").write.partitionBy("load_date").parquet(batches)
            schema = rows.drop("load_date").schema

            def land(day: date) -> None:
                batch = spark.read.schema(schema).parquet(f"{batches}/load_date={day}")
                store.write(batch, f"{LANDED_BRONZE}/run_id={run_id}/load_date={day}")

            writes = [pool.submit(land, day) for day in dates]
            landed = []
            for day, write, following in zip(dates, writes, [*writes[1:], None]):
                write.result()
                landed.append(day)
                if following is None or not following.done():
                    log.commit(landed, run_id)
                    landed = []
    _file_by_turbine(store, log)
    return dates


def _file_by_turbine(store: TableStore, log: BatchLog) -> None:
    """Move the landed batches into the table that is partitioned by turbine.

    The log then names the run that moved them, so their first copies are no
    longer read; the storage's own retention rules may remove those.
    """
    landed = log.landed()
    if landed:
        run_id = uuid.uuid4().hex
        rows = _landed_rows(store, log, landed).withColumn("run_id", F.lit(run_id))
        store.write(rows, INCREMENTAL_BRONZE, partition_by=(TURBINE_ID,), mode="append")
        log.commit(sorted(landed), run_id)


def _landed_rows(store: TableStore, log: BatchLog, landed: dict[date, str]) -> DataFrame:
    rows = store.read(LANDED_BRONZE, BRONZE_BATCH_SCHEMA).where(F.col("run_id").isin(sorted(set(landed.values()))))
    return rows.join(F.broadcast(log.committed()), ["load_date", "run_id"], "left_semi").select(*BRONZE_BATCH_SCHEMA.fieldNames())


def committed_bronze(store: TableStore) -> DataFrame:
    """Bronze rows of committed batches: the five reading columns and load_ts.

    The batch log has few rows for each load date, so the semi-join broadcasts it.
    """
    log = BatchLog(store, INCREMENTAL_BRONZE)
    rows = store.read(INCREMENTAL_BRONZE, BRONZE_BATCH_SCHEMA).join(F.broadcast(log.committed()), ["load_date", "run_id"], "left_semi")
    rows = rows.select(*BRONZE_BATCH_SCHEMA.fieldNames())
    landed = log.landed()
    if landed:
        rows = rows.unionByName(_landed_rows(store, log, landed))
    return rows.select(*READING_COLUMNS, "load_ts")


LATEST_COLUMNS = (TURBINE_ID, TIMESTAMP, *MEASURES, "source_file", "load_ts")
LATEST_SCHEMA = T.StructType(
    [
        T.StructField(TURBINE_ID, T.IntegerType()),
        T.StructField(TIMESTAMP, T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("source_file", T.StringType()),
        T.StructField("load_ts", T.TimestampType()),
        _PART,
    ]
)


def merge_latest(batch: DataFrame, store: TableStore) -> None:
    """Upsert ``batch`` into the latest-version table (see the module notes)."""
    incoming = _with_part(batch.select(*LATEST_COLUMNS).withColumn("date_key", date_key(TIMESTAMP))).drop("date_key")
    rows = {row.part: row["count"] for row in incoming.groupBy("part").count().collect()}
    merged = incoming
    if store.exists(LATEST_TABLE):
        current = store.read(LATEST_TABLE, LATEST_SCHEMA).where(F.col("part").isin(list(rows)))
        merged = current.unionByName(incoming)
    store.write(_latest_versions(merged, rows), LATEST_TABLE, partition_by=("part",), replace_partitions=True, arranged=True)


def _latest_versions(versions: DataFrame, rows: dict[str, int]) -> DataFrame:
    """The latest version of each reading; ``rows`` tells about how many versions each partition has.

    Versions are shuffled once, by the partition that they are written to. A
    partition with many rows is dealt to several tasks.
    """
    shares = tasks_for(max(rows.values(), default=1))
    versions = versions.withColumn("share", F.pmod(F.xxhash64(TURBINE_ID, TIMESTAMP), F.lit(shares)))
    # Latest load, then greatest source file; versions still tied are ordered
    # by their measures (a value beats NULL) so the pick is deterministic.
    version = F.struct("load_ts", "source_file", *MEASURES)
    latest = dealt(versions, 2 * sum(rows.values()), "part", "share").groupBy("part", "share", TURBINE_ID, TIMESTAMP).agg(F.max(version).alias("v"))
    return latest.select(TURBINE_ID, TIMESTAMP, "v.*", "part").select(*LATEST_COLUMNS, "part")


def latest_readings(store: TableStore) -> DataFrame:
    return store.read(LATEST_TABLE, LATEST_SCHEMA).select(*LATEST_COLUMNS)


_KEY_COLUMNS = READING_COLUMNS


def merge_distinct(batch: DataFrame, store: TableStore) -> tuple[DataFrame, list]:
    """Add the batch's distinct readings to the distinct-readings state.

    Returns (the batch's distinct readings with date_key, the partitions they
    belong to). Only those partitions of the state are read and rewritten.
    """
    incoming = _with_part(cleaning.deduplicate(batch).withColumn("date_key", date_key(TIMESTAMP)))
    incoming = storage.materialize(incoming, "batch-distinct")
    parts = _parts_of(incoming)
    merged = incoming
    if store.exists(DISTINCT_STATE):
        current = store.read(DISTINCT_STATE, DISTINCT_SCHEMA).where(F.col("part").isin(parts))
        merged = current.unionByName(incoming).dropDuplicates(list(_KEY_COLUMNS))
    store.write(merged, DISTINCT_STATE, partition_by=("part",), replace_partitions=True)
    return incoming, parts


def distinct_readings(store: TableStore) -> DataFrame:
    return store.read(DISTINCT_STATE, DISTINCT_SCHEMA)


def merge_daily_summary(batch: DataFrame, store: TableStore, measure: str = POWER_OUTPUT) -> None:
    """Merge one or more batches into the incremental daily summary."""
    with storage.finished_job(store.spark):
        _merge_daily_summary(batch, store, measure)


def _merge_daily_summary(batch: DataFrame, store: TableStore, measure: str) -> None:
    incoming, parts = merge_distinct(batch, store)
    touched = incoming.select(TURBINE_ID, "date_key").distinct()
    state = distinct_readings(store).where(F.col("part").isin(parts))
    fresh = (
        state.join(touched, [state[TURBINE_ID] == touched[TURBINE_ID], state["date_key"].eqNullSafe(touched["date_key"])], "left_semi")
        .groupBy(TURBINE_ID, "date_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(measure).alias(f"min_{measure}"),
            F.max(measure).alias(f"max_{measure}"),
            F.avg(measure).alias(f"avg_{measure}"),
        )
    )
    if store.exists(INCREMENTAL_SUMMARY):
        current = store.read(INCREMENTAL_SUMMARY, _with(SUMMARY_SCHEMA, _PART)).where(F.col("part").isin(parts))
        kept = current.join(
            touched,
            [current[TURBINE_ID] == touched[TURBINE_ID], current["date_key"].eqNullSafe(touched["date_key"])],
            "left_anti",
        )
        fresh = kept.drop("part").unionByName(fresh)
    store.write(_with_part(fresh), INCREMENTAL_SUMMARY, partition_by=("part",), replace_partitions=True)


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField(TURBINE_ID, T.IntegerType()),
        _DATE_KEY,
        T.StructField("rows", T.LongType()),
        *[T.StructField(f"{s}_{POWER_OUTPUT}", T.DoubleType()) for s in ("min", "max", "avg")],
    ]
)


def incremental_summary(store: TableStore) -> DataFrame:
    return store.read(INCREMENTAL_SUMMARY, SUMMARY_SCHEMA)


def _fingerprint() -> Column:
    """A number that is the same for equal readings, and seldom for others."""
    # Adding zero turns a negative zero, which equals a positive one, into it.
    return F.xxhash64(TIMESTAMP, TURBINE_ID, *[F.col(c) + 0.0 for c in MEASURES])


def add_readings(batch: DataFrame, store: TableStore) -> None:
    """Append the batch's distinct readings that ``store`` doesn't have yet.

    The batch is grouped together with the stored readings that may occur in it,
    which their fingerprints tell. Those of a small batch are broadcast, so the
    stored readings are not shuffled.
    """
    batch = batch.select(*READING_COLUMNS)
    known = store.read(SILVER_READINGS, READING_SCHEMA)
    if store.exists(SILVER_READINGS):
        incoming = storage.materialize(batch.select(_fingerprint().alias("fingerprint")), "batch-fingerprints")
        known = known.withColumn("fingerprint", _fingerprint()).join(incoming, "fingerprint", "left_semi").drop("fingerprint")
    rows = batch.withColumn("known", F.lit(False)).unionByName(known.withColumn("known", F.lit(True)))
    new = rows.groupBy(*READING_COLUMNS).agg(F.bool_or("known").alias("known")).where(~F.col("known"))
    store.write(new.select(*READING_COLUMNS), SILVER_READINGS, mode="append")


def merge_silver(batch: DataFrame, store: TableStore, config: WarehouseConfig = DEFAULT) -> None:
    """Add the batch to the distinct readings and rebuild silver from them."""
    with storage.finished_job(store.spark):
        add_readings(batch, store)
        silver, _ = cleaning.clean_distinct(store.read(SILVER_READINGS, READING_SCHEMA), config)
        store.write(silver, SILVER_TABLE, partition_by=config.partition_by)


def refresh_silver(batch: DataFrame, store: TableStore, config: WarehouseConfig = DEFAULT) -> DataFrame:
    """Merge the batch into silver (see the module notes); returns the silver table."""
    merge_silver(batch, store, config)
    return store.read(SILVER_TABLE, READING_SCHEMA)


def run_batches(raw: DataFrame, store: TableStore, merge, runs: list[int | None]) -> None:
    """Run ``merge`` over the pending batches of ``raw``, ``runs[i]`` batches
    per run (None: all pending), recording each run's dates in a batch log."""
    log = BatchLog(store, merge.__name__)
    for size in runs:
        dates = pending_dates(raw, log.last())[:size]
        if not dates:
            continue
        merge(rows_loaded_between(raw, dates[0], dates[-1]), store)
        log.commit(dates, merge.__name__)


# A schedule of runs: a first catch-up over half of the batches, two daily
# runs, then a catch-up over the rest.
def _schedule(raw: DataFrame) -> list[int | None]:
    total = len(pending_dates(raw, None))
    return [total // 2, 1, 1, None]


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, storage.new_workspace(spark, label))


def bronze_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze batch by batch with a stop after three batches and a
    restart that resumes after the last committed one."""
    raw = data.raw_readings(spark, data_dir)
    store = _store(spark, "bronze-incremental")
    load_bronze_batches(raw, store, max_batches=3)
    load_bronze_batches(raw, store)
    return committed_bronze(store)


def silver_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the load dates in descending order, then the whole input again."""
    raw = data.raw_readings(spark, data_dir)
    store = _store(spark, "latest")
    dates = pending_dates(raw, None)
    half = len(dates) // 2
    for part in (dates[half:], dates[:half], dates):
        if part:
            merge_latest(rows_loaded_between(raw, part[0], part[-1]), store)
    return latest_readings(store)


def incremental_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged daily summary after every batch (and a repeated last batch)."""
    raw = data.raw_readings(spark, data_dir)
    store = _store(spark, "summary-incremental")
    run_batches(raw, store, merge_daily_summary, _schedule(raw))
    # Merging the last batch again changes nothing.
    for last in pending_dates(raw, None)[-1:]:
        merge_daily_summary(rows_loaded_between(raw, last, last), store)
    return incremental_summary(store)


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver refreshed run after run; the last equals a full rebuild."""
    raw = data.raw_readings(spark, data_dir)
    store = _store(spark, "silver-incremental")
    run_batches(raw, store, merge_silver, _schedule(raw))
    return store.read(SILVER_TABLE, READING_SCHEMA)



BRONZE_INCREMENTAL_LOAD_SQL = (
    "SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, load_ts FROM turbine_readings"
)

SILVER_UPSERT_LATEST_SQL = """
SELECT turbine_id, timestamp, wind_speed, wind_direction, power_output, source_file, load_ts
FROM turbine_readings
QUALIFY row_number() OVER (
  PARTITION BY turbine_id, timestamp
  ORDER BY load_ts DESC, source_file DESC, wind_speed DESC NULLS LAST, wind_direction DESC NULLS LAST,
           power_output DESC NULLS LAST) = 1
"""

INCREMENTAL_DAILY_SUMMARY_SQL = f"""
SELECT turbine_id, {date_key_sql()} AS date_key, CAST(count(*) AS BIGINT) AS rows,
       min(power_output) AS min_power_output, max(power_output) AS max_power_output,
       avg(power_output) AS avg_power_output
FROM (SELECT DISTINCT timestamp, turbine_id, wind_speed, wind_direction, power_output FROM turbine_readings)
GROUP BY 1, 2
"""

SILVER_INCREMENTAL_REFRESH_SQL = with_silver("SELECT * FROM silver")
