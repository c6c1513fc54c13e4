"""Jobs over the landing folder of CSV files.

``csv_header_audit``
    profile every landing file from the table of its lines.
``warehouse_from_landing``
    the warehouse job fed from all landing files: scan them with the fixed
    schema, run the validation gate, and publish the layers only if it passes.
``ingest_landing_files``
    file-by-file ingestion: files whose rows all have their critical fields
    are appended to bronze, the others are quarantined unchanged, and a
    manifest remembers every file name so a rerun skips it.

Ingestion commits through the manifest: bronze rows carry the id of the run
that wrote them, and ``committed_bronze`` shows only rows of runs recorded in
the manifest. A run stopped after writing bronze but before its manifest
entry therefore leaves no visible rows, and its files are ingested again by
the next run, exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scadalake import storage
from scadalake.config import DEFAULT, READING_COLUMNS, TURBINE_ID, WarehouseConfig
from scadalake.functions.checks import critical_null
from scadalake.operators import quality
from scadalake.plans import data, jobs
from scadalake.sources.landing import audit_landing_lines, relative_file_name
from scadalake.sources.readings import read_readings_csv
from scadalake.sources.tables import TableStore

MANIFEST_TABLE = "landing_manifest"
INGEST_BRONZE_TABLE = "bronze_landing"
QUARANTINE_TABLE = "landing_quarantine"


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: header, whether it is standard, data/short/long lines."""
    return audit_landing_lines(data.table(spark, data_dir, data.LINES))


CSV_HEADER_AUDIT_SQL = """
WITH l AS (
  SELECT file_name, line_no, line,
         length(regexp_replace(line, '"[^"]*"', '', 'g')) - length(replace(regexp_replace(line, '"[^"]*"', '', 'g'), ',', '')) + 1 AS fields
  FROM reading_lines)
SELECT file_name, max(CASE WHEN line_no = 1 THEN line END) AS header,
       COALESCE(max(CASE WHEN line_no = 1 THEN line END) = 'timestamp,turbine_id,wind_speed,wind_direction,power_output', false) AS standard,
       CAST(count(*) FILTER (WHERE line_no > 1) AS BIGINT) AS data_rows,
       CAST(count(*) FILTER (WHERE line_no > 1 AND fields < 5) AS BIGINT) AS short_rows,
       CAST(count(*) FILTER (WHERE line_no > 1 AND fields > 5) AS BIGINT) AS long_rows
FROM l GROUP BY file_name
"""


def scan_landing(spark: SparkSession, landing_root: str) -> DataFrame:
    """All CSV readings below the landing root, bound by position."""
    return read_readings_csv(spark, landing_root)


def gate_report(report: DataFrame, passed: bool) -> DataFrame:
    """The validation report with the gate's verdict on every row."""
    return report.withColumn("passed", F.lit(passed))


def warehouse_from_landing(
    spark: SparkSession, landing_root: str, store: TableStore, config: WarehouseConfig = DEFAULT
) -> jobs.WarehouseResult:
    """The warehouse job over every landing file.

    Raises ``quality.ValidationError`` (carrying the report) before writing
    anything when a row has a NULL critical field.
    """
    # CSV parsing is the costly part of a text scan: parse once into the
    # checkpoint folder, then the gate and the bronze write read Parquet.
    with storage.finished_job(spark):
        readings = storage.materialize(scan_landing(spark, landing_root), "landing-rows")
        return jobs.build_warehouse(readings, store, config)


def _binary_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every ``*.csv`` below the root as a whole."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(landing_root)


def _landing_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every ``*.csv`` below the root, listed without reading its content."""
    listing = _binary_files(spark, landing_root).select(F.col("_metadata.file_path").alias("file_uri"))
    return listing.select(relative_file_name(F.col("file_uri"), landing_root).alias("file_name"), "file_uri")


def new_files(spark: SparkSession, landing_root: str, store: TableStore) -> DataFrame:
    """The landing files that no run has seen: file_name and file_uri."""
    files = _landing_files(spark, landing_root)
    if store.exists(MANIFEST_TABLE):
        files = files.join(store.read(MANIFEST_TABLE).select("file_name"), "file_name", "left_anti")
    return files


def ingest_landing_files(
    spark: SparkSession,
    landing_root: str,
    store: TableStore,
    config: WarehouseConfig = DEFAULT,
    run_id: str | None = None,
    files: DataFrame | None = None,
) -> DataFrame:
    """Ingest the landing files not seen before; returns this run's manifest rows.

    ``files`` limits the run to some of the ``new_files``.

    Columns: file_name, data_rows, critical_null_rows, status ('loaded' or
    'quarantined'), ingest_batch, ingested_at. Only new files are read; as
    when Spark lists a folder, their names pass through the driver.
    """
    run_id = run_id or uuid.uuid4().hex
    with storage.scratch(spark) as scratch:
        files = scratch.table(new_files(spark, landing_root, store) if files is None else files, "landing-files")
        uris = [row.file_uri for row in files.select("file_uri").toLocalIterator()]
        rows = read_readings_csv(spark, landing_root, with_file_path=True, only=uris).withColumnRenamed("file_path", "file_uri")
        rows = scratch.table(rows.join(files.select("file_uri", "file_name"), "file_uri").drop("file_uri"), "landing-rows")

        per_file = rows.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("data_rows"),
            F.count_if(critical_null(config.critical_columns)).alias("critical_null_rows"),
        )
        verdicts = scratch.table(
            files.join(per_file, "file_name", "left")
            .select(
                "file_name",
                F.coalesce("data_rows", F.lit(0)).alias("data_rows"),
                F.coalesce("critical_null_rows", F.lit(0)).alias("critical_null_rows"),
                "file_uri",
            )
            .withColumn("status", F.when(F.col("critical_null_rows") == 0, "loaded").otherwise("quarantined"))
            .withColumn("ingest_batch", F.lit(run_id))
            .withColumn("ingested_at", F.current_timestamp()),
            "landing-verdicts",
        )

        loaded = verdicts.where(F.col("status") == "loaded").select("file_name")
        store.write(
            rows.join(loaded, "file_name", "left_semi").select(
                *READING_COLUMNS, F.col("file_name").alias("source_file"), F.lit(run_id).alias("ingest_batch")
            ),
            INGEST_BRONZE_TABLE,
            partition_by=(TURBINE_ID,),
            mode="append",
        )
        failed = verdicts.where(F.col("status") == "quarantined").select("file_uri", "file_name")
        failed_uris = [row.file_uri for row in failed.select("file_uri").toLocalIterator()]
        if failed_uris:
            content = _binary_files(spark, landing_root).where(F.col("_metadata.file_path").isin(failed_uris))
            content = content.select(F.col("_metadata.file_path").alias("file_uri"), "content")
            store.write(content.join(failed, "file_uri").select("file_name", "content", F.lit(run_id).alias("ingest_batch")), QUARANTINE_TABLE, mode="append")
        # The manifest entry commits the run.
        store.write(verdicts.drop("file_uri"), MANIFEST_TABLE, mode="append")
    return store.read(MANIFEST_TABLE).where(F.col("ingest_batch") == run_id)


def _committed(store: TableStore, table: str) -> DataFrame:
    """Rows of a table that committed ingestion runs wrote."""
    batches = store.read(MANIFEST_TABLE).select("ingest_batch").distinct()
    return store.read(table).join(batches, "ingest_batch", "left_semi")


def quarantined_files(store: TableStore) -> DataFrame:
    """The files kept aside by committed runs, byte for byte: file_name and content."""
    return _committed(store, QUARANTINE_TABLE).select("file_name", "content")


def committed_bronze(store: TableStore) -> DataFrame:
    """Bronze rows of committed ingestion runs only."""
    return _committed(store, INGEST_BRONZE_TABLE)


def manifest(store: TableStore) -> DataFrame:
    """One row per ingested file: file_name, data_rows, critical_null_rows, status."""
    return store.read(MANIFEST_TABLE).select("file_name", "data_rows", "critical_null_rows", "status")


def failed_gate_report(err: quality.ValidationError) -> DataFrame:
    return gate_report(err.report, False)
