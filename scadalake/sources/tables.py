"""Published tables of the warehouse, addressed by name below one root folder.

Tables are Parquet by default; ``table_format`` can name another file format
available to the session (for example ``delta`` when its package is
installed). Writes replace a whole table unless asked to replace only the
partitions present in the new rows. A Parquet overwrite is not atomic: a
reader during the write may see a partial table, and a job stopped during the
write leaves one that the next run replaces.

Partitioned writes first rebalance rows on the partition columns, so each
partition gets few files; with adaptive execution a hot partition (one turbine
holding a large share of rows) is split across tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_OPEN_COST = "spark.sql.files.openCostInBytes"


@contextmanager
def _setting(spark: SparkSession, key: str, value) -> Iterator[None]:
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def few_listing_tasks(spark: SparkSession):
    """A block in which Spark lists the folders of a table with a few tasks per core.

    It would start one for each partition, which takes much longer than the listing.
    """
    tasks = min(int(spark.conf.get(_LISTING_TASKS)), 4 * spark.sparkContext.defaultParallelism)
    return _setting(spark, _LISTING_TASKS, tasks)


def many_files_per_task(spark: SparkSession):
    """A block in which a task that reads small files gets hundreds of them.

    Spark takes opening a file to cost as much as reading 4 MB, and deals about 30 to
    a task. What is written from them would then be small files again.
    """
    return _setting(spark, _OPEN_COST, 512 * 1024)


class TableStore:
    """Tables stored as folders ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str, table_format: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table_format = table_format

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: tuple | list = (),
        mode: str = "overwrite",
        replace_partitions: bool = False,
        arranged: bool = False,
    ) -> None:
        """Write ``df`` as table ``name``.

        ``mode="overwrite"`` replaces the whole table; with
        ``replace_partitions`` only the partitions present in ``df`` are
        replaced, which makes rewriting one batch idempotent. ``arranged`` rows
        lie together by partition already and are not shuffled again.
        """
        partition_by = list(partition_by)
        if partition_by and not arranged:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.format(self.table_format).mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if replace_partitions:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.save(self.path(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read table ``name``; with ``schema`` the columns come back in its order.

        Partition columns are stored in folder names and come back last, so
        passing the schema restores the written column order and types. It
        also makes a table that was never written read as an empty one.
        """
        reader = self.spark.read.format(self.table_format)
        if schema is not None:
            reader = reader.schema(schema)
        try:
            with few_listing_tasks(self.spark):
                df = reader.load(self.path(name))
        except AnalysisException as missing:
            if schema is None or missing.getCondition() != "PATH_NOT_FOUND":
                raise
            df = self.spark.createDataFrame([], schema)
        if schema is not None:
            df = df.select(*schema.fieldNames())
        return df

    def exists(self, name: str) -> bool:
        try:
            with few_listing_tasks(self.spark):
                self.spark.read.format(self.table_format).load(self.path(name)).schema
            return True
        except AnalysisException:
            return False


class CatalogTableStore(TableStore):
    """Tables registered in the session catalog as ``<database>.<name>``.

    Writes use ``saveAsTable`` (full replacement) or ``insertInto`` with
    dynamic partition overwrite (replacing only the partitions present);
    reads use ``spark.table``. The catalog decides where the files live.
    """

    def __init__(self, spark: SparkSession, database: str, table_format: str = "parquet"):
        super().__init__(spark, database, table_format)
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def path(self, name: str) -> str:
        return f"{self.database}.{name}"

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: tuple | list = (),
        mode: str = "overwrite",
        replace_partitions: bool = False,
        arranged: bool = False,
    ) -> None:
        partition_by = list(partition_by)
        if partition_by and not arranged:
            df = df.hint("rebalance", *partition_by)
        table = self.path(name)
        if self.exists(name) and (replace_partitions or mode == "append"):
            # insertInto binds by position, so align the columns to the table.
            columns = self.spark.table(table).columns
            if not replace_partitions:
                df.select(*columns).write.insertInto(table)
                return
            # Catalog inserts take the overwrite mode from the session only.
            key = "spark.sql.sources.partitionOverwriteMode"
            previous = self.spark.conf.get(key)
            self.spark.conf.set(key, "dynamic")
            try:
                df.select(*columns).write.insertInto(table, overwrite=True)
            finally:
                self.spark.conf.set(key, previous)
            return
        writer = df.write.format(self.table_format).mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        if schema is not None and not self.exists(name):
            return self.spark.createDataFrame([], schema)
        df = self.spark.table(self.path(name))
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return df

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.path(name))
