"""Where jobs keep intermediate results.

Long plans are cut by writing an intermediate result as Parquet into the
shared checkpoint folder of the cluster (``spark.checkpoint.dir``) and reading
it back: later passes then scan a columnar file with pruning and predicate
pushdown instead of recomputing shuffles, and a lost executor only loses
cached blocks, never the written result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Uses ``spark.checkpoint.dir`` (or a folder already set on the context).
    When neither is set, a local session gets a folder below its warehouse
    directory; on a cluster that is an error, since a default folder would lie
    on the driver's machine, where executors can't read it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.split("[")[0] == "local":
            raise ValueError(f"{_CHECKPOINT_CONF} must name a folder that all executors share")
        configured = warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse directory (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_location(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder below the checkpoint root; it goes when the session's JVM ends."""
    location = f"{checkpoint_root(spark)}/scadalake/{label}-{uuid.uuid4().hex}"
    path, files = _hadoop_path(spark, location)
    files.deleteOnExit(path)
    return location


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder below the warehouse directory for one run's tables."""
    return f"{warehouse_root(spark)}/scadalake/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    The returned DataFrame has a short lineage (a Parquet scan), so each
    further action scans the written columns only. The copy stays until the
    session ends, or until the end of the ``finished_job`` around the call.
    """
    path = new_location(df.sparkSession, label)
    if _jobs:
        _jobs[-1].locations.append(path)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class Scratch:
    """Intermediate tables of one job, deleted together when the job is done."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.locations: list[str] = []

    def location(self, label: str) -> str:
        """A fresh folder that is deleted with this scratch space."""
        self.locations.append(new_location(self.spark, label))
        return self.locations[-1]

    def table(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` once and read it back; the copy lasts as long as this scratch space."""
        path = self.location(label)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Delete every folder handed out so far."""
        while self.locations:
            path, files = _hadoop_path(self.spark, self.locations.pop())
            files.delete(path, True)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Scratch]:
    """Scratch space for a ``with`` block; its tables go at the end, also after an error."""
    space = Scratch(spark)
    try:
        yield space
    finally:
        space.clear()


# The jobs that are running, innermost last.
_jobs: list[Scratch] = []


@contextmanager
def finished_job(spark: SparkSession) -> Iterator[None]:
    """A block that leaves only published tables behind.

    Every copy that ``materialize`` makes inside is deleted at the end, also
    after an error. So nothing that is read later may depend on one.
    """
    with scratch(spark) as space:
        _jobs.append(space)
        try:
            yield
        finally:
            _jobs.pop()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files in a folder; none if there is no such folder."""
    path, files = _hadoop_path(spark, folder)
    return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []


def read_text(spark: SparkSession, location: str) -> str:
    """The content of a small text file."""
    path, files = _hadoop_path(spark, location)
    stream = files.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file that readers see whole or not at all; it must not exist yet."""
    path, files = _hadoop_path(spark, location)
    draft, _ = _hadoop_path(spark, f"{location}.{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if files.exists(path) or not files.rename(draft, path):
        files.delete(draft, False)
        raise FileExistsError(location)


def _hadoop_path(spark: SparkSession, location: str):
    """A location as a Hadoop path, with the file system it lies in."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
