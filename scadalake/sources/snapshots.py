"""Tables of a warehouse that change together.

A ``SnapshotStore`` keeps every version of its tables. Inside a ``transaction``
writes go to new folders that nobody else reads. At its end, one small file
names the folders of all tables, and with that file the new version is there.
Readers thus see all layers of one run or none of them, and a run that stops at
any point leaves the last version as it was.

Appended rows share their table with the folders of earlier versions, so an
append costs as much as the rows it adds. Folders that no version names any more
stay where they are; leave their removal to the storage's own retention rules.

Every run writes new folders, so rows are sorted by the partition columns instead
of getting a folder for each value: a run's share of a turbine is small, and files
for thousands of turbines would take longer to make and to list than the rows are
worth. Scans for one turbine skip the rest by the files' statistics.

One job at a time may write. A second one that publishes the same version fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scadalake import storage
from scadalake.sources.tables import TableStore

_VERSIONS = "_versions"
# Each write has a folder that looks like a partition, so that Spark reads several as one table.
_PART = "snapshot"


class SnapshotStore(TableStore):
    """Tables below one root folder, of which every version is a whole."""

    def __init__(self, spark: SparkSession, root: str, table_format: str = "parquet"):
        super().__init__(spark, root, table_format)
        self._staged: dict[str, list[str]] | None = None

    def versions(self) -> list[int]:
        """The numbers of all published versions, ascending."""
        names = storage.file_names(self.spark, f"{self.root}/{_VERSIONS}")
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json") and name[:-5].isdigit())

    def folders(self, version: int | None = None) -> dict[str, list[str]]:
        """The folders of each table in a version, the last one by default."""
        if version is None:
            version = max(self.versions(), default=None)
        return {} if version is None else json.loads(storage.read_text(self.spark, f"{self.root}/{_VERSIONS}/{version:012d}.json"))

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """A block whose writes are published together at its end, and not at all after an error."""
        if self._staged is not None:
            raise RuntimeError("a transaction is open already")
        last = max(self.versions(), default=0)
        before = self.folders(last) if last else {}
        self._staged = dict(before)
        try:
            yield
            if self._staged != before:
                storage.publish_text(self.spark, f"{self.root}/{_VERSIONS}/{last + 1:012d}.json", json.dumps(self._staged, indent=1))
        finally:
            self._staged = None

    def write(self, df: DataFrame, name: str, partition_by: tuple | list = (), mode: str = "overwrite", replace_partitions: bool = False) -> None:
        """Write ``df`` as a new folder that replaces table ``name`` or, with mode ``append``, adds to it.

        ``partition_by`` names the columns by which rows are kept together. Outside
        of a transaction the write is a version of its own.
        """
        if self._staged is None:
            with self.transaction():
                return self.write(df, name, partition_by, mode, replace_partitions)
        if replace_partitions:
            raise ValueError("a snapshot replaces whole tables")
        folder = f"{name}/{_PART}={uuid.uuid4().hex}"
        if partition_by:
            df = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by)
        super().write(df, folder, mode="errorifexists")
        self._staged[name] = [*(self._staged.get(name, []) if mode == "append" else []), folder]

    def read(self, name: str, schema: T.StructType | None = None, version: int | None = None) -> DataFrame:
        """Read table ``name`` as last published, as of ``version``, or as written so far in an open transaction."""
        own = self._staged if self._staged is not None and version is None else self.folders(version)
        if name not in own:
            if schema is None:
                raise ValueError(f"there is no table {name}")
            return self.spark.createDataFrame([], schema)
        return self._load(name, own[name], schema)

    def _load(self, name: str, folders: list[str], schema: T.StructType | None) -> DataFrame:
        reader = self.spark.read.format(self.table_format).option("basePath", self.path(name))
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load([self.path(folder) for folder in folders])
        return df.drop(_PART) if schema is None else df.select(*schema.fieldNames())

    def appended(self, name: str, schema: T.StructType) -> DataFrame:
        """The rows that the open transaction has added to table ``name`` so far."""
        before = set(self.folders().get(name, ()))
        added = [folder for folder in (self._staged or {}).get(name, ()) if folder not in before]
        return self._load(name, added, schema) if added else self.spark.createDataFrame([], schema)

    def exists(self, name: str) -> bool:
        return name in (self.folders() if self._staged is None else self._staged)
