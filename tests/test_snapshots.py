"""Versions of a warehouse whose tables change together."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from scadalake.sources import SnapshotStore

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("turbine_id", T.IntegerType())])


def _rows(spark, *names):
    return spark.createDataFrame([(name, 7) for name in names], SCHEMA)


def _names(df):
    return sorted(row.name for row in df.collect())


def test_all_tables_of_a_transaction_appear_at_once(spark, tmp_path):
    store, reader = (SnapshotStore(spark, str(tmp_path / "tables")) for _ in range(2))
    assert store.versions() == [] and _names(store.read("facts", SCHEMA)) == []
    with store.transaction():
        store.write(_rows(spark, "a"), "bronze", partition_by=("turbine_id",), mode="append")
        store.write(_rows(spark, "A"), "facts")
        assert _names(store.read("facts")) == ["A"] and not reader.exists("facts")
    assert reader.versions() == [1] and _names(reader.read("facts")) == ["A"]
    with store.transaction():
        store.write(_rows(spark, "b"), "bronze", partition_by=("turbine_id",), mode="append")
        store.write(_rows(spark, "B"), "facts")
    assert _names(reader.read("bronze", SCHEMA)) == ["a", "b"] and _names(reader.read("facts")) == ["B"]
    assert _names(reader.read("bronze", SCHEMA, version=1)) == ["a"] and _names(reader.read("facts", version=1)) == ["A"]
    assert reader.read("bronze", SCHEMA).columns == SCHEMA.fieldNames()


def test_a_stopped_transaction_leaves_the_last_version(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "tables"))
    store.write(_rows(spark, "a"), "facts")
    with pytest.raises(RuntimeError, match="stopped"), store.transaction():
        store.write(_rows(spark, "b"), "facts")
        raise RuntimeError("stopped")
    assert store.versions() == [1] and _names(store.read("facts")) == ["a"]
    with store.transaction():
        pass
    assert store.versions() == [1]


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    first, second = (SnapshotStore(spark, str(tmp_path / "tables")) for _ in range(2))
    with pytest.raises(FileExistsError), first.transaction():
        first.write(_rows(spark, "a"), "facts")
        second.write(_rows(spark, "b"), "facts")
    assert _names(first.read("facts")) == ["b"]
