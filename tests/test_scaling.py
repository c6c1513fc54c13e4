"""Work that must not outgrow its tasks, files or passes, on small made-up readings."""

from __future__ import annotations
from pyspark.sql.types import StructType

from scadalake.operators import  quantiles, slots
from scadalake.sources.tables import TableStore
from tests.test_rules import readings


def test_a_timestamp_is_matched_once_for_its_slot(spark, capsys):
    slots.with_slot(readings(spark, [("2024-01-01 10:00:00", 1, 1.0, 1.0, 1.0)])).explain()
    assert 1 <= capsys.readouterr().out.lower().count("regexp_extract") <= 2


def test_quartiles_of_speeds_need_one_pass(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_resolve_by_values", None)
    monkeypatch.setattr(quantiles, "_refine", None)
    speeds = spark.range(200).selectExpr("id / 10 AS speed")
    assert quantiles.exact_quantiles(speeds, "speed").values == (4.9, 14.9)


def test_quartiles_of_directions_need_one_pass(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_resolve_by_values", None)
    monkeypatch.setattr(quantiles, "_refine", None)
    directions = spark.range(3600).selectExpr("id / 10 AS direction")
    assert quantiles.exact_quantiles(directions, "direction").values == (89.9, 269.9)


def test_partitions_are_listed_by_few_tasks(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(40).selectExpr("id", "id AS part"), "parts", partition_by=("part",))
    context = spark.sparkContext
    context.setJobGroup("listing", "read a table of many partitions")
    try:
        assert store.read("parts", StructType().add("id", "long")).count() == 40
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) <= 4 * context.defaultParallelism
