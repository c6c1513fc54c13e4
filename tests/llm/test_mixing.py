"""Mixing sources to target weights."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scadalake import storage
from scadalake.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, epoch string"


def _docs(spark, sizes):
    """Documents of numbered words, given as (source, size)."""
    rows = [(i, None if size is None else " \n".join(f"{i}w{j}" for j in range(size)) + " ", source, "x", "x") for i, (source, size) in enumerate(sizes)]
    return spark.createDataFrame(rows, SCHEMA)


def _mix(spark, docs, **options):
    with storage.scratch(spark) as scratch:
        return storage.materialize(mixing.mix(docs, scratch, **options), "mix")


@pytest.fixture(scope="module")
def docs(spark):
    # One source holds most documents, one a single very long one.
    sizes = [("a", 7)] * 300 + [("b", 11)] * 20 + [(None, 3)] * 30 + [("c", 5000), ("c", 0), ("c", None), ("d", None)]
    return _docs(spark, sizes).repartition(6)


def test_sources_meet_their_targets(spark, docs):
    mixed = _mix(spark, docs)
    by_source = mixed.groupBy("source").agg(F.max("source_size"), F.max("target"), F.sum("taken"), F.count("*"))
    found = {row[0]: tuple(row[1:]) for row in by_source.collect()}
    # Weights 1, 2, 3, 1, 2 for a to d and null. b, d and null stop at three times their size.
    rest = 7410 - 660 - 270
    assert found["a"] == (2100, pytest.approx(rest / 4), rest // 4, 300)
    assert found["c"] == (5000, pytest.approx(rest * 3 / 4), rest * 3 // 4, 3)
    assert (found["b"], found["d"], found[None]) == ((220, 660, 660, 20), (0, 0, 0, 1), (90, 270, 270, 30))
    assert mixed.where("taken > 3 * size or taken < 0").count() == 0


def test_reruns_and_other_partitions_agree(spark, docs):
    first = {(row.key, row.taken) for row in _mix(spark, docs).collect()}
    assert {(row.key, row.taken) for row in _mix(spark, docs.repartition(2)).collect()} == first
    assert {(row.key, row.taken) for row in _mix(spark, docs, seed=1).collect()} != first


def test_texts_repeat_and_end_at_the_target(spark, docs):
    weights = spark.createDataFrame([("a", 1), ("b", 3)], "source string, weight int")
    mixed = _mix(spark, docs, weights=weights)
    texts = mixing.mixed_texts(docs, mixed)
    assert set(texts.columns) == set(docs.columns)
    words = texts.groupBy("doc_id").agg(F.sum(mixing.word_count(F.col("text"))).alias("words"))
    assert {tuple(row) for row in words.collect()} == {(row.key, row.taken) for row in mixed.where("taken > 0").collect()}
    assert {row.source for row in mixed.select("source").distinct().collect()} == {"a", "b"}


def test_sizes_count_words_between_white_space(spark):
    texts = [None, "", " \t\n\v\f\r", "a", " a  b c\n", "\N{GRINNING FACE}x \N{GRINNING FACE}"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [row[0] for row in rows.select(mixing.word_count(F.col("text"))).collect()] == [0, 0, 0, 1, 2, 2]


def test_repeated_rows_and_empty_tables(spark):
    assert _mix(spark, _docs(spark, [])).count() == 0
    repeated = _docs(spark, [("a", 4)]).union(_docs(spark, [("a", 4)]))
    assert [row.taken for row in _mix(spark, repeated).collect()] == [4, 4]
    assert [row.taken for row in _mix(spark, _docs(spark, [("a", 0), (None, None)])).collect()] == [0, 0]
