"""Mixes the sources of a corpus to target weights.

A source's target is the number of words that the mix should take from it.
Within each source the documents stand in a random order that depends on nothing
but their keys and texts. The mix goes through that order until the target is
reached: it takes documents whole, the last one in part, and starts again from
the top, up to ``max_epochs`` times, if the source is smaller than its target.

Documents are sorted by ranges of (source, random key), so a source of any size is
spread over many tasks. Places in the order come from prefix sums: one sum for
each range, and a running sum within it.

Null sources form a source of their own, the last one. Null texts and texts
without words have size 0 and are taken 0 words of. Repeated rows stand next to
each other and count each. An empty table gives an empty mix.
"""

from __future__ import annotations

import re
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scadalake.storage import Scratch

MAX_EPOCHS = 3
WHITE_SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """The number of words between white space; 0 for null."""
    # Each word becomes its first character, and white space goes.
    firsts = F.regexp_replace(text, rf"([^{WHITE_SPACE}])[^{WHITE_SPACE}]*|[{WHITE_SPACE}]+", "$1")
    return F.coalesce(F.char_length(firsts), F.lit(0)).cast("long")


def running_sums(df: DataFrame, group: str, order: str, values: list[str], scratch: Scratch) -> DataFrame:
    """The rows of a stored table, each with the sums of its group's values up to and including its own.

    The sums are called ``<value>_until``. Rows are ordered by ``order``, rows
    that are equal in it by the values. No task holds a whole group.
    """
    ranges = df.repartitionByRange(group, order, *values).withColumn("__range", F.spark_partition_id())
    ranges = scratch.table(ranges, "ranges")
    totals = ranges.groupBy(group, "__range").agg(*[F.sum(v).alias(f"__{v}") for v in values])
    # One row for each range that a group touches.
    earlier = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(F.col(group).alias("__group"), F.col("__range").alias("__own"), *[F.coalesce(F.sum(f"__{v}").over(earlier), F.lit(0)).alias(f"__{v}") for v in values])
    before = scratch.table(before, "range-totals")
    inside = Window.partitionBy(group, "__range").orderBy(order, *values).rowsBetween(Window.unboundedPreceding, 0)
    sums = ranges.withColumns({f"{v}_until": F.sum(v).over(inside) for v in values})
    sums = sums.join(before, sums[group].eqNullSafe(before["__group"]) & (sums["__range"] == before["__own"]))
    return sums.select(*df.columns, *[(F.col(f"{v}_until") + F.col(f"__{v}")).alias(f"{v}_until") for v in values])


def targets(sources: DataFrame, scratch: Scratch, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to sources with their ``source_size`` and ``weight``.

    The targets share the size of all sources by weight. None is greater than
    ``max_epochs`` times its source's size; what that leaves over is shared by
    weight among the other sources.
    """
    limits = sources.withColumns({"__all": F.lit(0), "__limit": max_epochs * F.col("source_size"), "__limit_by_weight": max_epochs * F.col("source_size") / F.col("weight")})
    limits = running_sums(limits, "__all", "__limit_by_weight", ["__limit", "weight"], scratch)
    limits = scratch.table(limits, "limits")
    size, weight = limits.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0))).first()
    # Sources reach their limit in this order, as long as an equal share for each weight exceeds it.
    left, open_weight = size - (F.col("__limit_until") - F.col("__limit")), weight - (F.col("weight_until") - F.col("weight"))
    full = F.col("__limit_by_weight") * open_weight <= left
    at_limit, weight_at_limit = limits.where(full).agg(F.coalesce(F.sum("__limit"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0))).first()
    share = (size - at_limit) / (weight - weight_at_limit) if size and weight > weight_at_limit else 0
    target = F.least(F.col("__limit").cast("double"), F.col("weight") * F.lit(float(share)))
    return limits.withColumn("target", F.when(full, F.col("__limit").cast("double")).otherwise(target)).select(*sources.columns, "target")


def rotating_weights(sources: DataFrame, scratch: Scratch, weights: int = 3) -> DataFrame:
    """Add ``weight``: 1, 2, ... ``weights``, and again from 1, to the sources by name, the null source last."""
    # Names are compared byte by byte, which is their order by code point.
    named = sources.withColumns({"__all": F.lit(0), "__one": F.lit(1), "__name": F.struct(F.col("source").isNull(), "source")})
    placed = running_sums(named, "__all", "__name", ["__one"], scratch)
    return placed.select(*sources.columns, (F.pmod(F.col("__one_until") - 1, F.lit(weights)) + 1).alias("weight"))


def mix(docs: DataFrame, scratch: Scratch, weights: DataFrame | None = None, key: str = "doc_id", text: str = "text", source: str = "source", max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """One row per document: key, source, size, source_size, target and ``taken``.

    ``taken`` is the number of words that the mix takes of the document: its size
    for each whole epoch, and the words up to the source's target in the last.
    ``weights`` holds the positive ``weight`` of each ``source``; sources without
    one are left out of the mix. None gives ``rotating_weights``.
    """
    words = docs.select(
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("__random"),
    )
    placed = running_sums(scratch.table(words, "sizes"), "source", "__random", ["size"], scratch)
    placed = scratch.table(placed, "places")
    sources = scratch.table(placed.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    if weights is None:
        sources = rotating_weights(sources, scratch)
    else:
        given = weights.select(F.col("source").alias("__source"), "weight")
        sources = sources.join(given, sources["source"].eqNullSafe(given["__source"])).drop("__source")
    budgets = scratch.table(targets(sources, scratch, max_epochs).withColumnRenamed("source", "__source"), "targets")
    budget = F.floor("target")
    epochs = F.coalesce(F.floor(budget / F.nullif("source_size", F.lit(0))), F.lit(0))
    rest = budget - epochs * F.col("source_size")
    last = F.greatest(F.lit(0), F.least("size", rest - (F.col("size_until") - F.col("size"))))
    mixed = placed.join(budgets, placed["source"].eqNullSafe(budgets["__source"]))
    return mixed.select("key", "source", "size", "source_size", "target", (epochs * F.col("size") + last).cast("long").alias("taken"))


@F.pandas_udf(T.StringType())
def _first_words(texts: pd.Series, words: pd.Series) -> pd.Series:
    word = re.compile(rf"[^{WHITE_SPACE}]+")

    def cut(text: str, count: int) -> str:
        return text[: next(islice(word.finditer(text), count - 1, None)).end()]

    return pd.Series([cut(text, count) for text, count in zip(texts, words)])


def mixed_texts(docs: DataFrame, mixed: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents of the mix, once for each epoch, the last time cut after the words taken.

    ``docs`` must have unique keys. ``epoch`` counts from 0; an existing column of that name is replaced.
    """
    own = mixed.where(F.col("taken") > 0).select(F.col("key").alias("__key"), F.col("size").alias("__size"), F.col("taken").alias("__taken"))
    last = F.ceil(F.col("__taken") / F.col("__size")) - 1
    repeated = docs.drop("epoch").join(own, F.col(key) == F.col("__key")).withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    words = F.least("__size", F.col("__taken") - F.col("epoch") * F.col("__size"))
    cut = F.when(words == F.col("__size"), F.col(text)).otherwise(_first_words(F.col(text), words))
    return repeated.withColumn(text, cut).drop("__key", "__size", "__taken")
