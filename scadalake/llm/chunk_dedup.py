"""Removes passages that an earlier text holds already.

A passage is repeated if all its words stand in the same order at one earlier
place, so what counts are the windows of ``min_words`` words. Consecutive
windows form a chunk as long as the smallest rolling gear hash in them, their
anchor, is the same one. The words alone decide that: inserted or removed words
shift no chunks but those around them.

Chunks are compared by digest over all texts. At the edges of a passage they
differ, but still have an anchor in common. There the single windows are
compared, which gives the exact ends.

Words are compared as they stand, white space isn't.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scadalake.llm.key_filter import may_hold
from scadalake.llm.text import NOT_WHITE_SPACE, Slab, gather, run_hashes, slabs
from scadalake.storage import Scratch

MIN_WORDS = 50


@dataclass(frozen=True)
class _Chunks:
    """The chunks of a slab: their text, first window, number of windows, and hashes.

    ``begin`` is where the text of each chunk begins among the slab's words.
    """

    hashes: np.ndarray
    text: np.ndarray
    begin: np.ndarray
    first: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - width + size], values[width - size :])


def _chunks(slab: Slab, min_words: int) -> _Chunks:
    words = slab.spans(NOT_WHITE_SPACE)
    hashes = slab.hashes(words.start, words.end)
    if len(words) < min_words:
        nothing = np.empty(0, dtype=np.int64)
        return _Chunks(hashes, nothing, nothing, nothing, nothing, nothing.view(np.uint64), nothing.view(np.uint64))
    # One step of the gear hash shifts the last value left and adds the word's, so n low bits see n words.
    seen = max(1, min(min_words // 2, 32))
    gear, step = hashes.copy(), 1
    while step < seen:
        gear[step:] += gear[:-step] << np.uint64(step)
        step *= 2
    low = gear[seen - 1 :] & np.uint64((1 << seen) - 1)
    # Of equal hashes the first counts.
    ranked = (low << np.uint64(32)) + np.arange(len(low), dtype=np.uint64)
    anchor = (_least(ranked, min_words - seen + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)

    whole = words.text[: len(anchor)] == words.text[min_words - 1 :]
    joined = whole[1:] & whole[:-1] & (anchor[1:] == anchor[:-1])
    first = np.flatnonzero(whole & ~np.append(False, joined))
    last = np.flatnonzero(whole & ~np.append(joined, False))
    text = words.text[first]
    anchors = run_hashes(hashes, anchor[first], anchor[first] + seen)
    return _Chunks(hashes, text, np.searchsorted(words.text, text), first, last - first + 1, anchors, run_hashes(hashes, first, last + min_words))


def chunk_table(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row per chunk: the text's key, the first window, the number of windows, and the hashes of anchor and chunk."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch.column(1)):
                own = _chunks(slab, min_words)
                keys = batch.column(0).take(pa.array(slab.first + own.text))
                places = [pa.array((own.first - own.begin).astype(np.int32)), pa.array(own.size.astype(np.int32))]
                hashes = [pa.array(own.anchor.view(np.int64)), pa.array(own.digest.view(np.int64))]
                yield pa.RecordBatch.from_arrays([keys, *places, *hashes], ["key", "first", "size", "anchor", "digest"])

    schema = f"key {docs.schema[key].dataType.simpleString()}, first int, size int, anchor long, digest long"
    return docs.where(F.col(key).isNotNull()).select(key, F.col(text).cast("string")).mapInArrow(cut, schema)


def _window_table(docs: DataFrame, wanted: DataFrame, key: str, text: str, min_words: int) -> DataFrame:
    """One row per window of the chunks (key, first) in ``wanted``, with its digest."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch.column(1)):
                own = _chunks(slab, min_words)
                lists = batch.column(2).slice(slab.first, slab.count)
                asked = np.repeat(np.arange(slab.count), lists.value_lengths().to_numpy()) << 32 | lists.flatten().to_numpy()
                held = np.isin(own.text << 32 | (own.first - own.begin), asked)
                start, size = own.first[held], own.size[held]
                window = gather(start, size)
                keys = batch.column(0).take(pa.array(slab.first + np.repeat(own.text[held], size)))
                first = pa.array((window - np.repeat(own.begin[held], size)).astype(np.int32))
                digest = pa.array(run_hashes(own.hashes, window, window + min_words).view(np.int64))
                yield pa.RecordBatch.from_arrays([keys, first, digest], ["key", "first", "digest"])

    per_text = wanted.groupBy("key").agg(F.collect_set("first").alias("chunks"))
    read = docs.where(may_hold(per_text.select("key"))(F.col(key))).select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return read.join(per_text, "key").select("key", "text", "chunks").mapInArrow(look_up, f"key {kind}, first int, digest long")


def _later(rows: DataFrame, origins: DataFrame, size: Column, min_words: int) -> DataFrame:
    """The words (key, start, end) of all rows whose digest has an earlier origin.

    Where a passage overlaps its own origin, the origin's words stay.
    """
    repeated = origins.where("times > 1").select("digest", "origin")
    found = rows.where(may_hold(repeated.select("digest"))(F.col("digest"))).join(repeated, "digest").where(F.struct("key", "first") > F.col("origin"))
    behind = F.when(F.col("key") == F.col("origin.key"), F.greatest("first", F.col("origin.first") + min_words)).otherwise(F.col("first"))
    return found.select("key", behind.alias("start"), (F.col("first") + size + (min_words - 1)).alias("end"))


def repeated_passages(docs: DataFrame, scratch: Scratch, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Per text with repeats, the words that belong to passages of at least ``min_words`` words an earlier place holds.

    They come as ``runs`` of (start, end), which may overlap. Of several
    occurrences the one with the smallest key, and within a text the first, is
    the original. Texts without a key have no repeats, and rows that share a
    key count as one text.
    """
    place = F.min(F.struct("key", "first")).alias("origin")
    chunks = scratch.table(chunk_table(docs, key, text, min_words), "chunks")
    anchors = scratch.table(chunks.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor"), "anchors")
    chunks = chunks.where(may_hold(anchors)(F.col("anchor")))
    origins = chunks.groupBy("digest").agg(place, F.count("*").alias("times"), F.first("anchor").alias("anchor"))
    origins = scratch.table(origins, "origins")

    # Different chunks around the same anchor may still have windows in common.
    edges = scratch.table(origins.groupBy("anchor").agg(F.count("*").alias("chunks")).where("chunks > 1").select("anchor"), "edges")
    wanted = origins.where(may_hold(edges)(F.col("anchor"))).join(edges, "anchor", "left_semi").select("origin.*")
    windows = scratch.table(_window_table(docs, wanted, key, text, min_words), "windows")
    first_windows = scratch.table(windows.groupBy("digest").agg(place, F.count("*").alias("times")).where("times > 1"), "first-windows")

    runs = _later(chunks, origins, F.col("size"), min_words).unionByName(_later(windows, first_windows, F.lit(1), min_words))
    return runs.where("start < end").groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("runs"))


def _without_repeats(text: str, runs: pa.ListScalar) -> tuple[str, int]:
    """A text without its repeated passages, and how many words that took."""
    [slab] = slabs(pa.array([text]))
    words = slab.spans(NOT_WHITE_SPACE)
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(steps, np.minimum(runs.values.field("start").to_numpy(), len(words)), 1)
    np.add.at(steps, np.minimum(runs.values.field("end").to_numpy(), len(words)), -1)
    gone = np.cumsum(steps[:-1]) > 0
    if not gone.any():
        return text, 0
    # A passage goes with the white space behind it, the last one of a text with that before it.
    data, opens = text.encode(), np.flatnonzero(~gone & np.append(True, gone[:-1]))
    closes = np.flatnonzero(~gone & np.append(gone[1:], True))
    until = [words.start[k + 1] if k + 1 < len(words) else len(data) for k in closes]
    kept = b"".join(data[words.start[a] if a else 0 : b] for a, b in zip(opens, until))
    return (kept.rstrip() if gone[-1] else kept).decode(), int(gone.sum())


def remove_repeats(docs: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text", removed: str | None = None) -> DataFrame:
    """The same rows and columns with the repeated passages cut out.

    A text that only repeats others becomes empty; null stays null. If
    ``removed`` names a column, it gets the number of words that went.
    """

    @F.arrow_udf("text string, removed long")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = [_without_repeats(own.as_py(), run) if own.is_valid and run.is_valid else (own.as_py(), 0) for own, run in zip(texts, runs)]
        kept, gone = zip(*rows) if rows else ((), ())
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(gone, pa.int64())], ["text", "removed"])

    touched = may_hold(passages.select("key"))(F.col(key))
    plain = docs.where(~F.coalesce(touched, F.lit(False)))
    if removed:
        plain = plain.withColumn(removed, F.lit(0).cast("long"))
    docs = docs.alias("docs")
    joined = docs.where(touched).join(passages.alias("passages"), F.col(f"docs.{key}") == F.col("passages.key"), "left")
    cleaned = joined.select("docs.*", cut.asNondeterministic()(F.col(f"docs.{text}").cast("string"), F.col("passages.runs")).alias("_without_repeats"))
    columns = [F.col("_without_repeats.text").alias(name) if name == text else F.col(name) for name in docs.columns]
    return plain.unionByName(cleaned.select(*columns, *([F.col("_without_repeats.removed").alias(removed)] if removed else [])))
