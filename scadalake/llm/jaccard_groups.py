"""Groups of texts whose word shingles are nearly the same sets.

Two texts are linked if the Jaccard similarity of their shingle sets reaches a
threshold. The join is exact up to 64-bit hashes:

1. Texts with equal sets are one set from then on.
2. Each set is sorted from rare to frequent shingles. Similar sets share one of
   their first shingles (the prefix), so only those are compared.
3. Sets with the same prefix and size form one group. Groups meet where they
   share a prefix shingle, if their sizes and the shingle's places still allow
   the threshold.
4. Each set is compared with one central set among those it meets first.
   Afterwards only sets that aren't connected yet are compared, each pair of
   them, so a large family of copies costs little and no connection is lost.

The order of the shingles decides only how much work there is, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scadalake.llm.components import connected_components
from scadalake.llm.key_filter import may_hold, without
from scadalake.llm.text import NOT_WHITE_SPACE, Slab, counts, gather, mix, slabs, windows
from scadalake.storage import Scratch

# No more shingles than this can each make up 1 / MOST_FREQUENT of all occurrences.
MOST_FREQUENT = 4_000_000
_PARTS = 256
_PAIRS_AT_ONCE = 500


def shingle_sets(slab: Slab, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted by text and hash.

    A text of fewer words than a shingle has one that holds them all; a text
    without words has none.
    """
    slab = slab.lower()
    words = slab.spans(NOT_WHITE_SPACE)
    hashes = slab.hashes(words.start, words.end)
    grams, first = windows(hashes, words.text, size)
    per_text = counts(words.text, slab.count)
    short = np.flatnonzero((per_text > 0) & (per_text < size))
    begins = (np.cumsum(per_text) - per_text)[short]
    whole = np.array([mix(np.cumsum(mix(hashes[a : a + n]) * np.uint64(n))[-1:])[0] if n > 1 else hashes[a] for a, n in zip(begins, per_text[short])], dtype=np.uint64)
    text = np.concatenate([words.text[first], short])
    grams = np.concatenate([grams, whole])
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], text[new]


def frequent_shingles(docs: DataFrame, text: str, size: int, scratch: Scratch) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that many texts hold, sorted by hash, with how many do.

    A shingle counts as frequent if it makes up 1 / MOST_FREQUENT of all
    occurrences. Each piece of the input reports those that reach that share
    within it, and what is frequent overall does so somewhere.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [shingle_sets(slab, size)[0] for slab in slabs(batch.column(0))]
            grams, times = np.unique(np.concatenate(held), return_counts=True) if held else (np.empty(0, np.uint64), np.empty(0, np.int64))
            total = int(times.sum())
            often = times >= max(2, total / MOST_FREQUENT)
            rows = np.append(grams[often].view(np.int64), 0), np.append(times[often], 0), np.append(np.zeros(often.sum(), np.int64), total)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows], ["gram", "times", "total"])

    reported = scratch.table(docs.select(F.col(text).cast("string")).mapInArrow(report, "gram long, times long, total long"), "frequent")
    per_gram = reported.groupBy("gram").agg(F.sum("times").alias("times"), F.sum("total").alias("total"))
    every = per_gram.agg(F.sum("total").alias("total"))
    limit = F.greatest(F.lit(20), F.col("every.total") / MOST_FREQUENT)
    rows = per_gram.alias("own").join(F.broadcast(every.alias("every")), F.col("own.times") >= limit).select("gram", "times").toArrow()
    grams, times = (rows.column(name).to_numpy() for name in ("gram", "times"))
    order = np.argsort(grams.view(np.uint64))
    return grams.view(np.uint64)[order], times[order]


def _prefix_sizes(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many first shingles of a set any similar set must share one of."""
    return sizes + (-percent * sizes) // 100 + 1


def set_table(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray], key: str, text: str, size: int, percent: int) -> DataFrame:
    """One row per text: key, set size, digests of set and prefix, the prefix, and shingle counts by part of the hash range."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch.column(1)):
                grams, owner = shingle_sets(slab, size)
                sizes = counts(owner, slab.count)
                ends = np.cumsum(sizes)
                sums = [np.concatenate([[0], np.cumsum(mix(grams + np.uint64(salt)), dtype=np.uint64)]).astype(np.uint64) for salt in (1, 2)]
                digest = [(own[ends] - own[ends - sizes]).view(np.int64) for own in sums]
                often = np.zeros(len(grams), dtype=np.int64)
                if len(frequent[0]):
                    at = np.searchsorted(frequent[0], grams).clip(max=len(frequent[0]) - 1)
                    often = np.where(frequent[0][at] == grams, frequent[1][at], 0)
                order = np.lexsort((grams, often, owner))
                prefix = np.where(sizes > 0, _prefix_sizes(sizes, percent), 0)
                first = grams[order][gather(ends - sizes, prefix)].view(np.int64)
                offsets = pa.array(np.concatenate([[0], np.cumsum(prefix)]).astype(np.int32))
                starts = np.concatenate([[0], np.cumsum(mix(first.view(np.uint64)), dtype=np.uint64)]).astype(np.uint64)[np.concatenate([[0], np.cumsum(prefix)])]
                part = (grams >> np.uint64(56)).astype(np.int64)
                parts = np.bincount(owner * _PARTS + part, minlength=slab.count * _PARTS).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(slab.first, slab.count),
                        pa.array(sizes),
                        *(pa.array(own) for own in digest),
                        pa.array((starts[1:] - starts[:-1]).view(np.int64)),
                        pa.ListArray.from_arrays(offsets, pa.array(first)),
                        pa.ListArray.from_arrays(pa.array(np.arange(slab.count + 1, dtype=np.int32) * _PARTS), pa.array(parts)),
                    ],
                    ["key", "size", "digest", "digest2", "start", "prefix", "parts"],
                )

    schema = f"key {docs.schema[key].dataType.simpleString()}, size long, digest long, digest2 long, start long, prefix array<long>, parts array<int>"
    return docs.select(key, F.col(text).cast("string")).mapInArrow(describe, schema)


def _needed(a: str, b: str, percent: int):
    """The least overlap of two similar sets of the given sizes."""
    return F.ceil(F.lit(percent) * (F.col(a) + F.col(b)) / (100 + percent))


def _may_match(a: str, b: str, percent: int):
    """Whether two sets that first meet at a shingle can still reach the threshold."""
    sizes = (100 * F.col(f"{a}.size") >= percent * F.col(f"{b}.size")) & (100 * F.col(f"{b}.size") >= percent * F.col(f"{a}.size"))
    rest = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
    return sizes & (rest >= _needed(f"{a}.size", f"{b}.size", percent))


def _sets_of(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted shingles of each text."""
    result = []
    for slab in slabs(texts):
        grams, owner = shingle_sets(slab, size)
        result += np.split(grams, np.cumsum(counts(owner, slab.count))[:-1])
    return result


class _Verifier:
    """Tells which candidate pairs reach the threshold, from the texts themselves."""

    def __init__(self, docs: DataFrame, sets: DataFrame, key: str, text: str, size: int, percent: int, scratch: Scratch):
        self.docs = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
        self.sets, self.size, self.percent, self.scratch = sets.select("key", "size", "parts"), size, percent, scratch

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sets are similar."""
        pairs = self.scratch.table(pairs.distinct(), "pairs")
        pairs = self.scratch.table(self._plausible(pairs), "plausible")
        size, percent = self.size, self.percent

        @F.arrow_udf("boolean")
        def similar(first: pa.Array, second: pa.Array) -> pa.Array:
            result = []
            for row in range(0, len(first), _PAIRS_AT_ONCE):
                # Many pairs have the same first text: its set is built once.
                hubs = first.slice(row, _PAIRS_AT_ONCE).dictionary_encode()
                known = _sets_of(hubs.dictionary, size)
                for hub, b in zip(hubs.indices.to_pylist(), _sets_of(second.slice(row, _PAIRS_AT_ONCE), size)):
                    a = known[hub]
                    at = np.searchsorted(a, b).clip(max=len(a) - 1)
                    shared = int((a[at] == b).sum())
                    result.append(100 * shared >= percent * (len(a) + len(b) - shared))
            return pa.array(result, pa.bool_())

        both = self._with(self._with(pairs, self.docs, "b"), self.docs, "a")
        return self.scratch.table(both.where(similar("text_a", "text_b")).select("a", "b"), "similar")

    def _with(self, pairs: DataFrame, table: DataFrame, side: str) -> DataFrame:
        """Add a table's columns for one side of the pairs; only rows that some pair may need are shuffled."""
        needed = table.where(may_hold(pairs.select(side).distinct())(F.col("key")))
        return pairs.join(needed.select(*(F.col(name).alias(side if name == "key" else f"{name}_{side}") for name in table.columns)), side)

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        """Drop pairs that share too little, judging by how many shingles both have in each part of the hash range."""

        @F.arrow_udf("long")
        def most_shared(first: pa.Array, second: pa.Array) -> pa.Array:
            a, b = (pc.list_flatten(x).to_numpy(zero_copy_only=False).reshape(-1, _PARTS) for x in (first, second))
            return pa.array(np.minimum(a, b).sum(axis=1, dtype=np.int64))

        both = self._with(self._with(pairs, self.sets, "b"), self.sets, "a")
        return both.where(most_shared("parts_a", "parts_b") >= _needed("size_a", "size_b", self.percent)).select("a", "b")


def similar_groups(docs: DataFrame, scratch: Scratch, key: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85) -> DataFrame:
    """Per text: key, number of distinct shingles, and the smallest key it is connected to.

    Null and empty texts have no shingles and are connected to nothing but
    themselves. Keys must be unique; texts without one are left out.
    """
    docs = docs.where(F.col(key).isNotNull())
    frequent = frequent_shingles(docs, text, size, scratch)
    texts = scratch.table(set_table(docs, frequent, key, text, size, percent), "sets")
    full = texts.where("size > 0")
    same = ["size", "digest", "digest2"]
    copies = scratch.table(full.groupBy(*same).agg(F.min("key").alias("key"), F.first("start").alias("start")), "copies")
    groups = copies.groupBy("size", "start").agg(F.min("key").alias("leader"))
    members = scratch.table(copies.join(groups, ["size", "start"]).select("key", "leader"), "members")
    # Each group enters with its leader. A second member makes it meet itself, if it has one.
    seconds = members.where("key <> leader").groupBy("leader").agg(F.min("key").alias("key"))
    entering = members.where("key = leader").select("key").unionByName(seconds.select("key"))
    absent = scratch.table(full.select("key").join(entering, "key", "left_anti"), "absent")
    entries = without(full.select("key", "size", "prefix"), "key", absent).select("key", "size", F.posexplode("prefix").alias("place", "gram"))
    # Sets of very different size can't be similar, so each size class has a first comparison of its own.
    size_class = F.floor(F.log(F.col("size").cast("double")) / float(-np.log(percent / 100)))
    first = F.min(F.struct("place", "key", "size")).over(Window.partitionBy("gram", size_class))
    meeting = entries.withColumn("others", F.count("*").over(Window.partitionBy("gram"))).where("others > 1").withColumn("hub", first)
    meeting = scratch.table(meeting.drop("others"), "meetings")

    verifier = _Verifier(docs, full, key, text, size, percent, scratch)
    hubs = meeting.alias("x").where("hub.key <> key").where(_may_match("x", "hub", percent))
    links = verifier.links(
        hubs.groupBy(F.col("key").alias("b")).agg(F.mode("hub.key", True).alias("a")).select("a", "b").unionByName(
            members.where("key <> leader").select(F.col("leader").alias("a"), F.col("key").alias("b"))
        )
    )
    components = scratch.table(connected_components(links, scratch), "components")
    links = links.unionByName(verifier.links(_unconnected(meeting, members, components, percent)))
    components = connected_components(links, scratch)

    found = copies.join(components, F.col("key") == F.col("node"), "left").select(*same, F.coalesce("component", "key").alias("component"))
    return texts.select("key", *same).join(found, same, "left").select("key", "size", F.coalesce("component", "key").alias("component"))


def _unconnected(meeting: DataFrame, members: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Every pair of sets that meet at a shingle but aren't connected yet."""
    labelled = members.join(components, F.col("key") == F.col("node"), "left").select("leader", "key", F.coalesce("component", "key").alias("component"))
    entries = meeting.select("gram", "place", "size", F.col("key").alias("leader")).join(labelled, "leader")
    several = entries.groupBy("gram").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    entries = entries.join(several.select("gram"), "gram", "left_semi")
    x, y = entries.alias("x"), entries.alias("y")
    apart = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") < F.col("y.component"))
    return x.join(y, apart & _may_match("x", "y", percent)).select(F.col("x.key").alias("a"), F.col("y.key").alias("b"))
