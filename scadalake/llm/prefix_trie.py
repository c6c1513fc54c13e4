"""Prefix tree of conversations: the first turns that they have in common.

A node is a sequence of first turns. Conversations are stored as paths, with one
fixed-size entry per turn (a digest of role and text, and the text's length).
Equal paths are merged, sorted and cut into shards of limited size, so that paths
with a common prefix lie together, and a prefix that very many share just spans
several shards. Each shard packs its paths into a double-array trie over its own
turn ids and adds up its nodes. Nodes that go on in the next shard are known from
the paths on either side of the border; their sums are merged afterwards.

Turns are ordered by ``turn``, null first, then by role and text. Null roles and
texts count as empty ones, repeated rows as repeated turns. A conversation is held
by one task, at 24 bytes a turn. An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scadalake.storage import Scratch

# A path entry: the digest of the turn, then the number of characters of its text.
_DIGEST_BYTES = 16
_ENTRY_BYTES = _DIGEST_BYTES + 8
_SHARD_BYTES = 8_000_000

# What a row of a shard stands for: its own path, or the last one before it or the first one after it.
_OWN, _BEFORE, _AFTER = 0, 1, 2

_NODE_FIELDS = "node binary, parent binary, depth long, first_key long, n_convs long, n_children long, n_leaves long, saved_chars long"
_SUMMED = ("n_convs", "n_children", "n_leaves", "saved_chars")


def _digest(value: Column) -> Column:
    return F.unhex(F.md5(value))


def conversation_paths(turns: DataFrame, keys: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """One row per conversation: its key (a whole number), path and ``node``, the node where it ends.

    ``turns`` has the columns key, ``turn``, ``role`` and ``text``; others are
    ignored. ``keys`` may name conversations that have no turns.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # The role's length keeps role and text apart.
    own = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    entry = F.unhex(F.concat(own, F.lpad(F.hex(F.char_length(text)), 2 * (_ENTRY_BYTES - _DIGEST_BYTES), "0")))
    rows = turns.select(F.col(key).cast("long").alias("key"), F.struct("turn", role.alias("role"), entry.alias("entry")).alias("turn"))
    if keys is not None:
        rows = rows.unionByName(keys.select(F.col(key).cast("long").alias("key")), allowMissingColumns=True)
    grouped = rows.groupBy("key").agg(F.transform(F.array_sort(F.collect_list("turn")), lambda x: x.entry).alias("entries"))
    root = _digest(F.lit(""))
    node = F.aggregate("entries", root, lambda node, entry: _digest(F.concat(node, entry)))
    path = F.unhex(F.array_join(F.transform("entries", F.hex), ""))
    return grouped.select("key", path.alias("path"), node.alias("node"))


class DoubleArray:
    """A trie in two arrays: the child of slot s by id i lies at ``base[s] + i`` if ``check`` there names s.

    Slot 0 is the root. ``check`` is -1 where a slot is free.
    """

    def __init__(self, size: int):
        self.base = np.zeros(size, dtype=np.int64)
        self.check = np.full(size, -1, dtype=np.int64)
        self.check[0] = 0
        self._free_from = 1

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, dtype=np.int64))
            self.check = np.append(self.check, np.full(more, -1, dtype=np.int64))

    def _free(self, count: int, start: int) -> np.ndarray:
        """The first ``count`` free slots from ``start`` on."""
        end = start + 2 * count
        while True:
            self._reserve(end)
            free = np.flatnonzero(self.check[start:end] < 0)
            if len(free) >= count:
                return free[:count] + start
            end += 2 * count + (end - start)

    def add(self, slots: np.ndarray, ids: np.ndarray) -> None:
        """Give the slots their children, as distinct pairs sorted by slot and id."""
        heads = np.flatnonzero(np.append(True, slots[1:] != slots[:-1]))
        sizes = np.diff(np.append(heads, len(slots)))
        for head, size in zip(heads[sizes > 1], sizes[sizes > 1]):
            self._place(slots[head], ids[head : head + size])
        single = heads[sizes == 1]
        if len(single):
            free = self._free(len(single), self._free_from)
            self.base[slots[single]] = free - ids[single]
            self.check[free] = slots[single]
            self._free_from = int(free[-1]) + 1

    def _place(self, slot: int, ids: np.ndarray) -> None:
        """Find the first base at which the places of all ids are free."""
        start, tried = self._free_from, 16
        while True:
            candidates = self._free(tried, start) - ids[0]
            self._reserve(int(candidates[-1] + ids[-1]) + 1)
            fits = np.ones(len(candidates), dtype=bool)
            for one in ids[1:]:
                fits &= self.check[candidates + one] < 0
                if not fits.any():
                    break
            if fits.any():
                base = candidates[np.argmax(fits)]
                self.base[slot] = base
                self.check[base + ids] = slot
                return
            start, tried = int(candidates[-1] + ids[0]) + 1, 4 * tried

    def child(self, slots: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The slots reached from ``slots`` by turn ids that they have."""
        return self.base[slots] + ids



def _turn_ids(digests: np.ndarray) -> np.ndarray:
    """Numbers from 0 on, the same for equal digests, in the order in which they first occur."""
    halves = digests.view(">u8").astype(np.uint64)
    order = np.lexsort((halves[:, 1], halves[:, 0]))
    new = np.append(True, (halves[order][1:] != halves[order][:-1]).any(axis=1))[: len(order)]
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(new) - 1
    first = np.full(int(new.sum()), len(order), dtype=np.int64)
    np.minimum.at(first, group, np.arange(len(order)))
    number = np.empty(len(first), dtype=np.int64)
    number[np.argsort(first)] = np.arange(len(first))
    return number[group]


class _Shard:
    """The paths of a shard as arrays: path i has the entries begins[i] to begins[i] + lengths[i]."""

    def __init__(self, shard: pa.Table):
        self.kind, self.keys, self.convs = (shard[c].to_numpy() for c in ("kind", "first_key", "n_convs"))
        encoded = shard["path"].to_pylist()
        self.lengths = np.array([len(path) for path in encoded], dtype=np.int64) // _ENTRY_BYTES
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.entries = np.frombuffer(b"".join(encoded), dtype=np.uint8).reshape(-1, _ENTRY_BYTES)
        self.chars = np.ascontiguousarray(self.entries[:, _DIGEST_BYTES:]).view(">i8").ravel().astype(np.int64)
        self.ids = _turn_ids(np.ascontiguousarray(self.entries[:, :_DIGEST_BYTES]))

    def depths(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from 1 on, the paths that reach it and their entries there."""
        paths = np.arange(len(self.lengths))
        for depth in range(int(self.lengths.max(initial=0))):
            paths = paths[self.lengths[paths] > depth]
            yield paths, self.begins[paths] + depth

    def pack(self) -> DoubleArray:
        """All paths in a trie."""
        trie = DoubleArray(2 * len(self.entries) + 2)
        at = np.zeros(len(self.lengths), dtype=np.int64)
        for paths, entries in self.depths():
            pairs = np.unique(np.stack([at[paths], self.ids[entries]], axis=1), axis=0)
            trie.add(pairs[:, 0], pairs[:, 1])
            at[paths] = trie.child(at[paths], self.ids[entries])
        return trie


def _shard_nodes(table: pa.Table) -> pa.Table:
    """The nodes on the own paths of a shard, each with what the shard adds to its sums."""
    shard = _Shard(table)
    trie = shard.pack()
    size = len(trie.check)
    convs, chars, depth, children = (np.zeros(size, dtype=np.int64) for _ in range(4))
    first = np.full(size, np.iinfo(np.int64).max)
    held = np.zeros((3, size), dtype=bool)
    names = np.zeros((size, _DIGEST_BYTES), dtype=np.uint8)
    names[0] = np.frombuffer(hashlib.md5(b"").digest(), dtype=np.uint8)

    def visit(slots: np.ndarray, paths: np.ndarray) -> None:
        held[shard.kind[paths], slots] = True
        own = shard.kind[paths] == _OWN
        np.add.at(convs, slots[own], shard.convs[paths[own]])
        np.minimum.at(first, slots[own], shard.keys[paths[own]])

    at = np.zeros(len(shard.lengths), dtype=np.int64)
    visit(at, np.arange(len(at)))
    levels = []
    for paths, entries in shard.depths():
        at[paths] = trie.child(at[paths], shard.ids[entries])
        visit(at[paths], paths)
        slots, one = np.unique(at[paths], return_index=True)
        levels.append(slots)
        chars[slots], depth[slots] = shard.chars[entries[one]], len(levels)
        steps = np.concatenate([names[trie.check[slots]], shard.entries[entries[one]]], axis=1)
        names[slots] = np.frombuffer(b"".join(hashlib.md5(step).digest() for step in steps), dtype=np.uint8).reshape(-1, _DIGEST_BYTES)

    own, shared = held[_OWN], held[_BEFORE] | held[_AFTER]
    # A node counts in the first shard that holds it.
    counted = own & ~held[_BEFORE]
    saved, leaves = (convs - counted) * chars, own.astype(np.int64)
    for slots in levels:
        leaves[trie.check[slots]] = 0
        np.add.at(children, trie.check[slots], counted[slots])
    for slots in reversed(levels):
        np.add.at(saved, trie.check[slots], saved[slots])
        np.add.at(leaves, trie.check[slots], leaves[slots])

    nodes = np.flatnonzero(own)
    parents = trie.check[nodes]
    ids = [pa.array([name.tobytes() for name in names[slots]], pa.binary()) for slots in (nodes, parents)]
    columns = {
        "node": ids[0],
        "parent": pa.array(ids[1].to_pylist(), pa.binary(), mask=nodes == 0),
        "depth": depth[nodes],
        "first_key": first[nodes],
        "n_convs": convs[nodes],
        "n_children": children[nodes],
        "n_leaves": leaves[nodes],
        "saved_chars": saved[nodes],
        "shared": shared[nodes],
        "parent_first_key": pa.array(first[parents], mask=shared[parents] | (nodes == 0)),
    }
    return pa.table(columns)


def prefix_nodes(paths: DataFrame, scratch: Scratch) -> DataFrame:
    """All nodes of the tree of stored ``conversation_paths``.

    Columns: ``node`` and ``parent`` (ids; the root has no parent), ``depth``,
    ``first_key`` (smallest key of the conversations that begin so), ``n_convs``
    (their number), ``n_children``, ``n_leaves`` (childless nodes of the subtree),
    ``saved_chars`` (characters of the subtree's turns that needn't be stored or
    read again if each node is kept once) and ``parent_first_key``.
    """
    distinct = paths.groupBy("node").agg(F.first("path").alias("path"), F.min("key").alias("first_key"), F.count(F.lit(1)).alias("n_convs"))
    distinct = scratch.table(distinct.drop("node"), "distinct-paths")
    shards = 1 + (distinct.agg(F.sum(F.octet_length("path"))).first()[0] or 0) // _SHARD_BYTES
    sharded = scratch.table(distinct.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()), "path-shards")

    # One row for each shard.
    borders = sharded.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    in_order = Window.orderBy("shard")
    borders = scratch.table(borders.select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after")), "shard-borders")
    rows = sharded.withColumn("kind", F.lit(_OWN))
    for kind, path in ((_BEFORE, "before"), (_AFTER, "after")):
        neighbours = borders.where(F.col(path).isNotNull())
        rows = rows.unionByName(neighbours.select(F.col(path).alias("path"), F.lit(0).cast("long").alias("first_key"), F.lit(0).cast("long").alias("n_convs"), "shard", F.lit(kind).alias("kind")))
    nodes = scratch.table(rows.groupBy("shard").applyInArrow(_shard_nodes, f"{_NODE_FIELDS}, shared boolean, parent_first_key long"), "shard-nodes")

    merged = nodes.where("shared").groupBy("node", "parent", "depth").agg(F.min("first_key").alias("first_key"), *[F.sum(c).alias(c) for c in _SUMMED])
    merged = scratch.table(merged, "shared-nodes")
    whole = nodes.where(~F.col("shared")).drop("shared").unionByName(merged, allowMissingColumns=True)
    parents = merged.select(F.col("node").alias("parent"), F.col("first_key").alias("__first"))
    return whole.join(parents, "parent", "left").select(*nodes.columns[:8], F.coalesce("parent_first_key", "__first").alias("parent_first_key"))


def key_list_digests(paths: DataFrame) -> DataFrame:
    """Per node where conversations end: ``ends_sha256`` of their keys in ascending order, joined by commas.

    Keys are joined in ranges first, so a node's keys are spread over many tasks;
    the last step reads them as a stream.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, keys = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            heads = [i for i in range(len(nodes)) if not i or nodes[i] != nodes[i - 1]]
            texts = [",".join(map(str, keys[a:b].tolist())) for a, b in zip(heads, [*heads[1:], len(nodes)])]
            yield pa.RecordBatch.from_pydict({"node": pa.array([nodes[i] for i in heads], pa.binary()), "first": keys[heads], "keys": texts})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        for batch in batches:
            done = []
            for own, keys in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if own == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256()
                state.update(keys.encode())
            yield _digests(done)
        if node is not None:
            yield _digests([(node, state.hexdigest())])

    ranges = paths.select("node", "key").repartitionByRange("node", "key").sortWithinPartitions("node", "key")
    joined = ranges.mapInArrow(join, "node binary, first long, keys string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"node": pa.array([r[0] for r in rows], pa.binary()), "ends_sha256": pa.array([r[1] for r in rows], pa.string())})
