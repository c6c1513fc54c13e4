"""The prefix tree of conversations, compared with a walk through all prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest

from scadalake import storage
from scadalake.llm import prefix_trie
from scadalake.llm.queries import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, node string"


def _tree(spark, conversations):
    """Nodes of conversations given as lists of (role, text)."""
    rows = [(key, i, role, text, "x") for key, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    keys = spark.createDataFrame([(key,) for key in conversations], "conv_id long")
    with storage.scratch(spark) as scratch:
        paths = scratch.table(prefix_trie.conversation_paths(spark.createDataFrame(rows, SCHEMA), keys), "paths")
        return sorted((tuple(row) for row in prefix_tree(paths, scratch).collect()), key=str)


def _walked(conversations):
    conversations = {key: tuple((role or "", text or "") for role, text in turns) for key, turns in conversations.items()}
    members = {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(key)
    rows = []
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        inner = {other[:-1] for other in members if other}
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ends = ",".join(str(key) for key in sorted(own) if conversations[key] == node)
        children = sum(len(other) == len(node) + 1 for other in below)
        leaves = sum(other not in inner for other in below)
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(own), len(node), parent, len(own), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def conversations():
    # Made-up turns: few different ones, so that prefixes repeat.
    choice = random.Random(11)
    texts = ["", None, "yes", "no", "a longer answer", "\N{GRINNING FACE}\N{GRINNING FACE}"]
    made = {key: [(choice.choice(["user", "assistant", None]), choice.choice(texts)) for _ in range(choice.randrange(5))] for key in range(150)}
    # One conversation that very many hold, one that goes on from it, and a long one.
    made |= {key: [("user", "hello"), ("assistant", "hello")] for key in range(1000, 1200)}
    made[1200] = made[1000] + [("user", "bye")]
    made[1201] = [("user", str(i)) for i in range(500)]
    return made


@pytest.mark.parametrize("shard_bytes", [8_000_000, 400])
def test_nodes_equal_those_of_all_prefixes(spark, conversations, monkeypatch, shard_bytes):
    monkeypatch.setattr(prefix_trie, "_SHARD_BYTES", shard_bytes)
    assert _tree(spark, conversations) == _walked(conversations)


def test_tables_without_turns(spark):
    assert _tree(spark, {}) == []
    assert _tree(spark, {3: [], 2: []}) == _walked({3: [], 2: []})
