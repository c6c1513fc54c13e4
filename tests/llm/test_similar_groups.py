"""Groups of similar texts against comparing every pair."""

from __future__ import annotations

import random
import re

from scadalake import storage
from scadalake.llm.components import connected_components
from scadalake.llm.jaccard_groups import similar_groups
from tests.llm.samples import SCHEMA, odd_texts, prose


def by_pairs(rows, size, percent):
    sets = {}
    for key, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        sets[key] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {key: new if own == old else own for key, own in group.items()}
    return {key: (len(sets[key]), group[key]) for key in sets}


def found(spark, rows, size=4, percent=85):
    with storage.scratch(spark) as scratch:
        result = similar_groups(spark.createDataFrame(rows, SCHEMA), scratch, size=size, percent=percent)
        return {row.key: (row.size, row.component) for row in result.collect()}


def families() -> list[tuple]:
    """Copies of a few texts with some words changed, from hardly any to many."""
    draw, rows = random.Random(2), []
    for family in range(3):
        words = prose(50 + family, 60 * (family + 1)).split()
        for _ in range(30):
            own = list(words)
            for place in draw.sample(range(len(own)), draw.randint(0, 5)):
                own[place] = f"changed{draw.randint(0, 9)}"
            rows.append((100 + len(rows), " ".join(own).title() if draw.random() < 0.2 else "  ".join(own), "en", "x", 1))
    return rows


def test_groups_match_all_pairs(spark):
    rows = odd_texts() + families()
    for size, percent in ((4, 85), (1, 50)):
        assert found(spark, rows, size, percent) == by_pairs(rows, size, percent)


def test_empty_table(spark):
    assert found(spark, []) == {}


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(1, 60, 2)] + [(5, 5), (500, 400)]
    with storage.scratch(spark) as scratch:
        rows = connected_components(spark.createDataFrame(links, "a long, b long"), scratch).collect()
    labels = {row.node: row.component for row in rows}
    assert len(rows) == len(labels)
    assert {labels[k] for k in range(100, 161)} == {100}
    assert {labels[k] for k in range(1, 60, 2)} == {1}
    assert labels[500] == labels[400] == 400
