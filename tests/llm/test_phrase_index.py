"""Phrases found through the index against reading every text."""

from __future__ import annotations

import re

import pytest

from scadalake.llm import phrase_index
from tests.llm.samples import SCHEMA, odd_texts, prose

ITEMS = "item_id long, text string, key string"


def words_of(text):
    lowered = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def by_reading(docs, items):
    result = []
    for key, text, *_ in docs:
        words, hit, found = words_of(text), set(), set()
        for item, own, _ in items:
            phrase = words_of(own)
            size = min(13, len(phrase))
            for start in range(len(phrase) - size + 1 if phrase else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == phrase[start : start + size]:
                        hit |= set(range(at, at + size))
                        found |= {str(item)} if item is not None else set()
        result.append((key, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    return sorted(result)


@pytest.mark.parametrize("one_pass", [5_000_000, 10])
def test_contamination_matches_reading(spark, monkeypatch, one_pass):
    monkeypatch.setattr(phrase_index, "PASS_CHARACTERS", one_pass)
    question = prose(1, 20)
    items = [(1, question, "x"), (2, "Short, ANSWER!", "x"), (3, None, "x"), (4, " ", "x"), (None, prose(2, 14), "x"), (10, question, "x"), (5, "a", "x")]
    docs = [row for row in odd_texts() if row[0] != 7] + [
        (30, f"{prose(3, 100)} {question.upper()} {prose(4, 50)}", "en", "x", 1),
        (31, f"{prose(5, 900)}, {' '.join(question.split()[2:16])}.", "en", "x", 1),
        (32, "short answer short-answer", "en", "x", 1),
        (33, prose(2, 14), "en", "x", 1),
        (34, "short", "en", "x", 1),
        (35, "answer", "en", "x", 1),
    ]
    index = phrase_index.build_index(spark.createDataFrame(docs, SCHEMA)).cache()
    found = phrase_index.contamination(index, spark.createDataFrame(items, ITEMS)).collect()
    assert sorted((row.key, row.n_words, row.n_hit, list(row["items"]), row.contaminated) for row in found) == by_reading(docs, items)


def test_words_near_each_other(spark):
    docs = [(1, "alpha then beta and gamma", "en", "x", 1), (2, "alpha beta gamma", "en", "x", 1), (3, "alpha x x x x beta x x x gamma", "en", "x", 1)]
    index = phrase_index.build_index(spark.createDataFrame(docs, SCHEMA))
    items = spark.createDataFrame([(1, "alpha beta gamma", "x")], ITEMS)
    keys = phrase_index.indexed_texts(index)

    def found(slack):
        return {row.key for row in phrase_index.find_phrases(index, items, slack=slack).join(keys, ["shard", "number"]).collect()}

    assert found(0) == {2}
    assert found(2) == {1, 2}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], ITEMS)
    index = phrase_index.build_index(docs)
    assert phrase_index.contamination(index, items).collect() == []
    index = phrase_index.build_index(spark.createDataFrame(odd_texts()[:4], SCHEMA))
    assert {row.n_hit for row in phrase_index.contamination(index, items).collect()} == {0}
