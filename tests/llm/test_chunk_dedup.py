"""Repeated passages: what is cut, and what stays as it is."""

from __future__ import annotations

from scadalake import storage
from scadalake.llm import chunk_dedup
from tests.llm.samples import SCHEMA, odd_texts, prose


def cut(spark, rows, **options):
    docs = spark.createDataFrame(rows, SCHEMA)
    with storage.scratch(spark) as scratch:
        passages = chunk_dedup.repeated_passages(docs, scratch, **options)
        result = chunk_dedup.remove_repeats(docs, passages, removed="gone")
        assert result.columns == [*docs.columns, "gone"]
        return sorted((row.doc_id, row.text, row.gone) for row in result.collect())


def test_a_passage_stays_in_the_first_text_only(spark):
    passage = prose(1, 60)
    rows = [(k, f"{prose(10 + k, 40 + k)} before{k} {passage}\nafter{k} {prose(30 + k, 25)}", "en", "x", 1) for k in range(12)]
    result = cut(spark, rows)
    assert result[0] == (0, rows[0][1], 0)
    for key, text, gone in result[1:]:
        assert (text, gone) == (f"{prose(10 + key, 40 + key)} before{key} after{key} {prose(30 + key, 25)}", 60)


def test_short_repeats_and_single_texts_stay(spark):
    line = prose(2, 40)
    rows = [(k, f"{prose(60 + k, 80)}\n{line}\n{prose(90 + k, 80)}", "en", "x", 1) for k in range(8)]
    assert cut(spark, rows) == sorted((row[0], row[1], 0) for row in rows)


def test_copies_become_empty_and_odd_texts_stay(spark):
    rows = odd_texts()
    copies = [(50, rows[6][1], "en", "x", 1), (51, rows[6][1] + " end", "en", "x", 1)]
    result = cut(spark, [row for row in rows if row[1] is not None] + copies)
    changed = {key: (text, gone) for key, text, gone in result if gone}
    assert changed == {50: ("", 20_000), 51: ("end", 20_000)}
    assert cut(spark, []) == []


def test_null_text_stays_null(spark):
    docs = [(1, None, None, None, None), (2, prose(3, 70), "en", "x", 1), (3, prose(3, 70), "en", "x", 1)]
    frame = spark.createDataFrame(docs, SCHEMA)
    with storage.scratch(spark) as scratch:
        result = chunk_dedup.remove_repeats(frame, chunk_dedup.repeated_passages(frame, scratch))
        assert {row.doc_id: row.text for row in result.collect()} == {1: None, 2: docs[1][1], 3: ""}


def test_text_made_of_words_from_many_places_stays(spark):
    sources = [prose(200 + k, 300) for k in range(30)]
    # Stretches of 30 words, each from another text: all have occurred before, but no 50 words together.
    mixed = " ".join(" ".join(source.split()[5 * k : 5 * k + 30]) for k, source in enumerate(sources))
    rows = [(k, text, "en", "x", 1) for k, text in enumerate([*sources, mixed])]
    assert cut(spark, rows) == [(row[0], row[1], 0) for row in rows]


def test_the_original_is_any_earlier_text_that_holds_the_passage(spark):
    passage = prose(4, 60)
    part = " ".join(passage.split()[15:45])
    texts = [f"{prose(5, 40)} {part} {prose(6, 40)}", f"two {passage} two", f"three {passage} three"]
    result = cut(spark, [(k, text, "en", "x", 1) for k, text in enumerate(texts)])
    assert result == [(0, texts[0], 0), (1, texts[1], 0), (2, "three three", 60)]


def test_a_text_that_repeats_itself_keeps_the_first_passage(spark):
    passage = prose(8, 70)
    assert cut(spark, [(1, f"{passage} and {passage} end", "en", "x", 1), (2, "so " * 130, "en", "x", 1)]) == [(1, f"{passage} and end", 70), (2, " ".join(["so"] * 50), 80)]


def test_passages_of_just_enough_words_go_whatever_their_words(spark):
    # Passages whose own words once gave so few cuts that they stayed.
    passages = [prose(seed, 50) for seed in (1926, 2012, 2640, 2686, 2874, 3543, 4512, 5954, 6247, 6306)]
    rows = [(copy + k, f"a{copy + k} {text} b{copy + k}", "en", "x", 1) for copy in (0, 100) for k, text in enumerate(passages)]
    assert cut(spark, rows) == [(k, rows[k][1], 0) for k in range(10)] + [(100 + k, f"a{100 + k} b{100 + k}", 50) for k in range(10)]
