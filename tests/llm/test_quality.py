"""Quality counts against a plain count, and verdicts on clear cases."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from scadalake.llm import quality_divergence as q
from tests.llm.samples import SCHEMA, odd_texts, prose


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    repeated = {k + step for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for step in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def judged(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    own = q.quality(F.col("text"), q.language_references(docs)).alias("q")
    return [row.asDict() for row in docs.select("doc_id", "text", own).select("doc_id", "text", "q.*").collect()]


def test_counts_match_a_plain_count(spark):
    again = prose(1, 12)
    rows = odd_texts() + [(20, f"{again}\n{again}\nx # $\n \n \n{again} end", "en", "x", 1)]
    for row in judged(spark, rows):
        assert tuple(row[x] for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == plain_counts(row["text"])
        assert row["base_failed"] == (row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"])


def test_prose_stays_and_tables_of_symbols_go(spark):
    good = [(k, prose(k, 200), "en", "x", 1) for k in range(40)]
    bad = [(100, " | ".join(f"{x}##" for x in prose(99, 200).split() if len(x) > 3), "en", "x", 1)]
    kept = {row["doc_id"] for row in judged(spark, good + bad) if row["kept"]}
    assert kept == set(range(40))


def test_empty_table_and_distance(spark):
    assert judged(spark, []) == []
    a, b = np.array([[1.0, 1.0, 0.0]]), np.array([[0.0, 0.0, 5.0]])
    assert q.jensen_shannon(a, b)[0] == 1
    assert q.jensen_shannon(a, 7 * a)[0] == 0
    assert q.jensen_shannon(0 * a, a)[0] == 1


def test_a_language_without_reference_is_judged_by_the_base_rules(spark):
    # Made-up words in Cyrillic letters.
    letters = str.maketrans("abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопярстувщхыз")
    rows = [(k, prose(k, 200), "en", "x", 1) for k in range(20)]
    rows += [(30, prose(30, 200).translate(letters), "ru", "x", 1), (31, "да " * 200, "ru", "x", 1), (32, prose(32, 200).translate(letters), "en", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    references = q.language_references(docs.where("doc_id < 30"))
    judged = docs.select("doc_id", q.quality(docs.text, references, language=docs.lang)["kept"].alias("kept")).where("doc_id >= 30")
    assert {row.doc_id: row.kept for row in judged.collect()} == {30: True, 31: False, 32: False}


def test_a_learned_language_has_a_reference_of_its_own(spark):
    # Made-up words in Cyrillic letters.
    letters = str.maketrans("abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопярстувщхыз")
    rows = [(k, prose(k, 200), "en", "x", 1) for k in range(40)]
    rows += [(k, prose(k, 200).translate(letters), "ru", "x", 1) for k in range(40, 80)]
    rows += [(80, prose(80, 200).translate(letters), None, "x", 1), (81, " | ".join(f"{x}##" for x in prose(81, 200).split() if len(x) > 3), "ru", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    references = q.language_references(docs)
    assert references.languages == ("de", "en", "es", "fr", "ru")
    judged = docs.select("doc_id", q.quality(docs.text, references, language=docs.lang).alias("q")).select("doc_id", "q.language", "q.kept").collect()
    assert {row.doc_id for row in judged if not row.kept} == {81}
    assert {row.doc_id for row in judged if row.language == "ru"} >= set(range(40, 81))
