"""Small tables of texts for the tests; all of their content is made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, key string, size int"


def prose(seed: int, words: int) -> str:
    """Random English-looking words, a few of them very common."""
    draw = random.Random(seed)
    common = "the of and to in a is that for it as was with be by on".split()
    syllables = "an be co de er fi ga ho in jo ka lu me no or pa ru se ti un".split()
    return " ".join(draw.choice(common) if draw.random() < 0.5 else "".join(draw.choices(syllables, k=3)) for _ in range(words))


def odd_texts() -> list[tuple]:
    """Nulls, empty and blank texts, repeated rows, a very long word and one very long text.

    The columns ``key`` and ``size`` have names that operators also use inside.
    """
    return [
        (1, None, None, None, None),
        (2, "", "en", "x", 1),
        (3, " \t\n ", "en", "x", 1),
        (4, "one", "en", "x", 1),
        (5, "one two three", "xx", "x", 1),
        (6, "a" * 30_000, "en", "x", 1),
        (7, prose(7, 20_000), "en", "x", 1),
        (8, "Größe, façade; 日本語 テキスト\n\nÜber alles", "de", "x", 1),
        (9, "same row", "en", "x", 1),
        (9, "same row", "en", "x", 1),
    ]
