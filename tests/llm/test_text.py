"""Spans and hashes of texts against plain string methods."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from scadalake.llm import text as t

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aB1 .\n\té日", max_size=12)), max_size=8)


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.integers(1, 20))
def test_words_and_windows_match_plain_python(texts, limit):
    found, windows = [], []
    for slab in t.slabs(pa.array(texts, pa.string()), limit):
        words = slab.spans(t.NOT_WHITE_SPACE)
        found += [(slab.first + int(own), slab.data[a:b].tobytes().decode()) for a, b, own in zip(words.start, words.end, words.text)]
        hashes, first = t.windows(slab.hashes(words.start, words.end), words.text, 2)
        windows += hashes.tolist()
    expected = [(own, word) for own, text in enumerate(texts) for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    assert found == expected
    pairs = [(a[1], b[1]) for a, b in zip(expected, expected[1:]) if a[0] == b[0]]
    assert len(windows) == len(pairs)
    assert len(set(windows)) == len(set(pairs))


def test_equal_spans_have_equal_hashes_anywhere():
    [slab] = t.slabs(pa.array(["abc x abc", "abc"]))
    words = slab.spans(t.NOT_WHITE_SPACE)
    hashes = slab.hashes(words.start, words.end)
    assert hashes[0] == hashes[2] == hashes[3] != hashes[1]
    assert np.array_equal(t.gather(np.array([5, 0]), np.array([2, 3])), [5, 6, 0, 1, 2])
