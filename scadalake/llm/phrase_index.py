"""Finds benchmark passages in training texts with a positional inverted index.

``build_index`` cuts the texts into shards of about a megabyte and stores each
shard's postings: for every term the ascending places where it occurs. A term
is the 64-bit hash of a word; words are runs of letters a to z, digits and
characters beyond ASCII, with A to Z in lower case.

``find_phrases`` looks up windows of words. In each shard a window starts from
its rarest term: the places of that term, less its offset in the window, are
the possible starts, and the postings of the other terms, from rare to common,
are intersected with them. With ``slack`` 0 that gives exact phrases; with more
it gives proximity matches, in which each term may lie that many places away
from where the phrase has it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scadalake.llm.text import LETTER_OR_DIGIT, Slab, counts, slabs

WINDOW_WORDS = 13
# One pass over the index takes along items of so many characters (some 30 MB in each task).
PASS_CHARACTERS = 5_000_000
SHARD_BYTES = 1_000_000


def _terms(slab: Slab) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of a slab, and the text of each."""
    slab = slab.lower()
    words = slab.spans(LETTER_OR_DIGIT)
    return slab.hashes(words.start, words.end).view(np.int64), words.text


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per shard: its texts' keys and word counts, and its terms with their places.

    Places count the words of a shard, with one number left free between
    texts, so that no phrase runs from one text into the next. ``places`` lists
    them term by term; the places of ``terms[i]`` end before ``ends[i]``.
    A null text has no words. Write the result to a table before searching it
    more than once.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for slab in slabs(batch.column(1), SHARD_BYTES):
                terms, owner = _terms(slab)
                order = np.argsort(terms, kind="stable")
                distinct, first = np.unique(terms[order], return_index=True)
                one_row = {
                    "n_words": counts(owner, slab.count),
                    "terms": distinct,
                    "ends": np.append(first[1:], len(terms))[: len(distinct)].astype(np.int32),
                    "places": (np.arange(len(terms)) + owner)[order].astype(np.int32),
                }
                keys = batch.column(0).slice(slab.first, slab.count)
                columns = [pa.array([next(numbers)]), _as_row(keys), *(_as_row(pa.array(x)) for x in one_row.values())]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "keys", *one_row])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"shard long, keys array<{kind}>, n_words array<long>, terms array<long>, ends array<int>, places array<int>"
    return docs.select(key, F.col(text).cast("string")).mapInArrow(index, schema)


def _as_row(values: pa.Array) -> pa.ListArray:
    """A list column with one row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def indexed_texts(index: DataFrame) -> DataFrame:
    """One row per indexed text: shard, number in the shard, key and word count."""
    each = F.posexplode(F.arrays_zip("keys", "n_words")).alias("number", "own")
    return index.select("shard", each).select("shard", "number", F.col("own.keys").alias("key"), "own.n_words")


class Phrases:
    """The windows of some items: where each starts among the items' words, its length and its item."""

    def __init__(self, texts: list[str | None], size: int):
        terms, per_text = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        for slab in slabs(pa.array(texts, pa.string())):
            own, owner = _terms(slab)
            terms.append(own)
            per_text.append(counts(owner, slab.count))
        # Items share most of their words: each is looked up once in a shard.
        self.vocabulary, self.words = np.unique(np.concatenate(terms), return_inverse=True)
        n_words = np.concatenate(per_text)
        length = np.minimum(n_words, size)
        many = np.where(n_words > 0, n_words - length + 1, 0)
        self.size = size
        self.items = np.repeat(np.arange(len(n_words)), many)
        self.lengths = length[self.items]
        self.starts = np.arange(len(self.items)) + (np.cumsum(n_words) - n_words - np.cumsum(many) + many)[self.items]

    def occurrences(self, terms: np.ndarray, ends: np.ndarray, places: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows found in a shard, with the places where they start."""
        nothing = np.empty(0, dtype=np.int64)
        if not len(terms) or not len(self.items):
            return nothing, nothing
        size = self.size
        place = np.searchsorted(terms, self.vocabulary).clip(max=len(terms) - 1)
        present = np.concatenate([[0], np.cumsum((terms[place] == self.vocabulary)[self.words])])
        whole = np.flatnonzero(present[self.starts + self.lengths] - present[self.starts] == self.lengths)
        if not len(whole):
            return nothing, nothing
        inside = np.arange(size) < self.lengths[whole, None]
        at = place[self.words[(self.starts[whole, None] + np.arange(size)).clip(max=len(self.words) - 1)]]
        begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        frequency = np.where(inside, (ends - begins)[at], np.iinfo(np.int64).max)
        by_rarity = np.argsort(frequency, axis=1, kind="stable")
        rarest = at[np.arange(len(at)), by_rarity[:, 0]]
        many = (ends - begins)[rarest]
        window = np.repeat(np.arange(len(at)), many)
        within = np.arange(len(window)) - np.repeat(np.cumsum(many) - many, many)
        start = places[begins[rarest][window] + within] - by_rarity[window, 0]
        # Postings as one ascending list: the term's number, then the place.
        width = np.int64(places.max()) + size + 2 * slack + 2
        postings = np.repeat(np.arange(len(terms)), ends - begins) * width + places + slack
        for rank in range(1, size):
            offset = by_rarity[window, rank]
            wanted = at[window, offset] * width + start + offset
            near = np.searchsorted(postings, wanted).clip(max=len(postings) - 1)
            found = (postings[near] <= wanted + 2 * slack) & (postings[near] >= wanted)
            held = (found & (start + offset + slack >= 0)) | ~inside[window, offset]
            window, start = window[held], start[held]
        return whole[window], start


def find_phrases(index: DataFrame, items: DataFrame, key: str = "item_id", text: str = "text", size: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """The texts that hold a window of an item: shard, number, items and word runs.

    The windows of an item are all its runs of ``size`` words, or all its words
    if they are fewer; an item without words has none. One pass over the index
    compares ``PASS_CHARACTERS`` of items; only more than that take another
    pass, so their number has no bound. ``runs`` are [first, last) places of
    matching words; a text has a row for each pass that found an item in it.
    """
    schema = "shard long, number int, items array<string>, runs array<struct<first: int, last: int>>"
    shards = index.select("shard", "n_words", "terms", "ends", "places")
    found = [
        shards.mapInArrow(_searcher(Phrases(texts, size), np.array(keys, dtype=object), slack), schema)
        for keys, texts in _blocks(items.select(F.col(key).cast("string"), F.col(text).cast("string")))
    ]
    return reduce(DataFrame.unionByName, found) if found else index.sparkSession.createDataFrame([], schema)


def _blocks(items: DataFrame) -> Iterator[tuple[list, list]]:
    """Keys and texts of the items, as many at once as one pass compares."""
    keys, texts, length = [], [], 0
    for row in items.toLocalIterator():
        if texts and length + len(row[1] or "") > PASS_CHARACTERS:
            yield keys, texts
            keys, texts, length = [], [], 0
        keys.append(row[0])
        texts.append(row[1])
        length += len(row[1] or "")
    if texts:
        yield keys, texts


def _searcher(phrases: Phrases, keys: np.ndarray, slack: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _search_shard([column[row] for column in batch.columns], phrases, keys, slack)

    return search


def _search_shard(shard: list[pa.Scalar], phrases: Phrases, keys: np.ndarray, slack: int) -> pa.RecordBatch:
    """The texts of one shard that hold one of the phrases."""
    n_words, terms, ends, places = (x.values.to_numpy(zero_copy_only=False) for x in shard[1:])
    window, start = phrases.occurrences(terms, ends, places, slack)
    begins = np.cumsum(n_words + 1) - n_words - 1
    rows = []
    number = np.searchsorted(begins, start + slack, side="right") - 1
    for own in np.unique(number):
        mine = number == own
        first = np.maximum(start[mine] - begins[own] - slack, 0)
        last = np.minimum(start[mine] - begins[own] + phrases.lengths[window[mine]] + slack, n_words[own])
        items = [x for x in set(keys[phrases.items[window[mine]]]) if x is not None]
        rows.append({"shard": shard[0].as_py(), "number": int(own), "items": items, "runs": _merged(first, last)})
    return pa.RecordBatch.from_pylist(rows, _FOUND)


_FOUND = pa.schema(
    [
        ("shard", pa.int64()),
        ("number", pa.int32()),
        ("items", pa.list_(pa.string())),
        ("runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
    ]
)


def _merged(first: np.ndarray, last: np.ndarray) -> list[dict[str, int]]:
    """The union of word runs as runs that don't touch."""
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    heads = np.flatnonzero(np.append(True, first[1:] > last[:-1]))
    tails = np.append(heads[1:], len(first)) - 1
    return [{"first": int(a), "last": int(b)} for a, b in zip(first[heads], last[tails])]


def contamination(index: DataFrame, items: DataFrame, key: str = "item_id", text: str = "text", size: int = WINDOW_WORDS, percent: int = 5) -> DataFrame:
    """Per indexed text, how much of it is benchmark text.

    ``n_hit`` counts the words inside any window of an item. ``items`` lists
    the items found, sorted as strings; items without a key count as hits but
    aren't listed. A text is contaminated if at least ``percent`` per cent of
    its words, and at least one, are hit.
    """
    found = find_phrases(index, items, key, text, size)
    per_text = found.groupBy("shard", "number").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs"),
    )
    # Runs of several blocks may overlap: count each word once, from left to right.
    covered = F.aggregate(
        "runs",
        F.struct(F.lit(0).alias("until"), F.lit(0).cast("long").alias("words")),
        lambda done, run: F.struct(
            F.greatest(done.until, run.last).alias("until"),
            (done.words + F.greatest(F.lit(0), run.last - F.greatest(done.until, run.first))).alias("words"),
        ),
        lambda done: done.words,
    )
    hits = per_text.select("shard", "number", "items", covered.alias("n_hit"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return indexed_texts(index).join(hits, ["shard", "number"], "left").select(
        "key",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"),
    )
