"""How many pieces a SentencePiece model splits texts into, without splitting them.

An Aho-Corasick automaton over the vocabulary lists every piece that occurs in
the words; a Viterbi search then carries only the best score, the number of
pieces and the last piece from character to character. Ties are broken as the
tokenizer does: of equally good endings the longest wins, and in a merge model
only neighbours that merging would leave apart may follow each other.
"""

from __future__ import annotations

from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from scadalake.llm.pieces import SPACE, Pieces, shared_pieces
from scadalake.llm.text import Slab, gather, slabs

_TEXTS_AT_ONCE = 1_000
_SLAB_BYTES = 1_000_000
_CHARACTERS_AT_ONCE = 250_000
_MOST_KNOWN_WORDS = 3_000_000
_LENGTH_BITS = 16


class WordCounts:
    """The number of pieces of words met so far, by the hash of their bytes; it starts anew when full."""

    _latest: WordCounts | None = None

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.hashes, self.counts = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)

    @classmethod
    def of(cls, pieces: Pieces) -> WordCounts:
        """The words that this Python process has met with a vocabulary, also in earlier tasks."""
        if cls._latest is None or cls._latest.pieces is not pieces:
            cls._latest = cls(pieces)
        return cls._latest

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds every piece that a search may use; a value holds the piece's id and, in its low bits, its length."""
        result = ahocorasick.Automaton()
        for place in np.flatnonzero(self.pieces.reachable).tolist():
            result.add_word(self.pieces.texts[place], (place << _LENGTH_BITS) + len(self.pieces.texts[place]))
        result.make_automaton()
        return result

    def look_up(self, slab: Slab, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of pieces of each word [start, end) of a slab."""
        if len(self.hashes) > _MOST_KNOWN_WORDS:
            self.hashes, self.counts = self.hashes[:0], self.counts[:0]
        hashes, one, where = np.unique(slab.hashes(start, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        if not known.all():
            new = one[~known]
            merged = np.concatenate([self.hashes, hashes[~known]])
            order = np.argsort(merged, kind="stable")
            self.counts = np.concatenate([self.counts, self._count(slab, start[new], end[new])])[order]
            self.hashes = merged[order]
            at = np.searchsorted(self.hashes, hashes)
        return self.counts[at][where]

    def _count(self, slab: Slab, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        data = slab.data[gather(start, end - start)]
        text = data.tobytes().decode().replace(" ", SPACE)
        edges = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[np.concatenate([[0], np.cumsum(end - start)])]
        length = np.diff(edges)
        result = np.zeros(len(start), dtype=np.int64)
        for size in np.unique(length):
            equal = np.flatnonzero(length == size)
            for part in np.array_split(equal, -(-len(equal) * size // _CHARACTERS_AT_ONCE)):
                result[part] = self._count_equal([text[edges[k] : edges[k] + size] for k in part.tolist()], int(size))
        return result

    def _count_equal(self, words: list[str], size: int) -> np.ndarray:
        """The number of pieces of words that all have ``size`` characters."""
        pieces = self.pieces
        # A line break lies between the words, and in no piece.
        found = np.fromiter(chain.from_iterable(self.automaton.iter("\n".join(words))), dtype=np.int64).reshape(-1, 2)
        row, end = np.divmod(found[:, 0], size + 1)
        order = np.argsort(end, kind="stable")
        row, piece, width = row[order], found[order, 1] >> _LENGTH_BITS, found[order, 1] & ((1 << _LENGTH_BITS) - 1)
        bounds = np.searchsorted(end[order], np.arange(size + 1))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(-1, size)
        # An unknown character takes a piece for each of its bytes.
        own_bytes = 1 + (codes >= 0x80) + (codes >= 0x800).astype(np.int64) + (codes >= 0x10000)
        every = np.arange(len(words))
        score = np.zeros((len(words), size + 1), dtype=np.float32)
        total = np.zeros((len(words), size + 1), dtype=np.int32)
        last = np.full((len(words), size + 1), pieces.nothing, dtype=np.int32)
        for end in range(1, size + 1):
            sizes = np.arange(min(end, pieces.longest), 0, -1)
            here = slice(bounds[end - 1], bounds[end])
            endings = np.full((len(words), len(sizes)), pieces.unknown, dtype=np.int32)
            endings[row[here], sizes[0] - width[here]] = piece[here]
            allowed = endings != pieces.unknown
            allowed[:, -1] = True
            if pieces.merges:
                pieces.keep_the_right_one(allowed, endings, last[:, end - sizes])
            scores = np.where(allowed, score[:, end - sizes] + pieces.path_scores[endings], -np.inf)
            best = scores.argmax(axis=1)
            score[:, end], last[:, end] = scores[every, best], endings[every, best]
            added = np.where(last[:, end] == pieces.unknown, own_bytes[:, end - 1], 1)
            total[:, end] = total[every, end - sizes[best]] + added
        return total[:, size]


def count_pieces(words: WordCounts, texts: pa.Array) -> pa.Array:
    """The number of pieces of each text; a null or empty text has none."""
    parts = [np.empty(0, dtype=np.int64)]
    for row in range(0, len(texts), _TEXTS_AT_ONCE):
        own = pc.replace_substring(texts.slice(row, _TEXTS_AT_ONCE).fill_null(""), SPACE, " ")
        led = pc.if_else(pc.equal(own, ""), "", pc.binary_join_element_wise(" ", own, ""))
        for slab in slabs(led, _SLAB_BYTES):
            own = slab.led_words()
            parts.append(np.bincount(own.text, weights=words.look_up(slab, own.start, own.end), minlength=slab.count).astype(np.int64))
    return pa.array(np.concatenate(parts))


def token_count(text: Column, pieces: Pieces) -> Column:
    """The number of pieces of a text column."""
    model = pieces.model

    @F.arrow_udf("long")
    def counter(texts: pa.Array) -> pa.Array:
        return count_pieces(WordCounts.of(shared_pieces(model)), texts)

    return counter.asNondeterministic()(text.cast("string"))
