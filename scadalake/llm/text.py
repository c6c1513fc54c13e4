"""Words, lines and windows of many texts at once, as NumPy arrays.

Texts arrive in Arrow batches. ``slabs`` cuts a batch into pieces of limited
size, so that memory follows the longest text, not the batch. Within a
slab all texts lie in one byte array; a span is a pair of byte positions, and
spans of equal bytes get equal 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLAB_BYTES = 500_000

# Byte classes. Every byte of a character beyond ASCII belongs to a word.
_BYTES = np.arange(256)
NOT_WHITE_SPACE = ~np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
LETTER_OR_DIGIT = (
    (_BYTES >= 0x80)
    | ((_BYTES >= ord("0")) & (_BYTES <= ord("9")))
    | ((_BYTES >= ord("a")) & (_BYTES <= ord("z")))
    | ((_BYTES >= ord("A")) & (_BYTES <= ord("Z")))
)
NOT_LINE_BREAK = _BYTES != 0x0A
_SPACE = _BYTES == 0x20

_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
LOWER_CASE = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse modulo 2**64."""
    result = []
    for base in (_BASE, _BASE_INVERSE):
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        result.append(np.cumprod(factors, dtype=np.uint64))
    return result[0], result[1]


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run values[start:end]; equal runs get equal hashes."""
    powers, inverses = _powers(max(1 << 20, 1 << len(values).bit_length()))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverses[start] + (end - start).astype(np.uint64))


@dataclass(frozen=True)
class Spans:
    """Byte spans of a slab in reading order, each with the text it lies in."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def __len__(self) -> int:
        return len(self.start)


@dataclass(frozen=True)
class Slab:
    """Consecutive texts of a batch: text i holds data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def count(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> Slab:
        """The same texts with the letters A to Z in lower case."""
        return Slab(self.first, LOWER_CASE[self.data], self.bounds)

    def spans(self, inside: np.ndarray) -> Spans:
        """The longest runs of bytes for which ``inside`` holds; none crosses texts."""
        if not len(self.data):
            nothing = np.empty(0, dtype=np.int64)
            return Spans(nothing, nothing, nothing)
        member = inside[self.data]
        opens = member.copy()
        opens[1:] &= ~member[:-1]
        closes = member.copy()
        closes[:-1] &= ~member[1:]
        heads = self.bounds[:-1][np.diff(self.bounds) > 0]
        opens[heads] = member[heads]
        tails = np.append(heads[1:], len(self.data)) - 1
        closes[tails] = member[tails]
        start = np.flatnonzero(opens)
        return Spans(start, np.flatnonzero(closes) + 1, self.text_of(start))

    def led_words(self) -> Spans:
        """Words with the spaces in front of them, for texts that begin with a space or are empty."""
        spaces = self.spans(_SPACE)
        last = np.ones(len(spaces), dtype=bool)
        last[:-1] = spaces.text[1:] != spaces.text[:-1]
        end = self.bounds[spaces.text + 1]
        end[~last] = spaces.start[1:][~last[:-1]]
        return Spans(spaces.start, end, spaces.text)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each of the ascending byte positions lies in."""
        per_text = np.diff(np.searchsorted(positions, self.bounds))
        return np.repeat(np.arange(self.count), per_text)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span's bytes."""
        return run_hashes(_BYTE_VALUES[self.data], start, end)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value given for each byte."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return np.diff(total[self.bounds])


def slabs(texts: pa.Array, limit: int = SLAB_BYTES) -> Iterator[Slab]:
    """Cut an Arrow string column into slabs of about ``limit`` bytes; nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield Slab(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
    pa.default_memory_pool().release_unused()


def windows(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive spans of one text, and the first span of each."""
    if len(hashes) < size:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    count = len(hashes) - size + 1
    total = np.zeros(count, dtype=np.uint64)
    for place in range(size):
        total += hashes[place : place + count] * _PLACES[place]
    whole = np.flatnonzero(text[:count] == text[size - 1 :])
    return mix(total[whole]), whole


def counts(text: np.ndarray, texts: int) -> np.ndarray:
    """How many spans each of the texts has."""
    return np.bincount(text, minlength=texts).astype(np.int64)


def gather(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every run, one run after the other."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())
