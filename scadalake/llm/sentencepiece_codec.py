"""SentencePiece encoding and decoding of text columns.

A text is cut at its spaces, which pieces hold only in front, and each distinct
word is split once. Words of equal length advance together through a Viterbi
search: at every character the hashes of all endings are looked up among the
sorted piece keys, and the best ending is kept as a pointer back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from scadalake.llm.pieces import SPACE, Pieces, hash_powers, prefix_hashes, shared_pieces
from scadalake.llm.text import Slab, gather, slabs

_TEXTS_AT_ONCE = 1_000
_SLAB_BYTES = 1_000_000
_CHARACTERS_AT_ONCE = 250_000
_MOST_KNOWN_WORDS = 500_000
_IDS_AT_ONCE = 250_000


def best_paths(pieces: Pieces, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split words of one length, given as rows of character codes.

    Returns row, first character and id of every piece, in reading order. Of
    equally good endings the longest is kept.
    """
    words, length = codes.shape
    powers = hash_powers(pieces.longest)
    hashes = prefix_hashes(codes)
    score = np.zeros((words, length + 1), dtype=np.float32)
    last = np.full((words, length + 1), pieces.nothing, dtype=np.int32)
    size = np.zeros((words, length + 1), dtype=np.int32)
    every = np.arange(words)
    # Substrings that begin a piece: only these can become one as the words advance.
    live_row = live_start = np.empty(0, dtype=np.int64)
    for end in range(1, length + 1):
        sizes = np.arange(min(end, pieces.longest), 0, -1)
        live_row = np.concatenate([live_row, every])
        live_start = np.concatenate([live_start, np.full(words, end - 1)])
        substrings = hashes[live_row, end] - hashes[live_row, live_start] * powers[end - live_start]
        at, ids = pieces.keys.find(substrings)
        live_row, live_start = live_row[at], live_start[at]
        whole = ids >= 0
        piece = np.full((words, len(sizes)), pieces.unknown, dtype=np.int32)
        piece[live_row[whole], live_start[whole] - (end - sizes[0])] = ids[whole]
        growing = end - live_start < pieces.longest
        live_row, live_start = live_row[growing], live_start[growing]
        found = piece != pieces.unknown
        found[:, -1] = True
        if pieces.merges:
            pieces.keep_the_right_one(found, piece, last[:, end - sizes])
        total = np.where(found, score[:, end - sizes] + pieces.path_scores[piece], -np.inf)
        best = total.argmax(axis=1)
        score[:, end] = total[every, best]
        last[:, end] = piece[every, best]
        size[:, end] = sizes[best]
    rows, starts, chosen = [], [], []
    row, end = np.arange(words), np.full(words, length)
    while len(row):
        start = end - size[row, end]
        rows.append(row)
        starts.append(start)
        chosen.append(last[row, end])
        row, end = row[start > 0], start[start > 0]
    row, start, piece = (np.concatenate(x) for x in (rows, starts, chosen))
    order = np.lexsort((start, row))
    return row[order], start[order], piece[order]


class WordIds:
    """The piece ids of words met so far, found by the hash of the word's bytes.

    It starts anew when it holds too many words, so its size is bounded.
    """

    _latest: WordIds | None = None

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self._clear()

    @classmethod
    def of(cls, pieces: Pieces) -> WordIds:
        """The words that this Python process has met with a vocabulary, also in earlier tasks."""
        if cls._latest is None or cls._latest.pieces is not pieces:
            cls._latest = cls(pieces)
        return cls._latest

    def _clear(self) -> None:
        self.hashes = np.empty(0, dtype=np.uint64)
        self.first = np.empty(0, dtype=np.int64)
        self.size = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.int32)

    def look_up(self, slab: Slab, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The places of the words [start, end) of a slab in ``first`` and ``size``."""
        if len(self.hashes) > _MOST_KNOWN_WORDS:
            self._clear()
        hashes, one, where = np.unique(slab.hashes(start, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        if not known.all():
            self._learn(slab, hashes[~known], start[one[~known]], end[one[~known]])
            at = np.searchsorted(self.hashes, hashes)
        return at[where]

    def _learn(self, slab: Slab, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        data = slab.data[gather(start, end - start)]
        codes = np.frombuffer(data.tobytes().decode().replace(" ", SPACE).encode("utf-32-le"), dtype=np.uint32)
        begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        edges = begins[np.concatenate([[0], np.cumsum(end - start)])]
        first, length = edges[:-1], np.diff(edges)
        words, ids = [], []
        for size in np.unique(length):
            equal = np.flatnonzero(length == size)
            for part in np.array_split(equal, -(-len(equal) * size // _CHARACTERS_AT_ONCE)):
                own = codes[first[part][:, None] + np.arange(size)]
                row, place, piece = best_paths(self.pieces, own.astype(np.uint64))
                row, piece = self._with_bytes(row, piece, own[row, place])
                words.append(part[row])
                ids.append(piece)
        words, ids = np.concatenate(words), np.concatenate(ids)
        order = np.argsort(words, kind="stable")
        sizes = np.bincount(words, minlength=len(hashes))
        merged = np.concatenate([self.hashes, hashes])
        by_hash = np.argsort(merged, kind="stable")
        self.hashes = merged[by_hash]
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(sizes) - sizes])[by_hash]
        self.size = np.concatenate([self.size, sizes])[by_hash]
        self.ids = np.concatenate([self.ids, ids[order].astype(np.int32)])

    def _with_bytes(self, row: np.ndarray, piece: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace unknown characters by the pieces of their bytes."""
        strange = piece == self.pieces.unknown
        if not strange.any():
            return row, piece
        distinct, where = np.unique(code[strange], return_inverse=True)
        spelled = [list(chr(x).encode()) for x in distinct]
        sizes = np.array([len(x) for x in spelled])
        flat = self.pieces.byte_ids[np.concatenate(spelled)]
        many = np.ones(len(piece), dtype=np.int64)
        many[strange] = sizes[where]
        result = np.repeat(piece, many)
        result[np.repeat(strange, many)] = flat[gather((np.cumsum(sizes) - sizes)[where], sizes[where])]
        return np.repeat(row, many), result


def encode_texts(words: WordIds, texts: pa.Array) -> pa.ListArray:
    """The piece ids of each text; a null or empty text has none."""
    own = pc.replace_substring(texts.fill_null(""), SPACE, " ")
    led = pc.if_else(pc.equal(own, ""), "", pc.binary_join_element_wise(" ", own, ""))
    parts = [_encode_slab(words, slab) for slab in slabs(led, _SLAB_BYTES)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def _encode_slab(words: WordIds, slab: Slab) -> pa.ListArray:
    own = slab.led_words()
    at = words.look_up(slab, own.start, own.end)
    ids = words.ids[gather(words.first[at], words.size[at])]
    per_text = np.bincount(own.text, weights=words.size[at], minlength=slab.count).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))


def decode_ids(pieces: Pieces, ids: pa.ListArray) -> pa.Array:
    """The texts of lists of piece ids; null and empty lists give an empty text.

    Control pieces and ids outside the vocabulary stand for nothing, and bytes
    that form no character become U+FFFD.
    """
    lengths = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
    flat = pc.list_flatten(ids).fill_null(-1).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    result, first = [pa.array([], pa.string())], 0
    while first < len(lengths):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + _IDS_AT_ONCE, side="right")))
        result.append(pa.array(_spelled(pieces, flat[done : ends[last - 1]], lengths[first:last]), pa.string()))
        first = last
    return pa.concat_arrays(result)


def _spelled(pieces: Pieces, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
    """The texts of consecutive lists of ids."""
    data, start, size = pieces.spelling
    ids = np.where((ids >= 0) & (ids < pieces.unknown), ids, pieces.unknown)
    spelled = data[gather(start[ids], size[ids])].tobytes()
    edges = np.concatenate([[0], np.cumsum(size[ids])])[np.concatenate([[0], np.cumsum(lengths)])].tolist()
    return [spelled[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(edges, edges[1:])]


def encode(docs: DataFrame, pieces: Pieces, text: str = "text", ids: str = "piece_ids", keep: list[str] | None = None) -> DataFrame:
    """The rows with a column of piece ids (array<int>), and the columns in ``keep``, all by default.

    A null or empty text has no pieces. A column that is already called
    ``ids`` is replaced. Rows leave in small batches, so memory doesn't grow
    with the number of rows that Spark sends at once.
    """
    model = pieces.model
    names = [name for name in (docs.columns if keep is None else keep) if name != ids]
    read = [name for name in names if name != text]

    def encoder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds.of(shared_pieces(model))
        for batch in batches:
            for row in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                *others, texts = batch.slice(row, _TEXTS_AT_ONCE).columns
                columns = dict(zip(read, others)) | {text: texts}
                yield pa.RecordBatch.from_arrays([*(columns[name] for name in names), encode_texts(words, texts)], [*names, ids])
            pa.default_memory_pool().release_unused()

    fields = [StructField(name, StringType()) if name == text else docs.schema[name] for name in names]
    return docs.select(*read, F.col(text).cast("string")).mapInArrow(encoder, StructType([*fields, StructField(ids, ArrayType(IntegerType()))]))


def decode(ids: Column, pieces: Pieces) -> Column:
    """The text of a column of piece ids."""

    model = pieces.model

    @F.arrow_udf("string")
    def decoder(lists: pa.Array) -> pa.Array:
        return decode_ids(shared_pieces(model), lists)

    return decoder.asNondeterministic()(ids)
