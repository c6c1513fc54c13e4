"""SentencePiece vocabularies as arrays: which pieces there are and which may follow which.

Two kinds of model split text by the same search for a best path. In a unigram
model a path's score is the sum of its pieces' scores. In a merge (BPE) model a
split is right exactly if merging its pieces' characters again yields every two
neighbours unchanged, so a path may only join such neighbours, and only one
path is left.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow.fs
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
_SLOTS = 1 << 20
_NEVER = np.iinfo(np.int64).max
_BASE = np.uint64(0xD1342543DE82EF95)


class SortedKeys:
    """Sorted 64-bit keys with a value each. The first 20 bits of a key lead to its neighbourhood."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        keys = self._spread(keys)
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.begins = np.searchsorted(self.keys >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64)).astype(np.int32)

    @staticmethod
    def _spread(keys: np.ndarray) -> np.ndarray:
        return keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``wanted`` (as a flat array) that hold a key, and the keys' values."""
        wanted = self._spread(wanted.ravel())
        bucket = (wanted >> np.uint64(44)).astype(np.int32)
        at, end = self.begins[bucket], self.begins[bucket + 1]
        place = np.flatnonzero(at < end)
        at, end, wanted = at[place], end[place], wanted[place]
        places, values = [], []
        while len(place):
            right = self.keys[at] == wanted
            places.append(place[right])
            values.append(self.values[at[right]])
            more = np.flatnonzero(~right & (at + 1 < end))
            place, at, end, wanted = place[more], at[more] + 1, end[more], wanted[more]
        return np.concatenate(places or [place]), np.concatenate(values or [self.values[:0]])


@dataclass(frozen=True)
class Pieces:
    """A vocabulary; ids index ``texts`` and ``scores``. The id after the last stands for an unknown character."""

    model: bytes
    merges: bool
    texts: list[str]
    scores: np.ndarray
    searchable: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def read(cls, location: str) -> Pieces:
        """Read a model file by path or URI.

        Supported are models with byte fallback that leave the text as it is
        but for a leading space, and whose pieces have spaces only in front.
        Models with user-defined pieces are refused, since those cut a text
        before any other piece is looked for.
        """
        files, path = pyarrow.fs.FileSystem.from_uri(location) if "://" in location else (pyarrow.fs.LocalFileSystem(), location)
        with files.open_input_stream(path) as stream:
            return cls.parse(stream.read())

    @classmethod
    def parse(cls, model: bytes) -> Pieces:
        """The vocabulary in the bytes of a model file."""
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules, kinds = proto.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        texts = [piece.piece for piece in proto.pieces]
        plain = rules.add_dummy_prefix and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
        if not plain or not proto.trainer_spec.byte_fallback or any(SPACE in text.lstrip(SPACE) for text in texts):
            raise ValueError("only models with byte fallback, plain normalisation and leading spaces are supported")
        of_kind = np.array([piece.type for piece in proto.pieces])
        if (of_kind == kinds.USER_DEFINED).any():
            raise ValueError("models with user-defined pieces are not supported")
        return cls(
            model=model,
            merges=proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE,
            texts=texts,
            scores=np.array([piece.score for piece in proto.pieces], dtype=np.float32),
            searchable=of_kind == kinds.NORMAL,
            byte_ids=np.flatnonzero(of_kind == kinds.BYTE),
        )

    @property
    def unknown(self) -> int:
        """The id that stands for a character without a piece."""
        return len(self.texts)

    @property
    def nothing(self) -> int:
        """The id that stands before the first piece of a word."""
        return -1

    @cached_property
    def path_scores(self) -> np.ndarray:
        """What each id adds to a path; merge models have one path only."""
        if self.merges:
            return np.zeros(len(self.texts) + 1, dtype=np.float32)
        return np.append(self.scores, self.scores[self.searchable].min() - np.float32(10)).astype(np.float32)

    @cached_property
    def spelling(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes that ids stand for in a decoded text: all of them, and each id's first and how many."""
        content = [text.replace(SPACE, " ").encode() if ok else b"" for text, ok in zip(self.texts, self.searchable)] + [b""]
        for byte, place in enumerate(self.byte_ids):
            content[place] = bytes([byte])
        size = np.array([len(own) for own in content])
        return np.frombuffer(b"".join(content), dtype=np.uint8), np.cumsum(size) - size, size

    @cached_property
    def _merge_tree(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per id, when merging completes the piece and the two parts it joins last; 0 for single characters.

        Pieces that their own characters don't merge into are never found; their time is -1.
        """
        times = {text: 1 + int(rank) for text, rank in zip(self.texts, _ranks(-self.scores)) if len(text) > 1}
        ids = {text: place for place, text in enumerate(self.texts) if self.searchable[place]}
        time = np.zeros(len(self.texts) + 1, dtype=np.int64)
        left, right = np.zeros_like(time), np.zeros_like(time)
        for text, place in ids.items():
            parts, latest = list(text), 0
            while len(parts) > 1:
                pairs = [(times[a + b], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids]
                if not pairs:
                    time[place] = -1
                    break
                merged, at = min(pairs)
                latest = max(latest, merged)
                if len(parts) == 2:
                    time[place], left[place], right[place] = latest, ids.get(parts[0], self.unknown), ids.get(parts[1], self.unknown)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return time, left, right

    @cached_property
    def _joint_times(self) -> SortedKeys:
        """Pairs of ids whose texts together are a piece, and when they merge."""
        ids = {text: place for place, text in enumerate(self.texts) if self.searchable[place]}
        ranks = _ranks(-self.scores)
        found = {}
        for text, place in ids.items():
            for cut in range(1, len(text)):
                if text[:cut] in ids and text[cut:] in ids:
                    found[ids[text[:cut]] * (len(self.texts) + 1) + ids[text[cut:]]] = 1 + int(ranks[place])
        return SortedKeys(np.array(list(found), dtype=np.uint64), np.array(list(found.values()), dtype=np.int64))

    @cached_property
    def reachable(self) -> np.ndarray:
        """The pieces that a search may find: in a merge model only those that their characters merge into."""
        return self.searchable & ~(self.merges and self._merge_tree[0][:-1] < 0)

    @cached_property
    def keys(self) -> SortedKeys:
        """The hashes of the pieces that a search may find, with their ids, and of all their beginnings, with -1."""
        ids = {text[:size]: -1 for text, ok in zip(self.texts, self.reachable) if ok for size in range(1, len(text))}
        ids |= {text: place for place, (text, ok) in enumerate(zip(self.texts, self.reachable)) if ok}
        return SortedKeys(np.array([piece_hash(text) for text in ids], dtype=np.uint64), np.array(list(ids.values()), dtype=np.int32))

    @cached_property
    def longest(self) -> int:
        """The most characters that a piece has."""
        return max((len(text) for text, ok in zip(self.texts, self.searchable) if ok), default=1)

    @cached_property
    def _answers(self) -> tuple[np.ndarray, np.ndarray]:
        """What ``may_join`` said last about the pairs of each slot."""
        return np.full(_SLOTS, -1, dtype=np.int64), np.zeros(_SLOTS, dtype=bool)

    def may_join(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether two pieces may be neighbours; answers are remembered."""
        pairs, answers = self._answers
        pair = first.astype(np.int64) * (len(self.texts) + 1) + second
        slot = (pair * 0x9E3779B1) % _SLOTS
        result = answers[slot]
        new = np.flatnonzero(pairs[slot] != pair)
        if len(new):
            result[new] = self._stay_apart(first[new], second[new])
            # Of several pairs for one slot the last stays, in both arrays alike.
            pairs[slot[new]], answers[slot[new]] = pair[new], result[new]
        return result

    def keep_the_right_one(self, allowed: np.ndarray, endings: np.ndarray, before: np.ndarray) -> None:
        """Leave in each row of ``allowed`` the one ending that may follow the piece before it.

        Endings are tried from the longest on, which is nearly always the right one.
        """
        row = np.arange(len(allowed))
        while len(row):
            column = allowed[row].argmax(axis=1)
            # An ending that is the whole word so far follows nothing.
            right = (column == 0) & (before[row, 0] == self.nothing)
            rest = np.flatnonzero(~right)
            right[rest] = self.may_join(before[row[rest], column[rest]], endings[row[rest], column[rest]])
            allowed[row[right]] = False
            allowed[row[right], column[right]] = True
            allowed[row[~right], column[~right]] = False
            row = row[~right]

    def _stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging the characters of two neighbours leaves both pieces as they are.

        Going back in time from the finished pieces, each step undoes the later
        of the two last merges. In between, the parts at the border must not
        have merged with each other: they would have if their joint piece came
        before what either of them was merged into, the leftmost first.
        """
        result = np.ones(len(first), dtype=bool)
        time, left, right = self._merge_tree
        first, second = first.astype(np.int64), second.astype(np.int64)
        rows = np.arange(len(first))
        until_first = np.full(len(first), _NEVER)
        until_second = until_first.copy()
        while len(rows):
            at, joint = self._joint_times.find((first * (len(self.texts) + 1) + second).astype(np.uint64))
            crossed = np.zeros(len(rows), dtype=bool)
            crossed[at] = (joint < until_first[at]) & (joint <= until_second[at])
            result[rows[crossed]] = False
            undo_first = time[first] > time[second]
            until_first = np.where(undo_first, time[first], until_first)
            until_second = np.where(undo_first, until_second, time[second])
            going = ~crossed & ((time[first] > 0) | (time[second] > 0))
            first, second = np.where(undo_first, right[first], first)[going], np.where(undo_first, second, left[second])[going]
            until_first, until_second, rows = until_first[going], until_second[going], rows[going]
        return result


@lru_cache(maxsize=1)
def shared_pieces(model: bytes) -> Pieces:
    """The vocabulary in the bytes of a model file, built once in each process.

    Tasks are sent the small file, not the tables, of which each task would
    hold a copy.
    """
    return Pieces.parse(model)


def _ranks(values: np.ndarray) -> np.ndarray:
    """Ranks from 0; equal values share one."""
    return np.unique(values, return_inverse=True)[1]


def piece_hash(text: str) -> int:
    """The hash of a piece's characters, as ``prefix_hashes`` gives it for parts of a word."""
    result = 0
    for character in text:
        result = (result * int(_BASE) + ord(character) + 1) % 2**64
    return result


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """For words of one length, one per row, the hash of each prefix, the empty one first."""
    result = np.zeros((codes.shape[0], codes.shape[1] + 1), dtype=np.uint64)
    for place in range(codes.shape[1]):
        result[:, place + 1] = result[:, place] * _BASE + codes[:, place] + np.uint64(1)
    return result


def hash_powers(longest: int) -> np.ndarray:
    """Factors that shift a prefix's hash by 0, 1, ... characters."""
    return np.array([pow(int(_BASE), size, 2**64) for size in range(longest + 1)], dtype=np.uint64)
