"""Quality rules for texts, judged by how far a text strays from its language.

A text is counted into two histograms: its characters by class, and its words
by how often each common word of the compared languages occurs. The common
words of four languages are given; those of any other language that makes up a
fair share of the texts are learned from them. Both histograms are
compared with the language's reference, the summed histograms of all texts of
that language that pass the base rules, by Jensen-Shannon distance (base 2, so
0 means equal and 1 means nothing in common).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scadalake.llm.text import NOT_LINE_BREAK, NOT_WHITE_SPACE, Slab, counts, mix, slabs, windows

# The most frequent words of running text, for languages that needn't be learned.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach",
    "en": "the of and to in a is that for it as was with be by on not he i this are or his from at which but have an had they you were",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si sin sobre este ya",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec ou son aux mais comme on",
}

CHARACTER_CLASSES = ("lower", "upper", "digit", "beyond_ascii", "white_space", "sentence_mark", "other_mark")

_SYMBOLS = b"#*$%&|<>"
_SENTENCE_MARKS = b".,;:'\"!?()-"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds of the rules; distances are Jensen-Shannon distances.

    A text strays when both distances exceed their limits. The histograms of
    short texts are noisy, so a limit is its base plus its slack divided by
    the square root of the number of words; below ``guard_words`` words the
    base rules judge alone. A language is learned if at least
    ``min_language_percent`` of the texts and ``min_language_texts`` state it,
    so there are never more than a few dozen.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    guard_words: int = 30
    class_limit: float = 0.05
    class_slack: float = 1.0
    word_limit: float = 0.12
    word_slack: float = 1.5
    max_reference_symbols_percent: int = 10
    learned_words: int = 30
    min_language_percent: int = 2
    min_language_texts: int = 20


def _class_of_bytes() -> np.ndarray:
    """The character class of each byte; bytes that continue a character have none (-1)."""
    result = np.full(256, CHARACTER_CLASSES.index("other_mark"), dtype=np.int64)
    result[ord("a") : ord("z") + 1] = CHARACTER_CLASSES.index("lower")
    result[ord("A") : ord("Z") + 1] = CHARACTER_CLASSES.index("upper")
    result[ord("0") : ord("9") + 1] = CHARACTER_CLASSES.index("digit")
    result[list(_SENTENCE_MARKS)] = CHARACTER_CLASSES.index("sentence_mark")
    result[~NOT_WHITE_SPACE] = CHARACTER_CLASSES.index("white_space")
    result[0xC0:] = CHARACTER_CLASSES.index("beyond_ascii")
    result[0x80:0xC0] = -1
    return result


_CLASSES = _class_of_bytes()
_IS_SYMBOL = np.isin(np.arange(256), list(_SYMBOLS))
_IN_COMMON_WORD = NOT_WHITE_SPACE & ~np.isin(np.arange(256), list(_SENTENCE_MARKS))
# The same words for Spark: what lies between white space and sentence marks, if it begins with a letter.
_WORD = r"""[^\x20\x09-\x0D.,;:'"!?()\-]+"""


def _learned_words(docs: DataFrame, text: str, language: str, rules: QualityRules) -> dict[str, list[str]]:
    """The words that most texts of a language hold, for each language to be learned."""
    stated = docs.select(F.col(language).cast("string").alias("language"), F.col(text).cast("string").alias("text"))
    least = max(rules.min_language_texts, docs.count() * rules.min_language_percent / 100)
    others = stated.where(F.col("language").isNotNull() & ~F.col("language").isin(list(COMMON_WORDS)))
    learned = [row.language for row in others.groupBy("language").count().where(F.col("count") >= least).collect()]
    if not learned:
        return {}
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = F.explode(F.array_distinct(F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0)))).alias("word")
    texts = stated.where(F.col("language").isin(learned)).select("language", words).where(F.col("word").rlike(r"^\p{L}")).groupBy("language", "word").count()
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("count"), "word"))
    result = {name: [] for name in learned}
    for row in texts.withColumn("rank", rank).where(F.col("rank") <= rules.learned_words).collect():
        result[row.language].append(row.word)
    return result


def _word_ids(hashes: np.ndarray, vocabulary: tuple[str, ...]) -> np.ndarray:
    """The place of each hashed word in the common vocabulary, its size for any other."""
    [slab] = slabs(pa.array(["\n".join(vocabulary)]))
    words = slab.spans(NOT_LINE_BREAK)
    known = slab.hashes(words.start, words.end)
    order = np.argsort(known)
    place = np.searchsorted(known[order], hashes).clip(max=len(known) - 1)
    return np.where(known[order][place] == hashes, order[place], len(known))


def _repeated(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashed items occur more than once in their text."""
    _, where, times = np.unique(mix(hashes + text.astype(np.uint64)), return_inverse=True, return_counts=True)
    return times[where] > 1


def _repeated_words(hashes: np.ndarray, text: np.ndarray, size: int, texts: int) -> np.ndarray:
    """Per text, the words inside windows of ``size`` words that the text holds twice or more."""
    grams, first = windows(hashes, text, size)
    first = first[_repeated(text[first], grams)]
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + size, -1)
    return counts(text[np.cumsum(edges[:-1]) > 0], texts)


def _repeated_lines(slab: Slab, words_start: np.ndarray) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    lines = slab.spans(NOT_LINE_BREAK)
    full = np.searchsorted(words_start, lines.end) > np.searchsorted(words_start, lines.start)
    hashes, text = slab.hashes(lines.start, lines.end)[full], lines.text[full]
    distinct = np.unique(np.stack([text.astype(np.uint64), hashes]), axis=1)[0]
    return counts(text, slab.count) - counts(distinct.astype(np.int64), slab.count)


def _profile(slab: Slab, rules: QualityRules, vocabulary: tuple[str, ...]) -> dict[str, np.ndarray]:
    """The counts and histograms of each text of a slab."""
    words = slab.spans(NOT_WHITE_SPACE)
    classes = _CLASSES[slab.data]
    seen = classes >= 0
    text = np.repeat(np.arange(slab.count), np.diff(slab.bounds))
    width = len(CHARACTER_CLASSES)
    lowered = slab.lower().spans(_IN_COMMON_WORD)
    ids = _word_ids(slab.lower().hashes(lowered.start, lowered.end), vocabulary)
    places = len(vocabulary) + 1
    return {
        "n_words": counts(words.text, slab.count),
        "word_chars": slab.totals(seen & NOT_WHITE_SPACE[slab.data]),
        "n_symbols": slab.totals(_IS_SYMBOL[slab.data]),
        "n_dup_lines": _repeated_lines(slab, words.start),
        "n_repeat_words": _repeated_words(slab.hashes(words.start, words.end), words.text, rules.repeat_window, slab.count),
        "classes": np.bincount(text[seen] * width + classes[seen], minlength=slab.count * width).reshape(-1, width),
        "common": np.bincount(lowered.text * places + ids, minlength=slab.count * places).reshape(-1, places),
    }


def jensen_shannon(counts_a: np.ndarray, counts_b: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) between rows of counts; empty rows have distance 1."""
    with np.errstate(divide="ignore", invalid="ignore"):
        p = counts_a / counts_a.sum(axis=-1, keepdims=True)
        q = counts_b / counts_b.sum(axis=-1, keepdims=True)
        middle = (p + q) / 2
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    distance = np.sqrt(np.clip(parts.sum(axis=-1) / 2, 0, 1))
    return np.where((counts_a.sum(axis=-1) > 0) & (counts_b.sum(axis=-1) > 0), distance, 1.0)


def _base_failed(profile: dict[str, np.ndarray], rules: QualityRules) -> np.ndarray:
    """Texts with too few words, or with too many words in repeated windows."""
    repeats = 100 * profile["n_repeat_words"] > rules.max_repeat_percent * profile["n_words"]
    return (profile["n_words"] < rules.min_words) | repeats


@dataclass(frozen=True)
class References:
    """The common words of all languages, and each language's summed histograms, one row per language."""

    languages: tuple[str, ...]
    vocabulary: tuple[str, ...]
    classes: np.ndarray
    common: np.ndarray


def language_references(docs: DataFrame, text: str = "text", language: str = "lang", rules: QualityRules = QualityRules()) -> References:
    """Sum the histograms of all texts of each given or learned language that look like prose.

    Texts that fail the base rules or hold many symbols are left out, as are
    rows with no language or one that too few texts state. Partitions send one row of sums per
    language and batch, so the result has a fixed size.
    """

    def batch_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([languages.get(x, -1) for x in batch.column(1).to_pylist()])
            sums = np.zeros((len(languages), width), dtype=np.int64)
            for slab in slabs(batch.column(0)):
                profile = _profile(slab, rules, vocabulary)
                own = codes[slab.first : slab.first + slab.count]
                prose = 100 * profile["n_symbols"] <= rules.max_reference_symbols_percent * profile["n_words"]
                good = prose & ~_base_failed(profile, rules) & (own >= 0)
                np.add.at(sums, own[good], np.hstack([profile["classes"], profile["common"]])[good])
            code, place = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(place), pa.array(sums[code, place])], ["code", "place", "total"])

    common = {name: words.split() for name, words in COMMON_WORDS.items()} | _learned_words(docs, text, language, rules)
    vocabulary = tuple(sorted({word for words in common.values() for word in words}))
    languages = {name: code for code, name in enumerate(sorted(common))}
    width = len(CHARACTER_CLASSES) + len(vocabulary) + 1
    sums = docs.select(F.col(text).cast("string"), F.col(language).cast("string")).mapInArrow(batch_sums, "code long, place long, total long")
    result = np.zeros((len(languages), width))
    for row in sums.groupBy("code", "place").agg(F.sum("total").alias("total")).collect():
        result[row.code, row.place] = row.total
    return References(tuple(languages), vocabulary, result[:, : len(CHARACTER_CLASSES)], result[:, len(CHARACTER_CLASSES) :])


def quality(text: Column, references: References, rules: QualityRules = QualityRules(), language: Column | None = None) -> Column:
    """The counts, distances and verdict of a text, as a struct.

    The distances are those to the language whose words are nearest. With no
    reference at all, both are 1 and only the base rules count. So they do for
    texts whose stated ``language`` has no reference. A null text is judged as
    an empty one, which has too few words.
    """

    @F.arrow_udf(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,"
        " language string, class_distance double, word_distance double, kept boolean"
    )
    def judge(texts: pa.Array, comparable: pa.Array) -> pa.Array:
        comparable = comparable.to_numpy(zero_copy_only=False)
        return pa.concat_arrays(
            [_verdicts(_profile(slab, rules, references.vocabulary), comparable[slab.first : slab.first + slab.count], references, rules) for slab in slabs(texts)]
        )

    known = [name for name, own in zip(references.languages, references.common) if own.sum() > 0]
    comparable = F.lit(True) if language is None else language.isNull() | language.isin(known)
    return judge.asNondeterministic()(text.cast("string"), comparable)


def _verdicts(profile: dict[str, np.ndarray], comparable: np.ndarray, references: References, rules: QualityRules) -> pa.StructArray:
    words = np.stack([jensen_shannon(profile["common"], own) for own in references.common])
    classes = np.stack([jensen_shannon(profile["classes"], own) for own in references.classes])
    nearest = words.argmin(axis=0)
    every = np.arange(len(nearest))
    words, classes = words[nearest, every], classes[nearest, every]
    root = np.sqrt(np.maximum(profile["n_words"], 1))
    strays = (classes > rules.class_limit + rules.class_slack / root) & (words > rules.word_limit + rules.word_slack / root)
    strays &= comparable & (profile["n_words"] >= rules.guard_words) & (references.common.sum() > 0)
    failed = _base_failed(profile, rules)
    columns = {name: profile[name] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    columns |= {
        "base_failed": failed,
        "language": np.where(words < 1, np.array(references.languages, dtype=object)[nearest], None),
        "class_distance": classes,
        "word_distance": words,
        "kept": ~failed & ~strays,
    }
    return pa.StructArray.from_arrays([pa.array(x) for x in columns.values()], list(columns))
