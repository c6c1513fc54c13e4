"""Main text of web pages, found with wrappers inferred from all pages of a site.

A wrapper is a regular expression without alternatives over a site's pages. It
starts as the first page and is aligned with one page after the other: text
that differs becomes a slot, a block that some pages lack becomes optional,
and blocks that come several times or in changing order become a repeated
group. Wrappers align with each other the same way, so each part of the input
infers its own, and these are merged.

The wrapper tells which part of the site's pages holds the article. Pages are
then read along the wrapper, and only that part is kept.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from scadalake.llm.html_tree import ARTICLES, BOILERPLATE_NAMES, Element, parse

# Elements that never belong to an article.
BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer form head menu nav".split())
_TEXT = "#text"
_VARIES = 0
_SALTS = 32
# Share of the text in article and main elements that the one with the article must hold.
_MAIN_SHARE = 0.8


@dataclass(slots=True)
class Wrapper:
    """One kind of block in a wrapper, and the kinds it holds in order.

    ``text`` is the hash of a text run that is the same on all pages, or 0 for
    a slot. Neighbours that are in ``disorder`` form one repeated group.
    """

    key: str
    optional: bool = False
    repeated: bool = False
    disorder: bool = False
    text: int = _VARIES
    characters: int = 0
    pages: int = 1
    parts: list[Wrapper] = field(default_factory=list)

    @classmethod
    def of(cls, element: Element) -> Wrapper:
        """The wrapper of a single page."""
        result = cls(element.key)
        place = {}
        for part in element.parts:
            if isinstance(part, str):
                own = cls(_TEXT, text=xxh3_64_intdigest(part) or 1, characters=len(part))
            else:
                own = cls.of(part)
            at = place.setdefault(own.key, len(place))
            if at == len(result.parts):
                result.parts.append(own)
                continue
            result.parts[at].align(own)
            result.parts[at].pages = 1
            result.parts[at].repeated = True
            for between in result.parts[at:] if at < len(result.parts) - 1 else ():
                between.disorder = True
        return result

    def align(self, other: Wrapper) -> None:
        """Widen this wrapper until it also covers another one."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.disorder |= other.disorder
        self.text = self.text if self.text == other.text else _VARIES
        self.characters += other.characters
        self.pages += other.pages
        theirs = {part.key for part in other.parts}
        for part in self.parts:
            part.optional |= part.key not in theirs
        last = -1
        for part in other.parts:
            at = next((at for at, own in enumerate(self.parts) if own.key == part.key), None)
            if at is None:
                part.optional = True
                last += 1
                self.parts.insert(last, part)
                continue
            self.parts[at].align(part)
            for between in self.parts[at : last + 1] if at < last else ():
                between.disorder = True
            last = max(last, at)

    def expression(self) -> str:
        """The wrapper as a readable regular expression."""
        if self.key == _TEXT:
            inner = "(.*)" if self.text == _VARIES else "text"
        else:
            inner, group = "", []
            for part in self.parts:
                if group and not part.disorder:
                    inner, group = f"{inner}({''.join(group)})+", []
                group, inner = ([*group, part.expression()], inner) if part.disorder else (group, inner + part.expression())
            inner = f"<{self.key}>{inner}{f'({"".join(group)})+' if group else ''}</{self.key}>"
        mark = ("*" if self.optional else "+") if self.repeated else "?" * self.optional
        return f"({inner}){mark}" if mark else inner

    def to_row(self) -> list:
        """The wrapper as nested lists, for JSON."""
        flags = self.optional + 2 * self.repeated + 4 * self.disorder
        return [self.key, flags, self.text, self.characters, self.pages, [part.to_row() for part in self.parts]]

    @classmethod
    def from_row(cls, row: list) -> Wrapper:
        """The wrapper that ``to_row`` gave."""
        key, flags, text, characters, pages, parts = row
        return cls(key, bool(flags & 1), bool(flags & 2), bool(flags & 4), text, characters, pages, [cls.from_row(part) for part in parts])

    @property
    def is_boilerplate(self) -> bool:
        """Whether the kind of block never belongs to an article."""
        tag, *names = self.key.split(".")
        return tag in BOILERPLATE_TAGS or not BOILERPLATE_NAMES.isdisjoint(names)

    def slot_characters(self) -> int:
        """How much text in slots the block holds, boilerplate aside."""
        if self.key == _TEXT:
            return self.characters if self.text == _VARIES or self.pages == 1 else 0
        return 0 if self.is_boilerplate else sum(part.slot_characters() for part in self.parts)


def article_path(wrapper: Wrapper) -> tuple[str, ...]:
    """The keys that lead from the page to the block with the article.

    That is the outermost article or main element with most of the text in
    such elements, or the block around it that also holds the headline. Without
    one, it is the innermost block that leaves out no text but boilerplate.
    """
    found = [(path, own) for path, own in _blocks(wrapper, ()) if own.key.split(".")[0] in ARTICLES]
    if found:
        most = max(own.slot_characters() for _, own in found)
        path, block = min(((path, own) for path, own in found if own.slot_characters() >= _MAIN_SHARE * most), key=lambda place: len(place[0]))
        around = {(): wrapper} | dict(_blocks(wrapper, ()))
        outer = (path[:depth] for depth in range(len(path) - 1, -1, -1) if _has_headline(around[path[:depth]]))
        return path if _has_headline(block) else next(outer, path)
    path, block = (), wrapper
    while True:
        inner = max((part for part in block.parts if part.key != _TEXT), key=Wrapper.slot_characters, default=None)
        if inner is None or inner.repeated or not inner.slot_characters() or inner.slot_characters() < block.slot_characters():
            return path
        path, block = (*path, inner.key), inner


def _has_headline(wrapper: Wrapper) -> bool:
    """Whether a block holds a main headline that differs between pages."""
    return any(own.key.split(".")[0] == "h1" and own.slot_characters() for _, own in _blocks(wrapper, ()))


def _blocks(wrapper: Wrapper, path: tuple[str, ...]) -> Iterator[tuple[tuple[str, ...], Wrapper]]:
    for part in wrapper.parts:
        if part.key != _TEXT and not part.is_boilerplate:
            yield (*path, part.key), part
            yield from _blocks(part, (*path, part.key))


def read_along(page: Element, wrapper: Wrapper, path: tuple[str, ...]) -> list[str]:
    """The text blocks of a page that lie in the wrapper's article.

    Text that all pages of the site share is left out unless it stands inside
    an article or main element, as are headers outside of one that hold no
    headline of the page.
    """
    result: list[str] = []

    def visit(element: Element, own: Wrapper, left: tuple[str, ...], named: bool) -> None:
        kinds = {part.key: part for part in own.parts}
        for part in element.parts:
            if isinstance(part, str):
                shared = kinds[_TEXT].text != _VARIES and kinds[_TEXT].pages > 2 if _TEXT in kinds else False
                if not left and (named or not shared):
                    result.append(part)
                continue
            kind = kinds.get(part.key)
            if kind is None or kind.is_boilerplate or (left and left[0] != part.key):
                continue
            if part.tag == "header" and not named and not _has_headline(kind):
                continue
            visit(part, kind, left[1:], named or part.tag in ARTICLES)

    visit(page, wrapper, path, False)
    return result


def main_text(page: str | None, wrapper: Wrapper | None, path: tuple[str, ...]) -> str:
    """The article of a page, one line per block.

    If the site's wrapper finds nothing on a page, the page's own one is used.
    """
    tree = parse(page or "")
    blocks = read_along(tree, wrapper, path) if wrapper else []
    if not blocks:
        wrapper = Wrapper.of(tree)
        blocks = read_along(tree, wrapper, article_path(wrapper))
    return "\n".join(blocks)


def site_of(url: Column) -> Column:
    """The host that a URL names, in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url.cast("string"), r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1), F.lit("")))


def infer_wrappers(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """One wrapper per site, as (site, wrapper) with the wrapper in JSON.

    Each batch of pages gives one wrapper per site. These are merged in two
    steps, first within a fixed number of shares, so that a site with very many
    pages keeps several tasks busy and none reads its pages together.
    """

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Wrapper] = {}
            for site, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                wrapper = Wrapper.of(parse(own.as_py()))
                if site in found:
                    found[site].align(wrapper)
                else:
                    found[site] = wrapper
            yield _as_batch(found)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        site, merged = "", None
        for batch in batches:
            for site, row in zip(batch.column("site").to_pylist(), batch.column("wrapper")):
                wrapper = Wrapper.from_row(json.loads(row.as_py()))
                if merged is None:
                    merged = wrapper
                else:
                    merged.align(wrapper)
        yield _as_batch({site: merged} if merged else {})

    schema = "site string, wrapper string"
    found = pages.where(F.col(page).isNotNull()).select(site_of(F.col(url)).alias("site"), F.col(page).cast("string")).mapInArrow(infer, schema)
    share = F.pmod(F.xxhash64("wrapper"), F.lit(_SALTS))
    return found.groupBy("site", share).applyInArrow(merge, schema).groupBy("site").applyInArrow(merge, schema)


def _as_batch(found: dict[str, Wrapper]) -> pa.RecordBatch:
    rows = [json.dumps(wrapper.to_row(), separators=(",", ":")) for wrapper in found.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(rows, pa.string())], ["site", "wrapper"])


def extract_articles(pages: DataFrame, wrappers: DataFrame, url: str = "url", page: str = "html", text: str = "text") -> DataFrame:
    """The pages' columns except the HTML, and the main text as column ``text``.

    ``wrappers`` is what ``infer_wrappers`` gave for these or other pages of
    the same sites; write it to a table first, since it is built from all pages.
    Pages without HTML have an empty text. Pages without a usable URL count as
    one site. A column that is already called ``text`` is replaced.
    """
    @F.arrow_udf("string")
    def extract(html: pa.Array, wrapper: pa.Array) -> pa.Array:
        known: dict[str | None, tuple] = {None: (None, ())}
        result = []
        for own, row in zip(html, wrapper.to_pylist()):
            if row not in known:
                parsed = Wrapper.from_row(json.loads(row))
                known[row] = parsed, article_path(parsed)
            result.append(main_text(own.as_py(), *known[row]))
        return pa.array(result, pa.string())

    pages, wrappers = pages.alias("pages"), wrappers.alias("wrappers")
    joined = pages.join(wrappers, site_of(F.col(f"pages.{url}")) == F.col("wrappers.site"), "left")
    kept = [F.col(f"pages.{name}") for name in pages.columns if name not in (page, text)]
    return joined.select(*kept, extract(F.col(f"pages.{page}").cast("string"), F.col("wrappers.wrapper")).alias(text))
