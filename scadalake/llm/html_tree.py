"""Web pages as trees of blocks: elements that break lines, and the text runs between them."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

# Elements that start and end a block of text; all others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hgroup hr html legend li main menu nav ol optgroup option p pre section summary table tbody td tfoot th thead tr ul".split()
)
ARTICLES = ("article", "main")
# Words in the class or role of an element that doesn't belong to an article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies disclaimer disqus footer form login masthead menu modal nav navbar navigation newsletter notice popup promo"
    " related replies reply search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Ids are often made from headings, so they only count on plain containers, and only if they consist of such words
# and of words for places. Within an article, they can only mark reader comments.
_CONTAINERS = ("div", "ul", "ol", "dl", "table")
_PLACES = frozenset("area bar block bottom box container global left list main page primary right secondary section site top wrapper".split())
_COMMENTS = frozenset("comment comments disqus replies reply".split())
# What an opening tag ends if it is still open.
_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
    "body": {"head"},
}
_VOID = {"hr"}
_DEEPEST = 200

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|iframe|textarea|title|svg|select|button)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |</?[a-zA-Z!?][^>]*>
    |(?P<text>[^<]+|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_VALUE = r"""\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
_NAMES = re.compile(rf"\b(?:class|role){_VALUE}", re.IGNORECASE)
_ID = re.compile(rf"(?<![^\s\"'/])id{_VALUE}", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """A block element: its tag, the words that name its kind, and what it holds in order."""

    tag: str
    names: tuple[str, ...] = ()
    parts: list[Element | str] = field(default_factory=list)

    @property
    def key(self) -> str:
        """What elements of the same kind share on all pages of a site."""
        return ".".join((self.tag, *self.names))


def _words(pattern: re.Pattern, attributes: str) -> list[str]:
    """The lower-case words in the values of an element's attributes."""
    values = " ".join("".join(found) for found in pattern.findall(attributes))
    return [word for word in re.split(r"[^a-z]+", values.lower()) if word]


def _names(tag: str, attributes: str, in_article: bool) -> tuple[str, ...]:
    """The words that name the kind of an element: its class and role, and its id if that marks boilerplate."""
    names = _words(_NAMES, attributes)
    if tag in _CONTAINERS:
        own = set(_words(_ID, attributes))
        marks = _COMMENTS if in_article else BOILERPLATE_NAMES
        if own & marks and own <= marks | _PLACES:
            names += sorted(own)
    return tuple(dict.fromkeys(names))


def parse(page: str) -> Element:
    """The block tree of a page.

    Comments, scripts, styles and form controls are left out. Missing end tags
    are supplied the way browsers do, and unexpected ones ignored. Elements
    nested deeper than any real page needs are part of the block around them.
    """
    root = Element("html")
    open_elements, run = [root], []

    def close_run() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            open_elements[-1].parts.append(text)
        run.clear()

    for token in _TOKEN.finditer(page):
        text, tag = token["text"], token["tag"]
        if text:
            run.append(text)
            continue
        tag = tag.lower() if tag else ""
        if tag == "br":
            run.append(" ")
        if tag not in BLOCKS or tag == "html":
            continue
        close_run()
        if token["end"]:
            if any(element.tag == tag for element in open_elements[1:]):
                while open_elements.pop().tag != tag:
                    pass
            continue
        while len(open_elements) > 1 and (open_elements[-1].tag == "p" or open_elements[-1].tag in _ENDS.get(tag, ())):
            open_elements.pop()
        if len(open_elements) > _DEEPEST:
            continue
        names = ()
        if token["attributes"]:
            names = _names(tag, token["attributes"], any(element.tag in ARTICLES for element in open_elements))
        element = Element(tag, names)
        open_elements[-1].parts.append(element)
        if tag not in _VOID:
            open_elements.append(element)
    close_run()
    return root
