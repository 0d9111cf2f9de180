"""Extract a page's visible text as one line per block, and classify each line from its markup.

Like a browser, the parser tolerates malformed HTML such as unclosed and stray tags. It runs in
time linear in the length of the page.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from itertools import accumulate
from typing import NamedTuple

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
        | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}
          (?: (?<=/)> | >?(?P<content>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z) )
        | (?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
        | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*"?|'[^']*'?|\S*))?""")
# These references are far outside the Unicode range and may exceed Python's int parsing limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd td th caption figcaption".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body br center details dialog div dl fieldset figure footer form header "
    "hgroup hr html legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_SIBLING_CLOSED_TAGS = frozenset("li dt dd td th".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead banner footer contentinfo copyright side sidebar aside complementary widget
    related recommended ad ads advert adverts advertisement advertising sponsor sponsored promo
    notice alert cookie cookies consent gdpr popup modal dialog newsletter subscribe signup login
    search share sharing social comment comments reply replies discussion""".split()
)
# Classes with these prefixes describe content or state (e.g. `has-sidebar`) and are ignored.
_QUALIFIERS = frozenset("has no with without is tag category".split())


class LineRole(IntEnum):
    """A line's role per the markup: boilerplate (FURNITURE), PROSE, or no signal (UNMARKED)."""

    FURNITURE = 0
    UNMARKED = 1
    PROSE = 2


class Outline(NamedTuple):
    lines: list[str]
    roles: list[LineRole]
    # The title and h1 headings, which duplicates of a page have in common.
    headline: str


def parse_outline(page: str) -> Outline:
    """Parse HTML into lines. Decodes character references, collapses whitespace, splits on `<br>`."""
    parser, pos = _OutlineParser(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > pos:
            parser.add_text(page[pos : match.start()])
        pos = match.end()
        raw_tag, content, closing_slash, tag, attributes = match.groups("")
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        elif raw_tag.lower() == "title":
            parser.title = parser.title or content
    parser.add_text(page[pos:])
    return parser.finish()


@dataclass(slots=True)
class _BoilerplateRegion:
    """The line range of an element marked as boilerplate."""

    first: int
    is_header: bool
    end: int = -1


class _Element(NamedTuple):
    """An open element and the context that applies to the text inside it."""

    name: str = ""
    block: str = ""
    region: _BoilerplateRegion | None = None
    in_article: bool = False
    in_main: bool = False
    in_prose: bool = False
    in_link: bool = False
    hidden: bool = False


class _Line(NamedTuple):
    text: str
    element: _Element
    only_links: bool


class _OutlineParser:
    def __init__(self):
        self.title = ""
        self._lines: list[_Line] = []
        self._open = [_Element()]
        self._open_names = Counter()
        self._pending: list[str] = []
        self._only_links = True

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if text and not element.hidden:
            text = html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text))
            self._pending.append(text)
            if self._only_links and not element.in_link:
                self._only_links = not any(map(str.isalnum, text))

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_line()
            if tag != "br" and self._open_names["p"]:
                self.close("p")
            if (
                tag in _SIBLING_CLOSED_TAGS
                and self._open[-1].block in _SIBLING_CLOSED_TAGS
            ):
                self.close(self._open[-1].block)
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag in _NON_TEXT_TAGS):
            return
        parent = self._open[-1]
        words, hidden = _parse_attributes(attributes)
        boilerplate_markers = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
        if tag in ("html", "body", "main"):
            boilerplate_markers = set()
        region = parent.region
        if boilerplate_markers and is_block:
            is_header_only = boilerplate_markers == {"header"} and (
                region is None or region.is_header
            )
            region = _BoilerplateRegion(len(self._lines), is_header_only)
        is_inline_boilerplate = (
            bool(boilerplate_markers) and not is_block and not parent.in_prose
        )
        self._open_names[tag] += 1
        self._open.append(
            _Element(
                tag,
                tag if is_block else parent.block,
                region,
                parent.in_article or tag == "article",
                parent.in_main or tag == "main",
                parent.in_prose or tag in _PROSE_TAGS,
                parent.in_link or tag == "a",
                parent.hidden
                or hidden
                or is_inline_boilerplate
                or tag in _NON_TEXT_TAGS,
            )
        )

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        if tag in _BLOCK_TAGS:
            self._end_line()
        remaining = self._open_names[tag] - 1
        while self._open_names[tag] > max(remaining, 0):
            if self._open[-1].name in _BLOCK_TAGS:
                self._end_line()
            element = self._open.pop()
            self._open_names[element.name] -= 1
            if element.region is not self._open[-1].region:
                element.region.end = len(self._lines)

    def finish(self) -> Outline:
        self._end_line()
        headings = (line.text for line in self._lines if line.element.block == "h1")
        headline = " ".join([*self.title.split(), *headings])
        return Outline(
            [line.text for line in self._lines], _classify_lines(self._lines), headline
        )

    def _end_line(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                only_links = self._only_links and any(map(str.isalnum, text))
                self._lines.append(_Line(text, self._open[-1], only_links))
            self._pending, self._only_links = [], True


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return the words in an element's class, id and role, and whether the element is hidden."""
    words, hidden = set(), False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            for label in value.split():
                parts = [part.lower() for part in _NAME_PART.findall(label)]
                if _QUALIFIERS.isdisjoint(parts[:1]):
                    words.update(parts)
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            hidden = True
    return words, hidden


def _classify_lines(lines: list[_Line]) -> list[LineRole]:
    """Assign a role to each line.

    If the page has an `<article>` or `<main>` element, everything outside it is boilerplate,
    except for the headline when there is none inside.
    """
    content_mask = _non_boilerplate_mask(lines)
    elements = [
        line.element for line, is_content in zip(lines, content_mask) if is_content
    ]
    has_article = any(element.in_article for element in elements)
    has_main = any(element.in_main for element in elements)

    def in_body(element: _Element) -> bool:
        return element.in_article if has_article else element.in_main or not has_main

    has_headline = any(
        element.block == "h1" and in_body(element) for element in elements
    )

    def classify(line: _Line) -> LineRole:
        element = line.element
        is_headline = line.element.block == "h1"
        if element.in_article:
            is_prose = element.in_prose and (is_headline or not line.only_links)
            return LineRole.PROSE if is_prose else LineRole.UNMARKED
        if is_headline:
            return (
                LineRole.UNMARKED
                if in_body(element) or not has_headline
                else LineRole.FURNITURE
            )
        return (
            LineRole.UNMARKED
            if in_body(element) and not line.only_links
            else LineRole.FURNITURE
        )

    return [
        classify(line) if is_content else LineRole.FURNITURE
        for line, is_content in zip(lines, content_mask)
    ]


def _non_boilerplate_mask(lines: list[_Line]) -> list[bool]:
    """Flag lines outside boilerplate regions, plus h1 lines in headers and lines in page wrappers.

    A region is a page wrapper, regardless of its name, if it contains an h1 and most of the text.
    """
    cumulative_chars = list(accumulate((len(line.text) for line in lines), initial=0))
    cumulative_headings = list(
        accumulate((line.element.block == "h1" for line in lines), initial=0)
    )

    def is_wrapper(region: _BoilerplateRegion) -> bool:
        has_most_text = (
            2 * (cumulative_chars[region.end] - cumulative_chars[region.first])
            > cumulative_chars[-1]
        )
        return (
            has_most_text
            and cumulative_headings[region.end] > cumulative_headings[region.first]
        )

    def is_content(element: _Element) -> bool:
        if element.region is None:
            return True
        return (
            element.block == "h1"
            if element.region.is_header
            else is_wrapper(element.region)
        )

    return [is_content(line.element) for line in lines]
