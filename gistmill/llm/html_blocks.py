"""Parse HTML into text blocks with their tag paths. Parsing runs in linear time and never fails on any input."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level tags: prose tags hold running text, and region tags divide the page into regions.
PROSE_TAGS = HEADINGS | frozenset(
    """address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary
    table tbody tfoot thead tr ul""".split()
)
_REGION_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav section td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | _REGION_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a paragraph or heading.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Tags, and keywords in the naming attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr
    header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies
    reply respond share sidebar sidenav signup social sponsor sponsored submenu subnav subscribe toolbar topbar
    topnav""".split()
)
_NAMING_ATTRIBUTES = ("class", "id", "itemprop", "role")

# These indicate boilerplate only on an exact match: page builders wrap articles in classes like "text-widget".
_BOILERPLATE_NAMES = frozenset(("side", "widget", "widgets"))

# Tags, roles and itemprop values that identify the main content, and its conventional class names.
_LANDMARKS = {"article": "article", "articleBody": "article", "main": "main"}
_CONTENT_NAME = re.compile(
    r"(?i)(?<!\S)(?:(?:article|entry|main|post|story)(?:[-_]*(?:body|content))?|content)(?!\S)"
)
_HIDDEN_STYLE = re.compile(r"(?i)display\s*+:\s*+none|visibility\s*+:\s*+hidden")

# In code listings and table headers, names such as "comment" and "header" describe the content itself.
_LITERAL_TAGS = ("pre", "thead", "th")

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^<>]*+(?<=/)>).*?(?:</(?P=raw)[^>]*+>?|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?
    | (?P<text>[^<]++|<)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Modifier and taxonomy classes, which describe an element's features or topic rather than its role.
_QUALIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block, link or boilerplate element. Elements with the same tags and classes from the root share a ``path``."""

    tag: str
    parent: "Element | None"
    path: int
    block: "Element | None" = None
    landmark: str | None = None
    is_furniture: bool = False
    is_linked: bool = False
    is_hidden: bool = False


class Block(NamedTuple):
    """The text between two block boundaries, with the number of characters inside links."""

    element: Element
    text: str
    linked_chars: int


class Page:
    """A parsed page: its ``elements``, parents first, and its non-empty ``blocks`` in document order."""

    def __init__(self, markup: str) -> None:
        self._current = Element("", None, 0)
        self._current.block = self._current
        self.elements, self.blocks = [self._current], []
        self._paths, self._open = {}, Counter()
        self._texts = []
        self._linked_chars = 0
        self._after_break = False
        for token in _TOKEN.finditer(_OVERLONG_REFERENCE.sub("�", markup)):
            if token["text"]:
                self._add_text(html.unescape(token["text"]))
            elif token["closing"]:
                self._end(token["tag"].lower())
            elif token["tag"]:
                self._start(token["tag"].lower(), token["attributes"])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._current.is_hidden:
            self._texts.append(text)
            self._linked_chars += len(text.strip()) * self._current.is_linked
            self._after_break &= text.isspace()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._texts.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (open_tag := self._current.block.tag) in {
                "p",
                *HEADINGS,
                *_IMPLICITLY_CLOSED_BY.get(tag, ()),
            }:
                self._end(open_tag)
            self._open_element(tag, raw_attributes)
        elif tag not in _VOID_TAGS and (tag == "a" or not raw_attributes.endswith("/")):
            self._open_element(tag, raw_attributes)

    def _open_element(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        if self._current.block.tag in HEADINGS:
            attributes = _strip_anchor_attributes(attributes)
        is_block = tag in _BLOCK_TAGS
        is_link = tag == "a" and "href" in attributes
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or _has_boilerplate_name(tag, attributes)
            and not self._is_literal(tag)
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        # Also track a plain element nested in one with the same tag, or its end tag would close the outer element.
        if is_block or is_link or is_boilerplate or is_hidden or self._open[tag]:
            parent = self._current
            path_key = (
                parent.path,
                tag,
                *_NAME_WORD.findall(
                    attributes.get("class") or attributes.get("id", "")
                ),
            )
            element = Element(
                tag, parent, self._paths.setdefault(path_key, len(self._paths) + 1)
            )
            element.block = element if is_block else parent.block
            element.landmark = _classify_landmark(tag, attributes)
            element.is_furniture = is_boilerplate
            element.is_linked = is_link or parent.is_linked
            element.is_hidden = (
                is_hidden or parent.is_hidden or is_boilerplate and not is_block
            )
            self.elements.append(element)
            self._current = element
            self._open[tag] += 1

    def _is_literal(self, tag: str) -> bool:
        return tag in _LITERAL_TAGS or any(
            self._open[literal_tag] for literal_tag in _LITERAL_TAGS
        )

    def _end(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while 0 <= target_depth < self._open[tag]:
            if self._current.tag in _BLOCK_TAGS:
                self._end_block()
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(self._current.block, text, min(self._linked_chars, len(text)))
            )
        self._texts, self._linked_chars, self._after_break = [], 0, False


def _has_boilerplate_name(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether the naming attributes mark an element as boilerplate.

    Top-level elements and headings are exempt, as their classes describe page layout and styling respectively.
    """
    if not attributes or tag in ("html", "body", "main", *HEADINGS):
        return False
    names = _QUALIFIER.sub(
        "", " ".join(attributes.get(name, "") for name in _NAMING_ATTRIBUTES)
    )
    words = map(str.lower, _NAME_WORD.findall(names))
    return not (
        _BOILERPLATE_WORDS.isdisjoint(words)
        and _BOILERPLATE_NAMES.isdisjoint(names.split())
    )


def _classify_landmark(tag: str, attributes: dict[str, str]) -> str | None:
    """Return ``article`` or ``main`` for a semantic landmark, ``named`` for a class or id match, or None."""
    for candidate in (tag, attributes.get("role"), attributes.get("itemprop")):
        if candidate in _LANDMARKS:
            return _LANDMARKS[candidate]
    is_named = tag in _REGION_TAGS and any(
        _CONTENT_NAME.search(attributes.get(name, "")) for name in ("class", "id")
    )
    return "named" if is_named else None


def _strip_anchor_attributes(attributes: dict[str, str]) -> dict[str, str]:
    """Drop anchor attributes inside a heading, where ids repeat the text and fragment links point to the heading."""
    ignored = (
        ("id", "href", "class")
        if attributes.get("href", "").startswith("#")
        else ("id",)
    )
    return {name: value for name, value in attributes.items() if name not in ignored}
