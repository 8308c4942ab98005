"""Linear-time, fault-tolerant parsing of HTML into text blocks and their nested elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from ordermill.llm.page_hints import FLOW_TAGS, HEADING_TAGS, Hints, Role, get_hints

# Elements that delimit a text block. Custom elements (names with a hyphen) do so too.
BLOCK_TAGS = FLOW_TAGS | frozenset(
    "article aside center details dialog div fieldset footer form header legend main menu nav search section table "
    "td th tr".split()
)
# Void elements have no content. Raw text content is neither parsed as markup nor treated as visible text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Tags that pages may omit, so they carry no layout information.
OPTIONAL_TAGS = frozenset("body head html tbody tfoot thead".split())
# Open elements that each start tag implicitly closes. Every block-level tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS),
}
# The title is only used to locate the headline. A longer one is assumed to be missing its end tag.
MAX_TITLE_LENGTH = 2_000

_MARKUP = re.compile(
    r"""<(?: !--(?:-?> | .*?(?:--!?>|\Z))
           | (?P<closing>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_OVERLONG_NUMBER = re.compile(r"(?<=&#)(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning the block indices ``[first, end)``.

    ``container`` is the element itself, except that flow elements such as paragraphs and lists use their parent's.
    """

    tag: str
    hints: Hints
    parent: Element | None = field(repr=False)
    first: int
    end: int = 0
    container: Element = field(init=False, repr=False)

    def __post_init__(self):
        self.container = self.parent.container if self.tag in FLOW_TAGS else self

    @property
    def blocks(self) -> int:
        return self.end - self.first

    def holds(self, block_index: int | None) -> bool:
        return block_index is not None and self.first <= block_index < self.end


class Block(NamedTuple):
    """Whitespace-normalized text with its innermost element and link count.

    ``linked`` is the link density, and ``furniture`` is the fraction of the text inside inline boilerplate.
    """

    text: str
    element: Element
    links: int
    linked: float
    furniture: float

    @property
    def unlinked(self) -> float:
        return len(self.text) * (1 - self.linked)


class _Inline(NamedTuple):
    """An open inline element, its block-level nesting depth, and the flags that apply to its text."""

    tag: str = ""
    depth: int = 0
    is_link: bool = False
    is_furniture: bool = False
    is_unseen: bool = False


def normalize_text(text: str) -> str:
    """Decode character references and collapse whitespace to single spaces."""
    return " ".join(_decode_entities(text).split())


def _decode_entities(text: str) -> str:
    return html.unescape(_OVERLONG_NUMBER.sub(r"\1", text) if "&#" in text else text)


class Outline:
    """A parsed page: its ``title``, ordered text ``blocks``, non-empty ``elements`` and ``empty`` elements.

    Parents precede their children. Missing end tags are inferred and unmatched ones are ignored. A single ``<br>``
    becomes a space, and two in a row end the block.
    """

    def __init__(self, page: str):
        self.title, self.blocks = "", []
        self.elements = [Element("body", get_hints("body", ""), None, 0)]
        self._open = self.elements.copy()
        self._inline = [_Inline()]
        self._open_tags = Counter()
        self._pieces, self._after_break = [], False
        pos = 0
        while match := _MARKUP.search(page, pos):
            self._text(page[pos : match.start()])
            pos = match.end()
            tag = (match["tag"] or "").lower()
            if not tag or tag in OPTIONAL_TAGS:
                continue
            if match["closing"]:
                self._end(tag)
            elif tag not in RAW_TEXT_TAGS:
                self._start(tag, match["attributes"])
            elif not match["attributes"].endswith("/"):
                start = pos
                pos = _RAW_END[tag].search(page, pos).start()
                if (
                    tag == "title"
                    and not self.title
                    and pos - start <= MAX_TITLE_LENGTH
                ):
                    self.title = normalize_text(page[start:pos])
        self._text(page[pos:])
        self._end_block()
        for element in self._open:
            element.end = len(self.blocks)
        self.empty = [element for element in self.elements[1:] if not element.blocks]
        self.elements[1:] = [element for element in self.elements[1:] if element.blocks]

    def is_title(self, block_index: int) -> bool:
        """Return whether the block is a substring of the page title, or a heading that extends a truncated title."""
        text, element, *_ = self.blocks[block_index]
        return text in self.title or (
            element.tag in HEADING_TAGS
            and self.title != ""
            and text.startswith(self.title)
        )

    def _text(self, text: str) -> None:
        if text and not self._inline[-1].is_unseen:
            self._pieces.append((_decode_entities(text), self._inline[-1]))
            self._after_break &= text.isspace()

    def _end_block(self) -> None:
        fragments, self._pieces, self._after_break = self._pieces, [], False
        if fragments and (
            text := " ".join("".join([fragment for fragment, _ in fragments]).split())
        ):
            total_chars = num_links = link_chars = boilerplate_chars = 0
            for fragment, inline in fragments:
                total_chars += (length := len(fragment.strip()))
                num_links += inline.tag == "a" and length > 0
                link_chars += length * inline.is_link
                boilerplate_chars += length * inline.is_furniture
            self.blocks.append(
                Block(
                    text,
                    self._open[-1],
                    num_links,
                    link_chars / total_chars,
                    boilerplate_chars / total_chars,
                )
            )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or ("-" in tag and self._open[-1].tag != "p"):
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_element()
            self.elements.append(
                Element(
                    tag, get_hints(tag, attributes), self._open[-1], len(self.blocks)
                )
            )
            self._open.append(self.elements[-1])
            self._open_tags[tag, True] += 1
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._text(" ")
            self._after_break = True
        elif (
            tag not in VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            if tag == "a":
                self._end(tag)
            role = get_hints(tag, attributes).role
            parent = self._inline[-1]
            is_link = parent.is_link or (tag == "a" and "href" in attributes.lower())
            is_hidden = parent.is_unseen or role in (Role.UNSEEN, Role.ADVERT)
            # In code, classes such as "comment" and "meta" mark syntax highlighting, not boilerplate.
            is_code = self._open_tags["pre", True] or self._open_tags["code", False]
            is_boilerplate = parent.is_furniture or (
                role is Role.FURNITURE and not is_code
            )
            self._inline.append(
                _Inline(tag, len(self._open), is_link, is_boilerplate, is_hidden)
            )
            self._open_tags[tag, False] += 1

    def _end(self, tag: str) -> None:
        if self._open_tags[tag, False]:
            while self._close_inline() != tag:
                pass
        elif self._open_tags[tag, True] or (
            tag in HEADING_TAGS and (tag := self._open[-1].tag) in HEADING_TAGS
        ):
            self._end_block()
            while self._close_element() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _close_inline(self) -> str:
        tag = self._inline.pop().tag
        self._open_tags[tag, False] -= 1
        return tag

    def _close_element(self) -> str:
        while self._inline[-1].depth >= len(self._open):
            self._close_inline()
        element = self._open.pop()
        element.end = len(self.blocks)
        self._open_tags[element.tag, True] -= 1
        return element.tag
