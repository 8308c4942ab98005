"""Separate a page's main content from boilerplate such as menus, footers, ads and comments."""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from ordermill.llm.markup import Block, Element, Outline
from ordermill.llm.page_hints import FLOW_TAGS, HEADING_TAGS, Role, slugify

# Labels that commonly introduce a boilerplate section.
_BOILERPLATE_LABEL = re.compile(
    r"(?:\d+ )?(?:(?:reader )?comments?|responses|replies|leave a (?:comment|reply)|table of contents"
    r"|related(?: articles| posts| stories)?|share(?: this)?|(?P<advert>advertisement|sponsored))[\W\d]*",
    re.IGNORECASE,
)
_ARTICLE_HINT = re.compile("article|content|entry|main|post|story")
_LANDMARK_TAGS = ("aside", "footer", "header", "nav")
_NON_CONTAINER_TAGS = FLOW_TAGS | {"td", "th", "tr"}
_NON_LABEL_TAGS = ("dd", "dt", "h1", "li", "pre", "td", "th")
_NON_SIGNATURE_TAGS = FLOW_TAGS - {"address", "h5", "h6"} | {"td", "th"}
MOSTLY_LINKS, LINKS_IN_A_ROW = 0.7, 3
LONGEST_SIGNATURE, LONGEST_SEPARATOR = 50, 3
# A paragraph this long is unlikely to be a date or a byline.
LEAD_CHARACTERS = 80
# Site names and widget titles have fewer words than this.
HEADLINE_WORDS = 4


class ClassifiedBlocks(NamedTuple):
    """Indices of candidate content blocks (``prose``) and of suspected boilerplate blocks (``suspect``)."""

    prose: list[int]
    suspect: list[int]


def classify_blocks(outline: Outline) -> ClassifiedBlocks:
    """Separate content from boilerplate and its labels, using markup hints and structural heuristics.

    If no text remains but the page declares exactly one article, the hints on its ancestors are misleading: they
    describe the layout, or a closing tag is missing. The page is then reclassified without those hints.
    """
    classified = _classify_with_evidence(outline, _ContentEvidence(outline))
    if not any(_is_text(outline.blocks[i]) for i in classified.prose) and (
        article := _find_single_article(outline)
    ):
        classified = _classify_with_evidence(
            outline, _ContentEvidence(outline, article)
        )
    prose_indices = set(classified.prose)
    return classified._replace(
        prose=[
            i
            for i in classified.prose
            if not _is_label(outline.blocks[i], i, prose_indices)
        ]
    )


def _is_text(block: Block) -> bool:
    return block.element.tag in ("h1", "p") or block.unlinked >= LEAD_CHARACTERS


def _find_single_article(outline: Outline) -> Element | None:
    """Return the outermost article element if there is exactly one and it is not in a sidebar or footer."""
    outermost, in_article = [], set()
    for element in (*outline.elements, *outline.empty):
        if element.parent in in_article or element.hints.role is Role.ARTICLE:
            outermost += [element] * (element.parent not in in_article)
            in_article.add(element)
    in_aside_or_footer = any(
        element.tag in ("aside", "footer") for element in _with_ancestors(outermost)
    )
    return outermost[0] if len(outermost) == 1 and not in_aside_or_footer else None


def _is_label(block: Block, index: int, prose_indices: set[int]) -> bool:
    """Check whether a block only labels boilerplate: an ad, links after a colon, or an excluded block below it."""
    if block.element.tag in _NON_LABEL_TAGS or not (
        label := _BOILERPLATE_LABEL.match(block.text)
    ):
        return False
    if label.end() < len(block.text):
        return (
            ":" in label[0]
            and block.unlinked <= label.end() + LONGEST_SEPARATOR * block.links
        )
    has_body = (
        index + 1 in prose_indices
        and block.element.parent is not None
        and block.element.parent.holds(index + 1)
    )
    return not has_body or (
        label["advert"] is not None and block.element.tag not in HEADING_TAGS
    )


def _classify_with_evidence(
    outline: Outline, evidence: _ContentEvidence
) -> ClassifiedBlocks:
    """Classify all blocks. In the article's own header, keep the headings and summary but drop bylines and dates."""
    dropped = set()
    suspect = set()
    headers = set()
    in_article = set()
    for element in outline.elements[1:]:
        parent = element.parent
        role = Role.FURNITURE if parent in dropped else evidence.role(element)
        if element.tag == "article" or parent in in_article:
            in_article.add(element)
        if role is Role.HEADER and parent not in suspect:
            (
                headers
                if parent in in_article or evidence.heads_a_text(element)
                else dropped
            ).add(element)
        elif role in (Role.UNSEEN, Role.ADVERT, Role.FURNITURE):
            dropped.add(element)
        elif parent in suspect or evidence.looks_like_furniture(
            element, parent in in_article
        ):
            suspect.add(element)
        elif parent in headers:
            headers.add(element)
    classified = ClassifiedBlocks([], [])
    for index, block in enumerate(outline.blocks):
        is_link_row = block.links >= LINKS_IN_A_ROW and block.linked >= MOSTLY_LINKS
        is_summary = (
            block.element in in_article
            and block.element.tag == "p"
            and block.unlinked >= LEAD_CHARACTERS
        )
        in_header = (
            block.element in headers
            and block.element.tag not in HEADING_TAGS
            and not is_summary
        )
        if not (
            block.element in dropped or block.furniture == 1 or is_link_row or in_header
        ):
            (
                classified.suspect if block.element in suspect else classified.prose
            ).append(index)
    return classified


class _ContentEvidence:
    """Content-based signals that can override an element's tag and class hints, either to keep or to exclude it."""

    def __init__(self, outline: Outline, article: Element | None = None):
        self._blocks = blocks = outline.blocks
        self._lengths = [0, *itertools.accumulate(len(block.text) for block in blocks)]
        self._unlinked = [0, *itertools.accumulate(block.unlinked for block in blocks)]
        headline_indices = [
            i for i, block in enumerate(blocks) if block.element.tag == "h1"
        ]
        title_indices = filter(
            outline.is_title, headline_indices + _find_secondary_headlines(blocks)
        )
        self._title = max(
            title_indices, key=lambda i: len(blocks[i].text), default=None
        )
        self._with_headline = _with_ancestors(
            blocks[i].element for i in headline_indices
        )
        mains = [
            element
            for element in outline.elements
            if element.hints.role is Role.MAIN or element is article
        ]
        self._with_main = _with_ancestors(mains)
        self._with_paragraph = _with_ancestors(
            block.element
            for block in blocks
            if block.element.tag == "p" and block.linked < MOSTLY_LINKS
        )
        self._threads = self._find_threads(outline.elements[1:])
        self._chapters = self._find_chapters(outline.elements[1:])

    def role(self, element: Element) -> Role:
        has_boilerplate_hint = element.hints.role in (
            Role.ADVERT,
            Role.FURNITURE,
            Role.HEADER,
        )
        is_false_positive = has_boilerplate_hint and (
            self._wraps_article(element) or self._is_part_of_text(element)
        )
        return Role.PLAIN if is_false_positive else element.hints.role

    def looks_like_furniture(self, element: Element, is_in_article: bool) -> bool:
        if element in self._with_headline or element in self._with_main:
            return False
        # Treat a nested article as a comment on the outer one.
        is_comment = element in self._threads or (
            is_in_article and element.tag == "article"
        )
        return is_comment or self._is_menu(element) or self._is_labelled(element)

    def heads_a_text(self, header: Element) -> bool:
        """Check whether a header belongs to an article rather than the site, from hints or a following paragraph."""
        following = self._blocks[min(header.end, len(self._blocks) - 1)].element
        has_paragraph = (
            following.tag == "p"
            and following.parent is header.parent
            and header.parent.parent is not None
        )
        return has_paragraph or bool(
            _ARTICLE_HINT.search(header.parent.hints.step + header.hints.step)
        )

    def _wraps_article(self, element: Element) -> bool:
        """Check whether an element wraps the article, as a page-wide form or a ``content-sidebar`` container can."""
        if element in self._with_main:
            return True
        if element.tag in _LANDMARK_TAGS or element.blocks < 2:
            return False
        if element.holds(self._title) and element.hints.role is not Role.HEADER:
            return True
        has_most_text = (
            2 * (self._unlinked[element.end] - self._unlinked[element.first])
            > self._unlinked[-1]
        )
        is_page_form = (
            element.tag == "form"
            and element.parent.parent is None
            and not self._with_headline
        )
        return has_most_text and (element in self._with_headline or is_page_form)

    def _is_part_of_text(self, element: Element) -> bool:
        """Check for content with misleading hints: a section about menus, a table header, or a citation footer."""
        is_table_header = (
            element.tag in ("th", "tr")
            and self._blocks[element.first].element.container.tag == "th"
        )
        is_citation = element.tag == "footer" and element.parent.tag in (
            "blockquote",
            "figure",
        )
        return (
            element in self._chapters
            or (is_table_header and element.hints.role is Role.HEADER)
            or is_citation
        )

    def _find_chapters(self, elements: list[Element]) -> set[Element]:
        """Find sections whose id is their heading's slug, if a similar one with a neutral id confirms the pattern."""
        sections = []
        for element in elements:
            if (
                element.hints.anchor
                and (heading := self._blocks[element.first]).element.parent is element
            ):
                matches_anchor = (
                    heading.element.tag in HEADING_TAGS
                    and slugify(heading.text) == element.hints.anchor
                )
                sections += [element] * (
                    matches_anchor and not _BOILERPLATE_LABEL.fullmatch(heading.text)
                )
        selectors = {
            (element.tag, element.hints.classes)
            for element in sections
            if element.hints.role is Role.PLAIN
        }
        return {
            element
            for element in sections
            if (element.tag, element.hints.classes) in selectors
        }

    def _is_menu(self, element: Element) -> bool:
        is_list = element.tag in ("ol", "ul") and element.blocks > 1
        if element in self._with_paragraph or (
            element.tag in _NON_CONTAINER_TAGS and not is_list
        ):
            return False
        length, unlinked = (
            sums[element.end] - sums[element.first]
            for sums in (self._lengths, self._unlinked)
        )
        return unlinked <= (1 - MOSTLY_LINKS) * length

    def _is_labelled(self, element: Element) -> bool:
        first = self._blocks[element.first]
        is_container = (
            element.tag not in _NON_CONTAINER_TAGS and element.hints.role is Role.PLAIN
        )
        return (
            is_container
            and element in (first.element, first.element.parent)
            and bool(_BOILERPLATE_LABEL.fullmatch(first.text))
        )

    def _find_threads(self, elements: list[Element]) -> set[Element]:
        """Find comment threads: similar siblings that all have bylines, and their parent if it adds at most a heading."""
        siblings, threads = defaultdict(list), set()
        for element in elements:
            if element.blocks > 1 and (
                element.tag == "li" or element.tag not in _NON_CONTAINER_TAGS
            ):
                siblings[element.parent, element.hints.step].append(element)
        for (parent, _), entries in siblings.items():
            has_bylines = len(entries) > 1 and frozenset.intersection(
                *map(self._signatures, entries)
            )
            if has_bylines and self._follows_text(entries[0].first, entries[-1].end):
                n_other_blocks = parent.blocks - sum(entry.blocks for entry in entries)
                include_parent = n_other_blocks == (
                    self._blocks[parent.first].element.tag in HEADING_TAGS
                )
                threads.update(entries, [parent] * include_parent)
        return threads

    def _follows_text(self, start: int, end: int) -> bool:
        """Check whether a block range follows the body text, as comments do. Earlier ranges are steps or questions."""
        if not start or self._blocks[start - 1].element.tag == "h1":
            return False
        following = self._blocks[min(end, len(self._blocks) - 1)].element
        continues = (
            following.tag == "p"
            and following.parent.parent is not None
            and following.parent.holds(start - 1)
        )
        return not continues

    def _signatures(self, entry: Element) -> frozenset[tuple]:
        """Locate an entry's byline or date: a short first or last line whose markup differs from the other end's."""
        ends = self._blocks[entry.first], self._blocks[entry.end - 1]
        return frozenset(
            (position, line.element.hints.step)
            for position, (line, other) in enumerate([ends, ends[::-1]])
            if len(line.text) <= LONGEST_SIGNATURE
            and line.element.hints.step != other.element.hints.step
            and (
                line.element.tag not in _NON_SIGNATURE_TAGS
                or (line.element.tag == "p" and line.element.hints.classes)
            )
        )


def _find_secondary_headlines(blocks: list[Block]) -> list[int]:
    """Return the indices of headline-length ``h2`` blocks that are directly followed by a paragraph."""
    return [
        index
        for index, (block, next_block) in enumerate(itertools.pairwise(blocks))
        if (block.element.tag, next_block.element.tag) == ("h2", "p")
        and block.text.count(" ") + 1 >= HEADLINE_WORDS
    ]


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited
