"""Score a page's container elements and extract the article text from the selected one.

A container's score is its direct prose plus that of its highest-scoring group of similar children, minus the prose
in its other children. A multi-section article therefore outscores each of its sections, but a wrapper around an
article and a sidebar does not outscore the article.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence

from xxhash import xxh3_64_intdigest

from ordermill.llm.furniture import (
    HEADLINE_WORDS,
    LEAD_CHARACTERS,
    MOSTLY_LINKS,
    classify_blocks,
)
from ordermill.llm.markup import Element, Outline
from ordermill.llm.page_hints import FLOW_TAGS, HEADING_TAGS, Role

# The first paragraph after the headline is the "lead".
LEAD_WEIGHT, DECLARED_WEIGHT = 4, 3
BLOCKS_BELOW_HEADLINE = 3


def fingerprint(text: str, seed: int = 0) -> int:
    """Return a hash of ``text`` that fits in a long. Pass the previous hash as ``seed`` to chain hashes."""
    return xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


class Page:
    """A parsed page, with ``scores`` for containers holding non-boilerplate text and ``paths`` for all elements.

    A path is the hash of the normalized selector steps from the root to an element. Text at ``boilerplate_paths``,
    other than headings, is always treated as boilerplate.
    """

    def __init__(self, html: str | None, boilerplate_paths: Collection[int] = ()):
        outline = Outline(html or "")
        self._blocks = outline.blocks
        self._elements = outline.elements
        self.paths: dict[Element, int] = {}
        for element in (*outline.elements, *outline.empty):
            self.paths[element] = fingerprint(
                element.hints.step, self.paths.get(element.parent, 0)
            )
        prose, self._suspect = classify_blocks(outline)
        self._prose = [
            idx
            for idx in prose
            if self._path_of(idx) not in boilerplate_paths or self._is_heading(idx)
        ]
        self._headline = self._find_headline(outline)
        self._lead = self._find_lead()
        self.scores = self._score()

    def choice(self, preferred_paths: Sequence[int] = ()) -> Element | None:
        """Select the best container at the first match in ``preferred_paths``, falling back to the highest score.

        Return None if a preferred path exists but has no content, and there is no headline with a lead elsewhere.
        """
        for path in preferred_paths:
            if matches := [
                element for element in self.scores if self.paths[element] == path
            ]:
                return max(
                    matches,
                    key=lambda element: (
                        element.holds(self._lead),
                        self.scores[element],
                    ),
                )
        if self._lead is None and not set(preferred_paths).isdisjoint(
            self.paths.values()
        ):
            return None
        return max(self.scores, key=self.scores.get, default=None)

    def text(self, container: Element | None) -> str:
        """Extract the prose of a container and its sibling group, prepending the headline if it is just above."""
        if container is None:
            return ""
        parts = [container]
        if container.tag == "section" or not container.holds(self._headline):
            parts = [
                part
                for part in self.scores
                if part.parent is container.parent
                and _sibling_group_key(part) == _sibling_group_key(container)
            ]
        contained_indices = {
            idx for part in parts for idx in range(part.first, part.end)
        }
        indices = [idx for idx in self._prose if idx in contained_indices]
        preceding = [idx for idx in self._prose if idx < indices[0]]
        if (
            self._headline in preceding[-1 - BLOCKS_BELOW_HEADLINE :]
            and self._blocks[indices[0]].element.tag != "h1"
        ):
            indices.insert(0, self._headline)
        return "\n\n".join(self._blocks[idx].text for idx in indices)

    def direct_texts(self) -> dict[int, str]:
        """Map each path to the prose directly inside its elements, excluding headings."""
        texts_by_path = defaultdict(list)
        for idx in itertools.filterfalse(self._is_heading, self._prose):
            texts_by_path[self._path_of(idx)].append(self._blocks[idx].text)
        return {path: "\n".join(texts) for path, texts in texts_by_path.items()}

    def suspect_paths(self) -> set[int]:
        """Return the paths of text excluded on structure alone, which may be harder to detect on other pages."""
        return set(map(self._path_of, self._suspect))

    def _path_of(self, block_idx: int) -> int:
        """Return a block's path.

        Link-heavy blocks get an extra step, so a host's link lists do not mark its other lists as boilerplate.
        """
        block = self._blocks[block_idx]
        path = self.paths[block.element]
        return fingerprint("a", path) if block.linked >= MOSTLY_LINKS else path

    def _find_headline(self, outline: Outline) -> int | None:
        """Find the headline's block index, scoring on heading level, word count, title match and following prose."""
        candidates = {}
        for idx, next_idx in itertools.pairwise(self._prose):
            text, element, *_ = self._blocks[idx]
            if score := 2 * outline.is_title(idx) + {"h1": 2, "h2": 1}.get(
                element.tag, 0
            ):
                score += 2 * (
                    text.count(" ") + 1 >= HEADLINE_WORDS
                ) + 2 * element.container.holds(next_idx)
                candidates[idx] = score, len(text)
        return max(candidates, key=candidates.get, default=None)

    def _find_lead(self) -> int | None:
        if self._headline is None:
            return None
        container = self._blocks[self._headline].element.container
        candidates = [
            idx
            for idx in self._prose
            if idx > self._headline and not self._is_heading(idx)
        ]
        for idx in candidates:
            block = self._blocks[idx]
            is_paragraph = block.element is container or (
                block.element.tag == "p" and container.holds(idx)
            )
            if is_paragraph or block.unlinked >= LEAD_CHARACTERS:
                return idx
        return candidates[0] if candidates else None

    def _opening(self, lead_container: Element | None) -> list[Element]:
        """Return a container holding only the headline and lead, and the body container that follows it, if any.

        Both are scored as their parent's direct text.
        """
        if lead_container is None or not lead_container.holds(self._headline):
            return []
        following = [
            self._blocks[idx].element for idx in self._prose if idx > self._lead
        ][:2]
        if [el.tag for el in following] != ["p", "p"] or (
            body := following[0].parent
        ) is not following[1].parent:
            return []
        return (
            [lead_container, body]
            if body.parent is lead_container.parent and body.first == lead_container.end
            else []
        )

    def _is_heading(self, block_idx: int) -> bool:
        return self._blocks[block_idx].element.tag in HEADING_TAGS

    def _score(self) -> dict[Element, float]:
        """Score containers bottom-up. Children precede their parents, so ties resolve to the innermost container."""
        direct_weights = Counter()
        child_weights = Counter()
        child_groups = defaultdict(lambda: defaultdict(lambda: [0.0, 0.0]))
        for block in map(self._blocks.__getitem__, self._prose):
            direct_weights[block.element] += 1 + block.unlinked
        lead_container = (
            None if self._lead is None else self._blocks[self._lead].element.container
        )
        if intro_containers := self._opening(lead_container):
            lead_container = lead_container.parent
        scores = dict.fromkeys(intro_containers, 0.0)
        for element in reversed(self._elements):
            if not (total_weight := child_weights[element] + direct_weights[element]):
                continue
            if element.tag in FLOW_TAGS or element in intro_containers:
                direct_weights[element.parent] += total_weight
                continue
            base_score, best_group_weight = max(
                child_groups[element].values(), default=(0, 0)
            )
            other_weight = child_weights[element] - best_group_weight
            in_lead_group = (
                lead_container
                and element.parent is lead_container.parent
                and _sibling_group_key(element) == _sibling_group_key(lead_container)
            )
            base_score += direct_weights[element] * (
                LEAD_WEIGHT if in_lead_group else 1
            )
            has_article_role = element.hints.role is Role.ARTICLE
            scores[element] = (
                DECLARED_WEIGHT * (base_score + other_weight)
                if has_article_role
                else base_score - other_weight
            )
            # Content surrounding a complete article is unlikely to be part of it.
            is_complete_article = has_article_role or (
                element.holds(self._headline) and element.holds(self._lead)
            )
            group_totals = child_groups[element.parent][_sibling_group_key(element)]
            group_totals[0] += max(base_score - other_weight, 0) / (
                2 if is_complete_article else 1
            )
            group_totals[1] += total_weight
            child_weights[element.parent] += total_weight
        return scores


def build_selector(element: Element) -> str:
    """Return an element's path as a human-readable selector."""
    steps = []
    while element:
        steps.append(element.hints.step)
        element = element.parent
    return " > ".join(reversed(steps))


def _sibling_group_key(element: Element) -> object:
    """Return a key grouping siblings that form continuous text: sections and same-class or single-block containers."""
    is_groupable = (
        element.tag == "section" or element.hints.classes or element.blocks == 1
    )
    return (
        (element.hints.step, element.hints.classes)
        if is_groupable and element.tag != "article"
        else element
    )
