"""Word shingle sets and Jaccard similarity, for single sets and for groups encoded against a shared token union."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ordermill.llm.arrays import lengths_to_offsets
from ordermill.llm.links import Block, summarize_links_between, summarize_links_within

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
TOKEN_BATCH_SIZE = 8_192


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if the Jaccard index of their sets of ``words``-word shingles is at least ``threshold``."""

    words: int
    threshold: Fraction

    def tokens(self, text: str | None) -> np.ndarray:
        """Return the distinct shingles of a text as sorted 64-bit hashes.

        A text shorter than the shingle size forms a single shingle. Lowercasing and whitespace splitting
        are ASCII-only.
        """
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, (text or "").encode().lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.words, len(word_hashes))):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> np.uint64(29))
            ) * HASH_MULTIPLIER + word_hashes[offset:]
        hashes = np.sort(hashes.view(np.int64))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def probe_count(self, size: int) -> int:
        """Return the prefix filter length, i.e. how many of a set's rarest tokens to probe.

        This is the maximum number of tokens that a similar set can be missing, plus a surplus.
        """
        return size - self._least_overlap(size) + self._surplus(size)

    def hits_needed(self, size: int) -> int:
        """Return the minimum number of probe tokens that a set shares with any similar set.

        The k-th rarest shared token of two sets is preceded only by k - 1 shared tokens and by tokens missing from
        the other set. It is therefore in both prefixes as long as k does not exceed the surplus of the smaller set.
        """
        return self._surplus(self._least_overlap(size))

    def reached(self, overlap: np.ndarray, union_size: np.ndarray) -> np.ndarray:
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def joint_size(self, overlap: np.ndarray) -> np.ndarray:
        """Return the maximum sum of the sizes of two similar sets with the given overlap."""
        return (
            overlap
            * (self.threshold.numerator + self.threshold.denominator)
            / self.threshold.numerator
        )

    def possible(
        self, max_overlap: np.ndarray, size: np.ndarray, min_other_size: int
    ) -> np.ndarray:
        """Return whether a set can be similar to one of at least ``min_other_size`` tokens, given ``max_overlap``."""
        return self.reached(max_overlap, size) & (
            self.joint_size(max_overlap) >= size + min_other_size
        )

    def _least_overlap(self, size: int) -> int:
        return math.ceil(self.threshold * size)

    def _surplus(self, size: int) -> int:
        return min(2 + size // 25, self._least_overlap(size))


def set_digest(tokens: np.ndarray) -> bytes | None:
    return xxh3_128_digest(tokens.tobytes()) if len(tokens) else None


class TokenSetGroup(NamedTuple):
    """Dictionary-encoded token sets: their sorted ``union``, and each set's indices into it concatenated in ``places``."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, ids, copies, token_sets: list[np.ndarray]) -> TokenSetGroup:
        union, indices = np.unique(np.concatenate(token_sets), return_inverse=True)
        return cls(
            np.array(ids),
            np.array(copies),
            np.array([*map(len, token_sets)]),
            union,
            indices.astype(np.int32),
        )

    def block(self, member_mask: np.ndarray) -> Block:
        return Block(self.ids[member_mask], self.copies[member_mask])

    def overlaps(self, token_mask: np.ndarray) -> np.ndarray:
        """Count how many of the union tokens selected by ``token_mask`` each member contains."""
        return np.add.reduceat(
            token_mask[self.places], lengths_to_offsets(self.sizes)[:-1], dtype=np.int64
        )

    def opened(self, member_mask: np.ndarray, token_mask: np.ndarray) -> np.ndarray:
        """Return the boolean incidence matrix of the selected members (rows) and tokens (columns)."""
        member_indices = np.repeat(np.arange(len(self.ids)), self.sizes)
        selected = member_mask[member_indices] & token_mask[self.places]
        incidence = np.zeros((member_mask.sum(), token_mask.sum()), bool)
        incidence[
            (np.cumsum(member_mask) - 1)[member_indices[selected]],
            (np.cumsum(token_mask) - 1)[self.places[selected]],
        ] = True
        return incidence


GROUP_TYPE = "ids array<long>, copies array<long>, sizes array<long>, union array<long>, places array<int>"


def compare_groups(
    first: TokenSetGroup, second: TokenSetGroup, similarity: JaccardSimilarity
) -> dict[str, np.ndarray]:
    """Summarize the links between two groups, or within one group if both are the same.

    A set's overlap with a group's union is an upper bound on its overlap with any member. Exact overlaps are
    computed only for sets whose bound is high enough for the group's smallest member, and skipped if there are none.
    """
    is_same_group = first.ids[0] == second.ids[0]
    if is_same_group:
        first_token_mask = second_token_mask = np.bincount(first.places) > 1
    else:
        first_token_mask = np.isin(first.union, second.union, assume_unique=True)
        second_token_mask = np.isin(
            second.union, first.union[first_token_mask], assume_unique=True
        )
    row_mask = similarity.possible(
        first.overlaps(first_token_mask), first.sizes, second.sizes.min()
    )
    column_mask = similarity.possible(
        second.overlaps(second_token_mask), second.sizes, first.sizes.min()
    )
    if not (row_mask.any() and column_mask.any()):
        return {}

    left = first.opened(row_mask, first_token_mask)
    right = second.opened(column_mask, second_token_mask)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, left.shape[1], TOKEN_BATCH_SIZE):
        batch = slice(start, start + TOKEN_BATCH_SIZE)
        overlaps += (
            left[:, batch].astype(np.float32) @ right[:, batch].astype(np.float32).T
        ).astype(np.int64)
    linked = similarity.reached(
        overlaps, first.sizes[row_mask, None] + second.sizes[column_mask] - overlaps
    )
    if is_same_group:
        return summarize_links_within(first.block(row_mask), linked)
    return summarize_links_between(
        first.block(row_mask), second.block(column_mask), linked
    )
