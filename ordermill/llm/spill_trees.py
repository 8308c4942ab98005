"""Random projection spill trees over the vectors of a single task.

Each node is split at the median of its vectors' projections onto a random direction, and the vectors nearest to the
median go to both children (Liu et al., "An Investigation of Practical Approximate Nearest Neighbor Algorithms",
2004). Splitting at the median cancels out any direction that the vectors share. The width of the overlap measures
their spread around the median, which gives the probability that the split separates two linked vectors.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from statistics import NormalDist

import numpy as np
import pyarrow as pa

from ordermill.llm.arrays import to_lists, to_matrix
from ordermill.llm.links import Block, summarize_links_between, summarize_links_within

# A split that separates more pairs than this costs more in extra trees than it saves, so tight clusters stay unsplit.
MAX_SEPARATION_RATE = 0.3
# Stop splitting before the probability of keeping a pair together drops below this. This bounds the number of trees.
MIN_SURVIVAL_PROBABILITY = 1 / 8
NUM_CANDIDATE_DIRECTIONS = 3
CROWDING_STEPS = 64
PROBES, TILE = 512, 1_024


@dataclass(frozen=True)
class SplitRule:
    """Split settings for pairs at cosine ``threshold``. The middle ``spill`` fraction of a node goes to both children."""

    threshold: float
    spill: float
    leaf_size: int

    @property
    def quantiles(self) -> list[float]:
        return [(1 - self.spill) / 2, (1 + self.spill) / 2]

    @cached_property
    def crowding(self) -> float:
        """Scale factor for indexing ``survivals``.

        Dividing it by the overlap width gives the pair's distance in 64ths of the projections' standard deviation.
        """
        return (
            CROWDING_STEPS
            * math.sqrt(2 - 2 * self.threshold)
            * 2
            * NormalDist().inv_cdf(self.quantiles[1])
        )

    @cached_property
    def survivals(self) -> list[float]:
        """Lookup table of the probability that a split keeps a pair together, indexed by scaled distance.

        The table ends where splitting is no longer worthwhile. The pair's projections are modeled as two normal
        variables whose correlation follows from their distance. The pair is separated if they fall on opposite
        sides of the overlap, and the probability of this is an integral over the correlation angle.
        """
        angles = 2 * np.arcsin(np.arange(2 * CROWDING_STEPS) / CROWDING_STEPS / 2)
        density = (
            np.exp(
                -NormalDist().inv_cdf(self.quantiles[1]) ** 2 / (1 - np.cos(angles[1:]))
            )
            / math.pi
        )
        separation_probs = np.append(0, np.cumsum(density * np.diff(angles)))
        return (
            1
            - separation_probs[
                (separation_probs <= MAX_SEPARATION_RATE) & (angles <= math.pi / 2)
            ]
        ).tolist()

    def survival(self, overlap_width: float) -> float:
        step = self.crowding / overlap_width if overlap_width > 0 else math.inf
        return (
            self.survivals[math.ceil(step)] if step <= len(self.survivals) - 1 else 0.0
        )


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return L2-normalized float64 vectors. Scaling by powers of two first avoids overflow and underflow when squaring."""
    matrix = to_matrix(vectors).astype(np.float64)
    np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix


def find_weakest_links(
    probes: np.ndarray, unit_vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and cosine of each probe's least similar linked vector (cosine is infinity if none).

    These are the links that trees are most likely to miss, so the fraction found is a conservative estimate of recall.
    """
    rows = np.zeros(len(probes), np.int64)
    min_cosines = np.full(len(probes), math.inf)
    for start in range(0, len(unit_vectors), TILE):
        cosines = probes @ unit_vectors[start : start + TILE].T
        cosines[cosines < threshold] = math.inf
        is_lower = cosines.min(axis=1) < min_cosines
        rows[is_lower], min_cosines[is_lower] = start + cosines[is_lower].argmin(
            axis=1
        ), cosines[is_lower].min(axis=1)
    return rows, min_cosines


def build_tree(
    unit_vectors: np.ndarray, rule: SplitRule, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield each leaf's row indices and the probability that a pair at the threshold survives the splits above it."""
    nodes = [(np.arange(len(unit_vectors), dtype=np.int32), 1.0, 0)]
    while nodes:
        all_projections = unit_vectors @ rng.standard_normal(unit_vectors.shape[1])
        parents = nodes
        nodes = []
        for rows, survival, attempts in parents:
            if len(rows) <= rule.leaf_size or attempts == NUM_CANDIDATE_DIRECTIONS:
                yield rows, survival
                continue
            projections = all_projections[rows]
            quantile_index = int(rule.quantiles[0] * (len(rows) - 1))
            low, high = np.sort(projections)[[quantile_index, ~quantile_index]]
            if (
                child_survival := survival * rule.survival(high - low)
            ) < MIN_SURVIVAL_PROBABILITY:
                nodes.append((rows, survival, attempts + 1))
            else:
                nodes += [
                    (rows[projections < high], child_survival, 0),
                    (rows[projections > low], child_survival, 0),
                ]


def build_forest(
    unit_vectors: np.ndarray,
    rule: SplitRule,
    max_miss_rate: float,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Build trees until the fraction of missed links is at most ``max_miss_rate``, and return their leaves.

    The limit must hold both for the estimate from the trees' survival probabilities and for the weakest links
    of a sample of rows, which are found by brute force.
    """
    if len(unit_vectors) <= rule.leaf_size:
        return [np.arange(len(unit_vectors))]
    probes = rng.permutation(len(unit_vectors))[:PROBES]
    neighbors, cosines = find_weakest_links(
        unit_vectors[probes], unit_vectors, rule.threshold
    )
    validation_pairs = np.stack([probes, neighbors])[
        :, (probes != neighbors) & (cosines < math.inf)
    ]
    leaves = []
    miss_probs = np.ones(len(unit_vectors))
    is_separated = np.ones(validation_pairs.shape[1], bool)
    latest_leaf = np.full(len(unit_vectors), -1)
    while miss_probs.mean() > max_miss_rate or is_separated.sum() > max_miss_rate * len(
        is_separated
    ):
        min_survival = np.ones(len(unit_vectors))
        for rows, survival in build_tree(unit_vectors, rule, rng):
            min_survival[rows], latest_leaf[rows] = np.minimum(
                min_survival[rows], survival
            ), len(leaves)
            is_separated &= (latest_leaf[validation_pairs] != len(leaves)).any(axis=0)
            leaves.append(rows)
        miss_probs *= 1 - min_survival
    return leaves


def compare_leaves(
    items: Block,
    unit_vectors: np.ndarray,
    leaves: list[np.ndarray],
    elsewhere: pa.ListArray,
    threshold: float,
) -> Iterator[dict[str, np.ndarray]]:
    """Yield link summaries for the leaves, counting each link only in the first leaf that contains both endpoints.

    A link is skipped if its endpoints share a value in ``elsewhere``, which means that another task counts it.
    """
    external_ids, memberships = np.unique(
        elsewhere.flatten().to_numpy(), return_inverse=True
    )
    row_indices = np.concatenate(
        [elsewhere.value_parent_indices().to_numpy(), *leaves], dtype=np.int32
    )
    leaf_ids = np.repeat(np.arange(len(leaves), dtype=np.int32), [*map(len, leaves)])
    memberships = np.concatenate(
        [memberships - len(external_ids), leaf_ids], dtype=np.int32
    )
    memberships = to_lists(
        memberships[np.argsort(row_indices)], np.bincount(row_indices)
    )
    for leaf_id, rows in enumerate(leaves):
        tiles = [rows[start : start + TILE] for start in range(0, len(rows), TILE)]
        for left, right in itertools.combinations_with_replacement(tiles, 2):
            linked = unit_vectors[left] @ unit_vectors[right].T >= threshold
            is_same_tile = left is right
            if is_same_tile:
                np.fill_diagonal(linked, False)
            row_mask = linked.any(axis=1)
            column_mask = linked.any(axis=0)
            row_mask, column_mask = (
                (row_mask | column_mask,) * 2
                if is_same_tile
                else (row_mask, column_mask)
            )
            if not row_mask.any():
                continue
            left, right, linked = (
                left[row_mask],
                right[column_mask],
                linked[row_mask][:, column_mask],
            )
            prior_memberships = _incidence_matrix(
                memberships.take(np.append(left, right)), below=leaf_id
            )
            linked &= (
                prior_memberships[: len(left)] @ prior_memberships[len(left) :].T == 0
            )
            if linked.any():
                first, second = (
                    Block(items.ids[side], items.copies[side]) for side in (left, right)
                )
                yield (
                    summarize_links_within(first, linked)
                    if is_same_tile
                    else summarize_links_between(first, second, linked)
                )


def _incidence_matrix(lists: pa.ListArray, below: int) -> np.ndarray:
    """Return a 0/1 matrix with one row per list and one column per distinct value less than ``below``."""
    values = lists.flatten().to_numpy()
    row_indices = lists.value_parent_indices().to_numpy()
    distinct, columns = np.unique(values[values < below], return_inverse=True)
    incidence = np.zeros((len(lists), len(distinct)), np.float32)
    incidence[row_indices[values < below], columns] = 1
    return incidence
