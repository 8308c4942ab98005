"""The threshold algorithm for top-k search over the vectors of a single task.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from ordermill.llm.integers import LONG

# Integer sums are exact up to these limits. Prefer float32 where it is exact, as it is much faster than int64.
EXACT_IN_FLOAT, EXACT_IN_LONG = 2.0**24, 2.0**62
INITIAL_DEPTH = 32


def _max_norm(vectors: np.ndarray) -> float:
    return (
        math.inf
        if vectors.dtype == object
        else max(np.linalg.norm(vectors, axis=-1).max(), 1)
    )


class Hits(NamedTuple):
    """Search results as parallel arrays of query row index, matched vector id and inner product."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def best(self, k: int) -> tuple[Hits, np.ndarray]:
        """Return the sorted top ``k`` hits per query and a mask of each query's k-th hit. Ties go to the lower id."""
        order = np.argsort(self.ids)
        for key in (-self.scores, self.queries):
            order = order[np.argsort(key[order], kind="stable")]
        ranks = np.arange(len(order)) - np.searchsorted(
            self.queries[order], self.queries[order]
        )
        return (
            Hits(*(column[order[ranks < k]] for column in self)),
            ranks[ranks < k] == k - 1,
        )


@dataclass(frozen=True)
class SortedLists:
    """An index of integer vectors of any magnitude, with an ascending and a descending list per dimension.

    The lists are stored in segments that double in length. For each segment and list, ``bitmaps`` marks the
    vectors in the segment and ``frontiers`` holds the component of its last vector.
    """

    ids: np.ndarray
    vectors: np.ndarray
    bitmaps: np.ndarray
    frontiers: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> SortedLists:
        vectors = vectors if vectors.shape[1] else np.zeros((len(ids), 1), np.int64)
        ascending = np.argsort(vectors.T, axis=1, kind="stable")
        lists = np.concatenate([ascending, ascending[:, ::-1]])
        dimensions = np.tile(np.arange(len(ascending)), 2)
        bitmaps, frontiers = [], []
        depths = INITIAL_DEPTH << np.arange(
            ((len(ids) - 1) // INITIAL_DEPTH).bit_length()
        )
        for segment in np.split(lists, depths, axis=1):
            in_segment = np.zeros(lists.shape, bool)
            np.put_along_axis(in_segment, segment, True, axis=1)
            bitmaps.append(np.packbits(in_segment, axis=1))
            frontiers.append(vectors[segment[:, -1], dimensions])
        return cls(ids, vectors, np.array(bitmaps), np.array(frontiers))

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None = None,
        floors: np.ndarray | int = LONG.min,
    ) -> tuple[Hits, int]:
        """Return the top ``k`` hits per query and the number of scores computed.

        ``floors`` holds each query's minimum score, where ``LONG.min`` means no minimum. All queries scan their
        lists together, one segment at a time, and every newly seen vector is scored in full. The components at the
        end of the segment give an upper bound on the score of any unseen vector. A query stops once its k-th score
        or its floor strictly exceeds this bound; on a tie, an unseen vector could still win with a lower id.
        """
        vectors = self._exact_for(queries)
        num_dims = queries.shape[1]
        int_dtype = np.dtype(object if vectors.dtype == object else np.int64)
        queries, floors = queries.astype(int_dtype), np.broadcast_to(
            floors, len(queries)
        ).astype(int_dtype)
        floors[floors == LONG.min] = -math.inf if int_dtype.hasobject else LONG.min
        # Scan the descending list where the query component is positive, and the ascending list otherwise.
        list_indices = np.arange(num_dims) + num_dims * (queries > 0)
        should_scan = queries != 0
        should_scan[~should_scan.any(axis=1), 0] = True
        hits, num_scored = Hits(*np.zeros((3, 0), np.int64)), 0
        active = np.arange(len(queries))
        unseen = np.ones(len(self.ids), bool)
        for bitmaps, frontier in zip(self.bitmaps, self.frontiers):
            scanned_bitmap = np.bitwise_or.reduce(
                bitmaps[np.unique(list_indices[active][should_scan[active]])]
            )
            candidates = np.flatnonzero(
                np.unpackbits(scanned_bitmap, count=len(unseen)).view(bool) & unseen
            )
            unseen[candidates] = False
            scores = (
                queries[active].astype(vectors.dtype) @ vectors[candidates].T
            ).astype(int_dtype, copy=False)
            num_scored += scores.size
            if len(candidates) > k:
                # The (k + 1)-th best score is a safe floor because at most one hit per query is excluded.
                floors[active] = np.maximum(
                    floors[active], np.partition(scores, ~k, axis=1)[:, ~k]
                )
            rows, columns = np.nonzero(scores >= floors[active, None])
            new_hits = Hits(
                active[rows], self.ids[candidates[columns]], scores[rows, columns]
            )
            eligible = (
                slice(None)
                if excluded_ids is None
                else new_hits.ids != excluded_ids[new_hits.queries]
            )
            hits, is_kth = Hits(
                *(np.append(old, new[eligible]) for old, new in zip(hits, new_hits))
            ).best(k)
            floors[hits.queries[is_kth]] = hits.scores[is_kth]
            active = active[
                floors[active]
                <= (queries[active] * frontier[list_indices[active]]).sum(axis=1)
            ]
            if not (len(active) and unseen.any()):
                break
        return hits, num_scored

    @cached_property
    def _length(self) -> float:
        return _max_norm(self.vectors)

    @cached_property
    def _floats(self) -> np.ndarray:
        return self.vectors.astype(np.float32)

    def _exact_for(self, queries: np.ndarray) -> np.ndarray:
        """Return the vectors in the fastest dtype that keeps inner products and bounds exact for ``queries``."""
        max_score = self._length * _max_norm(queries)
        if max_score < EXACT_IN_FLOAT:
            return self._floats
        return (
            self.vectors
            if max_score * queries.shape[1] < EXACT_IN_LONG
            else self.vectors.astype(object, copy=False)
        )
