"""External aggregation of token id pair counts using sorted, compressed runs.

A record holds the frequency of a pair in one document. Each task collects records in a fixed-size buffer and then
spills it: the records are partitioned by the low bits of their B id, and each partition becomes one zstd run,
sorted by B id, A id and document. All pairs with the same B id are therefore contiguous within one partition.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterable, Iterator, Mapping
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import zstandard

from ordermill.llm.integers import from_bytes, to_bytes

# A record's sort key packs its partition, B id, A id and document index within the spill into one integer.
RADIX_BITS, ID_BITS, DOCUMENT_BITS = 4, 21, 15
PAIR_COUNT = np.dtype([("pair", "<i8"), ("count", "<i8")])
PAIR_BATCH_SIZE = 256
ZSTD_LEVEL = 1

RUN_TYPE = "struct<radix: long, counts: binary, holders: binary>"


class Run(NamedTuple):
    """One partition's records, stored in two zstd frames so that counting can skip the per-document data.

    ``counts`` holds each pair and its occurrence count. ``holders`` holds the posting lists in the same order:
    the documents containing each pair, and the pair's frequency in each.
    """

    radix: int
    counts: bytes
    holders: bytes


def encode_pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    """Encode each pair as a single integer key that sorts by B id first."""
    return b_ids.astype(np.int64) << ID_BITS | a_ids


def _find_equal_ranges(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each range of equal values."""
    starts = np.flatnonzero(
        np.append(len(sorted_values) > 0, sorted_values[1:] != sorted_values[:-1])
    )
    return starts, np.diff(starts, append=len(sorted_values))


def spill(documents: list[np.ndarray]) -> list[Run]:
    """Build sorted runs from the pair keys of up to ``2**DOCUMENT_BITS`` documents."""
    records = np.concatenate(documents)
    records |= (records >> ID_BITS & 2**RADIX_BITS - 1) << 2 * ID_BITS
    records <<= DOCUMENT_BITS
    records |= np.repeat(
        np.arange(len(documents), dtype=np.int32), [*map(len, documents)]
    )
    records.sort()
    bounds = np.searchsorted(
        records, np.arange(1, 2**RADIX_BITS) << 2 * ID_BITS + DOCUMENT_BITS
    )
    return [
        _run(radix, partition)
        for radix, partition in enumerate(np.split(records, bounds))
        if len(partition)
    ]


def _run(radix: int, occurrences: np.ndarray) -> Run:
    starts, pair_freqs = _find_equal_ranges(occurrences)
    records = occurrences[starts]
    pairs = records >> DOCUMENT_BITS & 4**ID_BITS - 1
    doc_indices = records & 2**DOCUMENT_BITS - 1
    starts, doc_freqs = _find_equal_ranges(pairs)
    counts = np.rec.fromarrays(
        [pairs[starts], np.add.reduceat(pair_freqs, starts)], PAIR_COUNT
    )
    frames = counts.tobytes(), to_bytes(
        doc_freqs, np.diff(doc_indices, prepend=0), pair_freqs
    )
    return Run(radix, *(zstandard.compress(frame, ZSTD_LEVEL) for frame in frames))


def read_counts(counts: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(counts), PAIR_COUNT)


def _stream_counts(counts: bytes) -> Iterator[tuple[int, int]]:
    with zstandard.ZstdDecompressor().stream_reader(counts) as stream:
        while block := stream.read(PAIR_BATCH_SIZE * PAIR_COUNT.itemsize):
            yield from np.frombuffer(block, PAIR_COUNT).tolist()


def merge_counts(count_frames: Iterable[bytes]) -> bytes:
    """Combine ``counts`` frames into one with a heap-based k-way merge, summing the counts of each pair."""
    by_pair = itertools.groupby(
        heapq.merge(*map(_stream_counts, count_frames)), itemgetter(0)
    )
    totals = np.fromiter(
        ((pair, sum(map(itemgetter(1), group))) for pair, group in by_pair), PAIR_COUNT
    )
    return zstandard.compress(totals.tobytes(), ZSTD_LEVEL)


class Totals(NamedTuple):
    """A partition's sorted pairs, their final counts, and whether each count is the maximum for its B id."""

    pairs: np.ndarray
    counts: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, merged_counts: bytes) -> Totals:
        pairs, counts = (
            np.ascontiguousarray(read_counts(merged_counts)[name])
            for name in PAIR_COUNT.names
        )
        starts, group_sizes = _find_equal_ranges(pairs >> ID_BITS)
        return cls(
            pairs,
            counts,
            counts == np.repeat(np.maximum.reduceat(counts, starts), group_sizes),
        )


def compute_contributions(
    runs: Iterable[Run], totals: Mapping[int, Totals], documents: int
) -> np.ndarray:
    """Look up a spill's pairs in ``totals``, one run at a time, and aggregate by document.

    Returns two rows: each document's number of ``is_best`` pair occurrences, and the sum of the global pair
    counts over all of its occurrences.
    """
    sums = np.zeros((2, documents), np.int64)
    for run in runs:
        doc_freqs, doc_deltas, pair_freqs = from_bytes(
            zstandard.decompress(run.holders)
        )
        partition_totals = totals[run.radix]
        doc_indices = np.cumsum(doc_deltas)
        pair_indices = np.searchsorted(
            partition_totals.pairs, read_counts(run.counts)["pair"]
        )
        for acc, values in zip(
            sums, (partition_totals.is_best, partition_totals.counts)
        ):
            np.add.at(
                acc,
                doc_indices,
                np.repeat(values[pair_indices], doc_freqs) * pair_freqs,
            )
    return sums
