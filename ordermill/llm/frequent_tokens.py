"""Estimate the document frequency of common shingles, so that a join can look up rare ones first.

The estimates affect only lookup order, not which links are found, so each document samples just one in sixteen
of its tokens. Spark aggregates the samples by token into a table that grows with the corpus and omits rare
tokens. Only the most frequent entries are broadcast.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log2, pmod

from ordermill.llm.shingles import HASH_MULTIPLIER, JaccardSimilarity
from ordermill.llm.workers import prepare_workers
from ordermill.sources.scratch import materialize

SAMPLING_INTERVAL = 16
LEVELS_PER_DOUBLING = 4
# The lookup table uses one byte per slot, so it takes at most 32 MB.
SLOTS_PER_TOKEN = 4
FEWEST_SLOTS = 2**16
MOST_TOKENS = 2**23


def frequency_level(doc_frequency: float) -> float:
    """Convert an approximate document frequency to a log-scale frequency level."""
    return LEVELS_PER_DOUBLING * math.log2(max(doc_frequency / SAMPLING_INTERVAL, 1))


def frequency_levels(texts: DataFrame, similarity: JaccardSimilarity) -> np.ndarray:
    """Build a table of frequency levels indexed by ``token & (len(table) - 1)``. Collisions can only raise a level.

    Tokens that are rare, or are not among the ``MOST_TOKENS`` most frequent, count as level 0.
    """

    def sample_tokens(text: pa.Scalar) -> np.ndarray:
        tokens = similarity.tokens(text.as_py())
        sampling_hashes = (tokens ^ np.bitwise_xor.reduce(tokens * 31)).view(
            np.uint64
        ) * HASH_MULTIPLIER
        return tokens[sampling_hashes < 2**64 // SAMPLING_INTERVAL]

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(
                {"token": np.concatenate([*map(sample_tokens, batch["text"])])}
            )
            for batch in batches
        )

    prepare_workers(texts.sparkSession)
    level = F.round(LEVELS_PER_DOUBLING * log2("count")).cast("short").alias("level")
    token_counts = (
        texts.select("text")
        .mapInArrow(sample_batches, "token long")
        .groupBy("token")
        .count()
    )
    frequent_tokens = materialize(
        token_counts.filter(col("count") > 1).select("token", level)
    )

    histogram = sorted(frequent_tokens.groupBy("level").count().collect(), reverse=True)
    cumulative_counts = zip(
        itertools.accumulate(count for _, count in histogram),
        (level for level, _ in histogram),
    )
    num_tokens, min_level = max(
        (cutoff for cutoff in cumulative_counts if cutoff[0] <= MOST_TOKENS),
        default=(0, math.inf),
    )
    table = np.zeros(
        1 << (max(SLOTS_PER_TOKEN * num_tokens, FEWEST_SLOTS) - 1).bit_length(),
        np.uint8,
    )
    slot = pmod("token", lit(len(table))).cast("int")
    slots, levels = (
        frequent_tokens.filter(col("level") >= min_level)
        .select(slot, "level")
        .toArrow()
        .columns
    )
    np.maximum.at(table, slots.to_numpy(), levels.to_numpy().astype(np.uint8))
    return table
