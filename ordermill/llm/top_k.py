"""Exact top-k inner product search with the threshold algorithm.

The candidates are shuffled only once, into shards whose sorted lists are built and materialized. Compact blocks
of queries are then broadcast, a bounded number at a time, and joined to the stored lists. The shards are searched
in waves of increasing size. Each query's current k-th score becomes its minimum score in the next wave, which lets
the search stop earlier and filters out lower-scoring results before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from ordermill.llm.arrays import to_matrix
from ordermill.llm.integers import LONG, split_by_magnitude, from_bytes, to_bytes
from ordermill.llm.sorted_lists import SortedLists
from ordermill.llm.vectors import is_finite
from ordermill.llm.workers import BATCH_BYTES, prepare_workers
from ordermill.sources.scratch import materialize, materialize_with_metrics

# Vectors with a component larger than this are indexed separately so that they do not slow down the rest.
MAX_NATIVE_MAGNITUDE = 2**24
BROADCAST_COMPONENTS = 2**22
WAVE_GROWTH = 8
QUERY_BATCH_SIZE = 64

# ``overflow`` is 1 if the score is above the range of a long and -1 if it is below.
HITS_SCHEMA = "query_id long, vec_id long, score long, overflow long"


@dataclass(frozen=True)
class SearchIndex:
    """A reusable index of candidate vectors, materialized as ``lists(shard, lists)``."""

    lists: DataFrame
    shards: int

    @classmethod
    def build(cls, candidates: DataFrame, shard_size: int = 16_384) -> SearchIndex:
        def build_shard_lists(table: pa.Table) -> pa.Table:
            ids = table["vec_id"].to_numpy()
            indexes = (
                SortedLists.build(ids[mask], vectors)
                for mask, vectors in _split_rows_by_magnitude(table)
            )
            serialized = [
                to_bytes(index.ids, index.vectors, index.bitmaps, index.frontiers)
                for index in indexes
            ]
            return pa.table(
                {"shard": table["shard"][: len(serialized)], "lists": serialized}
            )

        prepare_workers(candidates.sparkSession)
        num_shards = math.ceil(candidates.count() / shard_size) or 1
        sharded_df = (
            _prepare_vectors(candidates)
            .withColumn("shard", _hash_bucket(num_shards))
            .repartition(num_shards, "shard")
        )
        lists_df = sharded_df.groupBy("shard").applyInArrow(
            build_shard_lists, "shard long, lists binary"
        )
        return cls(materialize(lists_df, row_group_bytes=BATCH_BYTES), num_shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        exclude_self: bool = True,
        block_size: int = 4_096,
    ) -> DataFrame:
        """See ``top_inner_products``."""
        if k < 1:
            raise ValueError("k must be at least 1")
        queries, metrics = materialize_with_metrics(
            _prepare_vectors(queries), count=count("*"), width=F.max(size("vector"))
        )
        blocks = range(math.ceil(metrics["count"] / block_size) or 1)
        max_blocks = max(
            BROADCAST_COMPONENTS // (block_size * (metrics["width"] or 1)), 1
        )
        queries = queries.withColumn("block", _hash_bucket(len(blocks)))
        result_dfs = (
            self._waves(queries, blocks[start : start + max_blocks], k, exclude_self)
            for start in blocks[::max_blocks]
        )
        error_message = format_string(
            "the score of query %d and vector %d does not fit a long",
            "query_id",
            "vec_id",
        )
        score = when(col("overflow") == 0, col("score")).otherwise(
            raise_error(error_message)
        )
        return reduce(DataFrame.union, result_dfs).select(
            "query_id", "rank", "vec_id", score.alias("score")
        )

    def _waves(
        self, queries: DataFrame, blocks: range, k: int, exclude_self: bool
    ) -> DataFrame:
        """Search the shards in waves and return the ranked top ``k`` hits for the queries in ``blocks``."""
        spark = queries.sparkSession
        block_bounds = (lit(blocks[0]), lit(blocks[-1]))
        rank_order = desc("overflow"), desc("score"), "vec_id"
        rank = row_number().over(Window.partitionBy("query_id").orderBy(*rank_order))
        top_k_df = spark.createDataFrame([], f"{HITS_SCHEMA}, rank int").limit(0)
        wave = range(max(WAVE_GROWTH, spark.sparkContext.defaultParallelism))
        while wave.start < self.shards:
            floors_df = top_k_df.filter(col("rank") == k).selectExpr(
                "query_id AS vec_id", "score AS floor"
            )
            packed_df = _pack_query_blocks(
                queries.filter(col("block").between(*block_bounds)).join(
                    floors_df, "vec_id", "left"
                )
            )
            hits_df = (
                self.lists.filter(col("shard").between(wave[0], wave[-1]))
                .select("lists", explode(sequence(*block_bounds)).alias("block"))
                .join(broadcast(packed_df), "block")
                .mapInArrow(
                    lambda batches: _search_shards(batches, k, exclude_self),
                    HITS_SCHEMA,
                )
            )
            top_k_df = materialize(
                top_k_df.drop("rank")
                .union(hits_df)
                .withColumn("rank", rank)
                .filter(col("rank") <= k)
            )
            wave = range(wave.stop, wave.stop * WAVE_GROWTH)
        return top_k_df


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_size: int = 16_384,
    block_size: int = 4_096,
) -> DataFrame:
    """Return the top ``k`` candidates per query (or all, if fewer) as ``(query_id, rank, vec_id, score)``.

    Both DataFrames need ``vec_id`` and an integer-valued ``vector``; other columns are ignored. The score is the
    exact inner product, with the shorter vector zero-padded. Ranks start at 1 and ties go to the lower id.
    With ``exclude_self``, a query never matches the candidate with the same id.

    Finite vectors of any magnitude are supported. If a returned score overflows a long, reading it raises an error
    that identifies both vectors. Rows with a null id or vector, or with a null or non-finite component, are
    dropped. Rows are deduplicated by id, keeping the vector that sorts last.

    Each task holds about ``shard_size`` candidates and ``block_size`` queries. The algorithm stops early for
    sparse queries and correlated dimensions; with many independent dimensions it scores nearly every vector.
    """
    return SearchIndex.build(candidates, shard_size).search(
        queries, k, exclude_self, block_size
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.filter(col("vec_id").isNotNull() & is_finite("vector"))
    return rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("vector").alias("vector")
    )


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets))


def _split_rows_by_magnitude(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return split_by_magnitude(to_matrix(rows["vector"]), MAX_NATIVE_MAGNITUDE)


def _pack_query_blocks(queries: DataFrame) -> DataFrame:
    """Serialize each block's ids, score floors and vectors into ``(block, queries)``. ``LONG.min`` means no floor."""

    def pack_block(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        floors = table["floor"].fill_null(LONG.min).to_numpy()
        serialized = [
            to_bytes(ids[mask], floors[mask], vectors)
            for mask, vectors in _split_rows_by_magnitude(table)
        ]
        return pa.table(
            {"block": table["block"][: len(serialized)], "queries": serialized}
        )

    return queries.groupBy("block").applyInArrow(
        pack_block, "block long, queries binary"
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int, exclude_self: bool
) -> Iterator[pa.RecordBatch]:
    for index_blob, query_blob in (
        row for batch in batches for row in zip(batch["lists"], batch["queries"])
    ):
        index, (query_ids, floors, queries) = SortedLists(
            *from_bytes(index_blob.as_py())
        ), from_bytes(query_blob.as_py())
        resized = np.zeros((len(queries), index.vectors.shape[1]), queries.dtype)
        resized[:, : queries.shape[1]] = queries[:, : resized.shape[1]]
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            chunk = slice(start, start + QUERY_BATCH_SIZE)
            (rows, ids, scores), _ = index.search(
                resized[chunk],
                k,
                query_ids[chunk] if exclude_self else None,
                floors[chunk],
            )
            yield pa.record_batch(
                {
                    "query_id": query_ids[chunk][rows],
                    "vec_id": ids,
                    "score": np.clip(scores, LONG.min, LONG.max).astype(np.int64),
                    "overflow": (scores > LONG.max).astype(np.int64)
                    - (scores < LONG.min),
                }
            )
