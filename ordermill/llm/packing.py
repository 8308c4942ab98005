"""Pack tokenized documents into as few training sequences as possible.

Spark splits the documents into pieces and builds a length histogram. ``patterns`` plans the sequences from that
histogram alone. Each piece is then assigned a slot by its rank among pieces of the same length, so the state of
every step is bounded by the histogram size. Full-length pieces get their own sequence and are not shuffled.
Token ids are serialized as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from ordermill.llm.arrays import lengths_to_offsets
from ordermill.llm.encoders import JsonEncoder
from ordermill.llm.patterns import Pattern, plan_sequences
from ordermill.llm.workers import BATCH_BYTES, make_batch_udf, make_row_udf
from ordermill.operators.joins import broadcast_if_small
from ordermill.sources.scratch import materialize

ID_BYTES = 4

# monotonically_increasing_id() stores the row position in this many low bits, and the partition id above them.
POSITION_BITS = 33
MAX_BROADCAST_TASKS = 4_000_000


def tokenize(
    docs: DataFrame, tokenizer_path: str | os.PathLike, eos_id: int
) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` into ``(doc_id, ids)`` without truncation, appending ``eos_id`` to each row.

    Null text is treated as empty. Duplicate rows and null document ids are preserved; other columns are ignored.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(
        JsonEncoder.load(tokenizer_path)
    )

    def encode_text(text: str | None) -> bytes:
        return np.asarray(
            encoder_bc.value.encode(text or ""), "<u4"
        ).tobytes() + eos_id.to_bytes(ID_BYTES, "little")

    return docs.select(
        "doc_id",
        make_row_udf(docs.sparkSession, encode_text, "binary")("text").alias("ids"),
    )


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split ``tokenized(doc_id, ids)`` into ``(doc_id, piece, start, length, ids)``.

    Only documents longer than ``capacity`` tokens are split, and only their first piece may be shorter than that.
    ``start`` is the piece's token offset within the document. Documents with no tokens produce no rows.
    """
    num_tokens = (octet_length("ids") / ID_BYTES).cast("long")

    def build_piece(end: Column) -> Column:
        start = greatest(end - capacity, lit(0))
        ids = substring(
            "ids",
            (start * ID_BYTES + 1).cast("int"),
            ((end - start) * ID_BYTES).cast("int"),
        )
        return struct(
            start.alias("start"), (end - start).alias("length"), ids.alias("ids")
        )

    end_offsets = when(
        num_tokens > 0,
        sequence((num_tokens - 1) % capacity + 1, num_tokens, lit(capacity)),
    )
    pieces = tokenized.select(
        "doc_id", posexplode(transform(end_offsets, build_piece)).alias("piece", "cut")
    )
    return pieces.select("doc_id", "piece", "cut.*")


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece. ``length`` must be between 1 and ``capacity``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Duplicate rows and all other columns are
    preserved. Ties between equal lengths are broken by a row hash, which mixes the documents deterministically.
    Full-length pieces get the highest sequence ids, in input order. Planning memory is quadratic in ``capacity``.
    """
    spark = pieces.sparkSession
    is_full = col("length") == capacity
    sort_key = when(is_full, monotonically_increasing_id()).otherwise(xxhash64("*"))
    keyed_pieces = pieces.select(
        struct("*").alias("row"), "length", sort_key.alias("draw")
    )
    df = materialize(keyed_pieces, row_group_bytes=BATCH_BYTES)
    length_counts = dict(df.groupBy("length").count().limit(capacity + 1).collect())
    if not set(length_counts) <= set(range(1, capacity + 1)):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    histogram = np.array(
        [length_counts.get(length, 0) for length in range(capacity + 1)]
    )
    plan = plan_sequences(histogram)
    slots_bc = spark.sparkContext.broadcast(_slot_runs(plan))

    def lookup_slots(ranks: pa.Array) -> pa.Array:
        first_ranks, first_sequence_ids, offsets = slots_bc.value
        run_indices = np.searchsorted(first_ranks, ranks.to_numpy(), side="right") - 1
        sequence_ids = (
            first_sequence_ids[run_indices]
            + ranks.to_numpy()
            - first_ranks[run_indices]
        )
        return pa.StructArray.from_arrays(
            [sequence_ids, offsets[run_indices]], ["sequence_id", "offset"]
        )

    slot = make_batch_udf(spark, lookup_slots, "sequence_id long, offset long")("rank")
    partial_pieces = (
        _rank_by_length(df.filter(~is_full), histogram)
        .select("row", slot.alias("slot"))
        .select("row", "slot.*")
    )
    full_pieces = _assign_singleton_sequences(
        df.filter(is_full), first=int(plan.total() - histogram[capacity])
    )
    assigned_row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        partial_pieces.unionByName(full_pieces)
        .select(assigned_row.alias("row"))
        .select("row.*")
    )


def _assign_singleton_sequences(df: DataFrame, first: int) -> DataFrame:
    """Assign each row its own sequence id, starting at ``first``. Only one count per write task is shuffled."""
    df = df.withColumns(
        {
            "task": shiftright("draw", POSITION_BITS),
            "position": col("draw") % 2**POSITION_BITS,
        }
    )
    offset = F.sum("count").over(Window.orderBy("task")) - col("count")
    task_offsets = (
        df.groupBy("task")
        .agg((F.max("position") + 1).alias("count"))
        .select("task", offset.alias("before"))
    )
    return df.join(
        broadcast_if_small(task_offsets, MAX_BROADCAST_TASKS), "task"
    ).select(
        "row",
        (first + col("before") + col("position")).alias("sequence_id"),
        lit(0).alias("offset"),
    )


def _slot_runs(plan: Counter[Pattern]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first piece rank, first sequence id and offset of every pattern slot, sorted by piece length."""
    runs, sequence_id = [], 0
    for pattern, repeats in sorted(plan.items()):
        runs += [
            (length, repeats, sequence_id, offset)
            for length, offset in zip(pattern, lengths_to_offsets(pattern))
        ]
        sequence_id += repeats
    _, repeats, first_sequence_ids, offsets = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    return lengths_to_offsets(repeats)[:-1], first_sequence_ids, offsets


def _rank_by_length(df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Assign each row a unique zero-based rank, ordered by length.

    To avoid skew, the n rows of each length are hashed into about sqrt(n) buckets, which are counted and then
    ranked separately. Each window partition therefore holds roughly sqrt(n) rows, however common the length is.
    """

    def lookup_by_length(values: np.ndarray) -> Column:
        return get(
            from_json(lit(str(values.tolist())), "array<long>"),
            col("length").cast("int"),
        )

    bucketed = df.withColumn(
        "lot", pmod("draw", lookup_by_length(np.sqrt(histogram).astype(int) + 1))
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "lot")
        .count()
        .withColumn(
            "before", lookup_by_length(lengths_to_offsets(histogram)) + preceding_rows
        )
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "lot").orderBy("draw", "row"))
        - 1
    )
    ranked = bucketed.withColumn("within", rank_in_bucket).join(
        bucket_offsets, ["length", "lot"]
    )
    return ranked.select("row", (col("before") + col("within")).alias("rank"))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    eos_id: int,
    capacity: int = 1_024,
) -> DataFrame:
    """Tokenize, split and pack ``docs(doc_id, text)`` as ``(doc_id, piece, start, length, ids, sequence_id, offset)``.

    Null or empty text produces a piece containing only ``eos_id``. Every row is packed, regardless of its ``doc_id``.
    """
    return assign_sequences(
        split_into_pieces(tokenize(docs, tokenizer_path, eos_id), capacity), capacity
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus per-piece ``doc_ids`` and ``offsets`` for attention masks."""
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
        )
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
