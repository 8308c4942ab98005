import math
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from ordermill.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_sequences,
    tokenize,
)
from ordermill.llm.patterns import (
    fit_repeats,
    enumerate_full_patterns,
    pack_residuals,
    plan_sequences,
)
from ordermill.llm.queries import packed_pieces
from ordermill.llm.tables import tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df, read_rows, collect_tuples

BYTE_BPE_FILE = "byte_bpe_50k.json"


def pack_uint32(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(BYTE_BPE_FILE)))
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = sorted(range(len(ids), 0, -capacity))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (doc_id, piece, start, end - start, pack_uint32(ids[start:end]))
            )
    return pieces


def count_sequences(packed, capacity: int) -> int:
    """Return the sequence count, asserting that each sequence is contiguous and within capacity."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        collect_tuples(packed, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def test_enumerates_all_full_patterns_of_up_to_three_pieces():
    expected = [
        [2, 2, 2],
        [3, 2, 1],
        [3, 3, 0],
        [4, 1, 1],
        [4, 2, 0],
        [5, 1, 0],
        [6, 0, 0],
    ]
    assert sorted(enumerate_full_patterns(6).tolist()) == expected


def test_fit_repeats_finds_optimal_packing_missed_by_best_fit():
    histogram = np.bincount([44, 32, 24], [3_000_000] * 3, minlength=101).astype(int)
    patterns = enumerate_full_patterns(100)
    assert patterns[fit_repeats(patterns, histogram).argmax()].tolist() == [44, 32, 24]
    assert (
        plan_sequences(histogram).total()
        == 3_000_000
        < pack_residuals(histogram).total()
    )


@pytest.mark.parametrize("capacity", [1, 2, 7, 64])
@pytest.mark.parametrize("most", [1, 3, 10**12])
def test_plan_has_exactly_one_slot_per_piece(capacity, most):
    histogram = np.append(
        0, np.random.default_rng(capacity).integers(most, size=capacity)
    )
    slots = np.zeros_like(histogram)
    for pattern, repeats in plan_sequences(histogram).items():
        assert 0 < sum(pattern) <= capacity and repeats > 0
        np.add.at(slots, list(pattern), repeats)
    assert slots.tolist() == histogram.tolist()


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    texts = [*EDGE_CASE_TEXTS, "a" * 100_000, " " * 1_100_000 + "x"]
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    expected = [
        pack_uint32([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for text in texts
    ]
    assert sorted(
        collect_tuples(
            tokenize(documents(spark, texts).coalesce(1), tokenizer_file(name), 2)
        )
    ) == [*enumerate(expected)]


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, "twice")] * 2,
        (51, " ".join(generate_words(9_000, 1))),
    ]
    rows += [
        (100 + word_count, " a" * word_count) for word_count in (14, 15, 16, 31, 32)
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows)
    ).coalesce(1)
    packed_df = pack_documents(docs_df, tokenizer_file(BYTE_BPE_FILE), 2, capacity=16)
    assert collect_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(expected_pieces(rows, 16))
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert sorted(sequences) == list(range(count_sequences(packed_df, 16)))
    for sequence_id, offset, ids in collect_tuples(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id].startswith(ids, 4 * offset)


@pytest.mark.parametrize(
    ("length", "sequences"), [("8", 900), ("if(id % 3 = 0, 8, 4)", 600), ("4", 450)]
)
def test_sequence_ids_are_contiguous_across_partitions(spark, length, sequences):
    packed = assign_sequences(
        spark.range(900, numPartitions=7).withColumn("length", expr(length)), 8
    ).toArrow()
    assert sorted(packed["id"].to_pylist()) == list(range(900))
    assert count_sequences(packed, 8) == sequences and set(
        packed["sequence_id"].to_pylist()
    ) == set(range(sequences))


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_documents(documents(spark, []), tokenizer_file(BYTE_BPE_FILE), 2).count()
        == 0
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        assign_sequences(create_df(spark, "length long", [(9,)]), 8)


def test_sequence_count_is_within_two_percent_of_lower_bound(spark, typical):
    pieces = expected_pieces(
        [(row["doc_id"], row["text"]) for row in read_rows(typical, "documents")], 1_024
    )
    packed = packed_pieces(spark, typical).toArrow()
    assert sorted(row[:5] for row in collect_tuples(packed)) == sorted(
        (*row[:4], zlib.crc32(row[4])) for row in pieces
    )
    assert count_sequences(packed, 1_024) <= 1.02 * math.ceil(
        sum(row[3] for row in pieces) / 1_024
    )
