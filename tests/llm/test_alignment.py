import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermill.llm import encoders, runs
from ordermill.llm.alignment import TokenizerPair, align_corpus
from ordermill.llm.queries import ALIGNED_TOKENIZERS, token_alignments
from ordermill.llm.tables import tokenizer_file
from ordermill.llm.vocabulary import token_bytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df, read_rows, collect_tuples

TEXT_FRAGMENTS = [
    "the",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "Straße",
    "12",
    "😀",
    "日本",
    "\xa0",
    ".",
]
TEXT_FRAGMENTS += ["<s>", "<0x41>", "<|endoftext|>"]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.load(*map(tokenizer_file, ALIGNED_TOKENIZERS))


@pytest.fixture(scope="module")
def plain_groups():
    """Return a reference aligner that groups both libraries' tokens into ``(A ids, B ids)`` at shared byte offsets."""
    a_file, b_file = (str(tokenizer_file(name)) for name in ALIGNED_TOKENIZERS)
    a_tokenizer = Tokenizer.from_file(a_file)
    b_tokenizer = SentencePieceProcessor(model_file=b_file)
    a_tokenizer.encode_special_tokens = True

    def piece_to_bytes(piece: str) -> bytes:
        return (
            bytes([int(piece[3:5], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str | None) -> list[tuple[list[int], list[int]]]:
        ids = a_tokenizer.encode(
            f" {text}", add_special_tokens=False
        ).ids, b_tokenizer.encode(text or "")
        byte_tokens = [token_bytes(a_tokenizer.id_to_token(n)) for n in ids[0]], [
            piece_to_bytes(b_tokenizer.id_to_piece(n)) for n in ids[1]
        ]
        if any(b"".join(side) != f" {text}".encode() for side in byte_tokens):
            return []
        offsets = (
            itertools.accumulate(map(len, side), initial=0) for side in byte_tokens
        )
        offset_maps = [
            {end: index for index, end in enumerate(side)} for side in offsets
        ]
        spans = itertools.pairwise(
            sorted(offset_maps[0].keys() & offset_maps[1].keys())
        )
        return [
            tuple(
                side[index_at[start] : index_at[end]]
                for side, index_at in zip(ids, offset_maps)
            )
            for start, end in spans
        ]

    return align_text


def spelled(groups: list[tuple]) -> bytes:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    ).encode()


def brute_force_alignment(
    alignments: list[list[tuple]],
) -> tuple[list[tuple], list[tuple]]:
    """Return ``(n_a, n_b, n_links, n_best, count_sum)`` per document and ``(a_id, b_id, count, is_best)`` per token pair."""
    links = [
        [(a_ids[-1], b_ids[-1]) for a_ids, b_ids in groups] for groups in alignments
    ]
    counts = Counter(itertools.chain(*links))
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    best_links = {
        link for link, count in counts.items() if count == max_counts[link[1]]
    }
    token_counts = [
        [sum(len(group[side]) for group in groups) for side in (0, 1)]
        for groups in alignments
    ]
    doc_stats = [
        (
            *n,
            len(doc_links),
            sum(link in best_links for link in doc_links),
            sum(map(counts.get, doc_links)),
        )
        for n, doc_links in zip(token_counts, links)
    ]
    return doc_stats, [
        (*link, count, link in best_links) for link, count in counts.items()
    ]


def test_alignment_matches_reference_regardless_of_chunk_boundaries(
    pair, plain_groups, monkeypatch
):
    monkeypatch.setattr(encoders, "CHARACTERS_AT_ONCE", 1)
    rng = random.Random(0)
    for text in [
        *EDGE_CASE_TEXTS,
        "a▁b",
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30)))
            for _ in range(2_000)
        ),
    ]:
        assert pair.align(text).spelled() == spelled(plain_groups(text))
    assert (
        pair.align("a▁b").spelled() == b""
        and pair.align("the").spelled().count(b"|") == 1
    )


@pytest.mark.parametrize("unit", ["word é ", "a", " "])
def test_aligns_long_texts_without_truncation(pair, plain_groups, unit):
    text = unit * (1_100_000 // len(unit)) + "end"
    assert pair.align(text).spelled() == spelled(plain_groups(text))


def test_runs_are_partitioned_sorted_and_merged():
    rng = np.random.default_rng(0)
    spills = [
        [
            runs.encode_pair_keys(*rng.integers(0, 90, (2, size)))
            for size in (9_000, 0, 500)
        ]
        for _ in range(5)
    ]
    expected = Counter(np.concatenate([*itertools.chain(*spills)]).tolist())
    for radix, partition_runs in itertools.groupby(
        sorted(itertools.chain(*map(runs.spill, spills))), lambda run: run.radix
    ):
        merged = runs.read_counts(
            runs.merge_counts(run.counts for run in partition_runs)
        ).tolist()
        assert merged == sorted(
            item for item in expected.items() if (item[0] >> runs.ID_BITS) % 16 == radix
        )
    assert runs.spill([np.zeros(0, np.int64)]) == []


@pytest.mark.parametrize(
    "options",
    [{}, {"spill_tokens": 200, "fan_in": 3}],
    ids=["one spill", "a tree of merges"],
)
def test_counts_and_maxima_are_exact_on_edge_case_rows(spark, plain_groups, options):
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        *(" ".join(generate_words(20, seed, "aeinst")) for seed in range(60)),
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (9, texts[9]), (9, "another text")]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows)
    ).coalesce(1 + len(options))
    result = align_corpus(
        docs_df, TokenizerPair.load(*map(tokenizer_file, ALIGNED_TOKENIZERS)), **options
    )
    expected_stats, expected_pairs = brute_force_alignment(
        [plain_groups(text) for _, text in rows]
    )
    assert (
        max(Counter(b_id for _, b_id, _, is_best in expected_pairs if is_best).values())
        > 1
    )
    assert collect_multiset(result.documents.drop("alignment")) == Counter(
        (row[0], *stats) for row, stats in zip(rows, expected_stats)
    )
    assert sorted(collect_tuples(result.pairs)) == sorted(expected_pairs)

    [(alignment,)] = collect_tuples(result.documents.filter("doc_id = 10"), "alignment")
    a_groups, b_groups = (
        [*map(list, np.split(alignment[f"{s}_ids"], alignment[f"{s}_ends"][:-1]))]
        for s in "ab"
    )
    assert list(zip(a_groups, b_groups)) == plain_groups(texts[10])


def test_handles_empty_corpus_and_empty_documents(spark, pair):
    assert align_corpus(documents(spark, []), pair).documents.count() == 0
    result = align_corpus(documents(spark, [None, ""]), pair)
    assert sorted(collect_tuples(result.documents.drop("alignment"))) == [
        (0, 0, 0, 0, 0, 0),
        (1, 0, 0, 0, 0, 0),
    ]
    assert result.pairs.count() == 0


def test_token_alignments_query_matches_brute_force(spark, typical, plain_groups):
    rows = read_rows(typical, "documents")
    alignments = [plain_groups(row["text"]) for row in rows]
    expected = [
        (
            row["doc_id"],
            *stats[:3],
            *stats[2:],
            hashlib.sha256(spelled(groups)).hexdigest() if groups else "",
        )
        for row, groups, stats in zip(
            rows, alignments, brute_force_alignment(alignments)[0]
        )
    ]
    assert sorted(collect_tuples(token_alignments(spark, typical))) == sorted(expected)
