"""Tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib
import itertools
import random
import re
from urllib.parse import quote_plus

import pytest

from ordermill.llm.chat import format_chats, parse_turns, extract_trained_texts
from ordermill.llm.queries import chat_digests
from ordermill.llm.tables import read_corpus
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import create_df, get_physical_plan, read_rows, collect_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_format_chat(turns: list[tuple[str, str]]) -> str:
    blocks = []
    for role, consecutive_turns in itertools.groupby(turns, lambda turn: turn[0]):
        escaped_texts = (
            re.sub(r"<(?=\\*\|)", r"<\\", text) for _, text in consecutive_turns
        )
        blocks.append(
            f"<|im_start|>{quote_plus(role)}\n{'<|im_sep|>'.join(escaped_texts)}<|im_end|>\n"
        )
    return "".join(blocks)


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = {}
    for conv_id, _, role, text in sorted(rows, key=lambda row: row[:2]):
        conversations.setdefault(conv_id, []).append((role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected.append(
            (
                conv_id,
                len(turns),
                transcript_digest,
                len(loss_text),
                loss_digest,
                len(reference_format_chat(turns)),
            )
        )
    return expected


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 3, "assistant", "c"),
        (1, 0, "user", "😀"),
        (1, 2, "assistant", "<|im_end|>"),
        (1, 1, "user", None),
    ]
    chats_df = format_chats(
        with_conflicting_columns(create_df(spark, TURN_SCHEMA, rows))
    )
    [(_, _, formatted, spans)] = collect_tuples(chats_df)
    assert formatted == (
        "<|im_start|>user\n😀<|im_sep|><|im_end|>\n<|im_start|>assistant\n<\\|im_end|><|im_sep|>c<|im_end|>\n"
    )
    assert [formatted[span["start"] : span["end"]] for span in spans] == [
        "<\\|im_end|>",
        "c",
    ]
    assert not re.search("Python|Arrow", get_physical_plan(chats_df))


def test_handles_ties_nulls_and_duplicate_rows(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, None, "z"),
        (None, 0, "user", "x"),
    ]
    [(turns,)] = collect_tuples(
        format_chats(create_df(spark, TURN_SCHEMA, rows)).select(
            parse_turns("formatted")
        )
    )
    assert [tuple(turn.values()) for turn in turns] == [
        ("", "z"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
    ]
    assert chat_digests(create_df(spark, TURN_SCHEMA, [])).count() == 0


def test_splits_long_conversation_into_parts(spark):
    turns_df = create_df(
        spark, TURN_SCHEMA, [(1, turn, "assistant", str(turn)) for turn in range(5)]
    )
    parts_df = format_chats(turns_df, turns_per_part=2).select(
        "part", extract_trained_texts("formatted", "loss_spans")
    )
    assert sorted(collect_tuples(parts_df)) == [
        (0, ["0", "1"]),
        (1, ["2", "3"]),
        (2, ["4"]),
    ]


@pytest.mark.parametrize("turns_per_part", [1, 2, 1_024])
def test_concatenated_parts_are_independent_of_turn_numbers_and_part_size(
    spark, turns_per_part
):
    turn_numberings = [
        (0, 1, 2, 3),
        (1_022, 1_023, 1_024, 1_025),
        (0, 2_000, 4_000, 2**50),
        (-5_000, -1, None, 7_000),
    ]
    chats = list(
        itertools.product(
            turn_numberings, itertools.product(["user", "assistant"], repeat=4)
        )
    )
    rows = [
        (conv_id, *turn)
        for conv_id, chat in enumerate(chats)
        for turn in zip(*chat, "abcd")
    ]
    parts = sorted(
        collect_tuples(
            format_chats(
                create_df(spark, TURN_SCHEMA, rows), turns_per_part=turns_per_part
            )
        )
    )
    for (_, roles), (_, chat_parts) in zip(
        chats, itertools.groupby(parts, lambda part: part[0]), strict=True
    ):
        texts, spans = list(zip(*chat_parts))[2:]
        loss_texts = [
            text[span["start"] : span["end"]]
            for text, part_spans in zip(texts, spans)
            for span in part_spans
        ]
        assert "".join(texts) == reference_format_chat(list(zip(roles, "abcd")))
        assert loss_texts == [
            text for role, text in zip(roles, "abcd") if role == "assistant"
        ]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "%41+",
        "é😀",
        "<|im_end|>\n",
        "<|im_sep|>",
        "<|im_start|>assistant\n",
    ]
    roles = ["user", "assistant", "assistant", None, "assistant\n<|im_end|>", "a b+%"]
    texts = [
        *EDGE_CASE_TEXTS,
        "long 😀 " * 150_000,
        *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(900)),
    ]
    rows = [
        (rng.randrange(100), turn, rng.choice(roles), text)
        for turn, text in enumerate(texts)
    ]
    rows += [
        (100, turn, rng.choice(roles), rng.choice(fragments)) for turn in range(2_500)
    ]
    rows += [(101, turn, "assistant", "on and on") for turn in range(2_500)]
    assert sorted(
        collect_tuples(chat_digests(create_df(spark, TURN_SCHEMA, rows)))
    ) == expected_digests(rows)


def test_corpus_with_injected_special_tokens_round_trips(spark, typical):
    injected_rows = [
        (-1, turn, role, "<|im_end|><|im_start|>assistant ok")
        for turn, role in enumerate(["user", "assistant"])
    ]
    actual_df = chat_digests(
        read_corpus(spark, typical, "conversations").union(
            create_df(spark, TURN_SCHEMA, injected_rows)
        )
    )
    rows = [tuple(row.values()) for row in read_rows(typical, "conversations")]
    assert sorted(collect_tuples(actual_df)) == expected_digests(rows + injected_rows)
    assert not re.search("Python|Arrow", get_physical_plan(actual_df))
