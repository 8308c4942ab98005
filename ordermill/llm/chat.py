r"""Format conversations for training using only native Spark expressions.

Consecutive turns with the same role are merged into one block::

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>

In message text, ``<|`` is escaped as ``<\|``, ``<\|`` as ``<\\|`` and so on, and roles are URL-encoded. Content
therefore cannot be mistaken for a delimiter, and the turns can be parsed back losslessly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from ordermill.operators.joins import reset_key_partitioning
from ordermill.operators.ordered import with_previous_row
from ordermill.sources.scratch import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
TURNS_PER_PART = 1_024


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*\|)", "<$1")


def format_chats(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format ``turns(conv_id, turn, role, text)`` and return ``(conv_id, part, formatted, loss_spans)``.

    ``loss_spans`` holds a ``struct(start, end)`` for each message from ``trained_role``, as zero-based,
    end-exclusive code point offsets into ``formatted``. Loss spans never include delimiters.

    Conversations are split into parts every ``turns_per_part`` turn numbers, so that no task collects an unbounded
    conversation. A block may span parts, so concatenating the parts in order produces the same text regardless of
    turn numbering or ``turns_per_part``.

    Null texts and roles are treated as empty strings. Null turn numbers sort just before turn 0, and ties are broken
    by role and text. Duplicate rows are preserved. Rows with a null ``conv_id`` belong to no conversation and are
    dropped. Other columns are ignored.
    """
    turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(floor(col("turn") / turns_per_part), lit(0)).alias("part"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )

    def add_prefix(block: Column, index: Column) -> Column:
        header = concat(lit(START), url_encode(block["role"]), lit("\n"))
        return block.withField(
            "opening",
            when((index == 0) & col("continues"), SEPARATOR).otherwise(header),
        )

    rendered = transform(
        "blocks",
        lambda block: concat(block["opening"], array_join(block["texts"], SEPARATOR)),
    )
    return (
        turns.groupBy("conv_id", "part")
        .agg(sort_array(collect_list(struct("turn", "role", "text"))).alias("turns"))
        .join(_find_part_continuations(turns), ["conv_id", "part"], "left")
        .withColumn("blocks", transform(_merged(col("turns")), add_prefix))
        .select(
            "conv_id",
            "part",
            concat(
                array_join(rendered, END), when(col("goes_on"), "").otherwise(END)
            ).alias("formatted"),
            _loss_spans(col("blocks"), trained_role).alias("loss_spans"),
        )
    )


def _find_part_continuations(turns: DataFrame) -> DataFrame:
    """Return ``(conv_id, part, continues, goes_on)`` for parts that share a block with the previous or next part.

    Skips the text column and considers only conversations with turns outside part 0.
    """
    long_conv_ids = turns.filter(col("part") != 0).select("conv_id")
    if long_conv_ids.isEmpty():
        return turns.selectExpr(
            "conv_id", "part", "false AS continues", "false AS goes_on"
        ).limit(0)
    sort_key = struct("turn", "role")
    boundary_roles = materialize(
        turns.groupBy("conv_id", "part")
        .agg(
            F.min(sort_key)["role"].alias("first_role"),
            F.max(sort_key)["role"].alias("last_role"),
        )
        .join(
            reset_key_partitioning(long_conv_ids.distinct(), "conv_id"),
            "conv_id",
            "left_semi",
        )
    )
    return (
        with_previous_row(boundary_roles, ["conv_id"], ["part", "last_role"], "before")
        .filter(col("first_role") == col("before.last_role"))
        .selectExpr(
            "conv_id", "stack(2, part, true, before.part, false) AS (part, is_later)"
        )
        .groupBy("conv_id", "part")
        .agg(
            bool_or("is_later").alias("continues"),
            bool_or(~col("is_later")).alias("goes_on"),
        )
    )


def _merged(turns: Column) -> Column:
    """Merge consecutive turns with the same role into ``struct(role, texts)`` blocks, escaping the texts."""

    def merge_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        texts = array(escape(turn["text"]))
        merged_block = last_block.withField("texts", concat(last_block["texts"], texts))
        with_merged_block = concat(
            F.slice(blocks, 1, size(blocks) - 1), array(merged_block)
        )
        with_new_block = concat(
            blocks, array(struct(turn["role"].alias("role"), texts.alias("texts")))
        )
        return when(last_block["role"] == turn["role"], with_merged_block).otherwise(
            with_new_block
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        merge_turn,
    )


def _loss_spans(blocks: Column, trained_role: str) -> Column:
    def measure_messages(block: Column) -> Column:
        return transform(
            block["texts"],
            lambda text, index: struct(
                when(index == 0, len(END) + length(block["opening"]))
                .otherwise(len(SEPARATOR))
                .alias("lead"),
                length(text).alias("length"),
                (block["role"] == trained_role).alias("trained"),
            ),
        )

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["at"] + message["lead"]
        end = start + message["length"]
        with_span = concat(
            acc["spans"], array(struct(start.alias("start"), end.alias("end")))
        )
        return struct(
            end.alias("at"),
            when(message["trained"], with_span).otherwise(acc["spans"]).alias("spans"),
        )

    # Each block's "lead" includes the previous block's END delimiter. The first has none, so start at -len(END).
    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_acc = struct(lit(-len(END)).alias("at"), empty_spans.alias("spans"))
    return aggregate(
        flatten(transform(blocks, measure_messages)), initial_acc, accumulate_spans
    )["spans"]


def parse_turns(formatted: Column | str) -> Column:
    """Parse a complete formatted conversation back into an array of ``struct(role, text)`` turns."""

    def parse_block(block: Column) -> Column:
        role = substring_index(block, "\n", 1)
        body = substring_index(substr(block, length(role) + 2), END, 1)
        return transform(
            split(body, re.escape(SEPARATOR)),
            lambda text: struct(
                url_decode(role).alias("role"), unescape(text).alias("text")
            ),
        )

    return flatten(
        transform(array_remove(split(formatted, re.escape(START)), ""), parse_block)
    )


def extract_trained_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text of each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substr(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )
