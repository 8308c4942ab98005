"""Small synthetic corpora and helpers for the LLM tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill.jobs import load_equivalent_sql
from tests.support import collect_multiset, create_df, reference_connected_components

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "12345 !!!",
    "It's  we'll\r\n\n  ΟΔΟΣ İstanbul é straße 😀👍🏽 日本語　 テキスト  a \nb\x0b\x1c \x00 ",
    "before<|endoftext|> after <|startoftext|><|ENDOFTEXT|>",
]

# Column names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "rank",
    "score",
    "size",
    "count",
    "digest",
    "group",
    "document",
    "spans",
    "found",
    "ids",
    "part",
    "blocks",
    "turns",
    "length",
    "offset",
    "start",
    "draw",
    "component_id",
    "n_links",
    "kept",
    "lang_pred",
    "shard",
    "host",
    "path",
    "winners",
    "fixed",
    "article",
    "selector",
    "cluster",
    "distance",
    "alignment",
    "runs",
    "n_best",
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def generate_words(
    count: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def expected_components(
    node_ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to ``(minimum ID in its connected component, degree)``."""
    component_ids = reference_connected_components(edges)
    endpoints = [endpoint for edge in edges for endpoint in edge]
    return {
        node_id: (component_ids.get(node_id, node_id), endpoints.count(node_id))
        for node_id in node_ids
    }


def assert_matches_sql(spark: SparkSession, query, folder: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected: pa.Table = connection.sql(load_equivalent_sql(query)).to_arrow_table()
    actual = query(spark, folder).toArrow()
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows and collect_multiset(actual) == collect_multiset(expected)
