"""Compute connected components and link counts from verified links without materializing the pairs.

Exact duplicates are compared only once, represented by their lowest id. A task that compares two blocks of items
emits one row per linked item, regardless of how many links it finds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ordermill.operators.graph import connected_components
from ordermill.operators.joins import skew_join
from ordermill.sources.scratch import materialize

FINDINGS_SCHEMA = "id long, root long, links long"


class Block(NamedTuple):
    """The ids of deduplicated items and the number of identical items each one represents."""

    ids: np.ndarray
    copies: np.ndarray


def deduplicate_items(items: DataFrame) -> DataFrame:
    """Deduplicate ``items(id, digest)`` to one ``(digest, id, copies)`` row per non-null digest, with its lowest id."""
    hashed_items = items.filter(col("digest").isNotNull())
    return hashed_items.groupBy("digest").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )


def summarize_links_within(
    block: Block, adjacency: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each linked item's id, the lowest id in its component within the block, and its link count.

    Only the strict upper triangle of ``adjacency`` is read.
    """
    adjacency = np.triu(adjacency, 1)
    adjacency |= adjacency.T
    linked = np.flatnonzero(adjacency.any(axis=1))
    roots = np.full(len(adjacency), -1)
    for start in linked[np.argsort(block.ids[linked])]:
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return {
        "id": block.ids[linked],
        "root": block.ids[roots[linked]],
        "links": adjacency[linked] @ block.copies,
    }


def summarize_links_between(
    row_block: Block, col_block: Block, adjacency: np.ndarray
) -> dict[str, np.ndarray]:
    """Summarize the links between two blocks, in the same format as ``summarize_links_within``."""
    combined = Block(*map(np.concatenate, zip(row_block, col_block)))
    return summarize_links_within(
        combined, np.pad(adjacency, ((0, len(col_block.ids)), (len(row_block.ids), 0)))
    )


def assign_components(
    items: DataFrame, distinct_items: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``items(id, digest)``.

    Each link between two ``distinct_items`` must be counted in exactly one task's ``link_summaries``. Items with
    the same digest are all linked to each other, and items with a null digest have no links.
    """
    link_summaries = materialize(
        link_summaries.groupBy("id", "root").agg(F.sum("links").alias("links"))
    )
    roots = connected_components(
        link_summaries.selectExpr("id AS a", "root AS b")
    ).toDF("id", "root")
    components_by_digest = (
        distinct_items.join(
            link_summaries.groupBy("id").agg(F.sum("links").alias("links")),
            "id",
            "left",
        )
        .join(roots, "id", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(root, id) AS component_id",
        )
    )
    return skew_join(items, components_by_digest, "digest", "left").withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", "id"),
        }
    )
