"""Find near-duplicate vectors using a forest of random projection spill trees.

Spark builds only the top-level partition trees: it splits each label's vectors, one level per pass over their ids and
projections, until every node fits in a task. Vectors are then shuffled to these nodes ("cells"), where ``spill_trees``
builds many local trees and compares the vectors that share a leaf. A label that already fits in a task forms a single
cell and is shuffled only once.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    percentile_approx,
    pmod,
    posexplode_outer,
    product,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from ordermill.llm.arrays import to_lists
from ordermill.llm.links import (
    FINDINGS_SCHEMA,
    Block,
    assign_components,
    deduplicate_items,
)
from ordermill.llm.spill_trees import (
    MIN_SURVIVAL_PROBABILITY,
    PROBES,
    SplitRule,
    compare_leaves,
    build_forest,
    normalize_vectors,
    find_weakest_links,
)
from ordermill.llm.vectors import is_finite
from ordermill.llm.workers import make_batch_udf, prepare_workers
from ordermill.sources.scratch import materialize, materialize_with_metrics

# Each partition tree reshuffles all vectors while local trees need no shuffle, so partition trees get most of the miss budget.
LOCAL_TREE_MISS_SHARE = 0.1
# Minimum number of dimensions assumed when estimating a vector's memory use in a task.
MIN_VECTOR_WIDTH = 64
# Pseudocount of found links, so that a single missed link does not trigger many extra partition trees.
ASSUMED_FOUND = 8


def cosine_components(
    embeddings: DataFrame,
    threshold: float,
    recall: float = 0.97,
    leaf_size: int = 256,
    spill: float = 0.1,
    task_components: int = 2**22,
    seed: int = 0,
) -> DataFrame:
    """Link ``embeddings(vec_id, embedding, label)`` with equal labels and cosine similarity of at least ``threshold``.

    Returns one row per vector: ``vec_id``, ``n_links`` (number of direct neighbors), ``component_id`` (lowest id in
    its connected component) and ``kept`` (whether that id is its own). Every link is verified in double precision.

    Trees are added for each label until two conditions hold. First, a pair exactly at the threshold is found with
    probability ``recall``, as estimated from the spread at each split. Second, the same recall is observed on the
    weakest links of about 500 sampled vectors, found by brute-force comparison within the label.

    The middle ``spill`` fraction of each node goes to both children. ``task_components`` limits the total vector
    elements per task. An oversized node that is too dense to split is hashed into blocks, with one task per block pair.

    Null, zero, non-finite and unlabeled vectors are never linked, and vectors of different dimensions are not
    compared. Rows with a null id are dropped. For duplicate ids, the row that sorts last is used. Other columns
    are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and 0 < spill <= 0.5):
        raise ValueError(
            "threshold must lie in (0, 1], recall in (0, 1) and spill in (0, 0.5]"
        )
    prepare_workers(embeddings.sparkSession)
    rule = SplitRule(threshold, spill, leaf_size)
    local_miss_rate = (1 - recall) * LOCAL_TREE_MISS_SHARE
    items = materialize(_prepare_vectors(embeddings, task_components))
    distinct_items = materialize(deduplicate_items(items))
    is_large = col("size") > col("capacity")
    copy_counts = distinct_items.drop("digest")
    group_sizes, metrics = materialize_with_metrics(
        items.join(copy_counts, "id")
        .groupBy("group", "capacity")
        .agg(count("*").alias("size")),
        cells=F.max(col("size") / col("capacity")),
    )
    vectors = (
        items.drop("digest")
        .join(group_sizes, ["group", "capacity"])
        .join(copy_counts, "id")
    )
    assignments = vectors.filter(~is_large).withColumns(
        {"node": col("group"), "earlier": array().cast("array<long>")}
    )
    if (metrics["cells"] or 0) > 1:
        large_group_vectors = materialize(vectors.filter(is_large))
        depth = 1 + math.ceil(math.log(metrics["cells"], 2 / (1 + spill)))
        cells = _build_partition_trees(
            large_group_vectors,
            group_sizes.filter(is_large),
            rule,
            depth,
            1 - recall - local_miss_rate,
            seed,
        )
        assignments = assignments.unionByName(_join_cells(large_group_vectors, cells))
    return assign_components(
        items, distinct_items, _search_cells(assignments, rule, local_miss_rate, seed)
    ).selectExpr("id AS vec_id", "n_links", "component_id", "id = component_id AS kept")


def _prepare_vectors(embeddings: DataFrame, task_components: int) -> DataFrame:
    """Deduplicate by id, adding ``group`` (vectors that may be linked) and ``capacity`` (maximum vectors per task)."""
    is_valid = (
        col("label").isNotNull()
        & is_finite("embedding")
        & exists("embedding", lambda x: x != 0)
    )
    capacity = floor(
        task_components / greatest(size("embedding"), lit(MIN_VECTOR_WIDTH))
    )
    return (
        embeddings.filter(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.max(struct("label", "embedding")).alias("row"))
        .select("id", "row.*")
        .withColumns(
            {
                "digest": when(
                    is_valid, unhex(sha2(to_json(struct("label", "embedding")), 256))
                ),
                "group": xxhash64("label", size("embedding")),
                "capacity": greatest(capacity, lit(2)),
            }
        )
    )


def _build_partition_trees(
    vectors: DataFrame,
    groups: DataFrame,
    rule: SplitRule,
    depth: int,
    max_miss_rate: float,
    seed: int,
) -> DataFrame:
    """Add partition trees until each group meets ``max_miss_rate``. Return ``(id, node, size)`` per vector and cell."""
    validation_pairs = materialize(_sample_validation_pairs(vectors, rule.threshold))
    pending_groups = groups.select("group", lit(1).alias("more"))
    max_new_trees = 1
    cell_dfs = []
    for iteration in itertools.count():
        cell_dfs.append(
            _split_nodes(
                _init_root_nodes(
                    vectors.join(pending_groups, "group"),
                    max_new_trees,
                    depth,
                    (seed, iteration),
                ),
                rule,
            )
        )
        cells = reduce(DataFrame.union, cell_dfs)
        pending_groups, metrics = materialize_with_metrics(
            _estimate_additional_trees(cells, validation_pairs, max_miss_rate),
            most=F.max("more"),
        )
        if not (max_new_trees := metrics["most"]):
            return cells.select("id", "node", "size")


def _sample_validation_pairs(vectors: DataFrame, threshold: float) -> DataFrame:
    """Sample about ``PROBES`` vectors per group and return each one's weakest link as ``(group, probe, partner)``."""

    def find_weakest_pairs(probes: pa.Table, rows: pa.Table) -> pa.Table:
        if not (probes.num_rows and rows.num_rows):
            return pa.table(
                [probes["id"][:0], rows["id"][:0], rows["group"][:0], np.zeros(0)],
                column_names,
            )
        neighbor_indices, cosines = find_weakest_links(
            normalize_vectors(probes["embedding"]),
            normalize_vectors(rows["embedding"]),
            threshold,
        )
        return pa.table(
            [probes["id"], rows["id"].take(neighbor_indices), probes["group"], cosines],
            column_names,
        )

    column_names = ["probe", "partner", "group", "cosine"]
    num_buckets = ceil(col("size") / col("capacity"))
    probes = vectors.filter(pmod(F.hash("id"), "size") < PROBES)
    return (
        probes.withColumn("lot", explode(sequence(lit(0), num_buckets - 1)))
        .groupBy("group", "lot")
        .cogroup(
            vectors.withColumn("lot", pmod(xxhash64("id"), num_buckets)).groupBy(
                "group", "lot"
            )
        )
        .applyInArrow(
            find_weakest_pairs, "probe long, partner long, group long, cosine double"
        )
        .filter((col("probe") != col("partner")) & (col("cosine") < math.inf))
        .groupBy("group", "probe")
        .agg(F.min(struct("cosine", "partner"))["partner"].alias("partner"))
    )


def _estimate_additional_trees(
    cells: DataFrame, validation_pairs: DataFrame, max_miss_rate: float
) -> DataFrame:
    """Return ``(group, more)``: the number of extra partition trees needed by each group above ``max_miss_rate``."""
    estimated_misses = (
        cells.groupBy("group", "trunk")
        .agg(avg("survival").alias("survival"))
        .groupBy("group")
        .agg(count("*").alias("trunks"), product(1 - col("survival")).alias("reckoned"))
    )
    observed_misses = (
        validation_pairs.select("probe", explode(array("probe", "partner")).alias("id"))
        .join(cells, "id")
        .groupBy("group", "probe")
        .agg((count("node") == count_distinct("node")).alias("is_apart"))
        .groupBy("group")
        .agg(count("*").alias("witnesses"), count_if("is_apart").alias("apart"))
    )
    miss_rate = greatest(
        "reckoned",
        col("apart") / (col("witnesses") + ASSUMED_FOUND),
        lit(max_miss_rate),
    )
    required_trees = ceil(
        math.log(max_miss_rate)
        / least(
            log(miss_rate) / col("trunks"), lit(math.log(1 - MIN_SURVIVAL_PROBABILITY))
        )
    )
    return (
        estimated_misses.join(observed_misses, "group", "left")
        .filter(
            (col("reckoned") > max_miss_rate)
            | (col("apart") > max_miss_rate * col("witnesses"))
        )
        .select("group", greatest(required_trees - col("trunks"), lit(1)).alias("more"))
    )


def _init_root_nodes(
    vectors: DataFrame, num_trees: int, depth: int, seed: tuple[int, int]
) -> DataFrame:
    """Return a row per vector for each of its group's ``more`` new trees. ``heights`` holds one projection per level."""

    def project(embeddings: pa.Array) -> pa.Array:
        unit_vectors = normalize_vectors(embeddings)
        # Sample dimension by dimension, so a vector's projection directions do not depend on its batch.
        projections = unit_vectors @ np.random.default_rng(seed).standard_normal(
            (unit_vectors.shape[1], num_trees * depth)
        )
        tree_projections = to_lists(
            projections.astype(np.float32).ravel(),
            [depth] * (len(unit_vectors) * num_trees),
        )
        return to_lists(tree_projections, [num_trees] * len(unit_vectors))

    projected = make_batch_udf(vectors.sparkSession, project, "array<array<float>>")(
        "embedding"
    )
    tree_id = xxhash64("group", "number", *map(lit, seed))
    return (
        vectors.select(
            "id", "group", "capacity", "more", projected.alias("projections")
        )
        .select("*", posexplode_outer("projections").alias("number", "heights"))
        .filter(col("number") < col("more"))
        .select(
            "id",
            "group",
            "capacity",
            "heights",
            tree_id.alias("trunk"),
            tree_id.alias("node"),
        )
        .withColumn("survival", lit(1.0))
    )


def _split_nodes(assignments: DataFrame, rule: SplitRule) -> DataFrame:
    """Split nodes until each fits in a task or a split would cost too much recall. Return a row per vector and cell."""
    projection = get("heights", 0)
    low = get("overlap", 0)
    high = get("overlap", 1)
    survival_index = least(
        ceil(try_divide(lit(rule.crowding), high - low)), lit(len(rule.survivals))
    )
    child_survival = col("survival") * get(
        lit(rule.survivals), survival_index.cast("int")
    )
    should_split = (col("size") > col("capacity")) & (
        child_survival >= MIN_SURVIVAL_PROBABILITY
    )
    sides = array_compact(array(when(projection < high, 0), when(projection > low, 1)))
    cell_dfs = []
    while True:
        assignments = materialize(assignments)
        nodes, metrics = materialize_with_metrics(
            assignments.groupBy("node", "capacity", "survival")
            .agg(
                count("*").alias("size"),
                percentile_approx(projection, rule.quantiles, 500).alias("overlap"),
            )
            .select(
                "node",
                "size",
                "overlap",
                when(should_split, child_survival).alias("deeper"),
            ),
            splits=count("deeper"),
        )
        assignments = assignments.join(nodes, "node")
        cell_dfs.append(
            assignments.filter(isnull("deeper")).select(
                "id", "group", "trunk", "node", "size", "survival"
            )
        )
        if not metrics["splits"]:
            return reduce(DataFrame.union, cell_dfs)
        assignments = (
            assignments.filter(isnotnull("deeper"))
            .withColumn("side", explode(sides))
            .selectExpr(
                "id",
                "group",
                "capacity",
                "slice(heights, 2, size(heights)) AS heights",
                "trunk",
                "xxhash64(node, side) AS node",
                "deeper AS survival",
            )
        )


def _join_cells(vectors: DataFrame, cells: DataFrame) -> DataFrame:
    """Return a row per vector and cell. ``earlier`` lists the vector's cells with a lower node id."""
    return (
        cells.groupBy("id")
        .agg(collect_list(struct("node", "size")).alias("cells"))
        .join(vectors.drop("size"), "id")
        .select("*", inline("cells"))
        .withColumn("earlier", F.filter("cells.node", lambda node: node < col("node")))
        .drop("cells")
    )


def _search_cells(
    assignments: DataFrame, rule: SplitRule, max_miss_rate: float, seed: int
) -> DataFrame:
    """Search every cell for links. Each pair is considered only in the first cell that contains both vectors."""

    def search(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by("id")
        items = Block(rows["id"].to_numpy(), rows["copies"].to_numpy())
        unit_vectors = normalize_vectors(rows["embedding"])
        leaves = build_forest(
            unit_vectors,
            rule,
            max_miss_rate,
            np.random.default_rng([seed, key[0].as_py() % 2**64]),
        )
        findings = compare_leaves(
            items,
            unit_vectors,
            leaves,
            rows["elsewhere"].combine_chunks(),
            rule.threshold,
        )
        return map(pa.record_batch, findings)

    num_blocks = when(
        col("size") > col("capacity"), ceil(2 * col("size") / col("capacity"))
    ).otherwise(1)
    # Pairs within a block are compared only by the task that processes that block on its own.
    exclusion_keys = expr("if(own = other, earlier, array_append(earlier, own))")
    return (
        assignments.withColumn("own", pmod(xxhash64("id"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {
                "low": least("own", "other"),
                "high": greatest("own", "other"),
                "elsewhere": exclusion_keys,
            }
        )
        .select(
            "node", "label", "low", "high", "id", "copies", "embedding", "elsewhere"
        )
        .groupBy("node", "label", "low", "high")
        .applyInArrow(search, FINDINGS_SCHEMA)
    )
