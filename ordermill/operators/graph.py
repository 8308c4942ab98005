"""Graph traversal to arbitrary depth: roots, ancestors and connected components.

The number of iterations for each operator is logarithmic in the length of the longest path. Every iteration
is materialized to shared storage, so losing an executor costs at most the current iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from ordermill.operators.joins import reset_key_partitioning
from ordermill.sources.scratch import materialize_with_metrics

JUMPS_PER_PASS = 3


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each node in ``edges(node, parent)`` to its root, the first ancestor with no parent edge.

    Expects one edge per node and returns ``(node, root, depth)`` for each. Root and depth are null for
    nodes in a cycle and their descendants.

    Uses pointer jumping: each unresolved node repeatedly advances to its current ancestor's pointer. Tree
    depths are contiguous, so once every unresolved node is more than one level deeper than the deepest
    resolved node, only paths into cycles remain.
    """
    done, depth = col("done"), col("depth")
    target_cols = [
        col("node").alias("root"),
        struct("root", depth, done).alias("onward"),
    ]
    jump_cols = [
        col("node"),
        coalesce("onward.root", "root").alias("root"),
        (depth + coalesce("onward.depth", lit(0))).alias("depth"),
        coalesce("onward.done", lit(True)).alias("done"),
    ]
    depth_aggs = {
        "deepest_settled": F.max(when(done, depth)),
        "shallowest_open": F.min(when(~done, depth)),
    }

    resolved: list[DataFrame] = []
    unresolved = reset_key_partitioning(
        edges.selectExpr("node", "parent AS root", "1L AS depth", "false AS done"),
        "root",
    )
    while True:
        targets = reset_key_partitioning(
            _union_all([unresolved, *resolved]).select(target_cols), "root"
        )
        for _ in range(JUMPS_PER_PASS):
            unresolved = unresolved.join(targets, "root", "left").select(jump_cols)
        updated, metrics = materialize_with_metrics(unresolved, **depth_aggs)
        if (
            None in metrics.values()
            or metrics["deepest_settled"] + 1 < metrics["shallowest_open"]
        ):
            result_cols = [
                when(done, col(name)).alias(name) for name in ("root", "depth")
            ]
            return _union_all([updated, *resolved]).select("node", *result_cols)
        resolved.append(updated.filter(done))
        unresolved = updated.filter(~done)


def ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure of ``edges(node, parent)`` as ``(node, ancestor)`` pairs.

    Expects one edge per node. Cycles are allowed. The result has one row per node and ancestor, so this is
    suitable for a catalogue hierarchy but not for long chains.
    """
    paths = edges.select(
        "node", col("parent").alias("ancestor"), lit(1).cast("long").alias("steps")
    )
    max_steps = 1
    while True:
        # All paths of up to `max_steps` steps are known. Find longer ones by extending the longest with known paths.
        extensions = paths.select(
            col("node").alias("ancestor"), struct("ancestor", "steps").alias("onward")
        )
        path_dfs = [paths]
        for jump in range(1, JUMPS_PER_PASS + 1):
            frontier = path_dfs[-1].filter(col("steps") == jump * max_steps)
            path_dfs.append(
                frontier.join(extensions, "ancestor").select(
                    "node",
                    "onward.ancestor",
                    (col("steps") + col("onward.steps")).alias("steps"),
                )
            )
        max_steps *= JUMPS_PER_PASS + 1
        shortest_paths = (
            _union_all(path_dfs)
            .groupBy("node", "ancestor")
            .agg(F.min("steps").alias("steps"))
        )
        paths, metrics = materialize_with_metrics(
            shortest_paths, unfinished=count_if(col("steps") == max_steps)
        )
        if not metrics["unfinished"]:
            return paths.select("node", "ancestor")


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected graph ``edges(a, b)``.

    Returns ``(node, root)``, where ``root`` is the smallest node in the component. Roots have no row of
    their own. Each phase links every node to its smallest neighbour, if smaller than the node itself, and
    contracts the resulting trees to their roots. Every two phases at least halve the connected node count.
    """
    phase_roots: list[DataFrame] = []
    while True:
        links = edges.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("parent")
        )
        links, metrics = materialize_with_metrics(
            links.filter("node <> parent").distinct(), links=count("*")
        )
        if not metrics["links"]:
            break
        roots = resolve_roots(
            links.groupBy("node").agg(F.min("parent").alias("parent"))
        ).drop("depth")
        phase_roots.append(roots)
        edges = (
            links.join(roots.toDF("node", "a"), "node")
            .join(roots.toDF("parent", "b"), "parent", "left")
            .select("a", coalesce("b", "parent").alias("b"))
        )
    if len(phase_roots) > 1:
        return resolve_roots(_union_all(phase_roots).toDF("node", "parent")).drop(
            "depth"
        )
    return phase_roots[0] if phase_roots else links.toDF("node", "root")
