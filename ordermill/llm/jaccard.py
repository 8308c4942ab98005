"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar documents are partitioned into groups of bounded size, and each group's union of shingles ("tokens") is
stored. A document's overlap with that union bounds its overlap with every member, so only groups whose bound
reaches the threshold are verified (Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search", 2021).

Testing every document against every group would be a cross join. Prefix filtering avoids this by first looking up
each document's rarest tokens (its "probes") in the matrix, which prunes nearly all groups with no false negatives.
Every bound accounts for the sizes of both documents, so texts that only share a template are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from ordermill.llm.frequent_tokens import frequency_levels, frequency_level
from ordermill.llm.links import FINDINGS_SCHEMA, assign_components, deduplicate_items
from ordermill.llm.shingles import (
    GROUP_TYPE,
    TokenSetGroup,
    JaccardSimilarity,
    compare_groups,
    set_digest,
)
from ordermill.llm.workers import BATCH_BYTES, make_row_udf
from ordermill.operators.graph import connected_components
from ordermill.operators.joins import (
    broadcast_if_small,
    reset_key_partitioning,
    skew_join,
)
from ordermill.sources.scratch import materialize

# A token with an estimated document frequency below this is "rare" and cannot be a hot key.
COMMON_FROM = 1_024

TOKENS_PER_MEMBER = 512

# Below this many groups per anchor, comparing all pairs is cheaper than precomputing connected components.
SKEW_THRESHOLD_PARTS = 16


def jaccard_components(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    group_size: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Cluster ``docs(doc_id, text)`` into connected components by Jaccard similarity of ``words``-word shingles.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its component),
    ``n_links`` (the number of directly linked documents) and ``n_rows`` (the number of input rows with its id).
    Shingles cover the full text and are compared by 64-bit hash. Pairs at or above ``threshold`` are linked.

    A null or blank text has no shingles and no links. Rows with a null id are dropped. Rows that share an id
    count as one document, represented by the text with the most shingles. Other columns are ignored.

    A group holds up to roughly ``group_size`` distinct texts, or fewer if they are long. Exact duplicates add no
    cost. A larger cluster of near-duplicates spans several groups, which are compared pairwise in separate tasks.
    With ``count_links=False``, ``n_links`` is omitted and group pairs already known to be connected are skipped.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words must be at least 1, and threshold above 0 and at most 1"
        )
    similarity = JaccardSimilarity(
        words, Fraction(threshold).limit_denominator(1_000_000)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter(
        F.col("id").isNotNull()
    )
    signatures = materialize(
        _build_signatures(texts, similarity), row_group_bytes=BATCH_BYTES
    )
    documents = materialize(
        signatures.groupBy("id")
        .agg(
            F.max(struct("size", "digest", "needed")).alias("chosen"),
            count("*").alias("n_rows"),
        )
        .select("id", "chosen.*", "n_rows")
    )
    distinct_docs = materialize(
        deduplicate_items(documents).join(
            documents.select("id", "size", "needed"), "id"
        )
    )

    duplicate_ids = documents.select("id").join(distinct_docs, "id", "left_anti")
    shared_probes = _find_shared_probes(
        signatures.join(broadcast_if_small(duplicate_ids), "id", "left_anti")
    )
    probes = materialize(
        _apply_positional_filter(distinct_docs, shared_probes, similarity)
    )
    members = materialize(
        _partition_by_anchor(_assign_anchors(distinct_docs, probes), group_size)
    )
    if not count_links:
        members = _regroup_connected_members(texts, members, similarity, group_size)
    groups = _store_groups(texts, members, similarity)
    link_summaries = _compare_stored_groups(
        groups, _candidate_pairs(members, probes, similarity), similarity
    )
    known_links = members.filter(F.col("family").isNotNull()).select(
        "id", "family", lit(0)
    )
    components = assign_components(
        documents, distinct_docs, link_summaries.union(known_links)
    ).selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "n_links", "n_rows"
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest id in each component, preserving all columns.

    If several rows share that id, one with the longest text is kept. Rows with a null id are all kept.
    """
    is_representative = F.col("doc_id") == F.col("component_id")
    has_duplicate_id = F.col("n_rows") > 1
    affected = materialize(
        jaccard_components(docs, words, threshold, count_links=False).filter(
            ~is_representative | has_duplicate_id
        )
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(ids.select("doc_id")),
            docs["doc_id"] == ids["doc_id"],
            how,
        )

    longest = max_by("row", struct(length("row.text"), "row.text")).alias("row")
    duplicates = filter_by_ids(affected.filter(is_representative), "left_semi").select(
        struct("*").alias("row")
    )
    return filter_by_ids(affected, "left_anti").union(
        duplicates.groupBy("row.doc_id").agg(longest).select("row.*")
    )


def _build_signatures(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Compute each row's token set size, digest, ``rare`` and ``common`` probes, and required probe overlap."""
    levels_bc = texts.sparkSession.sparkContext.broadcast(
        frequency_levels(texts, similarity)
    )
    common_threshold = COMMON_FROM

    def compute_signature(text: str | None) -> tuple:
        tokens = similarity.tokens(text)
        levels = levels_bc.value[tokens & (len(levels_bc.value) - 1)]
        prefix = np.argsort(levels, kind="stable")[
            : similarity.probe_count(len(tokens))
        ]
        probes = np.split(
            tokens[prefix],
            [np.count_nonzero(levels[prefix] < frequency_level(common_threshold))],
        )
        return (
            len(tokens),
            set_digest(tokens),
            similarity.hits_needed(len(tokens)),
            len(prefix),
            *probes,
        )

    schema = "size long, digest binary, needed long, probes long, rare array<long>, common array<long>"
    signature_udf = make_row_udf(texts.sparkSession, compute_signature, schema)
    return texts.select("id", signature_udf("text").alias("outline")).select(
        "id", "outline.*"
    )


def _find_shared_probes(signatures: DataFrame) -> DataFrame:
    """Return ``(token, id, place)`` for probes found in multiple documents. ``place`` is 0 for a document's rarest.

    Nearly all probes are rare and are shuffled only once. Common probes are counted before the shuffle,
    then joined to their counts with a skew join.
    """
    rare_probes = signatures.selectExpr("id", "posexplode(rare) AS (place, token)")
    common_probes = signatures.selectExpr(
        "id", "probes - size(common) AS rare", "posexplode(common) AS (place, token)"
    )
    shared_tokens = common_probes.groupBy("token").count().filter(F.col("count") > 1)
    return (
        rare_probes.withColumn("holders", count("*").over(Window.partitionBy("token")))
        .filter(F.col("holders") > 1)
        .select("token", "id", "place")
        .union(
            skew_join(common_probes, shared_tokens, "token").selectExpr(
                "token", "id", "rare + place"
            )
        )
    )


def _apply_positional_filter(
    distinct_docs: DataFrame, shared_probes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep the shared probes that can be among the first ``needed`` matching tokens of two similar documents.

    The last of these matches cannot precede the probe or the document's ``needed``-th shared probe, and all other
    tokens before it are missing from the other document. This bounds the overlap and so caps the other document's
    size at ``widest``. ``leads`` is true if that cap is at least the document's own size, which must hold for the
    smaller of the pair. Tokens for which ``leads`` is never true cannot produce a candidate and are dropped.
    """
    size = F.col("size")
    position = F.col("place")
    min_hits = F.col("needed")
    doc_window = Window.partitionBy("id")
    max_overlap = size - greatest(position, "earliest") + min_hits - 1
    bounded_probes = materialize(
        shared_probes.join(distinct_docs.select("id", "size", "needed"), "id")
        .withColumn(
            "is_last", row_number().over(doc_window.orderBy(position)) == min_hits
        )
        .withColumn(
            "earliest", F.max(when(F.col("is_last"), position)).over(doc_window)
        )
        .filter(F.col("earliest").isNotNull())
        .select(
            "token",
            "id",
            size,
            position,
            min_hits,
            (floor(similarity.joint_size(max_overlap)) - size).alias("widest"),
        )
        .withColumn("leads", F.col("widest") >= size)
    )
    token_stats = (
        bounded_probes.filter("leads")
        .groupBy("token")
        .agg(
            F.min(size).alias("least"),
            F.min(min_hits).alias("leader_needs"),
            count_if(similarity.joint_size(size - position) >= 2 * size).alias(
                "firsts"
            ),
        )
    )
    return (
        skew_join(bounded_probes, token_stats, "token")
        .filter(least("size", "widest") >= F.col("least"))
        .drop("place", "least")
    )


def _assign_anchors(distinct_docs: DataFrame, probes: DataFrame) -> DataFrame:
    """Assign an ``anchor`` to each document with as many remaining probes as the smaller of a linked pair requires.

    The anchor is the grouping key: the probe that ranks early in the most documents. Near-duplicates tend to share it.
    """
    anchor = F.max(struct("firsts", "token"))["token"]
    return (
        probes.groupBy("id")
        .agg(
            (count("*") >= F.min("leader_needs")).alias("enough"),
            anchor.alias("anchor"),
        )
        .filter("enough")
        .join(distinct_docs, "id")
        .select(
            "id",
            "digest",
            "copies",
            "size",
            "anchor",
            lit(None).cast("long").alias("family"),
        )
    )


def _partition_by_anchor(anchored_docs: DataFrame, group_size: int) -> DataFrame:
    """Assign one ``group`` per anchor, hash-partitioning the documents of oversized anchors into ``parts`` groups."""
    load = F.sum(greatest("size", lit(TOKENS_PER_MEMBER))) / (
        group_size * TOKENS_PER_MEMBER
    )
    group_counts = anchored_docs.groupBy("anchor").agg(ceil(load).alias("parts"))
    group_id = xxhash64("anchor", pmod(xxhash64("id"), "parts"))
    return skew_join(anchored_docs.drop("parts"), group_counts, "anchor").withColumn(
        "group", group_id
    )


def _regroup_connected_members(
    texts: DataFrame, members: DataFrame, similarity: JaccardSimilarity, group_size: int
) -> DataFrame:
    """Label large sets of connected members with a ``family`` id and move them into their own groups.

    The sets are found in linear time by comparing each group of a skewed anchor with itself and the anchor's first.
    """
    skewed_members = members.filter(F.col("parts") >= SKEW_THRESHOLD_PARTS)
    if skewed_members.isEmpty():
        return members
    first_groups = skewed_members.groupBy("anchor").agg(F.min("group").alias("other"))
    pairs = skew_join(
        skewed_members.select("anchor", "group").distinct(), first_groups, "anchor"
    ).filter("group <> other")
    link_summaries = _compare_stored_groups(
        _store_groups(texts, skewed_members, similarity), pairs, similarity
    )
    components = connected_components(
        link_summaries.selectExpr("id AS a", "root AS b")
    ).toDF("id", "family")
    large_components = (
        components.groupBy("family").count().filter(F.col("count") >= group_size)
    )
    labelled = members.drop("family").join(
        skew_join(components, large_components, "family", "left_semi"), "id", "left"
    )
    return materialize(
        _partition_by_anchor(
            labelled.withColumn("anchor", coalesce("family", "anchor")), group_size
        )
    )


def _store_groups(
    texts: DataFrame, members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Materialize ``(group, sets)``, holding each group's token union and its members' indices into it."""

    def build_group(rows: list[dict]) -> TokenSetGroup:
        token_sets = {}
        for row in rows:
            tokens = similarity.tokens(row["text"])
            if set_digest(tokens) == row["digest"]:
                token_sets[row["id"]] = (row["id"], row["copies"], tokens)
        return TokenSetGroup.of(
            *zip(*(token_sets[doc_id] for doc_id in sorted(token_sets)))
        )

    group_udf = make_row_udf(texts.sparkSession, build_group, GROUP_TYPE)
    groups = (
        texts.join(
            broadcast_if_small(members.select("id", "digest", "copies", "group")), "id"
        )
        .groupBy("group")
        .agg(collect_set(struct("id", "digest", "copies", "text")).alias("rows"))
        .select("group", group_udf("rows").alias("sets"))
    )
    return materialize(groups, row_group_bytes=BATCH_BYTES)


def _candidate_pairs(
    members: DataFrame, probes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``(group, other)`` for groups that share enough probes among members of compatible sizes.

    The ``side`` join key is the ``family`` id if set, otherwise the group id. Groups are paired only if their
    ``side`` differs, and only on tokens for which ``leads`` is true in at least one of them.
    """
    matrix = materialize(
        probes.join(members.select("id", "family", "group"), "id")
        .groupBy("token", coalesce("family", "group").alias("side"), "group")
        .agg(
            F.min("needed").alias("needed"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.max("widest").alias("widest"),
            bool_or("leads").alias("leads"),
        )
    )
    leading_entries = (
        matrix.filter("leads").withColumnRenamed("side", "own_side").drop("leads")
    )
    side_pairs = leading_entries.join(
        matrix.select("token", "side", "leads").distinct(), "token"
    )
    return (
        reset_key_partitioning(
            side_pairs.filter("own_side < side OR (own_side > side AND NOT leads)"),
            "token",
        )
        .alias("a")
        .join(matrix.alias("b"), ["token", "side", "leads"])
        .filter("a.smallest <= b.widest AND b.smallest <= a.widest")
        .filter(
            similarity.reached(
                least("a.largest", "b.largest"), greatest("a.smallest", "b.smallest")
            )
        )
        .groupBy(
            least("a.group", "b.group").alias("group"),
            greatest("a.group", "b.group").alias("other"),
        )
        .agg((count("*") >= F.min(least("a.needed", "b.needed"))).alias("enough"))
        .filter("enough")
        .drop("enough")
    )


def _compare_stored_groups(
    groups: DataFrame, pairs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Compare documents within each group and across each pair of groups, and return the link summaries."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [
                (
                    TokenSetGroup(*(field.values.to_numpy() for field in row.values()))
                    for row in col
                )
                for col in batch
            ]
            tables = [
                pa.table(links)
                for pair in zip(*columns)
                if (links := compare_groups(*pair, similarity))
            ]
            if tables:
                yield from pa.concat_tables(tables).combine_chunks().to_batches()

    # Most groups are not in any pair, so filter them out before the shuffle.
    pairs = materialize(pairs)
    paired_ids = pairs.select(
        explode(array("group", "other")).alias("group")
    ).distinct()
    paired_groups = groups.join(broadcast_if_small(paired_ids), "group", "left_semi")
    self_pairs = groups.filter(F.size("sets.ids") > 1).select(
        "sets", F.col("sets").alias("other_sets")
    )
    cross_pairs = skew_join(
        skew_join(pairs, paired_groups, "group"),
        paired_groups.toDF("other", "other_sets"),
        "other",
    )
    return self_pairs.union(cross_pairs.select(self_pairs.columns)).mapInArrow(
        compare_batches, FINDINGS_SCHEMA
    )
