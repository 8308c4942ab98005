"""Size-bounded stratified sampling of training data for the classifiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from ordermill.sources.scratch import materialize_with_metrics

SAMPLING_RANGE = 2**40
# Before sorting, each class is downsampled to about twice its row quota plus this margin, so enough rows remain.
OVERSAMPLE_ROWS = 50


@dataclass(frozen=True)
class Sample:
    """Untruncated texts and their labels, in a deterministic pseudorandom order."""

    texts: list[str]
    labels: list


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Sample ``docs(doc_id, text)``, stratified by ``labels(doc_id, label)`` with an equal quota per class.

    Each class fills its share of ``max_rows`` and ``max_bytes`` in ``doc_id`` hash order. Texts larger than the whole
    byte quota are skipped. No class is dropped, however many there are: if no text fits its quota, a class still
    gets one, the shortest if all are oversized.

    Ids are sampled first, so the corpus is scanned once and not shuffled. Null ids and labels are skipped, null
    text is treated as empty, and rows are deduplicated.
    """
    labels = labels.select("doc_id", "label").dropna().distinct()
    class_counts, metrics = materialize_with_metrics(
        labels.groupBy("label").count(), classes=count("*")
    )
    if not metrics["classes"]:
        return Sample([], [])
    row_quota, byte_quota = (
        max(limit // metrics["classes"], 1) for limit in (max_rows, max_bytes)
    )

    class_window = Window.partitionBy("label")
    sampled_ids = (
        labels.withColumn(
            "draw", pmod(xxhash64("doc_id"), lit(SAMPLING_RANGE)) / SAMPLING_RANGE
        )
        .join(class_counts, "label")
        .filter(col("draw") * col("count") < 2 * row_quota + OVERSAMPLE_ROWS)
        .withColumn("place", row_number().over(class_window.orderBy("draw", "doc_id")))
        .filter(col("place") <= row_quota)
        .select("doc_id", "label", "place")
    )
    text_bytes = octet_length("text")
    oversized_last = when(text_bytes > byte_quota, text_bytes)
    running_window = class_window.orderBy(oversized_last, "place", "text").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sample_table = (
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_ids), "doc_id")
        .repartition("label")
        .distinct()
        .withColumns(
            {
                "bytes": F.sum(text_bytes).over(running_window),
                "rows": count("*").over(running_window),
            }
        )
        .filter(
            (col("rows") == 1)
            | ((col("bytes") <= byte_quota) & (col("rows") <= row_quota))
        )
        # Interleave the classes evenly so that sequential training sees all of them throughout the sample.
        .select(
            "text",
            "label",
            ((col("rows") - 0.5) / count("*").over(class_window)).alias("order"),
        )
        .toArrow()
    )
    interleaved = sorted(
        zip(*(sample_table[name].to_pylist() for name in ("order", "label", "text")))
    )
    return Sample(
        [text for _, _, text in interleaved], [label for _, label, _ in interleaved]
    )
