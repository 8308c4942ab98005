"""Build instructions for the factory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    sort_array,
    struct,
    transform,
    when,
)

from ordermill.sources.tables import Source, read_table


def concat_instructions() -> Column:
    """Concatenate a cart item's instructions, sorted by sequence number (nulls last) and then by text."""
    sortable_steps = transform(
        "instructions",
        lambda step: struct(step.seq.isNull(), step.seq, step.text.alias("text")),
    )
    has_text = array_max("instructions.text").isNotNull()
    return when(has_text, array_join(sort_array(sortable_steps).text, "; "))


def configuration_instructions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order line's build instructions as a single string, or null if it has none."""
    return read_table(spark, source, "cart_items").select(
        "cart_item_id", concat_instructions().alias("configuration_instructions")
    )
