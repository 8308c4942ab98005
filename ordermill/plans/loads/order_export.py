"""Load a CSV export of orders into a typed table and quarantine invalid records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ordermill.functions.dates import parse_date
from ordermill.functions.text import normalize_code
from ordermill.sources.formats import ControlTotalError
from ordermill.sources.line_csv import RAW_RECORD, count_records, read_line_csv
from ordermill.sources.schemas import AMOUNT, LONG, STRING, make_struct
from ordermill.sources.scratch import Output, resolve_output_folder
from ordermill.sources.stored import StoredTable

EXPORT_SCHEMA = make_struct(
    order_id=LONG,
    order_status=STRING,
    order_total=AMOUNT,
    comments=STRING,
    create_day=STRING,
)
ORDER_COLUMNS = ["order_id", "create_day", "order_status", "order_total", "comments"]
LOADED = "loaded"


def with_outcomes(records: DataFrame) -> DataFrame:
    """Parse and normalise export records, and add an ``outcome`` column: malformed, bad_date, no_total or loaded."""
    parsed = records.withColumns(
        {
            "raw_day": col("create_day"),
            "create_day": parse_date(col("create_day")),
            "order_status": normalize_code(col("order_status")),
        }
    )
    return parsed.withColumn(
        "outcome",
        when(col(RAW_RECORD).isNotNull() | col("order_id").isNull(), "malformed")
        .when(col("create_day").isNull(), "bad_date")
        .when(col("order_total").isNull(), "no_total")
        .otherwise(LOADED),
    )


def load_order_export(
    spark: SparkSession, export: str | os.PathLike, *, output: Output = None
) -> DataFrame:
    """Load the files in the ``export`` folder and return every stored record with its outcome.

    The files are CSV with one record per line (see ``sources.line_csv``). Valid records overwrite the ``orders``
    table under ``output``. Invalid records overwrite ``quarantine``, with their rejection reason and raw text.
    Neither table is published unless their combined row count matches an independent count of the export's lines.
    """
    folder = resolve_output_folder(spark, output, "order-export")
    orders = StoredTable(spark, folder / "orders")
    quarantine = StoredTable(spark, folder / "quarantine")
    records = read_line_csv(spark, str(export), EXPORT_SCHEMA)
    # Cache to parse the CSV once and prevent column pruning, which would make Spark miss malformed records.
    validated = with_outcomes(records).persist()
    try:
        is_loaded = col("outcome") == LOADED
        orders_draft = orders.draft(validated.filter(is_loaded).select(ORDER_COLUMNS))
        quarantine_draft = quarantine.draft(validated.filter(~is_loaded))
    finally:
        validated.unpersist()
    if orders_draft.rows + quarantine_draft.rows != (
        source_count := count_records(spark, str(export), EXPORT_SCHEMA.names)
    ):
        raise ControlTotalError(
            f"{export} has {source_count} records, but {orders_draft.rows} were loaded and {quarantine_draft.rows} set aside"
        )
    quarantined = (
        quarantine.publish(quarantine_draft).read().select(*ORDER_COLUMNS, "outcome")
    )
    return (
        orders.publish(orders_draft)
        .read()
        .withColumn("outcome", lit(LOADED))
        .unionByName(quarantined)
    )
