"""Bookings ledger. Cancellations are recorded as separate reversal entries, so history is never rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, explode, lit, when

from ordermill.operators.gather import split_hot_keys, is_first_occurrence
from ordermill.sources.scratch import Output, resolve_output_folder
from ordermill.sources.stored import StoredTable
from ordermill.sources.tables import Source, read_table

# Measures negated in a reversal. unit_volume is a per-unit attribute and keeps its sign.
REVERSED_MEASURES = ["sales", "comm_cost", "cost", "original_cost", "quantity"]

# Columns of the full ledger, in the order that downstream consumers expect.
LEDGER_COLUMNS = [
    "order_date",
    "branch",
    "order_number",
    "line_number",
    "is_open",
    "order_status_code",
    "last_status_code",
    "sales",
    "comm_cost",
    "cost",
    "original_cost",
    "item",
    "item_desc",
    "item_desc2",
    "quantity",
    "credit_hold",
    "shipping_method",
    "ship_date",
    "promise_date",
    "request_date",
    "invoice_date",
    "customer_number",
    "customer_name",
    "ship_to",
    "sales_rep",
    "sales_rep_name",
    "warehouse",
    "counts_for_revenue",
    "order_method",
    "erp_order_type",
    "line_type",
    "term",
    "hold_code",
    "transaction_originator",
    "promised_dlvy_date",
    "schd_pick_date",
    "customer_po",
    "kit_item_number",
    "kit_component_number",
    "bid",
    "unit_volume",
    "original_order_number",
    "unit_volume_of_measure",
    "delivery_date",
]

# The same columns in shuffle order: amounts, statuses, terms, dates, parties, item and references.
# Keeping correlated columns adjacent produces long repeated byte sequences, which improves shuffle compression.
SHUFFLED_COLUMNS = [
    "line_number",
    "quantity",
    "unit_volume",
    "sales",
    "comm_cost",
    "cost",
    "original_cost",
    "is_open",
    "counts_for_revenue",
    "order_status_code",
    "last_status_code",
    "credit_hold",
    "hold_code",
    "erp_order_type",
    "order_method",
    "term",
    "shipping_method",
    "branch",
    "warehouse",
    "transaction_originator",
    "order_date",
    "request_date",
    "promise_date",
    "promised_dlvy_date",
    "schd_pick_date",
    "ship_date",
    "invoice_date",
    "delivery_date",
    "sales_rep",
    "sales_rep_name",
    "customer_number",
    "ship_to",
    "customer_name",
    "line_type",
    "unit_volume_of_measure",
    "kit_item_number",
    "kit_component_number",
    "item_desc2",
    "item",
    "item_desc",
    "order_number",
    "original_order_number",
    "bid",
    "customer_po",
]

# Sort order within each output file.
FILE_SORT_COLUMNS = ["order_date", "order_number"]

# Columns that do not change when a line is shipped or invoiced. Incremental ledgers store only these.
ENTRY_COLUMNS = [
    "entry_date",
    "branch",
    "order_number",
    "line_number",
    "customer_number",
    "item",
    "quantity",
    "sales",
    "cost",
]


def build_ledger_entries(lines: DataFrame) -> DataFrame:
    """Convert batch or streaming ERP lines to ledger entries with an ``entry_date`` and an ``is_reversal`` flag.

    An active line is booked on its order date. A cancelled line is booked and then reversed on its cancel
    date, unless its cancel and order timestamps are equal or its order date is null, in which case it is
    dropped. Both entries are generated in a single pass. The result is not deduplicated.
    """
    is_active = col("cancel_date").isNull()
    is_reversal = col("is_reversal")
    reversal_flags = when(is_active, lit([False])).otherwise(lit([False, True]))
    input_cols = set(lines.columns)
    return (
        lines.filter(is_active | (col("cancel_date") != col("order_date")))
        .withColumn("is_reversal", explode(reversal_flags))
        .withColumns(
            {
                "entry_date": when(is_reversal, col("cancel_date")).otherwise(
                    col("order_date")
                ),
                **{
                    name: when(is_reversal, -col(name)).otherwise(col(name))
                    for name in REVERSED_MEASURES
                    if name in input_cols
                },
            }
        )
    )


def build_full_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated bookings and reversals, with ``order_date`` set to the entry date."""
    entries = build_ledger_entries(read_table(spark, source, "sales_details"))
    dated_entries = entries.withColumn("order_date", col("entry_date"))
    # Entries of one order share dates, parties and terms, so they compress well when shuffled together.
    regular_rows, hot_rows = split_hot_keys(
        dated_entries.select(SHUFFLED_COLUMNS), "order_number", "customer_number"
    )
    # The deduplication sort also satisfies the sort order of the output files.
    partition_cols = [*FILE_SORT_COLUMNS, "customer_number"]
    window = Window.partitionBy(partition_cols).orderBy(
        [name for name in SHUFFLED_COLUMNS if name not in partition_cols]
    )
    deduped = regular_rows.withColumn("is_first", is_first_occurrence(window)).filter(
        "is_first"
    )
    # distinct() returns the same rows but shuffles the columns in arbitrary order. The unused count is optimized away.
    return deduped.select(LEDGER_COLUMNS).unionByName(
        hot_rows.groupBy(SHUFFLED_COLUMNS).count().select(LEDGER_COLUMNS)
    )


def booked_order_ledger(
    spark: SparkSession, source: Source, *, output: Output = None
) -> DataFrame:
    """Rebuild the stored bookings ledger from all ERP lines and return it. Each run overwrites the table."""
    table = StoredTable(spark, resolve_output_folder(spark, output, "ledger"))
    # Sorting within partitions needs no extra shuffle and enables data skipping for date range queries.
    return table.replace(
        build_full_ledger(spark, source).sortWithinPartitions(FILE_SORT_COLUMNS)
    ).read()
