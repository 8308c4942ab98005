"""Load the stored bookings ledger incrementally instead of rebuilding it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from ordermill.plans.bookings.ledger import ENTRY_COLUMNS, build_ledger_entries
from ordermill.sources.scratch import Output, resolve_output_folder
from ordermill.sources.stored import StoredTable
from ordermill.sources.tables import Source, read_table


def merge_ledger_load(
    spark: SparkSession, source: Source, *, load: int, output: Output = None
) -> DataFrame:
    """Merge a full snapshot of the source's ERP lines into the stored ledger and return the ledger.

    Load numbers must increase, and ``first_load`` records the load that inserted each entry. The load
    number is committed along with its entries, so an interrupted load can be retried, and rerunning a
    completed load is a no-op.

    New lines and later cancellations only append entries, and only those are written. If a line was updated
    or deleted in the ERP, some stored entries become stale and the ledger is rewritten without them.
    In both cases the result matches a full rebuild from the snapshot.
    """
    ledger = StoredTable(spark, resolve_output_folder(spark, output, "ledger-merge"))
    if ledger.exists and load <= ledger.progress["last_load"]:
        return ledger.read()
    snapshot = read_table(spark, source, "sales_details")
    entries = build_ledger_entries(snapshot).select(
        *ENTRY_COLUMNS, lit(load).alias("first_load")
    )
    if ledger.exists:
        entries = entries.unionByName(ledger.read())
    # A single groupBy deduplicates the entries and gives a null-safe comparison of snapshot and ledger.
    merged = entries.groupBy(ENTRY_COLUMNS).agg(
        F.min("first_load").alias("first_load"),
        (F.max("first_load") == load).alias("holds"),
    )
    stale_metrics = Observation()
    new_entries = merged.observe(
        stale_metrics, count_if(~col("holds")).alias("entries")
    ).filter(col("first_load") == load)
    draft = ledger.draft(new_entries.drop("holds"), f"load-{load}")
    replaced_partitions = []
    if stale_metrics.get["entries"]:
        draft = ledger.draft(merged.filter("holds").drop("holds"), f"load-{load}")
        replaced_partitions = ledger.slices
    return ledger.publish(
        draft, drop=replaced_partitions, progress={"last_load": load}
    ).read()
