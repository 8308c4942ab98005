"""Export the approved-order feed to the ERP, either the next batch or in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, xxhash64
from pyspark.sql.types import StructType

from ordermill.functions.money import TOTAL_TYPE
from ordermill.operators.top import get_top_n_rows
from ordermill.plans.fulfilment.feed import (
    OrderIds,
    get_lines_with_shipping,
    approved_order_lines,
    filter_source_by_orders,
    build_erp_feed,
)
from ordermill.sources.export import Export
from ordermill.sources.formats import ControlTotalError, read_files
from ordermill.sources.outbox import Outbox
from ordermill.sources.paths import StoragePath
from ordermill.sources.scratch import Output, resolve_output_folder
from ordermill.sources.tables import Source

BATCH_SORT_COLUMNS = [
    "order_id",
    "system_number",
    "cart_item_id",
    "scfid",
    "category_code",
    "item_sequence",
]
MANIFEST_FILE = "_packing_list.json"


def approved_order_batch(
    spark: SparkSession,
    source: Source,
    *,
    batch_size: int = 10_000,
    output: Output = None,
    file_format: str = "parquet",
    comments_on_main_lines: bool = False,
    route_carriers: bool = False,
) -> DataFrame:
    """Export the feed's first ``batch_size`` rows, sorted by order and system, and return their sort columns.

    The limit applies to rows, so the last order in the batch may be incomplete.
    """
    lines = get_lines_with_shipping(spark, source, route_carriers)
    batch = get_top_n_rows(
        build_erp_feed(spark, source, lines, comments_on_main_lines),
        BATCH_SORT_COLUMNS,
        batch_size,
        keys=lines,
    )
    exported = Export(spark, output, "approved-batch").replace(batch, file_format)
    return (
        exported.select(BATCH_SORT_COLUMNS)
        .orderBy(BATCH_SORT_COLUMNS)
        .limit(batch_size)
    )


def transfer_approved_orders(
    spark: SparkSession,
    source: Source,
    *,
    order_ids: OrderIds | None = None,
    output: Output = None,
    file_format: str = "parquet",
    parts: int = 4,
    max_parts: int | None = None,
    comments_on_main_lines: bool = False,
    route_carriers: bool = False,
) -> DataFrame:
    """Deliver the feed as files, for all orders or the given ones, and return control totals of the delivered rows.

    The feed is staged once, hash-partitioned by order into ``parts`` partitions that are published one at a
    time. If the folder already has a manifest, only pending partitions are sent, so a restart neither loses
    nor duplicates rows even if the source has changed, and a completed transfer is left unchanged. Each new
    transfer therefore needs a new folder. ``max_parts`` limits the number of partitions sent in this run.
    """
    outbox = Outbox(
        spark, resolve_output_folder(spark, output, "approved-transfer"), file_format
    )
    if not is_staged(outbox.folder):
        if order_ids is not None:
            source = filter_source_by_orders(spark, source, order_ids)
        feed = approved_order_lines(
            spark,
            source,
            comments_on_main_lines=comments_on_main_lines,
            route_carriers=route_carriers,
        )
        _stage_transfer(outbox, feed, parts)
    return compute_control_totals(_send_pending_parts(outbox, max_parts))


def is_staged(folder: StoragePath) -> bool:
    """Return whether the transfer in ``folder`` has a manifest, meaning its contents are final."""
    return (folder / MANIFEST_FILE).exists()


def read_pending_rows(spark: SparkSession, folder: StoragePath) -> DataFrame:
    """Read the rows that the transfer in ``folder`` has staged but not yet delivered."""
    manifest = (folder / MANIFEST_FILE).read_json()
    staging_dir = Outbox(spark, folder).packing / manifest["parcel"]
    partition_dirs = [staging_dir / partition for partition in staging_dir.names()]
    return read_files(
        spark,
        partition_dirs,
        StructType.fromJson(manifest["schema"]),
        manifest["file_format"],
    )


def _stage_transfer(outbox: Outbox, feed: DataFrame, parts: int) -> None:
    staging_dir, row_count = outbox.pack(
        feed.withColumn("part", pmod(xxhash64("order_id"), parts)), ["part"]
    )
    (outbox.folder / MANIFEST_FILE).create_json(
        {
            "parcel": staging_dir.name,
            "rows": row_count,
            "file_format": outbox.file_format,
            "schema": feed.schema.jsonValue(),
        }
    )


def _send_pending_parts(outbox: Outbox, max_parts: int | None) -> DataFrame:
    """Send pending partitions and return all rows delivered so far, validating the row count once all are sent."""
    manifest = (outbox.folder / MANIFEST_FILE).read_json()
    if manifest["file_format"] != outbox.file_format:
        raise ValueError(
            f"the transfer in {outbox.folder} was begun as {manifest['file_format']}"
        )
    staging_dir = outbox.packing / manifest["parcel"]
    for partition in staging_dir.names()[:max_parts]:
        outbox.send(staging_dir / partition, partition)
    delivered = outbox.read(StructType.fromJson(manifest["schema"]))
    if (
        not staging_dir.names()
        and (delivered_count := delivered.count()) != manifest["rows"]
    ):
        raise ControlTotalError(
            f"{manifest['rows']} rows were packed, but {outbox.folder} holds {delivered_count}"
        )
    return delivered


def compute_control_totals(feed: DataFrame) -> DataFrame:
    """Return the line count, piece count and quoted amount per order, after deduplicating cart items."""
    order_columns = ["order_id", "order_number", "order_total"]
    return (
        feed.select(*order_columns, "cart_item_id", "quantity", "quoted_price")
        .distinct()
        .groupBy(order_columns)
        .agg(
            count("*").alias("cart_lines"),
            F.sum("quantity").alias("pieces"),
            F.sum(col("quantity") * col("quoted_price"))
            .cast(TOTAL_TYPE)
            .alias("quoted_amount"),
        )
    )


def approved_order_transfer(
    spark: SparkSession,
    source: Source,
    *,
    output: Output = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Transfer the feed as a restart test: stop halfway, resume, rerun, and return the control totals.

    Equivalent to a single ``transfer_approved_orders`` call. Use it to validate a new destination or format.
    """
    folder = resolve_output_folder(spark, output, "approved-transfer")
    for max_parts in (2, None, None):
        totals = transfer_approved_orders(
            spark,
            source,
            output=folder,
            file_format=file_format,
            parts=4,
            max_parts=max_parts,
        )
    return totals
