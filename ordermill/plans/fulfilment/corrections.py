"""Incremental ERP corrections for approved orders that changed after delivery.

Alongside its output files, each run writes a ledger with a fingerprint of every cart item now in the ERP. The next
run diffs the feed against that ledger only, so its cost does not grow with the number of previous runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ordermill.operators.joins import skew_join
from ordermill.plans.fulfilment.feed import FEED_INPUTS, approved_order_lines
from ordermill.sources.formats import (
    WRITE_OPTIONS,
    create_empty_df,
    read_files,
    write_files,
)
from ordermill.sources.outbox import Outbox, check_name
from ordermill.sources.paths import StoragePath
from ordermill.sources.scratch import Output, materialize, resolve_output_folder
from ordermill.sources.tables import Source, check_tables

LINES = "lines"
WITHDRAWALS = "withdrawals"
ITEMS = "_ledger/items"

ITEM_KEY_DDL = "order_id long, cart_item_id long"
ACTIONS_DDL = f"{ITEM_KEY_DDL}, action string, quantity int, previous_quantity int"
COMPARISON_DDL = f"{ACTIONS_DDL}, previous_order_id long, fingerprint decimal(38,0)"


def send_corrections(
    spark: SparkSession,
    source: Source,
    *,
    run: str,
    output: Output = None,
    file_format: str = "parquet",
    pack_only: bool = False,
    comments_on_main_lines: bool = False,
    route_carriers: bool = False,
) -> DataFrame:
    """Resend approved orders that changed since their last delivery and withdraw items no longer in the feed.

    An order has changed if its row count or any value in its feed rows differs. All its rows are then sent. A
    delivered cart item that is missing from the feed for any reason is withdrawn. The first run is a full load.

    Returns each item sent or withdrawn by this run, read back from the output, with its current and last delivered
    quantity. Its action is added (new to the ERP), withdrawn, changed or unchanged (resent as part of its order).

    A run is published atomically as ``<output>/<number>-<run>``, with the folders ``lines`` and ``withdrawals``, and
    is immutable. Rerunning with the same name is idempotent. ``pack_only`` stages the files without publishing them
    and returns no rows. A restart then delivers the staged files, unless another run was published in between.
    """
    check_tables(spark, source, FEED_INPUTS)
    outbox = Outbox(
        spark, resolve_output_folder(spark, output, "order-corrections"), file_format
    )
    feed = approved_order_lines(
        spark,
        source,
        comments_on_main_lines=comments_on_main_lines,
        route_carriers=route_carriers,
    )
    delivered_runs = outbox.delivered()
    run_name = next(
        (name for name in delivered_runs if name.partition("-")[2] == run), None
    )
    if run_name is None:
        run_name = f"{len(delivered_runs) + 1:08d}-{check_name(run)}"
        staging_dir = outbox.packing / run_name
        if not staging_dir.exists():
            _stage_corrections(
                outbox,
                feed,
                _read_ledger(
                    spark,
                    [outbox.folder / last_run for last_run in delivered_runs[-1:]],
                ),
            ).move_to(staging_dir)
        if pack_only:
            return create_empty_df(spark, StructType.fromDDL(ACTIONS_DDL))
        outbox.send(staging_dir, run_name)
    return _read_delivered_corrections(spark, outbox, run_name, feed.schema)


def _read_ledger(spark: SparkSession, run_dirs: list[StoragePath]) -> DataFrame:
    return read_files(
        spark,
        [run_dir / ITEMS for run_dir in run_dirs],
        StructType.fromDDL(COMPARISON_DDL),
    )


def _diff_feed_against_ledger(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each feed or ERP item. Summing row hashes detects value and row count changes, ignoring row order."""
    row_hash = xxhash64(to_json(struct(feed.columns), WRITE_OPTIONS["json"])).cast(
        "decimal(28,0)"
    )
    current_items = feed.groupBy("cart_item_id", "order_id", "quantity").agg(
        F.sum(row_hash).alias("fingerprint")
    )
    previous_items = ledger.filter(col("action") != "withdrawn").select(
        "cart_item_id", struct("order_id", "quantity", "fingerprint").alias("held")
    )
    action = (
        when(col("held").isNull(), "added")
        .when(col("fingerprint").isNull(), "withdrawn")
        .when(col("fingerprint") != col("held.fingerprint"), "changed")
        .otherwise("unchanged")
    )
    return current_items.join(previous_items, "cart_item_id", "full").select(
        coalesce("order_id", "held.order_id").alias("order_id"),
        "cart_item_id",
        action.alias("action"),
        "quantity",
        col("held.quantity").alias("previous_quantity"),
        col("held.order_id").alias("previous_order_id"),
        "fingerprint",
    )


def _stage_corrections(
    outbox: Outbox, feed: DataFrame, ledger: DataFrame
) -> StoragePath:
    """Stage a run's files. The feed is materialized first so that the rows sent are exactly the rows compared."""
    feed = materialize(feed)
    temp_dir = outbox.packing / uuid.uuid4().hex
    write_files(_diff_feed_against_ledger(feed, ledger), temp_dir / ITEMS)
    items = _read_ledger(feed.sparkSession, [temp_dir])
    # An item that moved between orders marks both orders as changed.
    changed_order_ids = items.filter(col("action") != "unchanged").select(
        explode(array("order_id", "previous_order_id")).alias("order_id")
    )
    datasets = {
        LINES: skew_join(
            feed, changed_order_ids.distinct(), "order_id", "left_semi"
        ).select(feed.columns),
        WITHDRAWALS: items.filter(col("action") == "withdrawn").select(
            "order_id", "cart_item_id"
        ),
    }
    row_counts = {}
    for name, df in datasets.items():
        staging_dir, row_counts[name] = outbox.pack(df)
        staging_dir.move_to(temp_dir / name)
    outbox.seal(temp_dir, **row_counts)
    return temp_dir


def _read_delivered_corrections(
    spark: SparkSession, outbox: Outbox, run_name: str, schema: StructType
) -> DataFrame:
    run_dir = outbox.folder / run_name
    file_format = outbox.receipt(run_name)["file_format"]
    sent = read_files(spark, [run_dir / LINES], schema, file_format).select(
        "order_id", "cart_item_id", "quantity"
    )
    withdrawn = read_files(
        spark, [run_dir / WITHDRAWALS], StructType.fromDDL(ITEM_KEY_DDL), file_format
    )
    return (
        sent.distinct()
        .unionByName(withdrawn, allowMissingColumns=True)
        .join(
            _read_ledger(spark, [run_dir]).select(
                "cart_item_id", "action", "previous_quantity"
            ),
            "cart_item_id",
        )
        .select(StructType.fromDDL(ACTIONS_DDL).names)
    )
