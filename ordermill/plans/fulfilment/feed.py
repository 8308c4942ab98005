"""The feed of approved order lines that the ERP imports."""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    from_json,
    greatest,
    inline_outer,
    length,
    lit,
    lpad,
    substring,
    when,
)

from ordermill.defaults import NOW
from ordermill.functions.codes import APPROVED
from ordermill.functions.dates import TimestampLike, days_before, timestamp_literal
from ordermill.operators.joins import broadcast_if_small, skew_join
from ordermill.plans.fulfilment.eligibility import get_eligible_lines
from ordermill.plans.fulfilment.instructions import concat_instructions
from ordermill.sources.tables import (
    Source,
    read_codes,
    read_table,
    with_table_overrides,
)

OrderIds = Collection[int] | DataFrame

FEED_INPUTS = [
    "web_orders",
    "cart_items",
    "products",
    "site_users",
    "customer_accounts",
    "setup_codes",
]

# The record layout that the ERP's import expects.
FEED_COLUMNS = [
    "oid",
    "sysno",
    "branch_number",
    "card_number",
    "cart_item_create_date",
    "cart_item_id",
    "cart_item_status",
    "comments",
    "shipping_comments",
    "build_comments",
    "customer_number",
    "csc",
    "expiration_date",
    "forwo",
    "is_blind_shipment",
    "is_partial_shipment_allowed",
    "is_bid_sale",
    "customer_ship_to_number",
    "itemdesc",
    "multi_option",
    "notreqd",
    "order_create_date",
    "order_freight",
    "order_freight_cost",
    "order_id",
    "order_number",
    "order_status",
    "order_tax",
    "order_total",
    "is_taxable",
    "partmarkup",
    "payment_method",
    "po_number",
    "product_category",
    "product_number",
    "quantity",
    "original_quantity",
    "quoted_price",
    "reference_id",
    "scfid",
    "segno",
    "shipping_service_id",
    "shipping_service_code",
    "shipping_carrier_id",
    "shipping_carrier_name",
    "system_number",
    "system_revision",
    "udc",
    "udcval",
    "update_date",
    "user_id",
    "build_warehouse",
    "warehouse",
    "category_code",
    "item_sequence",
    "configuration_instructions",
    "is_credit_restricted",
    "approver_number",
    "order_sort",
    "estimated_shipping_date",
    "work_order_type",
    "release_date",
    "erp_call",
    "rma_claim",
    "send_ack_flag",
    "rdwho",
    "phone_prefix",
    "phone",
    "routing_op_seq",
]

# Setup table and ERP codes that the feed depends on.
PRODUCTION_CATEGORY_TYPE = "S3"
WORK_ORDER_SEQUENCE = "WO"
BS_ITEM_PATTERN = "BS____"
BS_ITEM_SEQUENCE = "BS item numbers"
DEFAULT_SEQUENCE = "all other items"
UNKNOWN_CATEGORY = "UNK"
RESIDENTIAL_TRANSPORT = "GRR"
FREIGHT_PRODUCTS = ("SV0252", "SV0253")
MAIN_LINE_STEP = 1000
WAREHOUSE_PADDING = " " * 8


def get_lines_with_shipping(
    spark: SparkSession, source: Source, route_carriers: bool = False
) -> DataFrame:
    """Return one row per eligible line and ship-to address, with the shipping service and carrier.

    Both come from the order's shipping option. With ``route_carriers``, the carrier is instead looked up by build
    warehouse and service, giving one row per matching route, and residential addresses get the residential service.
    """
    lines = (
        get_eligible_lines(
            spark, source, "shipping_service" if route_carriers else "shipping_option"
        )
        .withColumn("address", explode("addresses"))
        .filter(col("address.address_is_ship_to") == 1)
    )
    service = col("service_code")
    if route_carriers:
        join_keys = ["build_warehouse", "service_code"]
        carrier_columns = ["carrier_id", "carrier_name"]
        routes = read_codes(spark, source, "carrier_route").select(
            *join_keys, *carrier_columns
        )
        lines = lines.drop(*carrier_columns).join(routes, join_keys)
        is_residential = col("address.default_mot") == RESIDENTIAL_TRANSPORT
        service = coalesce(
            when(is_residential, col("residential_service_code")), service
        )
    return lines.withColumns(
        {
            "shipping_service_code": service,
            "shipping_carrier_id": col("carrier_id"),
            "shipping_carrier_name": col("carrier_name"),
        }
    )


def _with_comments_on_main_lines(
    spark: SparkSession, source: Source, lines: DataFrame
) -> DataFrame:
    """Set build comments to null on freight lines and on components, which sort between the main lines."""
    shipping_products = read_codes(spark, source, "shipping_option").select(
        "product_code", lit(True).alias("is_shipping")
    )
    offset = col("order_sort") % MAIN_LINE_STEP
    is_freight = col("product_code").isin(*FREIGHT_PRODUCTS) | col("is_shipping")
    is_component_or_freight = (offset != 0) | ((offset == 0) & is_freight)
    return lines.join(shipping_products.distinct(), "product_code", "left").withColumn(
        "build_comments",
        when(is_component_or_freight, None).otherwise(col("build_comments")),
    )


def _with_production_sequence(
    spark: SparkSession, source: Source, lines: DataFrame
) -> DataFrame:
    """Join each of the product's top-level production categories and its work order sequence for the warehouse."""
    top_level_categories = (
        read_codes(spark, source, "category")
        .filter(
            (col("category_type_code") == PRODUCTION_CATEGORY_TYPE)
            & (col("parent_category_id") == 0)
        )
        .select("code_number", "category_code")
    )
    product_categories = (
        read_table(spark, source, "products")
        .select("product_number", explode("category_ids").alias("code_number"))
        .join(top_level_categories, "code_number")
        .drop("code_number")
    )
    sequences = (
        read_codes(spark, source, "item_sequence")
        .filter(col("sequence_type") == WORK_ORDER_SEQUENCE)
        .select("build_warehouse", "sequence_value", "sequence_number")
    )
    default_sequences = sequences.filter(
        col("sequence_value") == DEFAULT_SEQUENCE
    ).select("build_warehouse", col("sequence_number").alias("default_number"))
    # Derive the join key to keep this an equi-join. A null product code gives a null key and the default sequence.
    is_bs_item = col("product_code").like(BS_ITEM_PATTERN)
    join_key = when(is_bs_item, BS_ITEM_SEQUENCE).when(
        ~is_bs_item, col("category_code")
    )
    return (
        lines.join(broadcast_if_small(product_categories), "product_number", "left")
        .withColumn("sequence_value", join_key)
        .join(sequences, ["build_warehouse", "sequence_value"], "left")
        .join(default_sequences, "build_warehouse", "left")
        .withColumn("item_sequence", coalesce("sequence_number", "default_number"))
    )


def _format_erp_fields() -> dict[str, Column]:
    """Return the column expressions that convert web shop fields to the ERP's format."""
    branch = col("branch_number").cast("string")
    return {
        "oid": col("order_id"),
        "sysno": col("system_number"),
        "cart_item_create_date": col("create_date"),
        "configuration_instructions": concat_instructions(),
        "multi_option": coalesce("elite_style", "multi_option"),
        "forwo": when(col("product_category") == UNKNOWN_CATEGORY, 1).otherwise(
            col("forwo")
        ),
        "segno": when(col("selected") == 1, col("segno")),
        "order_sort": when(col("order_sort") > 0, col("order_sort")).otherwise(-1),
        "customer_ship_to_number": coalesce(
            "customer_ship_to_number", "default_ship_to"
        ),
        # Zero-pad to at least two digits, then prefix three zeros: 00005, 00052, 0005200.
        "branch_number": concat(
            lit("000"), lpad(branch, greatest(length(branch), lit(2)), "0")
        ),
        "build_warehouse": concat(lit(WAREHOUSE_PADDING), "build_warehouse"),
        "warehouse": concat(lit(WAREHOUSE_PADDING), "warehouse"),
        "rdwho": concat("first_name", lit(" "), "last_name"),
        "phone_prefix": substring("phone_number", 1, 3),
        "phone": substring("phone_number", 4, 20),
    }


def build_erp_feed(
    spark: SparkSession, source: Source, lines: DataFrame, comments_on_main_lines: bool
) -> DataFrame:
    """Convert the output of ``get_lines_with_shipping`` to the ERP schema, with at least one row per input row."""
    if comments_on_main_lines:
        lines = _with_comments_on_main_lines(spark, source, lines)
    matching_segments = F.filter(
        "segments", lambda segment: segment.prodcat == col("product_category")
    )
    return (
        _with_production_sequence(spark, source, lines)
        .select("*", inline_outer(matching_segments))
        .withColumns(_format_erp_fields())
        .select(FEED_COLUMNS)
    )


def approved_order_lines(
    spark: SparkSession,
    source: Source,
    *,
    comments_on_main_lines: bool = False,
    route_carriers: bool = False,
) -> DataFrame:
    """Return the full feed of approved order lines in the ERP schema, unsorted.

    An eligible line has one row per combination of ship-to address, configuration segment of its product
    category, top-level production category and matching sequence. Missing matches produce nulls.

    Args:
        comments_on_main_lines: omit the build comments from components and freight lines.
        route_carriers: choose carriers by warehouse and service instead of by shipping option.
    """
    return build_erp_feed(
        spark,
        source,
        get_lines_with_shipping(spark, source, route_carriers),
        comments_on_main_lines,
    )


def get_requested_order_ids(spark: SparkSession, order_ids: OrderIds) -> DataFrame:
    """Return the distinct ids from a collection or from a DataFrame's ``order_id`` column."""
    if not isinstance(order_ids, DataFrame):
        id_array = from_json(lit(json.dumps([*map(int, order_ids)])), "array<long>")
        order_ids = spark.tvf.explode(id_array).toDF("order_id")
    return order_ids.select(col("order_id").cast("long")).distinct()


def filter_source_by_orders(
    spark: SparkSession, source: Source, order_ids: OrderIds
) -> Source:
    """Return a source whose orders and cart items are filtered to the given orders before any other join."""
    requested_ids = get_requested_order_ids(spark, order_ids)
    tables = {
        name: read_table(spark, source, name) for name in ("web_orders", "cart_items")
    }
    filtered_tables = {
        name: skew_join(df, requested_ids, "order_id", "left_semi")
        for name, df in tables.items()
    }
    return with_table_overrides(source, **filtered_tables)


def approved_lines_for_orders(
    spark: SparkSession,
    source: Source,
    *,
    order_ids: OrderIds | None = None,
    now: TimestampLike = NOW,
    days: int = 1,
    comments_on_main_lines: bool = False,
    route_carriers: bool = False,
) -> DataFrame:
    """Return the feed for orders to resend: ``order_ids`` if given, otherwise all updated in the last ``days``."""
    if order_ids is None:
        is_changed = col("update_date") >= timestamp_literal(days_before(now, days))
        order_ids = read_table(spark, source, "web_orders").filter(
            is_changed & (col("order_status") == APPROVED)
        )
    filtered_source = filter_source_by_orders(spark, source, order_ids)
    return build_erp_feed(
        spark,
        source,
        get_lines_with_shipping(spark, filtered_source, route_carriers),
        comments_on_main_lines,
    )


def approved_build_comments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each eligible line's build comments as they appear in the feed with ``comments_on_main_lines``."""
    lines = _with_comments_on_main_lines(
        spark, source, get_eligible_lines(spark, source)
    )
    return lines.select("cart_item_id", "order_id", "build_comments")


def approved_carrier_routing(spark: SparkSession, source: Source) -> DataFrame:
    """Return the service and carrier that ``route_carriers`` assigns per approved line, address and route."""
    return get_lines_with_shipping(spark, source, route_carriers=True).select(
        "order_id",
        "cart_item_id",
        "build_warehouse",
        "shipping_service_code",
        "shipping_carrier_id",
        "shipping_carrier_name",
    )
