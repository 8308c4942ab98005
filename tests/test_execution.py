"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ordermill.jobs import JOBS, parameters, reads_source
from ordermill.operators.joins import broadcast_if_small, skew_join
from ordermill.operators.top import get_top_n_rows
from ordermill.plans.bookings.ledger import build_full_ledger
from ordermill.plans.funnel.month_to_date import build_funnel_summary
from tests.support import get_physical_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}

# These jobs run their main steps eagerly, so the returned DataFrame's plan covers little of the work.
MULTI_ACTION_JOBS = {
    "approx_order_value_quantiles",
    "category_sales_rollup",
    "category_tree",
    "daily_revenue_forecast",
    "line_cancellation_model",
    "opportunity_win_model",
    "replacement_order_chains",
    "sample_households",
}
REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if reads_source(job)
    and "output" not in parameters(job)
    and name not in MULTI_ACTION_JOBS
]

# AQE cannot split these joins, but they are not skewed: on both sides, each key has one row,
# or one per day, accessory or employee.
NON_SKEWED_JOIN_KEYS = {
    "accessories_scorecard": {"customer_number"},
    "accessory_affinity": {"model_number"},
    "channel_funnel": {"member"},
    "dropped_line_orders": {"order_number"},
    "mtd_funnel_history": {"fiscal_date"},
    "revenue_anomaly_alerts": {"order_id"},
    "revenue_gap_by_cause": {"sold_order_id"},
    "shipping_lineup": {"order_id", "order_number"},
    "style_launch_weekly": {"fiscal_date"},
    "visible_order_totals": {"account_manager", "customer_number"},
}


def unsplittable_join_keys(node) -> set[str]:
    """Return the leading join key of each sort-merge join where a side has no shuffle exchange of its own."""
    node_name = node.nodeName()
    child_seq = node.children()
    if node_name == "AdaptiveSparkPlan":
        return unsplittable_join_keys(node.executedPlan())
    children = [child_seq.apply(index) for index in range(child_seq.size())]
    keys = set().union(*map(unsplittable_join_keys, children))
    if node_name == "SortMergeJoin":
        if not all(
            side.nodeName() == "Sort" and side.child().nodeName() == "Exchange"
            for side in children
        ):
            keys.add(node.leftKeys().head().references().head().name())
    return keys


def get_file_scans(df, table: str) -> list[str]:
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_use_only_splittable_equi_joins_and_no_python_udfs(
    spark, awkward, configure, name
):
    configure(NO_BROADCAST_CONF)
    report = JOBS[name](spark, awkward)
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas|InArrow", get_physical_plan(report)
    )
    assert unsplittable_join_keys(
        report._jdf.queryExecution().executedPlan()
    ) == NON_SKEWED_JOIN_KEYS.get(name, set())


@pytest.mark.parametrize(
    ("name", "table", "pushed"),
    [
        (
            "daily_web_order_total",
            "sold_orders",
            "GreaterThanOrEqual(create_date,2018-03-20T12:00)",
        ),
        ("approved_order_lines", "cart_items", "EqualTo(cart_item_status,AO)"),
        ("approved_order_lines", "web_orders", "EqualTo(order_status,AO)"),
        ("accessories_scorecard", "sales_details", "In(item, [0-CT15"),
        (
            "accessories_scorecard",
            "sales_details",
            "GreaterThanOrEqual(effective_date,2017-01-01)",
        ),
        ("sold_order_preview", "sold_orders", "LessThanOrEqual(sold_order_id,399)"),
        (
            "mtd_sessions",
            "funnel_facts",
            "GreaterThanOrEqual(activity_date,2018-02-25)",
        ),
        (
            "mtd_assigned_opportunities",
            "funnel_facts",
            "GreaterThanOrEqual(created_date,2018-02-25)",
        ),
        (
            "mtd_erp_orders_and_shipments",
            "sales_details",
            "GreaterThanOrEqual(ship_date,2018-02-25T00:00)",
        ),
        (
            "open_logistics_lines",
            "sales_details",
            "GreaterThanOrEqual(request_date,2018-03-01T00:00)",
        ),
        (
            "dropped_line_orders",
            "web_orders",
            "GreaterThanOrEqual(date_entered,2017-11-15T00:00)",
        ),
        ("dropped_line_orders", "cart_items", "IsNotNull(document_number)"),
    ],
)
def test_fact_tables_are_scanned_once_with_predicate_pushdown(
    spark, awkward, name, table, pushed
):
    (scan,) = get_file_scans(JOBS[name](spark, awkward), table)
    assert pushed in scan


def test_funnel_summary_metrics_share_one_filtered_scan(spark, awkward):
    (scan,) = get_file_scans(build_funnel_summary(spark, awkward), "funnel_facts")
    assert "GreaterThanOrEqual(activity_date,2018-02-25)" in scan


def test_ledger_uses_one_scan_and_one_shuffle(spark, awkward):
    ledger = build_full_ledger(spark, awkward)
    assert (
        len(get_file_scans(ledger, "sales_details"))
        == get_physical_plan(ledger).count("Exchange")
        == 1
    )


def test_batch_upper_bound_is_pushed_down_to_order_and_line_scans(spark, awkward):
    batch = get_top_n_rows(
        JOBS["approved_order_lines"](spark, awkward), ["order_id", "cart_item_id"], 5
    )
    for table in ("web_orders", "cart_items"):
        (scan,) = get_file_scans(batch, table)
        assert "LessThanOrEqual(order_id," in scan


def test_feed_projection_prunes_unused_wide_columns(spark, awkward):
    plan = get_physical_plan(JOBS["approved_carrier_routing"](spark, awkward))
    assert not re.search("comments|segments|instructions|first_name", plan)


def test_skew_join_splits_hot_key_when_plain_join_cannot(spark, configure):
    configure({**NO_BROADCAST_CONF, **AGGRESSIVE_SKEW_JOIN_CONF})
    df = spark.range(0, 90_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    key_counts = df.groupBy("key").count()
    plans = []
    for joined_df in (df.join(key_counts, "key"), skew_join(df, key_counts, "key")):
        aggregated_df = joined_df.groupBy("key").agg(
            F.max("count").alias("rows"), F.max("payload").alias("payload")
        )
        totals = aggregated_df.agg(F.sum("rows"), count("payload"))
        assert tuple(totals.collect()[0]) == (90_000, 60_001)
        plans.append(get_physical_plan(totals))
    assert ["skew=true" in plan for plan in plans] == [False, True]


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_hint_applies_only_within_row_limit(
    spark, configure, max_rows, is_broadcast
):
    configure(NO_BROADCAST_CONF)
    joined_df = spark.range(1000).join(
        broadcast_if_small(spark.range(10), max_rows), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 10
