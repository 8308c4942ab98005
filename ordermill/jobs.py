"""Registry of all reports and jobs by name, used by the CLI and SQL views."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame

from ordermill.plans.accessories import affinity, designers
from ordermill.plans.bookings import ledger, margins, periods, replacements
from ordermill.plans.catalogue import categories, quick_quote
from ordermill.plans.checkouts import (
    carts,
    conversion,
    listings,
    revenue,
    styles,
    trade,
)
from ordermill.plans.estimates import distributions, funnel_sketches
from ordermill.plans.fulfilment import (
    corrections,
    eligibility,
    feed,
    instructions,
    labels,
    logistics,
    resend,
    transfer,
)
from ordermill.plans.funnel import channels, history, month_to_date
from ordermill.plans.loads import (
    customer_summary,
    daily_run,
    extracts,
    ledger_merge,
    lifecycle,
    order_copy,
    order_export,
    sales_star,
    visibility,
)
from ordermill.plans.models import anomalies, cancellations, forecast, opportunities
from ordermill.plans.reconciliation import (
    checkout_gap,
    conversions,
    drilldown,
    dropped_lines,
    links,
    near_misses,
)
from ordermill.plans.samples import delivery, leads
from ordermill.plans.samples import feed as sample_feed
from ordermill.streaming import appends, entry_match, funnel
from ordermill.streaming import revenue as revenue_streams

Job = Callable[..., DataFrame]

_ALL_JOBS: list[Job] = [
    revenue.daily_web_order_total,
    revenue.order_total_definitions,
    revenue.duplicate_checkouts,
    listings.sold_orders_since,
    listings.non_phone_sold_orders,
    listings.sold_orders_with_card,
    listings.sold_orders_with_customer,
    listings.sold_order_preview,
    listings.typed_customers,
    trade.recent_pro_orders,
    trade.referral_orders,
    trade.top_referral_customers,
    styles.style_sold_orders,
    styles.style_entered_orders,
    styles.style_orders_combined,
    styles.style_launch_weekly,
    carts.user_orders,
    carts.user_quotes,
    carts.cart_history,
    conversion.quote_conversion,
    ledger.booked_order_ledger,
    periods.net_bookings_by_period,
    periods.mtd_erp_orders_and_shipments,
    periods.daily_open_backlog,
    margins.invoiced_margin_statement,
    replacements.replacement_order_chains,
    checkout_gap.order_total_reconciliation,
    checkout_gap.revenue_gap_by_cause,
    checkout_gap.card_payment_gaps,
    dropped_lines.web_order_totals,
    dropped_lines.submitted_order_totals,
    dropped_lines.current_order_totals,
    dropped_lines.dropped_line_orders,
    dropped_lines.dropped_line_items,
    drilldown.orders_by_customer,
    drilldown.orders_by_user,
    conversions.crm_conversion_reconciliation,
    links.order_link_audit,
    near_misses.near_miss_codes,
    feed.approved_order_lines,
    feed.approved_lines_for_orders,
    feed.approved_build_comments,
    feed.approved_carrier_routing,
    eligibility.approved_order_exceptions,
    instructions.configuration_instructions,
    transfer.approved_order_batch,
    transfer.transfer_approved_orders,
    transfer.approved_order_transfer,
    resend.resend_orders,
    corrections.send_corrections,
    labels.orders_updated_since,
    labels.label_orders,
    logistics.open_logistics_lines,
    logistics.order_cart_items,
    logistics.lineup_item_types,
    logistics.shipping_lineup,
    logistics.shipping_punctuality,
    sample_feed.sample_order_feed,
    sample_feed.sample_feed_excluding_skus,
    delivery.deliver_new_samples,
    delivery.sample_feed_incremental,
    leads.sample_households,
    leads.sample_conversion,
    quick_quote.quick_quote_skus,
    categories.category_tree,
    categories.category_sales_rollup,
    designers.accessories_scorecard,
    designers.accessory_attach_rate,
    affinity.accessory_affinity,
    month_to_date.mtd_sessions,
    month_to_date.mtd_leads,
    month_to_date.mtd_assigned_opportunities,
    month_to_date.mtd_designed_opportunities,
    month_to_date.mtd_sold_opportunities,
    month_to_date.mtd_sold_by_checkout_date,
    month_to_date.mtd_funnel_report,
    history.mtd_funnel_history,
    channels.channel_funnel,
    funnel_sketches.approx_funnel_counts,
    distributions.approx_order_value_quantiles,
    distributions.approx_frequent_items,
    opportunities.opportunity_win_model,
    cancellations.line_cancellation_model,
    forecast.daily_revenue_forecast,
    anomalies.revenue_anomaly_alerts,
    extracts.order_extract,
    extracts.order_extension_extract,
    extracts.sold_order_extract,
    extracts.product_extract,
    sales_star.sales_star_load,
    order_export.load_order_export,
    order_copy.merge_order_changes,
    ledger_merge.merge_ledger_load,
    lifecycle.order_lifecycle_load,
    customer_summary.customer_summary_load,
    visibility.append_grants,
    visibility.publish_access_list,
    visibility.visible_order_totals,
    daily_run.daily_report_run,
    revenue_streams.stream_daily_web_order_total,
    revenue_streams.stream_rolling_order_total,
    appends.stream_booked_ledger,
    appends.stream_pro_orders,
    entry_match.stream_checkout_entry_match,
    entry_match.read_entry_matches,
    funnel.stream_funnel_counts,
]

JOBS: dict[str, Job] = {job.__name__: job for job in _ALL_JOBS}


def parameters(job: Job) -> dict[str, inspect.Parameter]:
    """Return a job's keyword-only parameters, i.e. all except the session and the source."""
    all_parameters = inspect.signature(job, eval_str=True).parameters.values()
    return {
        parameter.name: parameter
        for parameter in all_parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def reads_source(job: Job) -> bool:
    """Return whether a job reads from a table source rather than a job-specific path."""
    return "source" in inspect.signature(job).parameters


def get_as_of_arguments(job: Job, now: datetime) -> dict[str, datetime]:
    """Return the keyword arguments that set a job's as-of time to ``now``."""
    return {name: now for name in ("now", "today") if name in parameters(job)}


def load_equivalent_sql(job: Job) -> str | None:
    """Load the DuckDB query for a job's default result from the job's directory, or return None if there is none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
