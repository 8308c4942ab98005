"""Test business rules against hand-calculated results, including boundary values and nulls."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ordermill.jobs import JOBS
from tests.support import collect_multiset, collect_tuples, values

# Each amount uses a distinct power of ten. The total is 1,091,110 before coupon and promotion, and 1,091,108.9 after.
AMOUNTS = {
    "total_price": 1_000_000,
    "adjust_amount": 100_000,
    "discount_amount": 10_000,
    "shipping_surcharge": 1_000,
    "delivery_charge": 100,
    "tax": 10,
    "total_coupon_discounted": 1,
    "special_promotion_value": -0.1,
}
CHARGED, PAID = 1_091_110, Decimal("1091108.9")
MIXED_TYPE_CUSTOMERS = [
    {"customer_number": n, "customer_type": customer_type, "account_manager": 90 + n}
    for n, customer_type in enumerate(["PRO", "pro", "PRO ", "", None], 1)
]


def make_checkout(number: int, create_date: str | None = None, **overrides) -> dict:
    return {"sold_order_id": number, "create_date": create_date, **AMOUNTS, **overrides}


def make_erp_line(order: int, **overrides) -> dict:
    return {"order_number": order, "line_number": 1, **overrides}


@pytest.fixture
def run(spark, tables):
    return lambda name, **rows_by_table: JOBS[name](spark, tables(**rows_by_table))


def test_reconciliation_left_joins_orders_to_checkout_totals(run):
    def make_order(number: int, **overrides) -> dict:
        defaults = {
            "create_date": "2018-01-21",
            "branch_number": 5200,
            "order_type": "xx",
            "order_total": number,
        }
        return {"order_id": number, **defaults, **overrides}

    excluded_cases = [
        {"create_date": "2018-01-20 23:59"},
        {"branch_number": 52},
        {"order_type": "XX"},
        {"order_type": None},
    ]
    result_df = run(
        "order_total_reconciliation",
        sold_orders=[
            make_checkout(1, total_coupon_discounted=None),
            make_checkout(2, tax=None),
        ],
        web_orders=[
            make_order(1, sold_order_id=1),
            make_order(2, sold_order_id=1, order_status="D"),
            make_order(3, sold_order_id=2),
            make_order(4, sold_order_id=9),
            make_order(5),
            *(
                make_order(n, **overrides)
                for n, overrides in enumerate(excluded_cases, 6)
            ),
        ],
    )
    assert sorted(
        collect_tuples(
            result_df,
            "web_order_total",
            "sold_order_id",
            "matched_sold_order_id",
            "sold_order_total",
        )
    ) == [
        (1, 1, 1, CHARGED),
        (2, 1, 1, CHARGED),
        (3, 2, 2, None),
        (4, 9, None, None),
        (5, None, None, None),
    ]


def test_checkouts_join_to_customers_through_site_users(run):
    purchases = [
        (1, "2017-12-31"),
        (1, "2018-01-01"),
        (1, "2017-12-30 23:59"),
        (1, None),
        (2, "2018-01-01"),
    ]
    result_df = run(
        "sold_orders_with_customer",
        sold_orders=[
            make_checkout(n, create_date, user_id=user_id, customer_number=2)
            for n, (user_id, create_date) in enumerate(purchases)
        ],
        site_users=[
            {"user_id": 1, "customer_number": 1},
            {"user_id": 2, "customer_number": 99},
        ],
        customer_accounts=MIXED_TYPE_CUSTOMERS,
    )
    columns = [
        "sold_order_id",
        "customer_number",
        "user_customer_number",
        "customer_type",
    ]
    assert collect_tuples(result_df, *columns) == [(1, 2, 1, "PRO"), (0, 2, 1, "PRO")]


@pytest.mark.parametrize(
    ("name", "listed"),
    [
        ("recent_pro_orders", [0, 1]),
        ("referral_orders", [0, 1, 2, 3]),
        ("stream_pro_orders", [0, 1, 2, 3, 4, 5]),
    ],
)
def test_pro_orders_filter_by_customer_type_and_inclusive_start_time(run, name, listed):
    create_dates = [
        "2019-01-01",
        "2018-03-20 12:00",
        "2018-03-20 11:59:59",
        "2016-01-03",
        "2016-01-02 23:59:59",
        None,
    ]
    checkouts = [
        make_checkout(n, create_date, customer_number=1)
        for n, create_date in enumerate(create_dates)
    ]
    checkouts += [
        make_checkout(
            10 + customer_number, "2018-03-21", customer_number=customer_number
        )
        for customer_number in range(2, 7)
    ]
    checkouts += [
        make_checkout(20, "2018-03-21", customer_number=1, special_promotion_value=None)
    ]
    result_df = run(name, sold_orders=checkouts, customer_accounts=MIXED_TYPE_CUSTOMERS)
    assert sorted(collect_tuples(result_df, "sold_order_id", "sold_order_total")) == [
        *((n, PAID) for n in listed),
        (20, None),
    ]


def test_new_style_filters_require_exact_style_id_match(run):
    styles = [
        "179",
        "198",
        "178",
        "199",
        "179 ",
        "0179",
        None,
        "STYLE198",
        "STYLE179",
        "style179",
        "STYLE199",
    ]
    sold_df = run(
        "style_sold_orders",
        sold_orders=[
            make_checkout(n, style_id=style) for n, style in enumerate(styles)
        ],
    )
    assert sorted(collect_tuples(sold_df, "sold_order_id", "sold_order_total")) == [
        (0, PAID),
        (1, PAID),
    ]
    orders = [
        {"order_id": -n, "style_id": style, "order_status": "D"}
        for n, style in enumerate(styles)
    ]
    entered_df = run("style_entered_orders", web_orders=orders)
    assert collect_tuples(entered_df, "order_id", "style_id") == [
        (-8, "STYLE179"),
        (-7, "STYLE198"),
    ]


def test_launch_report_includes_empty_weeks_and_cumulative_revenue(run):
    checkouts = [
        make_checkout(1, "2015-01-03", style_id="179"),
        make_checkout(2, "2015-01-10 23:59", style_id="179"),
        make_checkout(3, "2015-01-04"),
        make_checkout(4, "2015-01-18", style_id="180"),
        make_checkout(5, "2015-01-18", style_id="180", tax=None),
    ]
    weekly_rows = sorted(
        collect_tuples(run("style_launch_weekly", sold_orders=checkouts))
    )
    assert weekly_rows[:3] == [
        (210, 2, 1, 0.5, PAID, PAID),
        (211, 0, 0, None, 0, PAID),
        (212, 2, 2, 1.0, PAID, 2 * PAID),
    ]
    assert weekly_rows[3:] == [
        (week, 0, 0, None, 0, 2 * PAID) for week in range(213, 418)
    ]


def test_previews_return_rows_with_lowest_keys(run):
    checkouts = [make_checkout(n, customer_number=n) for n in range(1_100, -5, -1)]
    assert values(
        run("sold_order_preview", sold_orders=checkouts), "customer_number"
    ) == list(range(-4, 996))
    customers = [
        {"customer_number": n, "customer_type": "" if n % 2 else None}
        for n in range(300, 0, -1)
    ]
    assert values(
        run("typed_customers", customer_accounts=customers), "customer_number"
    ) == list(range(1, 200, 2))


def test_booking_is_reversed_in_fiscal_month_of_cancellation(run):
    active_line = make_erp_line(1, branch=5, sales=100, order_date="2018-02-24")
    lines = [
        active_line,
        {**active_line, "serial_number": "again"},
        make_erp_line(2, sales=30, order_date="2018-02-24", cancel_date="2018-02-25"),
        make_erp_line(
            3, branch=5, sales=7, order_date="2018-02-24", cancel_date="2018-02-24"
        ),
        make_erp_line(4, branch=5, sales=7, cancel_date="2018-02-24"),
        make_erp_line(5, branch=5, sales=7, order_date="2014-01-01"),
    ]
    assert collect_multiset(
        run("net_bookings_by_period", sales_details=lines)
    ) == Counter(
        [
            ("branch", 2018, 2, 5, 100, 0, 100),
            ("branch", 2018, 2, None, 30, 0, 30),
            ("branch", 2018, 3, None, 0, 30, -30),
            ("month", 2018, 2, None, 130, 0, 130),
            ("month", 2018, 3, None, 0, 30, -30),
            ("year", 2018, None, None, 130, 30, 100),
            ("all", None, None, None, 130, 30, 100),
        ]
    )


def test_margin_statement_includes_only_completed_months(run):
    def make_invoiced_line(invoice_date: str, **overrides) -> dict:
        defaults = {"counts_for_revenue": 1, "sales": 100, "cost": 60, "comm_cost": 70}
        return make_erp_line(1, invoice_date=invoice_date, **{**defaults, **overrides})

    lines = [
        make_invoiced_line("2017-12-30"),
        make_invoiced_line("2017-12-31"),
        make_invoiced_line("2017-12-31"),
        make_invoiced_line("2018-02-25"),
        make_invoiced_line("2018-02-24 23:59", sales=-10, cost=None),
        make_invoiced_line("2018-02-01", counts_for_revenue=0),
        make_invoiced_line("2018-02-01", cancel_date="2018-02-02"),
    ]
    assert sorted(
        collect_tuples(run("invoiced_margin_statement", sales_details=lines))
    ) == [
        (2017, 12, None, 1, 0, 100, 40, 30, 100, 40),
        (2018, 1, None, 1, 0, 100, 40, 30, 100, 40),
        (2018, 2, None, 1, 1, -10, -10, -80, 90, 30),
    ]


def test_web_order_totals_include_only_submitted_orders(run):
    statuses = ["OO", "d", "D", "O", "Q", "AN", "AH", "A1", "A2", None]
    orders = [
        {"order_id": n, "order_status": status, "update_date": "2017-11-20"}
        for n, status in enumerate(statuses)
    ]
    orders += [
        {"order_id": 20, "order_status": "OO", "update_date": "2017-11-19 23:59"}
    ]
    result_df = run("web_order_totals", web_orders=orders)
    assert sorted(
        collect_tuples(result_df, "order_id", "order_status", "order_total")
    ) == [(0, "OO", None), (1, "d", None)]


def test_erp_totals_include_duplicates_and_exclude_cancelled_lines(run):
    order_numbers = [11, 11, 12, 13, None]
    orders = [
        {"order_id": n, "order_number": number, "date_entered": "2017-11-15"}
        for n, number in enumerate(order_numbers)
    ]
    orders += [{"order_id": 9, "order_number": 11, "date_entered": "2017-11-14 23:59"}]
    lines = [
        *[make_erp_line(11, sales=5)] * 2,
        make_erp_line(11),
        make_erp_line(12),
        make_erp_line(13, sales=1, cancel_date="2018-01-01"),
    ]
    result_df = run("current_order_totals", web_orders=orders, sales_details=lines)
    assert sorted(collect_tuples(result_df, "order_id", "current_total")) == [
        (0, 10),
        (1, 10),
        (2, None),
    ]


def test_link_audit_distinguishes_null_from_orphaned_foreign_keys(run):
    result_df = run(
        "order_link_audit",
        web_orders=[{"order_id": 1, "user_id": 5}],
        cart_items=[
            {"cart_item_id": n, "order_id": order}
            for n, order in enumerate([1, 8, 8, 9, None])
        ],
        sales_details=[make_erp_line(1, web_order_number=1, customer_number=3)] * 2,
    )
    assert {
        foreign_key: tuple(counts) for foreign_key, *counts in collect_tuples(result_df)
    } == {
        "cart_items.order_id": (5, 1, 3, 2),
        "cart_items.product_number": (5, 5, 0, 0),
        "web_orders.user_id": (1, 0, 1, 1),
        "web_orders.sold_order_id": (1, 1, 0, 0),
        "sales_details.web_order_number": (2, 0, 0, 0),
        "sales_details.customer_number": (2, 0, 2, 1),
        "site_users.customer_number": (0, 0, 0, 0),
        "sold_orders.customer_number": (0, 0, 0, 0),
    }


def test_shipping_lineup_joins_open_lines_to_cart_item_quantities(run):
    defaults = {
        "is_open": 1,
        "branch": 5000,
        "request_date": "2018-03-01",
        "item": "sv1",
        "quantity": 2,
    }
    excluded_cases = [
        {"is_open": 0},
        {"branch": 52},
        {"request_date": "2018-02-28 23:59"},
        {"item": "SV1"},
        {"item": None},
    ]
    lines = [
        *[make_erp_line(11, **defaults, unit_volume=1.5)] * 2,
        *(
            make_erp_line(11, **{**defaults, **overrides})
            for overrides in excluded_cases
        ),
    ]
    lines += [
        make_erp_line(
            12,
            **{**defaults, "branch": 5200, "request_date": "2018-04-01"},
            cancel_date="2018-03-02",
        )
    ]
    assert sorted(
        values(run("open_logistics_lines", sales_details=lines), "order_number")
    ) == [11, 11, 12]

    item_overrides = [
        {"system_number": 1, "work_order_type": "WO"},
        {},
        {"work_order_type": "WO"},
        {"system_number": 1},
        {"cart_item_status": "D"},
        {"product_number": 2},
        {"order_id": 2},
        {"order_id": 3},
    ]
    active_item = {"order_id": 1, "cart_item_status": "OO", "product_number": 1}
    lineup_df = run(
        "shipping_lineup",
        sales_details=lines,
        web_orders=[
            {"order_id": n, "order_number": 11, "order_status": status}
            for n, status in enumerate(["OO", "D", "SH"], 1)
        ],
        cart_items=[
            {"cart_item_id": n, "quantity": 2**n, **active_item, **overrides}
            for n, overrides in enumerate(item_overrides)
        ],
        products=[
            {"product_number": 1, "product_code": "SV1"},
            {"product_number": 2, "product_code": "SV01"},
        ],
    )
    assert sorted(collect_tuples(lineup_df)) == [
        (11, 2, datetime(2018, 3, 1), 6, 1, 2 + 128, 4),
        (12, 1, datetime(2018, 4, 1), 0, 0, 0, 0),
    ]


def test_mtd_designs_exclude_today_and_mtd_sales_include_today(run):
    opportunity_dates = [
        ("a", "2018-02-25"),
        ("a", "2018-03-01"),
        ("b", "2018-03-20"),
        ("c", "2018-03-21"),
        ("d", "2018-02-24"),
    ]
    opportunity_dates += [("e", "2018-03-22"), (None, "2018-03-01"), ("f", None)]
    designs = [
        {"kind": "opportunity", "opportunity_id": key, "packet_sent_date": day}
        for key, day in opportunity_dates
    ]
    assert collect_tuples(run("mtd_designed_opportunities", funnel_facts=designs)) == [
        (2,)
    ]
    sales = [
        {
            "kind": "conversion",
            "opportunity_id": key,
            "sold_order_date": day,
            "checkout_amount": amount,
        }
        for key, day, amount in [
            *((*sale, 1000) for sale in opportunity_dates),
            *[("g", "2018-03-01", 999.9999)] * 2,
        ]
    ]
    assert collect_tuples(run("mtd_sold_by_checkout_date", funnel_facts=sales)) == [
        (3,)
    ]


def test_extracts_preserve_source_values(run):
    texts = [None, "", ' "12"\n é ']
    products = [
        {"product_number": n, "description": text} for n, text in enumerate(texts)
    ]
    assert sorted(collect_tuples(run("product_extract", products=products))) == [
        (n, None, None, texts[n]) for n in range(3)
    ]
    checkouts_df = run(
        "sold_order_extract", sold_orders=[make_checkout(1, order_name=texts[2])]
    )
    assert collect_tuples(checkouts_df, "order_name", "special_promotion_value") == [
        (texts[2], Decimal("-0.1"))
    ]
    extension_fields = {
        "cabinet_order_id": 2,
        "create_date": "2018-01-01",
        "extension_create_date": "2018-01-02",
    }
    orders = [
        {"order_id": 1, "order_status": "D", "comments": ""},
        {"order_id": 2, **extension_fields},
    ]
    assert sorted(
        collect_tuples(run("order_extract", web_orders=orders), "order_id", "comments")
    ) == [(1, ""), (2, None)]
    extensions_df = run("order_extension_extract", web_orders=orders)
    assert collect_tuples(extensions_df, "cabinet_order_id", "create_date") == [
        (2, datetime(2018, 1, 2))
    ]


def test_null_amount_drops_checkout_value_from_rolling_total_but_not_daily_total(run):
    checkouts = [
        make_checkout(1, "2018-03-11 02:00"),
        make_checkout(2, "2018-03-11 03:59:59", tax=None),
        make_checkout(3),
    ]
    first_window_start = datetime(2018, 3, 10, 3)
    hour = timedelta(hours=1)
    totals = [(1, PAID), *[(2, PAID)] * 23, (1, 0)]
    expected = [
        (first_window_start + n * hour, first_window_start + (n + 24) * hour, *total)
        for n, total in enumerate(totals)
    ]
    assert (
        sorted(collect_tuples(run("stream_rolling_order_total", sold_orders=checkouts)))
        == expected
    )
    daily_df = run(
        "stream_daily_web_order_total",
        sold_orders=[*checkouts, make_checkout(4, "2018-03-12", tax=None)],
    )
    assert sorted(collect_tuples(daily_df)) == [
        (date(2018, 3, 11), 2, 2 * PAID - 10),
        (date(2018, 3, 12), 1, None),
    ]


def test_funnel_stream_sums_sessions_and_counts_distinct_ids_per_month(run):
    facts = [{"kind": "activity", "activity_date": "2018-02-24", "sessions": 5}] * 2
    days = ["2018-02-24", "2018-02-25", "2018-03-01", "2014-01-01", None]
    facts += [{"kind": "contact", "contact_id": 1, "created_date": day} for day in days]
    facts += [
        {
            "kind": "conversion",
            "opportunity_id": "a",
            "erp_order_date": "2018-03-01",
            "checkout_amount": 999,
        }
    ]
    expected = [(2018, 2, "leads", 1), (2018, 2, "sessions", 10), (2018, 3, "leads", 1)]
    assert (
        sorted(collect_tuples(run("stream_funnel_counts", funnel_facts=facts)))
        == expected
    )


def test_ledger_stream_reverses_bookings_cancelled_later_and_deduplicates_lines(run):
    booking_fields = {"order_date": "2018-03-01", "quantity": 2, "sales": 10}
    lines = [
        make_erp_line(1, **booking_fields),
        make_erp_line(1, **booking_fields, serial_number="again"),
        make_erp_line(2),
    ]
    lines += [
        make_erp_line(3, **booking_fields, cancel_date="2018-03-01 09:00"),
        make_erp_line(4, **booking_fields, cancel_date="2018-03-01"),
    ]
    ledger_df = run("stream_booked_ledger", sales_details=lines)
    order_date = datetime(2018, 3, 1)
    assert collect_multiset(
        ledger_df, "order_number", "entry_date", "quantity", "sales"
    ) == Counter(
        [
            (1, order_date, 2, 10),
            (2, None, None, None),
            (3, order_date, 2, 10),
            (3, order_date.replace(hour=9), -2, -10),
        ]
    )
