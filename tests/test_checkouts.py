from collections import Counter
from datetime import date

import pytest

from ordermill.functions.money import ALL_TERMS
from ordermill.plans.checkouts import (
    carts,
    conversion,
    listings,
    revenue,
    styles,
    trade,
)
from tests.support import collect_multiset, collect_tuples, values

# The order total is 115, or 118 before coupon and promotion discounts.
AMOUNTS = dict(zip(ALL_TERMS, [100, 10, 5, 2, 3, 8, 4, 1], strict=True))


def make_checkout(
    number: int, create_date: str | None = "2018-03-21 09:00", **overrides
) -> dict:
    return {"sold_order_id": number, "create_date": create_date, **AMOUNTS, **overrides}


def test_order_total_definitions_differ_in_null_handling(spark, tables):
    null_coupon = {"total_coupon_discounted": None}
    source = tables(
        sold_orders=[
            make_checkout(1),
            make_checkout(2, **null_coupon),
            make_checkout(3, "2018-03-22", **null_coupon),
        ]
    )
    assert sorted(collect_tuples(revenue.order_total_definitions(spark, source))) == [
        (date(2018, 3, 21), 2, 1, 115, 234, 236),
        (date(2018, 3, 22), 1, 1, None, None, 118),
    ]
    assert values(
        revenue.daily_web_order_total(spark, source), "web_order_daily_total"
    ) == [None, 234]
    null_as_zero_df = revenue.daily_web_order_total(spark, source, null_as_zero=True)
    assert values(null_as_zero_df, "web_order_daily_total") == [119, 234]


def test_daily_total_lookback_uses_exact_24_hour_periods(spark, tables):
    timestamps = ["2018-01-01 07:59:59.999999", "2018-01-01 08:00", "2018-01-09", None]
    source = tables(
        sold_orders=[
            make_checkout(number, timestamp)
            for number, timestamp in enumerate(timestamps)
        ]
    )
    daily_totals_df = revenue.daily_web_order_total(
        spark, source, now="1/3/2018 08:00", days=2
    )
    assert collect_tuples(daily_totals_df) == [
        (date(2018, 1, 9), 115),
        (date(2018, 1, 1), 115),
    ]


def test_flags_duplicates_within_five_minutes_of_previous_checkout(spark, tables):
    times = ["09:00:00", "09:00:00", "09:05:00", "09:10:00.000001"]
    rows = [
        make_checkout(number, f"2018-03-21 {time}", user_id=1)
        for number, time in enumerate(times)
    ]
    source = tables(
        sold_orders=[
            *rows,
            make_checkout(7, user_id=1, total_price=101),
            make_checkout(8),
            make_checkout(9),
        ]
    )
    duplicates_df = revenue.duplicate_checkouts(spark, source)
    assert sorted(
        collect_tuples(duplicates_df, "sold_order_id", "previous_sold_order_id")
    ) == [(1, 0), (2, 1)]


def test_date_only_range_ends_at_midnight(spark, tables):
    source = tables(
        sold_orders=[
            make_checkout(1, "2018-01-31 00:00", payment_option="Card"),
            make_checkout(2, "2018-01-31 09:00", payment_option="Card"),
            make_checkout(3, "2018-01-15", payment_option=None),
            make_checkout(4, "2018-01-15", payment_option="By Phone"),
        ]
    )
    assert values(listings.non_phone_sold_orders(spark, source), "sold_order_id") == [1]
    for since in ("1/31/2018", "2018-1-31", "2018-01-31"):
        assert values(
            listings.sold_orders_since(spark, source, since=since), "sold_order_id"
        ) == [2, 1]
    with pytest.raises(ValueError, match="cannot read"):
        listings.sold_orders_since(spark, source, since="31/1/2018")


def test_listings_can_be_filtered_by_user(spark, tables):
    # The card tokens are synthetic test data.
    cards = [{"card_token": "token-1"}, None, {"card_token": "token-1"}, {}]
    source = tables(
        sold_orders=[
            make_checkout(1, user_id=0, cards=cards),
            make_checkout(2, user_id=0, cards=[None]),
            make_checkout(3, user_id=5),
        ],
        quote_headers=[
            {"order_id": user_id, "quote_type": "SQ", "user_id": user_id}
            for user_id in (0, 5)
        ],
    )
    card_orders_df = listings.sold_orders_with_card(spark, source, user_id=0)
    assert collect_multiset(card_orders_df, "card_order_id", "card_token") == Counter(
        {(1, "token-1"): 2, (1, None): 1, (None, None): 1}
    )
    for report, quote_id in ((carts.user_orders, 3), (carts.user_quotes, 5)):
        report_df = report(spark, source, transaction_id="T9", user_id=5)
        assert collect_tuples(report_df, "transaction_id", "quote_id") == [
            ("T9", quote_id)
        ]


def test_cart_history_breaks_ties_and_sorts_null_dates_last(spark, tables):
    quote = {"order_id": 9, "user_id": 1, "create_date": "2018-03-21 09:00"}
    source = tables(
        sold_orders=[
            make_checkout(-(2**63), user_id=1),
            make_checkout(2, user_id=1),
            make_checkout(3, None, user_id=1),
        ],
        quote_headers=[
            {**quote, "quote_type": "SQ"},
            {**quote, "quote_type": "2020SQ"},
        ],
    )
    assert sorted(
        collect_tuples(
            carts.cart_history(spark, source),
            "history_position",
            "quote_id",
            "cart_type",
        )
    ) == [
        (1, 2, None),
        (2, -(2**63), None),
        (3, 9, "2020quote"),
        (4, 9, "quote"),
        (5, 3, None),
    ]


def test_deleted_order_is_included_only_if_checkout_style_matches(spark, tables):
    source = tables(
        sold_orders=[make_checkout(1, style_id="179")],
        web_orders=[
            {"order_id": 1, "order_status": "D", "sold_order_id": 1},
            {"order_id": 2, "order_status": "D", "style_id": "STYLE179"},
            {"order_id": 3, "order_status": "CL", "style_id": "STYLE198"},
        ],
    )
    assert values(styles.style_orders_combined(spark, source), "wid_number") == [1, 3]
    assert values(
        styles.style_orders_combined(spark, source, strict_status=True), "wid_number"
    ) == [3]


def test_revenue_rank_breaks_ties_by_customer_number(spark, tables):
    source = tables(
        sold_orders=[
            make_checkout(number, customer_number=customer)
            for number, customer in enumerate([3, 2, 1, 3])
        ],
        customer_accounts=[
            {"customer_number": number, "customer_type": "PRO"} for number in (1, 2, 3)
        ],
    )
    top_customers_df = trade.top_referral_customers(spark, source, top=2)
    assert sorted(
        collect_tuples(top_customers_df, "revenue_rank", "customer_number", "revenue")
    ) == [(1, 3, 230), (2, 1, 115)]


def test_quote_conversion_uses_first_checkout_at_or_after_quote(spark, tables):
    checkouts = [
        (1, "2018-01-31 10:00"),
        (1, "2018-02-20"),
        (2, "2018-02-03 01:00"),
        (3, "2018-01-31 09:59"),
    ]
    source = tables(
        quote_headers=[
            {"order_id": n, "quote_type": "SQ", "create_date": "2018-01-31 10:00"}
            for n in range(1, 5)
        ],
        sold_orders=[
            make_checkout(number, create_date, quote_id=quote_id)
            for number, (quote_id, create_date) in enumerate(checkouts)
        ],
    )
    assert collect_tuples(conversion.quote_conversion(spark, source)) == [
        (date(2018, 1, 1), "SQ", 4, 2, 0.5, 1.5)
    ]
