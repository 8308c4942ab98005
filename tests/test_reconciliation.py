from datetime import date
from decimal import Decimal

import pytest

from ordermill.plans.reconciliation import (
    checkout_gap,
    conversions,
    drilldown,
    dropped_lines,
    near_misses,
)
from ordermill.sources.tables import Locations, read_table
from tests.support import assert_matches_sql, measure_shuffle, collect_tuples, values


def make_entered_order(number: int, **columns) -> dict:
    dates = {"create_date": "2018-03-01", "date_entered": "2018-03-01"}
    return {
        "order_id": number,
        "order_number": number,
        "order_status": "OO",
        **dates,
        **columns,
    }


def test_discrepancy_is_attributed_to_first_mismatched_stage(spark, tables):
    source = tables(
        web_orders=[
            make_entered_order(n, order_total=total)
            for n, total in enumerate(["3.98", "3.98", 9, None], start=1)
        ],
        cart_items=[
            {"cart_item_id": n, "document_number": n % 3 + 1, "extended_price": 199}
            for n in range(6)
        ],
        sales_details=[
            {"order_number": n, "line_number": 1, "sales": "1.99"} for n in (1, 1, 2)
        ],
    )
    discrepancies_df = dropped_lines.dropped_line_orders(spark, source)
    assert sorted(
        collect_tuples(discrepancies_df, "order_id", "stage", "difference")
    ) == [
        (2, "erp", Decimal("-1.99")),
        (3, "submission", -9),
    ]
    assert (
        values(
            dropped_lines.submitted_order_totals(spark, source, truncate=True),
            "submitted_total",
        )
        == [2] * 3
    )


def test_items_are_classified_as_dropped_added_or_changed(spark, tables):
    erp_rows = [
        (1, "same", 2),
        (1, "same", 2),
        (1, "more", 3),
        (1, "new", None),
        (2, "never submitted", 1),
    ]
    source = tables(
        products=[
            {"product_number": n, "product_code": code}
            for n, code in enumerate(["same", "more", "lost"])
        ],
        cart_items=[
            {
                "cart_item_id": n,
                "document_number": 1,
                "product_number": n,
                "quantity": 2,
            }
            for n in range(3)
        ],
        sales_details=[
            {"order_number": o, "line_number": 1, "item": item, "quantity": n}
            for o, item, n in erp_rows
        ],
    )
    assert sorted(collect_tuples(dropped_lines.dropped_line_items(spark, source))) == [
        (1, "lost", 2, None, "dropped"),
        (1, "more", 2, 3, "changed"),
        (1, "new", None, 0, "added"),
    ]


def test_item_reconciliation_shuffles_each_line_once(spark, typical):
    line_count = sum(
        read_table(spark, typical, table).count()
        for table in ("cart_items", "sales_details")
    )
    assert (
        0
        < measure_shuffle(
            dropped_lines.dropped_line_items(spark, typical), "shuffleRecordsWritten"
        )
        < 1.1 * line_count
    )


@pytest.mark.parametrize("huge_orders", [(), (1, 3), (2, 4), (None,)])
def test_item_reconciliation_matches_sql_with_duplicates_nulls_and_skew(
    spark, tables, huge_orders
):
    # Order 2 was submitted with no known item, order 3 was never submitted, and order 4 is missing from the ERP.
    products_by_order = {
        1: (0, 1, 2, 3, 9, None),
        2: (3, 9, None),
        4: (0, 1),
        None: (0,),
        **dict.fromkeys(range(5, 25), (0, 2)),
    }
    cart_rows = [
        {
            "cart_item_id": 1,
            "document_number": order,
            "product_number": product,
            "quantity": quantity,
        }
        for order, products in products_by_order.items()
        for product in products
        for quantity in (2, 2, 0, None) * (200 if order in huge_orders else 1)
    ]
    erp_rows = [
        {
            "order_number": order,
            "line_number": number,
            "item": item,
            "quantity": quantity,
        }
        for order in (1, 2, 3, None, *range(5, 25))
        for number in (1, None)
        for item in ("a", "A", "", None)
        for quantity in (2, 2, 0, None) * (40 if order in huge_orders else 1)
    ]
    product_codes = [(0, "a"), (1, "a"), (2, "b"), (2, "b"), (3, None), (None, "c")]
    source = tables(
        products=[
            {"product_number": number, "product_code": code}
            for number, code in product_codes
        ],
        cart_items=cart_rows,
        sales_details=erp_rows,
    )
    assert assert_matches_sql(
        dropped_lines.dropped_line_items(spark, source),
        dropped_lines.dropped_line_items,
        source,
    )


def test_each_revenue_gap_is_attributed_to_one_cause(spark, tables):
    totals = [(1, 60), (1, 40), (2, 90), (3, 70), (9, 5)]
    source = tables(
        sold_orders=[
            {"sold_order_id": n, "total_price": 100, "total_coupon_discounted": 10}
            for n in range(1, 5)
        ],
        web_orders=[
            make_entered_order(n, sold_order_id=sold_order_id, order_total=total)
            for n, (sold_order_id, total) in enumerate(totals)
        ],
    )
    assert dict(
        collect_tuples(checkout_gap.revenue_gap_by_cause(spark, source), "cause", "gap")
    ) == {
        "equal": 0,
        "coupon_or_promotion": -10,
        "other": -30,
        "not_entered": -100,
        "no_checkout": 5,
    }


def test_card_payments_are_reconciled_against_order_total(spark, tables):
    payments = [[60, "39.99"], [100, 100], [60, 50], [None], []]
    source = tables(
        sold_orders=[
            {
                "sold_order_id": n,
                "total_price": 100,
                "cards": [{"card_amount": amount} for amount in amounts],
            }
            for n, amounts in enumerate(payments)
        ]
    )
    assert sorted(
        collect_tuples(
            checkout_gap.card_payment_gaps(spark, source),
            "sold_order_id",
            "gap",
            "finding",
        )
    ) == [
        (1, 100, "repeated_payment"),
        (2, 10, "overpaid"),
        (3, -100, "underpaid"),
    ]


def test_drilldowns_filter_by_customer_or_user(spark, tables):
    source = tables(
        web_orders=[make_entered_order(n, user_id=n) for n in (1, 2, 3)],
        site_users=[
            {"user_id": 1, "customer_number": 10},
            {"user_id": 2, "customer_number": 20},
        ],
    )
    assert values(
        drilldown.orders_by_customer(spark, source, customer_number=20), "order_id"
    ) == [2]
    assert collect_tuples(
        drilldown.orders_by_user(spark, source, user_id=3),
        "order_id",
        "customer_number",
    ) == [(3, None)]


def test_near_misses_include_only_case_and_padding_variants_of_known_codes(
    spark, tables
):
    statuses = ["AO", "ao", "ao", "OO ", "A O", "cl", None]
    source = tables(
        web_orders=[
            make_entered_order(n, order_status=status)
            for n, status in enumerate(statuses)
        ]
    )
    assert sorted(collect_tuples(near_misses.near_miss_codes(spark, source))) == [
        ("web_orders.order_status", "AO", "ao", 2),
        ("web_orders.order_status", "OO", "OO ", 1),
    ]
    corrected_df = read_table(
        spark, near_misses.with_corrected_codes(spark, source), "web_orders"
    ).orderBy("order_id")
    assert values(corrected_df, "order_status") == [
        "AO",
        "AO",
        "AO",
        "OO",
        "A O",
        "cl",
        None,
    ]


def test_conversions_are_reconciled_by_opportunity_and_day_across_sources(
    spark, tables
):
    def converted(
        opportunity_id: str | None,
        amount: int | None,
        day: str | None = "2018-03-01",
        **columns
    ) -> dict:
        checkout = {"checkout_amount": amount, "sold_order_date": day}
        return {
            "kind": "conversion",
            "opportunity_id": opportunity_id,
            **checkout,
            **columns,
        }

    join_keys = [
        ("A", 1),
        ("A", 1),
        ("B", 1),
        ("C", 1),
        ("D", 1),
        ("E", 2),
        ("F", 99),
        (None, 1),
    ]
    web_source = tables(
        web_orders=[
            make_entered_order(
                n, opportunity_id=opportunity_id, sold_order_id=sold_order_id
            )
            for n, (opportunity_id, sold_order_id) in enumerate(join_keys)
        ],
        sold_orders=[
            {
                "sold_order_id": 1,
                "create_date": "2018-03-01 23:59",
                "total_price": 110,
                "discount_amount": 10,
            },
            {"sold_order_id": 2},
        ],
    )
    crm_source = tables(
        funnel_facts=[
            *[converted("A", 100)] * 2,
            converted("B", 90),
            converted("C", 50),
            converted("C", 50, erp_order_date="2018-03-02"),
            converted("d", 100),
            converted("E", None, None),
            converted(None, 5),
            converted("G", 5, kind="opportunity"),
        ]
    )
    day = date(2018, 3, 1)
    assert sorted(
        collect_tuples(
            conversions.crm_conversion_reconciliation(
                spark, Locations(web_source, crm=crm_source)
            )
        )
    ) == [
        ("A", day, 1, 1, 100, 100, 0, "equal"),
        ("B", day, 1, 1, 100, 90, 10, "amount_differs"),
        ("C", day, 1, 2, 100, 100, 0, "count_differs"),
        ("D", day, 1, 0, 100, 0, 100, "not_in_crm"),
        ("E", None, 1, 1, 0, 0, 0, "equal"),
        ("d", day, 0, 1, 0, 100, -100, "not_on_web"),
    ]
