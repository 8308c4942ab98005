"""Check that approximate results stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal
from functools import partial

import pytest

from ordermill.functions.money import ALL_TERMS
from ordermill.plans.estimates import distributions, funnel_sketches
from ordermill.sources.stored import StoredTable
from tests.support import run_duckdb, collect_tuples, values

EXACT_FUNNEL_SQL = """
    SELECT measure, fiscal_year, fiscal_month, count(DISTINCT id)
    FROM (
        SELECT 'leads' AS measure, contact_id::VARCHAR AS id, created_date AS fiscal_date
        FROM funnel_facts WHERE kind = 'contact'
        UNION ALL
        SELECT 'designed', opportunity_id, packet_sent_date FROM funnel_facts WHERE kind = 'opportunity'
    )
    JOIN fiscal_calendar USING (fiscal_date)
    WHERE id IS NOT NULL
    GROUP BY measure, fiscal_year, ROLLUP (fiscal_month)
"""
SORTED_TOTALS_SQL = """
    SELECT fiscal_year, customer_type, list(total ORDER BY total)
    FROM (
        SELECT *, total_price + adjust_amount - discount_amount + shipping_surcharge + delivery_charge + tax
                  - total_coupon_discounted + special_promotion_value AS total
        FROM sold_orders
    )
    JOIN fiscal_calendar ON fiscal_date = create_date::DATE
    LEFT JOIN customer_accounts USING (customer_number)
    WHERE total IS NOT NULL
    GROUP BY fiscal_year, customer_type
"""


@pytest.fixture(params=["large", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts(spark, source):
    exact = {
        tuple(key): count
        for *key, count in collect_tuples(run_duckdb(source, EXACT_FUNNEL_SQL))
    }
    estimated = {
        tuple(key): count
        for *key, count in collect_tuples(
            funnel_sketches.approx_funnel_counts(spark, source)
        )
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(0.05 * count, 2)
        for key, count in exact.items()
    )


def test_daily_sketch_size_is_bounded_and_repeated_ids_count_once(
    spark, tables, tmp_path
):
    days = ("2018-01-10", "2018-02-10")
    facts = [
        {"kind": "contact", "contact_id": n, "created_date": day}
        for day in days
        for n in range(60_000)
    ]
    estimates = funnel_sketches.approx_funnel_counts(
        spark, tables(funnel_facts=facts), output=tmp_path
    )
    assert values(estimates, "estimate") == pytest.approx([60_000] * 3, rel=0.05)
    assert max(map(len, values(StoredTable(spark, tmp_path).read(), "sketch"))) < 17_000


def test_overlapping_incremental_run_merges_into_stored_sketches(
    spark, tables, tmp_path
):
    def make_contact_source(*contacts: tuple[int, str]) -> str:
        return tables(
            funnel_facts=[
                {"kind": "contact", "contact_id": n, "created_date": day}
                for n, day in contacts
            ]
        )

    funnel_sketches.approx_funnel_counts(
        spark,
        make_contact_source((1, "2018-01-10"), (2, "2018-02-10")),
        output=tmp_path,
    )
    updated_source = make_contact_source(
        (9, "2018-01-10"), (2, "2018-02-10"), (1, "2018-02-10")
    )
    estimates = funnel_sketches.approx_funnel_counts(
        spark, updated_source, since="2018-02-01", output=tmp_path
    )
    assert dict(collect_tuples(estimates, "fiscal_month", "estimate")) == {
        1: 1,
        2: 2,
        None: 2,
    }
    assert StoredTable(spark, tmp_path).read().count() == 2


@pytest.mark.parametrize(
    "known", [None, 0, 1, 2], ids=["no run", "no records", "january", "dated ahead"]
)
def test_backfills_days_missing_from_stored_sketches(spark, tables, tmp_path, known):
    days = ["2018-01-10", "2018-06-10", "2018-02-10", "2018-03-16"]
    facts = [
        {"kind": "contact", "contact_id": n, "created_date": day}
        for n, day in enumerate(days)
    ]
    run = partial(funnel_sketches.approx_funnel_counts, spark, output=tmp_path)
    if known is not None:
        run(tables(funnel_facts=facts[:known]), today="2018-01-11")
    estimates = run(tables(funnel_facts=facts), since="2018-03-15")
    assert dict(collect_tuples(estimates, "fiscal_month", "estimate")) == {
        1: 1,
        2: 1,
        3: 1,
        6: 1,
        None: 4,
    }


def test_quantiles(spark, source):
    exact = {
        (year, customer_type): totals
        for year, customer_type, totals in collect_tuples(
            run_duckdb(source, SORTED_TOTALS_SQL)
        )
    }
    estimates = distributions.approx_order_value_quantiles(spark, source)
    actual = {
        (year, customer_type): stats
        for year, customer_type, *stats in collect_tuples(estimates)
    }
    assert actual.keys() == exact.keys()
    for group, (count, *quantiles) in actual.items():
        totals = exact[group]
        assert count == len(totals) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in totals
            assert bisect_left(totals, value) <= (probability + 0.005) * count + 1
            assert bisect_right(totals, value) >= (probability - 0.005) * count - 1


def test_quantiles_preserve_decimal_precision_for_large_totals(spark, tables):
    prices = [Decimal("0.0001"), Decimal("19.99"), Decimal("987654321098765.4321")]
    defaults = {**dict.fromkeys(ALL_TERMS, 0), "create_date": "2018-03-01"}
    source = tables(
        sold_orders=[
            {**defaults, "sold_order_id": n, "total_price": price}
            for n, price in enumerate(prices)
        ]
    )
    estimates = distributions.approx_order_value_quantiles(spark, source)
    assert collect_tuples(estimates) == [
        (2018, None, 3, prices[1], prices[2], prices[2])
    ]


def assert_frequent_items(spark, source: str) -> set[str]:
    exact = Counter(
        values(
            run_duckdb(source, "SELECT item FROM sales_details WHERE item IS NOT NULL"),
            "item",
        )
    )
    actual = collect_tuples(distributions.approx_frequent_items(spark, source))
    line_count = exact.total()
    reported_items = {item for item, _, _ in actual}
    assert len(reported_items) == len(actual)
    assert reported_items >= {
        item for item, count in exact.items() if count >= 0.003 * line_count
    }
    for item, estimate, total in actual:
        assert (
            total == line_count
            and exact[item] >= 0.002 * line_count
            and abs(estimate - exact[item]) <= 0.001 * line_count
        )
    return reported_items


def test_frequent_items(spark, source):
    assert_frequent_items(spark, source)


def test_frequent_items_when_cardinality_exceeds_counter_capacity(spark, tables):
    items = (
        ["just enough"] * 180
        + ["too rare"] * 119
        + [f"once {n}" for n in range(59_701)]
    )
    source = tables(
        sales_details=[
            {"order_number": 1, "line_number": 1, "item": item} for item in items
        ]
    )
    assert assert_frequent_items(spark, source) == {"just enough"}
