"""Tests for the sample order jobs. All addresses and phone numbers are synthetic."""

import re
from collections import Counter
from datetime import date

import pytest

from ordermill.plans.samples import delivery, feed, leads
from ordermill.sources.paths import StoragePath
from tests.support import (
    Stopped,
    assert_matches_sql,
    collect_multiset,
    reference_connected_components,
    read_rows,
    inject_failure,
    collect_tuples,
    values,
)


def sample(order_id: int, create_date: str | None = "2018-03-01", **columns) -> dict:
    return {
        "order_id": order_id,
        "create_date": create_date,
        "details": [{"sku": "CHIP"}],
        **columns,
    }


def get_contact_keys(order: dict) -> set:
    email = re.sub(
        "[A-Z]", lambda match: match[0].lower(), (order["email"] or "").strip(" ")
    )
    phones = [
        re.sub("[^0-9]", "", order[column] or "") for column in ("phone", "alt_phone")
    ]
    return {("email", email)} - {("email", "")} | {
        ("phone", phone) for phone in phones if len(phone) == 10 and len(set(phone)) > 1
    }


@pytest.mark.parametrize("kind", ["typical", "awkward", "empty"])
def test_households_match_brute_force_pairwise_comparison(spark, request, kind):
    source = request.getfixturevalue(kind)
    contact_keys = {
        order["order_id"]: get_contact_keys(order)
        for order in read_rows(source, "sample_orders")
    }
    households = reference_connected_components(
        [
            (a, b)
            for a in contact_keys
            for b in contact_keys
            if a == b or contact_keys[a] & contact_keys[b]
        ]
    )
    household_sizes = Counter(households.values())
    expected = Counter(
        (order_id, household_id, household_sizes[household_id])
        for order_id, household_id in households.items()
    )
    assert collect_multiset(leads.sample_households(spark, source)) == expected


def test_household_matching_ignores_email_to_phone_matches_and_placeholder_phones(
    spark, tables
):
    source = tables(
        sample_orders=[
            sample(1, email="5550100001", phone="0000000000"),
            sample(2, phone="555-010-0001", alt_phone="0000000000"),
            sample(3, email="Ann@example.test ", alt_phone="(555) 010 0001"),
            sample(4, email="ann@example.test"),
        ]
    )
    assert sorted(collect_tuples(leads.sample_households(spark, source))) == [
        (1, 1, 1),
        (2, 2, 3),
        (3, 2, 3),
        (4, 2, 3),
    ]


def test_sample_conversion_window_is_90_days_inclusive(spark, tables):
    order_dates = [
        "2018-01-01",
        "2017-12-31 23:59:59",
        "2018-04-01",
        "2018-04-01 00:00:01",
        None,
    ]
    source = tables(
        sample_orders=[
            sample(n, order_date, email="ann@example.test")
            for n, order_date in enumerate(order_dates)
        ],
        site_users=[
            {"user_id": 1, "user_name": "ANN@example.test"},
            {"user_id": 2, "user_name": " ann@example.test"},
        ],
        sold_orders=[
            {
                "sold_order_id": 10 - user_id,
                "user_id": user_id,
                "create_date": "2018-04-01",
            }
            for user_id in (1, 2)
        ],
    )
    actual = dict(
        collect_tuples(
            leads.sample_conversion(spark, source), "sample_order_id", "sold_order_id"
        )
    )
    assert actual == {0: 8, 1: None, 2: 8, 3: None, 4: None}


def test_exported_feed_excludes_sku_prefix_and_is_sorted_by_create_date(
    spark, awkward, tmp_path
):
    feed_df = feed.sample_order_feed(
        spark, awkward, excluded_prefix="99-SDR", output=tmp_path, file_format="csv"
    )
    assert_matches_sql(feed_df, feed.sample_feed_excluding_skus, awkward)
    create_dates = values(feed_df, "header_create_date")
    assert create_dates == sorted(create_dates)


def test_lines_are_delivered_exactly_once_despite_failures_reruns_and_late_orders(
    spark, tables, tmp_path, monkeypatch
):
    def run_delivery(orders: list[dict], now: str) -> list[tuple]:
        delivered_df = delivery.deliver_new_samples(
            spark, tables(sample_orders=orders), now=now, output=tmp_path
        )
        return sorted(
            (order_id, run_date.day)
            for order_id, run_date in collect_tuples(
                delivered_df, "order_id", "run_date"
            )
        )

    orders = [
        sample(1, "2018-03-01", details=[{"sku": "CHIP"}] * 2),
        sample(2, "2018-03-04"),
        sample(3, None),
    ]
    assert (
        run_delivery(orders, "2018-03-05")
        == run_delivery(orders, "2018-03-05")
        == [(1, 5), (1, 5)]
    )

    orders.append(sample(4, "2018-02-20"))
    inject_failure(monkeypatch, StoragePath, "move_to", 2)
    with pytest.raises(Stopped):
        run_delivery(orders, "2018-03-06")
    assert (
        run_delivery(orders, "2018-03-07")
        == run_delivery(orders, "2018-03-06")
        == [(1, 5), (1, 5), (2, 7), (4, 7)]
    )
    assert run_delivery([*orders, sample(5, "2018-02-16")], "2018-09-08")[4:] == [
        (5, 8)
    ]
    assert values(spark.read.parquet(str(max(tmp_path.glob("run=*")))), "run_date") == [
        date(2018, 9, 8)
    ]
