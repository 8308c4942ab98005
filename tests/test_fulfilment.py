from collections import Counter
from datetime import datetime
from functools import partial

import pytest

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
from ordermill.sources.export import Export
from ordermill.sources.formats import ControlTotalError
from ordermill.sources.outbox import Outbox
from ordermill.sources.tables import InputError, read_table, with_table_overrides
from tests.support import (
    Stopped,
    collect_multiset,
    run_duckdb,
    list_files_recursively,
    inject_failure,
    collect_tuples,
    values,
)

HOME = {"address_is_ship_to": 1, "default_mot": "GRR"}


def make_cart_item(number: int, **columns) -> dict:
    foreign_keys = {"order_id": 1, "user_id": 7, "product_number": 1}
    return {
        "cart_item_id": number,
        "cart_item_status": "AO",
        "build_warehouse": "W1",
        **foreign_keys,
        **columns,
    }


def make_code(kind: str, number: int, **columns) -> dict:
    return {"kind": kind, "code_number": number, **columns}


def order(number: int, **columns) -> dict:
    return {
        "order_id": number,
        "order_status": "AO",
        "shipping_service_id": 1,
        "addresses": [HOME],
        **columns,
    }


def make_top_level_category(number: int, name: str) -> dict:
    return make_code(
        "category",
        number,
        category_code=name,
        category_type_code="S3",
        parent_category_id=0,
    )


@pytest.fixture
def shop(tables):
    """Return a source factory that defaults to one approved order with eligible lines and accepts table overrides."""

    def build_source(more_codes=(), **overrides) -> str:
        defaults = {
            "web_orders": [order(1, order_number=11, build_comments="note")],
            "cart_items": [make_cart_item(1)],
            "products": [{"product_number": 1, "product_code": "W-B12"}],
            "site_users": [{"user_id": 7, "customer_number": 7}],
            "customer_accounts": [
                {"customer_number": 7, "branch_number": 5, "ship_to_numbers": [3]}
            ],
            "setup_codes": [
                *[
                    make_code("branch", number, warehouse="MN")
                    for number in (5, 52, 5200)
                ],
                make_code(
                    "shipping_option",
                    1,
                    service_code="OPT",
                    carrier_id=1,
                    product_code="SV0900",
                ),
                *more_codes,
            ],
        }
        return tables(**{**defaults, **overrides})

    return build_source


@pytest.fixture(scope="module")
def whole_feed(spark, awkward):
    feed_df = feed.approved_order_lines(spark, awkward)
    return feed_df.schema, feed_df.toArrow()


def test_branch_and_ship_to_come_from_line_level_customer(spark, shop):
    accounts = [
        (7, 5, [3, 7, 7]),
        (8, 52, [9, None, 3]),
        (9, 5200, [4]),
        (10, 5, [None]),
    ]
    source = shop(
        cart_items=[
            make_cart_item(number, user_id=number) for number, _, _ in accounts
        ],
        site_users=[
            {"user_id": number, "customer_number": number} for number, _, _ in accounts
        ],
        customer_accounts=[
            {"customer_number": n, "branch_number": b, "ship_to_numbers": s}
            for n, b, s in accounts
        ],
    )
    lines = feed.approved_order_lines(spark, source)
    assert sorted(
        collect_tuples(
            lines,
            "cart_item_id",
            "branch_number",
            "customer_ship_to_number",
            "warehouse",
        )
    ) == [
        (7, "00005", 7, "        MN"),
        (8, "00052", 3, "        MN"),
        (9, "0005200", 4, "        MN"),
    ]
    exceptions = eligibility.approved_order_exceptions(spark, source)
    assert collect_tuples(exceptions, "cart_item_id", "reason") == [(10, "no_ship_to")]


def test_feed_formats_fields_for_erp(spark, shop):
    def make_configured_item(number: int, category: str, **columns) -> dict:
        segments = [{"prodcat": category, "forwo": 0, "segno": 30}]
        return make_cart_item(
            number,
            user_id=number,
            product_category=category,
            segments=segments,
            **columns,
        )

    users = [("Ann", "Ash", "5550100001"), ("Bo", None, "55"), ("", "Oak", "1234" * 7)]
    source = shop(
        cart_items=[
            make_configured_item(
                0,
                "UNK",
                selected=1,
                order_sort=2000,
                elite_style="elite",
                multi_option="multi",
            ),
            make_configured_item(
                1, "C", selected=0, order_sort=0, multi_option="multi"
            ),
            make_cart_item(
                2, user_id=2, selected=1, elite_style="", multi_option="multi"
            ),
        ],
        site_users=[
            {
                "user_id": n,
                "customer_number": 7,
                "first_name": first,
                "last_name": last,
                "phone_number": phone,
            }
            for n, (first, last, phone) in enumerate(users)
        ],
    )
    fields = [
        "cart_item_id",
        "forwo",
        "segno",
        "order_sort",
        "multi_option",
        "rdwho",
        "phone_prefix",
        "phone",
    ]
    assert sorted(
        collect_tuples(feed.approved_order_lines(spark, source), *fields)
    ) == [
        (0, 1, 30, 2000, "elite", "Ann Ash", "555", "0100001"),
        (1, 0, None, -1, "multi", None, "55", ""),
        (2, None, None, -1, "", " Oak", "123", "41234123412341234123"),
    ]


def test_resend_delivers_only_requested_orders_and_reports_each_status(
    spark, shop, tmp_path, monkeypatch
):
    statuses = {1: "AO", 2: "AO", 3: "AO", 4: None}
    source = shop(
        web_orders=[
            {
                "order_id": n,
                "order_status": status,
                "shipping_service_id": 1,
                "addresses": [HOME, HOME],
            }
            for n, status in statuses.items()
        ],
        cart_items=[
            make_cart_item(1, quantity=3),
            make_cart_item(2),
            make_cart_item(3, order_id=2),
            make_cart_item(4, order_id=3, build_warehouse="W2"),
        ],
        more_codes=[
            make_code("shipping_service", 1, service_code="GND"),
            make_code(
                "carrier_route",
                1,
                build_warehouse="W1",
                service_code="GND",
                carrier_id=2,
            ),
        ],
    )
    initial_totals = transfer.transfer_approved_orders(
        spark, source, order_ids=[1, 2], output=tmp_path
    )
    assert sorted(values(initial_totals, "order_id")) == [1, 2]
    initial_files = list_files_recursively(tmp_path)

    resend_options = {
        "order_ids": [1, 1, 3, 4, 9],
        "request": "first",
        "route_carriers": True,
    }
    run = partial(resend.resend_orders, spark, output=tmp_path, **resend_options)
    with pytest.raises(InputError, match="cart_items.quantity"):
        run(
            with_table_overrides(
                source,
                cart_items=read_table(spark, source, "cart_items").drop("quantity"),
            )
        )
    assert list_files_recursively(tmp_path) == initial_files
    inject_failure(monkeypatch, Outbox, "send")
    with pytest.raises(Stopped):
        run(source)
    assert sorted(collect_tuples(run(source))) == [
        (1, "resent", 2, 3),
        (3, "no_lines", 0, 0),
        (4, "not_approved", 0, 0),
        (9, "unknown", 0, 0),
    ]
    (resend_dir,) = tmp_path.glob("resend-*")
    assert collect_multiset(
        spark.read.parquet(str(resend_dir)), "order_id", "shipping_carrier_id"
    ) == {(1, 2): 4}
    assert (
        list_files_recursively(tmp_path) - list_files_recursively(resend_dir)
        == initial_files
    )


def test_new_resend_request_uses_current_orders_and_retry_is_idempotent(
    spark, shop, tmp_path
):
    items = [make_cart_item(1, quantity=2), make_cart_item(2, order_id=2, quantity=5)]
    on_hold_source = shop(
        web_orders=[order(1, order_status="AH"), order(2), order(3)], cart_items=items
    )
    approved_source = shop(web_orders=[order(1), order(2), order(3)], cart_items=items)

    def run(source: str, request: str, order_ids=(1, 2, 3), **options) -> list[tuple]:
        result_df = resend.resend_orders(
            spark,
            source,
            order_ids=order_ids,
            request=request,
            output=tmp_path,
            **options,
        )
        return [row[1:] for row in sorted(collect_tuples(result_df))]

    assert run(on_hold_source, "monday", max_parts=0) == [
        ("not_approved", 0, 0),
        ("waiting", 0, 0),
        ("no_lines", 0, 0),
    ]
    assert run(approved_source, "monday") == [
        ("not_approved", 0, 0),
        ("resent", 1, 5),
        ("no_lines", 0, 0),
    ]
    initial_files = list_files_recursively(tmp_path)
    for conflicting_options in ({"order_ids": [1, 4]}, {"route_carriers": True}):
        with pytest.raises(InputError, match="new name"):
            run(approved_source, "monday", **conflicting_options)
    with pytest.raises(ValueError, match="cannot name"):
        run(approved_source, "../monday")
    assert run(approved_source, "tuesday") == [
        ("resent", 1, 2),
        ("resent", 1, 5),
        ("no_lines", 0, 0),
    ]
    assert (
        list_files_recursively(tmp_path)
        - list_files_recursively(tmp_path / "resend-tuesday")
        == initial_files
    )


def test_corrections_resend_entire_order_on_any_change(spark, shop, tmp_path):
    microsecond_timestamp = "2018-03-01 10:00:00.000001"
    original_source = shop(
        web_orders=[
            *map(order, (1, 2, 4, 5, 6, 7, 8)),
            order(3, update_date=microsecond_timestamp[:19]),
        ],
        cart_items=[
            *(make_cart_item(n, order_id=n, quantity=1) for n in range(1, 9)),
            make_cart_item(11),
            make_cart_item(12),
            make_cart_item(16, order_id=6),
        ],
    )
    updated_source = shop(
        web_orders=[
            *map(order, (1, 5, 6, 7)),
            order(2, addresses=[HOME] * 3),
            order(3, update_date=microsecond_timestamp),
            order(4, comments=""),
            order(8, order_status="D"),
        ],
        cart_items=[
            *(
                make_cart_item(n, order_id=n, quantity=1 + (n == 1))
                for n in range(1, 9)
            ),
            make_cart_item(11),
            make_cart_item(13),
            make_cart_item(16, order_id=7),
        ],
    )
    run = partial(
        corrections.send_corrections, spark, output=tmp_path, file_format="csv"
    )
    assert values(run(original_source, run="first"), "action") == ["added"] * 11
    assert sorted(collect_tuples(run(updated_source, run="second"))) == [
        (1, 1, "changed", 2, 1),
        (1, 11, "unchanged", None, None),
        (1, 12, "withdrawn", None, None),
        (1, 13, "added", None, None),
        (2, 2, "changed", 1, 1),
        (3, 3, "changed", 1, 1),
        (4, 4, "changed", 1, 1),
        (6, 6, "unchanged", 1, 1),
        (7, 7, "unchanged", 1, 1),
        (7, 16, "changed", None, None),
        (8, 8, "withdrawn", None, 1),
    ]
    lines = spark.read.csv(f"{tmp_path}/00000002-second/lines", header=True)
    assert lines.columns == feed.FEED_COLUMNS and lines.count() == 11
    assert (8, 8, "added", 1, None) in collect_tuples(
        run(original_source, run="undone")
    )


def test_interrupted_correction_recovers_without_data_loss_or_duplicates(
    spark, shop, tmp_path, monkeypatch
):
    def run(run_name: str, quantity: int, **options) -> list[tuple]:
        source = shop(cart_items=[make_cart_item(1, quantity=quantity)])
        return collect_tuples(
            corrections.send_corrections(
                spark, source, run=run_name, output=tmp_path, **options
            )
        )

    inject_failure(monkeypatch, Outbox, "seal")
    with pytest.raises(Stopped):
        run("a", 9)
    assert run("a", 1, pack_only=True) == [] == Outbox(spark, tmp_path).delivered()
    assert run("a", 2) == run("a", 3) == [(1, 1, "added", 1, None)]
    initial_files = list_files_recursively(tmp_path / "00000001-a")

    run("overtaken", 2, pack_only=True)
    assert run("b", 3) == [(1, 1, "changed", 3, 1)]
    assert run("overtaken", 3) == []
    assert list_files_recursively(tmp_path / "00000001-a") == initial_files


def test_line_fans_out_per_segment_and_category(spark, shop):
    segments = [
        {"scfid": 1, "prodcat": "C"},
        {"scfid": 2, "prodcat": "C"},
        {"scfid": 3, "prodcat": "other"},
        None,
    ]
    source = shop(
        cart_items=[make_cart_item(1, product_category="C", segments=segments)],
        products=[{"product_number": 1, "category_ids": [1, 2, 99]}],
        more_codes=[
            make_top_level_category(1, "BASE"),
            make_top_level_category(2, "WALL"),
        ],
    )
    rows = collect_tuples(
        feed.approved_order_lines(spark, source), "scfid", "category_code"
    )
    assert sorted(rows) == [(1, "BASE"), (1, "WALL"), (2, "BASE"), (2, "WALL")]


def test_item_sequence_falls_back_to_category_then_default(spark, shop):
    sequences = [
        make_code(
            "item_sequence",
            n,
            build_warehouse="W1",
            sequence_type="WO",
            sequence_value=value,
            sequence_number=n,
        )
        for n, value in [(10, "BS item numbers"), (20, "BASE"), (30, "all other items")]
    ]
    product_codes = ["BS1234", "BS123", None]
    source = shop(
        cart_items=[make_cart_item(n, product_number=n) for n in range(3)],
        products=[
            {"product_number": n, "product_code": code, "category_ids": [1]}
            for n, code in enumerate(product_codes)
        ],
        more_codes=[make_top_level_category(1, "BASE"), *sequences],
    )
    rows = collect_tuples(
        feed.approved_order_lines(spark, source), "cart_item_id", "item_sequence"
    )
    assert sorted(rows) == [(0, 10), (1, 20), (2, 30)]


def test_feed_comment_and_routing_rules_are_opt_in(spark, shop):
    source = shop(
        cart_items=[
            make_cart_item(1, order_sort=1000),
            make_cart_item(2, order_sort=1001),
            make_cart_item(3, order_sort=0, product_number=2),
        ],
        products=[
            {"product_number": 1},
            {"product_number": 2, "product_code": "SV0900"},
        ],
        more_codes=[
            make_code(
                "shipping_service",
                1,
                service_code="GND",
                residential_service_code="HOME",
            ),
            make_code(
                "carrier_route",
                1,
                build_warehouse="W1",
                service_code="GND",
                carrier_id=2,
            ),
        ],
    )
    columns = [
        "cart_item_id",
        "build_comments",
        "shipping_service_code",
        "shipping_carrier_id",
    ]
    default_feed = feed.approved_order_lines(spark, source)
    assert sorted(collect_tuples(default_feed, *columns)) == [
        (n, "note", "OPT", 1) for n in (1, 2, 3)
    ]
    feed_with_rules = feed.approved_order_lines(
        spark, source, comments_on_main_lines=True, route_carriers=True
    )
    assert feed_with_rules.columns == feed.FEED_COLUMNS
    assert sorted(collect_tuples(feed_with_rules, *columns)) == [
        (1, "note", "HOME", 2),
        (2, None, "HOME", 2),
        (3, None, "HOME", 2),
    ]


def test_selects_orders_to_resend_by_id_or_update_date(spark, awkward, whole_feed):
    rows = whole_feed[1].to_pylist()
    order_ids = sorted({row["order_id"] for row in rows})[1:3]
    requested_rows = [row for row in rows if row["order_id"] in order_ids]
    updated_rows = [
        row
        for row in rows
        if row["update_date"] and row["update_date"] >= datetime(2018, 3, 20, 12)
    ]
    for options, expected in (
        ({"order_ids": order_ids}, requested_rows),
        ({}, updated_rows),
    ):
        actual = collect_multiset(
            feed.approved_lines_for_orders(spark, awkward, **options)
        )
        assert 0 < actual.total() < len(rows) and actual == Counter(
            tuple(row.values()) for row in expected
        )


def test_every_approved_line_is_in_either_feed_or_exceptions(
    spark, awkward, whole_feed
):
    feed_ids = set(values(whole_feed[1], "cart_item_id"))
    exception_ids = values(
        eligibility.approved_order_exceptions(spark, awkward), "cart_item_id"
    )
    approved_lines = run_duckdb(
        awkward,
        "SELECT cart_item_id FROM cart_items JOIN web_orders USING (order_id)"
        " WHERE order_status = 'AO' AND cart_item_status IS DISTINCT FROM 'D'",
    )
    assert sorted([*feed_ids, *exception_ids]) == sorted(
        values(approved_lines, "cart_item_id")
    )


def test_batch_exports_first_sorted_feed_rows_with_all_columns(
    spark, awkward, whole_feed, tmp_path
):
    keys = sorted(
        collect_tuples(whole_feed[1], *transfer.BATCH_SORT_COLUMNS),
        key=lambda row: [(v is not None, v) for v in row],
    )
    assert (
        collect_tuples(
            transfer.approved_order_batch(
                spark, awkward, batch_size=25, output=tmp_path
            )
        )
        == keys[:25]
    )
    exported_rows = collect_multiset(Export(spark, tmp_path).read())
    assert exported_rows.total() == 25 and exported_rows <= collect_multiset(
        whole_feed[1]
    )


def test_transfer_fails_control_total_check_on_unexpected_rows(
    spark, awkward, tmp_path
):
    transfer.transfer_approved_orders(spark, awkward, output=tmp_path, parts=2)
    delivered_file = next(tmp_path.glob("part=0/*.parquet"))
    (tmp_path / "part=1" / "stray.parquet").write_bytes(delivered_file.read_bytes())
    with pytest.raises(ControlTotalError):
        transfer.transfer_approved_orders(spark, awkward, output=tmp_path)


def test_instructions_are_sorted_and_not_truncated(spark, tables):
    steps = [
        (None, "last"),
        (2, "é"),
        (2, "z"),
        (1, ""),
        (3, None),
        (2, "z"),
        (10, "x" * 20_000),
    ]
    source = tables(
        cart_items=[
            make_cart_item(
                1,
                instructions=[
                    None,
                    *[{"seq": seq, "text": text} for seq, text in steps],
                ],
            ),
            make_cart_item(2, instructions=[{"seq": 1}]),
            make_cart_item(3, instructions=[{"text": ""}]),
        ]
    )
    texts = dict(collect_tuples(instructions.configuration_instructions(spark, source)))
    assert texts == {1: f"; z; z; é; {'x' * 20_000}; last", 2: None, 3: ""}


def test_lineup_excludes_components(spark, shop):
    item_attributes = [(1, None), (1, "WO"), (None, None), (None, "")]
    items = [
        make_cart_item(n, quantity=n, system_number=s, work_order_type=w)
        for n, (s, w) in enumerate(item_attributes)
    ]
    source = shop(cart_items=items)
    lineup = logistics.lineup_item_types(spark, source, order_numbers=[11, 12])
    assert dict(collect_tuples(lineup, "quantity", "item_types")) == {
        1: "parentline",
        2: "accessory",
        3: "other",
    }
    assert logistics.order_cart_items(spark, source, order_numbers=[12]).isEmpty()
    assert logistics.order_cart_items(spark, source, order_numbers=[]).isEmpty()


def test_order_counts_as_shipped_when_last_line_ships(spark, tables):
    shipments = [
        (1, "2018-03-05 17:00"),
        (2, "2018-03-01"),
        (2, "2018-03-08"),
        (3, "2018-03-01"),
        (3, None),
    ]
    base_line = {
        "line_number": 1,
        "branch": 5,
        "item": "W-B12",
        "promise_date": "2018-03-05",
    }
    rows = [
        {**base_line, "order_number": order_number, "ship_date": day}
        for order_number, day in shipments
    ]
    source = tables(
        sales_details=[*rows, {**base_line, "order_number": 1, "item": "SV0252"}]
    )
    assert collect_tuples(logistics.shipping_punctuality(spark, source)) == [
        (2018, 3, 5, 3, 1, 1, 1, 3.0)
    ]


def test_label_orders_respect_lookback_window(spark, tables):
    update_dates = ["2018-01-07 23:59", "2018-01-08", "2018-01-10"]
    orders = [
        {"order_id": n, "order_status": "OO", "update_date": updated_at}
        for n, updated_at in enumerate(update_dates)
    ]
    source = tables(web_orders=orders)
    assert sorted(
        values(labels.label_orders(spark, source, now="2018-01-10", days=2), "order_id")
    ) == [1, 2]
    assert values(
        labels.orders_updated_since(spark, source, now="2018-01-10"), "order_id"
    ) == [2]
