from datetime import date, datetime

from ordermill.plans.bookings import ledger, periods, replacements
from ordermill.sources.stored import StoredTable
from ordermill.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    get_physical_plan,
    measure_shuffle,
    collect_tuples,
)


def make_order_line(number: int, **overrides) -> dict:
    defaults = {
        "order_number": 1,
        "branch": 5,
        "order_date": "2018-01-01",
        "sales": 100,
        "unit_volume": 2,
    }
    return {**defaults, "line_number": number, **overrides}


def test_later_cancellation_creates_reversal_entry(spark, tables, tmp_path):
    source = tables(
        sales_details=[
            make_order_line(1),
            make_order_line(1, serial_number="sent again"),
            make_order_line(2, cancel_date="2018-01-01"),
            make_order_line(3, cancel_date="2018-01-05"),
            make_order_line(4, cancel_date="2018-01-05", order_date=None),
        ]
    )
    ledger.booked_order_ledger(
        spark, tables(sales_details=[make_order_line(9)]), output=tmp_path
    )
    ledger.booked_order_ledger(spark, source, output=tmp_path)
    assert sorted(
        collect_tuples(
            StoredTable(spark, tmp_path).read(),
            "line_number",
            "order_date",
            "sales",
            "unit_volume",
        )
    ) == [
        (1, datetime(2018, 1, 1), 100, 2),
        (3, datetime(2018, 1, 1), 100, 2),
        (3, datetime(2018, 1, 5), -100, 2),
    ]


def test_entries_are_deduplicated_on_all_ledger_columns(spark, tables):
    source = tables(
        sales_details=[
            *[make_order_line(1, order_number=None, order_date=None, sales=None)] * 2,
            *[
                make_order_line(2, item=item)
                for item in ("a", "A", "a ", "", None, None)
            ],
            make_order_line(3, cancel_date="2018-01-05"),
            make_order_line(3),
            make_order_line(3, order_date="2018-01-05", sales=-100),
        ]
    )
    entries_df = ledger.build_full_ledger(spark, source)
    assert entries_df.columns == ledger.LEDGER_COLUMNS
    assert sorted(ledger.SHUFFLED_COLUMNS) == sorted(ledger.LEDGER_COLUMNS)
    assert collect_multiset(
        entries_df, "line_number", "item", "sales"
    ) == dict.fromkeys(
        [
            (1, None, None),
            *[(2, item, 100) for item in ("a", "A", "a ", "", None)],
            (3, None, 100),
            (3, None, -100),
        ],
        1,
    )


def test_ledger_shuffles_fewer_bytes_than_plain_distinct(spark, typical):
    entries_df = ledger.build_ledger_entries(
        read_table(spark, typical, "sales_details")
    )
    baseline_df = (
        entries_df.withColumn("order_date", entries_df.entry_date)
        .select(ledger.LEDGER_COLUMNS)
        .distinct()
    )
    shuffle_bytes = measure_shuffle(
        ledger.build_full_ledger(spark, typical), "shuffleBytesWritten"
    )
    assert 0 < shuffle_bytes < 0.9 * measure_shuffle(baseline_df, "shuffleBytesWritten")


def test_lines_are_deduplicated_before_shuffle(spark, tables):
    assert (
        measure_shuffle(
            ledger.build_full_ledger(
                spark, tables(sales_details=[make_order_line(1)] * 100)
            ),
            "shuffleRecordsWritten",
        )
        == 1
    )


def test_entries_are_shuffled_by_order_and_sorted_once(spark, typical):
    entries_df = ledger.build_ledger_entries(
        read_table(spark, typical, "sales_details")
    )
    baseline_df = (
        entries_df.withColumn("order_date", entries_df.entry_date)
        .groupBy(ledger.SHUFFLED_COLUMNS)
        .count()
    )
    sorted_df = ledger.build_full_ledger(spark, typical).sortWithinPartitions(
        "order_date", "order_number"
    )
    assert get_physical_plan(sorted_df).count("Sort [") == 1
    assert "Aggregate" not in get_physical_plan(sorted_df)
    assert measure_shuffle(sorted_df, "shuffleBytesWritten") < 0.8 * measure_shuffle(
        baseline_df.drop("count"), "shuffleBytesWritten"
    )


def test_ledger_matches_sql_for_large_orders_and_heavily_duplicated_lines(
    spark, tables
):
    edge_case_lines = [
        make_order_line(
            1,
            order_number=order,
            order_date=order_date,
            item=item,
            cancel_date=cancel_date,
        )
        for order in (1, 2, 3, None)
        for order_date in ("2018-01-01", None)
        for item in ("a", "", None)
        for cancel_date in ("2018-01-01", "2018-01-05", None)
    ]
    large_order_lines = [
        make_order_line(number % 150, cancel_date="2018-01-05") for number in range(200)
    ]
    source = tables(
        sales_details=[
            *edge_case_lines,
            *edge_case_lines,
            *large_order_lines,
            *[make_order_line(1, order_number=None, order_date=None)] * 200,
        ]
    )
    assert_matches_sql(
        ledger.booked_order_ledger(spark, source), ledger.booked_order_ledger, source
    )


def test_line_stays_in_backlog_until_ship_or_cancel_date(spark, tables):
    source = tables(
        sales_details=[
            make_order_line(1, order_date="2010-01-01", sales=None),
            make_order_line(
                2,
                order_date="2018-01-01 23:00",
                ship_date="2018-01-09",
                cancel_date="2018-01-03 01:00",
            ),
            make_order_line(3, branch=6, ship_date="2017-12-25"),
        ]
    )
    backlog = {
        (day, branch): metrics
        for day, branch, *metrics in collect_tuples(
            periods.daily_open_backlog(spark, source)
        )
    }
    days = [
        date(2015, 1, 4),
        date(2017, 12, 31),
        date(2018, 1, 1),
        date(2018, 1, 2),
        date(2018, 1, 3),
    ]
    assert [backlog[day, 5] for day in days] == [
        [1, 0],
        [1, 0],
        [2, 100],
        [2, 100],
        [1, 0],
    ]
    assert [metrics for (_, branch), metrics in backlog.items() if branch == 6] == [
        [0, 0]
    ] * 1456


def test_month_to_date_orders_are_net_of_cancellations(spark, tables):
    source = tables(
        sales_details=[
            make_order_line(1, order_date="2017-12-01", cancel_date="2018-01-02 23:59"),
            make_order_line(
                2, order_date="2017-12-31", ship_date="2018-01-02", sales=30
            ),
            make_order_line(3, order_date="2018-01-03"),
            make_order_line(4, order_date="2017-01-03", sales=7),
        ]
    )
    report_df = periods.mtd_erp_orders_and_shipments(spark, source, today="2018-01-03")
    assert sorted(collect_tuples(report_df)) == [
        ("last_year", 5, 7, 0),
        ("this_year", 5, -70, 30),
    ]


def test_replacement_chains_resolve_to_root_order_unless_cyclic(spark, tables):
    edges = [(1, None), (2, 1), (3, 2), (3, 4), (4, 99), (5, 5), (6, 5)]
    rows = [
        make_order_line(1, order_number=order, original_order_number=original, cost=10)
        for order, original in edges
    ]
    source = tables(
        sales_details=[*rows, make_order_line(2, cost=500, cancel_date="2018-02-01")]
    )
    assert sorted(
        collect_tuples(replacements.replacement_order_chains(spark, source))
    ) == [
        (1, 1, 0, 3, 30),
        (2, 1, 1, 3, 30),
        (3, 1, 2, 3, 30),
        (4, 4, 0, 1, 10),
        (5, None, None, None, None),
        (6, None, None, None, None),
    ]
