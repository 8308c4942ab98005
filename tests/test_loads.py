from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ordermill import Locations
from ordermill.plans.loads import daily_run, extracts, sales_star
from ordermill.plans.loads.customer_summary import (
    _aggregate_erp_sales,
    customer_summary_load,
)
from ordermill.plans.loads.ledger_merge import merge_ledger_load
from ordermill.plans.loads.lifecycle import order_lifecycle_load
from ordermill.plans.loads.order_copy import merge_order_changes
from ordermill.plans.loads.order_export import load_order_export
from ordermill.plans.loads.visibility import (
    append_grants,
    publish_access_list,
    visible_order_totals,
)
from ordermill.sources.export import Export
from ordermill.sources.formats import ControlTotalError
from ordermill.sources.stored import StoredTable
from ordermill.sources.tables import InputError, read_table
from tests.support import (
    Stopped,
    assert_matches_sql,
    list_files_recursively,
    create_df,
    get_physical_plan,
    inject_failure,
    collect_tuples,
    values,
)


def make_order_line(number: int, **columns) -> dict:
    return {
        "order_number": 1,
        "line_number": number,
        "order_date": "2018-01-01",
        "sales": 100,
        **columns,
    }


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_extract_overwrites_previous_output_in_each_format(
    spark, typical, awkward, tmp_path, file_format
):
    extracts.sold_order_extract(
        spark, typical, output=tmp_path, file_format=file_format
    )
    extracts.sold_order_extract(
        spark, awkward, output=tmp_path, file_format=file_format
    )
    assert_matches_sql(
        Export(spark, tmp_path).read(), extracts.sold_order_extract, awkward
    )


def test_monthly_fact_reload_overwrites_only_target_partition(spark, tables, tmp_path):
    days = ["2017-12-31", "2018-02-01", "2018-03-01", None]
    initial_source = tables(
        sales_details=[
            make_order_line(n, effective_date=day) for n, day in enumerate(days)
        ]
    )
    updated_source = tables(
        sales_details=[
            make_order_line(n + 10, effective_date=day)
            for n, day in enumerate(days[:2])
        ]
    )
    sales_star.sales_star_load(spark, initial_source, output=tmp_path)
    february_files = sales_star.read_sales_month(
        StoredTable(spark, tmp_path), 2018, 2
    ).inputFiles()
    sales_star.sales_star_load(spark, updated_source, month=(2018, 1), output=tmp_path)
    facts_df = sales_star.sales_star_load(
        spark, updated_source, month=(2018, 3), output=tmp_path
    )
    assert sorted(values(facts_df, "line_number")) == [1, 3, 10]
    assert values(
        sales_star.read_sales_month(StoredTable(spark, tmp_path), 2018, 1),
        "line_number",
    ) == [10]
    assert len(february_files) == 1 and february_files[0] in facts_df.inputFiles()


def test_fact_table_with_missing_rows_is_not_published(
    spark, tables, tmp_path, monkeypatch
):
    original_sales_facts = sales_star.sales_facts
    monkeypatch.setattr(
        sales_star,
        "sales_facts",
        lambda *args: original_sales_facts(*args).filter("line_number > 1"),
    )
    with pytest.raises(ControlTotalError):
        sales_star.sales_star_load(
            spark,
            tables(sales_details=[make_order_line(1), make_order_line(2)]),
            output=tmp_path,
        )
    assert not StoredTable(spark, tmp_path).exists


def test_invalid_export_records_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic records; those from 3 onward are intentionally invalid.
    (tmp_path / "export.csv").write_text(
        "order_id,order_status,order_total,comments,create_day\n"
        '1, ao ,10.5,"two\\nlines, ""quoted"" \\\\",3/1/2018\n'
        '2,,0,"",#2018-03-01 00:00:00#\r\n'
        "3,OO,,,2018-02-30\n"
        '4,OO,,,"2018-3-1"\r\n'
        "5,OO,ten,,2018-03-01\n"
        "6,OO,1,too,many,2018-03-01\n"
        ",OO,1,no id,2018-03-01\n"
    )
    outcomes_df = load_order_export(
        spark, tmp_path / "export.csv", output=tmp_path / "out"
    )
    assert dict(collect_tuples(outcomes_df, "order_id", "outcome")) == {
        1: "loaded",
        2: "loaded",
        3: "bad_date",
        4: "no_total",
        5: "malformed",
        6: "malformed",
        None: "malformed",
    }
    assert sorted(
        collect_tuples(StoredTable(spark, tmp_path / "out/orders").read())
    ) == [
        (1, date(2018, 3, 1), "AO", Decimal("10.5"), 'two\nlines, "quoted" \\'),
        (2, date(2018, 3, 1), None, 0, ""),
    ]
    quarantine_df = StoredTable(spark, tmp_path / "out/quarantine").read()
    raw_by_order = {
        order: fields
        for order, *fields in collect_tuples(
            quarantine_df, "order_id", "raw_day", "raw_record"
        )
    }
    assert raw_by_order[3][0] == "2018-02-30" and "5,OO,ten" in raw_by_order[5][1]


@pytest.mark.parametrize(
    ("notes", "malformed"),
    [
        ({2: 'a 12" door'}, []),
        ({2: 'a 12" door', 99: 'a 12" door'}, []),
        ({2: '"never closed'}, [2]),
    ],
    ids=["one inch mark", "two inch marks", "unclosed quote"],
)
def test_unbalanced_quote_does_not_corrupt_other_records(
    spark, tmp_path, notes, malformed
):
    # Synthetic records with intentionally invalid quoting.
    records = [f"{n},OO,1,{notes.get(n, 'plain')},2018-03-01\n" for n in range(100)]
    (tmp_path / "export.csv").write_text(
        "order_id,order_status,order_total,comments,create_day\n" + "".join(records)
    )
    actual_rows = sorted(
        collect_tuples(
            load_order_export(spark, tmp_path), "order_id", "outcome", "comments"
        )
    )
    assert [row[:2] for row in actual_rows] == [
        (n, "malformed" if n in malformed else "loaded") for n in range(100)
    ]
    assert all(
        comments == notes.get(n, "plain")
        for n, outcome, comments in actual_rows
        if outcome == "loaded"
    )


def test_export_without_header_fails_control_total_and_is_not_published(
    spark, tmp_path
):
    (tmp_path / "export.csv").write_text("1,OO,1,,2018-03-01\n\n2,OO,1,,2018-03-01\n")
    with pytest.raises(ControlTotalError, match="has 2 records, but 1 were loaded"):
        load_order_export(spark, tmp_path / "export.csv", output=tmp_path / "out")
    assert not StoredTable(spark, tmp_path / "out/orders").exists


@pytest.mark.parametrize("order_id", ["id", "xxhash64(id)"])
def test_upsert_rewrites_same_row_count_regardless_of_table_size(
    spark, tmp_path, order_id
):
    for order_count in (500, 5_000):
        output_dir = tmp_path / str(order_count)
        initial_df = spark.range(order_count).selectExpr(
            f"{order_id} AS order_id", "1 AS version"
        )
        initial_files = set(
            merge_order_changes(
                spark, initial_df, output=output_dir, rows_per_slice=100
            ).inputFiles()
        )
        changes_df = spark.range(250, 251).selectExpr(
            f"{order_id} AS order_id", "2 AS version"
        )
        merged_df = merge_order_changes(spark, changes_df, output=output_dir)
        assert (
            spark.read.parquet(*set(merged_df.inputFiles()) - initial_files).count()
            == 50
        )
        assert sorted(values(merged_df, "version")) == [1] * (order_count - 1) + [2]


@pytest.mark.parametrize("arrivals", [(0, 1, 0), (1, 1, 0)])
def test_upsert_keeps_highest_version_regardless_of_batch_order(
    spark, tmp_path, arrivals
):
    batches = [
        [(1, 1, "O"), (1, 2, "AO"), (-(2**40), 5, "CL")],
        [(1, 3, None), (-(2**40), 4, "OO"), (2, 1, "O")],
    ]
    for batch_index in arrivals:
        changes_df = create_df(
            spark,
            "order_id long, version int, order_status string",
            batches[batch_index],
        )
        merged_df = merge_order_changes(
            spark, changes_df, output=tmp_path, rows_per_slice=1 + batch_index
        )
    assert sorted(collect_tuples(merged_df)) == [
        (-(2**40), 5, "CL"),
        (1, 3, None),
        (2, 1, "O"),
    ]


def test_interrupted_merge_preserves_existing_orders(spark, tmp_path, monkeypatch):
    merge_order_changes(
        spark, create_df(spark, "order_id long, version int", [(1, 1)]), output=tmp_path
    )
    inject_failure(monkeypatch, StoredTable, "draft", after=True)
    with pytest.raises(Stopped):
        merge_order_changes(
            spark,
            create_df(spark, "order_id long, version int", [(1, 2)]),
            output=tmp_path,
        )
    assert collect_tuples(StoredTable(spark, tmp_path).read()) == [(1, 1)]


def test_ledger_merge_appends_missing_entries_and_matches_full_rebuild(
    spark, tables, tmp_path, monkeypatch
):
    def run_load(number: int, *lines: dict) -> list[tuple]:
        ledger_df = merge_ledger_load(
            spark, tables(sales_details=list(lines)), load=number, output=tmp_path
        )
        return sorted(collect_tuples(ledger_df, "line_number", "sales", "first_load"))

    assert run_load(1, make_order_line(1), make_order_line(1), make_order_line(2)) == [
        (1, 100, 1),
        (2, 100, 1),
    ]
    initial_files = set(StoredTable(spark, tmp_path).read().inputFiles())

    second_batch = [
        make_order_line(1),
        make_order_line(2, cancel_date="2018-02-01"),
        make_order_line(3, order_date=None),
    ]
    inject_failure(monkeypatch, StoredTable, "publish")
    with pytest.raises(Stopped):
        run_load(2, *second_batch)
    assert run_load(2, *second_batch) == [
        (1, 100, 1),
        (2, -100, 2),
        (2, 100, 1),
        (3, 100, 2),
    ]
    assert initial_files < set(StoredTable(spark, tmp_path).read().inputFiles())

    files_before_rerun = list_files_recursively(tmp_path)
    run_load(2, *second_batch)
    assert list_files_recursively(tmp_path) == files_before_rerun
    assert run_load(3, make_order_line(1, sales=90), second_batch[1]) == [
        (1, 90, 3),
        (2, -100, 2),
        (2, 100, 1),
    ]


def test_grants_are_appended_by_column_name_without_validation(spark, tables, tmp_path):
    # The employee IDs are synthetic.
    existing_grant = {
        "kind": "visibility",
        "erp_user": "OLD1",
        "account_manager": 1,
        "visibility_type": "all",
    }
    source = tables(setup_codes=[{**existing_grant, "code_number": 1}])
    append_grants(spark, source, grants=[("OLD1", 1, "all")], output=tmp_path)
    reordered_df = create_df(
        spark,
        "visibility_type string, erp_user string, account_manager int",
        [("own", "NEW1", 2)],
    )
    grants_df = append_grants(spark, source, grants=reordered_df, output=tmp_path)
    assert sorted(collect_tuples(grants_df)) == [
        ("NEW1", 2, "own"),
        ("OLD1", 1, "all"),
        ("OLD1", 1, "all"),
    ]


def test_appended_grant_updates_totals_and_access_list(spark, tables, tmp_path):
    # The employee IDs are synthetic.
    grant_rows = [
        ("OLD1", 1, "all"),
        ("OLD1", 1, "all"),
        ("OLD1", 2, "own"),
        ("OLD2", None, "all"),
        (None, 1, "all"),
    ]
    columns = ["erp_user", "account_manager", "visibility_type"]
    source = tables(
        setup_codes=[
            {"kind": "visibility", "code_number": n, **dict(zip(columns, row))}
            for n, row in enumerate(grant_rows)
        ],
        customer_accounts=[
            {"customer_number": n, "account_manager": m}
            for n, m in enumerate([1, 2, 1, None], 1)
        ],
        sold_orders=[
            {"sold_order_id": 10 * n, "customer_number": n, "total_price": n}
            for n in (1, 2, 4)
        ],
    )
    grants_dir = tmp_path / "grants"
    output_dir = tmp_path / "list"
    assert sorted(collect_tuples(visible_order_totals(spark, source))) == [
        ("OLD1", 2, 1, 1),
        ("OLD2", 0, 0, 0),
    ]
    assert collect_tuples(publish_access_list(spark, source, output=output_dir)) == [
        ("OLD1", 10, 1, 1, None, 1, 1)
    ]
    with pytest.raises(InputError, match="no grants"):
        visible_order_totals(spark, source, grant_table=grants_dir)

    append_grants(spark, source, grants=[("OLD1", 2, "all")], output=grants_dir)
    assert min(
        collect_tuples(visible_order_totals(spark, source, grant_table=grants_dir))
    ) == ("OLD1", 3, 2, 3)
    access_df = publish_access_list(
        spark, source, grant_table=grants_dir, output=output_dir
    )
    assert sorted(collect_tuples(access_df, "sold_order_id", "first_run")) == [
        (10, 1),
        (20, 2),
    ]


def test_order_reaches_stage_when_all_non_cancelled_lines_do(spark, tables):
    delivered = {
        "ship_date": "2018-01-05",
        "invoice_date": "2018-01-06",
        "delivery_date": "2018-01-09 01:00",
    }
    cancelled = {"cancel_date": "2018-01-02"}
    lines = [
        (1, delivered),
        (1, cancelled),
        (2, delivered),
        (2, {"ship_date": "2018-01-07"}),
        (3, cancelled),
        (4, {}),
    ]
    source = tables(
        web_orders=[
            {"order_id": n, "quote_id": 7, "create_date": "2018-01-01 23:00"}
            for n in range(1, 6)
        ],
        quote_headers=[
            {"order_id": 7, "quote_type": str(day), "create_date": f"2017-12-0{day}"}
            for day in (2, 1)
        ],
        sales_details=[
            make_order_line(1, web_order_number=order, **columns)
            for order, columns in lines
        ],
    )
    lifecycle_df = order_lifecycle_load(spark, source)
    assert set(values(lifecycle_df, "quoted_at")) == {datetime(2017, 12, 1)}
    assert sorted(
        collect_tuples(
            lifecycle_df, "order_id", "stage", "shipped_at", "days_to_deliver"
        )
    ) == [
        (1, "delivered", datetime(2018, 1, 5), 8),
        (2, "shipped", datetime(2018, 1, 7), None),
        (3, "cancelled", None, None),
        (4, "open", None, None),
        (5, "not_booked", None, None),
    ]


def test_daily_run_writes_nothing_when_input_schema_is_invalid(
    spark, awkward, tmp_path
):
    samples_df = read_table(spark, awkward, "sample_orders").drop("email")
    with pytest.raises(InputError, match="sample_orders.email is missing"):
        daily_run.daily_report_run(
            spark,
            Locations(awkward, tables={"sample_orders": samples_df}),
            output=tmp_path,
        )
    assert not list_files_recursively(tmp_path)


def test_customer_summary_splits_sales_into_52_week_windows_and_overwrites_on_rerun(
    spark, tables, tmp_path
):
    def sold(
        customer: int, order: int, order_date: str, sales: int | None, **columns
    ) -> dict:
        key = {"customer_number": customer, "order_number": order, "line_number": 1}
        return {**key, "order_date": order_date, "sales": sales, **columns}

    erp_source = tables(
        sales_details=[
            *[sold(1, 10, "2018-03-20 23:59", 1)] * 2,
            sold(1, 11, "2018-03-21", 2),
            sold(1, 12, "2017-03-22", -4),
            sold(1, 12, "2017-03-21 23:59", 8),
            sold(1, 13, "2016-03-23", 16),
            sold(1, 14, "2016-03-22", 32),
            sold(2, 20, "2017-03-22", None),
            sold(3, 30, "2017-03-21", 5),
            sold(4, 40, "2018-01-01", 5, cancel_date="2018-01-02"),
        ]
    )
    web_source = tables(
        customer_accounts=[{"customer_number": number} for number in (1, 2, 3, 4)],
        quote_headers=[
            {
                "order_id": 1,
                "quote_type": quote_type,
                "customer_number": 4,
                "create_date": "2018-01-01",
            }
            for quote_type in "AB"
        ],
        sold_orders=[
            {"sold_order_id": n, "customer_number": 4, "create_date": day}
            for n, day in enumerate(["2018-01-01", None])
        ],
    )
    summary_df = customer_summary_load(
        spark, Locations(web_source, erp_source), output=tmp_path
    )
    assert sorted(
        collect_tuples(summary_df.drop("customer_type", "account_manager"))
    ) == [
        (1, 0, 0, 4, date(2016, 3, 22), date(2018, 3, 20), 53, -3, 24, "active"),
        (2, 0, 0, 1, date(2017, 3, 22), date(2017, 3, 22), 0, 0, 0, "new"),
        (3, 0, 0, 1, date(2017, 3, 21), date(2017, 3, 21), 5, 0, 5, "lapsed"),
        (4, 1, 1, 0, None, None, 0, 0, 0, "no_orders"),
    ]
    customer_summary_load(
        spark, Locations(web_source, erp_source), today="2018-03-22", output=tmp_path
    )
    assert values(Export(spark, tmp_path).read().sort("customer_number"), "standing")[
        :2
    ] == ["active", "lapsed"]


def test_erp_sales_aggregation_shuffles_lines_once_then_only_totals(spark, typical):
    plan = get_physical_plan(
        _aggregate_erp_sales(spark, typical, date(2018, 3, 21), timedelta(weeks=52))
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (2, 1)


@pytest.mark.parametrize(("hot_order", "hot_lines"), [(1, 0), (1, 300), (None, 300)])
def test_customer_summary_matches_sql_with_duplicates_nulls_and_skew(
    spark, tables, hot_order, hot_lines
):
    edge_case_lines = [
        make_order_line(
            number,
            customer_number=customer,
            order_number=order,
            order_date=order_date,
            sales=sales,
        )
        for customer in (1, 2, 9, None)
        for order in (1, 2, 3, None)
        for number in (1, None)
        for order_date in ("2017-01-01", "2018-01-01", None)
        for sales in (5, None)
    ]
    skewed_lines = [
        make_order_line(n % 100, customer_number=customer, order_number=hot_order)
        for customer in (1, 3)
        for n in range(hot_lines)
    ]
    source = tables(
        sales_details=[*edge_case_lines, *edge_case_lines, *skewed_lines],
        customer_accounts=[
            {"customer_number": number} for number in (1, 2, 3, 4, None)
        ],
    )
    assert (
        assert_matches_sql(
            customer_summary_load(spark, source), customer_summary_load, source
        )
        == 5
    )
