import inspect
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from ordermill.cli import build_parser, main
from ordermill.jobs import JOBS
from ordermill.sources.stored import StoredTable
from ordermill.views import create_views
from tests.support import (
    assert_matches_sql,
    list_files_recursively,
    collect_tuples,
    values,
)


@pytest.mark.parametrize("name", JOBS)
def test_help_includes_job_docstring(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert inspect.getdoc(JOBS[name]) in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "name", "expected"),
    [
        (["sold_orders_since", "--since", "3/1/2018"], "since", datetime(2018, 3, 1)),
        (
            ["open_logistics_lines", "--order-numbers", "1", "2"],
            "order_numbers",
            [1, 2],
        ),
        (["open_logistics_lines"], "order_numbers", None),
        (["approved_order_lines", "--route-carriers"], "route_carriers", True),
        (["sales_star_load", "--month", "2018,3"], "month", (2018, 3)),
        (["append_grants", "--grants", "NEW1,7,all"], "grants", [("NEW1", 7, "all")]),
    ],
)
def test_options_are_parsed_as_job_parameter_types(arguments, name, expected):
    assert (
        getattr(build_parser().parse_args([*arguments, "--source", "anywhere"]), name)
        == expected
    )


def test_invalid_date_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["sold_orders_since", "--source", "anywhere", "--since", "soon"])
    assert "--since" in capsys.readouterr().err


def test_daily_run_accepts_source_output_and_now_options(
    spark, awkward, tmp_path, capsys
):
    assert (
        main(
            [
                "daily_report_run",
                "--source",
                awkward,
                "--output",
                str(tmp_path),
                "--now",
                "3/14/2018 06:30",
            ]
        )
        == 0
    )
    assert "2018-03-14 06:30:00" in capsys.readouterr().out
    assert (tmp_path / "2018-03-14T063000" / "label_orders").is_dir()


def test_commands_default_to_current_time(spark, tables, tmp_path):
    update_dates = [datetime.now() - timedelta(hours=hours) for hours in (23, 25)]
    orders = [
        {"order_id": n, "order_status": "OO", "update_date": update_date}
        for n, update_date in enumerate(update_dates)
    ]
    source = tables(web_orders=orders)
    for command in (
        ["label_orders"],
        ["sql", "SELECT * FROM label_orders", "--views", "label_orders"],
    ):
        assert (
            main([*command, "--source", source, "--save", str(tmp_path / command[0])])
            == 0
        )
        assert values(spark.read.parquet(str(tmp_path / command[0])), "order_id") == [0]
    today = (
        build_parser()
        .parse_args(["invoiced_margin_statement", "--source", source])
        .today
    )
    assert datetime.now() - today < timedelta(minutes=1)


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("product_extract", "products"),
        ("transfer_approved_orders", "cart_items"),
        ("booked_order_ledger", "sales_details"),
        ("stream_booked_ledger", "sales_details"),
    ],
)
def test_command_writes_nothing_if_input_column_is_missing(
    spark, tables, tmp_path, capsys, command, table
):
    path = f"{tables()}/{table}.parquet"
    original_table = pq.read_table(path)
    pq.write_table(original_table.remove_column(1), path)
    assert (
        main([command, "--source", path.rpartition("/")[0], "--output", str(tmp_path)])
        == 1
    )
    assert (
        f"{table}.{original_table.column_names[1]} is missing"
        in capsys.readouterr().err
    )
    assert not list_files_recursively(tmp_path)


def test_save_option_writes_report_as_parquet(spark, awkward, tmp_path):
    options = ["--now", "2018-03-21 12:00", "--save", str(tmp_path / "labels")]
    assert main(["label_orders", "--source", awkward, *options]) == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "labels")), JOBS["label_orders"], awkward
    )


def test_check_command_reports_result_via_exit_code(spark, awkward, tmp_path, capsys):
    assert main(["check", "--source", awkward]) == 0
    assert main(["check", "--source", awkward, "--erp-source", str(tmp_path)]) == 1
    assert "sales_details cannot be read" in capsys.readouterr().err


def test_sql_joins_reports_to_tables_with_bound_parameters(spark, tables, tmp_path):
    source = tables(
        sold_orders=[{"sold_order_id": n, "user_id": n} for n in (1, 2)],
        site_users=[
            {"user_id": 1, "last_name": "Ash"},
            {"user_id": 2, "last_name": "O'Oak"},
        ],
    )
    query = "SELECT quote_id FROM user_orders JOIN site_users ON user_id = login_user_id WHERE last_name = :name"
    options = [
        "--views",
        "user_orders",
        "site_users",
        "--bind",
        "name",
        "O'Oak",
        "--save",
        str(tmp_path / "out"),
    ]
    assert main(["sql", query, "--source", source, *options]) == 0
    assert values(spark.read.parquet(str(tmp_path / "out")), "quote_id") == [2]
    with pytest.raises(ValueError, match="neither"):
        create_views(spark, source, ["unknown"])


def test_array_columns_are_exploded_into_separate_views(spark, tables):
    source = tables(
        products=[{"product_number": 1, "category_ids": [7, None, 7]}],
        cart_items=[
            {"cart_item_id": 2, "instructions": [{"seq": 1, "text": "glue"}, None]}
        ],
    )
    create_views(spark, source)
    assert collect_tuples(
        spark.table("product_categories"), "product_number", "category_id"
    ) == [(1, 7), (1, 7)]
    assert collect_tuples(
        spark.table("item_instructions"), "cart_item_id", "seq", "text"
    ) == [(2, 1, "glue")]


def test_codes_can_be_corrected_for_batch_jobs_only(spark, tables, tmp_path, capsys):
    source = tables(
        web_orders=[
            {"order_id": 1, "order_status": "oo ", "update_date": datetime.now()}
        ]
    )
    assert (
        main(
            [
                "label_orders",
                "--source",
                source,
                "--correct-codes",
                "--save",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "order_status") == ["OO"]
    assert main(["stream_pro_orders", "--source", source, "--correct-codes"]) == 1
    assert "not a stream" in capsys.readouterr().err


def test_stored_table_can_be_compacted_and_exported(spark, tmp_path, capsys):
    table_path = str(tmp_path / "table")
    export_path = str(tmp_path / "export")
    assert main(["table", table_path]) == 1
    for batch in range(4):
        StoredTable(spark, table_path).append(
            spark.range(batch, batch + 1), {"batch": batch}
        )
    assert main(["table", table_path, "--compact", "--superseded"]) == 0
    assert sorted(
        values(spark.read.parquet(*capsys.readouterr().out.split()), "id")
    ) == [0, 1, 2]
    assert main(["table", table_path, "--save", export_path]) == 0
    assert sorted(values(spark.read.parquet(export_path), "id")) == [0, 1, 2, 3]
    table = StoredTable(spark, table_path)
    assert (len(table.slices), table.progress) == (2, {"batch": 3})
    assert values(table.read(table.slices[-1:]), "id") == [3]
