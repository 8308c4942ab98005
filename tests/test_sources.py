import itertools
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from ordermill import Locations
from ordermill.jobs import JOBS
from ordermill.sources import scratch
from ordermill.sources.export import Export
from ordermill.sources.formats import WRITE_OPTIONS, read_files, write_files
from ordermill.sources.line_csv import count_records, read_line_csv, write_line_csv
from ordermill.sources.outbox import Outbox
from ordermill.sources.paths import StoragePath
from ordermill.sources.schemas import LONG, SCHEMAS, STRING, make_struct
from ordermill.sources.stored import StoredTable
from ordermill.sources.tables import ERP_TABLES, InputError, check_tables, read_table
from tests.awkward import TEXTS
from tests.support import (
    Stopped,
    assert_matches_sql,
    collect_multiset,
    list_files_recursively,
    create_df,
    read_rows,
    inject_failure,
    values,
)


def ids(df) -> list[int]:
    return sorted(values(df, "id"))


@pytest.mark.parametrize("file_format", WRITE_OPTIONS)
def test_values_round_trip_in_every_format(spark, tmp_path, file_format):
    texts = [
        None,
        *TEXTS,
        '"',
        '""',
        "\n",
        "a\r",
        "#not a comment",
        "\x00",
        "\t",
        "null",
        "text",
        "é" * 40_000,
    ]
    amount = Decimal("-123456789012345.6789")
    timestamp = datetime(2018, 3, 11, 2, 30, 0, 1)
    rows = [(text, amount, timestamp, date(2018, 3, 11), text) for text in texts] + [
        (None,) * 5
    ]
    input_df = create_df(
        spark,
        "text string, amount decimal(19,4), at timestamp_ntz, day date, last string",
        rows,
    )
    assert write_files(input_df, str(tmp_path / "out"), file_format) == len(rows)
    assert collect_multiset(
        read_files(spark, [str(tmp_path / "out")], input_df.schema, file_format)
    ) == Counter(rows)


def test_csv_round_trips_special_character_combinations(spark, tmp_path, configure):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product('n ,"\\\n\r\t\x00#', repeat=length)
    ]
    multi_split_texts = ["é" * 9000, 'a "line"\n' * 2000, "\n" * 9000]
    rows = [(text, text, text) for text in [*multi_split_texts, None, *texts]]
    input_df = create_df(spark, "first string, middle string, last string", rows)
    csv_path = tmp_path / "plain"
    line_csv_path = tmp_path / "by_line"
    write_files(input_df.repartition(2), str(csv_path), "csv")
    write_line_csv(input_df.repartition(2), str(line_csv_path))
    assert count_records(spark, str(line_csv_path), input_df.columns) == len(rows)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4099",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for result_df in (
        read_files(spark, [csv_path], input_df.schema, "csv"),
        read_line_csv(spark, str(line_csv_path), input_df.schema),
    ):
        actual = collect_multiset(result_df, *input_df.columns)
        assert (list(actual - Counter(rows))[:5], list(Counter(rows) - actual)[:5]) == (
            [],
            [],
        )


def test_large_csv_file_is_split_across_partitions(spark, tmp_path, configure):
    (tmp_path / "large.csv").write_text(
        "id,note\n" + "".join(f'{n},two\\nlines 12"\n' for n in range(3000))
    )
    configure({"spark.sql.files.maxPartitionBytes": "4000"})
    df = read_line_csv(spark, str(tmp_path), make_struct(id=LONG, note=STRING))
    partition_counts = collect_multiset(
        df.filter(col("note") == 'two\nlines 12"').select(spark_partition_id())
    )
    assert partition_counts.total() == 3000 and max(partition_counts.values()) < 300


def test_external_readers_see_only_last_committed_export(spark, tmp_path, monkeypatch):
    def read_exported_ids() -> list[int]:
        duckdb_result = duckdb.read_parquet(
            f"{tmp_path}/current/*.parquet"
        ).to_arrow_table()
        assert ids(duckdb_result) == ids(spark.read.parquet(f"{tmp_path}/current"))
        return ids(duckdb_result)

    (tmp_path / "notes.txt").write_text("not part of the export")
    Export(spark, tmp_path).replace(spark.range(3))
    assert (
        ids(Export(spark, tmp_path).replace(spark.range(5, 7)))
        == read_exported_ids()
        == [5, 6]
    )
    for rename_number in (1, 2, 3):
        inject_failure(monkeypatch, StoragePath, "move_to", rename_number)
        with pytest.raises(Stopped):
            Export(spark, tmp_path).replace(spark.range(9))
        assert read_exported_ids() == [5, 6]
    assert (tmp_path / "notes.txt").read_text() == "not part of the export"


def test_export_is_restored_after_crash_between_renames(spark, tmp_path, monkeypatch):
    Export(spark, tmp_path).replace(spark.range(3))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Export, "_restore", lambda export: None)
        inject_failure(patch, StoragePath, "move_to", 3)
        Export(spark, tmp_path).replace(spark.range(9))
    assert ids(Export(spark, tmp_path).read()) == [0, 1, 2]


def test_export_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError, match="not an export"):
        Export(spark, tmp_path).replace(spark.range(3))


@pytest.mark.parametrize("job", [JOBS["shipping_lineup"], JOBS["sales_star_load"]])
def test_reads_erp_and_web_tables_from_separate_locations(spark, awkward, tables, job):
    erp = tables(**{name: read_rows(awkward, name) for name in ERP_TABLES})
    web = tables(
        **{name: read_rows(awkward, name) for name in SCHEMAS.keys() - ERP_TABLES}
    )
    assert assert_matches_sql(job(spark, Locations(web=web, erp=erp)), job, awkward) > 0


def test_reads_tables_from_catalog_or_dataframes(spark, awkward):
    checkouts_df = read_table(spark, Path(awkward), "sold_orders")
    job = JOBS["daily_web_order_total"]
    spark.sql("CREATE DATABASE shop")
    checkouts_df.write.saveAsTable("shop.sold_orders")
    for source in (
        "catalog:shop",
        Locations(tables={"sold_orders": checkouts_df.withColumn("extra", lit(1))}),
    ):
        assert_matches_sql(job(spark, source), job, awkward)
    streaming_job = JOBS["stream_daily_web_order_total"]
    assert_matches_sql(streaming_job(spark, "catalog:shop"), streaming_job, awkward)
    with pytest.raises(InputError, match="no location is given for sold_orders"):
        job(spark, Locations())


def test_input_validation_reports_all_errors(spark, awkward, tmp_path):
    users_df = (
        read_table(spark, awkward, "site_users")
        .drop("user_name")
        .withColumn("user_id", lit("1"))
    )
    source = Locations(
        awkward, tables={"site_users": users_df, "products": str(tmp_path / "nowhere")}
    )
    check_tables(spark, source, ["cart_items", "sales_details"])
    with pytest.raises(
        InputError,
        match="user_id is string, expected bigint.*user_name is missing.*products cannot",
    ):
        check_tables(spark, source, ["site_users", "products"])


def make_mock_session(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_shared_root_uses_checkpoint_dir_or_local_fallback():
    assert (
        scratch.get_shared_root(make_mock_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert Path(scratch.get_shared_root(make_mock_session("local[2]", None))).is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(make_mock_session(master, None))


def test_table_replace_retains_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the table")
    original_df = StoredTable(spark, tmp_path).replace(spark.range(3)).read()
    files_before = list_files_recursively(tmp_path)
    StoredTable(spark, tmp_path).replace(spark.range(5, 7))
    table = StoredTable(spark, tmp_path)
    assert ids(table.read()) == [5, 6] and ids(original_df) == [0, 1, 2]
    assert files_before < list_files_recursively(tmp_path)
    assert ids(spark.read.parquet(*table.superseded())) == [0, 1, 2]


def test_failure_before_commit_leaves_data_and_progress_unchanged(
    spark, tmp_path, monkeypatch
):
    StoredTable(spark, tmp_path).append(spark.range(2), {"load": 1})
    inject_failure(monkeypatch, StoragePath, "move_to")
    with pytest.raises(Stopped):
        StoredTable(spark, tmp_path).append(spark.range(2, 4), {"load": 2})
    table = StoredTable(spark, tmp_path)
    assert (ids(table.read()), table.progress) == ([0, 1], {"load": 1})


def test_table_rejects_concurrent_writer(spark, tmp_path):
    first_writer = StoredTable(spark, tmp_path)
    second_writer = StoredTable(spark, tmp_path)
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(9))
    assert ids(StoredTable(spark, tmp_path).read()) == [0]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    partition_expr = expr("id div 10")
    table = StoredTable(spark, tmp_path).replace(spark.range(30), partition_expr)
    unaffected_files = table.read(["0"]).inputFiles()
    table.merge(
        spark.range(12, 30),
        partition_expr,
        lambda existing_df, deletes_df: existing_df.exceptAll(deletes_df),
    )
    assert (table.slices, ids(table.read())) == (["0", "1"], list(range(12)))
    assert table.read(["0"]).inputFiles() == unaffected_files


def test_table_enforces_format_and_schema(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()
    StoredTable(spark, tmp_path, "json").replace(spark.range(2))
    assert ids(StoredTable(spark, tmp_path).read()) == [0, 1]
    with pytest.raises(ValueError, match="holds json"):
        StoredTable(spark, tmp_path, "csv")
    with pytest.raises(ValueError, match="has the columns"):
        StoredTable(spark, tmp_path).append(spark.range(2).toDF("other"))


def test_external_readers_see_only_committed_deliveries(spark, tmp_path):
    outbox = Outbox(spark, tmp_path)
    outbox.send(outbox.pack(spark.range(3))[0], "run=1", note="first")
    staged, row_count = outbox.pack(spark.range(3, 5))
    assert (row_count, outbox.delivered(), outbox.receipt("run=1")["note"]) == (
        2,
        ["run=1"],
        "first",
    )
    assert ids(spark.read.parquet(str(tmp_path))) == [0, 1, 2]
    with pytest.raises(FileExistsError):
        outbox.send(staged, "run=1")
    (tmp_path / "put there by hand").mkdir()
    assert outbox.delivered() == ["run=1"]
