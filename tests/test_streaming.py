"""Test that streaming results match batch results regardless of input arrival order or restarts."""

import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ordermill import Locations
from ordermill.jobs import JOBS
from ordermill.sources.outbox import Outbox
from ordermill.sources.stored import StoredTable
from ordermill.streaming import entry_match
from ordermill.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    format_batch_name,
    is_delivered,
    is_stored,
)
from tests.support import (
    assert_matches_sql,
    read_rows,
    inject_failure,
    collect_tuples,
    write_rows,
)

STREAMED_TABLES = {
    "stream_daily_web_order_total": ["sold_orders"],
    "stream_rolling_order_total": ["sold_orders"],
    "stream_booked_ledger": ["sales_details"],
    "stream_checkout_entry_match": ["sold_orders", "web_orders"],
    "stream_funnel_counts": ["funnel_facts"],
    "stream_pro_orders": ["sold_orders"],
}
NUM_BATCHES = 3
FOLDER_PER_BATCH_JOBS = ["stream_booked_ledger", "stream_checkout_entry_match"]


class LandingZone:
    """Input directories that receive a source's rows in batches, out of event-time order."""

    def __init__(self, folder: Path, source: str, tables: list[str]):
        self._origin = source
        self.folders = {table: folder / table for table in tables}
        for path in self.folders.values():
            path.mkdir()
        self.source = Locations(
            source, tables={table: str(path) for table, path in self.folders.items()}
        )

    def arrive(self, batch_index: int, modified: int | None = None) -> None:
        for table, folder in self.folders.items():
            staging_path = folder / "_arriving"
            write_rows(
                staging_path,
                table,
                read_rows(self._origin, table)[batch_index::NUM_BATCHES],
            )
            if modified is not None:
                os.utime(staging_path, (modified, modified))
            staging_path.rename(folder / f"{batch_index}.parquet")


@pytest.mark.parametrize(
    "name", [name for name in STREAMED_TABLES if name != "stream_pro_orders"]
)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, awkward, tmp_path, monkeypatch, name
):
    landing = LandingZone(tmp_path, awkward, STREAMED_TABLES[name])
    commit_method = (
        (Outbox, "send") if name in FOLDER_PER_BATCH_JOBS else (StoredTable, "publish")
    )

    def run_stream():
        return JOBS[name](
            spark, landing.source, output=tmp_path / "out", files_per_batch=1
        )

    landing.arrive(0)
    inject_failure(monkeypatch, *commit_method, after=True)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_stream()
    landing.arrive(1)
    inject_failure(monkeypatch, *commit_method)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_stream()
    landing.arrive(2, modified=1)
    assert_matches_sql(run_stream(), JOBS[name], awkward)
    assert not spark.streams.active
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_SETTINGS)


def test_pro_orders_stream_resumes_without_duplicates(spark, awkward, tmp_path):
    job = JOBS["stream_pro_orders"]
    landing = LandingZone(tmp_path, awkward, ["sold_orders"])
    for batch_index in range(NUM_BATCHES):
        landing.arrive(batch_index)
        job(spark, landing.source, output=tmp_path / "out")
    assert_matches_sql(
        job(spark, landing.source, output=tmp_path / "out"), job, awkward
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_empty_without_input_files(spark, empty, tmp_path, name):
    landing = LandingZone(tmp_path, empty, STREAMED_TABLES[name])
    assert assert_matches_sql(JOBS[name](spark, landing.source), JOBS[name], empty) == 0


@pytest.mark.parametrize(
    ("first", "second", "meanwhile"),
    [
        ("sold_orders", "web_orders", [(None, "not_entered")]),
        ("web_orders", "sold_orders", []),
    ],
)
def test_entry_match_is_independent_of_arrival_order(
    spark, empty, tmp_path, first, second, meanwhile
):
    landing = LandingZone(tmp_path, empty, [first, second])
    row_by_table = {
        "sold_orders": {"sold_order_id": 1, "create_date": "2018-03-10 12:00"},
        "web_orders": {
            "sold_order_id": 1,
            "order_id": 5,
            "create_date": "2018-03-11 12:00",
        },
    }

    def ingest_and_collect_outcomes(table: str) -> list[tuple]:
        write_rows(landing.folders[table] / "new.parquet", table, [row_by_table[table]])
        matches_df = JOBS["stream_checkout_entry_match"](
            spark, landing.source, output=tmp_path / "out"
        )
        return collect_tuples(matches_df, "order_id", "outcome")

    assert ingest_and_collect_outcomes(first) == meanwhile
    assert ingest_and_collect_outcomes(second) == [(5, "entered")]


def test_batch_with_late_row_prunes_day_partitions(spark, empty, tmp_path, monkeypatch):
    landing = LandingZone(tmp_path, empty, ["sold_orders", "web_orders"])
    days_read = set()
    original_read = entry_match._filed_near

    def spy_on_read(*args):
        history_df = original_read(*args)
        days_read.update(re.findall(r"day=([\d-]+)", " ".join(history_df.inputFiles())))
        return history_df

    monkeypatch.setattr(entry_match, "_filed_near", spy_on_read)
    checkouts = [
        {"sold_order_id": month, "create_date": f"2017-{month:02}-01 12:00"}
        for month in range(1, 13)
    ]
    orders = [
        {
            "order_id": month,
            "sold_order_id": month,
            "create_date": f"2017-{month:02}-02",
        }
        for month in (1, 12)
    ]
    for table, rows in (("sold_orders", checkouts), ("web_orders", orders)):
        write_rows(landing.folders[table] / "new.parquet", table, rows)
        matches_df = entry_match.stream_checkout_entry_match(
            spark, landing.source, output=tmp_path / "out"
        )
    assert sorted(
        collect_tuples(matches_df.filter("outcome = 'entered'"), "order_id")
    ) == [(1,), (12,)]
    assert days_read == {"2017-01-01", "2017-12-01"}


def test_ledger_batches_are_parquet_directories_with_constant_size_metadata(
    spark, awkward, tmp_path
):
    job = JOBS["stream_booked_ledger"]
    landing = LandingZone(tmp_path, awkward, ["sales_details"])
    for batch_index in range(NUM_BATCHES):
        landing.arrive(batch_index)
    job(spark, landing.source, output=tmp_path / "out", files_per_batch=1)
    assert [
        path.stat().st_size < 60 for path in tmp_path.glob("out/result/**/*.json")
    ] == [True] * NUM_BATCHES
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out/result").drop("batch"), job, awkward
    )


@pytest.mark.parametrize(
    ("name", "read"),
    [
        (
            "stream_daily_web_order_total",
            lambda spark, output: StoredTable(spark, output / "result").read(),
        ),
        ("stream_checkout_entry_match", entry_match.read_entry_matches),
    ],
)
def test_active_stream_ingests_new_files_and_allows_concurrent_reads(
    spark, awkward, tables, tmp_path, name, read
):
    source = tables(sold_orders=read_rows(awkward, "sold_orders"))
    job = JOBS[name]
    landing = LandingZone(tmp_path, source, ["sold_orders"])
    landing.arrive(0)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job,
            spark,
            landing.source,
            output=tmp_path / "out",
            every="200 milliseconds",
        )
        try:
            for batch_index in range(NUM_BATCHES):
                if batch_index:
                    landing.arrive(batch_index)
                deadline = time.monotonic() + 120
                while not (tmp_path / f"out/checkpoint/commits/{batch_index}").exists():
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
            assert assert_matches_sql(read(spark, tmp_path / "out"), job, source) > 0
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(future.result(), job, source)


def test_rejects_batch_directories_ahead_of_checkpoint(spark, tmp_path):
    for batch_id in (0, 1):
        (tmp_path / format_batch_name(batch_id)).mkdir()
    assert [is_delivered(Outbox(spark, tmp_path), batch_id) for batch_id in (1, 2)] == [
        True,
        False,
    ]
    with pytest.raises(RuntimeError, match="checkpoint"):
        is_delivered(Outbox(spark, tmp_path), 0)


def test_rejects_result_table_ahead_of_checkpoint(spark, tmp_path):
    table = StoredTable(spark, tmp_path).append(spark.range(1), {"batch": 4})
    assert [is_stored(table, batch_id) for batch_id in (4, 5)] == [True, False]
    with pytest.raises(RuntimeError, match="checkpoint"):
        is_stored(table, 0)
