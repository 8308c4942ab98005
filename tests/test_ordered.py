"""Test that the ordered operators match a window function or brute-force search regardless of how groups are split."""

import random
import time
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lag, lit, row_number, spark_partition_id

from ordermill.jobs import JOBS
from ordermill.operators import ordered
from ordermill.operators.top import get_top_n_rows
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    create_df,
    get_physical_plan,
    collect_tuples,
)


@pytest.fixture(params=[1, 50, 10**15], ids=["all cuts used", "some cuts", "no cuts"])
def cutting(request, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_STRETCH", request.param)


@pytest.fixture(scope="module")
def visits(spark):
    rng = random.Random(3)
    users = ["busy"] * 5 + [None, None, "a", "b", ""]
    minutes = [None, 5, 5, 5, *range(20)]
    rows = [
        (rng.choice(users), rng.choice(minutes), visit_id) for visit_id in range(900)
    ]
    return create_df(
        spark, "user string, minute int, id long", [*rows, ("once", 1, -1)]
    ).repartition(5)


def test_with_row_number_matches_window_row_number(visits, cutting):
    actual_df = ordered.with_row_number(
        visits, ["user"], [col("minute"), col("id")], "position"
    )
    expected_df = visits.withColumn(
        "position",
        row_number().over(Window.partitionBy("user").orderBy("minute", "id")),
    )
    assert collect_multiset(actual_df) == collect_multiset(expected_df)


def test_with_previous_row_matches_window_lag(visits, cutting):
    actual_df = ordered.with_previous_row(
        visits, ["user"], ["minute", "id"], "previous"
    ).select("id", "previous.id")
    assert collect_multiset(actual_df) == collect_multiset(
        visits.select(
            "id", lag("id").over(Window.partitionBy("user").orderBy("minute", "id"))
        )
    )


def test_with_next_event_matches_brute_force_search(spark, cutting):
    rng = random.Random(4)
    keys = [1] * 6 + [2, 3, None]
    timestamps = [None] + [
        datetime(2018, 3, 11) + timedelta(hours=n) for n in range(60)
    ]
    rows = [(rng.choice([*keys, 4]), rng.choice(timestamps)) for _ in range(400)]
    events = [
        (rng.choice(keys), rng.choice(timestamps), event_id) for event_id in range(150)
    ]

    def find_next_event_id(key, row_ts):
        candidates = [
            (event_ts, event_id)
            for event_key, event_ts, event_id in events
            if None not in (key, row_ts, event_ts)
            and event_key == key
            and event_ts >= row_ts
        ]
        return min(candidates)[1] if candidates else None

    actual_df = ordered.with_next_event(
        create_df(spark, "key int, at timestamp_ntz", rows),
        create_df(spark, "key int, at timestamp_ntz, id long", events),
        "key",
        "at",
        "next",
    )
    assert collect_multiset(actual_df, "key", "at", "next.id") == Counter(
        (*row, find_next_event_id(*row)) for row in rows
    )


@pytest.mark.parametrize("count", [0, 1, 300, 5000])
def test_get_top_n_rows_matches_order_by_limit(visits, count):
    non_null_df = visits.dropna(subset="minute")
    sort_cols = ["minute", "id"]
    expected = collect_tuples(non_null_df.orderBy(sort_cols).limit(count))
    assert collect_tuples(get_top_n_rows(non_null_df, sort_cols, count)) == expected
    assert (
        collect_tuples(
            get_top_n_rows(
                non_null_df,
                sort_cols,
                count,
                keys=non_null_df.select("minute").distinct(),
            )
        )
        == expected
    )


def test_skewed_group_is_distributed_across_partitions(spark, monkeypatch, configure):
    monkeypatch.setattr(ordered, "ROWS_PER_STRETCH", 500)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(40_000).withColumns({"user": lit(1), "minute": lit(0)})
    numbered_df = ordered.with_row_number(
        skewed_df, ["user"], [col("minute"), col("id")], "position"
    )
    partition_counts = collect_multiset(
        numbered_df.select(spark_partition_id(), col("position") - col("id"))
    )
    assert {offset for _, offset in partition_counts} == {1}
    assert (
        sum(partition_counts.values()) == 40_000
        and max(partition_counts.values()) < 40_000 / 3
    )


def test_query_planning_stays_fast_with_many_shuffle_partitions(visits, configure):
    def measure_planning_seconds() -> float:
        start = time.monotonic()
        get_physical_plan(
            ordered.with_row_number(visits, ["user"], [col("id")], "position")
        )
        return time.monotonic() - start

    baseline_seconds = measure_planning_seconds()
    configure({"spark.sql.shuffle.partitions": "20000"})
    assert (
        min(measure_planning_seconds(), measure_planning_seconds())
        < 3 + 4 * baseline_seconds
    )


@pytest.mark.parametrize(
    "name",
    ["cart_history", "duplicate_checkouts", "quote_conversion", "sample_conversion"],
)
def test_reports_match_sql_when_groups_are_split(spark, awkward, monkeypatch, name):
    monkeypatch.setattr(ordered, "ROWS_PER_STRETCH", 3)
    assert_matches_sql(JOBS[name](spark, awkward), JOBS[name], awkward)
