"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill.jobs import load_equivalent_sql
from ordermill.sources.schemas import SCHEMAS

WEEKS_PER_MONTH = (4, 4, 5) * 4


class Stopped(Exception):
    """Raised by tests to stop a job at a chosen point."""


def make_calendar_rows() -> list[dict]:
    """Build a 4-4-5 calendar for fiscal 2015 to 2018. Fiscal March 2018 runs from February 25 to March 31."""
    rows, day = [], date(2015, 1, 4)
    for year in range(2015, 2019):
        for month, weeks in enumerate(WEEKS_PER_MONTH, start=1):
            business_day = 0
            for _ in range(7 * weeks):
                business_day += day.weekday() < 5
                rows.append(
                    {
                        "fiscal_date": day,
                        "fiscal_year": year,
                        "fiscal_month": month,
                        "week_seq": 210 + len(rows) // 7,
                        "business_day_of_month": business_day,
                    }
                )
                day += timedelta(days=1)
    return rows


def _coerce_value(value, data_type: DataType):
    """Coerce a value to ``data_type`` so tests can write decimals as numbers and dates as strings."""
    if value is None:
        return None
    if isinstance(data_type, StructType):
        return {
            name: _coerce_value(item, data_type[name].dataType)
            for name, item in value.items()
        }
    if isinstance(data_type, ArrayType):
        return [_coerce_value(item, data_type.elementType) for item in value]
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, TimestampNTZType | DateType) and isinstance(value, str):
        return (date if isinstance(data_type, DateType) else datetime).fromisoformat(
            value
        )
    return value


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    schema = SCHEMAS[table]
    pq.write_table(
        pa.Table.from_pylist(
            [_coerce_value(row, schema) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    assert set(rows) <= set(SCHEMAS)
    rows = {"fiscal_calendar": make_calendar_rows(), **rows}
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it does not start Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_rows(source: str, table: str) -> list[dict]:
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def run_duckdb(source: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in ``source``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def collect_tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and optionally selecting only ``columns``."""
    rows = rows.select(list(columns)) if columns else rows
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def values(rows: DataFrame | pa.Table, column: str) -> list:
    return [value for (value,) in collect_tuples(rows, column)]


def collect_multiset(rows: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect rows for order-insensitive comparison, rounding floats to ten significant digits."""
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in collect_tuples(rows, *columns)
    )


def assert_matches_sql(result: DataFrame | pa.Table, job, source: str) -> int:
    """Assert that ``result`` has the same columns, types and rows as the job's equivalent SQL. Return the row count."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_duckdb(source, load_equivalent_sql(job))
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    extra_rows = collect_multiset(actual) - collect_multiset(expected)
    missing_rows = collect_multiset(expected) - collect_multiset(actual)
    assert (list(extra_rows)[:3], list(missing_rows)[:3]) == ([], [])
    return actual.num_rows


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the minimum node ID in its component by propagating labels until convergence."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_physical_plan(rows: DataFrame) -> str:
    """Return the current physical plan, which is final once ``rows`` has been collected."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_shuffle(rows: DataFrame, metric: str) -> int:
    """Execute ``rows`` and sum a metric, such as ``shuffleBytesWritten``, over the shuffles in its final plan."""

    def sum_metric(node) -> int:
        node_name = node.nodeName()
        children = node.children()
        if node_name == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return sum_metric(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node_name == "Exchange" else 0
        )
        return node_value + sum(
            sum_metric(children.apply(index)) for index in range(children.size())
        )

    rows.toArrow()
    return sum_metric(rows._jdf.queryExecution().executedPlan())


def list_files_recursively(folder: Path) -> set[Path]:
    return {path for path in Path(folder).rglob("*") if path.is_file()}


def inject_failure(
    monkeypatch, target, method: str, fail_on_call: int = 1, after: bool = False
) -> None:
    """Patch a method to raise ``Stopped`` on call number ``fail_on_call``, before or after the original runs."""
    original = getattr(target, method)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        should_fail = next(call_counter) == fail_on_call
        if should_fail and not after:
            raise Stopped
        result = original(*args, **kwargs)
        if should_fail:
            raise Stopped
        return result

    monkeypatch.setattr(target, method, wrapper)
