"""Placing facts in the fiscal calendar."""

from __future__ import annotations

import logging
import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from ordermill.functions.dates import TimestampLike, coerce_date

log = logging.getLogger(__name__)

ONE_DAY = timedelta(days=1)
FISCAL_YEAR = timedelta(weeks=52)
FISCAL_MONTH_COLUMNS = ["fiscal_year", "fiscal_month"]


def with_fiscal_periods(
    facts: DataFrame, calendar: DataFrame, date_col: str, how: str = "inner"
) -> DataFrame:
    """Join the fiscal calendar on ``date_col``. An inner join drops rows whose date is not in the calendar."""
    return facts.join(calendar, col(date_col).cast("date") == col("fiscal_date"), how)


def get_fiscal_day(calendar: DataFrame, today: TimestampLike) -> dict:
    """Return the calendar row for a date. A missing date returns all nulls, so it matches no period."""
    rows = calendar.filter(col("fiscal_date") == coerce_date(today)).take(1)
    if not rows:
        log.warning("%s is not in the fiscal calendar, so its periods are empty", today)
    return rows[0].asDict() if rows else dict.fromkeys(calendar.columns)


def build_date_filter(date_col: str, days: Iterable[date]) -> Column:
    """Build a filter matching a date or timestamp column to ``days``, using ranges to allow predicate pushdown."""
    days = set(days)
    starts = sorted(day for day in days if day - ONE_DAY not in days)
    ends = sorted(day + ONE_DAY for day in days if day + ONE_DAY not in days)
    column = col(date_col)
    ranges = (
        (column >= start) & (column < end)
        for start, end in zip(starts, ends, strict=True)
    )
    return reduce(operator.or_, ranges, lit(False))


@dataclass(frozen=True)
class MonthToDate:
    """The dates covered by the two definitions of fiscal month-to-date.

    Attributes:
        before_today: dates in the month through yesterday.
        through_business_day: dates in the month through the current business day, including today and
            any weekend or holiday immediately after it.
    """

    before_today: frozenset[date]
    through_business_day: frozenset[date]


def get_year_over_year_dates(today: TimestampLike) -> dict[str, date]:
    """Return today and the same weekday in the prior fiscal year, keyed by report label."""
    return {
        "this_year": coerce_date(today),
        "last_year": coerce_date(today) - FISCAL_YEAR,
    }


def get_month_to_date_periods(
    calendar: DataFrame, as_of_dates: Mapping[str, date]
) -> dict[str, MonthToDate]:
    """Return the fiscal month-to-date period for each named as-of date.

    Collects one fiscal month of dates per as-of date. Reports use them as literal filters, so Spark can
    skip files for other months instead of scanning the whole fact table to join it to the calendar.
    """
    anchors = calendar.filter(
        col("fiscal_date").isin(list(as_of_dates.values()))
    ).select(
        *FISCAL_MONTH_COLUMNS,
        col("fiscal_date").alias("today"),
        col("business_day_of_month").alias("business_day_today"),
    )
    days = calendar.join(anchors, FISCAL_MONTH_COLUMNS).collect()
    periods = {}
    for name, today in as_of_dates.items():
        month_days = [day for day in days if day.today == today]
        if not month_days:
            log.warning(
                "%s is not in the fiscal calendar, so its month to date is empty", today
            )
        periods[name] = MonthToDate(
            frozenset(day.fiscal_date for day in month_days if day.fiscal_date < today),
            frozenset(
                day.fiscal_date
                for day in month_days
                if day.business_day_of_month <= day.business_day_today
            ),
        )
    return periods
