"""Funnel measure definitions, shared by the daily report, its history, the streaming job and the sketches."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from ordermill.functions.dates import TimestampLike, coerce_date
from ordermill.functions.money import or_zero
from ordermill.operators.fiscal import MonthToDate, build_date_filter

# CRM statuses that mark invalid opportunities, and the CRM placeholder for a missing owner.
VOID_STATUSES = ("Duplicate", "Training or Test Data")
NO_OWNER = "To Be Assigned"

# Minimum checkout amount for an opportunity to count as sold.
MIN_SALE = 1000


@dataclass(frozen=True, eq=False)
class Measure:
    """Defines which funnel records count towards a measure and the date they are attributed to.

    Attributes:
        applies: the filter condition a record must satisfy.
        dated_by: the column that provides the record's date.
        member: the ID column to count distinctly per period. If None, ``sessions`` is summed instead.
        by_business_day: whether month to date runs through today's business day rather than through yesterday.
        by_designer: whether to count only records created by a listed designer.
    """

    applies: Column
    dated_by: str
    member: str | None = None
    by_business_day: bool = False
    by_designer: bool = False

    def within(self, month: MonthToDate) -> Measure:
        days = (
            month.through_business_day if self.by_business_day else month.before_today
        )
        return replace(
            self, applies=self.applies & build_date_filter(self.dated_by, days)
        )

    def since(self, start_date: TimestampLike) -> Measure:
        return replace(
            self, applies=self.applies & (col(self.dated_by) >= coerce_date(start_date))
        )


def _is_kind(kind: str) -> Column:
    return col("kind") == kind


def sessions() -> Measure:
    return Measure(_is_kind("activity"), "activity_date")


def leads() -> Measure:
    return Measure(_is_kind("contact"), "created_date", "contact_id")


def _is_with_designer() -> Column:
    is_valid = col("status").isNull() | ~col("status").isin(*VOID_STATUSES)
    has_owner = (col("assigned_flag") == 1) & (col("designer_owner") != NO_OWNER)
    return _is_kind("opportunity") & is_valid & has_owner


def assigned_to_designer() -> Measure:
    return Measure(_is_with_designer(), "assigned_date", "opportunity_id")


def created_by_designer() -> Measure:
    return Measure(
        _is_with_designer(), "created_date", "opportunity_id", by_designer=True
    )


def designed() -> Measure:
    return Measure(_is_kind("opportunity"), "packet_sent_date", "opportunity_id")


def sold(min_amount: int = MIN_SALE, dated_by: str = "erp_order_date") -> Measure:
    is_sale = _is_kind("conversion") & (col("checkout_amount") >= min_amount)
    return Measure(is_sale, dated_by, "opportunity_id", by_business_day=True)


def get_main_stage_measures() -> dict[str, Measure]:
    """Return the measures that can be computed from the funnel records alone."""
    return {
        "sessions": sessions(),
        "leads": leads(),
        "designed": designed(),
        "sold": sold(),
    }


def build_contributions(
    facts: DataFrame,
    measures: Mapping[str, Measure],
    designers: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one ``(measure, day, member, amount)`` row per record and matching measure.

    All measures share a single scan, with their predicates pushed down. ``member`` is null for summed
    measures and ``amount`` is null for distinct counts. ``designers`` lists each designer's ``creator_name``
    and is required for ``by_designer`` measures. The columns in ``keep`` are passed through.
    """
    conditions, structs = [], []
    for name, measure in measures.items():
        day = col(measure.dated_by)
        value = col(measure.member or "sessions")
        member, amount = (value, lit(None)) if measure.member else (lit(None), value)
        contribution = struct(
            lit(name).alias("measure"),
            day.alias("day"),
            member.cast("string").alias("member"),
            amount.cast("long").alias("amount"),
        )
        condition = measure.applies & day.isNotNull() & value.isNotNull()
        conditions.append(condition)
        structs.append(
            when(
                condition & col("is_designer") if measure.by_designer else condition,
                contribution,
            )
        )
    facts = facts.filter(reduce(operator.or_, conditions))
    if designers is not None:
        designer_lookup = designers.select(
            "creator_name", lit(True).alias("is_designer")
        ).distinct()
        facts = facts.join(designer_lookup, "creator_name", "left")
    return facts.select(*keep, inline(array(*structs))).filter(
        col("measure").isNotNull()
    )


def contribution_weight() -> Column:
    """Return the value a contribution adds to its measure, assuming members are already deduplicated."""
    return coalesce("amount", lit(1))


def aggregate_contributions(
    contributions: DataFrame, names: Iterable[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate contributions to one row per group, with a column per named measure."""
    per_member = contributions.groupBy(*group_cols, "measure", "member").agg(
        F.sum("amount").alias("amount")
    )
    totals = [
        or_zero(F.sum(when(col("measure") == name, contribution_weight()))).alias(name)
        for name in names
    ]
    return per_member.groupBy(*group_cols).agg(*totals)
