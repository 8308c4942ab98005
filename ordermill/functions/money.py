"""Checkout totals and other exact decimal arithmetic.

The business uses three definitions of checkout revenue, which differ wherever an amount is null:

* ``checkout_total()`` totals a single checkout and is null if any of its eight terms is null;
* ``total_of_sums()`` aggregates each term over a group first, so only the null amount is skipped;
* either function with ``terms=CHARGES`` excludes the coupon and the promotion.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

TOTAL_TYPE = "decimal(38,4)"

# Columns in a checkout total, mapped to their signs. Promotions are stored as negative amounts.
CHARGES = {
    "total_price": +1,
    "adjust_amount": +1,
    "discount_amount": -1,
    "shipping_surcharge": +1,
    "delivery_charge": +1,
    "tax": +1,
}
INCENTIVES = {"total_coupon_discounted": -1, "special_promotion_value": +1}
ALL_TERMS = {**CHARGES, **INCENTIVES}


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def _signed_sum(terms: Mapping[str, int], amount_fn: Callable[[str], Column]) -> Column:
    subtotal = reduce(
        operator.add, (amount_fn(name) for name, sign in terms.items() if sign > 0)
    )
    return reduce(
        operator.sub,
        (amount_fn(name) for name, sign in terms.items() if sign < 0),
        subtotal,
    )


def checkout_total(
    terms: Mapping[str, int] = ALL_TERMS, *, null_as_zero: bool = False
) -> Column:
    """Return the total for a single checkout."""
    return _signed_sum(terms, or_zero if null_as_zero else col).cast(TOTAL_TYPE)


def total_of_sums(
    terms: Mapping[str, int] = ALL_TERMS, *, null_as_zero: bool = False
) -> Column:
    """Return the total for a group of checkouts. By default it is null if any term is null in every row."""
    return _signed_sum(
        terms, lambda name: or_zero(F.sum(name)) if null_as_zero else F.sum(name)
    ).cast(TOTAL_TYPE)


def sum_amount(value: Column | str) -> Column:
    """Sum a decimal column, ignoring nulls. Return 0 if there are no non-null values."""
    return or_zero(F.sum(value)).cast(TOTAL_TYPE)


def sum_hundredths(hundredths: Column, *, truncate: bool = False) -> Column:
    """Sum amounts stored as integer hundredths. ``truncate`` first truncates each amount to whole units."""
    if truncate:
        hundredths = hundredths - hundredths % 100
    return (F.sum(hundredths.cast("decimal(19,0)")) * lit(Decimal("0.01"))).cast(
        TOTAL_TYPE
    )
