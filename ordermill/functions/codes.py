"""Web shop and ERP code constants and predicates. Comparisons are case- and whitespace-sensitive."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Status codes for web orders and order lines.
APPROVED = "AO"
OPEN_IN_ERP = "OO"
DELETED = "D"
NOT_SUBMITTED = ("D", "O", "Q", "AN", "AH", "A1", "A2")

TRADE_CUSTOMER = "PRO"


def is_not_deleted(status_col: str) -> Column:
    """Return whether an order or line has a non-null status other than 'deleted'."""
    return col(status_col) != DELETED


def is_accessory(product_code_col: str) -> Column:
    return col(product_code_col).startswith("0-")


def line_role() -> Column:
    """Classify a cart item by whether it belongs to a configured system and whether it has a work order."""
    in_system = col("system_number").isNotNull()
    has_work_order = col("work_order_type").isNotNull()
    return (
        when(in_system & has_work_order, "parentline")
        .when(in_system, "components")
        .when(has_work_order, "other")
        .otherwise("accessory")
    )


def matches_id_filter(key_col: str, ids: int | Collection[int] | None) -> Column:
    """Return whether ``key_col`` matches the given id or ids. If ``ids`` is None, every non-null key matches."""
    if ids is None:
        return col(key_col).isNotNull()
    return col(key_col).isin(list(ids) if isinstance(ids, Collection) else [ids])
