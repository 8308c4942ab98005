"""Top-N selection on wide tables without sorting every full row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def get_top_n_rows(
    df: DataFrame, order_cols: Sequence[str], n: int, keys: DataFrame | None = None
) -> DataFrame:
    """Return the first ``n`` rows by ascending ``order_cols``. The leading column must be numeric and non-null.

    A plain ``orderBy().limit()`` scans every column of every row and sends ``n`` rows from each task to a
    single task. This instead scans the leading column to find a cutoff, then reads full rows only up to
    that cutoff. ``keys`` is an optional cheaper source for the leading column: it must contain every value
    of that column, and none more often than ``df`` does.
    """
    leading_col = order_cols[0]
    top_keys = (
        (df if keys is None else keys).select(leading_col).orderBy(leading_col).limit(n)
    )
    cutoff = top_keys.agg(F.max(leading_col)).first()[0]
    return df.filter(col(leading_col) <= lit(cutoff)).orderBy(*order_cols).limit(n)
