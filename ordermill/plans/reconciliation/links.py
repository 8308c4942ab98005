"""Referential integrity checks for foreign keys, none of which the source systems enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, explode, lit, when

from ordermill.functions.money import or_zero
from ordermill.sources.schemas import KEYS
from ordermill.sources.tables import Source, read_table

# Maps each foreign key column to the parent table it references.
FOREIGN_KEYS = {
    "cart_items.order_id": "web_orders",
    "cart_items.product_number": "products",
    "web_orders.user_id": "site_users",
    "web_orders.sold_order_id": "sold_orders",
    "site_users.customer_number": "customer_accounts",
    "sold_orders.customer_number": "customer_accounts",
    "sales_details.customer_number": "customer_accounts",
    "sales_details.web_order_number": "web_orders",
}


def order_link_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned rows for each foreign key that the reports rely on.

    Foreign and primary keys are unioned and aggregated rather than joined, so partial aggregation reduces
    a hot key to one row per task before the shuffle.
    """

    def select_keys(
        df: DataFrame, link: Column, key: Column, ref_count: int
    ) -> DataFrame:
        return df.select(
            link.alias("link"), key.alias("key"), lit(ref_count).alias("uses")
        )

    # Placeholder rows (null key, no references) keep each foreign key in the output even if both tables are empty.
    key_dfs = [
        select_keys(
            spark.range(0, 1, 1, 1),
            explode(lit(list(FOREIGN_KEYS))),
            lit(None),
            ref_count=0,
        )
    ]
    for foreign_key, parent_table in FOREIGN_KEYS.items():
        child_table, column = foreign_key.split(".")
        key_dfs.append(
            select_keys(
                read_table(spark, source, child_table),
                lit(foreign_key),
                col(column),
                ref_count=1,
            )
        )
        key_dfs.append(
            select_keys(
                read_table(spark, source, parent_table),
                lit(foreign_key),
                col(*KEYS[parent_table]),
                ref_count=0,
            )
        )
    is_null = col("key").isNull()
    is_orphan = ~is_null & ~col("is_known")
    return (
        reduce(DataFrame.unionByName, key_dfs)
        .groupBy("link", "key")
        .agg(F.sum("uses").alias("rows"), bool_or(col("uses") == 0).alias("is_known"))
        .groupBy("link")
        .agg(
            F.sum("rows").alias("row_count"),
            or_zero(F.sum(when(is_null, col("rows")))).alias("null_rows"),
            or_zero(F.sum(when(is_orphan, col("rows")))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
