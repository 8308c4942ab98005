"""SKUs eligible for the quick-quote tool."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    explode,
    lit,
    replace,
    right,
    split,
    trim,
)

from ordermill.plans.catalogue.categories import read_categories
from ordermill.sources.tables import Source, read_table

# The quotable product type and category types, and the product code suffixes to exclude.
QUOTABLE_PRODUCT = "K"
QUOTABLE_CATEGORIES = ("QP", "QC")
EXCLUDED_SUFFIXES = ("AR", "AL")


def extract_cabinet_code(product_code: Column) -> Column:
    """Strip a product code's style prefix (through the first hyphen) and HTML-escape its inch marks."""
    without_style = element_at(split(product_code, "-", 2), -1)
    return replace(trim(without_style), lit('"'), lit("&#34;"))


def quick_quote_skus(spark: SparkSession, source: Source) -> DataFrame:
    """Return each quotable cabinet code once per quotable category that also has a quotable parent."""
    categories = read_categories(spark, source).filter(
        col("category_type_code").isin(*QUOTABLE_CATEGORIES)
    )
    parents = categories.select(
        col("category_id").alias("parent_category_id"),
        col("category_code").alias("parent_category_code"),
    )
    return (
        read_table(spark, source, "products")
        .filter(col("product_type") == QUOTABLE_PRODUCT)
        .filter(~right("product_code", lit(2)).isin(*EXCLUDED_SUFFIXES))
        .withColumn("category_id", explode("category_ids"))
        .join(categories, "category_id")
        .join(parents, "parent_category_id")
        .select(
            extract_cabinet_code(col("product_code")).alias("cabinet_code"),
            "category_id",
            "category_code",
            "parent_category_id",
            "parent_category_code",
            lit(0).alias("priority"),
        )
        .distinct()
    )
