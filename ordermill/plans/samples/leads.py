"""Household identity resolution and conversion attribution for sample orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, explode, lit, when

from ordermill.functions.text import normalize_email, normalize_phone
from ordermill.operators.graph import connected_components
from ordermill.operators.joins import skew_join
from ordermill.operators.ordered import with_next_event
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import Source, read_table


def sample_households(spark: SparkSession, source: Source) -> DataFrame:
    """Group sample orders that share an email or phone, directly or transitively, into households.

    Each household is identified by its lowest order id, so that sales can follow it up once.
    """
    orders = read_table(spark, source, "sample_orders")
    contact_keys = array(
        concat(lit("mailto:"), normalize_email(col("email"))),
        *[
            concat(lit("tel:"), normalize_phone(col(column)))
            for column in ("phone", "alt_phone")
        ],
    )
    contacts = orders.select(
        "order_id", explode(contact_keys).alias("contact")
    ).dropna()
    # Link each order only to the lowest order id with the same contact to avoid all-pairs edges.
    first_orders = contacts.groupBy("contact").agg(
        F.min("order_id").alias("first_order")
    )
    edges = skew_join(contacts, first_orders, "contact").select(
        "order_id", "first_order"
    )
    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "order_id"
    )
    members = orders.join(components, "order_id", "left").select(
        "order_id", coalesce("root", "order_id").alias("household_id")
    )
    non_root_counts = components.groupBy(col("root").alias("household_id")).count()
    return skew_join(members, non_root_counts, "household_id", "left").select(
        "order_id",
        "household_id",
        (coalesce("count", lit(0)) + 1).alias("household_orders"),
    )


def sample_conversion(
    spark: SparkSession, source: Source, *, within_days: int = 90
) -> DataFrame:
    """Match each sample order to the first checkout within ``within_days`` by a user with the same email."""
    samples = read_table(spark, source, "sample_orders").select(
        "order_id", normalize_email(col("email")).alias("email"), "create_date"
    )
    users = read_table(spark, source, "site_users").select(
        "user_id", normalize_email(col("user_name")).alias("email")
    )
    # Materialize this join because the as-of join reads its input three times.
    checkouts = materialize(
        read_table(spark, source, "sold_orders")
        .join(users, "user_id")
        .select("email", "create_date", "sold_order_id", "total_price")
    )
    in_conversion_window = col("next.create_date") - col("create_date") <= timedelta(
        days=within_days
    )
    checkout = when(in_conversion_window, col("next"))
    return with_next_event(samples, checkouts, "email", "create_date", "next").select(
        col("order_id").alias("sample_order_id"),
        checkout.sold_order_id.alias("sold_order_id"),
        checkout.create_date.alias("sold_create_date"),
        checkout.total_price.alias("total_price"),
    )
