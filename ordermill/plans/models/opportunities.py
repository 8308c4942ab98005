"""Win probability model for new sales opportunities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ordermill.functions.dates import TimestampLike, coerce_date
from ordermill.plans.funnel import measures
from ordermill.plans.models.scoring import log_bucket, with_probability
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import Source, read_table

CATEGORICAL_FEATURES = ["channel", "creator_name", "designer_owner"]


def opportunity_win_model(
    spark: SparkSession, source: Source, *, cutoff: TimestampLike = "2017-10-01"
) -> DataFrame:
    """Train on opportunities created before ``cutoff`` and score those created on or after it.

    Features come from each opportunity's earliest record: channel, budget, creator and owner. Status and
    conversions are excluded to avoid target leakage. ``sold`` is the outcome observed so far.
    """
    is_opportunity = (col("kind") == "opportunity") & col("created_date").isNotNull()
    is_sale = measures.sold().applies
    feature_struct = struct(
        "created_date", *CATEGORICAL_FEATURES, log_bucket(col("budget")).alias("budget")
    )
    opportunities = materialize(
        read_table(spark, source, "funnel_facts")
        .filter(col("opportunity_id").isNotNull() & (is_opportunity | is_sale))
        .groupBy("opportunity_id")
        .agg(
            F.min(when(is_opportunity, feature_struct)).alias("first"),
            F.max(is_sale.cast("int")).alias("sold"),
        )
        .select("opportunity_id", "sold", "first.*")
    )
    is_new = col("created_date") >= coerce_date(cutoff)
    return with_probability(
        opportunities.filter(is_new),
        opportunities.filter(~is_new),
        "sold",
        CATEGORICAL_FEATURES,
        ["budget"],
        "win_probability",
    ).select("opportunity_id", "sold", "win_probability")
