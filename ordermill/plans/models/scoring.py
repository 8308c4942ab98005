"""Logistic model that predicts a probability from categorical and numeric features.

Each level of a categorical feature has its own effect on the log-odds. Effects are stored in lookup tables and
joined to the input rows, so there is no limit on feature cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    log1p,
    rint,
    when,
)

from ordermill.sources.scratch import materialize, materialize_with_metrics

# Strength of the shrinkage of each effect towards 0. It is independent of the data size, so it
# regularizes rare levels and has little impact on frequent ones.
SHRINKAGE = 4.0


def log_bucket(amount: Column) -> Column:
    """Bucket an amount on a log scale by rounding ``log1p(abs(amount))`` to the nearest 0.25."""
    return rint(log1p(F.abs(amount.cast("double"))) * 4) / 4


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("cases")) / F.sum(when(value.isNotNull(), col("cases")))


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))


def _fit_category_effects(
    weighted_df: DataFrame, category_col: str, label_col: str
) -> DataFrame:
    """Return each level's log-odds difference between its smoothed rate and the rate ``_log_odds`` predicts."""
    observed = _weighted_mean(col(label_col))
    expected = _weighted_mean(1 / (1 + exp(-col("_log_odds"))))
    fisher_info = F.sum("cases") * expected * (1 - expected)
    smoothed = expected + (observed - expected) * fisher_info / (
        fisher_info + SHRINKAGE
    )
    effect = _log_odds(smoothed) - _log_odds(expected)
    return weighted_df.groupBy(col(category_col).alias("_value")).agg(
        effect.alias("_effect")
    )


def _with_category_effect(
    df: DataFrame, category_col: str, effects: DataFrame
) -> DataFrame:
    """Add a feature's effects to ``_log_odds``. Null is its own level, and unseen levels have zero effect."""
    return (
        df.join(effects, col(category_col).eqNullSafe(col("_value")), "left")
        .withColumn("_log_odds", col("_log_odds") + coalesce("_effect", lit(0.0)))
        .drop("_value", "_effect")
    )


def with_probability(
    input_df: DataFrame,
    train_df: DataFrame,
    label_col: str,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Fit the 0/1 ``label_col`` on ``train_df`` and add its probability to ``input_df`` as ``output_col``.

    Categorical effects are fitted sequentially on the residuals, followed by a regression on ``numeric_cols``.
    The training data is pre-aggregated by feature combination. If ``numeric_cols`` are bucketed, the few
    fitting passes scan a table whose size stays bounded as the training data grows.
    """
    weighted_df, metrics = materialize_with_metrics(
        train_df.groupBy(*categorical_cols, *numeric_cols).agg(
            count("*").alias("cases"), avg(label_col).alias(label_col)
        ),
        cases=F.sum("cases"),
        **{
            column: _weighted_mean(col(column)) for column in [label_col, *numeric_cols]
        },
    )
    train_count = metrics["cases"] or 0
    base_rate = metrics[label_col] or 0.0
    if base_rate in (0, 1):
        # With empty or single-class training data, fall back to the Laplace-smoothed base rate.
        return input_df.withColumn(
            output_col, lit((train_count * base_rate + 1) / (train_count + 2))
        )

    weighted_df, scored_df = (
        df.withColumn("_log_odds", lit(math.log(base_rate / (1 - base_rate))))
        for df in (weighted_df, input_df)
    )
    for category_col in categorical_cols:
        effects = materialize(
            _fit_category_effects(weighted_df, category_col, label_col)
        )
        weighted_df, scored_df = (
            _with_category_effect(df, category_col, effects)
            for df in (weighted_df, scored_df)
        )

    centred_cols = [
        coalesce(col(column) - metrics[column], lit(0.0)) for column in numeric_cols
    ]
    features = array_to_vector(
        array(
            *centred_cols,
            *[col(column).isNull().cast("double") for column in numeric_cols],
        )
    )
    # Spark scales the penalty by the total weight in each IRLS iteration, which is roughly this variance.
    reg_param = SHRINKAGE / (train_count * base_rate * (1 - base_rate))
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol=label_col,
        weightCol="cases",
        offsetCol="_log_odds",
        predictionCol=output_col,
        regParam=reg_param,
        tol=1e-4,
    )
    model = regression.fit(weighted_df.withColumn("features", features))
    return model.transform(scored_df.withColumn("features", features)).select(
        *input_df.columns, output_col
    )
