"""Test the models for holdout accuracy and data leakage."""

import math
import random
from datetime import date, datetime, timedelta

import pytest

from ordermill.plans.models.anomalies import revenue_anomaly_alerts
from ordermill.plans.models.cancellations import line_cancellation_model
from ordermill.plans.models.forecast import daily_revenue_forecast
from ordermill.plans.models.opportunities import opportunity_win_model
from ordermill.plans.models.scoring import with_probability
from tests.support import (
    collect_multiset,
    run_duckdb,
    create_df,
    read_rows,
    collect_tuples,
    values,
)

OUTCOME_SQL_BY_MODEL = {
    opportunity_win_model: """
        SELECT opportunity_id, (count(*) FILTER (kind = 'conversion' AND checkout_amount >= 1000) > 0)::INT
        FROM funnel_facts
        WHERE opportunity_id IS NOT NULL
        GROUP BY opportunity_id
        HAVING min(created_date) FILTER (kind = 'opportunity') >= DATE '2017-10-01'
    """,
    line_cancellation_model: """
        SELECT order_number, line_number, (count(cancel_date) > 0)::INT
        FROM sales_details
        GROUP BY order_number, line_number
        HAVING min(order_date) >= DATE '2017-10-01'
    """,
}
DAILY_REVENUE_SQL = """
    SELECT create_date::DATE,
           sum(list_sum([0, total_price, adjust_amount, -discount_amount, shipping_surcharge, delivery_charge, tax,
                         -total_coupon_discounted, special_promotion_value]))
    FROM sold_orders
    WHERE create_date >= DATE '2015-10-01'
    GROUP BY ALL
"""
FIRST_FORECAST_DAY = date(2018, 2, 15)


def get_scores_by_key(predictions) -> dict:
    return {
        tuple(key): probability for *key, _, probability in collect_tuples(predictions)
    }


def run_and_validate_model(spark, model, source: str):
    """Run a model, compare its keys and labels with the reference SQL, and check that each probability is in [0, 1]."""
    predictions = model(spark, source).toArrow()
    assert collect_multiset(
        predictions, *predictions.column_names[:-1]
    ) == collect_multiset(run_duckdb(source, OUTCOME_SQL_BY_MODEL[model]))
    assert all(
        0 <= probability <= 1 for probability in get_scores_by_key(predictions).values()
    )
    return predictions


@pytest.mark.parametrize(
    ("model", "least_area", "largest_bias"),
    [(opportunity_win_model, 0.68, 0.08), (line_cancellation_model, 0.64, 0.04)],
)
def test_holdout_auc_and_bias_meet_thresholds(
    spark, large, model, least_area, largest_bias
):
    predictions_pdf = run_and_validate_model(spark, model, large).to_pandas()
    labels = predictions_pdf.iloc[:, -2]
    probabilities = predictions_pdf.iloc[:, -1]
    positive_count = labels.sum()
    negative_count = (1 - labels).sum()
    roc_auc = (
        (
            probabilities.rank()[labels == 1].sum()
            - positive_count * (positive_count + 1) / 2
        )
        / positive_count
        / negative_count
    )
    assert roc_auc >= least_area
    assert abs(probabilities.mean() - labels.mean()) <= largest_bias


def test_win_scores_ignore_status_holdout_conversions_and_row_order(
    spark, awkward, tables
):
    scores = get_scores_by_key(
        run_and_validate_model(spark, opportunity_win_model, awkward)
    )
    facts = [
        {**fact, "status": "Won", "packet_sent_date": None}
        for fact in reversed(read_rows(awkward, "funnel_facts"))
        if fact["kind"] != "conversion" or (fact["opportunity_id"],) not in scores
    ]
    assert len(set(scores.values())) > 1
    assert get_scores_by_key(
        opportunity_win_model(spark, tables(funnel_facts=facts))
    ) == pytest.approx(scores, abs=1e-9)


def test_cancellation_scores_ignore_post_booking_data(spark, awkward, tables):
    scores = get_scores_by_key(
        run_and_validate_model(spark, line_cancellation_model, awkward)
    )
    post_booking_updates = {
        "cancel_date": "2019-01-01",
        "ship_date": None,
        "is_open": 0,
        "order_status_code": "gone",
    }
    lines = [
        (
            {**line, **post_booking_updates}
            if (line["order_number"], line["line_number"]) in scores
            else line
        )
        for line in reversed(read_rows(awkward, "sales_details"))
    ]
    unseen_category_line = {
        "order_number": -1,
        "line_number": 1,
        "order_date": "2018-01-01",
        "term": "never seen",
    }
    new_scores = get_scores_by_key(
        line_cancellation_model(
            spark, tables(sales_details=[*lines, unseen_category_line])
        )
    )
    assert 0 < new_scores.pop((-1, 1)) < 1
    assert len(set(scores.values())) > 1 and new_scores == pytest.approx(
        scores, abs=1e-9
    )


def test_scoring_distinguishes_least_frequent_categories_at_high_cardinality(spark):
    owner_expr = "CASE WHEN id < 100 THEN 'good' WHEN id < 200 THEN 'bad' ELSE string(id div 110) END AS owner"
    label_expr = "int(id % 10 < CASE WHEN id < 100 THEN 9 WHEN id < 200 THEN 1 ELSE 5 END) AS sold"
    train_df = spark.range(5_002 * 110).selectExpr(
        owner_expr, label_expr, "1.0D AS budget"
    )
    test_df = create_df(
        spark,
        "owner string, budget double",
        [(name, 1.0) for name in ("good", "bad", "4000", "new", None)],
    )
    scores = dict(
        collect_tuples(
            with_probability(
                test_df, train_df, "sold", ["owner"], ["budget"], "chance"
            ),
            "owner",
            "chance",
        )
    )
    assert scores == pytest.approx(
        {"good": 0.85, "bad": 0.15, "4000": 0.5, "new": 0.5, None: 0.5}, abs=0.02
    )


@pytest.mark.parametrize(("past_cases", "probability"), [(0, 0.5), (8, 0.1)])
def test_empty_or_single_class_training_data_falls_back_to_smoothed_rate(
    spark, tables, past_cases, probability
):
    days = ["2018-01-01"] + ["2017-01-01"] * past_cases
    facts = [
        {"kind": "opportunity", "opportunity_id": str(n), "created_date": day}
        for n, day in enumerate(days)
    ]
    assert collect_tuples(opportunity_win_model(spark, tables(funnel_facts=facts))) == [
        ("0", 0, probability)
    ]


def run_and_validate_forecast(spark, source: str) -> list[tuple]:
    rows = sorted(collect_tuples(daily_revenue_forecast(spark, source)))
    revenue_by_day = dict(collect_tuples(run_duckdb(source, DAILY_REVENUE_SQL)))
    days = [FIRST_FORECAST_DAY + timedelta(days=n) for n in range(28)]
    assert [(day, actual) for day, actual, _ in rows] == [
        (day, revenue_by_day.get(day, 0)) for day in days
    ]
    assert all(math.isfinite(forecast) and forecast >= 0 for _, _, forecast in rows)
    return rows


def test_forecast_outperforms_historical_mean_baseline(spark, large):
    rows = run_and_validate_forecast(spark, large)
    historical_total = sum(
        revenue
        for day, revenue in collect_tuples(run_duckdb(large, DAILY_REVENUE_SQL))
        if day < FIRST_FORECAST_DAY
    )
    historical_mean = historical_total / (FIRST_FORECAST_DAY - date(2015, 10, 1)).days
    total_abs_error = sum(abs(float(actual) - forecast) for _, actual, forecast in rows)
    assert total_abs_error <= 0.8 * float(
        sum(abs(actual - historical_mean) for _, actual, _ in rows)
    )


def test_forecast_ignores_checkouts_after_training_cutoff(spark, awkward, tables):
    cutoff = datetime(2018, 2, 15)
    historical_rows = [
        row
        for row in read_rows(awkward, "sold_orders")
        if row["create_date"] and row["create_date"] < cutoff
    ]
    sources = (awkward, tables(sold_orders=historical_rows))
    full_data_forecast, history_only_forecast = (
        [forecast for _, _, forecast in run_and_validate_forecast(spark, source)]
        for source in sources
    )
    assert max(full_data_forecast) > 0 and full_data_forecast == pytest.approx(
        history_only_forecast, rel=1e-9
    )


@pytest.mark.parametrize(
    "days", [[], ["2018-02-14"], ["2015-10-01"]], ids=["none", "last day", "first day"]
)
def test_forecast_handles_empty_or_sparse_history(spark, tables, days):
    source = tables(
        sold_orders=[
            {"sold_order_id": 1, "create_date": day, "total_price": 100} for day in days
        ]
    )
    assert (
        max(forecast for _, _, forecast in run_and_validate_forecast(spark, source))
        < 1000
    )


def test_alerts_detect_outlier_and_level_shift_but_ignore_volume_spike(spark, tables):
    rng = random.Random(7)
    start_date = date(2017, 1, 1)
    high_volume_day = 80
    outlier_day = 100
    shift_start_day = 130
    checkouts, orders, lines = [], [], []
    for day in range(150):
        for _ in range(60 if day == high_volume_day else 10):
            order_id = len(orders)
            price = rng.randrange(500, 1500)
            entered_amount = round(
                price * rng.uniform(0.8, 1.2) * (2 if day == outlier_day else 1)
            )
            booked_amount = round(
                entered_amount
                * rng.uniform(0.7, 0.9)
                * (0.93 if day >= shift_start_day else 1)
            )
            checkout_date, entry_date = (
                str(start_date + timedelta(days=day + delay))
                for delay in (0, rng.randrange(3))
            )
            checkouts.append(
                {
                    "sold_order_id": order_id,
                    "create_date": checkout_date,
                    "total_price": price,
                }
            )
            orders.append(
                {
                    "order_id": order_id,
                    "sold_order_id": order_id,
                    "create_date": entry_date,
                    "order_total": entered_amount,
                }
            )
            lines.append(
                {
                    "order_number": order_id,
                    "line_number": 1,
                    "web_order_number": order_id,
                    "sales": booked_amount,
                }
            )
    source = tables(
        sold_orders=checkouts, web_orders=orders, sales_details=lines + lines[900:930]
    )
    alerts_df = revenue_anomaly_alerts(spark, source).where("alert")
    actual_alerts = {
        (step, (day - start_date).days)
        for step, day in collect_tuples(alerts_df, "step", "order_day")
    }
    expected_shift_alerts = {("booking", day) for day in range(shift_start_day, 150)}
    assert actual_alerts - expected_shift_alerts == {("entry", outlier_day)}
    assert all(
        day < shift_start_day + 7 for _, day in expected_shift_alerts - actual_alerts
    )


@pytest.mark.parametrize("kind", ["typical", "awkward", "empty"])
def test_alerts_are_rare_and_never_null(spark, request, kind):
    alerts = values(
        revenue_anomaly_alerts(spark, request.getfixturevalue(kind)), "alert"
    )
    assert None not in alerts and sum(alerts) <= 0.05 * len(alerts)
