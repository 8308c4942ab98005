from datetime import date

from ordermill.plans.funnel import channels, history, month_to_date
from ordermill.sources.export import Export
from tests.support import collect_tuples


def make_contact(contact_id: int, day: str) -> dict:
    return {"kind": "contact", "contact_id": contact_id, "created_date": day}


def make_conversion(opportunity_id: str, day: str, amount: int = 1000) -> dict:
    return {
        "kind": "conversion",
        "opportunity_id": opportunity_id,
        "erp_order_date": day,
        "checkout_amount": amount,
    }


def test_mtd_leads_cover_fiscal_month_through_yesterday(spark, tables):
    contacts = [
        (1, "2017-12-30"),
        (2, "2017-12-31"),
        (2, "2018-01-02"),
        (3, "2018-01-03"),
    ]
    source = tables(
        funnel_facts=[make_contact(contact_id, day) for contact_id, day in contacts]
    )
    assert collect_tuples(
        month_to_date.mtd_leads(spark, source, today="2018-01-03")
    ) == [(1,)]


def test_mtd_sales_include_current_business_day_and_following_weekend(spark, tables):
    friday = "2018-03-16"
    sunday = "2018-03-18"
    monday = "2018-03-19"
    below_threshold = [make_conversion("small", friday, 999)] * 2
    source = tables(
        funnel_facts=[
            make_conversion("a", friday),
            make_conversion("b", sunday),
            make_conversion("c", monday),
            *below_threshold,
        ]
    )
    assert collect_tuples(
        month_to_date.mtd_sold_opportunities(spark, source, today=friday)
    ) == [(2,)]
    assert collect_tuples(
        month_to_date.mtd_sold_opportunities(spark, source, today=friday, min_amount=1)
    ) == [(3,)]


def test_assigned_opportunity_created_by_designer_counts_twice(spark, tables):
    base_opportunity = {
        "kind": "opportunity",
        "assigned_flag": 1,
        "creator_name": "Ann",
        "created_date": "2018-03-01",
        "assigned_date": "2018-03-02",
    }
    source = tables(
        funnel_facts=[
            {**base_opportunity, "opportunity_id": "a", "designer_owner": "Bob"},
            {**base_opportunity, "opportunity_id": "unowned"},
        ],
        setup_codes=[
            {"kind": "designer_creator", "code_number": n, "creator_name": "Ann"}
            for n in (1, 2)
        ],
    )
    assert collect_tuples(month_to_date.mtd_assigned_opportunities(spark, source)) == [
        (1, 1, 2)
    ]


def test_date_outside_fiscal_calendar_returns_zero_and_logs_warning(
    spark, awkward, caplog
):
    assert collect_tuples(
        month_to_date.mtd_sessions(spark, awkward, today="2030-01-01")
    ) == [(0,)]
    assert "2030-01-01 is not in the fiscal calendar" in caplog.text


def test_funnel_history_matches_report_for_past_date(spark, typical, tmp_path):
    month_to_date.mtd_funnel_report(
        spark, typical, today="2017-09-22", output=tmp_path, file_format="csv"
    )
    report_rows = collect_tuples(
        Export(spark, tmp_path).read(),
        "period",
        "sessions",
        "leads",
        "designed",
        "sold",
    )
    metrics_by_day = {
        day: tuple(metrics)
        for day, *metrics in collect_tuples(history.mtd_funnel_history(spark, typical))
    }
    assert report_rows == [
        ("this_year", *metrics_by_day[date(2017, 9, 22)]),
        ("last_year", *metrics_by_day[date(2016, 9, 23)]),
    ]


def test_sale_is_attributed_to_first_opportunity_channel(spark, tables):
    opportunity = {"kind": "opportunity", "opportunity_id": "a"}
    source = tables(
        funnel_facts=[
            *[
                {**make_contact(contact_id, "2018-03-01"), "channel": "search"}
                for contact_id in (1, 2)
            ],
            {**opportunity, "created_date": "2018-01-01", "channel": "search"},
            {
                **opportunity,
                "created_date": "2018-02-01",
                "channel": "ads",
                "packet_sent_date": "2018-03-02",
            },
            *[
                make_conversion("a", "2018-03-05"),
                make_conversion("a", "2018-03-06"),
                make_conversion("unknown", "2018-03-05"),
            ],
        ]
    )
    assert set(collect_tuples(channels.channel_funnel(spark, source))) == {
        (2018, 3, "search", 0, 2, 0, 1, 0.5),
        (2018, 3, "ads", 0, 0, 1, 0, None),
        (2018, 3, None, 0, 0, 0, 1, None),
    }
