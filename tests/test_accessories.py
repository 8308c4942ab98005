from ordermill.plans.accessories import affinity, designers
from tests.support import collect_tuples

DESIGNERS = [
    {"customer_number": 1, "designer_location": "North", "designer_name": None},
    {"customer_number": 2, "designer_location": "North", "designer_name": "Ann"},
    {"customer_number": 3, "designer_location": "North", "designer_name": "Ann"},
    {"customer_number": 4, "designer_location": "South", "designer_name": "Bob"},
]


def make_sale(
    customer_number: int,
    effective_date: str,
    item: str | None = "0-CT15",
    order: int = 1,
) -> dict:
    line = {"order_number": order, "line_number": 1, "quantity": 5}
    return {
        **line,
        "customer_number": customer_number,
        "effective_date": effective_date,
        "item": item,
    }


def test_scorecard_counts_lines_and_leaves_empty_cells_null(spark, tables):
    lines = [
        make_sale(1, "2017-12-31"),
        make_sale(2, "2018-03-24"),
        make_sale(3, "2018-03-24"),
        make_sale(4, "2016-01-05", "0-NEW"),
    ]
    source = tables(customer_accounts=DESIGNERS, sales_details=lines)
    assert len(set(designers.SCORED_ITEMS)) == 30
    assert collect_tuples(designers.accessories_scorecard(spark, source)) == [
        ("North", "Ann", None, None, None, 2, 2, 2, 2, 2),
        ("North", None, None, None, None, 1, None, None, 1, None),
    ]
    pinned_periods = {
        "pinned_week": 262,
        "pinned_month": 1,
        "pinned_year": 2016,
        "pinned_since": "2016-01-06",
    }
    custom_scorecard_df = designers.accessories_scorecard(
        spark, source, today="2016-01-20", items=["0-NEW"], **pinned_periods
    )
    assert collect_tuples(custom_scorecard_df) == [
        ("South", "Bob", 1, 1, 1, None, None, 1, 1, None)
    ]


def test_attach_rate_counts_each_order_once_per_designer(spark, tables):
    lines = [
        make_sale(2, "2018-03-01"),
        make_sale(3, "2018-03-02"),
        make_sale(2, "2018-03-01", None, order=2),
    ]
    rates_df = designers.accessory_attach_rate(
        spark, tables(customer_accounts=DESIGNERS, sales_details=lines)
    )
    assert collect_tuples(rates_df) == [("North", "Ann", 2018, 3, 2, 1, 0.5)]


def test_affinity_counts_orders_rather_than_lines(spark, tables):
    cabinet, tray, bin_, trim = range(4)
    baskets = [[cabinet, cabinet, tray, tray, bin_], [cabinet, tray], [bin_], [trim]]
    lines = [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]
    work_order_fields = {"system_number": 1, "work_order_type": "WO"}
    source = tables(
        products=[
            {"product_number": n, "product_code": code, "model_number": code}
            for n, code in enumerate(["B12", "0-TRAY", "0-BIN", "TRIM"])
        ],
        cart_items=[
            {
                "cart_item_id": n,
                "order_id": order,
                "product_number": product,
                "cart_item_status": "CL",
            }
            | (work_order_fields if product == cabinet else {})
            for n, (order, product) in enumerate(lines)
        ],
    )
    assert sorted(collect_tuples(affinity.accessory_affinity(spark, source))) == [
        ("B12", "0-BIN", 2, 1, 0.5, 1.0),
        ("B12", "0-TRAY", 1, 2, 1.0, 2.0),
    ]
