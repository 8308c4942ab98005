"""Generate small synthetic tables with as many edge cases as the declared keys allow.

Values are sampled from small pools to produce duplicate keys, orphaned or cyclic references, and ties. Every nullable
column, array, array element and struct field is occasionally null, and timestamps cluster around report boundaries.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructType,
    TimestampNTZType,
)

from ordermill.sources.schemas import SCHEMAS
from tests.support import make_calendar_rows

NULL_FRACTION = 0.06

TEXTS = [
    "",
    " ",
    "a",
    "A ",
    "b,c",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nline",
    "é😀",
    "～",
    "\\N",
]

BOUNDARY_DATES = [
    "2014-12-31",
    "2016-01-03",
    "2017-03-01",
    "2017-03-22",
    "2017-09-30",
    "2017-11-01",
    "2017-11-05 01:30",
    "2017-11-15",
    "2017-11-20",
    "2017-12-01",
    "2017-12-10",
    "2017-12-27",
    "2017-12-31",
    "2018-01-01",
    "2018-01-21",
    "2018-01-31",
    "2018-02-16",
    "2018-02-25",
    "2018-02-27 12:00",
    "2018-03-01",
    "2018-03-10",
    "2018-03-11 02:30",
    "2018-03-13 12:00",
    "2018-03-20 12:00",
    "2018-03-21",
    "2018-03-21 12:00",
    "2019-06-01",
]
TIME_OFFSETS = [timedelta(0)] * 4 + [
    timedelta(microseconds=-1),
    timedelta(seconds=300),
    timedelta(days=1),
]
TIMESTAMPS = [
    datetime.fromisoformat(text) + offset
    for text in BOUNDARY_DATES
    for offset in TIME_OFFSETS
]

CODES = [
    "0-CT15",
    "0-TBR-C",
    "0-ct15",
    "0-X-1",
    "SV0252",
    "SV0900",
    "SVX",
    "sv0",
    "BS1234",
    "BS123",
    "BS😀\n34",
    'W- B12"',
    "W-B12AR",
    "W-B12AL ",
    "PLAIN",
    "PLAIN-",
    "",
]
STATUSES = ["AO"] * 14 + ["OO"] * 5 + ["D", "D", "O", "ao", " oo ", "ß", "CL", ""]
CUSTOMERS = [1] * 10 + list(range(0, 33))
ORDERS = [1] * 20 + list(range(-2, 303))
ERP_ORDERS = [7] * 20 + list(range(90))
CATEGORIES = list(range(0, 33))
EMAILS = [
    f"{name}@example.test"
    for name in ["ann", " ANN", "bob", "émile", "Émile", *range(60)]
] + ["", " "]
PHONES = ["0000000000", "555", "5550100", "(555) 010-0001", "５５５０１００００１"] + [
    f"555010{n:04}" for n in range(900)
]
NAMES = ["Ann", "ann", "Bob", "", "To Be Assigned", "～", "😀"]

VALUE_POOLS = {
    "order_status": STATUSES,
    "cart_item_status": STATUSES,
    "product_code": CODES,
    "item": CODES,
    "order_id": ORDERS,
    "web_order_number": ORDERS,
    "sold_order_id": [1] * 20 + list(range(-5, 60)),
    "quote_id": list(range(50)),
    "order_number": ERP_ORDERS,
    "document_number": ERP_ORDERS[:-20] + [99],
    "original_order_number": [None] * 500 + list(range(95)),
    "user_id": [1] * 15 + list(range(43)),
    "customer_number": CUSTOMERS,
    "base_customer_number": [2, 3],
    "ship_to_numbers": CUSTOMERS,
    "product_number": list(range(63)),
    "category_ids": CATEGORIES,
    "parent_category_id": [0] * 12 + CATEGORIES,
    "category_type_code": ["S3", "S3", "QP", "QC", "QC", "qp"],
    "category_code": ["BASE", "WALL", "all other items"],
    "sequence_type": ["WO", "WO", "PK"],
    "sequence_value": ["BASE", "WALL", "BS item numbers", "all other items"],
    "build_warehouse": ["W1", "W2", "W1 "],
    "service_code": ["GND", "AIR"],
    "default_mot": ["GRR", "grr", "LTL"],
    "address_is_ship_to": [1, 1, 1, 0, 2],
    "product_category": ["C1", "C2", "UNK"],
    "prodcat": ["C1", "C2", "UNK"],
    "product_type": ["K", "K", "K", "k"],
    "system_number": [None, 1, 2],
    "work_order_type": [None, "WO", ""],
    "order_sort": [-1000, -1, 0, 1000, 1001, 2000],
    "extended_price": [199, 1, -250, 10000, 2**62],
    "branch": [5, 52, 5000, 5200],
    "branch_number": [5, 52, 5000, 5200, 5200, 5200, 9],
    "customer_type": ["PRO", "PRO", "PRO", "pro", "RETAIL", ""],
    "order_type": ["website", "2020", "XX", "Website"],
    "payment_option": ["By Phone", "by phone", "Card"],
    "style_id": ["179", "198", "199", "0179", "STYLE179", "STYLE198", "style179"],
    "sku": ["99-SDR1", "99-sdr1", "CHIP", ""],
    "email": EMAILS + [f"{n}@example.test" for n in range(100, 250)],
    "user_name": EMAILS,
    "phone": PHONES,
    "alt_phone": PHONES,
    "phone_number": ["55", "5550100001", "5" * 30, "😀550100001"],
    "kind": [
        "activity",
        "contact",
        "opportunity",
        "opportunity",
        "conversion",
        "Contact",
    ],
    "contact_id": list(range(40)),
    "opportunity_id": ["", "o1", "O1"] + [f"O{n}" for n in range(60)],
    "status": ["Open", "Open", "duplicate", "Duplicate", "Training or Test Data"],
    "designer_owner": NAMES,
    "creator_name": NAMES,
    "designer_name": NAMES,
    "designer_location": ["North", "north", ""],
    "checkout_amount": ["999.9999", 1000, 5000],
    "visibility_type": ["all", "all", "ALL"],
}
SETUP_NUMBERS = {
    "category": range(0, 31),
    "branch": (5, 52, 5000, 5200),
    "site": range(3),
    "designer_creator": range(4),
    "shipping_option": (0, 1, 2),
    "shipping_service": (-1, 1, 2),
    "carrier_route": range(9),
    "item_sequence": range(24),
    "visibility": range(30),
}


def _generate_value(rng: random.Random, name: str, data_type: DataType):
    if rng.random() < NULL_FRACTION:
        return None
    if isinstance(data_type, ArrayType):
        return [
            _generate_value(rng, name, data_type.elementType)
            for _ in range(rng.choice([0, 1, 1, 2, 3, 4]))
        ]
    if isinstance(data_type, StructType):
        return {
            field.name: _generate_value(rng, field.name, field.dataType)
            for field in data_type
        }
    if name in VALUE_POOLS:
        return rng.choice(VALUE_POOLS[name])
    if isinstance(data_type, DateType):
        return rng.choice(TIMESTAMPS).date()
    pools_by_type = {
        StringType: TEXTS,
        TimestampNTZType: TIMESTAMPS,
        DecimalType: [0, 0, 100, "1.9901", "-2.5"],
    }
    return rng.choice(pools_by_type.get(type(data_type), [1, 1, 1, 0, 2, -1]))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(table: str, keys) -> list[dict]:
        rows = [
            {
                **{
                    c.name: _generate_value(rng, c.name, c.dataType)
                    for c in SCHEMAS[table]
                },
                **key,
            }
            for key in keys
        ]
        return rng.sample(rows, len(rows))

    def generate_rows_with_ids(table: str, stop_id: int) -> list[dict]:
        return generate_rows(
            table, ({SCHEMAS[table].names[0]: row_id} for row_id in range(-1, stop_id))
        )

    def add_duplicates(rows: list[dict], **overrides) -> list[dict]:
        return (
            rows
            + rng.sample(rows, 40)
            + [{**row, **overrides} for row in rng.sample(rows, 40)]
        )

    line_keys = (
        {"order_number": rng.choice(ERP_ORDERS), "line_number": rng.randrange(6)}
        for _ in range(700)
    )
    quote_keys = (
        {"order_id": n, "quote_type": quote_type}
        for n in range(60)
        for quote_type in ("SQ", "2020SQ", "sq")
    )
    funnel_keys = ({"kind": rng.choice(VALUE_POOLS["kind"])} for _ in range(900))
    code_keys = (
        {"kind": kind, "code_number": n}
        for kind, numbers in SETUP_NUMBERS.items()
        for n in numbers
    )
    return {
        "sales_details": add_duplicates(
            generate_rows("sales_details", line_keys), serial_number="again"
        ),
        "web_orders": generate_rows_with_ids("web_orders", 300),
        "cart_items": generate_rows_with_ids("cart_items", 1200),
        "sold_orders": generate_rows_with_ids("sold_orders", 400),
        "quote_headers": generate_rows("quote_headers", quote_keys),
        "sample_orders": generate_rows_with_ids("sample_orders", 200),
        "customer_accounts": generate_rows_with_ids("customer_accounts", 30),
        "site_users": generate_rows_with_ids("site_users", 40),
        "funnel_facts": add_duplicates(
            generate_rows("funnel_facts", funnel_keys), created_date="2018-03-05"
        ),
        "products": generate_rows_with_ids("products", 60),
        "setup_codes": generate_rows("setup_codes", code_keys),
        "fiscal_calendar": [
            day
            for day in make_calendar_rows()
            if day["fiscal_date"].isoformat() != "2018-03-02"
        ],
    }
