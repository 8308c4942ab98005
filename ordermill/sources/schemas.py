"""Declared schemas of the input tables.

Only the primary keys in ``KEYS`` are guaranteed to be non-null and unique. Any other column may be null,
any other key may have duplicates, and foreign keys may have no matching row.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
STRING = StringType()
AMOUNT = DecimalType(19, 4)
TIMESTAMP_NTZ = TimestampNTZType()
DATE = DateType()


def make_struct(**columns: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per ERP order line. Lines may be resent, as exact duplicates or with a different serial number.
SALES_DETAILS = make_struct(
    order_number=LONG,
    line_number=INT,
    branch=INT,
    customer_number=LONG,
    customer_name=STRING,
    ship_to=LONG,
    sales_rep=LONG,
    sales_rep_name=STRING,
    web_order_number=LONG,
    original_order_number=LONG,
    ship_number=LONG,
    work_order_number=LONG,
    is_open=INT,
    quantity=INT,
    counts_for_revenue=INT,
    order_status_code=STRING,
    last_status_code=STRING,
    item=STRING,
    item_desc=STRING,
    item_desc2=STRING,
    credit_hold=STRING,
    shipping_method=STRING,
    warehouse=STRING,
    order_method=STRING,
    erp_order_type=STRING,
    line_type=STRING,
    term=STRING,
    hold_code=STRING,
    transaction_originator=STRING,
    customer_po=STRING,
    kit_item_number=STRING,
    kit_component_number=STRING,
    bid=STRING,
    unit_volume_of_measure=STRING,
    serial_number=STRING,
    work_order_type=STRING,
    wo_finish=STRING,
    wo_species=STRING,
    wo_style=STRING,
    sales=AMOUNT,
    sales_shippable=AMOUNT,
    comm_cost=AMOUNT,
    cost=AMOUNT,
    original_cost=AMOUNT,
    discount=AMOUNT,
    unit_volume=AMOUNT,
    order_date=TIMESTAMP_NTZ,
    cancel_date=TIMESTAMP_NTZ,
    ship_date=TIMESTAMP_NTZ,
    promise_date=TIMESTAMP_NTZ,
    request_date=TIMESTAMP_NTZ,
    invoice_date=TIMESTAMP_NTZ,
    promised_dlvy_date=TIMESTAMP_NTZ,
    schd_pick_date=TIMESTAMP_NTZ,
    delivery_date=TIMESTAMP_NTZ,
    effective_date=DATE,
)

# One row per order entered in the web shop. The columns from cabinet_order_id to extension_create_date
# are its extension record, which links it to a checkout, quote, sample order and opportunity.
WEB_ORDERS = make_struct(
    order_id=LONG,
    order_number=LONG,
    user_id=LONG,
    order_group_id=LONG,
    approver_number=LONG,
    customer_ship_to_number=LONG,
    shipping_service_id=INT,
    home_delivery=INT,
    is_blind_shipment=INT,
    is_partial_shipment_allowed=INT,
    is_bid_sale=INT,
    is_taxable=INT,
    send_ack_flag=INT,
    order_status=STRING,
    po_number=STRING,
    comments=STRING,
    shipping_comments=STRING,
    build_comments=STRING,
    erp_call=STRING,
    rma_claim=STRING,
    payment_method=STRING,
    reference_id=STRING,
    card_number=STRING,
    csc=STRING,
    expiration_date=STRING,
    order_total=AMOUNT,
    order_tax=AMOUNT,
    order_freight=AMOUNT,
    order_freight_cost=AMOUNT,
    create_date=TIMESTAMP_NTZ,
    update_date=TIMESTAMP_NTZ,
    date_entered=TIMESTAMP_NTZ,
    release_date=TIMESTAMP_NTZ,
    estimated_shipping_date=TIMESTAMP_NTZ,
    cabinet_order_id=LONG,
    sold_order_id=LONG,
    quote_id=LONG,
    sample_order_id=LONG,
    branch_number=INT,
    cabinet_count=INT,
    is_unassigned=INT,
    customer_name=STRING,
    style_id=STRING,
    opportunity_id=STRING,
    opportunity_name=STRING,
    guid=STRING,
    order_type=STRING,
    cubic_total=AMOUNT,
    weight=AMOUNT,
    extension_create_date=TIMESTAMP_NTZ,
    addresses=ArrayType(make_struct(address_is_ship_to=INT, default_mot=STRING)),
)

# One row per web order line. document_number and extended_price (in hundredths) are the values sent to the ERP.
CART_ITEMS = make_struct(
    cart_item_id=LONG,
    order_id=LONG,
    user_id=LONG,
    product_number=LONG,
    system_number=LONG,
    system_revision=INT,
    quantity=INT,
    original_quantity=INT,
    selected=INT,
    order_sort=INT,
    routing_op_seq=INT,
    cart_item_status=STRING,
    product_category=STRING,
    elite_style=STRING,
    multi_option=STRING,
    build_warehouse=STRING,
    work_order_type=STRING,
    quoted_price=AMOUNT,
    create_date=TIMESTAMP_NTZ,
    document_number=LONG,
    extended_price=LONG,
    segments=ArrayType(
        make_struct(
            scfid=LONG,
            prodcat=STRING,
            segno=INT,
            forwo=INT,
            notreqd=INT,
            itemdesc=STRING,
            udc=STRING,
            udcval=STRING,
            partmarkup=AMOUNT,
        )
    ),
    instructions=ArrayType(make_struct(seq=INT, text=STRING)),
)

# One row per checkout.
SOLD_ORDERS = make_struct(
    sold_order_id=LONG,
    order_type=STRING,
    order_number=LONG,
    order_name=STRING,
    customer_number=LONG,
    user_id=LONG,
    total_price=AMOUNT,
    csr=STRING,
    acd=STRING,
    adjust_amount=AMOUNT,
    discount=AMOUNT,
    discount_amount=AMOUNT,
    shipping_surcharge=AMOUNT,
    delivery_charge=AMOUNT,
    tax=AMOUNT,
    payment_option=STRING,
    tracking_number=STRING,
    create_date=TIMESTAMP_NTZ,
    update_date=TIMESTAMP_NTZ,
    style_id=STRING,
    chk_profile_overwrite=INT,
    delivery_condition=STRING,
    delivery_comment=STRING,
    total_coupon_discounted=AMOUNT,
    special_promotion_value=AMOUNT,
    total_price_discounted=AMOUNT,
    adjust_amount_discounted=AMOUNT,
    quote_id=LONG,
    cards=ArrayType(make_struct(card_token=STRING, card_amount=AMOUNT)),
)

# One row per saved quote. order_id is the quote ID and is only unique within a quote_type.
QUOTE_HEADERS = make_struct(
    order_id=LONG,
    quote_type=STRING,
    user_id=LONG,
    customer_number=LONG,
    quote_name=STRING,
    csr=STRING,
    acd=STRING,
    style_id=STRING,
    freight_cost=AMOUNT,
    adjust_amount=AMOUNT,
    total_price=AMOUNT,
    multiplier=AMOUNT,
    special_promotion_value=AMOUNT,
    create_date=TIMESTAMP_NTZ,
    update_date=TIMESTAMP_NTZ,
)

# One row per order of door and colour samples.
SAMPLE_ORDERS = make_struct(
    order_id=LONG,
    create_date=TIMESTAMP_NTZ,
    update_date=TIMESTAMP_NTZ,
    email=STRING,
    phone=STRING,
    alt_phone=STRING,
    bill_first_name=STRING,
    bill_last_name=STRING,
    bill_address=STRING,
    bill_apt_suite=STRING,
    bill_city=STRING,
    bill_state=STRING,
    bill_zip=STRING,
    ship_first_name=STRING,
    ship_last_name=STRING,
    ship_address=STRING,
    ship_apt_suite=STRING,
    ship_city=STRING,
    ship_state=STRING,
    ship_zip=STRING,
    total_price=AMOUNT,
    tax=AMOUNT,
    freight_cost=AMOUNT,
    discount_total=AMOUNT,
    details=ArrayType(
        make_struct(
            id=LONG,
            line_number=INT,
            sku=STRING,
            part_category=STRING,
            quantity=INT,
            price=AMOUNT,
            create_date=TIMESTAMP_NTZ,
        )
    ),
)

CUSTOMER_ACCOUNTS = make_struct(
    customer_number=LONG,
    branch_number=INT,
    customer_type=STRING,
    is_credit_restricted=INT,
    account_manager=LONG,
    account_manager_name=STRING,
    designer_location=STRING,
    designer_name=STRING,
    ship_to_numbers=ArrayType(LONG),
)

# One row per user account. A customer may have multiple users.
SITE_USERS = make_struct(
    user_id=LONG,
    customer_number=LONG,
    user_name=STRING,
    first_name=STRING,
    last_name=STRING,
    phone_number=STRING,
)

# One row per web or CRM record. kind (activity, contact, opportunity or conversion) determines which columns apply.
FUNNEL_FACTS = make_struct(
    kind=STRING,
    channel=STRING,
    activity_date=DATE,
    sessions=LONG,
    contact_id=LONG,
    created_date=DATE,
    is_active=INT,
    opportunity_id=STRING,
    status=STRING,
    designer_owner=STRING,
    creator_name=STRING,
    assigned_flag=INT,
    assigned_date=DATE,
    packet_sent_date=DATE,
    budget=AMOUNT,
    checkout_amount=AMOUNT,
    sold_order_date=DATE,
    erp_order_date=DATE,
)

PRODUCTS = make_struct(
    product_number=LONG,
    product_code=STRING,
    model_number=STRING,
    description=STRING,
    product_type=STRING,
    category_ids=ArrayType(LONG),
)

# Union of the web shop's small lookup tables. kind identifies the table and determines which columns apply.
SETUP_CODES = make_struct(
    kind=STRING,
    code_number=LONG,
    category_code=STRING,
    category_type_code=STRING,
    parent_category_id=LONG,
    warehouse=STRING,
    base_customer_number=LONG,
    service_code=STRING,
    residential_service_code=STRING,
    carrier_id=INT,
    carrier_name=STRING,
    product_code=STRING,
    build_warehouse=STRING,
    sequence_type=STRING,
    sequence_value=STRING,
    sequence_number=INT,
    creator_name=STRING,
    erp_user=STRING,
    account_manager=LONG,
    visibility_type=STRING,
)

# One row per day. Fiscal months differ from calendar months, and week_seq does not reset each year.
FISCAL_CALENDAR = make_struct(
    fiscal_date=DATE,
    fiscal_year=INT,
    fiscal_month=INT,
    week_seq=INT,
    business_day_of_month=INT,
)

SCHEMAS = {
    "sales_details": SALES_DETAILS,
    "web_orders": WEB_ORDERS,
    "cart_items": CART_ITEMS,
    "sold_orders": SOLD_ORDERS,
    "quote_headers": QUOTE_HEADERS,
    "sample_orders": SAMPLE_ORDERS,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "site_users": SITE_USERS,
    "funnel_facts": FUNNEL_FACTS,
    "products": PRODUCTS,
    "setup_codes": SETUP_CODES,
    "fiscal_calendar": FISCAL_CALENDAR,
}

KEYS = {
    "web_orders": ("order_id",),
    "cart_items": ("cart_item_id",),
    "sold_orders": ("sold_order_id",),
    "quote_headers": ("order_id", "quote_type"),
    "sample_orders": ("order_id",),
    "customer_accounts": ("customer_number",),
    "site_users": ("user_id",),
    "products": ("product_number",),
    "setup_codes": ("kind", "code_number"),
    "fiscal_calendar": ("fiscal_date",),
}


def get_flat_columns(schema: StructType) -> list[str]:
    """Return the names of the non-array columns in ``schema``."""
    return [field.name for field in schema if not isinstance(field.dataType, ArrayType)]
