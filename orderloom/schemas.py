"""Schemas for the order tables, from raw input to aggregates."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Extend ``base`` with ``columns``, overriding the types of existing columns and appending new ones."""
    types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The ten columns of a raw order. File readers do not enforce nullability, so all are
# nullable here and REQUIRED_COLUMNS is validated explicitly during bronze ingestion.
RAW_ORDERS = build_schema(
    order_id=StringType(),
    order_date=StringType(),
    customer_id=StringType(),
    product_id=StringType(),
    product_name=StringType(),
    category=StringType(),
    quantity=IntegerType(),
    unit_price=DoubleType(),
    discount=DoubleType(),
    region=StringType(),
)
ORDER_COLUMNS = tuple(RAW_ORDERS.names)
REQUIRED_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
)

# Customer ID shared by all anonymous buyers.
WALK_IN_ACCOUNT = "AC-WALKIN"

ORDER_FEED = build_schema(RAW_ORDERS, received_at=TimestampType())
CLEAN_ORDERS = build_schema(RAW_ORDERS, order_date=DateType())
ACCOUNTING_ORDERS = build_schema(
    CLEAN_ORDERS,
    quantity=LongType(),
    unit_price=DecimalType(12, 2),
    discount=DecimalType(5, 2),
)

PARTNER_ORDERS = build_schema(
    ord_no=StringType(),
    ord_day=StringType(),
    buyer=StringType(),
    sku=StringType(),
    sku_title=StringType(),
    dept=StringType(),
    qty=IntegerType(),
    price_each=DoubleType(),
    rebate=DoubleType(),
    territory=StringType(),
    sent_at=TimestampType(),
)

ORDER_RETURNS = build_schema(
    return_id=LongType(),
    order_id=StringType(),
    kind=StringType(),
    units=IntegerType(),
    received_at=TimestampType(),
)
# Values of the kind column: a cancellation of the whole order, or a return of some of its units.
CANCEL, RETURN = "cancel", "return"

CSV_ARCHIVE = build_schema(
    file_id=LongType(),
    line_no=IntegerType(),
    file_name=StringType(),
    received_at=TimestampType(),
    line_text=StringType(),
)
JSON_ARCHIVE = build_schema(
    file_id=LongType(),
    file_name=StringType(),
    received_at=TimestampType(),
    body=StringType(),
)

MONTH_COLUMNS = ("year", "month")
DERIVED_COLUMNS = {
    "gross_revenue": DoubleType(),
    "net_revenue": DoubleType(),
    "year": IntegerType(),
    "month": IntegerType(),
    "day": IntegerType(),
}
_SALES_MEASURES = {
    "total_net_revenue": DoubleType(),
    "total_orders": LongType(),
    "avg_net_revenue": DoubleType(),
}

BRONZE_SALES = build_schema(RAW_ORDERS, ingestion_timestamp=TimestampType())
BRONZE_BY_FILE = build_schema(BRONZE_SALES, file_id=LongType())
SILVER_SALES = build_schema(BRONZE_SALES, order_date=DateType(), **DERIVED_COLUMNS)
LIVE_SALES = build_schema(CLEAN_ORDERS, **DERIVED_COLUMNS, received_at=TimestampType())
RETURNABLE_SALES = build_schema(
    CLEAN_ORDERS, **DERIVED_COLUMNS, returned_units=LongType()
)
CATEGORY_TOTALS = build_schema(
    year=IntegerType(), month=IntegerType(), category=StringType(), **_SALES_MEASURES
)
REGION_TOTALS = build_schema(region=StringType(), **_SALES_MEASURES)
CUSTOMER_SUMMARY = build_schema(
    customer_id=StringType(),
    total_orders=LongType(),
    total_net_revenue=DoubleType(),
    avg_order_value=DoubleType(),
    first_order_date=DateType(),
    last_order_date=DateType(),
)
QUARANTINED_LINES = build_schema(
    file_id=LongType(),
    file_name=StringType(),
    line_no=IntegerType(),
    line_text=StringType(),
    null_columns=StringType(),
)
FILE_VALIDATION_RESULTS = build_schema(
    file_id=LongType(),
    data_lines=LongType(),
    sound_lines=LongType(),
    accepted=BooleanType(),
)
