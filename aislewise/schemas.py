"""Schema definitions for the input tables and the fact table."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Placeholder for the product name, aisle and department when the catalog lookup finds no match.
UNKNOWN_TEXT = "Inconnu"
# Default order type when the header does not specify one.
UNKNOWN_ORDER_TYPE = "unknown"

PRODUCT_TEXT_COLUMNS = ("product_name", "aisle", "department")
MESSAGE_KEY = ("partition_id", "msg_offset")

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
BYTES = BinaryType()
DATE = DateType()
TIME = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


FACT_SCHEMA = schema(
    event_time=TIME,
    order_id=LONG,
    user_id=LONG,
    order_type=TEXT,
    order_number=INT,
    dow=INT,
    hour=INT,
    days_since_prior=DOUBLE,
    product_id=LONG,
    add_to_cart_order=INT,
    reordered=INT,
    product_name=TEXT,
    aisle=TEXT,
    department=TEXT,
)
HEADER_SCHEMA = schema(
    header_id=LONG,
    order_id=LONG,
    user_id=LONG,
    eval_set=TEXT,
    order_number=INT,
    order_dow=INT,
    order_hour_of_day=INT,
    days_since_prior_order=DOUBLE,
    loaded_at=TIME,
)
LINE_FIELDS_SCHEMA = schema(
    order_id=LONG, product_id=LONG, add_to_cart_order=INT, reordered=INT
)
LINE_SCHEMA = schema(LINE_FIELDS_SCHEMA, event_time=TIME)
MESSAGE_SCHEMA = schema(
    partition_id=LONG, msg_offset=LONG, msg_time=TIME, payload=BYTES
)
FILE_LINE_SCHEMA = schema(file_name=TEXT, line_no=LONG, landed_at=TIME, line_text=TEXT)
PRODUCT_SCHEMA = schema(
    product_id=LONG, product_name=TEXT, aisle_id=LONG, department_id=LONG
)
AISLE_SCHEMA = schema(aisle_id=LONG, aisle=TEXT)
DEPARTMENT_SCHEMA = schema(department_id=LONG, department=TEXT)
REQUEST_SCHEMA = schema(request_id=LONG, requested_at=TIME, user_input=TEXT, top_n=INT)
STOCK_LEVEL_SCHEMA = schema(
    level_id=LONG, product_id=LONG, location_id=LONG, on_hand=INT, counted_at=TIME
)
DELIVERY_SCHEMA = schema(
    delivery_id=LONG, product_id=LONG, quantity=INT, ordered_at=TIME, received_at=TIME
)

TABLE_SCHEMAS = {
    "order_facts": FACT_SCHEMA,
    "order_headers": HEADER_SCHEMA,
    "order_lines": LINE_SCHEMA,
    "line_messages": MESSAGE_SCHEMA,
    "order_file_lines": FILE_LINE_SCHEMA,
    "products": PRODUCT_SCHEMA,
    "aisles": AISLE_SCHEMA,
    "departments": DEPARTMENT_SCHEMA,
    "recommendation_requests": REQUEST_SCHEMA,
    "stock_levels": STOCK_LEVEL_SCHEMA,
    "deliveries": DELIVERY_SCHEMA,
}
