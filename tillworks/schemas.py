"""Explicit schemas for the retail data. No schema is inferred at read time."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
VECTOR = ArrayType(FloatType())


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the keyword fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# One line of a sales export, in the order of the CSV fields.
EXPORTED_LINE = build_schema(
    invoice_no=STRING,
    stock_code=STRING,
    description=STRING,
    quantity=INT,
    invoice_date=STRING,
    unit_price=DOUBLE,
    customer_id=BIGINT,
    country=STRING,
)

# One sales line, as published to the topic and written to the sales store.
SOLD_LINE = build_schema(
    invoice_no=STRING,
    stock_code=STRING,
    description=STRING,
    quantity=BIGINT,
    invoice_date=STRING,
    unit_price=DOUBLE,
    customer_id=BIGINT,
    country=STRING,
    total_amount=DOUBLE,
)

LOG_POSITION = build_schema(partition_id=BIGINT, msg_offset=BIGINT)
TOPIC_MESSAGE = build_schema(
    LOG_POSITION, logged_at=TIMESTAMP, msg_key=STRING, msg_value=STRING
)
STORED_MESSAGE = build_schema(LOG_POSITION, SOLD_LINE)

RECOMMENDATION = build_schema(
    customer_id=BIGINT, stock_code=STRING, predicted_rating=DOUBLE, stored_at=TIMESTAMP
)
CUSTOMER_TOTALS = build_schema(
    customer_id=BIGINT, last_purchase=TIMESTAMP, frequency=BIGINT, monetary=DOUBLE
)
CUSTOMER_FACTORS = build_schema(customer_id=BIGINT, features=VECTOR)
PRODUCT_FACTORS = build_schema(stock_code=STRING, features=VECTOR)

INPUT_TABLES = {
    "invoice_lines": build_schema(EXPORTED_LINE, export_name=STRING),
    "export_lines": build_schema(
        file_name=STRING, line_no=BIGINT, line_text=STRING, export_name=STRING
    ),
    "topic_messages": TOPIC_MESSAGE,
    "sale_documents": build_schema(build_schema(document_id=BIGINT), SOLD_LINE),
    "recommendation_documents": build_schema(
        build_schema(recommendation_id=BIGINT), RECOMMENDATION
    ),
    "lookup_requests": build_schema(
        request_id=BIGINT, requested_at=TIMESTAMP, customer_text=STRING
    ),
    "customer_factors": CUSTOMER_FACTORS,
    "product_factors": PRODUCT_FACTORS,
}
