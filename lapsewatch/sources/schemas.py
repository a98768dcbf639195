"""Explicit schemas for all inputs, to avoid schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def _record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TRANSACTION_SCHEMA = _record(
    order_id=TEXT,
    order_purchase_timestamp=TIME,
    customer_id=TEXT,
    customer_unique_id=TEXT,
    customer_state=TEXT,
    product_id=TEXT,
    product_category_name=TEXT,
    order_item_id=INT,
    price=DOUBLE,
    freight_value=DOUBLE,
    payment_type=TEXT,
    payment_value=DOUBLE,
)
REQUIRED_TRANSACTION_FIELDS = (
    "order_id",
    "order_purchase_timestamp",
    "customer_id",
    "customer_unique_id",
    "customer_state",
)

# A request body is a JSON object with a scoring date and an array of transaction objects.
REQUEST_FIELDS = ("current_date", "transactions")

TREE_NODE_SCHEMA = _record(
    node=INT,
    feature=TEXT,
    threshold=DOUBLE,
    category=TEXT,
    yes_node=INT,
    no_node=INT,
    leaf_value=DOUBLE,
    row_count=LONG,
)

# Primary key columns of each shop table. Rows with the same key are duplicates.
SHOP_KEYS = {
    "shop_orders": ("order_id",),
    "shop_customers": ("customer_id",),
    "order_items": ("order_id", "order_item_id"),
    "products": ("product_id",),
    "order_payments": ("order_id", "payment_sequential"),
}

TABLE_SCHEMAS = {
    "shop_orders": _record(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIME,
        loaded_at=TIME,
    ),
    "shop_customers": _record(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "order_items": _record(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIME,
        price=DOUBLE,
        freight_value=DOUBLE,
    ),
    "products": _record(
        product_id=TEXT,
        product_category_name=TEXT,
        product_weight_g=INT,
        product_description=TEXT,
    ),
    "order_payments": _record(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=DOUBLE,
    ),
    "upload_lines": _record(upload_id=LONG, line_no=LONG, uploaded_at=TIME, line=TEXT),
    "scoring_requests": _record(request_id=LONG, received_at=TIME, body=TEXT),
    "serving_log": _record(
        log_id=LONG,
        batch_id=LONG,
        logged_at=TIME,
        collected_at=TIME,
        customer_unique_id=TEXT,
        churn_probability=DOUBLE,
        features=_record(
            recency=DOUBLE,
            frequency=DOUBLE,
            monetary=DOUBLE,
            order_velocity_per_month=DOUBLE,
            customer_state=TEXT,
            payment_type_mode=TEXT,
        ),
        model_version=TEXT,
        inference_time_ms=LONG,
        error_message=TEXT,
    ),
    "model_trees": _record(tree_id=LONG, nodes=ArrayType(TREE_NODE_SCHEMA)),
}
