"""Column lists and schemas of the retail tables and messages."""

from pyspark.sql import types as T

# Receipt fields in the order the shops export them.
SHOPPING_FIELDS = [
    "invoice_no", "customer_id", "gender", "age", "category",
    "quantity", "price", "payment_method", "invoice_date", "shopping_mall",
]

# Order fields in the order the web store exports them; all travel as text.
ORDER_FIELDS = [
    "order_id", "created_at", "discount", "product_id", "quantity",
    "subtotal", "tax", "total", "customer_id",
]

CUSTOMER_FIELDS = ["id", "source", "state", "city", "birth_date", "created_at"]

# JSON kind each receipt field must have in a message.
SHOPPING_KINDS = {
    "invoice_no": "string", "customer_id": "string", "gender": "string",
    "age": "integer", "category": "string", "quantity": "integer",
    "price": "number", "payment_method": "string", "invoice_date": "iso_date",
    "shopping_mall": "string",
}

SHOPPING_ROW_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("shopping_mall", T.StringType()),
])

ORDER_ROW_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ORDER_FIELDS])

# The envelope a message log (Kafka) hands to Spark.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

CUSTOMER_ROW_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("birth_date", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

CHANGELOG_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("total_sum_amount", T.DoubleType()),
    T.StructField("processed_at", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])
