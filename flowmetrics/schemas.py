"""Declared schemas of the three data flows.

Text inputs are never inferred: the sales CSV export and the JSON event files
are bound to these schemas, and cells or fields that do not convert become
null.
"""

from pyspark.sql import types as T

SALES_COLUMNS = (
    "transaction_id",
    "customer_id",
    "product",
    "category",
    "price",
    "quantity",
    "transaction_date",
)

# The sales CSV export as read: cells bound by position to these types.
SALES_RAW_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("transaction_date", T.StringType()),
    ]
)

# The clean sales layer: the date is parsed and the line total added.
SALES_CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

# One purchase event as it arrives in a JSON file (time still text).
PURCHASE_JSON_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("product", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# One trip event as it arrives in a JSON file (time still text).
TRIP_JSON_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("fare", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
    ]
)


def _with_parsed_time(schema: T.StructType) -> T.StructType:
    return T.StructType(
        [
            T.StructField(f.name, T.TimestampType()) if f.name == "timestamp" else f
            for f in schema.fields
        ]
    )


# Purchase and trip records after ingest: the event time is a UTC timestamp.
PURCHASE_SCHEMA = _with_parsed_time(PURCHASE_JSON_SCHEMA)
TRIP_SCHEMA = _with_parsed_time(TRIP_JSON_SCHEMA)


_SIMPLE_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}


def flat_schema(columns: str) -> T.StructType:
    """A flat schema from ``"name TYPE, ..."`` text, usable before any session exists."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name.upper()]))
    return T.StructType(fields)
