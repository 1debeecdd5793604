"""Column layouts of raw, scored and alert records.

The raw record is a flat 20-field JSON object; the scored record has 24 fixed
columns; an alert carries 15 of them. Schemas are always explicit, never
inferred, so a malformed record cannot change the shape of a batch.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 fields of a raw transaction value, in wire order.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("transaction_id", T.StringType()),
    ("account_id", T.StringType()),
    ("card_id", T.StringType()),
    ("amount", T.DoubleType()),
    ("currency", T.StringType()),
    ("transaction_type", T.StringType()),
    ("merchant_id", T.StringType()),
    ("merchant_name", T.StringType()),
    ("merchant_category", T.StringType()),
    ("timestamp_ms", T.LongType()),
    ("event_time", T.StringType()),
    ("is_fraud", T.BooleanType()),
    ("fraud_pattern", T.StringType()),
    ("device_id", T.StringType()),
    ("ip_address", T.StringType()),
    ("session_id", T.StringType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
]

# Fields the scorer cannot do without.
REQUIRED_FIELDS: tuple[str, ...] = (
    "account_id",
    "amount",
    "country",
    "latitude",
    "longitude",
    "timestamp_ms",
)

# Order of the parsed transaction columns (location flattened at the end of
# the merchant block, as the raw topic is read).
PARSED_ORDER: list[str] = [
    "transaction_id", "account_id", "card_id", "amount", "currency",
    "transaction_type", "merchant_id", "merchant_name", "merchant_category",
    "country", "city", "latitude", "longitude", "timestamp_ms", "event_time",
    "is_fraud", "fraud_pattern", "device_id", "ip_address", "session_id",
]

# The 24 columns of a scored record, in table order, with their types.
SCORED_FIELDS: list[tuple[str, T.DataType]] = [
    ("transaction_id", T.StringType()),
    ("account_id", T.StringType()),
    ("card_id", T.StringType()),
    ("amount", T.DoubleType()),
    ("currency", T.StringType()),
    ("merchant_name", T.StringType()),
    ("merchant_category", T.StringType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("timestamp_ms", T.LongType()),
    ("event_time", T.StringType()),
    ("is_fraud", T.BooleanType()),
    ("fraud_pattern", T.StringType()),
    ("risk_score", T.DoubleType()),
    ("fraud_detected", T.BooleanType()),
    ("fraud_reasons", T.ArrayType(T.StringType())),
    ("txn_count_lifetime", T.LongType()),
    ("avg_amount_lifetime", T.DoubleType()),
    ("detection_ts", T.LongType()),
    ("device_id", T.StringType()),
    ("ip_address", T.StringType()),
    ("session_id", T.StringType()),
]
SCORED_COLUMNS: list[str] = [name for name, _ in SCORED_FIELDS]

# The 15 columns of an alert record.
ALERT_COLUMNS: list[str] = [
    "transaction_id", "account_id", "card_id", "amount", "currency",
    "merchant_name", "merchant_category", "country", "city", "timestamp_ms",
    "event_time", "risk_score", "fraud_detected", "fraud_reasons", "detection_ts",
]

LOCATION_FIELDS: tuple[str, ...] = ("country", "city", "latitude", "longitude")


def raw_value_schema() -> T.StructType:
    """Schema of the JSON value of a raw record."""
    return T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])


def scored_schema() -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in SCORED_FIELDS])


def record_schema() -> T.StructType:
    """Schema of a topic record as a consumer reads it."""
    header = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
    return T.StructType([
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("headers", T.ArrayType(header)),
    ])
