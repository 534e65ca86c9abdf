"""Schemas of the incident tables and of the typed incident table.

An incident record has ten positional text fields.  Feed deliveries store
them already split (``incident_rows``); CSV exports store one text line per
row (``incident_lines``); ``incident_files`` lists every delivery.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten positional fields of an incident record, in delivery order.
FIELDS = (
    "country",
    "year",
    "attack_type",
    "target_industry",
    "financial_loss",
    "affected_users",
    "attack_source",
    "vulnerability",
    "defense",
    "resolution_hours",
)

# Fields that hold labels (grouping keys) rather than numbers.
TEXT_FIELDS = (
    "country",
    "attack_type",
    "target_industry",
    "attack_source",
    "vulnerability",
    "defense",
)

# The header value a header row carries in its first (country) field.
HEADER_COUNTRY = "Country"

INCIDENT_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("file_id", T.LongType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        *[T.StructField(name, T.StringType(), True) for name in FIELDS],
        T.StructField("extra_fields", T.ArrayType(T.StringType(), True), True),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)

INCIDENT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("text", T.StringType(), False),
    ]
)

INCIDENT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("channel", T.StringType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("sender", T.StringType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("declared_rows", T.LongType(), True),
        T.StructField("redelivery_of", T.LongType(), True),
    ]
)

# Loss is money in millions of US dollars, kept exact to six places.  The type
# has room for 32 digits before them, so that sums of wide values stay exact.
LOSS_TYPE = T.DecimalType(38, 6)

SENDER_PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.LongType(), False),
        T.StructField("sender", T.StringType(), False),
        T.StructField("region", T.StringType(), True),
        T.StructField("sector", T.StringType(), True),
        T.StructField("valid_from", T.TimestampType(), False),
    ]
)

# Losses in stored incident tables, where a wider one doesn't fit and is set aside.
STORED_LOSS_TYPE = T.DecimalType(18, 6)

# Typed value of each of the ten fields in the incident table.
TYPED_FIELDS = T.StructType(
    [
        T.StructField("country", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("attack_type", T.StringType(), True),
        T.StructField("target_industry", T.StringType(), True),
        T.StructField("financial_loss", STORED_LOSS_TYPE, True),
        T.StructField("affected_users", T.IntegerType(), True),
        T.StructField("attack_source", T.StringType(), True),
        T.StructField("vulnerability", T.StringType(), True),
        T.StructField("defense", T.StringType(), True),
        T.StructField("resolution_hours", T.IntegerType(), True),
    ]
)
