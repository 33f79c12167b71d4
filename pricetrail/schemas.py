"""Column orders and schemas of every layer of the price tracker.

raw      all-text rows as the crawler writes them, one per listing found in a run
bronze   raw rows cleaned and typed (price int, observed_at timestamp)
silver   bronze rows that carry an id, a title and a price
state    one row per listing: current attributes plus the price before the last update
registry one row per listing: its latest link
report   listings that are new or were repriced at the last merge
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_COLUMNS = [
    "listing_id", "url", "title", "shipping", "condition", "price", "storage", "brand",
    "product_line", "model", "ram", "fingerprint", "observed_at", "source", "snapshot_at",
]

BRONZE_COLUMNS = [
    "listing_id", "title", "price", "brand", "product_line", "model", "storage", "ram",
    "condition", "shipping", "fingerprint", "url", "observed_at", "source", "snapshot_at",
]

# Attributes a merge copies from the batch into the state, besides the id.
TRACKED_COLUMNS = [
    "price", "brand", "product_line", "model", "storage", "ram", "condition", "shipping",
    "url", "observed_at",
]

STATE_COLUMNS = ["listing_id", "previous_price", *TRACKED_COLUMNS]

REGISTRY_COLUMNS = ["listing_id", "url"]

REPORT_COLUMNS = [
    "listing_id", "previous_price", "price", "change_pct", "brand", "product_line", "model",
    "status", "entered_at",
]

RAW_SCHEMA = StructType(
    [StructField(c, StringType()) for c in RAW_COLUMNS[:-1]]
    + [StructField("snapshot_at", TimestampType())]
)

_BRONZE_TYPES = {"price": IntegerType(), "observed_at": TimestampType(), "snapshot_at": TimestampType()}
BRONZE_SCHEMA = StructType([StructField(c, _BRONZE_TYPES.get(c, StringType())) for c in BRONZE_COLUMNS])

_STATE_TYPES = {"previous_price": IntegerType(), "price": IntegerType(), "observed_at": TimestampType()}
STATE_SCHEMA = StructType([StructField(c, _STATE_TYPES.get(c, StringType())) for c in STATE_COLUMNS])

REGISTRY_SCHEMA = StructType([StructField("listing_id", StringType()), StructField("url", StringType())])

REPORT_SCHEMA = StructType([
    StructField("listing_id", StringType()),
    StructField("previous_price", IntegerType()),
    StructField("price", IntegerType()),
    StructField("change_pct", DoubleType()),
    StructField("brand", StringType()),
    StructField("product_line", StringType()),
    StructField("model", StringType()),
    StructField("status", StringType()),
    StructField("entered_at", TimestampType()),
])

AUDIT_SCHEMA = StructType([
    StructField("snapshot_at", TimestampType()),
    StructField("stage", StringType()),
    StructField("source", StringType()),
    StructField("level", StringType()),
    StructField("row_count", LongType()),
    StructField("message", StringType()),
])

# Columns the gold tables must never hold NULL in.
STATE_REQUIRED = ["listing_id", "price", "observed_at"]
REGISTRY_REQUIRED = ["listing_id", "url"]
