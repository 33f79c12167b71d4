"""Raw to bronze to silver: cleaning, typing and the completeness filter.

The whole raw-to-bronze transform is one projection, so Catalyst collapses it
into a single code-generated stage after the scan; the order of the steps is
encoded in how the expressions nest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions import text as T
from pricetrail.schemas import BRONZE_COLUMNS, RAW_COLUMNS

# Columns whose raw text must be present for a row to reach silver.
SILVER_REQUIRED = ("listing_id", "title", "price")


def project_listing(raw: DataFrame) -> DataFrame:
    """Puts the raw columns in canonical order."""
    return raw.select(*RAW_COLUMNS)


def typed_price(price: Column | str) -> Column:
    """Price text as bronze types it: without separators and outer spaces, NULL for junk."""
    return T.to_int_lenient(T.trim_spaces(T.strip_separators(price)))


def bronze_columns(missing_shipping: str = T.FREE) -> dict[str, Column]:
    """Bronze expressions over raw column names, in bronze order.

    Order of steps per row: strip the raw brand from line and model, drop the
    thousands separators of the price, class the shipping banner; then trim
    U+0020 from every text column; then type price and observed_at.
    """
    stage1 = {c: F.col(c) for c in RAW_COLUMNS if c != "snapshot_at"}
    stage1["product_line"] = T.strip_brand("product_line", "brand")
    stage1["model"] = T.strip_brand("model", "brand")
    stage1["price"] = T.strip_separators("price")
    stage1["shipping"] = T.shipping_class("shipping", missing=missing_shipping)
    trimmed = {c: T.trim_spaces(e) for c, e in stage1.items()}
    trimmed["price"] = T.to_int_lenient(trimmed["price"])
    trimmed["observed_at"] = T.epoch_to_timestamp(trimmed["observed_at"])
    trimmed["snapshot_at"] = F.col("snapshot_at")
    return {c: trimmed[c] for c in BRONZE_COLUMNS}


def to_bronze(raw: DataFrame, missing_shipping: str = T.FREE) -> DataFrame:
    """Cleans and types raw rows; one output row per input row, repeats stay."""
    return raw.select(*[e.alias(c) for c, e in bronze_columns(missing_shipping).items()])


def silver_condition() -> Column:
    """True for a bronze row that silver keeps: id, title and price present.
    Empty titles and zero prices pass."""
    return F.col("listing_id").isNotNull() & F.col("title").isNotNull() & F.col("price").isNotNull()


def drop_incomplete(bronze: DataFrame) -> DataFrame:
    """The silver transform: keeps complete bronze rows unchanged."""
    return bronze.where(silver_condition())


def to_silver(raw: DataFrame) -> DataFrame:
    """Raw rows straight to silver rows (clean, type, filter) in one stage."""
    return drop_incomplete(to_bronze(raw))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that silver drops, with the reason and the untouched price text.

    reason is ``no_title`` when the title is missing, else ``no_price`` when the
    cleaned price is missing, else ``no_id``.
    """
    cols = bronze_columns()
    reason = (
        F.when(cols["title"].isNull(), F.lit("no_title"))
        .when(cols["price"].isNull(), F.lit("no_price"))
        .when(cols["listing_id"].isNull(), F.lit("no_id"))
    )
    return (
        raw.select(
            cols["listing_id"].alias("listing_id"), cols["source"].alias("source"),
            F.col("snapshot_at"), cols["fingerprint"].alias("fingerprint"),
            F.col("price").alias("raw_price"), reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
