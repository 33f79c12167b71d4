"""The report of new and repriced listings, and per-listing trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.pricing import change_pct, change_status, price_trend


def is_changed_or_new() -> Column:
    """Whether a state row's previous price is NULL or differs from the price."""
    return F.col("previous_price").isNull() | (F.col("previous_price") != F.col("price"))


def changed_or_new(state: DataFrame) -> DataFrame:
    """State rows that are new or were repriced at their last merge."""
    return state.where(is_changed_or_new())


def price_updates(state: DataFrame) -> DataFrame:
    """Nine-column report of new and repriced listings, ordered by status
    ('changed' before 'new'), then listing_id.

    The filter runs before the only sort, which is last. Delisted listings keep
    their last pair of prices and so keep appearing in every later report.
    """
    return report_rows(state).orderBy("status", "listing_id")


def report_rows(state: DataFrame) -> DataFrame:
    """The report's rows without the final sort, for consumers that filter,
    rank or join them and would gain nothing from a global order."""
    return (
        changed_or_new(state)
        .select(
            "listing_id", "previous_price", "price",
            change_pct("price", "previous_price").alias("change_pct"),
            "brand", "product_line", "model",
            change_status("previous_price").alias("status"),
            F.col("observed_at").alias("entered_at"),
        )
    )


def price_trends(state: DataFrame) -> DataFrame:
    """Whether each listing's latest price rose, fell or held, or is new."""
    return state.select("listing_id", "previous_price", "price", price_trend("price", "previous_price").alias("trend"))


def top_price_drops(report: DataFrame, k: int = 10) -> DataFrame:
    """Per brand, the ``k`` steepest price cuts among changed report rows.

    Ranked with row_number over (brand) and a ``rank <= k`` filter, which Spark
    plans with a partial per-partition group limit ahead of the shuffle, so a
    brand holding a large share of the rows sends at most ``k`` rows per input
    partition to its task.
    """
    from pyspark.sql import Window

    drops = report.where((F.col("status") == "changed") & (F.col("change_pct") < 0))
    w = Window.partitionBy("brand").orderBy(F.col("change_pct").asc(), F.col("listing_id").asc())
    return (
        drops.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("brand", F.col("rank").cast("int").alias("rank"), "listing_id", "model", "previous_price", "price", "change_pct")
    )
