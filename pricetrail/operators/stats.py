"""Price statistics and approximate counts over silver rows and run batches.

Every aggregate here combines map-side (partial aggregation or mergeable
sketches), so a brand, model or source holding a large share of the rows is
reduced inside each input partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def brand_model_price_stats(batches: DataFrame) -> DataFrame:
    """Per run, brand and model: listings and their lowest, highest and mean
    price. NULL brand or model form their own groups."""
    return batches.groupBy("snapshot_at", "brand", "model").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )


def approx_price_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per brand and model: exact row count and approximate median and 90th
    percentile price. The quantile sketch's rank error is at most
    rows / ``accuracy``, and the answers are prices of actual rows."""
    g = silver.groupBy("brand", "model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select("brand", "model", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_listings(silver: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Approximate distinct listing ids per (snapshot_at, source), in one scan.

    A theta sketch per group keeps up to 2**``lg_entries`` hashed ids, so groups
    with fewer ids are counted exactly and larger ones within about one percent.
    """
    return silver.groupBy("snapshot_at", "source").agg(
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("listing_id", lg_entries)), F.lit(0)).cast("bigint").alias("listings")
    )


def shipping_mix(silver: DataFrame) -> DataFrame:
    """Per run and source: silver rows with free and with paid shipping."""
    return silver.groupBy("snapshot_at", "source").agg(
        F.count_if(F.col("shipping") == "free").alias("free_rows"),
        F.count_if(F.col("shipping") == "paid").alias("paid_rows"),
    )
