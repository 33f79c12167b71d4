"""Which documents a model may learn from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of documents whose labels no model sees; false for a null id."""
    return F.coalesce(F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def sample_per_value(rows: DataFrame, column: str, key: str, n: int) -> DataFrame:
    """At most n rows for each value of a column, with different keys, chosen by hash.

    The values' numbers of keys are counted first, so that only about 2n rows of each
    value, however common it is, are compared. The values themselves must be few:
    their counts are collected.
    """
    place = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30)
    keys = rows.groupBy(column).agg(F.approx_count_distinct(key).alias("keys")).where(F.col(column).isNotNull()).collect()
    if not keys:
        return rows.limit(0)
    share = F.create_map(*[F.lit(v) for r in keys for v in (r[column], 2 * n / max(1, r["keys"]))])
    few = rows.where(place < share[F.col(column)]).dropDuplicates([column, key])
    order = Window.partitionBy(column).orderBy(F.xxhash64(key), key)
    return few.withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= n).drop("_nth")
