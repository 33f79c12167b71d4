"""Bloom filters made of plain DataFrame operations.

A filter is one `array<bigint>` of 64-bit words. It is built by an aggregation
and tested by an expression, so a test needs neither a join nor Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def words_for(n_keys: int, bits_per_key: int = 16) -> int:
    """64-bit words of a filter for that many keys, at least one."""
    return max(1, -(-n_keys * bits_per_key // 64))


def _bit(key: Column, n_words: int, probe: int, salt: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(salt * 31 + probe)), F.lit(n_words * 64))


def build(spark: SparkSession, keys: DataFrame, column: str, n_words: int,
          probes: int = 4, salt: int = 0) -> DataFrame:
    """One row with the column `bloom`, the filter over the keys of that column.

    The words are OR-ed map-side, so repeated keys cost nothing in the shuffle.
    The row holds `n_words` longs, which grows with the listed keys and not with
    the rows that are tested against it. No keys give a filter that holds nothing.
    """
    bits = keys.select(F.explode(F.array(*[
        _bit(F.col(column), n_words, p, salt) for p in range(probes)])).alias("bit"))
    words = bits.groupBy(F.expr("bit div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
    empty = spark.range(n_words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    dense = empty.unionByName(words).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return dense.agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("bloom"))


def may_contain(bloom: Column, key: Column, n_words: int, probes: int = 4, salt: int = 0) -> Column:
    """False if the key is surely not in the filter."""
    found = F.lit(True)
    for p in range(probes):
        bit = _bit(key, n_words, p, salt)
        word = F.get(bloom, F.shiftright(bit, 6).cast("int"))
        found = found & (F.getbit(word, F.pmod(bit, F.lit(64)).cast("int")) == 1)
    return found
