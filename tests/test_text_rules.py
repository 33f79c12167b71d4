"""Rules for text at the edges: final newlines, summer time, empty queries, deep nesting."""

import pytest
from pyspark.sql import functions as F

from pricetrail.functions import html, text


def test_integers_and_stamps_end_with_the_text(spark):
    row = spark.createDataFrame([("1299\n", "2024-05-01_00-00-00\n")], "price string, stamp string").select(
        text.to_int_lenient("price").alias("p"), text.epoch_to_timestamp("price").alias("t"), text.snapshot_time("stamp").alias("s")).first()
    assert (row["p"], row["t"], row["s"]) == (None, None, None)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/Buenos_Aires"])
def test_stamps_are_utc_in_the_hour_that_summer_time_skips(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        moment = spark.range(1).select(F.timestamp_seconds(F.lit(1711852200)).alias("at"))  # 2024-03-31 02:30 UTC
        assert moment.select(text.snapshot_name("at")).first()[0] == "2024-03-31_02-30-00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_links_keep_an_empty_query():
    assert html.resolve_links(["/a?", "/b?#x", "/c#?", "?"], "https://site/x") == [
        "https://site/a?", "https://site/b?", "https://site/c", "https://site/x?"]


def test_deeply_nested_text_is_read_whole():
    node = html.parse("<th>" + "<b>x" * 5000 + "</th>")
    assert node.string_value() == "x" * 5000
