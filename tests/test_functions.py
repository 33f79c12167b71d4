"""Scalar functions on hand-derived cases, evaluated by Spark with ANSI on."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricetrail.functions import pricing as P
from pricetrail.functions import text as T


def one(spark, col, *values):
    df = spark.createDataFrame([tuple(values)], [f"c{i}" for i in range(len(values))])
    return df.select(col.alias("r")).first()["r"]


def test_clean_title(spark):
    assert one(spark, T.clean_title("c0"), "\n Acme\r\nNova 5 ") == "Acme  Nova 5"
    assert one(spark, T.clean_title("c0"), "  x 　") == "x"
    assert one(spark, T.clean_title("c0"), "a​b ") == "a​b"


def test_clean_condition(spark):
    assert one(spark, T.clean_condition("c0"), "Nuevo  |  +100 vendidos") == "Nuevo"
    assert one(spark, T.clean_condition("c0"), "Usado") == "Usado"


@pytest.mark.parametrize("url,want", [
    ("https://x/MLA-1001-acme", "MLA-1001"),
    ("https://x/p/MLA77?item=MLA88", "MLA77"),
    ("https://x/MLA-help", None),
])
def test_listing_id(spark, url, want):
    assert one(spark, T.listing_id("c0"), url) == want


def test_fingerprint(spark):
    got = one(spark, T.fingerprint("c0", "c1", "c2"), "Acme Nova 5", "1.299.999", "MLA-1001")
    assert got == "8944d35fba524622fc50bd6509adec0aedbd0fbe63dcb5161f9ce104827d55f6"


@pytest.mark.parametrize("line,brand,want", [
    ("Acme Nova", "Acme", "Nova"), ("ACME Nova", "Acme", "ACME Nova"), ("Acme", "Acme", ""),
    ("Nova", None, None), ("A+ One", "A+", "One"), ("Nova Acme X", "Acme", "Nova  X"),
])
def test_strip_brand_then_trim(spark, line, brand, want):
    df = spark.createDataFrame([(line, brand)], "c0 string, c1 string")
    assert df.select(T.trim_spaces(T.strip_brand("c0", "c1")).alias("r")).first()["r"] == want


@pytest.mark.parametrize("text,want", [
    ("1.299.999", 1299999), (" 1,299 ", 1299), ("1.299,50", 129950), ("0", 0),
    ("$ 100", None), ("Consultar", None), ("", None), ("3.000.000.000", None), (None, None),
    ("\t100", None), ("+7", 7), ("1e3", None),
])
def test_price_to_int(spark, text, want):
    df = spark.createDataFrame([(text,)], "c0 string")
    expr = T.to_int_lenient(T.trim_spaces(T.strip_separators("c0")))
    assert df.select(expr.alias("r")).first()["r"] == want


@pytest.mark.parametrize("text,want", [
    ("Envío gratis", "free"), ("Llega gratis", "free"), ("Llega gratis mañana", "free"), (None, "free"),
    ("Llega gratis hoy", "paid"), (" Envío gratis", "paid"), ("", "paid"), ("envío gratis", "paid"),
])
def test_shipping_class(spark, text, want):
    df = spark.createDataFrame([(text,)], "c0 string")
    assert df.select(T.shipping_class("c0").alias("r")).first()["r"] == want


def test_trim_spaces_only(spark):
    assert one(spark, T.trim_spaces("c0"), " \ta  ") == "\ta "


def test_epoch_and_stamps(spark):
    df = spark.createDataFrame([("1704067200", "x")], "a string, b string")
    row = df.select(
        F.unix_seconds(T.epoch_to_timestamp("a")).alias("ok"), T.epoch_to_timestamp("b").alias("bad"),
        T.snapshot_name(T.epoch_to_timestamp("a")).alias("name"),
    ).first()
    assert row["ok"] == 1704067200 and row["bad"] is None and row["name"] == "2024-01-01_00-00-00"
    names = spark.createDataFrame(
        [("2024-01-02_03-04-05",), ("2024-13-01_00-00-00",), ("2024-01-01_00-00-00_tmp",), ("2024-02-30_00-00-00",),
         ("2024-01-01_00-00-60",)], "n string")
    got = [r[0] for r in names.select(F.unix_seconds(T.snapshot_time("n"))).collect()]
    assert got == [int(dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp()), None, None, None, None]


@pytest.mark.parametrize("prev,price,want", [
    (1000, 1100, 10.0), (300, 200, -33.33), (0, 50, None), (20000, 17, -99.91), (None, 5, None),
])
def test_change_pct(spark, prev, price, want):
    df = spark.createDataFrame([(price, prev)], "p int, q int")
    assert df.select(P.change_pct("p", "q").alias("r")).first()["r"] == want


def test_status_and_trend(spark):
    df = spark.createDataFrame([(1, None), (2, 1), (1, 2), (3, 3), (0, 0)], "p int, q int")
    rows = df.select(P.change_status("q").alias("s"), P.price_trend("p", "q").alias("t")).collect()
    assert [(r.s, r.t) for r in rows] == [
        ("new", "new"), ("changed", "up"), ("changed", "down"), ("changed", "same"), ("changed", "same"),
    ]
