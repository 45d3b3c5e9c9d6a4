from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import (compact_inr, line_profit, line_total, month_label,
                                  normalize_city, parse_iso_date, ratio)


def one(df):
    return df.collect()[0]


def test_ratio_rounds_half_away_from_zero_and_guards_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("1.005"), 1), (Decimal("-1.005"), 1), (Decimal("2"), 3), (Decimal("5"), 0),
         (None, 2), (Decimal("7"), -2)], "n decimal(10,3), d int")
    got = [r[0] for r in df.select(ratio("n", "d", 2)).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.67"), None, None,
                   Decimal("-3.50")]


def test_ratio_percent(spark):
    df = spark.createDataFrame([(291, 3200)], "a int, b int")
    assert one(df.select(ratio("a", "b", 1, 100, 10)))[0] == Decimal("9.1")


def test_normalize_city(spark):
    df = spark.createDataFrame([("\tnavi-MUMBAI ",), ("o'FALLON",), (" PUNE  ",), (None,),
                                ("",), ("new  DELHI",)], "c string")
    got = [r[0] for r in df.select(normalize_city("c")).collect()]
    assert got == ["Navi-Mumbai", "O'Fallon", "Pune", None, "", "New  Delhi"]
    twice = df.select(normalize_city(normalize_city("c"))).collect()
    assert [r[0] for r in twice] == got


def test_compact_inr(spark):
    vals = ["999", "1000", "100000", "10000000", "999.5", "12345678.90"]
    df = spark.createDataFrame([(Decimal(v),) for v in vals], "a decimal(38,2)")
    got = [r[0] for r in df.select(compact_inr("a")).collect()]
    assert got == ["Rs. 999", "Rs. 1 K", "Rs. 1.0 L", "Rs. 1.00 Cr", "Rs. 1000", "Rs. 1.23 Cr"]


def test_month_label(spark):
    df = spark.createDataFrame([("2024-03",)], "m string")
    assert one(df.select(month_label("m")))[0] == "03 24"


def test_parse_iso_date_fails_on_bad_text(spark):
    ok = spark.createDataFrame([("2024-02-29",), (None,)], "d string")
    assert [r[0].isoformat() if r[0] else None for r in ok.select(parse_iso_date("d")).collect()] \
        == ["2024-02-29", None]
    bad = spark.createDataFrame([("2024-13-01",)], "d string")
    with pytest.raises(Exception):
        bad.select(parse_iso_date("d")).collect()


def test_profit_discounts_the_margin(spark):
    df = spark.createDataFrame([(5, Decimal("10.00"), Decimal("6.00"), Decimal("0.100"))],
                               "quantity int, unit_price decimal(10,2), unit_cost decimal(10,2), "
                               "discount_pct decimal(5,3)")
    r = one(df.select(line_total().alias("t"), F.round(line_profit(), 2).alias("p")))
    assert r.t == Decimal("45.00") and r.p == Decimal("18.00")


def test_city_casing_is_stable(spark):
    from ledgerline.functions.text import normalize_city

    df = spark.createDataFrame([("D\u0130YARBAKIR",), ("\u00dftadt",), ("navi-MUMBAI ",)], "city string")
    once = df.select(normalize_city("city").alias("city"))
    first = [r.city for r in once.collect()]
    assert first == [r[0] for r in once.select(normalize_city("city")).collect()]
    assert first[1:] == ["\u00dftadt", "Navi-Mumbai"]
