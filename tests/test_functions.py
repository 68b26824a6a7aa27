import math

import pytest
from pyspark.sql import functions as F

from airledger.functions.numeric import exact_sum, pct_change, round_half_even, trend
from airledger.functions.text import list_label, null_if_token, parse_number, parse_year


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first()["y"]


@pytest.mark.parametrize(
    "text,expected",
    [("NA", None), ("", None), ("#N/A N/A", None), ("-1.#QNAN", None), ("nan", None), ("NAN", "NAN"),
     ("na", "na"), (" NA", " NA"), ("Москва", "Москва"), (None, None)],
)
def test_null_tokens(spark, text, expected):
    assert one(spark, null_if_token("x"), text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("1.5", 1.5), (" 2 ", 2.0), ("-3", -3.0), ("1e3", 1000.0), ("1_000", 1000.0), (".5", 0.5),
     ("1d", None), ("1 234.5", None), ("<0.01", None), ("abc", None), ("0x10", None), ("", None)],
)
def test_parse_number(spark, text, expected):
    assert one(spark, parse_number("x"), text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("2015", 2015), ("2015.0", 2015), (" 2015", 2015), ("2015 г.", None), ("unknown", None),
     ("н/д", None), ("2015.7", 2015), ("inf", None)],
)
def test_parse_year(spark, text, expected):
    assert one(spark, parse_year("x"), text) == expected


@pytest.mark.parametrize(
    "value,digits,expected",
    [(0.125, 2, 0.12), (1.015, 2, 1.01), (0.25, 1, 0.2), (0.35, 1, 0.4), (2.5, 0, 2.0), (-0.04, 1, 0.0)],
)
def test_round_half_even(spark, value, digits, expected):
    got = one(spark, round_half_even("x", digits), value, "x double")
    assert got == expected
    assert math.copysign(1.0, got) == math.copysign(1.0, expected)


def test_list_label(spark):
    df = spark.createDataFrame([(["p", "q", "r"],), (["p"],)], "x array<string>")
    got = [r[0] for r in df.select(list_label(F.col("x"), ", ", 2)).collect()]
    assert got == ["p, q...", "p"]


def test_change_and_trend(spark):
    df = spark.createDataFrame([(150.0, 100.0), (10001.0, 10000.0), (5.0, 0.0)], "c double, p double")
    rows = df.select(pct_change("c", "p").alias("ch")).select("ch", trend("ch").alias("t"), round_half_even("ch", 1).alias("r")).collect()
    assert [(r.t, r.r) for r in rows] == [("growth", 50.0), ("growth", 0.0), ("unchanged", 0.0)]


def test_exact_sum_holds_any_double(spark):
    def total(*values):
        rows = spark.createDataFrame([(v,) for v in values], "v double")
        return rows.agg(exact_sum("v")).first()[0]

    assert total(1e-12) == 1e-12
    assert total(1e29, 1.0) == 1e29
    assert total(float("inf"), 1.0) == float("inf")
    assert total(0.1, 0.2, 0.3) == 0.6 and total(None) is None
