"""Edge cases of the column expressions, on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.functions.clock import hhmm_to_clock, normalize_clock_text, null_invalid_clock, to_fact_clock
from contrail.functions.codes import airline_code_for_name, decode_cancellation_reason
from contrail.functions.dates import date_key, split_date_text
from contrail.functions.delays import delay_label, parse_decimal_text, truncate_to_int
from contrail.operators.aggregates import integer_avg


def one_column(spark, values, type_name):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_hhmm_to_clock(spark):
    values = [None, 5.0, 859.9, 2359.0, 2400.0, 1275.0, 12345.0, -130.0, float("nan"), 0.0]
    expected = ["00:00:00", "00:05:00", "08:59:00", "23:59:00", "00:00:00", "12:15:00", "03:45:00",
                "23:30:00", "00:00:00", "00:00:00"]
    got = [r[0] for r in one_column(spark, values, "double").select(hhmm_to_clock(F.col("v"))).collect()]
    assert got == expected


def test_decode_cancellation_reason(spark):
    rows = [(0, "A"), (1, "C"), (1, None), (1, "a"), (None, "B"), (1, "E"), (1, ""), (0, None)]
    df = spark.createDataFrame(rows, "c int, r string")
    got = [r[0] for r in df.select(decode_cancellation_reason(F.col("c"), F.col("r"))).collect()]
    assert got == ["No Cancellation", "National Air System", "Unknown Reason", "Unknown Reason", "Weather",
                   "Unknown Reason", "Unknown Reason", "No Cancellation"]


@pytest.mark.parametrize("text,label", [
    ("-7", "7 minutes early"), ("1", "1 minutes late"), ("12.9", "12 minutes late"),
    ("-0.5", "0 minutes early"), ("0", "On time"), (None, "On time"), ("NaN", "On time"),
    ("nan", "On time"), ("NA", "On time"), ("", "On time"), ("N/A", "On time"), ("abc", "Unknown"),
    ("5d", "Unknown"), ("inf", "Unknown"), ("--", "Unknown"), (" 7", "7 minutes late"),
    ("12.0", "12 minutes late"), ("1e2", "100 minutes late"), ("-inf", "Unknown"), (" nan ", "On time"),
])
def test_delay_label(spark, text, label):
    got = one_column(spark, [text], "string").select(delay_label(F.col("v"))).first()[0]
    assert got == label


def test_parse_decimal_text(spark):
    values = ["12", " 7", "12.0", "-3.9", "abc", "NaN", "inf", "", None, "5d", "1e3"]
    got = [r[0] for r in one_column(spark, values, "string")
           .select(truncate_to_int(parse_decimal_text(F.col("v")))).collect()]
    assert got == [12, 7, 12, -3, None, None, None, None, None, None, 1000]


def test_truncate_to_int(spark):
    got = [r[0] for r in one_column(spark, [1.9, -1.9, None, float("nan"), 1e30], "double")
           .select(truncate_to_int(F.col("v"))).collect()]
    assert got == [1, -1, None, None, None]


def test_split_date_text(spark):
    values = ["2023-01-05", "2023-1-5", "2023-02-29", "01/05/2023", None, "", "2023-13-01", "2024-02-29",
              " 2023-01-05", "2023-01-05x"]
    df = one_column(spark, values, "string")
    y, m, d = split_date_text(F.col("v"))
    got = [tuple(r) for r in df.select(y, m, d).collect()]
    assert got == [(2023, 1, 5), (2023, 1, 5), (None,) * 3, (None,) * 3, (None,) * 3, (None,) * 3,
                   (None,) * 3, (2024, 2, 29), (None,) * 3, (None,) * 3]


def test_airline_code_for_name(spark):
    values = ["Delta Air Lines Inc", "Delta Air Lines Inc.", "endeavor air", "Endeavor Air ", None,
              "United Air Lines Inc."]
    got = [r[0] for r in one_column(spark, values, "string").select(airline_code_for_name(F.col("v"))).collect()]
    assert got == ["DL", None, None, None, None, "UA"]


def test_clock_checks(spark):
    values = ["08:05:00", "99:99:99", "8:05:00", "08:05:00.123", None, " 08:05:00", "08:05:00.1234567",
              "08:05:00.12345678", "null", ""]
    df = one_column(spark, values, "string")
    staged = [r[0] for r in df.select(null_invalid_clock(F.col("v"))).collect()]
    assert staged == ["08:05:00", "99:99:99", None, None, None, None, None, None, None, None]
    fact = [r[0] for r in df.select(normalize_clock_text(F.col("v"))).collect()]
    assert fact == ["08:05:00", "99:99:99", None, "08:05:00.123", None, None, "08:05:00.1234567", None, None, None]
    millis = [r[0] for r in df.select(to_fact_clock(F.col("v"))).collect()]
    assert millis[:4] == ["08:05:00.000", "99:99:99.000", None, "08:05:00.123"]
    assert millis[6] == "08:05:00.123"


def test_date_key(spark):
    df = spark.createDataFrame([(2015, 1, 5), (2015, 2, 31), (2015, None, 1)], "y int, m int, d int")
    got = [r[0] for r in df.select(date_key(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got == [20150105, 20150231, None]


def test_integer_avg_truncates_toward_zero(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", -1), ("b", -2), ("b", None), ("c", None)],
                               "g string, v int")
    out = df.groupBy("g").agg(integer_avg(F.sum(F.col("v").cast("long")), F.count("v")).alias("a"))
    got = {r["g"]: r["a"] for r in out.collect()}
    assert got == {"a": 1, "b": -1, "c": None}
