"""Staging from the CSV files of a cleaned extract."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.plans import staging as S
from contrail.schemas import CANONICAL_COLUMNS, CANONICAL_SCHEMA
from contrail.sources import files
from contrail.sources.tables import Staging, read_source


def test_text_survives_and_missing_columns_are_named(spark, scratch):
    # Made-up values with everything that CSV files find hard.
    odd = ["a,b", 'say "hi"', '"', "two\nlines", "cr\r\nlf", "\r", " outer ", "É ß", '",\n"', "\\", 'x\\"y', "\ttab", "#c", None, "", "null"]
    schema = "Position long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CANONICAL_SCHEMA.fields)
    flights = spark.createDataFrame(
        [(i, 2022, 1, 2, "AA", tail, "ORD", "JFK", None, -3, 4, None, 0, tail) for i, tail in enumerate(odd)], schema)
    airlines = spark.createDataFrame([(2022, "AA", "Alpha")], "SOURCE_YEAR int, IATA_CODE string, AIRLINE string")
    airports = spark.createDataFrame([(2022, c, "N", None, None) for c in ("ORD", "JFK")],
                                     "SOURCE_YEAR int, IATA_CODE string, AIRPORT string, CITY string, STATE string")
    S.write_cleaned_csv(flights.repartition(5), f"{scratch}/csv")
    rows = S.stage_cleaned_csv(spark, f"{scratch}/csv", airlines, airports, 2022, Staging(spark, f"{scratch}/a", 2022)).collect()
    assert [(r["TAIL_NUMBER"], r["CANCELLATION_REASON"]) for r in sorted(rows)] == [
        (t, t) if t not in ("", "null") else (None, None) for t in odd]
    files.csv_sink(flights.select(*CANONICAL_COLUMNS[2:]), f"{scratch}/short")
    with pytest.raises(ValueError, match=r"\['YEAR', 'MONTH'\]"):
        S.stage_cleaned_csv(spark, f"{scratch}/short", airlines, airports, 2022, Staging(spark, f"{scratch}/b", 2022))
    S.write_cleaned_csv(flights.where(F.lit(False)), f"{scratch}/none")
    assert S.stage_cleaned_csv(spark, f"{scratch}/none", airlines, airports, 2022, Staging(spark, f"{scratch}/c", 2022)).count() == 0
