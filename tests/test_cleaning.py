"""Cleaners against expected-result SQL and their row-count laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import duck, normalized
from contrail.plans import cleaning as C
from contrail.schemas import CANONICAL_COLUMNS
from contrail.sources.tables import source_path

SQL_CASES = [
    (C.run_split_flight_date, C.SPLIT_FLIGHT_DATE_SQL),
    (C.run_map_airline_name, C.MAP_AIRLINE_NAME_SQL),
    (C.run_invalid_time_report, C.INVALID_TIME_REPORT_SQL),
    (C.run_canonicalize_2022, C.CANONICALIZE_2022_SQL),
]


@pytest.mark.parametrize("fn,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cleaner_matches_sql(spark, request, folder, fn, sql):
    path = request.getfixturevalue(folder)
    got = [tuple(r) for r in fn(spark, path).collect()]
    assert normalized(got) == normalized(duck(path).execute(sql).fetchall())


def test_clean_2015_keeps_rows_and_columns(spark, sf0001):
    out = C.run_clean_flights_2015(spark, sf0001)
    raw = spark.read.parquet(source_path(sf0001, "flights_2015"))
    assert out.columns == CANONICAL_COLUMNS
    assert out.count() == raw.count()
    assert out.where("TAIL_NUMBER is null").count() == 0
    assert out.where(~F.col("DEPARTURE_TIME").rlike(r"^\d{2}:\d{2}:00$")).count() == 0
    deterministic = ["YEAR", "MONTH", "DAY", "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DISTANCE",
                     "CANCELLED"]
    assert out.select(*deterministic).exceptAll(raw.select(*deterministic)).count() == 0


def test_clean_2015_fails_on_absent_column(spark, sf0001, scratch):
    raw = spark.read.parquet(source_path(sf0001, "flights_2015")).drop("CANCELLATION_REASON")
    raw.write.parquet(f"{scratch}/flights_2015.parquet")
    with pytest.raises(ValueError, match="CANCELLATION_REASON"):
        C.run_clean_flights_2015(spark, scratch)


def test_clean_2023_columns_agree_with_parts(spark, sf0001):
    raw = C.read_raw_2023(spark, source_path(sf0001, "flights_2023"))
    full = C.clean_2023(raw, keep_position=True)
    assert full.count() == raw.count()
    dates = C.split_flight_date(raw)
    tails = C.impute_tail_sentinels(raw)
    compare = full.select("Position", "YEAR", "TAIL_NUMBER").join(
        dates.select("Position", F.col("YEAR").alias("y")), "Position").join(
        tails.select("Position", F.col("TAIL_NUMBER").alias("t")), "Position")
    assert compare.where(~F.col("YEAR").eqNullSafe(F.col("y")) | ~F.col("TAIL_NUMBER").eqNullSafe(F.col("t"))).count() == 0


def test_label_delays_2022(spark, sf0001):
    out = C.run_label_delays_2022(spark, sf0001)
    raw = spark.read.parquet(source_path(sf0001, "flights_2022"))
    assert out.columns == [c.strip() for c in raw.columns]
    assert out.count() == raw.count()
    labels = out.select("Arrival_Delay").where(
        ~F.col("Arrival_Delay").rlike(r"^(\d+ minutes (early|late)|On time|Unknown)$")).count()
    assert labels == 0


def test_label_delays_warns_on_absent_column(spark):
    df = spark.createDataFrame([(" x ", "5")], "a string, b string").toDF(" Arrival_Delay ", "Other")
    with pytest.warns(UserWarning, match="Departure_Delay"):
        out = C.label_delays_2022(df)
    assert out.columns == ["Arrival_Delay", "Other"]
    assert out.first()["Arrival_Delay"] == "Unknown"


def test_cleaned_extract_keeps_file_order(spark, sf0001):
    raw = spark.read.parquet(source_path(sf0001, "flights_2015")).toPandas()
    cleaned = C.run_clean_flights_2015(spark, sf0001).toPandas()
    for column in ("ORIGIN_AIRPORT", "DESTINATION_AIRPORT"):
        assert cleaned[column].tolist() == raw[column].tolist()
