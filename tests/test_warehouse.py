"""Warehouse loads: insert-only dimensions, fact resolution, reload laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from contrail.plans import warehouse as W
from contrail.plans.staging import DuplicateCodeError, stage_code_lookups, stage_year_from_folder
from contrail.schemas import DIM_AIRLINE_SCHEMA, DIM_DATE_SCHEMA
from contrail.sources.tables import Staging, Warehouse


def test_dimension_merge_is_insert_only(spark, scratch):
    # Made-up lookups: 2015 names AA "Old"; 2022 renames it and adds B6.
    first = spark.createDataFrame([(2015, "AA", "Old")], "SOURCE_YEAR int, IATA_CODE string, AIRLINE string")
    second = spark.createDataFrame([(2022, "AA", "New"), (2022, "B6", "Blue")], first.schema)
    airports = spark.createDataFrame([], "SOURCE_YEAR int, IATA_CODE string, AIRPORT string, CITY string, STATE string")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.create_tables()
    for year, codes in ((2015, first), (2022, second)):
        staging = Staging(spark, os.path.join(scratch, "staging"), year)
        stage_code_lookups(codes, airports, year, staging)
        wh.append("dim_airline", W.merge_dim_airline(wh.read("dim_airline"), staging.read("airline")))
    got = sorted(tuple(r) for r in wh.read("dim_airline").collect())
    assert got == [(1, "AA", "Old"), (2, "B6", "Blue")]
    again = W.merge_dim_airline(wh.read("dim_airline"), Staging(spark, os.path.join(scratch, "staging"), 2022)
                                .read("airline"))
    assert again.count() == 0


def test_dim_date_keeps_invalid_calendar_days(spark):
    dims = spark.createDataFrame([(20150105, 2015, 1, 5)], DIM_DATE_SCHEMA)
    staged = spark.createDataFrame([(2015, 2, 30), (2015, 1, 5), (2015, None, 1), (2015, 2, 30)],
                                   "YEAR int, MONTH int, DAY int")
    got = [tuple(r) for r in W.merge_dim_date(dims, staged).collect()]
    assert got == [(20150230, 2015, 2, 30)]


def test_new_keys_continue_after_largest(spark):
    existing = spark.createDataFrame([(7, "ZZ", "Zed")], DIM_AIRLINE_SCHEMA)
    incoming = spark.createDataFrame([("CC", "C"), ("AB", "A"), ("ZZ", "Other")], "IATA_CODE string, AIRLINE string")
    got = sorted(tuple(r) for r in W.merge_dim_airline(existing, incoming).collect())
    assert got == [(8, "AB", "A"), (9, "CC", "C")]


def test_load_counts_and_reload_laws(spark, sf0001, scratch):
    run = os.path.join(scratch, "run")
    wh = W.open_copy_of_warehouse(spark, sf0001, f"{run}/warehouse")
    before = {r[0]: r[1] for r in W.fact_rows_per_year(spark, wh.read("fact_flight")).collect()}
    dims_before = {t: sorted(tuple(r) for r in wh.read(t).collect()) for t in ("dim_airline", "dim_airport")}
    W.stage_years(spark, sf0001, f"{run}/staging", (2022,))
    status = W.load_warehouse(spark, wh, f"{run}/staging", (2022, 2015), mode="append").collect()
    by_year = {r["Year"]: r for r in status}
    assert by_year[2022]["Status"] == "ok"
    assert by_year[2022]["Extracted"] == by_year[2022]["Inserted"] + by_year[2022]["Skipped"]
    assert by_year[2015]["Status"] == "failed" and by_year[2015]["Inserted"] is None
    inserted = by_year[2022]["Inserted"]
    ids = wh.read("fact_flight").where("SourceYear = 2022").agg(F.min("FlightID"), F.max("FlightID"),
                                                                F.countDistinct("FlightID")).first()
    assert ids[1] - ids[0] + 1 == ids[2] == inserted
    for table, rows in dims_before.items():
        after = {r[0]: tuple(r) for r in wh.read(table).collect()}
        assert all(after[row[0]] == row for row in rows)

    W.load_year(spark, wh, Staging(spark, f"{run}/staging", 2022), 2022, mode="append")
    twice = {r[0]: r[1] for r in W.fact_rows_per_year(spark, wh.read("fact_flight")).collect()}
    assert twice[2022] == 2 * inserted

    for _ in range(2):
        W.load_year(spark, wh, Staging(spark, f"{run}/staging", 2022), 2022, mode="replace")
        once = {r[0]: r[1] for r in W.fact_rows_per_year(spark, wh.read("fact_flight")).collect()}
        assert once[2022] == inserted
        assert {y: n for y, n in once.items() if y != 2022} == before


def test_unresolved_flights_are_skipped_but_dated(spark, sf0001, scratch):
    stage_year_from_folder(spark, sf0001, 2023, f"{scratch}/staging")
    wh = W.open_copy_of_warehouse(spark, sf0001, f"{scratch}/wh", ("dim_date", "dim_airline", "dim_airport"))
    staging = Staging(spark, f"{scratch}/staging", 2023)
    staged = staging.read("flight")
    W.merge_dimensions(wh, staging, staged)
    resolved = W.resolve_flights(staged, wh.read("dim_date"), wh.read("dim_airline"), wh.read("dim_airport"))
    skipped = resolved.where(~F.col("_resolved"))
    assert skipped.where("YEAR is not null and MONTH is not null and DAY is not null").count() == 0
    facts = W.build_fact_rows(staged, wh.read("dim_date"), wh.read("dim_airline"), wh.read("dim_airport"), 2023, 1)
    assert facts.count() + skipped.count() == staged.count()
    assert facts.where(~F.col("DepartureTime").rlike(r"^\d{2}:\d{2}:\d{2}\.000$")).where(
        "DepartureTime is not null").count() == 0


def with_duplicate_code(spark, source, target):
    """The tables of ``source``, with one made-up second row for a 2022 carrier code."""
    for name in ("flights_2022", "airport_codes", "dim_date", "dim_airline", "dim_airport", "fact_flight"):
        os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))
    codes = spark.read.parquet(os.path.join(source, "airline_codes.parquet"))
    again = codes.where("SOURCE_YEAR = 2022").limit(1).withColumn("AIRLINE", F.lit("Second name"))
    codes.unionByName(again).write.parquet(os.path.join(target, "airline_codes.parquet"))
    return target


def test_failed_staging_fails_the_load(spark, sf0001, scratch):
    folder = with_duplicate_code(spark, sf0001, scratch)
    status = W.run_load_warehouse(spark, folder, (2022,)).collect()
    assert [tuple(r) for r in status] == [(2022, None, None, None, "failed")]
    with pytest.raises(DuplicateCodeError):
        W.run_reload_warehouse_year(spark, folder, 2022)


def test_skip_reasons_count_every_failed_test(spark):
    # Made-up flights: one complete, one with an unknown carrier and no day, one with two unknown airports.
    staged = spark.createDataFrame(
        [(2022, 1, 5, "AA", "JFK", "LAX"), (2022, 1, None, "??", "JFK", "LAX"), (2022, 1, 5, "AA", None, "lax")],
        "YEAR int, MONTH int, DAY int, AIRLINE string, ORIGIN_AIRPORT string, DESTINATION_AIRPORT string")
    dates = spark.createDataFrame([(20220105, 2022, 1, 5)], DIM_DATE_SCHEMA)
    airlines = spark.createDataFrame([(1, "AA", "Air")], DIM_AIRLINE_SCHEMA)
    airports = spark.createDataFrame([(1, "JFK"), (2, "LAX")], "AirportKey long, IATA_CODE string")
    assert W.count_skip_reasons(W.resolve_flights(staged, dates, airlines, airports)) == {
        "date_missing": 1, "unknown_airline": 1, "unknown_origin": 1, "unknown_destination": 1, "skipped": 2}


def test_skip_reasons_explain_the_skipped_count_of_a_load(spark, sf0001):
    skipped = {r["Year"]: r["Skipped"] for r in W.run_load_warehouse(spark, sf0001, (2023,)).collect()}
    reasons = W.run_load_skip_reasons(spark, sf0001, (2023,)).where("Reason = 'skipped'").collect()
    assert {r["Year"]: r["Flights"] for r in reasons} == skipped


def test_reload_keeps_the_rows_of_other_years(spark, sf0001):
    old = {r[0]: r[1] for r in W.fact_rows_per_year(spark, W.read_source(spark, sf0001, "fact_flight")).collect()}
    new = {r[0]: r[1] for r in W.run_reload_warehouse_year(spark, sf0001, 2022).collect()}
    single = W.run_load_warehouse(spark, sf0001, (2022,)).first()["Inserted"]
    assert new == old | {2022: single}
