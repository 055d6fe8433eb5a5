"""The wide flight table: no fact lost or doubled, unknown keys kept."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.plans import flat_export as E
from contrail.sources.tables import source_warehouse


def test_unknown_and_repeated_keys_keep_every_fact_once(spark, sf0001, scratch):
    tables = source_warehouse(spark, sf0001)
    # Made-up faults: one fact without any known key, and a second row for every carrier key.
    fact = tables["fact_flight"].limit(20)
    lost = fact.limit(1).withColumns({c: F.lit(-1).cast("long") for c in (
        "FlightID", "DateKey", "AirlineKey", "OriginAirportKey", "DestAirportKey")})
    airlines = tables["dim_airline"].unionByName(tables["dim_airline"])
    flat = E.flatten_flights(fact.unionByName(lost), tables["dim_date"], airlines, tables["dim_airport"])
    rows = {r["FlightID"]: r for r in E.export_flat_flights(flat, f"{scratch}/flat").collect()}
    assert len(rows) == 21
    assert [rows[-1][c] for c in ("Year", "Month", "Day", "Airline", "Origin", "DestState")] == [None] * 6


def test_export_matches_left_joins(spark, sf001):
    from conftest import duck, normalized

    got = E.run_flat_flight_export(spark, sf001)
    assert got.columns == E.COLUMNS
    expected = duck(sf001).execute("""
        SELECT FlightID, d.Year, d.Month, a.Airline, o.City, t.State, f.Distance
        FROM fact_flight f LEFT JOIN dim_date d USING (DateKey) LEFT JOIN dim_airline a USING (AirlineKey)
        LEFT JOIN dim_airport o ON o.AirportKey = OriginAirportKey
        LEFT JOIN dim_airport t ON t.AirportKey = DestAirportKey""").fetchall()
    columns = ["FlightID", "Year", "Month", "Airline", "OriginCity", "DestState", "Distance"]
    assert normalized(got.select(*columns).collect()) == normalized(expected)
