"""Completed lookups, restored airport ids and the flight cube."""

from __future__ import annotations

from collections import defaultdict

import pytest

from conftest import duck, normalized
from contrail.operators.joins import filter_known_references
from contrail.plans.airport_ids import identify_airport_ids, restore_airport_ids
from contrail.plans.cleaning import canonical_flights
from contrail.plans.completed_lookups import codes_of_other_years, restage_with_completed_lookups
from contrail.plans.flight_cube import FLIGHT_CUBE_SQL, flight_cube, run_flight_cube
from contrail.plans.staging import load_staging_year
from contrail.schemas import AIRLINE_TEXT_LIMITS
from contrail.sources.tables import Staging, read_source, source_path, source_warehouse


def test_the_nearest_year_completes_a_lookup(spark):
    rows = [(2022, "AA", "own"), (2015, "AA", "old"), (2021, "BB", "before"), (2023, "BB", "after"), (2015, "CC", "far"), (2023, "CC", "near"),
            (2023, "DD", "L" * 101), (2022, "EE", "L" * 101), (2015, "EE", "short")]
    lookup = spark.createDataFrame(rows, "SOURCE_YEAR int, IATA_CODE string, AIRLINE string")
    got = codes_of_other_years(lookup, AIRLINE_TEXT_LIMITS, 2022).collect()
    assert sorted(map(tuple, got)) == [("BB", "before"), ("CC", "near"), ("EE", "short")]


def test_restaging_adds_each_lost_flight_once(spark, sf0001, scratch):
    codes = read_source(spark, sf0001, "airline_codes"), read_source(spark, sf0001, "airport_codes")
    flights = canonical_flights(spark, source_path(sf0001, "flights_2022"), 2022)
    staging = Staging(spark, scratch, 2022)
    before = load_staging_year(flights, *codes, 2022, staging).collect()
    added = restage_with_completed_lookups(flights, *codes, 2022, staging).collect()
    assert added and restage_with_completed_lookups(flights, *codes, 2022, staging).isEmpty()
    assert normalized(staging.read("flight").collect()) == normalized(before + added)
    assert [r["FLIGHT_ID"] for r in sorted(added)] == list(range(len(before) + 1, len(before) + len(added) + 1))
    refused = spark.read.parquet(staging.path("rejects_flight")).count() + spark.read.parquet(staging.path("rejects_restaged")).count()
    known = filter_known_references(flights, staging.read("airline"), staging.read("airport")).count()
    assert known == len(before) + len(added) + refused


def test_ids_take_the_code_that_clearly_shares_most_distances(spark, sf0001):
    flights = spark.read.parquet(source_path(sf0001, "flights_2015"))
    distances, rows = defaultdict(set), defaultdict(int)
    for a, b, distance in flights.select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DISTANCE").collect():
        for airport in {a, b}:
            rows[airport] += 1
            distances[airport] |= {distance} - {None}
    ids = {a for a in rows if len(a) == 5 and a.isascii() and a.isdigit()}
    want = []
    for airport in ids:
        shared = sorted(((len(distances[airport] & distances[c]), c) for c in rows.keys() - ids), reverse=True)
        most = shared[0][0]
        want.append((airport, shared[0][1] if most >= 2 and most - shared[1][0] >= 2 else None, most, rows[airport]))
    assert want and normalized(identify_airport_ids(flights).collect()) == normalized(want)


def test_restored_extract_keeps_order_and_gains_flights(spark, sf001, scratch):
    source = source_path(sf001, "flights_2015")
    out = restore_airport_ids(spark, source, read_source(spark, sf001, "airline_codes"), read_source(spark, sf001, "airport_codes"), scratch + "/out")
    codes = {r["AirportId"]: r["Code"] for r in out.ids.collect() if r["Code"]}
    con = duck(sf001)
    columns = "ORIGIN_AIRPORT, DESTINATION_AIRPORT, FLIGHT_NUMBER, DISTANCE, TAIL_NUMBER"
    raw = con.execute(f"SELECT {columns} FROM read_parquet('{source}')").fetchall()
    got = con.execute(f"SELECT {columns} FROM read_parquet('{scratch}/out/flights/*.parquet')").fetchall()
    assert codes and got == [(codes.get(r[0], r[0]), codes.get(r[1], r[1]), *r[2:]) for r in raw]
    assert out.staged_after > out.staged_before > 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_cube_matches_reference_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert normalized(map(tuple, run_flight_cube(spark, folder).collect())) == normalized(duck(folder).execute(FLIGHT_CUBE_SQL).fetchall())


def test_cube_of_no_flights_is_empty(spark, sf0001):
    tables = source_warehouse(spark, sf0001)
    assert flight_cube(tables["fact_flight"].limit(0), tables["dim_date"], tables["dim_airline"], tables["dim_airport"]).isEmpty()
