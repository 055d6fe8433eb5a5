"""Data-quality jobs against expected-result SQL, plus laws on rows built here."""

from __future__ import annotations

import pytest

from conftest import duck, normalized
from contrail.plans import approximate as A
from contrail.plans import checks as K
from contrail.schemas import DIM_AIRPORT_SCHEMA, DIM_DATE_SCHEMA, DIM_AIRLINE_SCHEMA, FACT_FLIGHT_SCHEMA

CASES = [
    (K.run_duplicate_key_check, K.DUPLICATE_KEY_CHECK_SQL),
    (K.run_orphan_key_check, K.ORPHAN_KEY_CHECK_SQL),
    (K.run_duplicate_fact_groups, K.DUPLICATE_FACT_GROUPS_SQL),
    (K.run_table_top_rows, K.TABLE_TOP_ROWS_SQL),
    (K.run_fact_year_profile, K.FACT_YEAR_PROFILE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_check_matches_sql(spark, request, folder, fn, sql):
    path = request.getfixturevalue(folder)
    got = [tuple(r) for r in fn(spark, path).collect()]
    assert normalized(got) == normalized(duck(path).execute(sql).fetchall())


def test_duplicate_groups_law(spark, sf001):
    fact = spark.read.parquet(f"{sf001}/fact_flight.parquet")
    groups = K.duplicate_fact_groups(fact)
    removed = groups.selectExpr("sum(Copies - 1)").first()[0] or 0
    distinct = fact.drop("FlightID").distinct().count()
    assert fact.count() - distinct == removed


def test_orphans_on_rows_built_here(spark):
    dates = spark.createDataFrame([(20200101, 2020, 1, 1)], DIM_DATE_SCHEMA)
    airlines = spark.createDataFrame([(1, "AA", "A")], DIM_AIRLINE_SCHEMA)
    airports = spark.createDataFrame([(1, "X", "X", None, "S")], DIM_AIRPORT_SCHEMA)
    fact = spark.createDataFrame([
        (1, 20200101, 1, 1, 1, 1, 1, 1, False, None, "x", 2020),
        (2, 20200229, 1, 90001, 1, 1, 1, 1, False, None, "x", 2020),
        (3, None, 2, 1, 1, 1, 1, 1, False, None, "x", 2020),
    ], FACT_FLIGHT_SCHEMA)
    got = sorted(tuple(r) for r in K.orphan_key_check(fact, dates, airlines, airports).collect())
    assert got == [(2, "DateKey", 20200229), (2, "OriginAirportKey", 90001), (3, "AirlineKey", 2)]


def test_duplicate_keys_on_rows_built_here(spark):
    tables = {
        "dim_date": spark.createDataFrame([(1, 2020, 1, 1), (1, 2020, 1, 1), (None, 2020, 1, 2)], DIM_DATE_SCHEMA),
        "dim_airline": spark.createDataFrame([(1, "AA", "A"), (2, "aa", "B")], DIM_AIRLINE_SCHEMA),
        "airline_codes": spark.createDataFrame([(2015, "AA", "A"), (2015, "AA", "B"), (None, "AA", "C")],
                                               "SOURCE_YEAR int, IATA_CODE string, AIRLINE string"),
    }
    keys = [("dim_date", ["DateKey"]), ("dim_airline", ["IATA_CODE"]), ("airline_codes", ["SOURCE_YEAR", "IATA_CODE"])]
    got = sorted(tuple(r) for r in K.duplicate_key_check(tables, keys).collect())
    assert got == [("airline_codes", "SOURCE_YEAR,IATA_CODE", "2015|AA", 2),
                   ("airline_codes", "SOURCE_YEAR,IATA_CODE", "NULL|AA", 1),
                   ("dim_date", "DateKey", "1", 2), ("dim_date", "DateKey", "NULL", 1)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_active_tails_within_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {(r[0], r[1]): r for r in A.run_approx_active_tails_2015(spark, path).collect()}
    exact = duck(path).execute(A.ACTIVE_TAILS_EXACT_SQL).fetchall()
    assert len(got) == len(exact)
    for airline, month, flights, tails in exact:
        row = got[(airline, month)]
        assert row["Flights"] == flights
        assert abs(row["ActiveTails"] - tails) <= 0.05 * tails


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_route_quantiles_within_rank_error(spark, request, folder):
    import math
    from collections import defaultdict

    path = request.getfixturevalue(folder)
    got = {(r[0], r[1]): r for r in A.run_approx_route_delay_quantiles(spark, path).collect()}
    groups = defaultdict(list)
    for origin, dest, delay in duck(path).execute(A.ROUTE_DELAYS_SQL).fetchall():
        groups[(origin, dest)].append(delay)
    expected = {k: v for k, v in groups.items() if len(v) > 50}
    assert set(got) == set(expected)
    for key, delays in expected.items():
        values = sorted(d for d in delays if d is not None)
        row = got[key]
        assert row["Flights"] == len(delays)
        m = len(values)
        if m == 0:
            assert row["MedianDelay"] is None and row["P90Delay"] is None
            continue
        for q, value in ((0.5, row["MedianDelay"]), (0.9, row["P90Delay"])):
            target = math.ceil(q * m)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * m + 1e-9


def test_year_profile_on_rows_built_here(spark):
    # Made-up fact rows: 2020 has unbroken ids, 2021 a gap, null measures and a null flag.
    fact = spark.createDataFrame([
        (1, 20200101, 1, 1, 1, 10, 1, 1, False, "08:00:00.000", "No Cancellation", 2020),
        (2, 20200102, 1, 1, 1, 10, None, 1, True, "09:00:00.000", "Weather", 2020),
        (5, 20210301, 1, 1, 1, None, None, None, None, None, None, 2021),
        (7, 20210105, 1, 1, 1, 10, 2, 2, True, None, "Carrier", 2021),
    ], FACT_FLIGHT_SCHEMA)
    got = sorted(tuple(r) for r in K.fact_year_profile(fact).collect())
    assert got == [
        (2020, 2, 1, 2, True, 20200101, 20200102, 1, 0, 0, 1, 0, 0, 0),
        (2021, 2, 5, 7, False, 20210105, 20210301, 1, 0, 1, 1, 1, 2, 1),
    ]


@pytest.mark.parametrize("max_candidates", [0, 1000])
def test_duplicate_groups_both_paths_on_rows_built_here(spark, max_candidates):
    # Made-up fact rows: one triple and one pair of copies (nulls equal nulls), one single row.
    row = (20200101, 1, 1, 2, 100, None, 3, False, None, "No Cancellation", 2020)
    other = (20200102, 1, 2, 1, None, 5, 3, True, "08:00:00.000", "Weather", 2020)
    fact = spark.createDataFrame(
        [(7, *row), (3, *row), (9, *row), (4, *other), (8, *other), (5, 20200103, 1, 1, 1, 1, 1, 1, False, None, "x", 2021)],
        FACT_FLIGHT_SCHEMA)
    got = sorted(tuple(r)[:3] for r in K.duplicate_fact_groups(fact, max_candidates).collect())
    assert got == [(3, 3, 20200101), (4, 2, 20200102)]


@pytest.mark.parametrize("table,key", [("dim_date", "DateKey"), ("dim_airline", "AirlineKey"),
                                       ("dim_airport", "AirportKey"), ("fact_flight", "FlightID")])
def test_top_rows_of_every_table(spark, sf0001, table, key):
    got = [r[key] for r in K.run_table_top_rows(spark, sf0001, 5, table).collect()]
    assert sorted(got) == sorted(r[key] for r in spark.read.parquet(f"{sf0001}/{table}.parquet").collect())[:5]
