"""Reports against their expected-result SQL, and their documented edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.plans import reports as R
from contrail.schemas import DIM_AIRLINE_SCHEMA, DIM_AIRPORT_SCHEMA, DIM_DATE_SCHEMA, FACT_FLIGHT_SCHEMA

def small_warehouse(spark):
    # Made-up airports: two share a name in different states; one key has no airport.
    airports = spark.createDataFrame(
        [(1, "AAA", "Hub", "C", "S1"), (2, "BBB", "Twin", "C", "S2"), (3, "CCC", "Twin", "C", "S3")],
        DIM_AIRPORT_SCHEMA)
    airlines = spark.createDataFrame([(1, "AA", "Alpha"), (2, "AB", "Alpha")], DIM_AIRLINE_SCHEMA)
    dates = spark.createDataFrame([(20200105, 2020, 1, 5), (20200305, 2020, 3, 5), (20200106, 2020, 1, 6)],
                                  DIM_DATE_SCHEMA)
    rows = []
    fid = 0

    def add(n, date, airline, origin, dest, delay, cancelled):
        nonlocal fid
        for _ in range(n):
            fid += 1
            rows.append((fid, date, airline, origin, dest, 100, delay, delay, cancelled, None, "x", 2020))

    add(26, 20200105, 1, 1, 2, -1, False)
    add(25, 20200105, 2, 1, 3, -2, True)
    add(1, 20200305, 1, 1, 2, None, True)
    add(50, 20200106, 1, 2, 1, 4, False)
    add(3, 20200106, 1, 1, 99, 7, True)
    fact = spark.createDataFrame(rows, FACT_FLIGHT_SCHEMA)
    return fact, airports, airlines, dates


def test_edge_cases(spark):
    fact, airports, airlines, dates = small_warehouse(spark)
    q1 = R.route_avg_delay(fact, airports).collect()
    assert q1 == []
    q2 = {(r[0], r[1]): r[2] for r in R.route_total_distance(fact, airports).collect()}
    assert q2[("Hub", "Twin")] == 5200 and ("Hub", "Unknown") not in q2
    q3 = {(r[0], r[1]): r[2] for r in R.route_cancellation_rate(fact, airports).collect()}
    assert set(q3) == {("Hub", "Twin")}
    assert q3[("Hub", "Twin")] == pytest.approx(100.0 * 26 / 52)
    q1_low = {(r[0], r[1], r[2], r[3]): r[4] for r in R.route_avg_delay(fact, airports, min_flights=20).collect()}
    assert q1_low[("Hub", "S1", "Twin", "S2")] == -1 and q1_low[("Hub", "S1", "Twin", "S3")] == -2
    q8 = {r[0]: r[1] for r in R.daily_cancellations(fact, dates).collect()}
    assert q8 == {5: 26, 6: 3}
    q5 = R.airline_monthly_flights(fact, airlines, dates).collect()
    assert [(r["Airline"], r["Month"], r["TotalFlights"]) for r in q5] == [("Alpha", 1, 104), ("Alpha", 3, 1)]
    q4 = {(r["Month"]): (r["AvgArrivalDelay"]) for r in R.airline_monthly_avg_delay(fact, airlines, dates).collect()}
    assert q4[3] is None and q4[1] == int((26 * -1 + 25 * -2 + 50 * 4 + 3 * 7) / 104)

    q6 = R.airline_monthly_cancellation_rate(fact, airlines, dates).collect()
    assert [tuple(r)[:3] for r in q6] == [("Alpha", 2020, 1)] and q6[0][3] == pytest.approx(100.0 * 28 / 104)
    # Arrivals: 27 in S2, 25 in S3 and 50 in S1, of which only S1 could reach a minimum of 30.
    assert [tuple(r) for r in R.dest_state_cancellation_rate(fact, airports, min_flights=30).collect()] == [("S1", 0.0)]


def test_on_time_rate(spark):
    fact, _, airlines, dates = small_warehouse(spark)
    late = fact.withColumn("ArrivalDelay", F.when(F.col("FlightID") == 1, 16).when(F.col("FlightID") == 2, 15)
                           .when(F.col("FlightID") == 3, None).otherwise(F.col("ArrivalDelay")))
    got = [tuple(r) for r in R.carrier_on_time_rate(late, airlines, dates).collect()]
    assert got == [("Alpha", 2020, 1, pytest.approx(100.0 * 74 / 104)), ("Alpha", 2020, 3, 0.0)]


def test_suite_equals_single_reports(spark, sf001):
    import json

    from contrail.plans import suite

    rows = suite.run_report_suite(spark, sf001).orderBy("Report", "Rank").collect()
    for name in R.REPORTS:
        run = getattr(R, f"run_{name}")
        got = [json.loads(r["Row"]) for r in rows if r["Report"] == name]
        assert got == [json.loads(r) for r in run(spark, sf001).toJSON().collect()]


def test_threshold_is_strictly_more_than(spark):
    fact, airports, _, _ = small_warehouse(spark)
    # Hub to Twin keeps 51 rows, Twin to Hub has exactly 50.
    rows = R.route_cancellation_rate(fact.where("FlightID != 52"), airports, min_flights=50).collect()
    assert [(r[0], r[1]) for r in rows] == [("Hub", "Twin")]


def test_order_puts_null_measures_last(spark):
    fact, airports, airlines, dates = small_warehouse(spark)
    out = R.airline_monthly_avg_delay(fact, airlines, dates).collect()
    assert [r["Month"] for r in out] == [1, 3]
    q1 = R.route_avg_delay(fact.withColumn("ArrivalDelay", F.when(F.col("DestAirportKey") == 1, None)
                                           .otherwise(F.col("ArrivalDelay"))), airports, min_flights=20).collect()
    assert q1[-1]["AvgArrivalDelay"] is None
