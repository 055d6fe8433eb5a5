"""Flights, distance, delay and cancellations for every mix of carrier, state and period, with subtotals."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.aggregates import flag_rate, integer_avg
from contrail.plans.reports import fact_partials
from contrail.sources.tables import source_warehouse

PERIODS = (["Year", "Month"], ["Year"], [])


def flight_cube(fact: DataFrame, dim_date: DataFrame, dim_airline: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """``Airline, DestState, Year, Month, Flights, TotalDistance, AvgArrivalDelay, CancellationRate``.

    Null stands for all carriers, states, months or years.  Flights without a
    known carrier, date or destination don't count.  The fact is added up by its
    keys and then by names first, so subtotals are made from few rows.
    """
    keyed = fact_partials(fact, ["AirlineKey", "DateKey", "DestAirportKey"])
    named = keyed.join(dim_date.select("DateKey", "Year", "Month"), "DateKey").join(
        dim_airline.select("AirlineKey", "Airline"), "AirlineKey").join(
        dim_airport.select(F.col("AirportKey").alias("DestAirportKey"), F.col("State").alias("DestState")), "DestAirportKey")
    keys = ["Airline", "DestState", "Year", "Month"]
    finest = fact_partials(named, keys)
    mixes = [[*airline, *state, *period] for airline, state, period in product((["Airline"], []), (["DestState"], []), PERIODS)]
    totals = finest.groupingSets([[F.col(c) for c in mix] for mix in mixes], *keys).agg(
        *[F.sum(c).alias(c) for c in ("rows", "dist_sum", "arr_sum", "arr_n", "cancelled")])
    # Without any flight, the set of no columns still gives one row.
    return totals.where("rows > 0").select(
        *keys, F.col("rows").alias("Flights"), F.col("dist_sum").alias("TotalDistance"),
        integer_avg(F.col("arr_sum"), F.col("arr_n")).alias("AvgArrivalDelay"),
        flag_rate(F.col("cancelled"), F.col("rows")).alias("CancellationRate"))


def run_flight_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The cube over the warehouse of ``folder``."""
    tables = source_warehouse(spark, folder)
    return flight_cube(tables["fact_flight"], tables["dim_date"], tables["dim_airline"], tables["dim_airport"])


# Expected-result SQL, in DuckDB's dialect.
FLIGHT_CUBE_SQL = """
SELECT Airline, State AS DestState, CAST(Year AS INTEGER) AS Year, CAST(Month AS INTEGER) AS Month, COUNT(*) AS Flights,
       CAST(SUM(Distance) AS BIGINT) AS TotalDistance,
       CAST(trunc(SUM(ArrivalDelay) / COUNT(ArrivalDelay)) AS INTEGER) AS AvgArrivalDelay,
       100.0::DOUBLE * COUNT(*) FILTER (CancelledFlag) / COUNT(*) AS CancellationRate
FROM fact_flight JOIN dim_airline USING (AirlineKey) JOIN dim_date USING (DateKey) JOIN dim_airport ON AirportKey = DestAirportKey
GROUP BY GROUPING SETS (
  (Airline, State, Year, Month), (Airline, State, Year), (Airline, State), (Airline, Year, Month), (Airline, Year), (Airline),
  (State, Year, Month), (State, Year), (State), (Year, Month), (Year), ())
HAVING COUNT(*) > 0
"""
