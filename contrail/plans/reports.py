"""The eight warehouse reports: delays, distance, traffic and cancellations.

Every report follows one plan shape.  The fact is first aggregated by the
integer surrogate keys the report needs (a partial, map-side combined hash
aggregate, so the hub airport or a big carrier costs one row per task, never
one task).  The result is bounded by the domain - routes, carriers, calendar
days - not by the number of flights, so joining it to the dimensions and
regrouping by names is cheap at any scale.  Sums and counts are carried
separately through both steps, which makes the regrouping exact: averages are
the warehouse's integer averages (truncated toward zero), rates are unrounded
doubles, and group filters count every joined row.

Groups are by names, so two codes with one name merge; names compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.aggregates import count_true, flag_rate, having_more_than, integer_avg, order_report
from contrail.sources.tables import read_source

ON_TIME_MINUTES = 15
ROUTE_MIN_FLIGHTS = 50
AIRLINE_MONTH_MIN_FLIGHTS = 100
DEST_STATE_MIN_FLIGHTS = 50


def _partials(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Per-key row counts and the sums/counts every report needs."""
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("ArrivalDelay").cast("long")).alias("arr_sum"),
        F.count("ArrivalDelay").alias("arr_n"),
        F.sum(F.col("DepartureDelay").cast("long")).alias("dep_sum"),
        F.count("DepartureDelay").alias("dep_n"),
        F.sum(F.col("Distance").cast("long")).alias("dist_sum"),
        count_true(F.col("CancelledFlag")).alias("cancelled"),
    )


def fact_partials(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Partials per ``keys`` from fact rows, or by merging an already partial table.

    A partial table (one holding a ``rows`` column, as ``fact_partials``
    returns) can stand in for the fact in every report; the report suite
    builds one at the finest key grain and derives all eight reports from it.
    """
    return _merge(fact, keys) if "rows" in fact.columns else _partials(fact, keys)


def _merge(df: DataFrame, keys: list[str]) -> DataFrame:
    """Regroups partials by ``keys``, adding sums and counts."""
    return df.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("arr_sum").alias("arr_sum"),
        F.sum("arr_n").alias("arr_n"),
        F.sum("dep_sum").alias("dep_sum"),
        F.sum("dep_n").alias("dep_n"),
        F.sum("dist_sum").alias("dist_sum"),
        F.sum("cancelled").alias("cancelled"),
    )


def _airport_side(dim_airport: DataFrame, role: str) -> DataFrame:
    return dim_airport.select(
        F.col("AirportKey").alias(f"{role}Key"),
        F.col("Airport").alias(role),
        F.col("State").alias(f"{role}State"),
    )


def route_partials(fact: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Partials per (origin name, origin state, destination name, destination state).

    Rows whose origin or destination key has no airport drop (inner joins).
    """
    by_keys = fact_partials(fact, ["OriginAirportKey", "DestAirportKey"])
    joined = (
        by_keys.join(_airport_side(dim_airport, "Origin"), F.col("OriginAirportKey") == F.col("OriginKey"))
        .join(_airport_side(dim_airport, "Destination"), F.col("DestAirportKey") == F.col("DestinationKey"))
    )
    return _merge(joined, ["Origin", "OriginState", "Destination", "DestinationState"])


def airline_month_partials(fact: DataFrame, dim_airline: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Partials per (airline name, year, month); rows need both an airline and a date."""
    by_keys = fact_partials(fact, ["AirlineKey", "DateKey"])
    joined = by_keys.join(dim_airline.select("AirlineKey", "Airline"), "AirlineKey").join(
        dim_date.select("DateKey", "Year", "Month"), "DateKey"
    )
    return _merge(joined, ["Airline", "Year", "Month"])


def route_avg_delay(fact: DataFrame, dim_airport: DataFrame, min_flights: int = ROUTE_MIN_FLIGHTS) -> DataFrame:
    """Average arrival delay per route by airport name and state, over ``min_flights`` flights.

    Columns: ``Origin, OriginState, Destination, DestinationState, AvgArrivalDelay``.
    """
    keys = ["Origin", "OriginState", "Destination", "DestinationState"]
    out = route_partials(fact, dim_airport).select(
        *keys, integer_avg(F.col("arr_sum"), F.col("arr_n")).alias("AvgArrivalDelay"), "rows"
    )
    return order_report(having_more_than(out, "rows", min_flights), [], "AvgArrivalDelay", keys)


def route_total_distance(fact: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Total distance per directed route by airport name; states are not keys.

    Columns: ``Origin, Destination, TotalDistance``.
    """
    merged = _merge(route_partials(fact, dim_airport), ["Origin", "Destination"])
    out = merged.select("Origin", "Destination", F.col("dist_sum").cast("long").alias("TotalDistance"))
    return order_report(out, [], "TotalDistance", ["Origin", "Destination"])


def route_cancellation_rate(fact: DataFrame, dim_airport: DataFrame,
                            min_flights: int = ROUTE_MIN_FLIGHTS) -> DataFrame:
    """Percentage of cancelled flights per directed route by name, over ``min_flights`` flights.

    Columns: ``Origin, Destination, CancellationRate``.
    """
    merged = _merge(route_partials(fact, dim_airport), ["Origin", "Destination"])
    out = merged.select(
        "Origin", "Destination", flag_rate(F.col("cancelled"), F.col("rows")).alias("CancellationRate"), "rows"
    )
    return order_report(having_more_than(out, "rows", min_flights), [], "CancellationRate", ["Origin", "Destination"])


def airline_monthly_avg_delay(fact: DataFrame, dim_airline: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Average arrival and departure delay per airline name, year and month.

    Columns: ``Airline, Year, Month, AvgArrivalDelay, AvgDepartureDelay``.
    """
    out = airline_month_partials(fact, dim_airline, dim_date).select(
        "Airline", "Year", "Month",
        integer_avg(F.col("arr_sum"), F.col("arr_n")).alias("AvgArrivalDelay"),
        integer_avg(F.col("dep_sum"), F.col("dep_n")).alias("AvgDepartureDelay"),
    )
    return order_report(out, ["Year", "Month"], "AvgArrivalDelay", ["Airline"])


def airline_monthly_flights(fact: DataFrame, dim_airline: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Flights per airline name, year and month.  Columns: ``Airline, Year, Month, TotalFlights``."""
    out = airline_month_partials(fact, dim_airline, dim_date).select(
        "Airline", "Year", "Month", F.col("rows").cast("long").alias("TotalFlights")
    )
    return order_report(out, ["Year", "Month"], "TotalFlights", ["Airline"])


def airline_monthly_cancellation_rate(fact: DataFrame, dim_airline: DataFrame, dim_date: DataFrame,
                                      min_flights: int = AIRLINE_MONTH_MIN_FLIGHTS) -> DataFrame:
    """Cancelled percentage per airline name, year and month, over ``min_flights`` flights.

    Columns: ``Airline, Year, Month, CancellationRate``.
    """
    out = airline_month_partials(fact, dim_airline, dim_date).select(
        "Airline", "Year", "Month", flag_rate(F.col("cancelled"), F.col("rows")).alias("CancellationRate"), "rows"
    )
    return order_report(having_more_than(out, "rows", min_flights), ["Year", "Month"], "CancellationRate", ["Airline"])


def dest_state_cancellation_rate(fact: DataFrame, dim_airport: DataFrame,
                                 min_flights: int = DEST_STATE_MIN_FLIGHTS) -> DataFrame:
    """Cancelled percentage per destination state, over ``min_flights`` arriving flights.

    Only the destination must match an airport.  Columns: ``DestState, CancellationRate``.
    """
    by_keys = fact_partials(fact, ["DestAirportKey"])
    joined = by_keys.join(
        dim_airport.select(F.col("AirportKey").alias("DestAirportKey"), F.col("State").alias("DestState")),
        "DestAirportKey",
    )
    merged = _merge(joined, ["DestState"])
    out = merged.select("DestState", flag_rate(F.col("cancelled"), F.col("rows")).alias("CancellationRate"), "rows")
    return order_report(having_more_than(out, "rows", min_flights), [], "CancellationRate", ["DestState"])


def daily_cancellations(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Cancelled flights per day of month, pooled over all months and years.

    Days with flights but no cancellation give 0.  Columns: ``Day, DailyCancellations``.
    """
    by_keys = fact_partials(fact, ["DateKey"])
    joined = by_keys.join(dim_date.select("DateKey", "Day"), "DateKey")
    merged = _merge(joined, ["Day"])
    out = merged.select("Day", F.col("cancelled").cast("long").alias("DailyCancellations"))
    return order_report(out, [], "DailyCancellations", ["Day"])


REPORTS = {
    "route_avg_arrival_delay": (route_avg_delay, ("fact_flight", "dim_airport")),
    "route_total_distance": (route_total_distance, ("fact_flight", "dim_airport")),
    "route_cancellation_rate": (route_cancellation_rate, ("fact_flight", "dim_airport")),
    "airline_monthly_avg_delay": (airline_monthly_avg_delay, ("fact_flight", "dim_airline", "dim_date")),
    "airline_monthly_flights": (airline_monthly_flights, ("fact_flight", "dim_airline", "dim_date")),
    "airline_monthly_cancellation_rate": (
        airline_monthly_cancellation_rate, ("fact_flight", "dim_airline", "dim_date"),
    ),
    "dest_state_cancellation_rate": (dest_state_cancellation_rate, ("fact_flight", "dim_airport")),
    "daily_cancellations": (daily_cancellations, ("fact_flight", "dim_date")),
}


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "fact_flight")


def run_route_avg_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Average arrival delay per route over the warehouse tables in ``folder``."""
    return route_avg_delay(_fact(spark, folder), read_source(spark, folder, "dim_airport"))


def run_route_total_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Total distance per directed route over the warehouse tables in ``folder``."""
    return route_total_distance(_fact(spark, folder), read_source(spark, folder, "dim_airport"))


def run_route_cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation rate per directed route over the warehouse tables in ``folder``."""
    return route_cancellation_rate(_fact(spark, folder), read_source(spark, folder, "dim_airport"))


def run_airline_monthly_avg_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Average delays per airline and month over the warehouse tables in ``folder``."""
    return airline_monthly_avg_delay(
        _fact(spark, folder), read_source(spark, folder, "dim_airline"), read_source(spark, folder, "dim_date")
    )


def run_airline_monthly_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per airline and month over the warehouse tables in ``folder``."""
    return airline_monthly_flights(
        _fact(spark, folder), read_source(spark, folder, "dim_airline"), read_source(spark, folder, "dim_date")
    )


def run_airline_monthly_cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation rate per airline and month over the warehouse tables in ``folder``."""
    return airline_monthly_cancellation_rate(
        _fact(spark, folder), read_source(spark, folder, "dim_airline"), read_source(spark, folder, "dim_date")
    )


def run_dest_state_cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation rate per destination state over the warehouse tables in ``folder``."""
    return dest_state_cancellation_rate(_fact(spark, folder), read_source(spark, folder, "dim_airport"))


def run_daily_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellations per day of month over the warehouse tables in ``folder``."""
    return daily_cancellations(_fact(spark, folder), read_source(spark, folder, "dim_date"))


def carrier_on_time_rate(fact: DataFrame, dim_airline: DataFrame, dim_date: DataFrame,
                         max_delay: int = ON_TIME_MINUTES) -> DataFrame:
    """Percentage of flights per airline and month that flew and arrived at most ``max_delay`` minutes late.

    Cancelled flights and unknown delays count among all flights, never as on
    time.  Columns: ``Airline, Year, Month, OnTimeRate``.
    """
    on_time = F.coalesce(~F.col("CancelledFlag") & (F.col("ArrivalDelay") <= max_delay), F.lit(False)).cast("long")
    by_keys = fact.groupBy("AirlineKey", "DateKey").agg(F.count(F.lit(1)).alias("n"), F.sum(on_time).alias("ok"))
    joined = by_keys.join(dim_airline.select("AirlineKey", "Airline"), "AirlineKey").join(
        dim_date.select("DateKey", "Year", "Month"), "DateKey")
    rates = joined.groupBy("Airline", "Year", "Month").agg((100.0 * F.sum("ok") / F.sum("n")).alias("OnTimeRate"))
    return order_report(rates, ["Year", "Month"], "OnTimeRate", ["Airline"])


def run_carrier_on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rate per airline and month over the warehouse tables in ``folder``."""
    return carrier_on_time_rate(
        _fact(spark, folder), read_source(spark, folder, "dim_airline"), read_source(spark, folder, "dim_date")
    )
