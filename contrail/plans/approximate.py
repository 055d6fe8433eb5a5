"""Approximate reports for very large tables: delay quantiles and fleet sizes.

Both use Spark's mergeable sketches (a quantile summary and HyperLogLog++),
which aggregate partially in every task and merge small sketches in the
shuffle, so a hot route or carrier never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.aggregates import having_more_than
from contrail.operators.joins import broadcast_if_bounded
from contrail.sources.tables import read_source

# Rank error of the quantile summary is at most rows / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch; 5% is five of them.
DISTINCT_RSD = 0.01


def approx_route_delay_quantiles(fact: DataFrame, dim_airport: DataFrame, min_flights: int = 50,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th-percentile arrival delay per directed route by airport name.

    Routes with more than ``min_flights`` joined rows.  Quantiles are values
    that occur in the route's non-null delays, null when there are none.
    Columns: ``Origin, Destination, Flights, MedianDelay, P90Delay``.
    """
    airports = broadcast_if_bounded(dim_airport.select("AirportKey", "Airport"))
    origin = airports.select(F.col("AirportKey").alias("_o_key"), F.col("Airport").alias("Origin"))
    dest = airports.select(F.col("AirportKey").alias("_d_key"), F.col("Airport").alias("Destination"))
    joined = (
        fact.select("OriginAirportKey", "DestAirportKey", "ArrivalDelay")
        .join(origin, F.col("OriginAirportKey") == F.col("_o_key"))
        .join(dest, F.col("DestAirportKey") == F.col("_d_key"))
    )
    quantiles = F.percentile_approx(F.col("ArrivalDelay"), [0.5, 0.9], accuracy)
    grouped = joined.groupBy("Origin", "Destination").agg(
        F.count(F.lit(1)).alias("Flights"), quantiles.alias("_q")
    )
    out = grouped.select(
        "Origin", "Destination", F.col("Flights").cast("long"),
        F.col("_q")[0].cast("int").alias("MedianDelay"), F.col("_q")[1].cast("int").alias("P90Delay"),
        F.col("Flights").alias("_rows"),
    )
    return having_more_than(out, "_rows", min_flights)


def approx_active_tails(flights: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct tail numbers per carrier code and month, with exact flight counts.

    Rows need a carrier and a month; null tails are not counted.
    Columns: ``AIRLINE, MONTH, Flights, ActiveTails``.
    """
    return (
        flights.where(F.col("AIRLINE").isNotNull() & F.col("MONTH").isNotNull())
        .groupBy("AIRLINE", "MONTH")
        .agg(
            F.count(F.lit(1)).cast("long").alias("Flights"),
            F.approx_count_distinct("TAIL_NUMBER", rsd).cast("long").alias("ActiveTails"),
        )
    )


def run_approx_route_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Route delay quantiles over the warehouse of ``folder``."""
    return approx_route_delay_quantiles(read_source(spark, folder, "fact_flight"),
                                        read_source(spark, folder, "dim_airport"))


def run_approx_active_tails_2015(spark: SparkSession, folder: str) -> DataFrame:
    """Active aircraft per carrier and month over the raw 2015 extract of ``folder``."""
    return approx_active_tails(read_source(spark, folder, "flights_2015", ["AIRLINE", "MONTH", "TAIL_NUMBER"]))


# Exact counterparts in DuckDB's dialect: the tests accept the sketches'
# answers within the allowed error of these.
ACTIVE_TAILS_EXACT_SQL = """
SELECT AIRLINE, MONTH, COUNT(*) AS Flights, COUNT(DISTINCT TAIL_NUMBER) AS ActiveTails
FROM flights_2015
WHERE AIRLINE IS NOT NULL AND MONTH IS NOT NULL
GROUP BY AIRLINE, MONTH
"""

ROUTE_DELAYS_SQL = """
SELECT o.Airport AS Origin, d.Airport AS Destination, f.ArrivalDelay
FROM fact_flight f
JOIN dim_airport o ON f.OriginAirportKey = o.AirportKey
JOIN dim_airport d ON f.DestAirportKey = d.AirportKey
"""
