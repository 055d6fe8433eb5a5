"""The fewest flights that lead from one airport to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import checkpoint_root
from contrail.sources.tables import read_source

PAIR = ["SourceYear", "OriginAirportKey", "DestAirportKey"]


def fewest_flights(fact: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """``SourceYear, OriginAirportKey, DestAirportKey, OriginCode, DestCode, Flights`` of every pair with a way.

    A breadth-first search from all airports at once: every step extends the
    pairs found last by one direct flight and keeps those not seen before.  The fact
    is read once, for its distinct direct flights.
    """
    checkpoint_root(fact.sparkSession)
    known = dim_airport.select("AirportKey", "IATA_CODE")
    origin, dest = (known.select(F.col("AirportKey").alias(f"{role}AirportKey"), F.col("IATA_CODE").alias(f"{role}Code"))
                    for role in ("Origin", "Dest"))
    direct = fact.where(~F.col("CancelledFlag") & (F.col("OriginAirportKey") != F.col("DestAirportKey"))).select(
        *PAIR).distinct().join(origin, "OriginAirportKey", "left_semi").join(dest, "DestAirportKey", "left_semi").checkpoint()
    step = direct.select("SourceYear", F.col("OriginAirportKey").alias("DestAirportKey"), F.col("DestAirportKey").alias("_next"))
    found = newest = direct.withColumn("Flights", F.lit(1))
    flights = 1
    while not newest.isEmpty():
        flights += 1
        reached = newest.join(step, ["SourceYear", "DestAirportKey"]).select(
            "SourceYear", "OriginAirportKey", F.col("_next").alias("DestAirportKey")).where(
            F.col("OriginAirportKey") != F.col("DestAirportKey")).distinct()
        newest = reached.join(found, PAIR, "left_anti").withColumn("Flights", F.lit(flights)).checkpoint()
        found = found.union(newest.select(*found.columns))
    return found.join(origin, "OriginAirportKey").join(dest, "DestAirportKey").select(*PAIR, "OriginCode", "DestCode", "Flights")


def run_fewest_flights_between_airports(spark: SparkSession, folder: str) -> DataFrame:
    """The fewest flights between all airports of ``folder``, year by year."""
    return fewest_flights(read_source(spark, folder, "fact_flight"), read_source(spark, folder, "dim_airport"))
