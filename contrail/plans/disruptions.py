"""Runs of days on which most departures of an airport were late or cancelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.sources.tables import read_source

LATE_MINUTES = 15


def airport_disruption_episodes(fact: DataFrame, dim_airport: DataFrame, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """``AirportKey, FirstDay, LastDay, Days, IATA_CODE, Flights, Disrupted`` of every unbroken run of bad days.

    A day is bad when more than half of an airport's departures are cancelled or
    over ``late_minutes`` late.  Flights are counted per airport and day first, so what is put in
    order is bounded by the calendar, however busy the airport.
    """
    disrupted = F.coalesce(F.col("CancelledFlag"), F.lit(False)) | F.coalesce(F.col("DepartureDelay") > late_minutes, F.lit(False))
    days = fact.groupBy(F.col("OriginAirportKey").alias("AirportKey"), "DateKey").agg(
        F.count("*").alias("Flights"), F.count_if(disrupted).alias("Disrupted"))
    dated = days.withColumn("Day", F.try_to_date(F.lpad(F.col("DateKey").cast("string"), 8, "0"), "yyyyMMdd"))
    bad = dated.where(F.col("Day").isNotNull() & (2 * F.col("Disrupted") > F.col("Flights")))
    # Within a run, day number and rank grow together.
    run = F.datediff("Day", F.lit("1970-01-01")) - F.row_number().over(Window.partitionBy("AirportKey").orderBy("Day"))
    runs = bad.withColumn("_run", run).groupBy("AirportKey", "_run").agg(
        F.min("DateKey").alias("FirstDay"), F.max("DateKey").alias("LastDay"), F.count("*").cast("int").alias("Days"),
        F.sum("Flights").alias("Flights"), F.sum("Disrupted").alias("Disrupted"))
    return runs.join(dim_airport.select("AirportKey", "IATA_CODE"), "AirportKey").select(
        "AirportKey", "FirstDay", "LastDay", "Days", "IATA_CODE", "Flights", "Disrupted")


def run_airport_disruption_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Disruption episodes of the warehouse of ``folder``."""
    return airport_disruption_episodes(read_source(spark, folder, "fact_flight"), read_source(spark, folder, "dim_airport"))


# Expected-result SQL, in DuckDB's dialect.
DISRUPTION_EPISODES_SQL = """
WITH d AS (
  SELECT OriginAirportKey AS a, CAST(try_strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS day, DateKey,
         COUNT(*) AS n, SUM(CASE WHEN CancelledFlag OR COALESCE(DepartureDelay > 15, false) THEN 1 ELSE 0 END) AS bad
  FROM fact_flight GROUP BY ALL
), b AS (
  SELECT *, LAG(day) OVER (PARTITION BY a ORDER BY day) AS before FROM d WHERE day IS NOT NULL AND 2 * bad > n
), r AS (
  SELECT *, SUM(CASE WHEN before = day - 1 THEN 0 ELSE 1 END) OVER (PARTITION BY a ORDER BY day) AS run FROM b
)
SELECT a AS AirportKey, MIN(DateKey) AS FirstDay, MAX(DateKey) AS LastDay, CAST(COUNT(*) AS INTEGER) AS Days,
       ANY_VALUE(IATA_CODE) AS IATA_CODE, CAST(SUM(n) AS BIGINT) AS Flights, CAST(SUM(bad) AS BIGINT) AS Disrupted
FROM r JOIN dim_airport ON AirportKey = a GROUP BY a, run
"""
