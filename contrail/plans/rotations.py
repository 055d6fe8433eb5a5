"""Delays that an aircraft carries from one flight of the day to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.sources.tables import read_source

LATE_MINUTES = 15
UNKNOWN_TAILS = ("", "0", "NaN")

KNOCK_ON_DELAYS_SQL = """
WITH flown AS (
    SELECT *, CASE WHEN isnan(ARRIVAL_DELAY) THEN NULL ELSE ARRIVAL_DELAY END AS arrived,
        CASE WHEN isnan(DEPARTURE_DELAY) THEN NULL ELSE DEPARTURE_DELAY END AS departed
    FROM flights_2015
    WHERE DAY IS NOT NULL AND AIRLINE IS NOT NULL AND CANCELLED IS DISTINCT FROM 1
        AND TAIL_NUMBER NOT IN ('', '0', 'NaN')
), slots AS (
    SELECT TAIL_NUMBER, YEAR, MONTH, DAY, SCHEDULED_DEPARTURE, max(arrived) AS inbound
    FROM flown GROUP BY ALL
), chained AS (
    SELECT f.AIRLINE, f.MONTH, f.departed, s.inbound
    FROM flown f ASOF JOIN slots s
        ON f.TAIL_NUMBER = s.TAIL_NUMBER AND f.YEAR = s.YEAR AND f.MONTH = s.MONTH AND f.DAY = s.DAY
        AND f.SCHEDULED_DEPARTURE > s.SCHEDULED_DEPARTURE
)
SELECT AIRLINE, MONTH, count(*) AS Flights, count(*) FILTER (inbound > 15) AS LateInbound,
    count(*) FILTER (inbound > 15 AND departed > 15) AS KnockedOn,
    100.0::DOUBLE * count(*) FILTER (inbound > 15 AND departed > 15) / nullif(count(*) FILTER (inbound > 15), 0) AS KnockOnRate
FROM chained GROUP BY AIRLINE, MONTH
"""


def knock_on_delays(flights: DataFrame, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Per carrier and month, how often an aircraft that came in late also left late.

    The inbound flight is the aircraft's last one scheduled earlier that day,
    and of several at that time the latest to arrive.  Flights are first counted
    per aircraft, carrier and scheduled minute, so that the window over an
    aircraft's day holds no more rows than a day has minutes, for each carrier.
    """
    day = ["TAIL_NUMBER", "YEAR", "MONTH", "DAY"]
    flown = flights.where(
        F.col("DAY").isNotNull() & F.col("AIRLINE").isNotNull() & F.col("SCHEDULED_DEPARTURE").isNotNull()
        & ~F.col("CANCELLED").eqNullSafe(1) & ~F.col("TAIL_NUMBER").isin(*UNKNOWN_TAILS))
    left_late = F.nanvl("DEPARTURE_DELAY", F.lit(None)) > late_minutes
    slots = flown.groupBy(*day, "SCHEDULED_DEPARTURE", "AIRLINE").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(left_late).alias("left_late"),
        F.max(F.nanvl("ARRIVAL_DELAY", F.lit(None))).alias("arrived"))
    earlier = Window.partitionBy(*day).orderBy("SCHEDULED_DEPARTURE").rangeBetween(Window.unboundedPreceding, -1)
    chained = slots.withColumn("inbound", F.max(F.struct("SCHEDULED_DEPARTURE", "arrived")).over(earlier)).where(
        F.col("inbound").isNotNull())
    late = F.col("inbound.arrived") > late_minutes
    counts = chained.groupBy("AIRLINE", "MONTH").agg(
        F.sum("flights").alias("Flights"),
        F.sum(F.when(late, F.col("flights")).otherwise(0)).alias("LateInbound"),
        F.sum(F.when(late, F.col("left_late")).otherwise(0)).alias("KnockedOn"))
    return counts.withColumn("KnockOnRate", F.when(
        F.col("LateInbound") > 0, F.lit(100.0) * F.col("KnockedOn") / F.col("LateInbound")))


def run_knock_on_delays_2015(spark: SparkSession, folder: str) -> DataFrame:
    """Knock-on delays over the raw 2015 flights of ``folder``."""
    return knock_on_delays(read_source(spark, folder, "flights_2015"))
