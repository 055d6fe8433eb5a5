"""Alarms for airports where most flights of the last 24 hours left late, over a stream of fact files.

The state is one row per airport and departure instant of that airport's last 24
hours, so it is bounded by the clock, not by the traffic, and a busy airport is
counted by many tasks.  Every micro-batch joins its flights to the state of the
batch before and writes a new state under its own number.  A batch that is
repeated after a stop starts from the same earlier state, so it counts nothing
twice.  There is no common watermark: each airport's own latest departure decides
what is too old, so the order of arrival doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import new_run_folder
from contrail.sources.tables import path_exists, remove_own_folder, source_path
from contrail.streaming.sources import parquet_stream

LATE_MINUTES = 15
DAY_MS = 24 * 60 * 60 * 1000
STATE_SCHEMA = "OriginAirportKey long, At long, DateKey long, DepartureTime string, Flights long, LateFlights long"
_CLOCK = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}\z"


def departures(fact: DataFrame, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Flights that left at a known instant, each as a state row of its own; ``At`` is in milliseconds."""
    date = F.when(F.col("DateKey").between(10101, 99991231), F.try_to_date(F.lpad(F.col("DateKey").cast("string"), 8, "0"), "yyyyMMdd"))
    time = F.col("DepartureTime")
    clock = sum(F.substring(time, start, digits).try_cast("long") * unit
                for start, digits, unit in ((1, 2, 3_600_000), (4, 2, 60_000), (7, 2, 1000), (10, 3, 1)))
    left = fact.where(~F.col("CancelledFlag") & F.col("DepartureDelay").isNotNull() & time.rlike(_CLOCK))
    return left.select(
        F.col("OriginAirportKey").cast("long").alias("OriginAirportKey"), (F.unix_date(date).cast("long") * DAY_MS + clock).alias("At"),
        F.col("DateKey").cast("long").alias("DateKey"), "DepartureTime", F.lit(1).cast("long").alias("Flights"),
        (F.col("DepartureDelay") > late_minutes).cast("long").alias("LateFlights")).where(F.col("At").isNotNull())


def last_day(rows: DataFrame) -> DataFrame:
    """State rows less than 24 hours before their airport's latest, added up per instant."""
    latest = rows.groupBy(F.col("OriginAirportKey").alias("_airport")).agg(F.max("At").alias("_latest"))
    recent = rows.join(latest, (F.col("OriginAirportKey") == F.col("_airport")) & (F.col("At") > F.col("_latest") - DAY_MS))
    return recent.groupBy("OriginAirportKey", "At", "DateKey", "DepartureTime").agg(
        F.sum("Flights").alias("Flights"), F.sum("LateFlights").alias("LateFlights"))


def alarms(state: DataFrame) -> DataFrame:
    """``OriginAirportKey, LastDate, LastTime, Flights, LateFlights, Alarm`` of every airport in a state."""
    totals = state.groupBy("OriginAirportKey").agg(
        F.max(F.struct("At", "DateKey", "DepartureTime")).alias("last"), F.sum("Flights").alias("Flights"),
        F.sum("LateFlights").alias("LateFlights"))
    return totals.select("OriginAirportKey", F.col("last.DateKey").alias("LastDate"), F.col("last.DepartureTime").alias("LastTime"),
                         "Flights", "LateFlights", (2 * F.col("LateFlights") > F.col("Flights")).alias("Alarm"))


class AlarmStates:
    """The numbered states of one stream under a folder, and its current alarms."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.written: set[int] = set()

    def path(self, batch: int) -> str:
        return f"{self.root}/batch={batch}"

    def read(self, spark: SparkSession, batch: int) -> DataFrame:
        """The state after ``batch``; empty before the first."""
        if batch < 0:
            return spark.createDataFrame([], STATE_SCHEMA)
        return spark.read.schema(STATE_SCHEMA).parquet(self.path(batch))

    def advance(self, fact: DataFrame, batch: int) -> None:
        """Adds the flights of ``batch``, unless an earlier attempt has; forgets a state that no restart can need."""
        spark = fact.sparkSession
        if not path_exists(spark, f"{self.path(batch)}/_SUCCESS"):
            added = last_day(departures(fact))
            last_day(added.unionByName(self.read(spark, batch - 1))).write.mode("overwrite").parquet(self.path(batch))
            self.written.add(batch)
        if batch - 2 in self.written:
            remove_own_folder(spark, self.path(batch - 2))
            self.written.remove(batch - 2)

    def current_alarms(self, spark: SparkSession) -> DataFrame:
        """Alarms after the newest batch; may be read at any time while the stream runs."""
        newest = spark.read.schema(f"{STATE_SCHEMA}, batch int").parquet(self.root).agg(F.max("batch")).first()[0]
        return alarms(self.read(spark, -1 if newest is None else newest))


def stream_delay_alarms(spark: SparkSession, source: str, states: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Brings the alarms up to date with the fact files at ``source``; returns them.

    Runs until the files present at start are processed, then stops; rerun it,
    with the same ``states`` and ``checkpoint``, as more files arrive.
    """
    kept = AlarmStates(states)
    query = (
        parquet_stream(spark, source, max_files_per_trigger).writeStream
        .foreachBatch(kept.advance)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return kept.current_alarms(spark)


def run_live_delay_alarm(spark: SparkSession, folder: str) -> DataFrame:
    """Streams ``fact_flight`` of ``folder`` and returns the alarms after its last file."""
    run = new_run_folder(spark, "delay-alarm")
    return stream_delay_alarms(spark, source_path(folder, "fact_flight"), f"{run}/states", f"{run}/checkpoint")
