"""Airports behind the five-digit ids of the 2015 extract, found by the distances they share with codes."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.joins import broadcast_if_bounded
from contrail.plans.cleaning import canonical_flights
from contrail.plans.staging import rejection_summary
from contrail.session import new_run_folder
from contrail.sources.files import POSITION, in_file_order, parquet_sink, read_with_position
from contrail.sources.tables import read_source, source_path

log = logging.getLogger(__name__)

ROLES = ("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
LEAST_SHARED = 2
LEAST_LEAD = 2
_ID = r"\A[0-9]{5}\z"


class RestoredExtract(NamedTuple):
    """What each id stands for, and how many flights staging keeps with and without that."""

    ids: DataFrame
    staged_before: int
    staged_after: int


def identify_airport_ids(flights: DataFrame) -> DataFrame:
    """``AirportId, Code, SharedDistances, Flights`` of every five-digit id.

    An id stands for the code that shares the most distances with it, if that
    is clear: at least ``LEAST_SHARED``, and ``LEAST_LEAD`` more than any other
    code.  Flights are reduced to different (airport, distance) pairs first, so
    the join is between airports, however many flights there are.
    """
    used = flights.select("DISTANCE", F.explode(F.array_distinct(F.array(*ROLES))).alias("airport")).where(F.col("airport").isNotNull())
    counts = used.groupBy("airport", "DISTANCE").count()
    is_id = F.col("airport").rlike(_ID)
    known = counts.where(F.col("DISTANCE").isNotNull())
    shared = known.where(is_id).select(F.col("airport").alias("id"), "DISTANCE").join(
        known.where(~is_id).select(F.col("airport").alias("code"), "DISTANCE"), "DISTANCE").groupBy("id", "code").agg(F.count("*").alias("n"))
    best = shared.groupBy("id").agg(F.max(F.struct("n", "code")).alias("top"), F.collect_list("n").alias("all"))
    second = F.coalesce(F.get(F.sort_array("all", asc=False), F.lit(1)), F.lit(0))
    clear = (F.col("top.n") >= LEAST_SHARED) & (F.col("top.n") - second >= LEAST_LEAD)
    ids = counts.where(is_id).groupBy(F.col("airport").alias("AirportId")).agg(F.sum("count").alias("Flights"))
    return ids.join(best, F.col("AirportId") == F.col("id"), "left").select(
        "AirportId", F.when(clear, F.col("top.code")).alias("Code"), F.coalesce("top.n", F.lit(0)).cast("long").alias("SharedDistances"), "Flights")


def with_codes(flights: DataFrame, ids: DataFrame) -> DataFrame:
    """``flights`` with every id that has a code replaced by it; all else stays."""
    found = broadcast_if_bounded(ids.where(F.col("Code").isNotNull()).select(F.col("AirportId").alias("_id"), F.col("Code").alias("_code")))
    out = flights
    for role in ROLES:
        out = out.join(found, F.col(role) == F.col("_id"), "left").withColumn(role, F.coalesce("_code", role)).drop("_id", "_code")
    return out


def restore_airport_ids(spark: SparkSession, source: str, airline_codes: DataFrame, airport_codes: DataFrame, target: str) -> RestoredExtract:
    """Writes the 2015 extract at ``source`` with codes for its ids to ``target/flights``, in the same order."""
    raw = read_with_position(spark, source)
    parquet_sink(identify_airport_ids(raw), f"{target}/ids", mode="errorifexists")
    ids = spark.read.parquet(f"{target}/ids")
    parquet_sink(in_file_order(with_codes(raw, ids)).drop(POSITION), f"{target}/flights", mode="errorifexists")

    def staged(path: str) -> int:
        counts = rejection_summary(canonical_flights(spark, path, 2015), airline_codes, airport_codes, 2015)
        return counts.where("Reason = 'staged'").first()["Rows"]

    return RestoredExtract(ids, staged(source), staged(f"{target}/flights"))


def run_restore_airport_ids_2015(spark: SparkSession, folder: str) -> DataFrame:
    """Restores the 2015 extract of ``folder``, logs the flights that staging gains and returns the ids."""
    out = restore_airport_ids(spark, source_path(folder, "flights_2015"), read_source(spark, folder, "airline_codes"),
                              read_source(spark, folder, "airport_codes"), new_run_folder(spark, "airport-ids"))
    log.info("staging keeps %d flights of the restored extract, %d of the original", out.staged_after, out.staged_before)
    return out.ids
