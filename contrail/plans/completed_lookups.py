"""Staging of flights that were lost only because their year's lookups lack codes which other years know."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.joins import all_true, broadcast_if_bounded, flag_known_references
from contrail.operators.keys import max_key
from contrail.operators.quality import split_by_limits
from contrail.plans.cleaning import RAW_TABLES, canonical_flights
from contrail.plans.staging import accepted_lookups, load_staging_year, stage_flights
from contrail.schemas import AIRLINE_TEXT_LIMITS, AIRPORT_TEXT_LIMITS, STAGED_FLIGHT_SCHEMA
from contrail.session import new_run_folder
from contrail.sources.files import POSITION
from contrail.sources.tables import Staging, create_table_if_absent, read_source, read_table, source_path

RESTAGED_SCHEMA = T.StructType([T.StructField(POSITION, T.LongType()), *STAGED_FLIGHT_SCHEMA.fields])
REFUSED_SCHEMA = T.StructType([T.StructField(POSITION, T.LongType()), T.StructField("OverLimit", T.StringType())])


def codes_of_other_years(lookup: DataFrame, limits: dict[str, int], year: int) -> DataFrame:
    """Lookup rows for codes that ``year`` lacks, each from the nearest year that has it, the earlier of two."""
    accepted, _ = split_by_limits(lookup, limits)
    own = accepted.where(F.col("SOURCE_YEAR") == year).select("IATA_CODE")
    columns = [c for c in lookup.columns if c != "SOURCE_YEAR"]
    distance = F.struct(F.abs(F.col("SOURCE_YEAR") - year), "SOURCE_YEAR")
    return accepted.where(F.col("SOURCE_YEAR") != year).join(own, "IATA_CODE", "left_anti").groupBy("IATA_CODE").agg(
        F.min_by(F.struct(*columns), distance).alias("row")).select("row.*")


def restage_with_completed_lookups(flights: DataFrame, airline_codes: DataFrame, airport_codes: DataFrame, year: int,
                                   staging: Staging) -> DataFrame:
    """Adds the codes and flights that ``staging`` lacks; returns the flights this run added.

    ``flights`` are the year's canonical rows with ``Position``.  Flights staged
    before stay as they are.  The positions of added and refused flights are
    written down first, so a run after a finished or interrupted one adds only what is missing.
    """
    spark = flights.sparkSession
    airlines, airports, _ = accepted_lookups(airline_codes, airport_codes, year)
    all_airlines = airlines.unionByName(codes_of_other_years(airline_codes.select("SOURCE_YEAR", *airlines.columns), AIRLINE_TEXT_LIMITS, year))
    all_airports = airports.unionByName(codes_of_other_years(airport_codes.select("SOURCE_YEAR", *airports.columns), AIRPORT_TEXT_LIMITS, year))
    added_path, refused_path = staging.path("restaged"), staging.path("rejects_restaged")
    create_table_if_absent(spark, added_path, RESTAGED_SCHEMA)
    create_table_if_absent(spark, refused_path, REFUSED_SCHEMA)
    added = read_table(spark, added_path, RESTAGED_SCHEMA)
    handled = added.select(POSITION).unionByName(read_table(spark, refused_path, REFUSED_SCHEMA).select(POSITION))
    known = all_true(F.col("_known_airline"), F.col("_known_origin"), F.col("_known_destination"))
    lost = flag_known_references(flights, airlines, airports).where(~known).select(flights.columns).join(
        broadcast_if_bounded(handled), POSITION, "left_anti")
    first = max(max_key(staging.read_loaded(), "FLIGHT_ID"), max_key(added, "FLIGHT_ID")) + 1
    found, refused = stage_flights(lost, all_airlines, all_airports, first, keep_position=True)
    found.write.mode("append").parquet(added_path)
    refused.write.mode("append").parquet(refused_path)

    added = read_table(spark, added_path, RESTAGED_SCHEMA).select(*STAGED_FLIGHT_SCHEMA.fieldNames())
    staging.append("flight", added.join(staging.read_loaded().select("FLIGHT_ID"), "FLIGHT_ID", "left_anti").select(added.columns))
    for table, rows in (("airline", all_airlines), ("airport", all_airports)):
        staging.append(table, rows.join(staging.read(table).select("IATA_CODE"), "IATA_CODE", "left_anti").select(rows.columns))
    return added.where(F.col("FLIGHT_ID") >= first)


def run_restage_with_completed_lookups(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Stages the 2022 extract of ``folder``, completes its lookups and returns the flights gained."""
    codes = read_source(spark, folder, "airline_codes"), read_source(spark, folder, "airport_codes")
    flights = canonical_flights(spark, source_path(folder, RAW_TABLES[year]), year)
    staging = Staging(spark, new_run_folder(spark, f"restaging-{year}"), year)
    load_staging_year(flights, *codes, year, staging)
    return restage_with_completed_lookups(flights, *codes, year, staging)
