"""Warehouse loads: staged flights into the star schema, year by year.

Per year: the year's dates, carriers and airports are merged into the
dimensions (insert-only: existing keys and attributes never change, new
members get the next keys in code order), the dimensions are written and read
back so keys cannot change on recomputation, then the flights are resolved
to surrogate keys and appended to the fact, tagged with ``SourceYear``.

Dimensions are domain-sized and broadcast after a size check; the flights
stream through one scan with hash lookups.  The only shuffle of flight rows
is the bounded-range numbering that gives ``FlightID`` in staged order.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contrail.functions.clock import to_fact_clock
from contrail.functions.dates import date_key
from contrail.operators.joins import all_true, broadcast_if_bounded, lookup_key
from contrail.operators.keys import assign_dense_ids, assign_dimension_keys, new_dimension_rows
from contrail.plans.staging import accepted_from_folder, stage_year_from_folder
from contrail.schemas import DEFAULT_YEARS, FACT_FLIGHT_SCHEMA
from contrail.session import new_run_folder
from contrail.sources.tables import WAREHOUSE_TABLES, Staging, Warehouse, read_source, source_warehouse

log = logging.getLogger(__name__)

def max_flight_id(spark: SparkSession, fact: DataFrame) -> int:
    """The largest ``FlightID`` in the fact (0 when empty)."""
    value = fact.agg(F.max("FlightID")).first()[0]
    return int(value) if value is not None else 0


def count_facts(spark: SparkSession, fact: DataFrame) -> int:
    """Number of fact rows."""
    return fact.count()


# --------------------------------------------------------------- dimensions

def date_members(staged: DataFrame) -> DataFrame:
    """One row per date key of the staged flights (no calendar check); null parts give none."""
    dated = staged.where(F.col("YEAR").isNotNull() & F.col("MONTH").isNotNull() & F.col("DAY").isNotNull())
    keyed = dated.select(
        date_key(F.col("YEAR"), F.col("MONTH"), F.col("DAY")).alias("DateKey"),
        F.struct(F.col("YEAR").alias("Year"), F.col("MONTH").alias("Month"), F.col("DAY").alias("Day")).alias("p"),
    )
    return keyed.groupBy("DateKey").agg(F.min("p").alias("p")).select("DateKey", "p.Year", "p.Month", "p.Day")


def merge_dim_date(dim_date: DataFrame, staged: DataFrame) -> DataFrame:
    """New ``dim_date`` rows for the staged flights' dates not yet present."""
    return new_dimension_rows(date_members(staged), dim_date, "DateKey").select("DateKey", "Year", "Month", "Day")


def merge_dim_airline(dim_airline: DataFrame, airlines: DataFrame) -> DataFrame:
    """New ``dim_airline`` rows, keyed after the current largest key in code order."""
    incoming = airlines.select("IATA_CODE", F.col("AIRLINE").alias("Airline")).dropDuplicates(["IATA_CODE"])
    new = new_dimension_rows(incoming, dim_airline, "IATA_CODE")
    return assign_dimension_keys(new, dim_airline, "AirlineKey", "IATA_CODE").select(
        "AirlineKey", "IATA_CODE", "Airline"
    )


def merge_dim_airport(dim_airport: DataFrame, airports: DataFrame) -> DataFrame:
    """New ``dim_airport`` rows, keyed after the current largest key in code order."""
    incoming = airports.select(
        "IATA_CODE", F.col("AIRPORT").alias("Airport"), F.col("CITY").alias("City"), F.col("STATE").alias("State")
    ).dropDuplicates(["IATA_CODE"])
    new = new_dimension_rows(incoming, dim_airport, "IATA_CODE")
    return assign_dimension_keys(new, dim_airport, "AirportKey", "IATA_CODE").select(
        "AirportKey", "IATA_CODE", "Airport", "City", "State"
    )


def merge_dimensions(warehouse: Warehouse, staging: Staging, staged: DataFrame) -> dict[str, int]:
    """Appends the year's unseen dates, carriers and airports; returns rows added per table."""
    added = {}
    for table, new in (
        ("dim_date", merge_dim_date(warehouse.read("dim_date"), staged)),
        ("dim_airline", merge_dim_airline(warehouse.read("dim_airline"), staging.read("airline"))),
        ("dim_airport", merge_dim_airport(warehouse.read("dim_airport"), staging.read("airport"))),
    ):
        obs = Observation(f"added_{table}")
        warehouse.append(table, new.observe(obs, F.count(F.lit(1)).alias("rows")))
        added[table] = int(obs.get["rows"])
    return added


# --------------------------------------------------------------------- facts

def resolve_flights(staged: DataFrame, dim_date: DataFrame, dim_airline: DataFrame,
                    dim_airport: DataFrame) -> DataFrame:
    """Staged flights with their surrogate keys and the flags ``_dated`` and ``_resolved``.

    A flight resolves when its date key is in ``dim_date`` and its carrier and
    both airports have keys (exact code match).
    """
    keyed = staged.withColumn("DateKey", date_key(F.col("YEAR"), F.col("MONTH"), F.col("DAY")))
    dates = broadcast_if_bounded(dim_date.select(F.col("DateKey").alias("_date"), F.lit(True).alias("_dated")).distinct())
    keyed = keyed.join(dates, F.col("DateKey") == F.col("_date"), "left").drop("_date").fillna(False, ["_dated"])
    keyed = lookup_key(keyed, dim_airline, "AIRLINE", "IATA_CODE", "AirlineKey", "AirlineKey")
    keyed = lookup_key(keyed, dim_airport, "ORIGIN_AIRPORT", "IATA_CODE", "AirportKey", "OriginAirportKey")
    keyed = lookup_key(keyed, dim_airport, "DESTINATION_AIRPORT", "IATA_CODE", "AirportKey", "DestAirportKey")
    resolved = all_true(
        F.col("_dated"), F.col("AirlineKey").isNotNull(),
        F.col("OriginAirportKey").isNotNull(), F.col("DestAirportKey").isNotNull(),
    )
    return keyed.withColumn("_resolved", resolved)


SKIP_REASONS = {
    "date_missing": "not _dated",
    "unknown_airline": "AirlineKey is null",
    "unknown_origin": "OriginAirportKey is null",
    "unknown_destination": "DestAirportKey is null",
    "skipped": "not _resolved",
}


def count_skip_reasons(resolved: DataFrame) -> dict[str, int]:
    """Flights of ``resolve_flights`` that fail each test, and, as ``skipped``, those that fail any."""
    row = resolved.agg(*(F.count_if(F.expr(test)).alias(reason) for reason, test in SKIP_REASONS.items())).first()
    return row.asDict()


def build_fact_rows(staged: DataFrame, dim_date: DataFrame, dim_airline: DataFrame, dim_airport: DataFrame,
                    year: int, first_id: int) -> DataFrame:
    """Fact rows for the resolved staged flights, ``FlightID`` from ``first_id`` in staged order."""
    resolved = resolve_flights(staged, dim_date, dim_airline, dim_airport).where(F.col("_resolved"))
    numbered = assign_dense_ids(resolved, "FLIGHT_ID", "FlightID", first_id)
    return numbered.select(
        F.col("FlightID").cast("long"),
        F.col("DateKey").cast("long"),
        F.col("AirlineKey").cast("long"),
        F.col("OriginAirportKey").cast("long"),
        F.col("DestAirportKey").cast("long"),
        F.col("DISTANCE").cast("int").alias("Distance"),
        F.col("ARRIVAL_DELAY").cast("int").alias("ArrivalDelay"),
        F.col("DEPARTURE_DELAY").cast("int").alias("DepartureDelay"),
        F.coalesce(F.col("CANCELLED").cast("boolean"), F.lit(False)).alias("CancelledFlag"),
        to_fact_clock(F.col("DEPARTURE_TIME")).alias("DepartureTime"),
        F.col("CANCELLATION_REASON").alias("CancelReason"),
        F.lit(int(year)).alias("SourceYear"),
    )


def union_years(frames: dict[int, DataFrame]) -> DataFrame:
    """Fact rows of several loads as one table, each tagged with its ``SourceYear``; repeats kept."""
    tagged = [df.withColumn("SourceYear", F.lit(int(year))) for year, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out.select(*FACT_FLIGHT_SCHEMA.fieldNames())


@dataclass
class YearLoad:
    year: int
    extracted: int | None
    inserted: int | None
    skipped: int | None
    status: str


def load_year(spark: SparkSession, warehouse: Warehouse, staging: Staging, year: int,
              mode: str = "append", after_id: int = 0) -> YearLoad:
    """Loads one staged year: dimensions first, then facts (``append`` or ``replace``).

    New facts get ids above ``after_id`` and above every id of the fact table.
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
    if not staging.is_complete():
        raise FileNotFoundError(f"no complete staging of {year} under {staging.root}")
    staged = staging.read("flight")
    extracted = count_facts(spark, staged)
    merge_dimensions(warehouse, staging, staged)
    dims = {t: warehouse.read(t) for t in ("dim_date", "dim_airline", "dim_airport")}
    fact = warehouse.read("fact_flight")
    first_id = max(max_flight_id(spark, fact), after_id) + 1
    facts = build_fact_rows(staged, dims["dim_date"], dims["dim_airline"], dims["dim_airport"], year, first_id)
    obs = Observation(f"facts_{year}")
    observed = facts.observe(obs, F.count(F.lit(1)).alias("rows"))
    if mode == "append":
        warehouse.append("fact_flight", observed)
    else:
        warehouse.replace_fact_year(observed, year)
    inserted = int(obs.get["rows"])
    if mode == "replace" and inserted == 0:
        warehouse.clear_fact_year(year)
    log.info("year %s: extracted %s, inserted %s", year, extracted, inserted)
    return YearLoad(year, extracted, inserted, extracted - inserted, "ok")


def load_warehouse(spark: SparkSession, warehouse: Warehouse, staging_root: str,
                   years: tuple[int, ...] = DEFAULT_YEARS, mode: str = "append", after_id: int = 0,
                   kept_facts: int = 0) -> DataFrame:
    """Loads the staged years in order, with fact ids above ``after_id``; one status row per year.

    ``kept_facts`` counts facts that the warehouse holds elsewhere, for the reported total.

    A year whose staged input is missing or unreadable is recorded as
    ``failed`` with null counts and the remaining years still load.
    Columns: ``Year, Extracted, Inserted, Skipped, Status``.
    """
    warehouse.create_tables()
    results = []
    for year in years:
        try:
            results.append(load_year(spark, warehouse, Staging(spark, staging_root, year), year, mode, after_id))
        except Exception as exc:
            log.error("loading %s failed: %s", year, exc)
            results.append(YearLoad(year, None, None, None, "failed"))
    total = kept_facts + count_facts(spark, warehouse.read("fact_flight"))
    log.info("fact_flight now holds %s rows", total)
    return status_frame(spark, results)


def status_frame(spark: SparkSession, results: list[YearLoad]) -> DataFrame:
    """Per-year load results as a DataFrame."""
    return spark.createDataFrame(
        [(r.year, r.extracted, r.inserted, r.skipped, r.status) for r in results],
        "Year int, Extracted long, Inserted long, Skipped long, Status string",
    )


def fact_rows_per_year(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """``SourceYear, FactRows`` for every year present in the fact."""
    rows = fact.groupBy("SourceYear").agg(F.count(F.lit(1)).alias("FactRows")).collect()
    return spark.createDataFrame(sorted((r[0], r[1]) for r in rows), "SourceYear int, FactRows long")


# ------------------------------------------------------------------ runners

def open_copy_of_warehouse(spark: SparkSession, folder: str, root: str,
                           tables: tuple[str, ...] = WAREHOUSE_TABLES) -> Warehouse:
    """A writable warehouse under ``root`` seeded with the tables of ``folder``."""
    warehouse = Warehouse(spark, root)
    warehouse.create_tables()
    source = source_warehouse(spark, folder)
    for table in tables:
        warehouse.append(table, source[table])
    return warehouse


def stage_years(spark: SparkSession, folder: str, staging_root: str, years: tuple[int, ...]) -> None:
    """Cleans and stages each year's raw extract of ``folder``; a failing year is logged."""
    for year in years:
        try:
            stage_year_from_folder(spark, folder, year, staging_root)
        except Exception as exc:
            log.error("staging %s failed: %s", year, exc)


DIMENSIONS = ("dim_date", "dim_airline", "dim_airport")


def load_beside(spark: SparkSession, folder: str, run: str, years: tuple[int, ...] = DEFAULT_YEARS,
                mode: str = "append") -> tuple[DataFrame, dict[str, DataFrame]]:
    """Loads the years staged under ``<run>/staging`` beside the warehouse of ``folder``.

    The new facts continue the ids of the folder's fact table, which stays where
    it is.  Returns the status rows and the tables of the whole warehouse, old and new facts together.
    """
    warehouse = open_copy_of_warehouse(spark, folder, f"{run}/warehouse", DIMENSIONS)
    old = read_source(spark, folder, "fact_flight")
    status = load_warehouse(spark, warehouse, f"{run}/staging", years, mode, max_flight_id(spark, old), old.count())
    columns = FACT_FLIGHT_SCHEMA.fieldNames()
    return status, warehouse.tables() | {
        "fact_flight": old.select(*columns).unionByName(warehouse.read("fact_flight").select(*columns))}


def run_load_warehouse(spark: SparkSession, folder: str, years: tuple[int, ...] = DEFAULT_YEARS,
                       mode: str = "append") -> DataFrame:
    """Stages the raw extracts of ``folder`` and loads them beside its warehouse."""
    run = new_run_folder(spark, "load-warehouse")
    stage_years(spark, folder, f"{run}/staging", years)
    return load_beside(spark, folder, run, years, mode)[0]


def reload_beside(spark: SparkSession, folder: str, run: str, year: int) -> Warehouse:
    """Reloads ``year`` from the extract of ``folder`` into a warehouse with the merged dimensions and that year's facts alone.

    A staging error is raised before any fact is touched.
    """
    warehouse = open_copy_of_warehouse(spark, folder, f"{run}/warehouse", DIMENSIONS)
    stage_year_from_folder(spark, folder, year, f"{run}/staging")
    after_id = max_flight_id(spark, read_source(spark, folder, "fact_flight"))
    load_year(spark, warehouse, Staging(spark, f"{run}/staging", year), year, "replace", after_id)
    return warehouse


def run_reload_warehouse_year(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Reloads ``year`` of the warehouse of ``folder``; the reloaded facts stand in for its old ones.

    Returns fact rows per ``SourceYear`` afterwards.  The other years are read where they are.
    """
    warehouse = reload_beside(spark, folder, new_run_folder(spark, f"reload-{year}"), year)
    others = read_source(spark, folder, "fact_flight").where(~F.col("SourceYear").eqNullSafe(year)).select("SourceYear")
    return fact_rows_per_year(spark, others.unionByName(warehouse.read("fact_flight").select("SourceYear")))


def run_load_skip_reasons(spark: SparkSession, folder: str, years: tuple[int, ...] = DEFAULT_YEARS) -> DataFrame:
    """Why staged flights do not become facts: ``Year, Reason, Flights``, five rows a year.

    A flight counts under every test that it fails and once under ``skipped``.
    A year that can't be staged or merged has null counts.
    """
    run = new_run_folder(spark, "skip-reasons")
    warehouse = open_copy_of_warehouse(spark, folder, f"{run}/warehouse", DIMENSIONS)
    rows = []
    for year in years:
        counts = {}
        try:
            staging = Staging(spark, f"{run}/staging", year)
            accepted = accepted_from_folder(spark, folder, year, staging)
            merge_dimensions(warehouse, staging, accepted)
            counts = count_skip_reasons(resolve_flights(accepted, *(warehouse.read(table) for table in DIMENSIONS)))
        except Exception as exc:
            log.error("loading %s failed: %s", year, exc)
        rows += [(year, reason, counts.get(reason)) for reason in SKIP_REASONS]
    return spark.createDataFrame(rows, "Year int, Reason string, Flights long")


def _staged_year(spark: SparkSession, folder: str, run: str, year: int) -> Staging:
    stage_year_from_folder(spark, folder, year, f"{run}/staging")
    return Staging(spark, f"{run}/staging", year)


def run_merge_dim_date(spark: SparkSession, folder: str, year: int = 2015) -> DataFrame:
    """The date dimension of ``folder`` after merging the dates of the flights that staging keeps for ``year``."""
    run = new_run_folder(spark, f"merge-date-{year}")
    accepted = accepted_from_folder(spark, folder, year, Staging(spark, f"{run}/staging", year))
    warehouse = open_copy_of_warehouse(spark, folder, f"{run}/warehouse", ("dim_date",))
    warehouse.append("dim_date", merge_dim_date(warehouse.read("dim_date"), accepted))
    return warehouse.read("dim_date")


def _lookup_staging(spark: SparkSession, folder: str, run: str, year: int) -> Staging:
    from contrail.plans.staging import stage_code_lookups

    staging = Staging(spark, f"{run}/staging", year)
    stage_code_lookups(read_source(spark, folder, "airline_codes"), read_source(spark, folder, "airport_codes"),
                       year, staging)
    return staging


def run_merge_dim_airline(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """The carrier dimension of ``folder`` after merging the accepted carriers of ``year``."""
    run = new_run_folder(spark, f"merge-airline-{year}")
    staging = _lookup_staging(spark, folder, run, year)
    warehouse = open_copy_of_warehouse(spark, folder, f"{run}/warehouse", ("dim_airline",))
    warehouse.append("dim_airline", merge_dim_airline(warehouse.read("dim_airline"), staging.read("airline")))
    return warehouse.read("dim_airline")


def run_merge_dim_airport(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """The airport dimension of ``folder`` after merging the accepted airports of ``year``."""
    run = new_run_folder(spark, f"merge-airport-{year}")
    staging = _lookup_staging(spark, folder, run, year)
    warehouse = open_copy_of_warehouse(spark, folder, f"{run}/warehouse", ("dim_airport",))
    warehouse.append("dim_airport", merge_dim_airport(warehouse.read("dim_airport"), staging.read("airport")))
    return warehouse.read("dim_airport")


def run_build_fact_rows(spark: SparkSession, folder: str, year: int = 2015) -> DataFrame:
    """Fact rows of the staged ``year`` against the merged dimensions of ``folder``.

    Facts go to a fresh fact table (the source fact is only read for its
    largest ``FlightID``); the rows written are returned.
    """
    run = new_run_folder(spark, f"facts-{year}")
    staging = _staged_year(spark, folder, run, year)
    warehouse = open_copy_of_warehouse(spark, folder, f"{run}/warehouse", DIMENSIONS)
    staged = staging.read("flight")
    extracted = count_facts(spark, staged)
    merge_dimensions(warehouse, staging, staged)
    first_id = max_flight_id(spark, read_source(spark, folder, "fact_flight")) + 1
    facts = build_fact_rows(staged, warehouse.read("dim_date"), warehouse.read("dim_airline"),
                            warehouse.read("dim_airport"), year, first_id)
    obs = Observation(f"facts_{year}")
    warehouse.append("fact_flight", facts.observe(obs, F.count(F.lit(1)).alias("rows")))
    inserted = int(obs.get["rows"])
    log.info("year %s: extracted %s, inserted %s, skipped %s", year, extracted, inserted, extracted - inserted)
    return warehouse.read("fact_flight").select(*FACT_FLIGHT_SCHEMA.fieldNames())
