"""The report suite and the nightly refresh.

``report_suite`` runs the eight reports over one consistent snapshot: the
fact is aggregated into two small tables, one by origin and destination and one
by carrier and date, which are checkpointed so that every report reads the same
numbers.  ``nightly_full_refresh`` runs the whole chain:
clean, stage, load, report.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.plans import reports
from contrail.plans.cleaning import RAW_TABLES, canonical_flights, label_delays_2022, write_cleaned
from contrail.plans.staging import load_staging_year
from contrail.plans.warehouse import load_beside
from contrail.schemas import CANONICAL_COLUMNS, DEFAULT_YEARS
from contrail.session import checkpoint_root, new_run_folder
from contrail.sources.files import in_file_order, read_with_position
from contrail.sources.tables import Staging, read_source, source_path

log = logging.getLogger(__name__)

# The sort order of each report, as (leading ascending, measure descending, tie-breaks).
REPORT_ORDER = {
    "route_avg_arrival_delay": ([], "AvgArrivalDelay", ["Origin", "OriginState", "Destination", "DestinationState"]),
    "route_total_distance": ([], "TotalDistance", ["Origin", "Destination"]),
    "route_cancellation_rate": ([], "CancellationRate", ["Origin", "Destination"]),
    "airline_monthly_avg_delay": (["Year", "Month"], "AvgArrivalDelay", ["Airline"]),
    "airline_monthly_flights": (["Year", "Month"], "TotalFlights", ["Airline"]),
    "airline_monthly_cancellation_rate": (["Year", "Month"], "CancellationRate", ["Airline"]),
    "dest_state_cancellation_rate": ([], "CancellationRate", ["DestState"]),
    "daily_cancellations": ([], "DailyCancellations", ["Day"]),
}

ROUTE_GRAIN = ["OriginAirportKey", "DestAirportKey"]
CALENDAR_GRAIN = ["AirlineKey", "DateKey"]


def report_suite(spark: SparkSession, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All eight reports over one snapshot; returns them by name, each in its order."""
    checkpoint_root(spark)
    by_route, by_calendar = (reports.fact_partials(tables["fact_flight"], grain).checkpoint()
                             for grain in (ROUTE_GRAIN, CALENDAR_GRAIN))
    dims = {name: tables[name] for name in ("dim_airline", "dim_airport", "dim_date")}
    out = {}
    for name, (fn, inputs) in reports.REPORTS.items():
        base = by_route if "dim_airport" in inputs else by_calendar
        args = [base if t == "fact_flight" else dims[t] for t in inputs]
        out[name] = fn(*args)
    return out


def suite_rows(results: dict[str, DataFrame]) -> DataFrame:
    """The reports as one table: ``Report, Rank, Row`` with each row as JSON.

    ``Rank`` is the row's 1-based place in its report's order.
    """
    frames = []
    for name, df in results.items():
        leading, measure, ties = REPORT_ORDER[name]
        w = Window.orderBy(*[F.col(c).asc() for c in leading], F.col(measure).desc_nulls_last(),
                           *[F.col(c).asc_nulls_last() for c in ties])
        frames.append(df.select(
            F.lit(name).alias("Report"),
            F.row_number().over(w).cast("long").alias("Rank"),
            F.to_json(F.struct(*df.columns)).alias("Row"),
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The eight reports over one snapshot of the warehouse of ``folder``."""
    tables = {t: read_source(spark, folder, t) for t in ("fact_flight", "dim_airline", "dim_airport", "dim_date")}
    return suite_rows(report_suite(spark, tables))


def nightly_full_refresh(spark: SparkSession, folder: str, run: str,
                         years: tuple[int, ...] = DEFAULT_YEARS) -> DataFrame:
    """Cleans the raw extracts, stages and loads each year, then runs the report suite.

    Every extract is cleaned once, to ``<run>/cleaned``, and staged from there.
    The new facts go to ``<run>/warehouse``; those of ``folder`` are read in place.
    Returns the suite's rows and, as report ``load_status``, one row per year
    that says whether its load succeeded.
    """
    codes = read_source(spark, folder, "airline_codes"), read_source(spark, folder, "airport_codes")
    for year in years:
        try:
            cleaned = in_file_order(canonical_flights(spark, source_path(folder, RAW_TABLES[year]), year))
            write_cleaned(cleaned.select(*CANONICAL_COLUMNS), f"{run}/cleaned/{year}")
            load_staging_year(read_with_position(spark, f"{run}/cleaned/{year}"), *codes, year,
                              Staging(spark, f"{run}/staging", year))
        except Exception as exc:
            log.error("staging %s failed: %s", year, exc)
    if 2022 in years:
        write_cleaned(label_delays_2022(spark.read.parquet(source_path(folder, "flights_2022"))),
                      f"{run}/cleaned/2022_labelled")
    status, tables = load_beside(spark, folder, run, years)
    loads = status.select(F.lit("load_status").alias("Report"), F.col("Year").cast("long").alias("Rank"),
                          F.to_json(F.struct(*status.columns)).alias("Row"))
    return suite_rows(report_suite(spark, tables)).unionByName(loads)


def run_nightly_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chain over the raw extracts and warehouse of ``folder``."""
    return nightly_full_refresh(spark, folder, new_run_folder(spark, "nightly"))
