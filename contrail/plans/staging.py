"""Staging: one year's code lookups and canonical flights into staging tables.

A flight is staged when its carrier and both airports are codes of the year's
accepted lookups.  Departure times that are not exactly ``HH:MM:SS`` become
null; rows over the staging text limits go to a rejects table; the remaining
rows are numbered 1, 2, ... in file order and appended.

The flight side is never collected or shuffled for the code checks: the
lookups are domain-sized and broadcast.  Numbering in file order uses the
flights' source positions and a bounded-range numbering (see
``operators.keys``), one shuffle with no skew.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.clock import null_invalid_clock
from contrail.operators.joins import all_true, filter_known_references, flag_known_references
from contrail.operators.keys import assign_dense_ids, max_key
from contrail.operators.quality import (
    check_unique_keys,
    conform_types,
    over_limit,
    rejected_reason,
    split_by_limits,
)
from contrail.plans.cleaning import RAW_TABLES, canonical_flights
from contrail.schemas import (
    AIRLINE_TEXT_LIMITS,
    AIRPORT_TEXT_LIMITS,
    CANONICAL_COLUMNS,
    CANONICAL_SCHEMA,
    DEFAULT_YEARS,
    FLIGHT_TEXT_LIMITS,
    STAGED_FLIGHT_SCHEMA,
)
from contrail.session import new_run_folder
from contrail.sources.files import (
    POSITION,
    csv_sink,
    in_file_order,
    null_missing_tokens,
    outside_range,
    read_with_position,
    require_columns,
    rows_before,
)
from contrail.sources.tables import Staging, read_source, remove_own_folder, source_path

log = logging.getLogger(__name__)


class DuplicateCodeError(ValueError):
    """A lookup holds one code on two accepted rows."""


def year_lookups(airline_codes: DataFrame, airport_codes: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """The airline and airport lookup rows whose ``SOURCE_YEAR`` is ``year``."""
    airlines = airline_codes.where(F.col("SOURCE_YEAR") == year).select("IATA_CODE", "AIRLINE")
    airports = airport_codes.where(F.col("SOURCE_YEAR") == year).select("IATA_CODE", "AIRPORT", "CITY", "STATE")
    return airlines, airports


def accepted_lookups(airline_codes: DataFrame, airport_codes: DataFrame, year: int
                     ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Lookup rows within the staging text limits, and the rejected rows.

    Returns ``(airlines, airports, rejects)``; rejects carry ``Kind`` and the
    names of the columns over their limit.
    """
    airlines, airports = year_lookups(airline_codes, airport_codes, year)
    good_airlines, bad_airlines = split_by_limits(airlines, AIRLINE_TEXT_LIMITS)
    good_airports, bad_airports = split_by_limits(airports, AIRPORT_TEXT_LIMITS)
    rejects = bad_airlines.select(
        F.lit("airline").alias("Kind"), "IATA_CODE", F.col("AIRLINE").alias("Name"),
        F.lit(None).cast("string").alias("City"), F.lit(None).cast("string").alias("State"),
        rejected_reason(AIRLINE_TEXT_LIMITS).alias("OverLimit"),
    ).unionByName(bad_airports.select(
        F.lit("airport").alias("Kind"), "IATA_CODE", F.col("AIRPORT").alias("Name"),
        F.col("CITY").alias("City"), F.col("STATE").alias("State"),
        rejected_reason(AIRPORT_TEXT_LIMITS).alias("OverLimit"),
    ))
    return good_airlines, good_airports, rejects


def lookup_rows(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Accepted lookups as ``Kind, IATA_CODE, Name, City, State``."""
    return airlines.select(
        F.lit("airline").alias("Kind"), "IATA_CODE", F.col("AIRLINE").alias("Name"),
        F.lit(None).cast("string").alias("City"), F.lit(None).cast("string").alias("State"),
    ).unionByName(airports.select(
        F.lit("airport").alias("Kind"), "IATA_CODE", F.col("AIRPORT").alias("Name"),
        F.col("CITY").alias("City"), F.col("STATE").alias("State"),
    ))


def require_unique_codes(rows: DataFrame) -> None:
    """Raises ``DuplicateCodeError`` when one kind holds a code twice (exact match)."""
    dupes = check_unique_keys(rows, ["Kind", "IATA_CODE"], "lookups").where(F.col("Rows") >= 2)
    found = dupes.limit(5).collect()
    if found:
        raise DuplicateCodeError(f"duplicate lookup codes: {[r['KeyValue'] for r in found]}")


def stage_code_lookups(airline_codes: DataFrame, airport_codes: DataFrame, year: int,
                       staging: Staging | None = None) -> DataFrame:
    """Accepted lookup rows of ``year``; appends them and their rejects to ``staging``.

    Fails, staging nothing, when an accepted kind holds a code twice.  Rows that
    an interrupted first run left in ``staging`` are not appended again.
    Columns: ``Kind, IATA_CODE, Name, City, State``.
    """
    airlines, airports, rejects = accepted_lookups(airline_codes, airport_codes, year)
    rows = lookup_rows(airlines, airports)
    if staging is not None:
        staging.create_tables()
        if not staging.is_complete():
            airlines = airlines.exceptAll(staging.read("airline"))
            airports = airports.exceptAll(staging.read("airport"))
        already = lookup_rows(staging.read("airline"), staging.read("airport"))
        require_unique_codes(lookup_rows(airlines, airports).unionByName(already))
    else:
        require_unique_codes(rows)
    if staging is not None:
        staging.append("airline", airlines)
        staging.append("airport", airports)
        staging.write_rejects("lookup", rejects)
    return rows


def known_flights(flights: DataFrame, airlines: DataFrame, airports: DataFrame,
                  row_limit: int | None = None, exclude: tuple[int, int] | None = None) -> DataFrame:
    """Flights within the optional row cap and outside the excluded positions, with known codes."""
    capped = flights.where(rows_before(F.col(POSITION), row_limit) & outside_range(F.col(POSITION), exclude))
    return filter_known_references(capped, airlines, airports)


def accepted_flights(flights: DataFrame, airlines: DataFrame, airports: DataFrame, row_limit: int | None = None,
                     exclude: tuple[int, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """The flights that staging keeps, in canonical types but without ids, and those it refuses.

    Counting or listing them needs no numbering, which shuffles every flight.
    """
    require_columns(flights, [*CANONICAL_COLUMNS, POSITION], "canonical flights")
    known = known_flights(flights, airlines, airports, row_limit, exclude).withColumn(
        "DEPARTURE_TIME", null_invalid_clock(F.col("DEPARTURE_TIME"))
    )
    return conform_types(known, CANONICAL_SCHEMA, FLIGHT_TEXT_LIMITS)


def stage_flights(flights: DataFrame, airlines: DataFrame, airports: DataFrame, first_id: int = 1,
                  row_limit: int | None = None, exclude: tuple[int, int] | None = None,
                  keep_position: bool = False) -> tuple[DataFrame, DataFrame]:
    """Staged flights numbered from ``first_id`` in file order, and the type rejects.

    ``flights`` holds the canonical columns and ``Position``; rows are numbered
    by bounded position ranges.  Text columns (as
    read from a cleaned CSV) are coerced to the canonical types, and values
    that do not convert, like text over the limits, go to the rejects.
    """
    good, bad = accepted_flights(flights, airlines, airports, row_limit, exclude)
    numbered = assign_dense_ids(good, POSITION, "FLIGHT_ID", first_id)
    staged = numbered.select(
        *([POSITION] if keep_position else []),
        *[
            F.col(f.name).cast(f.dataType).alias(f.name) if f.name != "CANCELLED"
            else F.col("CANCELLED").cast("boolean").alias("CANCELLED")
            for f in STAGED_FLIGHT_SCHEMA.fields
        ]
    )
    rejects = bad.select(POSITION, *[F.col(c).cast("string").alias(c) for c in CANONICAL_COLUMNS],
                         F.col("RejectedColumns").alias("OverLimit"))
    return staged, rejects


@contextmanager
def cleaned_once(flights: DataFrame, year: int) -> Iterator[DataFrame]:
    """``flights`` written to a folder that is deleted when the block ends.

    Staging counts, numbers and refuses flights in passes of their own; cleaning costs more than all of these.
    """
    spark = flights.sparkSession
    folder = new_run_folder(spark, f"cleaned-{year}")
    try:
        flights.write.parquet(folder)
        yield spark.read.schema(flights.schema).parquet(folder)
    finally:
        remove_own_folder(spark, folder)


def load_staging_year(flights: DataFrame, airline_codes: DataFrame, airport_codes: DataFrame, year: int,
                      staging: Staging, row_limit: int | None = None,
                      exclude: tuple[int, int] | None = None) -> DataFrame:
    """Stages one year: lookups first, then its flights; returns the rows this load appended.

    ``flights`` are the year's canonical rows with ``Position`` (their order in
    the unfiltered file).  The row cap and the excluded ``[start, stop)``
    position range are off by default.  Run again after an interruption, the first
    load of a folder gives the rows of a single run.
    """
    require_columns(flights, [*CANONICAL_COLUMNS, POSITION], "canonical flights")
    stage_code_lookups(airline_codes, airport_codes, year, staging)
    airlines, airports = staging.read("airline"), staging.read("airport")
    # Without a finished run, flights in the table are those of a run that was interrupted after appending them.
    previous = max_key(staging.read_loaded(), "FLIGHT_ID") if staging.is_complete() else 0
    with cleaned_once(flights.select(POSITION, *CANONICAL_COLUMNS), year) as cleaned:
        staged, rejects = stage_flights(cleaned, airlines, airports, previous + 1, row_limit, exclude)
        if staging.is_complete() or staging.read_loaded().isEmpty():
            staging.append("flight", staged)
        staging.write_rejects("flight", rejects)
    staging.mark_complete()
    return staging.read_loaded().where(F.col("FLIGHT_ID") > previous)


def write_cleaned_csv(flights: DataFrame, path: str) -> None:
    """Writes canonical flights with ``Position`` as headed CSV files, which hold them in file order by name."""
    csv_sink(in_file_order(flights).select(*CANONICAL_COLUMNS), path, mode="errorifexists")


def stage_cleaned_csv(spark: SparkSession, path: str, airline_codes: DataFrame, airport_codes: DataFrame, year: int,
                      staging: Staging, row_limit: int | None = None,
                      exclude: tuple[int, int] | None = None) -> DataFrame:
    """Stages one year from the CSV files of its cleaned extract alone, as ``load_staging_year`` does from flights.

    Text keeps its commas, quotes, line breaks and outer spaces.  Empty text and
    the usual tokens for missing values read as null.  Fails with the canonical
    columns that the files lack.
    """
    flights = read_with_position(spark, path, fmt="csv", multi_line=True)
    return load_staging_year(null_missing_tokens(flights), airline_codes, airport_codes, year, staging, row_limit, exclude)


def rejection_summary(flights: DataFrame, airline_codes: DataFrame, airport_codes: DataFrame,
                      year: int) -> DataFrame:
    """Counts of one year's flights per staging rule, in one pass over the flights.

    Reasons: ``read``, ``unknown_airline``, ``unknown_origin``,
    ``unknown_destination``, ``time_nulled``, ``type_reject`` and ``staged``.
    """
    airlines, airports, _ = accepted_lookups(airline_codes, airport_codes, year)
    flagged = flag_known_references(flights, airlines, airports)
    known = all_true(F.col("_known_airline"), F.col("_known_origin"), F.col("_known_destination"))
    time_bad = F.col("DEPARTURE_TIME").isNotNull() & null_invalid_clock(F.col("DEPARTURE_TIME")).isNull()
    too_long = over_limit(FLIGHT_TEXT_LIMITS)

    def n(cond):
        return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")

    counts = flagged.agg(
        F.count(F.lit(1)).cast("long").alias("read"),
        n(~F.col("_known_airline")).alias("unknown_airline"),
        n(~F.col("_known_origin")).alias("unknown_origin"),
        n(~F.col("_known_destination")).alias("unknown_destination"),
        n(known & time_bad).alias("time_nulled"),
        n(known & too_long).alias("type_reject"),
        n(known & ~too_long).alias("staged"),
    )
    reasons = ["read", "unknown_airline", "unknown_origin", "unknown_destination", "time_nulled",
               "type_reject", "staged"]
    stacked = F.explode(F.array(*[F.struct(F.lit(r).alias("Reason"), F.coalesce(F.col(r), F.lit(0)).alias("Rows"))
                                  for r in reasons]))
    return counts.select(F.lit(year).alias("Year"), stacked.alias("_r")).select(
        "Year", "_r.Reason", F.col("_r.Rows").cast("long").alias("Rows")
    )


def staging_rejects(flights: DataFrame, airline_codes: DataFrame, airport_codes: DataFrame,
                    year: int) -> DataFrame:
    """Every row of one year that staging refuses for a text limit or a type, one row each.

    Flights count when their codes are known (unknown codes are dropped, not
    refused) and a value breaks its column's type or text limit; lookup rows
    count when a text column is over its limit.  ``Position`` is the flight's
    place in the unfiltered file (null for lookups) and ``Code`` its carrier
    code or the lookup's IATA code, so each loss can be fixed at the source.
    Columns: ``Year, Kind, Position, Code, RejectedColumns``.
    """
    airlines, airports, lookup_rejects = accepted_lookups(airline_codes, airport_codes, year)
    _, bad = accepted_flights(flights, airlines, airports)
    flight_rows = bad.select(
        F.lit(year).alias("Year"), F.lit("flight").alias("Kind"), F.col(POSITION).cast("long").alias("Position"),
        F.col("AIRLINE").cast("string").alias("Code"), "RejectedColumns",
    )
    lookup_part = lookup_rejects.select(
        F.lit(year).alias("Year"), "Kind", F.lit(None).cast("long").alias("Position"),
        F.col("IATA_CODE").alias("Code"), F.col("OverLimit").alias("RejectedColumns"),
    )
    return flight_rows.unionByName(lookup_part)


# ------------------------------------------------------------------ runners

def _year_flights(spark: SparkSession, folder: str, year: int) -> DataFrame:
    return canonical_flights(spark, source_path(folder, RAW_TABLES[year]), year)


def accepted_from_folder(spark: SparkSession, folder: str, year: int, staging: Staging) -> DataFrame:
    """Stages the lookups of ``year`` in ``folder``, and returns the flights that would be staged with them."""
    stage_code_lookups(read_source(spark, folder, "airline_codes"), read_source(spark, folder, "airport_codes"), year, staging)
    return accepted_flights(_year_flights(spark, folder, year), staging.read("airline"), staging.read("airport"))[0]


def stage_year_from_folder(spark: SparkSession, folder: str, year: int, staging_root: str) -> DataFrame:
    """Cleans the raw extract of ``year`` in ``folder`` and stages it under ``staging_root``."""
    return load_staging_year(
        _year_flights(spark, folder, year),
        read_source(spark, folder, "airline_codes"),
        read_source(spark, folder, "airport_codes"),
        year,
        Staging(spark, staging_root, year),
    )


def run_load_staging_year(spark: SparkSession, folder: str, year: int = 2015) -> DataFrame:
    """Stages the 2015 extract of ``folder`` into fresh staging tables and returns the staged rows."""
    return stage_year_from_folder(spark, folder, year, new_run_folder(spark, f"staging-{year}"))


def run_stage_cleaned_csv(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Writes the cleaned 2022 extract of ``folder`` as CSV and returns the flights staged from those files."""
    run = new_run_folder(spark, f"staging-csv-{year}")
    write_cleaned_csv(_year_flights(spark, folder, year), f"{run}/cleaned")
    return stage_cleaned_csv(spark, f"{run}/cleaned", read_source(spark, folder, "airline_codes"),
                             read_source(spark, folder, "airport_codes"), year, Staging(spark, f"{run}/staging", year))


def run_stage_code_lookups(spark: SparkSession, folder: str, year: int = 2015) -> DataFrame:
    """Stages the 2015 lookups of ``folder`` into fresh staging tables and returns the accepted rows."""
    staging = Staging(spark, new_run_folder(spark, f"lookups-{year}"), year)
    stage_code_lookups(read_source(spark, folder, "airline_codes"), read_source(spark, folder, "airport_codes"),
                       year, staging)
    return lookup_rows(staging.read("airline"), staging.read("airport"))


def run_staging_rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-rule flight counts of the three raw extracts of ``folder``."""
    airline_codes = read_source(spark, folder, "airline_codes")
    airport_codes = read_source(spark, folder, "airport_codes")
    parts = [rejection_summary(_year_flights(spark, folder, y), airline_codes, airport_codes, y)
             for y in DEFAULT_YEARS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_staging_rejects_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and lookup rows of the three raw extracts of ``folder`` that staging refuses."""
    airline_codes = read_source(spark, folder, "airline_codes")
    airport_codes = read_source(spark, folder, "airport_codes")
    parts = [staging_rejects(_year_flights(spark, folder, y), airline_codes, airport_codes, y)
             for y in DEFAULT_YEARS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _mapped_airline_sql() -> str:
    from contrail.functions.codes import AIRLINE_NAME_CODES

    return "CASE " + " ".join(f"WHEN Airline = '{n}' THEN '{c}'" for n, c in AIRLINE_NAME_CODES.items()) + " END"


# Expected-result SQL for the rejection summary, in DuckDB's dialect.  Drawn values
# never change a count (a generated tail has six characters, drawn times are
# always clock text, reason words are short), so fixed stand-ins replace them.
STAGING_REJECTION_SUMMARY_SQL = f"""
WITH al AS (
  SELECT SOURCE_YEAR AS y, IATA_CODE FROM airline_codes
  WHERE length(IATA_CODE) <= 10 AND length(AIRLINE) <= 100
), ap AS (
  SELECT SOURCE_YEAR AS y, IATA_CODE FROM airport_codes
  WHERE length(IATA_CODE) <= 10 AND length(AIRPORT) <= 100
    AND COALESCE(length(CITY), 0) <= 50 AND COALESCE(length(STATE), 0) <= 50
), f AS (
  SELECT 2015 AS y, AIRLINE AS a, ORIGIN_AIRPORT AS o, DESTINATION_AIRPORT AS d,
         COALESCE(TAIL_NUMBER, 'N000XX') AS t, '00:00:00' AS tm, 'Carrier' AS r
  FROM flights_2015
  UNION ALL
  SELECT 2022, Airline, Origin_Airport, Destination_Airport, Tail_Number, Departure_Time, Cancellation_Reason
  FROM flights_2022
  UNION ALL
  SELECT 2023, {_mapped_airline_sql()}, Dep_Airport, Arr_Airport,
         CASE WHEN Tail_Number IS NULL OR Tail_Number IN ('0', '', 'NaN') THEN 'N000XX' ELSE Tail_Number END,
         '00:00:00', 'Carrier'
  FROM flights_2023
), k AS (
  SELECT f.*,
         EXISTS (SELECT 1 FROM al WHERE al.y = f.y AND al.IATA_CODE = f.a) AS ka,
         EXISTS (SELECT 1 FROM ap WHERE ap.y = f.y AND ap.IATA_CODE = f.o) AS ko,
         EXISTS (SELECT 1 FROM ap WHERE ap.y = f.y AND ap.IATA_CODE = f.d) AS kd
  FROM f
), c AS (
  SELECT y,
    COUNT(*) AS n_read,
    SUM(CASE WHEN NOT ka THEN 1 ELSE 0 END) AS n_airline,
    SUM(CASE WHEN NOT ko THEN 1 ELSE 0 END) AS n_origin,
    SUM(CASE WHEN NOT kd THEN 1 ELSE 0 END) AS n_dest,
    SUM(CASE WHEN ka AND ko AND kd AND tm IS NOT NULL
             AND NOT regexp_full_match(tm, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN 1 ELSE 0 END) AS n_time,
    SUM(CASE WHEN ka AND ko AND kd AND (COALESCE(length(a) > 10, false) OR COALESCE(length(o) > 10, false)
             OR COALESCE(length(d) > 10, false) OR COALESCE(length(t) > 20, false)
             OR COALESCE(length(r) > 50, false)) THEN 1 ELSE 0 END) AS n_type,
    SUM(CASE WHEN ka AND ko AND kd THEN 1 ELSE 0 END) AS n_known
  FROM k GROUP BY y
)
SELECT y AS Year, 'read' AS Reason, CAST(n_read AS BIGINT) AS Rows FROM c
UNION ALL SELECT y, 'unknown_airline', CAST(n_airline AS BIGINT) FROM c
UNION ALL SELECT y, 'unknown_origin', CAST(n_origin AS BIGINT) FROM c
UNION ALL SELECT y, 'unknown_destination', CAST(n_dest AS BIGINT) FROM c
UNION ALL SELECT y, 'time_nulled', CAST(n_time AS BIGINT) FROM c
UNION ALL SELECT y, 'type_reject', CAST(n_type AS BIGINT) FROM c
UNION ALL SELECT y, 'staged', CAST(n_known - n_type AS BIGINT) FROM c
"""


# Expected-result SQL for the rejects report, in DuckDB's dialect.  Drawn tails
# (six characters) and decoded or drawn reasons (at most 19) never break a
# limit, so they stand as null; positions count rows of each unfiltered extract.
STAGING_REJECTS_REPORT_SQL = f"""
WITH al AS (
  SELECT SOURCE_YEAR AS y, IATA_CODE FROM airline_codes
  WHERE length(IATA_CODE) <= 10 AND length(AIRLINE) <= 100
), ap AS (
  SELECT SOURCE_YEAR AS y, IATA_CODE FROM airport_codes
  WHERE length(IATA_CODE) <= 10 AND length(AIRPORT) <= 100
    AND COALESCE(length(CITY), 0) <= 50 AND COALESCE(length(STATE), 0) <= 50
), f AS (
  SELECT 2015 AS y, row_number() OVER () - 1 AS pos, AIRLINE AS a, TAIL_NUMBER AS t,
         ORIGIN_AIRPORT AS o, DESTINATION_AIRPORT AS d, CAST(NULL AS VARCHAR) AS r
  FROM flights_2015
  UNION ALL
  SELECT 2022, row_number() OVER () - 1, Airline, Tail_Number, Origin_Airport, Destination_Airport,
         Cancellation_Reason
  FROM flights_2022
  UNION ALL
  SELECT 2023, row_number() OVER () - 1, {_mapped_airline_sql()},
         CASE WHEN Tail_Number IS NULL OR Tail_Number IN ('0', '', 'NaN') THEN NULL ELSE Tail_Number END,
         Dep_Airport, Arr_Airport, NULL
  FROM flights_2023
), k AS (
  SELECT f.*,
         concat_ws(',', CASE WHEN length(a) > 10 THEN 'AIRLINE' END, CASE WHEN length(t) > 20 THEN 'TAIL_NUMBER' END,
                   CASE WHEN length(o) > 10 THEN 'ORIGIN_AIRPORT' END,
                   CASE WHEN length(d) > 10 THEN 'DESTINATION_AIRPORT' END,
                   CASE WHEN length(r) > 50 THEN 'CANCELLATION_REASON' END) AS cols
  FROM f
  WHERE EXISTS (SELECT 1 FROM al WHERE al.y = f.y AND al.IATA_CODE = f.a)
    AND EXISTS (SELECT 1 FROM ap WHERE ap.y = f.y AND ap.IATA_CODE = f.o)
    AND EXISTS (SELECT 1 FROM ap WHERE ap.y = f.y AND ap.IATA_CODE = f.d)
)
SELECT y AS Year, 'flight' AS Kind, CAST(pos AS BIGINT) AS Position, a AS Code, cols AS RejectedColumns
FROM k WHERE cols <> ''
UNION ALL
SELECT SOURCE_YEAR, 'airline', NULL, IATA_CODE,
       concat_ws(',', CASE WHEN length(IATA_CODE) > 10 THEN 'IATA_CODE' END,
                 CASE WHEN length(AIRLINE) > 100 THEN 'AIRLINE' END)
FROM airline_codes
WHERE SOURCE_YEAR IN (2015, 2022, 2023) AND (length(IATA_CODE) > 10 OR length(AIRLINE) > 100)
UNION ALL
SELECT SOURCE_YEAR, 'airport', NULL, IATA_CODE,
       concat_ws(',', CASE WHEN length(IATA_CODE) > 10 THEN 'IATA_CODE' END,
                 CASE WHEN length(AIRPORT) > 100 THEN 'AIRPORT' END,
                 CASE WHEN length(CITY) > 50 THEN 'CITY' END, CASE WHEN length(STATE) > 50 THEN 'STATE' END)
FROM airport_codes
WHERE SOURCE_YEAR IN (2015, 2022, 2023)
  AND (length(IATA_CODE) > 10 OR length(AIRPORT) > 100 OR COALESCE(length(CITY), 0) > 50
       OR COALESCE(length(STATE), 0) > 50)
"""
