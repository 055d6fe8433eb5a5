"""Cleaning jobs: three raw yearly layouts into the 13 canonical flight columns.

Each cleaner is one narrow projection over the raw scan (no shuffle, no
Python), so it runs as a single scan-project-write stage.  Random fills are
seeded hashes of the row's position in its extract, so they repeat exactly
under any partitioning and survive task retries.

Raw readers add ``Position``, the 0-based row position across the extract's
files; cleaners keep it when asked so that staging can number rows in file
order without a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.clock import CLOCK_WITH_FRACTION_PATTERN, hhmm_to_clock
from contrail.functions.codes import AIRLINE_NAME_CODES, airline_code_for_name, decode_cancellation_reason
from contrail.functions.dates import split_date_text
from contrail.functions.delays import delay_label, parse_decimal_text, truncate_to_int
from contrail.functions.impute import (
    cancellation_reason,
    cancelled_flag,
    clock_for_day_part,
    distance_for_band,
    fill_tail_number,
    fill_tail_sentinels,
)
from contrail.operators.columns import apply_if_present, select_canonical, trim_column_names, upper_column_names
from contrail.schemas import CANONICAL_COLUMNS, RAW_2015_COLUMNS, RAW_2023_COLUMNS
from contrail.session import new_run_folder
from contrail.sources.files import POSITION, csv_sink, in_file_order, parquet_sink, read_with_position
from contrail.sources.tables import source_path

DEFAULT_SEED = 42
DELAY_COLUMNS_2022 = ["Arrival_Delay", "Departure_Delay"]
DROPPED_2022_COLUMNS = ["FLIGHT_NUMBER", "DIVERTED"]


def _out(df: DataFrame, keep_position: bool) -> DataFrame:
    kept = [c for c in (POSITION,) if keep_position and c in df.columns]
    return df.select(*kept, *CANONICAL_COLUMNS)


def _carried(raw: DataFrame) -> list[str]:
    """Row-identity columns (position, input split or position range) carried through a cleaner."""
    return [c for c in (POSITION,) if c in raw.columns]


# ---------------------------------------------------------------- 2015 layout

def read_raw_2015(spark: SparkSession, path: str) -> DataFrame:
    """The 2015 extract's thirteen named columns plus ``Position``; fails on an absent one."""
    return read_with_position(spark, path, RAW_2015_COLUMNS)


def clean_2015(raw: DataFrame, seed: int = DEFAULT_SEED, keep_position: bool = False) -> DataFrame:
    """Raw 2015 rows to canonical rows; nothing is dropped or reordered.

    Tails: a null tail gets ``N``, three drawn characters and the carrier's last
    two characters (``XX`` for a short or null carrier); ``0`` is kept.  The
    HHMM departure time becomes ``HH:MM:00`` (null gives ``00:00:00``).  Delays
    become whole minutes truncated toward zero.  Reason letters A-D become
    words when cancelled.
    """
    key = F.col(POSITION)
    out = raw.select(
        *_carried(raw),
        "YEAR", "MONTH", "DAY", "AIRLINE",
        fill_tail_number(F.col("TAIL_NUMBER"), F.col("AIRLINE"), key, seed).alias("TAIL_NUMBER"),
        "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
        F.col("DISTANCE").cast("int").alias("DISTANCE"),
        truncate_to_int(F.col("ARRIVAL_DELAY")).alias("ARRIVAL_DELAY"),
        truncate_to_int(F.col("DEPARTURE_DELAY")).alias("DEPARTURE_DELAY"),
        hhmm_to_clock(F.col("DEPARTURE_TIME")).alias("DEPARTURE_TIME"),
        F.col("CANCELLED").cast("int").alias("CANCELLED"),
        decode_cancellation_reason(F.col("CANCELLED"), F.col("CANCELLATION_REASON")).alias("CANCELLATION_REASON"),
    )
    return _out(out, keep_position)


# ---------------------------------------------------------------- 2022 layout

def label_delays_2022(raw: DataFrame) -> DataFrame:
    """The 2022 export: trimmed headers, both delay columns as text labels.

    Every other column passes through unchanged; an absent delay column is
    skipped with a warning.
    """
    trimmed = trim_column_names(raw.drop(POSITION) if POSITION in raw.columns else raw)
    return apply_if_present(trimmed, DELAY_COLUMNS_2022, delay_label)


def canonicalize_2022(raw: DataFrame, keep_position: bool = False) -> DataFrame:
    """Raw 2022 rows to canonical rows with numeric delays, for staging.

    Headers are trimmed and upper-cased; ``Flight_Number`` and ``Diverted`` go.
    Distance is truncated toward zero; delay text is read as a finite decimal
    and truncated (anything else gives null).  Text columns pass unchanged.
    """
    carried = _carried(raw)
    if carried:
        body = raw.select(*carried, *[F.col(f"`{c}`").alias(c.strip().upper()) for c in raw.columns
                                      if c not in carried])
    else:
        body = upper_column_names(raw)
    body = body.drop(*[c for c in DROPPED_2022_COLUMNS if c in body.columns])
    out = body.select(
        *carried,
        F.col("YEAR").cast("int").alias("YEAR"),
        F.col("MONTH").cast("int").alias("MONTH"),
        F.col("DAY").cast("int").alias("DAY"),
        F.col("AIRLINE").cast("string").alias("AIRLINE"),
        F.col("TAIL_NUMBER").cast("string").alias("TAIL_NUMBER"),
        F.col("ORIGIN_AIRPORT").cast("string").alias("ORIGIN_AIRPORT"),
        F.col("DESTINATION_AIRPORT").cast("string").alias("DESTINATION_AIRPORT"),
        truncate_to_int(F.col("DISTANCE")).alias("DISTANCE"),
        truncate_to_int(parse_decimal_text(F.col("ARRIVAL_DELAY").cast("string"))).alias("ARRIVAL_DELAY"),
        truncate_to_int(parse_decimal_text(F.col("DEPARTURE_DELAY").cast("string"))).alias("DEPARTURE_DELAY"),
        F.col("DEPARTURE_TIME").cast("string").alias("DEPARTURE_TIME"),
        F.col("CANCELLED").cast("int").alias("CANCELLED"),
        F.col("CANCELLATION_REASON").cast("string").alias("CANCELLATION_REASON"),
    )
    return _out(out, keep_position)


def invalid_time_report(raw: DataFrame, column: str = "Departure_Time") -> DataFrame:
    """Positions and raw values of clock texts the fact load rejects.

    Accepted: exactly ``HH:MM:SS`` with an optional 1-7 digit fraction, shape
    only and untrimmed.  Null and everything else are listed.  Columns:
    ``Position, Value``.
    """
    value = F.col(column)
    rejected = value.isNull() | ~value.rlike(CLOCK_WITH_FRACTION_PATTERN)
    return raw.where(rejected).select(F.col(POSITION).cast("long").alias("Position"), value.alias("Value"))


# ---------------------------------------------------------------- 2023 layout

def read_raw_2023(spark: SparkSession, path: str) -> DataFrame:
    """The 2023 extract's nine named columns plus ``Position``; fails on an absent one."""
    return read_with_position(spark, path, RAW_2023_COLUMNS)


def split_flight_date(raw: DataFrame) -> DataFrame:
    """``Position, FlightDate, YEAR, MONTH, DAY``: parts of real ``yyyy-M-d`` dates, else nulls."""
    year, month, day = split_date_text(F.col("FlightDate"))
    return raw.select(POSITION, "FlightDate", year.alias("YEAR"), month.alias("MONTH"), day.alias("DAY"))


def map_airline_name(raw: DataFrame) -> DataFrame:
    """``Position, CarrierName, AIRLINE``: the code of an exact carrier name, else null."""
    return raw.select(POSITION, F.col("Airline").alias("CarrierName"),
                      airline_code_for_name(F.col("Airline")).alias("AIRLINE"))


def impute_tail_sentinels(raw: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``Position, RawTail, AIRLINE, TAIL_NUMBER``: missing tails filled per carrier code."""
    code = airline_code_for_name(F.col("Airline"))
    return raw.select(
        POSITION,
        F.col("Tail_Number").alias("RawTail"),
        code.alias("AIRLINE"),
        fill_tail_sentinels(F.col("Tail_Number"), code, F.col(POSITION), seed).alias("TAIL_NUMBER"),
    )


def impute_distance_band(raw: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``Position, Distance_type, DISTANCE``: a uniform distance from the band's range."""
    return raw.select(POSITION, "Distance_type",
                      distance_for_band(F.col("Distance_type"), F.col(POSITION), seed).alias("DISTANCE"))


def impute_departure_time_band(raw: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``Position, DepTime_label, DEPARTURE_TIME``: a random clock time inside the part of day."""
    return raw.select(POSITION, "DepTime_label",
                      clock_for_day_part(F.col("DepTime_label"), F.col(POSITION), seed).alias("DEPARTURE_TIME"))


def impute_cancellation(raw: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``Position, CANCELLED, CANCELLATION_REASON``: about one flight in ten cancelled at random."""
    flag = cancelled_flag(F.col(POSITION), seed)
    return raw.select(POSITION, flag.alias("CANCELLED"),
                      cancellation_reason(flag, F.col(POSITION), seed).alias("CANCELLATION_REASON"))


def clean_2023(raw: DataFrame, seed: int = DEFAULT_SEED, keep_position: bool = False) -> DataFrame:
    """Raw 2023 rows to canonical rows; nothing is dropped or reordered.

    Dates are parsed, carrier names mapped to codes, tails filled, and
    distance, clock time and cancellations drawn from the bands, each column
    from its own independent draw.
    """
    key = F.col(POSITION)
    year, month, day = split_date_text(F.col("FlightDate"))
    code = airline_code_for_name(F.col("Airline"))
    flag = cancelled_flag(key, seed)
    out = raw.select(
        *_carried(raw),
        year.alias("YEAR"), month.alias("MONTH"), day.alias("DAY"),
        code.alias("AIRLINE"),
        fill_tail_sentinels(F.col("Tail_Number"), code, key, seed).alias("TAIL_NUMBER"),
        F.col("Dep_Airport").alias("ORIGIN_AIRPORT"),
        F.col("Arr_Airport").alias("DESTINATION_AIRPORT"),
        distance_for_band(F.col("Distance_type"), key, seed).alias("DISTANCE"),
        truncate_to_int(F.col("Arr_Delay")).alias("ARRIVAL_DELAY"),
        truncate_to_int(F.col("Dep_Delay")).alias("DEPARTURE_DELAY"),
        clock_for_day_part(F.col("DepTime_label"), key, seed).alias("DEPARTURE_TIME"),
        flag.alias("CANCELLED"),
        cancellation_reason(flag, key, seed).alias("CANCELLATION_REASON"),
    )
    return _out(out, keep_position)


# ------------------------------------------------------------ per-year access

RAW_TABLES = {2015: "flights_2015", 2022: "flights_2022", 2023: "flights_2023"}


def canonical_flights(spark: SparkSession, path: str, year: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """A raw extract of ``year`` as canonical rows with ``Position``, by its layout."""
    if year == 2015:
        return clean_2015(read_raw_2015(spark, path), seed, keep_position=True)
    if year == 2022:
        return canonicalize_2022(read_with_position(spark, path), keep_position=True)
    if year == 2023:
        return clean_2023(read_raw_2023(spark, path), seed, keep_position=True)
    raise ValueError(f"no raw layout known for year {year}")


def write_cleaned(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Writes a cleaned extract in canonical order (or as given) and reads it back.

    ``fmt="csv"`` writes a headed CSV, as the original cleaners did; it is read
    back with the written columns' types.
    """
    columns = [c for c in df.columns if c != POSITION]
    out = df.select(*columns)
    if fmt == "csv":
        csv_sink(out, path)
        return (df.sparkSession.read.schema(out.schema).option("header", True).option("escape", '"')
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    parquet_sink(out, path)
    return df.sparkSession.read.parquet(path)


def _run_clean(spark: SparkSession, folder: str, year: int, label: str) -> DataFrame:
    path = source_path(folder, RAW_TABLES[year])
    cleaned = in_file_order(canonical_flights(spark, path, year))
    return write_cleaned(select_canonical(cleaned), f"{new_run_folder(spark, label)}/cleaned")


def run_clean_flights_2015(spark: SparkSession, folder: str) -> DataFrame:
    """Cleans ``flights_2015`` of ``folder``, writes the extract and returns it."""
    return _run_clean(spark, folder, 2015, "clean-2015")


def run_canonicalize_2022(spark: SparkSession, folder: str) -> DataFrame:
    """Canonicalizes ``flights_2022`` of ``folder``, writes the extract and returns it."""
    return _run_clean(spark, folder, 2022, "canonical-2022")


def run_clean_flights_2023(spark: SparkSession, folder: str) -> DataFrame:
    """Cleans ``flights_2023`` of ``folder``, writes the extract and returns it."""
    return _run_clean(spark, folder, 2023, "clean-2023")


def run_label_delays_2022(spark: SparkSession, folder: str) -> DataFrame:
    """Labels the delays of ``flights_2022`` of ``folder``, writes the export and returns it."""
    raw = spark.read.parquet(source_path(folder, "flights_2022"))
    return write_cleaned(label_delays_2022(raw), f"{new_run_folder(spark, 'labels-2022')}/labelled")


def run_invalid_time_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected 2022 departure times of ``folder`` with their file positions."""
    return invalid_time_report(read_with_position(spark, source_path(folder, "flights_2022"), ["Departure_Time"]))


def _raw_2023(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_2023(spark, source_path(folder, "flights_2023"))


def run_split_flight_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date parts of every 2023 flight of ``folder``."""
    return split_flight_date(_raw_2023(spark, folder))


def run_map_airline_name(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier codes of every 2023 flight of ``folder``."""
    return map_airline_name(_raw_2023(spark, folder))


def run_impute_tail_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Filled tail numbers of every 2023 flight of ``folder``."""
    return impute_tail_sentinels(_raw_2023(spark, folder))


def run_impute_distance_band(spark: SparkSession, folder: str) -> DataFrame:
    """Drawn distances of every 2023 flight of ``folder``."""
    return impute_distance_band(_raw_2023(spark, folder))


def run_impute_departure_time_band(spark: SparkSession, folder: str) -> DataFrame:
    """Drawn departure clock times of every 2023 flight of ``folder``."""
    return impute_departure_time_band(_raw_2023(spark, folder))


def run_impute_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    """Drawn cancellations of every 2023 flight of ``folder``."""
    return impute_cancellation(_raw_2023(spark, folder))


# Expected-result SQL for the deterministic cleaning outputs, in DuckDB's dialect,
# over the raw tables registered under their names (rows in file order).
SPLIT_FLIGHT_DATE_SQL = r"""
WITH r AS (SELECT row_number() OVER () - 1 AS Position, FlightDate FROM flights_2023),
p AS (
  SELECT Position, FlightDate,
         CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(FlightDate, '-', 1) AS INTEGER),
                                   CAST(split_part(FlightDate, '-', 2) AS INTEGER),
                                   CAST(split_part(FlightDate, '-', 3) AS INTEGER)) AS DATE) END AS d
  FROM r
)
SELECT Position, FlightDate, CAST(year(d) AS INTEGER) AS YEAR, CAST(month(d) AS INTEGER) AS MONTH,
       CAST(day(d) AS INTEGER) AS DAY
FROM p
"""

MAP_AIRLINE_NAME_SQL = (
    "SELECT row_number() OVER () - 1 AS Position, Airline AS CarrierName, CASE "
    + " ".join(f"WHEN Airline = '{name}' THEN '{code}'" for name, code in AIRLINE_NAME_CODES.items())
    + " END AS AIRLINE FROM flights_2023"
)

INVALID_TIME_REPORT_SQL = r"""
WITH r AS (SELECT row_number() OVER () - 1 AS Position, Departure_Time FROM flights_2022)
SELECT Position, Departure_Time AS Value
FROM r
WHERE Departure_Time IS NULL
   OR NOT regexp_full_match(Departure_Time, '[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})?')
"""

_DELAY_2022_SQL = r"""CASE WHEN regexp_full_match(regexp_replace({c}, '^\s+|\s+$', '', 'g'),
                    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          THEN TRY_CAST(trunc(TRY_CAST(regexp_replace({c}, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END"""

CANONICALIZE_2022_SQL = f"""
SELECT Year AS YEAR, Month AS MONTH, Day AS DAY, Airline AS AIRLINE, Tail_Number AS TAIL_NUMBER,
       Origin_Airport AS ORIGIN_AIRPORT, Destination_Airport AS DESTINATION_AIRPORT,
       CASE WHEN NOT isnan(Distance) THEN TRY_CAST(trunc(Distance) AS INTEGER) END AS DISTANCE,
       {_DELAY_2022_SQL.format(c="Arrival_Delay")} AS ARRIVAL_DELAY,
       {_DELAY_2022_SQL.format(c="Departure_Delay")} AS DEPARTURE_DELAY,
       Departure_Time AS DEPARTURE_TIME, Cancelled AS CANCELLED, Cancellation_Reason AS CANCELLATION_REASON
FROM flights_2022
"""
