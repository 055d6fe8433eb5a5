"""Data-quality jobs over the warehouse and the code lookups.

Parquet tables carry no key constraints, so these jobs find what a
relational schema would have refused: repeated or null primary keys,
dangling foreign keys and flights loaded more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.quality import check_foreign_keys, check_unique_keys
from contrail.schemas import DIMENSION_BROADCAST_ROWS, FACT_FLIGHT_SCHEMA
from contrail.session import checkpoint_root
from contrail.sources.tables import read_source, table_scan_top

PRIMARY_KEYS = [
    ("dim_date", ["DateKey"]),
    ("dim_airline", ["AirlineKey"]),
    ("dim_airline", ["IATA_CODE"]),
    ("dim_airport", ["AirportKey"]),
    ("dim_airport", ["IATA_CODE"]),
    ("fact_flight", ["FlightID"]),
    ("airline_codes", ["SOURCE_YEAR", "IATA_CODE"]),
    ("airport_codes", ["SOURCE_YEAR", "IATA_CODE"]),
]


def duplicate_key_check(tables: dict[str, DataFrame], keys: list[tuple[str, list[str]]] = PRIMARY_KEYS) -> DataFrame:
    """Key values held by two or more rows or with a null part, per table and key.

    Columns: ``TableName, KeyColumns, KeyValue, Rows``.  Empty when every key holds.
    """
    parts = [check_unique_keys(tables[name].select(*cols), cols, name) for name, cols in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_key_check(fact: DataFrame, dim_date: DataFrame, dim_airline: DataFrame,
                     dim_airport: DataFrame) -> DataFrame:
    """Fact rows whose non-null foreign key matches no dimension key, one row per failing column.

    Columns: ``FlightID, KeyColumn, KeyValue``.
    """
    return check_foreign_keys(fact, "FlightID", {
        "DateKey": (dim_date, "DateKey"),
        "AirlineKey": (dim_airline, "AirlineKey"),
        "OriginAirportKey": (dim_airport, "AirportKey"),
        "DestAirportKey": (dim_airport, "AirportKey"),
    })


def _exact_groups(rows: DataFrame, value_columns: list[str]) -> DataFrame:
    groups = rows.groupBy(*value_columns).agg(
        F.min("FlightID").alias("FirstFlightID"), F.count(F.lit(1)).alias("Copies")
    )
    return groups.where(F.col("Copies") >= 2).select(
        "FirstFlightID", F.col("Copies").cast("long"), *value_columns
    )


def duplicate_fact_groups(fact: DataFrame, max_candidates: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Groups of fact rows equal in every column but ``FlightID`` (null equals null).

    One row per group of two or more, with the smallest ``FlightID`` and the
    number of copies.  Grouping the whole fact by its eleven value columns
    would shuffle nearly all of it, so a first pass groups only a 64-bit hash
    of each row's values (eight bytes per row, combined map-side) and keeps
    the hashes seen twice or more.  When those candidates are few enough to
    broadcast, only the rows carrying them are grouped exactly (a hash
    collision only adds a candidate; the exact grouping decides).  When they
    are too many, as after a whole year loaded twice, the whole fact is
    grouped exactly in one pass instead.  Either way a repeated row costs one
    partial row per task, so one huge group does not overload a task.
    """
    value_columns = [c for c in FACT_FLIGHT_SCHEMA.fieldNames() if c != "FlightID"]
    fingerprint = F.xxhash64(*[F.col(c) for c in value_columns])
    checkpoint_root(fact.sparkSession)
    candidates = (
        fact.select(fingerprint.alias("_fp")).groupBy("_fp").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2).select("_fp").checkpoint(eager=True)
    )
    if candidates.limit(max_candidates + 1).count() > max_candidates:
        return _exact_groups(fact, value_columns)
    suspects = fact.join(F.broadcast(candidates), fingerprint == F.col("_fp"), "left_semi")
    return _exact_groups(suspects, value_columns)


def fact_year_profile(fact: DataFrame) -> DataFrame:
    """Per ``SourceYear``: row count, id and date ranges, cancelled rows and nulls per measure.

    A check to run after a load or reload and before reporting: a year loaded
    once in one go holds one unbroken ``FlightID`` range (``ContiguousIds``),
    and a jump in a null count points at a bad extract.  One grouped pass; the
    group-by combines map-side, so each task sends one row per year.
    Columns: ``SourceYear, FactRows, FirstFlightID, LastFlightID, ContiguousIds,
    FirstDateKey, LastDateKey, CancelledFlights`` and one ``Null<column>`` count
    for each nullable measure.
    """
    nullable = ["DateKey", "Distance", "ArrivalDelay", "DepartureDelay", "DepartureTime", "CancelReason"]
    profile = fact.groupBy("SourceYear").agg(
        F.count(F.lit(1)).alias("FactRows"),
        F.min("FlightID").alias("FirstFlightID"),
        F.max("FlightID").alias("LastFlightID"),
        F.min("DateKey").alias("FirstDateKey"),
        F.max("DateKey").alias("LastDateKey"),
        F.count_if(F.coalesce(F.col("CancelledFlag"), F.lit(False))).alias("CancelledFlights"),
        *[F.count_if(F.col(c).isNull()).alias(f"Null{c}") for c in nullable],
    )
    span = F.col("LastFlightID") - F.col("FirstFlightID") + 1
    return profile.select(
        "SourceYear", F.col("FactRows").cast("long"), "FirstFlightID", "LastFlightID",
        F.coalesce(span == F.col("FactRows"), F.lit(False)).alias("ContiguousIds"),
        "FirstDateKey", "LastDateKey", F.col("CancelledFlights").cast("long"),
        *[F.col(f"Null{c}").cast("long") for c in nullable],
    )


def table_top_rows(df: DataFrame, n: int = 1000, key: str = "FlightID") -> DataFrame:
    """The ``n`` rows with the smallest ``key``, all columns as stored."""
    return table_scan_top(df, n, [key])


def run_duplicate_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key violations in the warehouse tables and lookups of ``folder``."""
    names = {name for name, _ in PRIMARY_KEYS}
    return duplicate_key_check({name: read_source(spark, folder, name) for name in names})


def run_orphan_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Dangling fact foreign keys in the warehouse of ``folder``."""
    return orphan_key_check(
        read_source(spark, folder, "fact_flight"), read_source(spark, folder, "dim_date"),
        read_source(spark, folder, "dim_airline"), read_source(spark, folder, "dim_airport"),
    )


def run_duplicate_fact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Flights loaded more than once into the fact of ``folder``."""
    return duplicate_fact_groups(read_source(spark, folder, "fact_flight"))


def run_fact_year_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-year profile of the fact of ``folder``."""
    return fact_year_profile(read_source(spark, folder, "fact_flight"))


def run_table_top_rows(spark: SparkSession, folder: str, n: int = 1000, table: str = "fact_flight") -> DataFrame:
    """The first ``n`` rows of a warehouse table of ``folder`` by its primary key."""
    return table_scan_top(read_source(spark, folder, table), n, next(key for name, key in PRIMARY_KEYS if name == table))


# Expected-result SQL for the checks, in DuckDB's dialect.
DUPLICATE_FACT_GROUPS_SQL = """
SELECT MIN(FlightID) AS FirstFlightID, COUNT(*) AS Copies, DateKey, AirlineKey, OriginAirportKey, DestAirportKey,
       Distance, ArrivalDelay, DepartureDelay, CancelledFlag, DepartureTime, CancelReason, SourceYear
FROM fact_flight
GROUP BY DateKey, AirlineKey, OriginAirportKey, DestAirportKey, Distance, ArrivalDelay, DepartureDelay,
         CancelledFlag, DepartureTime, CancelReason, SourceYear
HAVING COUNT(*) >= 2
"""

ORPHAN_KEY_CHECK_SQL = """
SELECT FlightID, 'DateKey' AS KeyColumn, DateKey AS KeyValue FROM fact_flight
WHERE DateKey IS NOT NULL AND DateKey NOT IN (SELECT DateKey FROM dim_date WHERE DateKey IS NOT NULL)
UNION ALL
SELECT FlightID, 'AirlineKey', AirlineKey FROM fact_flight
WHERE AirlineKey IS NOT NULL AND AirlineKey NOT IN (SELECT AirlineKey FROM dim_airline WHERE AirlineKey IS NOT NULL)
UNION ALL
SELECT FlightID, 'OriginAirportKey', OriginAirportKey FROM fact_flight
WHERE OriginAirportKey IS NOT NULL
  AND OriginAirportKey NOT IN (SELECT AirportKey FROM dim_airport WHERE AirportKey IS NOT NULL)
UNION ALL
SELECT FlightID, 'DestAirportKey', DestAirportKey FROM fact_flight
WHERE DestAirportKey IS NOT NULL
  AND DestAirportKey NOT IN (SELECT AirportKey FROM dim_airport WHERE AirportKey IS NOT NULL)
"""

TABLE_TOP_ROWS_SQL = """
SELECT * FROM fact_flight ORDER BY FlightID LIMIT 1000
"""

DUPLICATE_KEY_CHECK_SQL = """
WITH k AS (
  SELECT 'dim_date' AS TableName, 'DateKey' AS KeyColumns, COALESCE(CAST(DateKey AS VARCHAR), 'NULL') AS KeyValue,
         DateKey IS NULL AS HasNull FROM dim_date
  UNION ALL SELECT 'dim_airline', 'AirlineKey', COALESCE(CAST(AirlineKey AS VARCHAR), 'NULL'), AirlineKey IS NULL
  FROM dim_airline
  UNION ALL SELECT 'dim_airline', 'IATA_CODE', COALESCE(IATA_CODE, 'NULL'), IATA_CODE IS NULL FROM dim_airline
  UNION ALL SELECT 'dim_airport', 'AirportKey', COALESCE(CAST(AirportKey AS VARCHAR), 'NULL'), AirportKey IS NULL
  FROM dim_airport
  UNION ALL SELECT 'dim_airport', 'IATA_CODE', COALESCE(IATA_CODE, 'NULL'), IATA_CODE IS NULL FROM dim_airport
  UNION ALL SELECT 'fact_flight', 'FlightID', COALESCE(CAST(FlightID AS VARCHAR), 'NULL'), FlightID IS NULL
  FROM fact_flight
  UNION ALL SELECT 'airline_codes', 'SOURCE_YEAR,IATA_CODE',
         COALESCE(CAST(SOURCE_YEAR AS VARCHAR), 'NULL') || '|' || COALESCE(IATA_CODE, 'NULL'),
         SOURCE_YEAR IS NULL OR IATA_CODE IS NULL FROM airline_codes
  UNION ALL SELECT 'airport_codes', 'SOURCE_YEAR,IATA_CODE',
         COALESCE(CAST(SOURCE_YEAR AS VARCHAR), 'NULL') || '|' || COALESCE(IATA_CODE, 'NULL'),
         SOURCE_YEAR IS NULL OR IATA_CODE IS NULL FROM airport_codes
)
SELECT TableName, KeyColumns, KeyValue, COUNT(*) AS Rows
FROM k
GROUP BY TableName, KeyColumns, KeyValue
HAVING COUNT(*) >= 2 OR BOOL_OR(HasNull)
"""

FACT_YEAR_PROFILE_SQL = """
SELECT SourceYear, COUNT(*) AS FactRows, MIN(FlightID) AS FirstFlightID, MAX(FlightID) AS LastFlightID,
       COALESCE(MAX(FlightID) - MIN(FlightID) + 1 = COUNT(*), false) AS ContiguousIds,
       MIN(DateKey) AS FirstDateKey, MAX(DateKey) AS LastDateKey,
       COUNT(*) FILTER (WHERE CancelledFlag) AS CancelledFlights,
       COUNT(*) FILTER (WHERE DateKey IS NULL) AS NullDateKey,
       COUNT(*) FILTER (WHERE Distance IS NULL) AS NullDistance,
       COUNT(*) FILTER (WHERE ArrivalDelay IS NULL) AS NullArrivalDelay,
       COUNT(*) FILTER (WHERE DepartureDelay IS NULL) AS NullDepartureDelay,
       COUNT(*) FILTER (WHERE DepartureTime IS NULL) AS NullDepartureTime,
       COUNT(*) FILTER (WHERE CancelReason IS NULL) AS NullCancelReason
FROM fact_flight
GROUP BY SourceYear
"""
