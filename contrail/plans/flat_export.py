"""The warehouse as one wide flight table, for tools that can't join the star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.joins import broadcast_if_bounded
from contrail.session import new_run_folder
from contrail.sources.tables import source_warehouse

COLUMNS = [
    "FlightID", "DateKey", "Year", "Month", "Day", "AirlineCode", "Airline", "OriginCode", "Origin", "OriginCity",
    "OriginState", "DestCode", "Dest", "DestCity", "DestState", "Distance", "ArrivalDelay", "DepartureDelay",
    "CancelledFlag", "DepartureTime", "CancelReason", "SourceYear",
]
PARTITIONS = ["Year", "Month"]


def _describe(flights: DataFrame, dim: DataFrame, key: str, dim_key: str, names: dict[str, str]) -> DataFrame:
    """Adds a dimension's attributes under new names; a key without a row gives nulls, a repeated one its least row."""
    rows = dim.groupBy(F.col(dim_key).alias("_key")).agg(F.min(F.struct(*names)).alias("_row"))
    small = broadcast_if_bounded(rows.select("_key", *(F.col(f"_row.{old}").alias(new) for old, new in names.items())))
    return flights.join(small, F.col(key) == F.col("_key"), "left").drop("_key")


def flatten_flights(fact: DataFrame, dim_date: DataFrame, dim_airline: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """One row per fact row with the attributes of its date, carrier and airports."""
    out = _describe(fact, dim_date, "DateKey", "DateKey", {"Year": "Year", "Month": "Month", "Day": "Day"})
    out = _describe(out, dim_airline, "AirlineKey", "AirlineKey", {"IATA_CODE": "AirlineCode", "Airline": "Airline"})
    for role in ("Origin", "Dest"):
        out = _describe(out, dim_airport, f"{role}AirportKey", "AirportKey", {
            "IATA_CODE": f"{role}Code", "Airport": role, "City": f"{role}City", "State": f"{role}State"})
    return out.select(*COLUMNS)


def export_flat_flights(flights: DataFrame, path: str) -> DataFrame:
    """Writes flattened flights by year and month and returns the table as read back.

    Rows are gathered by month first, so that a month is a few large files;
    Spark splits months that are too large for one task.  Facts without a known
    date go to the partition of null.
    """
    flights.hint("rebalance", *PARTITIONS).write.partitionBy(*PARTITIONS).parquet(path)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in flights.schema])
    return flights.sparkSession.read.schema(schema).parquet(path).select(*COLUMNS)


def run_flat_flight_export(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse tables of ``folder`` as one wide table, written to a new run folder and read back."""
    tables = source_warehouse(spark, folder)
    flat = flatten_flights(*(tables[name] for name in ("fact_flight", "dim_date", "dim_airline", "dim_airport")))
    return export_flat_flights(flat, new_run_folder(spark, "flat-flights"))
