"""Joins against small lookup and dimension tables.

Dimension and lookup tables are bounded by the domain (carriers, airports,
calendar days), not by the number of flights.  Joins broadcast them only after
a row count proves the bound; a larger side is left to Spark's shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.schemas import DIMENSION_BROADCAST_ROWS


def broadcast_if_bounded(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS,
                         known_rows: int | None = None) -> DataFrame:
    """Marks ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  ``known_rows`` skips it when
    the caller already knows the size (for example one row per input file).
    """
    rows = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def filter_known_references(flights: DataFrame, airline_codes: DataFrame, airport_codes: DataFrame,
                            airline: str = "AIRLINE", origin: str = "ORIGIN_AIRPORT",
                            destination: str = "DESTINATION_AIRPORT",
                            code: str = "IATA_CODE") -> DataFrame:
    """Keeps flights whose carrier and both airports are known codes (exact match).

    Null codes drop.  Three semi joins against the distinct code sets.
    """
    airlines = broadcast_if_bounded(airline_codes.select(F.col(code).alias("_code")).distinct())
    airports = broadcast_if_bounded(airport_codes.select(F.col(code).alias("_code")).distinct())
    out = flights
    for column, codes in ((airline, airlines), (origin, airports), (destination, airports)):
        out = out.join(codes, out[column] == codes["_code"], "left_semi")
    return out


def flag_known_references(flights: DataFrame, airline_codes: DataFrame, airport_codes: DataFrame,
                          airline: str = "AIRLINE", origin: str = "ORIGIN_AIRPORT",
                          destination: str = "DESTINATION_AIRPORT",
                          code: str = "IATA_CODE") -> DataFrame:
    """Adds ``_known_airline``, ``_known_origin`` and ``_known_destination`` booleans."""
    airlines = broadcast_if_bounded(
        airline_codes.select(F.col(code).alias("_al_code")).distinct().withColumn("_known_airline", F.lit(True))
    )
    airports = broadcast_if_bounded(airport_codes.select(F.col(code).alias("_ap_code")).distinct())
    origins = airports.select(F.col("_ap_code").alias("_or_code"), F.lit(True).alias("_known_origin"))
    dests = airports.select(F.col("_ap_code").alias("_de_code"), F.lit(True).alias("_known_destination"))
    out = (
        flights.join(airlines, F.col(airline) == F.col("_al_code"), "left")
        .join(origins, F.col(origin) == F.col("_or_code"), "left")
        .join(dests, F.col(destination) == F.col("_de_code"), "left")
        .drop("_al_code", "_or_code", "_de_code")
    )
    return out.fillna(False, subset=["_known_airline", "_known_origin", "_known_destination"])


def lookup_key(df: DataFrame, dim: DataFrame, code_column: str, dim_code: str, dim_key: str,
               out_key: str) -> DataFrame:
    """Left-joins a dimension's surrogate key for ``code_column`` (null when unknown)."""
    small = broadcast_if_bounded(dim.select(F.col(dim_code).alias(f"_{out_key}_code"), F.col(dim_key).alias(out_key)))
    return df.join(small, F.col(code_column) == F.col(f"_{out_key}_code"), "left").drop(f"_{out_key}_code")


def all_true(*flags: Column) -> Column:
    """Conjunction of boolean columns, null counted as false."""
    out = F.lit(True)
    for f in flags:
        out = out & F.coalesce(f, F.lit(False))
    return out
