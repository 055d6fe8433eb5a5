"""Removal of flights that were loaded twice, for years that can't be reloaded.

A flown flight with a departure time is told apart from others by its values, so
equal rows are copies.  Cancelled flights and flights without a departure time
hold too little for that: equal ones are listed, never removed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schemas import FACT_FLIGHT_SCHEMA
from contrail.session import new_run_folder
from contrail.sources.tables import read_source

KEPT, REMOVED, UNDECIDED = "kept", "removed", "undecided"


class RepairedFacts(NamedTuple):
    """The repaired fact table, the rows taken out, and equal rows that stayed because they can't be told apart."""

    facts: DataFrame
    removed: DataFrame
    undecided: DataFrame


def mark_repeated_loads(fact: DataFrame) -> DataFrame:
    """Fact rows with an ``Outcome``: ``kept``, ``removed`` or ``undecided``.

    Rows are compared by every column but ``FlightID``, nulls as equal.  A hash of the
    values leads the sort, so that few rows are compared column by column.
    """
    values = [F.col(name) for name in FACT_FLIGHT_SCHEMA.fieldNames() if name != "FlightID"]
    equal = Window.partitionBy(F.xxhash64(*values), *values)
    tellable = F.coalesce(~F.col("CancelledFlag"), F.lit(False)) & F.col("DepartureTime").isNotNull()
    # Only the first and the second row of a group matter, so no group is held in memory to count it.
    place, another = F.row_number().over(equal.orderBy("FlightID")), F.lead(F.lit(1)).over(equal.orderBy("FlightID"))
    return fact.select(*FACT_FLIGHT_SCHEMA.fieldNames(), place.alias("_place"), another.alias("_next")).select(
        *FACT_FLIGHT_SCHEMA.fieldNames(),
        F.when(tellable & (F.col("_place") > 1), REMOVED)
        .when(~tellable & ((F.col("_place") > 1) | F.col("_next").isNotNull()), UNDECIDED).otherwise(KEPT).alias("Outcome"))


def repair_repeated_loads(fact: DataFrame, path: str) -> RepairedFacts:
    """Writes the marked rows to ``path``, one folder an outcome, and returns them as three tables."""
    mark_repeated_loads(fact).write.partitionBy("Outcome").parquet(path)
    columns = FACT_FLIGHT_SCHEMA.fieldNames()
    schema = T.StructType([*FACT_FLIGHT_SCHEMA.fields, T.StructField("Outcome", T.StringType())])
    marked = fact.sparkSession.read.schema(schema).parquet(path)
    return RepairedFacts(marked.where(F.col("Outcome") != REMOVED).select(*columns),
                         marked.where(F.col("Outcome") == REMOVED).select(*columns),
                         marked.where(F.col("Outcome") == UNDECIDED).select(*columns))


def run_repair_repeated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table of ``folder`` without flights that were loaded twice."""
    return repair_repeated_loads(read_source(spark, folder, "fact_flight"), f"{new_run_folder(spark, 'repair')}/facts").facts


_VALUES = ", ".join(name for name in FACT_FLIGHT_SCHEMA.fieldNames() if name != "FlightID")

# Expected-result SQL, in DuckDB's dialect.
REPAIR_REPEATED_LOADS_SQL = f"""
SELECT FlightID, {_VALUES} FROM fact_flight WHERE CancelledFlag OR DepartureTime IS NULL
UNION ALL
SELECT min(FlightID), {_VALUES} FROM fact_flight WHERE NOT CancelledFlag AND DepartureTime IS NOT NULL GROUP BY {_VALUES}
"""
