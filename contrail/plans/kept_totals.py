"""Report totals kept for each source year, so that a reload costs one year's facts and not all.

Two tables hold sums and counts that all eight reports can be made from: one
by route, one by carrier and date.  Both are partitioned by ``SourceYear``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.plans.reports import REPORTS, fact_partials
from contrail.plans.warehouse import reload_beside
from contrail.session import new_run_folder
from contrail.sources.tables import create_table_if_absent, read_source

GRAINS = {"route": ["OriginAirportKey", "DestAirportKey"], "calendar": ["AirlineKey", "DateKey"]}
SUMS = ["rows", "arr_sum", "arr_n", "dep_sum", "dep_n", "dist_sum", "cancelled"]
# How many of a report's columns are keys; the others are its values.
KEY_COLUMNS = {
    "route_avg_arrival_delay": 4, "route_total_distance": 2, "route_cancellation_rate": 2,
    "airline_monthly_avg_delay": 3, "airline_monthly_flights": 3, "airline_monthly_cancellation_rate": 3,
    "dest_state_cancellation_rate": 1, "daily_cancellations": 1,
}


class KeptTotals:
    """The kept totals under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.schemas = {name: T.StructType([T.StructField(column, T.LongType()) for column in [*keys, *SUMS]] + [
            T.StructField("SourceYear", T.IntegerType())]) for name, keys in GRAINS.items()}
        for name, schema in self.schemas.items():
            create_table_if_absent(spark, f"{root}/{name}", schema, ["SourceYear"])

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(f"{self.root}/{name}")

    def years(self) -> list[int]:
        """The years that have totals."""
        return sorted(row[0] for row in self.read("route").select("SourceYear").distinct().collect())

    def _write(self, facts: DataFrame) -> None:
        for name, keys in GRAINS.items():
            totals = fact_partials(facts, ["SourceYear", *keys]).select(*self.schemas[name].fieldNames())
            totals.repartition("SourceYear").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "SourceYear").parquet(f"{self.root}/{name}")

    def add_missing(self, fact: DataFrame) -> None:
        """Totals for the years of ``fact`` that have none yet; other years' facts are filtered at the scan."""
        self._write(fact.where(~F.col("SourceYear").isin(self.years())))

    def replace(self, fact: DataFrame, year: int) -> None:
        """Puts the totals of ``year`` in ``fact`` in place of the old ones, also when the year has no facts left."""
        facts = fact.where(F.col("SourceYear") == year)
        if not facts.isEmpty():
            self._write(facts)
            return
        for name, schema in self.schemas.items():
            self.spark.createDataFrame([], T.StructType(schema.fields[:-1])).write.mode("overwrite").parquet(
                f"{self.root}/{name}/SourceYear={int(year)}")


def report_rows(totals: KeptTotals, dims: dict[str, DataFrame]) -> DataFrame:
    """All rows of the eight reports: ``Report``, up to four keys as text and two values."""
    frames = []
    for name, (report, inputs) in REPORTS.items():
        kept = totals.read("route" if "dim_airport" in inputs else "calendar")
        rows = report(*(kept if table == "fact_flight" else dims[table] for table in inputs))
        keys, values = rows.columns[:KEY_COLUMNS[name]], rows.columns[KEY_COLUMNS[name]:]
        frames.append(rows.select(
            F.lit(name).alias("Report"),
            *((F.col(keys[i]) if i < len(keys) else F.lit(None)).cast("string").alias(f"Key{i + 1}") for i in range(4)),
            *((F.col(values[i]) if i < len(values) else F.lit(None)).cast("double").alias(f"Value{i + 1}") for i in range(2))))
    return reduce(DataFrame.unionByName, frames)


def run_refresh_reports_after_reload(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Reloads ``year`` of the warehouse of ``folder`` and brings all reports up to date from kept totals."""
    run = new_run_folder(spark, f"refresh-{year}")
    totals = KeptTotals(spark, f"{run}/totals")
    totals.add_missing(read_source(spark, folder, "fact_flight"))
    warehouse = reload_beside(spark, folder, run, year)
    totals.replace(warehouse.read("fact_flight"), year)
    return report_rows(totals, warehouse.tables())
