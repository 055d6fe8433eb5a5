"""Table layouts: a folder of source tables, staging per year, and the warehouse.

Tables are Parquet datasets at fixed paths and are always read with their
declared schema, so an empty or freshly created table reads back correctly.
The fact table is partitioned by ``SourceYear``, the year whose load wrote it,
so a year can be replaced without touching the others.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schemas import (
    FACT_FLIGHT_SCHEMA,
    STAGED_AIRLINE_SCHEMA,
    STAGED_AIRPORT_SCHEMA,
    STAGED_FLIGHT_SCHEMA,
    WAREHOUSE_SCHEMAS,
)
from contrail.sources.files import POSITION, with_file_position

log = logging.getLogger(__name__)

WAREHOUSE_TABLES = ("dim_date", "dim_airline", "dim_airport", "fact_flight")
FACT_PARTITION = "SourceYear"
STREAMED_FLIGHTS = "flight_stream"
FIRST_STREAMED_ID = 1 << 40


def source_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Reads ``<folder>/<name>.parquet``, optionally only some columns."""
    df = spark.read.parquet(source_path(folder, name))
    return df.select(*columns) if columns else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the calling job itself wrote in this run; never use it on a path from elsewhere."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def create_table_if_absent(spark: SparkSession, path: str, schema: T.StructType,
                           partition_by: list[str] | None = None) -> bool:
    """Creates an empty Parquet table with ``schema`` unless ``path`` exists.

    Returns whether it created the table.
    """
    if path_exists(spark, path):
        return False
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a table with its declared schema (partition columns included)."""
    return spark.read.schema(schema).parquet(path)


def table_scan_top(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The ``n`` rows with the smallest ``order_by`` values, in that order.

    Spark plans this as a per-task top-n followed by one merge of n rows per
    task, so the table is never sorted as a whole.
    """
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)


class Staging:
    """Staging tables of one year: ``airline``, ``airport``, ``flight`` and rejects."""

    def __init__(self, spark: SparkSession, root: str, year: int):
        self.spark = spark
        self.year = int(year)
        self.root = f"{root.rstrip('/')}/flight_data_{self.year}"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def create_tables(self) -> list[str]:
        """Creates the year's staging tables if absent; returns their column lists."""
        specs = {
            "airline": STAGED_AIRLINE_SCHEMA,
            "airport": STAGED_AIRPORT_SCHEMA,
            "flight": STAGED_FLIGHT_SCHEMA,
        }
        for table, schema in specs.items():
            create_table_if_absent(self.spark, self.path(table), schema)
        return [f"{t}({', '.join(s.fieldNames())})" for t, s in specs.items()]

    def read(self, table: str) -> DataFrame:
        """A staging table; flights are those of all loads, then those that streamed in."""
        if table == "flight":
            return self.read_loaded().unionByName(self.read_streamed())
        schema = {"airline": STAGED_AIRLINE_SCHEMA, "airport": STAGED_AIRPORT_SCHEMA}[table]
        return read_table(self.spark, self.path(table), schema)

    def read_loaded(self) -> DataFrame:
        """Flights staged by loads."""
        return read_table(self.spark, self.path("flight"), STAGED_FLIGHT_SCHEMA)

    def read_streamed(self) -> DataFrame:
        """Flights staged by the stream, numbered in file order above all loaded ones.

        They have a folder of their own: readers of a stream's folder see only what its log names.
        """
        path = self.path(STREAMED_FLIGHTS)
        if not path_exists(self.spark, f"{path}/_spark_metadata"):
            return self.spark.createDataFrame([], STAGED_FLIGHT_SCHEMA)
        numbered = with_file_position(self.spark.read.parquet(path))
        return numbered.withColumn("FLIGHT_ID", F.col(POSITION) + FIRST_STREAMED_ID).select(*STAGED_FLIGHT_SCHEMA.fieldNames())

    def append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(table))

    def write_rejects(self, table: str, df: DataFrame) -> None:
        """Appends rejected rows; an interrupted first run's are not repeated."""
        path = self.path(f"rejects_{table}")
        if self.is_complete() or not path_exists(self.spark, f"{path}/_SUCCESS"):
            df.write.mode("append").parquet(path)

    def mark_complete(self) -> None:
        """Records that a staging run has written all its tables."""
        self.spark.range(1).write.mode("append").parquet(self.path("complete"))

    def is_complete(self) -> bool:
        """Whether a staging run has finished; tables of a failed run alone do not count."""
        return path_exists(self.spark, self.path("complete"))


class Warehouse:
    """The star warehouse: ``dim_date``, ``dim_airline``, ``dim_airport``, ``fact_flight``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def create_tables(self) -> list[str]:
        """Creates any absent warehouse table; the fact is partitioned by ``SourceYear``."""
        for table in WAREHOUSE_TABLES:
            create_table_if_absent(
                self.spark, self.path(table), WAREHOUSE_SCHEMAS[table],
                [FACT_PARTITION] if table == "fact_flight" else None,
            )
        return [f"{t}({', '.join(WAREHOUSE_SCHEMAS[t].fieldNames())})" for t in WAREHOUSE_TABLES]

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.path(table), WAREHOUSE_SCHEMAS[table])

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.read(t) for t in WAREHOUSE_TABLES}

    def append(self, table: str, df: DataFrame) -> None:
        """Appends rows in the table's column order."""
        out = df.select(*WAREHOUSE_SCHEMAS[table].fieldNames())
        writer = out.write.mode("append")
        if table == "fact_flight":
            writer = writer.partitionBy(FACT_PARTITION)
        writer.parquet(self.path(table))

    def replace_fact_year(self, facts: DataFrame, year: int) -> None:
        """Replaces the fact partition of ``year`` with ``facts``; other years stay.

        Spark's dynamic partition overwrite stages the new files and swaps only
        the partitions it writes.
        """
        out = facts.select(*FACT_FLIGHT_SCHEMA.fieldNames()).where(F.col(FACT_PARTITION) == year)
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(FACT_PARTITION)
            .parquet(self.path("fact_flight"))
        )

    def clear_fact_year(self, year: int) -> None:
        """Leaves the fact partition of ``year`` empty (a replace with no rows)."""
        partition = f"{self.path('fact_flight')}/{FACT_PARTITION}={int(year)}"
        if path_exists(self.spark, partition):
            schema = T.StructType([f for f in FACT_FLIGHT_SCHEMA.fields if f.name != FACT_PARTITION])
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(partition)

    def copy_from(self, tables: dict[str, DataFrame]) -> None:
        """Fills an empty warehouse from existing tables (for example an export).

        Facts keep their ``SourceYear`` partitions; rows are copied as they are.
        """
        self.create_tables()
        for table in WAREHOUSE_TABLES:
            self.append(table, tables[table])


def source_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four warehouse tables of a folder of ``<name>.parquet`` tables."""
    return {t: read_source(spark, folder, t) for t in WAREHOUSE_TABLES}
