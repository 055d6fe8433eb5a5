"""Moving warehouse tables to and from a relational database over JDBC.

Writes go out in parallel, one connection per task, with rows sent in
batches of ``batch_size``.  Reads are split into ranges of a numeric column
so that many tasks fetch in parallel instead of one connection pulling the
whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BATCH_SIZE = 50_000


def write_table(df: DataFrame, url: str, table: str, batch_size: int = DEFAULT_BATCH_SIZE,
                properties: dict[str, str] | None = None, mode: str = "overwrite",
                num_partitions: int | None = None) -> None:
    """Writes ``df`` to ``table``, replacing its rows by default (the table is truncated, not dropped)."""
    out = df.repartition(num_partitions) if num_partitions else df
    writer = (
        out.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", int(batch_size))
        .option("truncate", "true")
        .mode(mode)
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               num_partitions: int = 8, fetch_size: int = 10_000) -> DataFrame:
    """Reads ``table``; with ``partition_column`` and bounds, in ``num_partitions`` parallel ranges."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", int(fetch_size))
    )
    if partition_column is not None and lower is not None and upper is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", int(lower))
            .option("upperBound", int(upper) + 1)
            .option("numPartitions", int(num_partitions))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def export_warehouse(tables: dict[str, DataFrame], url: str, batch_size: int = DEFAULT_BATCH_SIZE,
                     properties: dict[str, str] | None = None, num_partitions: int = 8) -> DataFrame:
    """Copies the four warehouse tables to the database and reads the fact back.

    Tables keep their names and columns.  The fact is read back in parallel
    ranges of ``FlightID`` and cast to the warehouse types.
    """
    for name in ("dim_date", "dim_airline", "dim_airport", "fact_flight"):
        write_table(tables[name], url, name, batch_size, properties)
    fact = tables["fact_flight"]
    low, high = fact.agg(F.min("FlightID"), F.max("FlightID")).first()
    spark = fact.sparkSession
    back = read_table(spark, url, "fact_flight", properties, "FlightID", low, high, num_partitions) \
        if low is not None else read_table(spark, url, "fact_flight", properties)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fact.schema.fields])
