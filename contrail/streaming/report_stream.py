"""A live flights-per-airline-and-month report over a stream of fact files.

Fact rows stream in and join the static carrier and date dimensions; a
stateful count per (Airline, Year, Month) is kept in Spark's checkpointed
state store.  The state is bounded by the domain (carriers x months), so the
complete result is rewritten on every micro-batch into its own ``epoch``
partition of the sink; rewriting an epoch after a restart is idempotent, and
the newest epoch is the current report.  No watermark is set, so late rows
for earlier months are counted in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.joins import broadcast_if_bounded
from contrail.session import new_run_folder
from contrail.sources.tables import read_source, source_path
from contrail.streaming.sources import parquet_stream

EPOCH = "epoch"


def monthly_flight_counts(stream: DataFrame, dim_airline: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Running ``TotalFlights`` per airline name, year and month of a fact stream."""
    airlines = broadcast_if_bounded(dim_airline.select("AirlineKey", "Airline"))
    dates = broadcast_if_bounded(dim_date.select("DateKey", "Year", "Month"))
    joined = stream.select("AirlineKey", "DateKey").join(airlines, "AirlineKey").join(dates, "DateKey")
    return joined.groupBy("Airline", "Year", "Month").agg(F.count(F.lit(1)).cast("long").alias("TotalFlights"))


def latest_report(spark: SparkSession, sink: str) -> DataFrame:
    """The newest complete snapshot in the sink."""
    snapshots = spark.read.parquet(sink)
    newest = snapshots.agg(F.max(EPOCH)).first()[0]
    return snapshots.where(F.col(EPOCH) == newest).drop(EPOCH)


def stream_airline_monthly_flights(spark: SparkSession, source: str, dim_airline: DataFrame, dim_date: DataFrame,
                                   sink: str, checkpoint: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Brings the report up to date with the fact files at ``source``; returns it.

    Runs until the files present at start are processed, then stops; rerun
    with the same ``checkpoint`` as more files arrive.
    """
    counts = monthly_flight_counts(parquet_stream(spark, source, max_files_per_trigger), dim_airline, dim_date)

    def write_snapshot(batch: DataFrame, epoch_id: int) -> None:
        (
            batch.withColumn(EPOCH, F.lit(int(epoch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(EPOCH)
            .parquet(sink)
        )

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_report(spark, sink)


def run_stream_airline_monthly_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Streams ``fact_flight`` of ``folder`` through the live report and returns it."""
    run = new_run_folder(spark, "stream-monthly-flights")
    return stream_airline_monthly_flights(
        spark, source_path(folder, "fact_flight"),
        read_source(spark, folder, "dim_airline"), read_source(spark, folder, "dim_date"),
        sink=f"{run}/report", checkpoint=f"{run}/checkpoint",
    )
