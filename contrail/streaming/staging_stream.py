"""Continuous staging of 2022 extract files as they arrive.

Each arriving row is canonicalized, kept only when its carrier and both
airports are codes of the static 2022 lookups, and has non-``HH:MM:SS``
departure times nulled - the batch staging rules, applied per micro-batch.

Exactly-once: the file source records which files each batch read, and the
Parquet file sink commits each batch's files in its own log, both under the
checkpoint.  A restart resumes after the last committed batch, so no file is
skipped or read twice, and readers of the sink see committed files only.
No watermark is set: nothing is late and no row is dropped for its date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.clock import null_invalid_clock
from contrail.operators.joins import filter_known_references
from contrail.operators.quality import over_limit
from contrail.plans.cleaning import canonicalize_2022
from contrail.plans.staging import accepted_lookups
from contrail.schemas import FLIGHT_TEXT_LIMITS
from contrail.session import new_run_folder
from contrail.sources.tables import STREAMED_FLIGHTS, Staging, read_source, source_path
from contrail.streaming.sources import parquet_stream


def staged_2022_rows(stream: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """The staging rules over a stream of raw 2022 rows (canonical columns out)."""
    canonical = canonicalize_2022(stream)
    kept = filter_known_references(canonical, airlines, airports)
    return kept.withColumn("DEPARTURE_TIME", null_invalid_clock(F.col("DEPARTURE_TIME")))


def stream_stage_2022(spark: SparkSession, source: str, airline_codes: DataFrame, airport_codes: DataFrame,
                      sink: str, rejects: str, checkpoint: str, max_files_per_trigger: int | None = None,
                      year: int = 2022) -> DataFrame:
    """Stages every 2022 file that has arrived at ``source`` and returns the staged table.

    Flights over the text limits go to ``rejects``.  Runs until the files present at start are processed (``availableNow``),
    then stops; rerun it, with the same ``checkpoint``, when more arrive.
    """
    airlines, airports, _ = accepted_lookups(airline_codes, airport_codes, year)
    rows = staged_2022_rows(parquet_stream(spark, source, max_files_per_trigger), airlines, airports)
    long = F.coalesce(over_limit(FLIGHT_TEXT_LIMITS), F.lit(False))
    outputs = {
        sink: rows.where(~long).withColumn("CANCELLED", F.col("CANCELLED").cast("boolean")),
        rejects: rows.where(long),
    }
    for place, (path, output) in enumerate(outputs.items()):
        query = (
            output.writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint}/{place}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return spark.read.parquet(sink).withColumn("CANCELLED", F.col("CANCELLED").cast("int"))


def run_stream_stage_2022(spark: SparkSession, folder: str) -> DataFrame:
    """Streams ``flights_2022`` of ``folder`` into a fresh staging table and returns it."""
    run = new_run_folder(spark, "stream-stage-2022")
    staging = Staging(spark, run, 2022)
    return stream_stage_2022(
        spark, source_path(folder, "flights_2022"),
        read_source(spark, folder, "airline_codes"), read_source(spark, folder, "airport_codes"),
        sink=staging.path(STREAMED_FLIGHTS), rejects=staging.path("rejects_flight_stream"), checkpoint=f"{run}/checkpoint",
    )
