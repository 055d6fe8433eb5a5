"""Streaming jobs: same rows as batch, exactly once across stops and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import normalized
from contrail.functions.clock import null_invalid_clock
from contrail.operators.joins import filter_known_references
from contrail.operators.quality import split_by_limits
from contrail.plans import reports
from contrail.schemas import FLIGHT_TEXT_LIMITS
from contrail.streaming.report_stream import stream_airline_monthly_flights
from contrail.streaming.staging_stream import stream_stage_2022
from contrail.plans.cleaning import canonicalize_2022
from contrail.plans.staging import accepted_lookups, stage_year_from_folder
from contrail.sources.tables import STREAMED_FLIGHTS, Staging, read_source, source_path


def split_into_files(spark, df, folder, parts):
    df.repartition(parts).write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_staging_stream_restarts_exactly_once(spark, sf0001, scratch):
    raw = spark.read.parquet(source_path(sf0001, "flights_2022"))
    staged_dir = os.path.join(scratch, "parts")
    files = split_into_files(spark, raw, staged_dir, 4)
    arriving = os.path.join(scratch, "arriving")
    os.makedirs(arriving)
    codes = read_source(spark, sf0001, "airline_codes"), read_source(spark, sf0001, "airport_codes")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    rejects = os.path.join(scratch, "rejects")
    for i, name in enumerate(files):
        os.link(os.path.join(staged_dir, name), os.path.join(arriving, name))
        out = stream_stage_2022(spark, arriving, *codes, sink=sink, rejects=rejects, checkpoint=ckpt, max_files_per_trigger=1)
        if i == 1:
            out = stream_stage_2022(spark, arriving, *codes, sink=sink, rejects=rejects, checkpoint=ckpt)
    airlines, airports, _ = accepted_lookups(*codes, 2022)
    batch = filter_known_references(canonicalize_2022(raw), airlines, airports).withColumn(
        "DEPARTURE_TIME", null_invalid_clock(F.col("DEPARTURE_TIME")))
    good, bad = split_by_limits(batch, FLIGHT_TEXT_LIMITS)
    assert normalized(out.collect()) == normalized(good.select(out.columns).collect())
    assert spark.read.parquet(rejects).count() == bad.count()


def test_monthly_report_stream_equals_batch(spark, sf0001, scratch):
    fact = spark.read.parquet(source_path(sf0001, "fact_flight"))
    parts = os.path.join(scratch, "fact_parts")
    files = split_into_files(spark, fact, parts, 3)
    arriving = os.path.join(scratch, "fact_arriving")
    os.makedirs(arriving)
    dims = read_source(spark, sf0001, "dim_airline"), read_source(spark, sf0001, "dim_date")
    sink, ckpt = os.path.join(scratch, "report"), os.path.join(scratch, "ckpt")
    for name in files:
        os.link(os.path.join(parts, name), os.path.join(arriving, name))
        out = stream_airline_monthly_flights(spark, arriving, *dims, sink=sink, checkpoint=ckpt)
    out = stream_airline_monthly_flights(spark, arriving, *dims, sink=sink, checkpoint=ckpt)
    batch = reports.airline_monthly_flights(fact, *dims)
    assert normalized(out.collect()) == normalized(batch.collect())


def test_readers_see_streamed_and_loaded_flights(spark, sf0001, scratch):
    staging = Staging(spark, scratch, 2022)
    codes = read_source(spark, sf0001, "airline_codes"), read_source(spark, sf0001, "airport_codes")
    streamed = stream_stage_2022(spark, source_path(sf0001, "flights_2022"), *codes, sink=staging.path(STREAMED_FLIGHTS),
                                 rejects=os.path.join(scratch, "rejects"), checkpoint=os.path.join(scratch, "checkpoint")).count()
    loaded = stage_year_from_folder(spark, sf0001, 2022, scratch).count()
    ids = [row[0] for row in staging.read("flight").select("FLIGHT_ID").collect()]
    assert len(ids) == len(set(ids)) == streamed + loaded and None not in ids
