"""Staging: lookups, file-order numbering, rejects and the rejection summary."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pyspark.sql import functions as F

from conftest import duck, normalized
from contrail.plans import staging as S
from contrail.plans.cleaning import canonical_flights
from contrail.schemas import CANONICAL_SCHEMA, STAGED_FLIGHT_SCHEMA
from contrail.sources.files import POSITION
from contrail.sources.tables import Staging, read_source, source_path


def lookups(spark):
    # Made-up lookup rows for one year.
    airlines = spark.createDataFrame([(2015, "AA", "Alpha"), (2015, "B6", "Blue"), (2015, "X" * 11, "Long")],
                                     "SOURCE_YEAR int, IATA_CODE string, AIRLINE string")
    airports = spark.createDataFrame(
        [(2015, "ORD", "O", "C", "S"), (2015, "JFK", "J", None, "S"), (2015, "BAD", "N" * 101, "C", "S")],
        "SOURCE_YEAR int, IATA_CODE string, AIRPORT string, CITY string, STATE string")
    return airlines, airports


def flights(spark, rows):
    schema = "Position long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CANONICAL_SCHEMA.fields)
    return spark.createDataFrame(rows, schema)


def flight(pos, airline="AA", origin="ORD", dest="JFK", time="08:05:00", tail="N1", reason="No Cancellation"):
    return (pos, 2015, 1, 5, airline, tail, origin, dest, 100, 1, 2, time, 0, reason)


def test_stage_flights_rules(spark, scratch):
    airlines, airports = lookups(spark)
    rows = [flight(0), flight(1, airline="ZZ"), flight(2, dest="BAD"), flight(3, time="8:05:00"),
            flight(4, tail="T" * 21), flight(5, airline=None), flight(6), flight(7, reason="R" * 51), flight(8)]
    staging = Staging(spark, scratch, 2015)
    out = S.load_staging_year(flights(spark, rows), airlines, airports, 2015, staging)
    got = sorted((r["FLIGHT_ID"], r["DEPARTURE_TIME"]) for r in out.collect())
    assert got == [(1, "08:05:00"), (2, None), (3, "08:05:00"), (4, "08:05:00")]
    assert out.schema == STAGED_FLIGHT_SCHEMA
    assert spark.read.parquet(staging.path("rejects_flight")).count() == 2
    assert spark.read.parquet(staging.path("rejects_lookup")).count() == 2


def test_excluded_range_counts_unfiltered_positions(spark, scratch):
    airlines, airports = lookups(spark)
    rows = [flight(0), flight(1, airline="ZZ"), flight(2), flight(3), flight(4), flight(5)]
    staged, _ = S.stage_flights(flights(spark, rows), airlines.drop("SOURCE_YEAR"), airports.drop("SOURCE_YEAR"),
                                exclude=(2, 4))
    kept = sorted(r["FLIGHT_ID"] for r in staged.collect())
    assert kept == [1, 2, 3]
    capped, _ = S.stage_flights(flights(spark, rows), airlines.drop("SOURCE_YEAR"), airports.drop("SOURCE_YEAR"),
                                row_limit=3)
    assert capped.count() == 2


def test_duplicate_code_aborts(spark, scratch):
    airlines, airports = lookups(spark)
    twice = airlines.unionByName(spark.createDataFrame([(2015, "AA", "Other")], airlines.schema))
    with pytest.raises(S.DuplicateCodeError):
        S.stage_code_lookups(twice, airports, 2015, Staging(spark, scratch, 2015))
    case_differs = airlines.unionByName(spark.createDataFrame([(2015, "aa", "Other")], airlines.schema))
    assert S.stage_code_lookups(case_differs, airports, 2015).where("Kind = 'airline'").count() == 3


def test_missing_columns_are_listed(spark, scratch):
    airlines, airports = lookups(spark)
    df = flights(spark, [flight(0)]).drop("DISTANCE", "CANCELLED")
    with pytest.raises(ValueError, match="DISTANCE.*CANCELLED"):
        S.load_staging_year(df, airlines, airports, 2015, Staging(spark, scratch, 2015))


def test_flight_ids_follow_file_order(spark, sf001, scratch):
    out = S.stage_year_from_folder(spark, sf001, 2022, scratch)
    canon = canonical_flights(spark, source_path(sf001, "flights_2022"), 2022)
    ids = [r["FLIGHT_ID"] for r in out.orderBy("FLIGHT_ID").collect()]
    assert ids == list(range(1, len(ids) + 1))
    airlines, airports, _ = S.accepted_lookups(read_source(spark, sf001, "airline_codes"),
                                               read_source(spark, sf001, "airport_codes"), 2022)
    kept = S.known_flights(canon, airlines, airports)
    from contrail.operators.quality import split_by_limits
    from contrail.schemas import FLIGHT_TEXT_LIMITS
    good, _ = split_by_limits(kept, FLIGHT_TEXT_LIMITS)
    positions = sorted(r[POSITION] for r in good.select(POSITION).collect())
    by_id = {r["FLIGHT_ID"]: r for r in out.collect()}
    canon_rows = {r[POSITION]: r for r in canon.collect()}
    for i, pos in enumerate(positions, start=1):
        assert by_id[i]["TAIL_NUMBER"] == canon_rows[pos]["TAIL_NUMBER"]
        assert by_id[i]["DAY"] == canon_rows[pos]["DAY"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rejection_summary_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = [tuple(r) for r in S.run_staging_rejection_summary(spark, path).collect()]
    assert normalized(got) == normalized(duck(path).execute(S.STAGING_REJECTION_SUMMARY_SQL).fetchall())
    by = {(r[0], r[1]): r[2] for r in got}
    for year in (2015, 2022, 2023):
        assert by[(year, "staged")] <= by[(year, "read")]


def test_summary_staged_equals_load(spark, sf0001, scratch):
    summary = {(r[0], r[1]): r[2] for r in S.run_staging_rejection_summary(spark, sf0001).collect()}
    staged = S.stage_year_from_folder(spark, sf0001, 2015, scratch).count()
    assert staged == summary[(2015, "staged")]


def test_staging_from_cleaned_csv_text(spark, scratch):
    # Made-up cleaned CSV rows, read back as text: "12.0" converts, "x" does not.
    airlines, airports = lookups(spark)
    text = flights(spark, [flight(0), flight(1), flight(2)]).select(
        [F.col(c).cast("string").alias(c) for c in ["Position"] + [f.name for f in CANONICAL_SCHEMA.fields]])
    text = text.withColumn("DISTANCE", F.when(F.col("Position") == 1, F.lit("12.0"))
                           .when(F.col("Position") == 2, F.lit("x")).otherwise(F.col("DISTANCE")))
    text = text.withColumn("Position", F.col("Position").cast("long"))
    staged, rejects = S.stage_flights(text, airlines.drop("SOURCE_YEAR"), airports.drop("SOURCE_YEAR"))
    got = sorted((r["FLIGHT_ID"], r["DISTANCE"]) for r in staged.collect())
    assert got == [(1, 100), (2, 12)]
    assert [r["OverLimit"] for r in rejects.collect()] == ["DISTANCE"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rejects_report_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = [tuple(r) for r in S.run_staging_rejects_report(spark, path).collect()]
    assert normalized(got) == normalized(duck(path).execute(S.STAGING_REJECTS_REPORT_SQL).fetchall())


def test_rejects_report_on_rows_built_here(spark):
    # Made-up flights: over-long values on known and unknown codes, one null carrier.
    airlines, airports = lookups(spark)
    rows = [flight(0), flight(1, tail="T" * 21), flight(2, airline="ZZ", tail="T" * 21),
            flight(3, reason="R" * 51, tail="T" * 21), flight(4, airline=None, reason="R" * 51),
            flight(5, dest="BAD", tail="T" * 21), flight(6, tail="T" * 20)]
    got = sorted(S.staging_rejects(flights(spark, rows), airlines, airports, 2015).collect(),
                 key=lambda r: (r["Kind"], r["Position"] if r["Position"] is not None else -1, r["Code"]))
    assert [tuple(r) for r in got] == [
        (2015, "airline", None, "X" * 11, "IATA_CODE"),
        (2015, "airport", None, "BAD", "AIRPORT"),
        (2015, "flight", 1, "AA", "TAIL_NUMBER"),
        (2015, "flight", 3, "AA", "TAIL_NUMBER,CANCELLATION_REASON"),
    ]


def test_rejects_report_agrees_with_summary(spark, sf0001):
    rejects = S.run_staging_rejects_report(spark, sf0001).where("Kind = 'flight'").groupBy("Year").count().collect()
    summary = {(r[0], r[1]): r[2] for r in S.run_staging_rejection_summary(spark, sf0001).collect()}
    counts = {r[0]: r[1] for r in rejects}
    for year in (2015, 2022, 2023):
        assert counts.get(year, 0) == summary[(year, "type_reject")]


def test_interrupted_staging_can_run_again(spark, scratch, monkeypatch):
    airlines, airports = lookups(spark)
    rows = flights(spark, [flight(0), flight(1), flight(2, tail="T" * 21)])
    staging = Staging(spark, scratch, 2015)

    def stop(*args):
        raise OSError("made up for the test")

    for step in ("append", "mark_complete"):
        with monkeypatch.context() as broken:
            broken.setattr(Staging, step, stop)
            with pytest.raises(OSError):
                S.load_staging_year(rows, airlines, airports, 2015, staging)
    assert S.load_staging_year(rows, airlines, airports, 2015, staging).count() == 2
    assert [staging.read(table).count() for table in ("airline", "airport", "flight")] == [2, 2, 2]
    assert [spark.read.parquet(staging.path(f"rejects_{kind}")).count() for kind in ("flight", "lookup")] == [1, 2]


def test_flights_are_cleaned_once(spark, scratch):
    airlines, airports = lookups(spark)
    cleaned = spark.sparkContext.accumulator(0)

    def clean(tail):
        cleaned.add(1)
        return tail

    rows = flights(spark, [flight(i, tail="T" * 21 if i == 4 else "N1") for i in range(9)])
    rows = rows.withColumn("TAIL_NUMBER", F.udf(clean, "string")("TAIL_NUMBER"))
    assert S.load_staging_year(rows, airlines, airports, 2015, Staging(spark, scratch, 2015)).count() == 8
    assert cleaned.value == 9
