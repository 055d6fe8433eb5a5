"""Knock-on delays between an aircraft's flights of one day."""

from __future__ import annotations

from conftest import duck, normalized

from contrail.plans import rotations


def test_inbound_is_the_latest_arrival_of_the_last_earlier_time(spark):
    # Made-up flights of one aircraft: two at 08:00, two at 10:00, one at 12:00, and a cancelled one between.
    nan = float("nan")
    flights = spark.createDataFrame(
        [("AA", "N1", 800, 0.0, 20.0, 0), ("AA", "N1", 800, 0.0, None, None), ("BB", "N1", 1000, 16.0, nan, 0),
         ("BB", "N1", 1000, 15.0, None, 0), ("AA", "N1", 1100, 0.0, 90.0, 1), ("AA", "N1", 1200, 99.0, 0.0, 0),
         ("AA", "0", 900, 0.0, 90.0, 0), ("AA", None, 900, 0.0, 90.0, 0)],
        "AIRLINE string, TAIL_NUMBER string, SCHEDULED_DEPARTURE int, DEPARTURE_DELAY double, ARRIVAL_DELAY double, "
        "CANCELLED int").selectExpr("*", "2015 as YEAR", "1 as MONTH", "2 as DAY")
    got = sorted(tuple(r) for r in rotations.knock_on_delays(flights).collect())
    assert got == [("AA", 1, 1, 0, 0, None), ("BB", 1, 2, 2, 1, 50.0)]


def test_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        got = rotations.run_knock_on_delays_2015(spark, folder).collect()
        assert normalized(got) == normalized(duck(folder).execute(rotations.KNOCK_ON_DELAYS_SQL).fetchall())
