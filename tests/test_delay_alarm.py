"""Delay alarms against a count by hand, whatever the order and the number of restarts."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest

from contrail.schemas import FACT_FLIGHT_SCHEMA
from contrail.streaming.delay_alarm import AlarmStates, stream_delay_alarms


def flight(number, airport, date, time, delay=20, cancelled=False):
    """A flight made up for the test."""
    return number, date, 1, airport, 2, 300, 0, delay, cancelled, time, None, 2020


def expected(rows):
    flights: dict = {}
    for row in rows:
        try:
            at = datetime.strptime(f"{row[1]:08d} {row[9]}", "%Y%m%d %H:%M:%S.%f")
        except ValueError:
            continue
        if len(row[9]) == 12 and not row[8] and row[7] is not None:
            flights.setdefault(row[3], []).append((at, row[1], row[9], row[7] > 15))
    out = []
    for airport, left in flights.items():
        last = max(left)
        late = [f[3] for f in left if f[0] > last[0] - timedelta(days=1)]
        out.append((airport, last[1], last[2], len(late), sum(late), 2 * sum(late) > len(late)))
    return sorted(out)


def made_up_flights():
    draw = random.Random(3)
    rows = [flight(i, draw.choice([1, 1, 1, 2, 3]), draw.choice([20200228, 20200229, 20200301]),
                   f"{draw.randrange(24):02d}:{draw.choice([0, 30]):02d}:00.000", draw.choice([15, 16, 40, -3, None]), draw.random() < 0.1)
            for i in range(300)]
    odd = [(4, 20200101, "10:00:00.001"), (4, 20200102, "10:00:00.001"), (4, 20200101, "10:00:00.002"), (5, 20200230, "10:00:00.000"),
           (6, 20200101, "24:00:00.000"), (6, 20200101, "10:00:00"), (6, 0, "10:00:00.000"), (6, 202001011, "10:00:00.000"), (7, 20201231, "23:59:59.999")]
    return rows + rows[:20] + [flight(1000 + i, *row) for i, row in enumerate(odd)] + [flight(2000, 8, 20200101, None)]


@pytest.mark.parametrize("seed", [0, 1])
def test_order_and_restarts_change_nothing(spark, scratch, seed):
    rows = made_up_flights()
    random.Random(seed).shuffle(rows)
    parts, arriving, states = (os.path.join(scratch, name) for name in ("parts", "arriving", "states"))
    os.makedirs(arriving)
    spark.createDataFrame(rows, FACT_FLIGHT_SCHEMA).repartition(5).write.parquet(parts)
    files = [name for name in os.listdir(parts) if name.endswith(".parquet")]
    for batch in (files[:3], files[3:], []):
        for name in batch:
            os.link(os.path.join(parts, name), os.path.join(arriving, name))
        got = stream_delay_alarms(spark, arriving, states, os.path.join(scratch, "checkpoint"), max_files_per_trigger=1)
    assert sorted(map(tuple, got.collect())) == expected(rows)
    assert len([name for name in os.listdir(states) if name.startswith("batch=")]) <= 4


def test_a_repeated_batch_counts_once(spark, scratch):
    first, second = (spark.createDataFrame([flight(n, 1, 20200101, f"0{n}:00:00.000")], FACT_FLIGHT_SCHEMA) for n in (1, 2))
    for rows, batch in ((first, 0), (second, 1), (second, 1)):
        AlarmStates(scratch + "/states").advance(rows, batch)
    assert [tuple(r) for r in AlarmStates(scratch + "/states").current_alarms(spark).collect()] == [(1, 20200101, "02:00:00.000", 2, 2, True)]
