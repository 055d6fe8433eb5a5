"""Jobs over the fact table, on flights made up for the tests and against reference SQL."""

from __future__ import annotations

import pytest

from conftest import duck, normalized
from contrail.plans import arrival_delay, connections, disruptions, kept_totals, repair
from contrail.plans.reports import REPORTS
from contrail.plans.staging import run_staging_rejection_summary
from contrail.schemas import FACT_FLIGHT_SCHEMA
from contrail.sources.tables import read_source


def fact_row(number, date=20200101, carrier=1, origin=1, dest=2, arrival=5, delay=3, cancelled=False, time="08:00:00.000", year=2020):
    return number, date, carrier, origin, dest, 300, arrival, delay, cancelled, time, None, year


def facts(spark, rows):
    return spark.createDataFrame(rows, FACT_FLIGHT_SCHEMA).repartition(3)


def airports(spark, codes):
    return spark.createDataFrame([(i, code, f"{code} Field", None, "S") for i, code in enumerate(codes, 1)],
                                 "AirportKey long, IATA_CODE string, Airport string, City string, State string")


def test_repair_accounts_for_every_row(spark, scratch):
    rows = [fact_row(4), fact_row(2), fact_row(9), fact_row(5, arrival=None), fact_row(6, arrival=None), fact_row(7, carrier=2),
            *(fact_row(n, cancelled=True) for n in (10, 11)), *(fact_row(n, time=None) for n in (20, 21, 22)), fact_row(30, time=None, carrier=3)]
    out = repair.repair_repeated_loads(facts(spark, rows), f"{scratch}/a")
    assert sorted(r[0] for r in out.removed.collect()) == [4, 6, 9]
    assert sorted(r[0] for r in out.undecided.collect()) == [10, 11, 20, 21, 22]
    assert sorted(map(tuple, out.facts.unionByName(out.removed).collect()), key=repr) == sorted(rows, key=repr)
    assert repair.repair_repeated_loads(out.facts, f"{scratch}/b").removed.isEmpty()


@pytest.mark.parametrize(("run", "sql"), [
    (repair.run_repair_repeated_loads, repair.REPAIR_REPEATED_LOADS_SQL),
    (disruptions.run_airport_disruption_episodes, disruptions.DISRUPTION_EPISODES_SQL)])
def test_matches_reference_sql(spark, sf0001, run, sql):
    assert normalized(map(tuple, run(spark, sf0001).collect())) == normalized(duck(sf0001).execute(sql).fetchall())


def test_disruption_runs_cross_months_and_break_at_gaps(spark):
    late, fine = {"delay": 16}, {"delay": 15}
    days = {20200130: [late, late, fine], 20200131: [{"cancelled": True}], 20200201: [late], 20200202: [late, fine],
            20200203: [late], 20200205: [late], 20200230: [late], 20201231: [late], 20210101: [late, {"delay": None, "cancelled": True}]}
    rows = [fact_row(i, date=day, **flight) for i, (day, flight) in enumerate((d, f) for d, fs in days.items() for f in fs)]
    got = disruptions.airport_disruption_episodes(facts(spark, rows), airports(spark, ["AAA"])).collect()
    assert sorted(map(tuple, got)) == [
        (1, 20200130, 20200201, 3, "AAA", 5, 4), (1, 20200203, 20200203, 1, "AAA", 1, 1),
        (1, 20200205, 20200205, 1, "AAA", 1, 1), (1, 20201231, 20210101, 2, "AAA", 3, 3)]


def test_fewest_flights_equal_breadth_first_search(spark):
    legs = {2020: [(1, 2), (2, 3), (3, 4), (4, 1), (2, 5), (5, 5), (4, 9)], 2021: [(1, 2), (2, 1)]}
    rows = [fact_row(i, origin=a, dest=b, year=year) for i, (year, a, b) in enumerate(
        (y, *leg) for y, ls in legs.items() for leg in ls + ls[:2])] + [fact_row(99, origin=5, dest=1, cancelled=True)]
    want = set()
    for year, pairs in legs.items():
        for start in range(1, 6):
            seen, front, steps = {start}, {start}, 0
            while front:
                steps += 1
                front = {b for a, b in pairs if a in front and b <= 5} - seen
                seen |= front
                want |= {(year, start, b, "ABCDE"[start - 1], "ABCDE"[b - 1], steps) for b in front}
    got = connections.fewest_flights(facts(spark, rows), airports(spark, "ABCDE")).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_predictions_are_good_and_ignore_the_last_years_arrivals(spark, sf0001, scratch):
    fact = read_source(spark, sf0001, "fact_flight")
    predicted, errors = arrival_delay.predict_arrival_delay(fact, f"{scratch}/a")
    assert errors.predicted <= 0.75 * errors.median
    changed = fact.selectExpr("* except (ArrivalDelay)", "if(SourceYear = 2021, 999, ArrivalDelay) as ArrivalDelay")
    again, _ = arrival_delay.predict_arrival_delay(changed, f"{scratch}/b")
    first, second = (dict(map(tuple, rows.collect())) for rows in (predicted, again))
    assert first.keys() == second.keys() and all(abs(first[k] - second[k]) < 1e-6 for k in first)
    assert len(first) == fact.where("SourceYear = 2021 and not CancelledFlag and DepartureDelay is not null").count()


def test_one_year_alone_is_predicted_by_departures(spark, scratch):
    rows, errors = arrival_delay.predict_arrival_delay(facts(spark, [fact_row(1), fact_row(2, delay=None)]), scratch + "/a")
    assert [tuple(r) for r in rows.collect()] == [(1, 3.0)] and errors.median is None


def test_kept_totals_give_the_reports_after_a_reload(spark, sf0001, scratch):
    tables = {name: read_source(spark, sf0001, name) for name in ("fact_flight", "dim_date", "dim_airline", "dim_airport")}
    fact = tables["fact_flight"]
    totals = kept_totals.KeptTotals(spark, scratch + "/totals")
    totals.add_missing(fact)
    reloaded = fact.where("SourceYear = 2019 and FlightID % 3 = 0")
    for _ in range(2):
        totals.replace(reloaded, 2019)
    totals.replace(fact.limit(0), 2018)
    tables["fact_flight"] = fact.where("SourceYear not in (2018, 2019)").unionByName(reloaded)
    got = kept_totals.report_rows(totals, tables).collect()
    for name, (report, inputs) in REPORTS.items():
        keys = kept_totals.KEY_COLUMNS[name]
        want = {tuple(map(str, row[:keys])): tuple(row[keys:]) for row in report(*(tables[t] for t in inputs)).collect()}
        mine = {tuple(map(str, row[1:1 + keys])): tuple(row[5:5 + len(next(iter(want.values()), ()))]) for row in got if row[0] == name}
        assert mine == want
