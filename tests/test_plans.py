"""Plan shape: no Python evaluation, pushed-down scans, no single-partition flight exchange."""

from __future__ import annotations

import pytest

from contrail.plans import approximate, checks, cleaning, reports, staging

JOBS = [
    reports.run_route_avg_arrival_delay, reports.run_airline_monthly_flights, reports.run_daily_cancellations,
    reports.run_dest_state_cancellation_rate, cleaning.run_impute_cancellation, cleaning.run_invalid_time_report,
    checks.run_orphan_key_check, checks.run_duplicate_fact_groups, approximate.run_approx_route_delay_quantiles,
    staging.run_staging_rejection_summary, staging.run_staging_rejects_report, checks.run_fact_year_profile,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in text


def test_report_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(reports.run_route_total_distance(spark, sf0001))
    fact_scan = [line for line in text.splitlines() if "fact_flight" in line and "ReadSchema" in line]
    assert fact_scan
    assert all("CancelReason" not in line and "DepartureTime" not in line for line in fact_scan)


def test_reports_aggregate_before_joining(spark, sf0001):
    text = plan_text(reports.run_route_avg_arrival_delay(spark, sf0001))
    scan = text.rfind("FileScan parquet")
    partial = text.rfind("partial_count")
    join = text.find("BroadcastHashJoin")
    assert scan > partial > join >= 0


def test_dimension_joins_broadcast(spark, sf0001):
    text = plan_text(checks.run_orphan_key_check(spark, sf0001))
    assert text.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in text
