"""Queries without reference SQL, checked against brute force or their stated laws."""

import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import functions as F
from airledger.operators import audit, insights
from airledger.plans import view
from airledger.schema import Filters, TRANSFORMED_COLUMNS
from airledger.sources import tables


def within_rank_error(sorted_values, q, got):
    n = len(sorted_values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    lo, hi = max(1, target - slack), min(n, target + slack)
    return got in sorted_values[lo - 1:hi]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pm25_quantiles_within_rank_error(spark, data_root, folder):
    path = f"{data_root}/{folder}/analytics_pollution.parquet"
    exact = {}
    for code, value in duckdb.sql(f"SELECT station_code, pm25_clean FROM '{path}' ORDER BY 1, 2").fetchall():
        exact.setdefault(code, []).append(value)
    got = insights.pm25_quantiles_by_station(tables.analytics(spark, f"{data_root}/{folder}")).collect()
    assert {r["station_code"] for r in got} == set(exact)
    for r in got:
        values = exact[r["station_code"]]
        assert r["readings"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert within_rank_error(values, q, r[col]), (r["station_code"], col)


def test_task_duration_quantiles_within_rank_error(spark, sf001):
    path = f"{sf001}/audit_log.parquet"
    exact = {}
    for task, value in duckdb.sql(
        f"SELECT task_name, execution_time_seconds FROM '{path}' WHERE execution_time_seconds IS NOT NULL ORDER BY 1, 2"
    ).fetchall():
        exact.setdefault(task, []).append(value)
    got = audit.task_duration_quantiles(tables.audit(spark, sf001)).collect()
    assert {r["task_name"] for r in got} == set(exact)
    for r in got:
        values = exact[r["task_name"]]
        assert r["runs"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert within_rank_error(values, q, r[col])


def test_dashboard_view_holds_every_panel(spark, sf001):
    analytics = tables.analytics(spark, sf001)
    f = Filters(start=dt.date(2024, 2, 1), end=dt.date(2024, 2, 29), categories=("Good", "Moderate"))
    got = {r["panel"]: r["n"] for r in view.dashboard_view(analytics, f).groupBy("panel").agg(F.count("*").alias("n")).collect()}
    want = {name: df.count() for name, df in view.dashboard_panels(analytics, f).items()}
    want = {k: v for k, v in want.items() if v}
    assert got == want
    kpi = [r for r in view.dashboard_view(analytics, f).filter("panel = 'kpi'").collect()][0]
    assert '"total_records"' in kpi["row"]
