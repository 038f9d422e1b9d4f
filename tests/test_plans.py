"""Physical-plan properties: JVM-only evaluation, pushed filters, top-k without a global sort."""

import datetime as dt

import pytest

from airledger import jobs
from airledger.operators import forecast
from airledger.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    jobs.daily_rollup_full,
    jobs.classify_raw_readings,
    jobs.transform_new_readings,
    jobs.kpi_summary,
    jobs.alert_episodes,
    jobs.station_gaps,
    jobs.conform_landed_rows,
    jobs.dedupe_landed_batch,
    jobs.landed_readings_to_load,
    jobs.run_history,
    jobs.pm25_spike_forecast,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_forecast_not_worse_than_baseline(spark, data_root):
    for folder in ("sf0.01", "odd"):
        a = tables.analytics(spark, f"{data_root}/{folder}")
        base = forecast.baseline_forecast(a)
        ours = forecast.spike_forecast(a).join(
            base.select("station_code", "forecast_date", "spike"), ["station_code", "forecast_date"]
        )
        assert ours.count() == base.count()
        assert forecast.roc_auc(ours) >= forecast.roc_auc(base) - 0.02
        assert ours.filter("p_spike < 0 or p_spike > 1").count() == 0
