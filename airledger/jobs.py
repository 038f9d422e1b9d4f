"""Runnable jobs: each reads the tables of one folder and returns its result DataFrame.

Every job here takes ``(spark, tables_dir)``, where ``tables_dir`` holds the Parquet tables
``raw_pollution``, ``analytics_pollution``, ``audit_log``, ``reading_files`` and
``reading_rows``. Parameters take their documented defaults; where a default depends on the
data (a load runs "now", at the latest arrival) it is derived from the tables with a one-row
aggregate. Nothing is collected except such single values.

Jobs that write a store (loads, transforms, reprocessing, streams) live in
:mod:`airledger.plans` and :mod:`airledger.streaming`, and take a store root instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators import audit as audit_ops
from airledger.operators import dashboard, effects, forecast, ingest, insights, lineage, quality, rollup, series, transform
from airledger.plans import view
from airledger.schema import Filters
from airledger.session import ensure_checkpoint_dir, ensure_utc, scratch_path
from airledger.sources import files, tables


def latest(df: DataFrame, column: str) -> dt.datetime | None:
    """The largest value of a timestamp column (a single value reaches the driver)."""
    return df.agg(F.max(column)).first()[0]


def latest_arrival(spark: SparkSession, tables_dir: str) -> dt.datetime:
    value = latest(tables.landed_files(spark, tables_dir), "arrived_at")
    if value is None:
        raise ValueError("the landing folder holds no files")
    return value


# -- whole-layer classification and rollups ------------------------------------------------


def classify_raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row cleaned, flagged and classified by the analytics rules."""
    cols = [c for c in transform.TRANSFORMED_COLUMNS if c != "transformed_at"]
    return transform.classify(tables.raw(spark, tables_dir)).select(*cols)


def daily_rollup_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.daily_rollup(tables.analytics(spark, tables_dir))


def clean_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.clean_daily_rollup(tables.analytics(spark, tables_dir))


def refresh_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows of the dates the latest transform run touched (as_of = latest transform)."""
    analytics = tables.analytics(spark, tables_dir)
    as_of = latest(analytics, "transformed_at")
    return rollup.refresh_daily_rollup(analytics, as_of)


def transform_new_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A catch-up run at the latest load time: every loaded raw row whose station-hour analytics
    does not hold yet (lookback unbounded)."""
    raw = tables.raw(spark, tables_dir)
    as_of = latest(raw, "loaded_at")
    return transform.transform_new_readings(raw, tables.analytics(spark, tables_dir), as_of, lookback=None)


def reclassify_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level and label of every analytics row recomputed under the default scale."""
    return transform.reclassify(tables.analytics(spark, tables_dir), None, None)


# -- dashboard ---------------------------------------------------------------------------------


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.kpi_summary(tables.analytics(spark, tables_dir), Filters())


def pm25_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.pm25_daily_series(tables.analytics(spark, tables_dir), Filters())


def pm25_series_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.pm25_series_overall(tables.analytics(spark, tables_dir), Filters())


def pollutant_means_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.pollutant_means_by_name(tables.analytics(spark, tables_dir), Filters())


def pollutant_means_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.pollutant_means_long(tables.analytics(spark, tables_dir), Filters())


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.category_counts(tables.analytics(spark, tables_dir), Filters())


def category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.category_shares(tables.analytics(spark, tables_dir), Filters())


def station_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.station_list(tables.analytics(spark, tables_dir))


def recent_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.recent_detail(tables.analytics(spark, tables_dir), Filters(), limit=500)


def recent_detail_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 500 readings, also written as ``pollution_data_<as_of>.csv`` under the shared
    folder (as_of = the latest transform); returns the exported rows read back from the file."""
    analytics = tables.analytics(spark, tables_dir)
    as_of = latest(analytics, "transformed_at")
    ensure_checkpoint_dir(spark)
    rows = dashboard.recent_detail(analytics, Filters(), limit=500).checkpoint()
    path = files.export_csv(rows, scratch_path(spark, "airledger-export"), as_of)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    return files.read_export(spark, path, schema)


def dashboard_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dashboard panel for the unfiltered selection, one JSON row per panel row."""
    return view.dashboard_view(tables.analytics(spark, tables_dir), Filters())


def pm25_spike_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.spike_forecast(tables.analytics(spark, tables_dir))


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.latest_readings(tables.analytics(spark, tables_dir), n=10)


# -- analyses ----------------------------------------------------------------------------------


def good_air_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.good_air_percentage(tables.analytics(spark, tables_dir))


def good_air_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.good_air_by_station(tables.analytics(spark, tables_dir))


def quality_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.quality_shares(tables.analytics(spark, tables_dir))


def quality_flags_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.quality_flags_by_day(tables.analytics(spark, tables_dir))


def weekday_weekend_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.weekday_weekend_means(tables.analytics(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.hourly_profile(tables.analytics(spark, tables_dir))


def monthly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.monthly_profile(tables.analytics(spark, tables_dir))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.weekday_profile(tables.analytics(spark, tables_dir))


def station_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.station_hotspots(tables.analytics(spark, tables_dir), "no2")


def critical_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.critical_days(tables.analytics(spark, tables_dir))


def critical_days_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.critical_days_by_station(tables.analytics(spark, tables_dir))


def stations_over_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.stations_over_limit(tables.analytics(spark, tables_dir))


def aqi_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.aqi_alerts(tables.analytics(spark, tables_dir))


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.alert_episodes(tables.analytics(spark, tables_dir))


def category_counts_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.category_counts_by_station(tables.analytics(spark, tables_dir))


def worst_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.worst_stations(tables.analytics(spark, tables_dir), k=10)


def outlier_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.outlier_review_queue(tables.analytics(spark, tables_dir))


def station_hourly_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.station_hourly_coverage(tables.analytics(spark, tables_dir))


def station_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.station_gaps(tables.analytics(spark, tables_dir))


def station_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.station_daily_trend(tables.raw(spark, tables_dir))


def pm_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.pm_correlation(tables.raw(spark, tables_dir))


def pm25_quantiles_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.pm25_quantiles_by_station(tables.analytics(spark, tables_dir))


# -- data-quality checks -----------------------------------------------------------------------


def untransformed_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.untransformed_raw_rows(tables.raw(spark, tables_dir), tables.analytics(spark, tables_dir))


def raw_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.raw_corrections(tables.raw(spark, tables_dir))


def duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_raw_rows(tables.raw(spark, tables_dir))


def late_readings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_readings_report(tables.raw(spark, tables_dir))


def null_profile_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile_by_station(tables.raw(spark, tables_dir))


def negative_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.negative_readings(tables.raw(spark, tables_dir))


def category_level_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.category_level_mismatch(tables.analytics(spark, tables_dir))


def station_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.station_name_conflicts(tables.analytics(spark, tables_dir))


def verify_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.integrity_counts(tables.raw(spark, tables_dir), tables.analytics(spark, tables_dir))


# -- audit log ---------------------------------------------------------------------------------


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_ops.run_history(tables.audit(spark, tables_dir))


def failed_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_ops.failed_tasks(tables.audit(spark, tables_dir))


def task_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_ops.task_duration_quantiles(tables.audit(spark, tables_dir))


# -- landing folder ----------------------------------------------------------------------------


def conform_landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    as_of = latest_arrival(spark, tables_dir)
    return ingest.conform(tables.landed_files(spark, tables_dir), tables.landed_lines(spark, tables_dir), as_of)


def rejected_landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    as_of = latest_arrival(spark, tables_dir)
    return ingest.rejected(tables.landed_files(spark, tables_dir), tables.landed_lines(spark, tables_dir), as_of)


def dedupe_landed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    as_of = latest_arrival(spark, tables_dir)
    return ingest.dedupe_landed_batch(
        tables.landed_files(spark, tables_dir), tables.landed_lines(spark, tables_dir), as_of
    )


def capture_original_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    as_of = latest_arrival(spark, tables_dir)
    return ingest.capture_original_row(
        tables.landed_files(spark, tables_dir), tables.landed_lines(spark, tables_dir), as_of
    )


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.header_drift(tables.landed_files(spark, tables_dir))


def file_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    as_of = latest_arrival(spark, tables_dir)
    files = tables.landed_files(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    plan = ingest.plan_load(
        files, tables.landed_lines(spark, tables_dir), tables.raw(spark, tables_dir), as_of, materialize=True
    )
    return ingest.file_load_report(plan, files)


def landed_readings_to_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows a load at the latest arrival would append to raw (nothing is written)."""
    as_of = latest_arrival(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    plan = ingest.plan_load(
        tables.landed_files(spark, tables_dir), tables.landed_lines(spark, tables_dir), tables.raw(spark, tables_dir),
        as_of, materialize=True,
    )
    return plan.kept


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.pending_files(tables.landed_files(spark, tables_dir), tables.audit(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.redelivered_files(tables.landed_files(spark, tables_dir), tables.landed_lines(spark, tables_dir))


# -- complete series, checks of the log, the opening view ------------------------------------------


def estimate_missing_pm25(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return series.estimate_pm25(tables.raw(spark, tables_dir))


def hourly_research_panel(
    spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2024, 1, 1), end: dt.date = dt.date(2024, 3, 30), max_gap: int = 3
) -> DataFrame:
    ensure_utc(spark)
    return series.hourly_panel(tables.raw(spark, tables_dir), start, end, max_gap)


def reconcile_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_ops.reconcile(tables.audit(spark, tables_dir), tables.raw(spark, tables_dir), tables.analytics(spark, tables_dir))


def dashboard_opening_view(spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2024, 3, 14, 12)) -> DataFrame:
    return view.opening_view(tables.analytics(spark, tables_dir), as_of)


# -- lineage of readings, effects of measures --------------------------------------------------------


def merge_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = tables.landed_files(spark, tables_dir), tables.landed_lines(spark, tables_dir)
    live = tables.read_table(spark, tables_dir, tables.LIVE_FILES), tables.read_table(spark, tables_dir, tables.LIVE_LINES)
    return lineage.merge_deliveries(daily, live)


def trace_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.trace_readings(
        tables.analytics(spark, tables_dir), tables.raw(spark, tables_dir),
        tables.landed_files(spark, tables_dir), tables.landed_lines(spark, tables_dir),
    )


def policy_effect(
    spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2024, 2, 15), days: int = 28, pollutant: str = "no2"
) -> DataFrame:
    ensure_utc(spark)
    return effects.policy_effect(tables.raw(spark, tables_dir), start, days, pollutant)
