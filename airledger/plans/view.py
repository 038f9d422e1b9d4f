"""The dashboard for one selection: every panel as rows of one DataFrame.

Panels: station picker, headline figures, PM2.5 series, station comparison (long form),
category split with shares, and the detail table. Each panel row is a JSON object tagged with
its panel, so a front end gets the whole page from one Spark job; every panel is an aggregate
or a top-k, so the result stays small whatever the size of the layer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators import dashboard
from airledger.schema import Filters


def _panel(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("row"))


def dashboard_panels(analytics: DataFrame, f: Filters = Filters(), detail_limit: int = 500) -> dict[str, DataFrame]:
    return {
        "stations": dashboard.station_list(analytics),
        "kpi": dashboard.kpi_summary(analytics, f),
        "pm25_series": dashboard.pm25_daily_series(analytics, f),
        "station_means": dashboard.pollutant_means_long(analytics, f),
        "categories": dashboard.category_shares(analytics, f),
        "detail": dashboard.recent_detail(analytics, f, detail_limit),
    }


def dashboard_view(analytics: DataFrame, f: Filters = Filters(), detail_limit: int = 500) -> DataFrame:
    out = None
    for name, df in dashboard_panels(analytics, f, detail_limit).items():
        part = _panel(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def opening_view(analytics: DataFrame, as_of: dt.datetime) -> DataFrame:
    """All figures of the dashboard as it opens: the seven days before ``as_of`` and that day itself.

    One row per figure: ``panel``, what it is about (``measurement_date``, ``station_code``, ``station_name``;
    NULL where the panel has none), ``measure`` and ``value``.
    """
    f = Filters(start=as_of.date() - dt.timedelta(days=7), end=as_of.date())
    about = {"measurement_date": "date", "station_code": "string", "station_name": "string"}

    def panel(name: str, rows: DataFrame, measures: list[str]) -> DataFrame:
        figures = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
        return figure(name, rows.select(*[c for c in about if c in rows.columns], F.inline(F.array(*figures))))

    def figure(name: str, rows: DataFrame) -> DataFrame:
        where = [(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in about.items()]
        return rows.select(F.lit(name).alias("panel"), *where, "measure", F.col("value").cast("double").alias("value"))

    means = dashboard.pollutant_means_long(analytics, f).withColumnsRenamed({"Pollutant": "measure", "Concentration": "value"})
    counts = dashboard.category_counts(analytics, f).withColumnsRenamed({"pollution_category": "measure", "count": "value"})
    return (
        panel("kpi", dashboard.kpi_summary(analytics, f), ["total_records", "avg_aqi", "max_aqi", "avg_pm25"])
        .unionByName(panel("pm25_series", dashboard.pm25_daily_series(analytics, f), ["avg_pm25", "max_pm25", "min_pm25"]))
        .unionByName(figure("station_means", means))
        .unionByName(figure("categories", counts))
    )


def _rounded(value: str) -> str:
    return f"CAST(round(CAST({value} AS DECIMAL(28, 10)), 2) AS DOUBLE)"


_KPIS = {
    "total_records": "CAST(count(*) AS DOUBLE)", "avg_aqi": _rounded("avg(air_quality_index)"),
    "max_aqi": _rounded("max(air_quality_index)"), "avg_pm25": _rounded("avg(pm25_clean)"),
}

# Reference SQL (DuckDB) of the view as it opens on 2024-03-14.
OPENING_VIEW_SQL = f"""
WITH a AS (SELECT * FROM analytics_pollution WHERE measurement_date BETWEEN DATE '2024-03-07' AND DATE '2024-03-14')
{" UNION ALL ".join(
    f"SELECT 'kpi' AS panel, CAST(NULL AS DATE) AS measurement_date, NULL AS station_code, NULL AS station_name, "
    f"'{name}' AS measure, {value} AS value FROM a" for name, value in _KPIS.items()
)}
{" ".join(
    f"UNION ALL SELECT 'pm25_series', measurement_date, station_code, NULL, '{f}_pm25', {_rounded(f'{f}(pm25_clean)')} "
    f"FROM a GROUP BY measurement_date, station_code" for f in ("avg", "max", "min")
)}
{" ".join(
    f"UNION ALL SELECT 'station_means', NULL, NULL, station_name, '{label}', {_rounded(f'avg({p}_clean)')} FROM a GROUP BY station_name"
    for p, label in dashboard.POLLUTANT_LABELS
)}
UNION ALL SELECT 'categories', NULL, NULL, NULL, pollution_category, count(*) FROM a GROUP BY pollution_category
"""
