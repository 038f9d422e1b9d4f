"""Analyses over the analytics layer: good-air days, quality shares, temporal profiles,
hotspots, critical days, alerts and episodes, rankings, coverage and outages.

Patterns used throughout, chosen so that no task ever holds a whole station or date:

* aggregate first (partial aggregation runs map-side), then window over the aggregated rows;
* windows partition by station only over distinct clock hours, whose count per station is
  bounded by the time span, never by the number of readings;
* totals over the whole layer come from a scalar subquery or a window over a handful of
  aggregated rows, never from a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airledger.functions.numeric import percentage, round2
from airledger.functions.timeparts import clock_hour, hours_between
from airledger.schema import FLAG_CLEAN, FLAG_OUTLIER, POLLUTANTS

MEAN_COLUMNS = [(p, f"{p}_clean") for p in POLLUTANTS]


def good_air_band(pct: Column) -> Column:
    """Traffic light of a good-air percentage: green >= 80, yellow >= 60, else red; NULL stays."""
    return (
        F.when(pct.isNull(), F.lit(None).cast("string"))
        .when(pct >= 80, F.lit("green"))
        .when(pct >= 60, F.lit("yellow"))
        .otherwise(F.lit("red"))
    )


def _good_days(per_day: DataFrame, max_level: float, keys: list[str]) -> DataFrame:
    dated = F.col("measurement_date").isNotNull()
    out = per_day.groupBy(*keys).agg(
        F.count_if(dated & (F.col("_min_level") <= F.lit(max_level))).alias("good_days"),
        F.count_if(dated).alias("all_days"),
    )
    pct = F.try_divide(F.col("good_days").cast("double") * 100.0, F.col("all_days").cast("double"))
    return out.withColumn("percentage", pct).withColumn("band", good_air_band(F.col("percentage")))


def good_air_percentage(analytics: DataFrame, max_level: float = 2, station: str | None = None) -> DataFrame:
    """One row: days with at least one reading at or below ``max_level`` over all days.

    Pre-aggregates to one row per date (minimum level) so the final count sees dates, not
    readings.
    """
    rows = analytics if station is None else analytics.filter(F.col("station_code") == F.lit(station))
    per_day = rows.groupBy("measurement_date").agg(F.min("air_quality_index").alias("_min_level"))
    return _good_days(per_day, max_level, []).select("good_days", "all_days", "percentage", "band")


def good_air_by_station(analytics: DataFrame, max_level: float = 2) -> DataFrame:
    per_day = analytics.groupBy("station_code", "measurement_date").agg(
        F.min("air_quality_index").alias("_min_level")
    )
    return _good_days(per_day, max_level, ["station_code"]).select(
        "station_code", "good_days", "all_days", "percentage", "band"
    )


def quality_shares(analytics: DataFrame) -> DataFrame:
    counts = analytics.groupBy("data_quality_flag").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("percentage", percentage(F.col("count"), F.sum("count").over(Window.partitionBy())))


def quality_flags_by_day(analytics: DataFrame) -> DataFrame:
    counts = analytics.groupBy("measurement_date", "data_quality_flag").agg(F.count(F.lit(1)).alias("count"))
    day_total = F.sum("count").over(Window.partitionBy("measurement_date"))
    return counts.withColumn("percentage", percentage(F.col("count"), day_total))


def weekday_weekend_means(analytics: DataFrame) -> DataFrame:
    """Mean PM2.5 on Monday-Friday against Saturday-Sunday."""
    period = F.when(F.weekday("measurement_date") >= 5, F.lit("weekend")).otherwise(F.lit("weekday"))
    return (
        analytics.filter(F.col("measurement_date").isNotNull())
        .groupBy(period.alias("period"))
        .agg(round2(F.avg("pm25_clean")).alias("avg_pm25"), F.count(F.lit(1)).alias("readings"))
    )


def _profile(rows: DataFrame, key: Column, name: str) -> DataFrame:
    return rows.groupBy(key.alias(name)).agg(
        *[F.avg(c).alias(f"avg_{p}") for p, c in MEAN_COLUMNS], F.count(F.lit(1)).alias("readings")
    )


def hourly_profile(analytics: DataFrame) -> DataFrame:
    rows = analytics.filter(F.col("hourly_timestamp").isNotNull())
    return _profile(rows, F.hour("hourly_timestamp"), "hour")


def monthly_profile(analytics: DataFrame) -> DataFrame:
    rows = analytics.filter(F.col("measurement_date").isNotNull())
    return _profile(rows, F.trunc("measurement_date", "month"), "month")


def weekday_profile(analytics: DataFrame) -> DataFrame:
    """Mean PM2.5 and NO2 per day of week, 1 = Monday to 7 = Sunday."""
    return (
        analytics.filter(F.col("measurement_date").isNotNull())
        .groupBy((F.weekday("measurement_date") + 1).cast("int").alias("day_of_week"))
        .agg(
            F.avg("pm25_clean").alias("avg_pm25"),
            F.avg("no2_clean").alias("avg_no2"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def station_hotspots(analytics: DataFrame, pollutant: str = "no2") -> DataFrame:
    """Each station's mean of a pollutant against the mean over all readings, in percent.

    The overall mean is a scalar subquery over the layer, so no cross join is needed.
    """
    if pollutant not in POLLUTANTS:
        raise ValueError(f"pollutant must be one of {POLLUTANTS}")
    col = f"{pollutant}_clean"
    overall = analytics.agg(F.avg(col)).scalar()
    per_station = analytics.groupBy("station_code").agg(
        F.avg(col).alias("station_mean"), F.count(F.lit(1)).alias("readings")
    )
    with_overall = per_station.withColumn("overall_mean", overall)
    return with_overall.select(
        "station_code",
        "station_mean",
        "overall_mean",
        F.try_divide((F.col("station_mean") - F.col("overall_mean")) * 100.0, F.col("overall_mean")).alias(
            "pct_vs_overall"
        ),
        "readings",
    )


def critical_days(analytics: DataFrame, min_level: float = 4, station: str | None = None) -> DataFrame:
    rows = analytics if station is None else analytics.filter(F.col("station_code") == F.lit(station))
    return (
        rows.filter(F.col("measurement_date").isNotNull())
        .groupBy("measurement_date")
        .agg(
            F.max("air_quality_index").alias("max_aqi"),
            F.count_if(F.col("air_quality_index") >= F.lit(min_level)).alias("readings_at_or_above"),
        )
        .filter(F.col("max_aqi") >= F.lit(min_level))
    )


def critical_days_by_station(analytics: DataFrame, min_level: float = 4) -> DataFrame:
    return (
        analytics.filter(F.col("measurement_date").isNotNull())
        .groupBy("station_code", "measurement_date")
        .agg(
            F.max("air_quality_index").alias("max_aqi"),
            F.count_if(F.col("air_quality_index") >= F.lit(min_level)).alias("readings_at_or_above"),
        )
        .filter(F.col("max_aqi") >= F.lit(min_level))
    )


def stations_over_limit(analytics: DataFrame, no2_limit: float = 50, pm10_limit: float = 60) -> DataFrame:
    means = analytics.groupBy("station_code").agg(
        F.avg("no2_clean").alias("avg_no2"), F.avg("pm10_clean").alias("avg_pm10")
    )
    return (
        means.withColumn("over_no2", F.coalesce(F.col("avg_no2") > F.lit(float(no2_limit)), F.lit(False)))
        .withColumn("over_pm10", F.coalesce(F.col("avg_pm10") > F.lit(float(pm10_limit)), F.lit(False)))
        .filter(F.col("over_no2") | F.col("over_pm10"))
    )


def aqi_alerts(analytics: DataFrame, min_level: float = 4) -> DataFrame:
    """Every reading at or above the alert level ('above 3' and 'at least 4' agree)."""
    return analytics.filter(F.col("air_quality_index") >= F.lit(float(min_level))).select(
        "id", "hourly_timestamp", "station_code", "station_name", "pm25_clean", "air_quality_index", "pollution_category"
    )


def _islands(hours: DataFrame, key: str) -> DataFrame:
    """Adds ``_island``: consecutive clock hours of one station share it (gaps and islands)."""
    w = Window.partitionBy(key).orderBy("_hour")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return hours.withColumn("_island", hours_between(epoch, F.col("_hour")) - F.row_number().over(w))


def alert_episodes(analytics: DataFrame, min_level: float = 4) -> DataFrame:
    """Runs of consecutive alert hours per station with length and peaks.

    Readings collapse to one row per station and clock hour before the window, so the window
    sorts at most one row per hour of history per station.
    """
    hours = (
        analytics.filter(
            (F.col("air_quality_index") >= F.lit(float(min_level)))
            & F.col("station_code").isNotNull()
            & F.col("hourly_timestamp").isNotNull()
        )
        .groupBy("station_code", clock_hour("hourly_timestamp").alias("_hour"))
        .agg(F.max("pm25_clean").alias("_pm25"), F.max("air_quality_index").alias("_level"))
    )
    return (
        _islands(hours, "station_code")
        .groupBy("station_code", "_island")
        .agg(
            F.min("_hour").alias("start_hour"),
            F.max("_hour").alias("end_hour"),
            F.count(F.lit(1)).alias("hours"),
            F.max("_pm25").alias("peak_pm25"),
            F.max("_level").alias("peak_level"),
        )
        .drop("_island")
    )


def category_counts_by_station(analytics: DataFrame, start=None, end=None) -> DataFrame:
    rows = analytics
    if start is not None:
        rows = rows.filter(F.col("measurement_date") >= F.lit(start))
    if end is not None:
        rows = rows.filter(F.col("measurement_date") <= F.lit(end))
    counts = rows.groupBy("station_code", "pollution_category").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn(
        "share", percentage(F.col("count"), F.sum("count").over(Window.partitionBy("station_code")))
    )


def worst_stations(analytics: DataFrame, k: int = 10) -> DataFrame:
    """Per calendar month, the ``k`` station codes with the highest mean PM2.5."""
    means = (
        analytics.filter(F.col("measurement_date").isNotNull() & F.col("station_code").isNotNull())
        .groupBy(F.trunc("measurement_date", "month").alias("month"), "station_code")
        .agg(F.avg("pm25_clean").alias("avg_pm25"), F.count(F.lit(1)).alias("readings"))
    )
    w = Window.partitionBy("month").orderBy(F.col("avg_pm25").desc_nulls_last(), F.col("station_code").asc())
    return (
        means.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= F.lit(k))
        .select("month", "rank", "station_code", "avg_pm25", "readings")
    )


def outlier_review_queue(analytics: DataFrame) -> DataFrame:
    """Outlier readings next to their station's same-day mean PM2.5 of clean readings."""
    outliers = analytics.filter(F.col("data_quality_flag") == F.lit(FLAG_OUTLIER)).select(
        "id", "measurement_date", "station_code", "hourly_timestamp", "pm10_clean", "pm25_clean"
    )
    day_clean = (
        analytics.filter(
            (F.col("data_quality_flag") == F.lit(FLAG_CLEAN))
            & F.col("measurement_date").isNotNull()
            & F.col("station_code").isNotNull()
        )
        .groupBy(F.col("measurement_date").alias("_d"), F.col("station_code").alias("_c"))
        .agg(F.avg("pm25_clean").alias("day_clean_pm25"))
    )
    joined = outliers.join(
        day_clean,
        (outliers["measurement_date"] == day_clean["_d"]) & (outliers["station_code"] == day_clean["_c"]),
        "left",
    )
    return joined.select(
        "id",
        "measurement_date",
        "station_code",
        "hourly_timestamp",
        "pm10_clean",
        "pm25_clean",
        "day_clean_pm25",
        F.try_divide(F.col("pm25_clean"), F.col("day_clean_pm25")).alias("ratio"),
    )


def station_hourly_coverage(analytics: DataFrame) -> DataFrame:
    """Distinct clock hours with a reading per station and day, out of 24."""
    per_hour = (
        analytics.filter(
            F.col("hourly_timestamp").isNotNull()
            & F.col("measurement_date").isNotNull()
            & F.col("station_code").isNotNull()
        )
        .groupBy("measurement_date", "station_code", clock_hour("hourly_timestamp").alias("_hour"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_hour.groupBy("measurement_date", "station_code")
        .agg(F.count(F.lit(1)).alias("hours"), F.sum("_n").alias("readings"))
        .withColumn("completeness", F.col("hours") / F.lit(24.0))
    )


def station_gaps(analytics: DataFrame, min_hours: int = 3) -> DataFrame:
    """Runs of clock hours with no reading between two reported hours of a station."""
    hours = (
        analytics.filter(F.col("station_code").isNotNull() & F.col("hourly_timestamp").isNotNull())
        .select("station_code", clock_hour("hourly_timestamp").alias("_hour"))
        .distinct()
    )
    w = Window.partitionBy("station_code").orderBy("_hour")
    paired = hours.withColumn("_next", F.lead("_hour").over(w)).filter(F.col("_next").isNotNull())
    missing = hours_between(F.col("_hour"), F.col("_next")) - 1
    return (
        paired.withColumn("missing_hours", missing)
        .filter(F.col("missing_hours") >= F.lit(min_hours))
        .select(
            "station_code",
            F.timestamp_add("HOUR", F.lit(1), F.col("_hour")).alias("gap_start"),
            F.timestamp_add("HOUR", F.lit(-1), F.col("_next")).alias("gap_end"),
            "missing_hours",
        )
    )


def pm25_quantiles_by_station(analytics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of PM2.5 per station from a mergeable quantile sketch.

    ``percentile_approx`` keeps a fixed-size summary per group and task, so the cost per
    station stays flat however long its history; rank error is 1/accuracy.
    """
    q = F.percentile_approx("pm25_clean", [0.5, 0.9, 0.99], accuracy)
    return (
        analytics.groupBy("station_code")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(
            "station_code",
            "readings",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


# Reference SQL (DuckDB) of the analyses with their default parameters over the whole layer.
GOOD_AIR_PERCENTAGE_SQL = """
WITH d AS (SELECT measurement_date, min(air_quality_index) AS m FROM analytics_pollution
           WHERE measurement_date IS NOT NULL GROUP BY measurement_date),
c AS (SELECT count(*) FILTER (WHERE m <= 2) AS good_days, count(*) AS all_days FROM d)
SELECT good_days, all_days,
       CASE WHEN all_days = 0 THEN NULL ELSE 100.0 * good_days / all_days END AS percentage,
       CASE WHEN all_days = 0 THEN NULL WHEN 100.0 * good_days / all_days >= 80 THEN 'green'
            WHEN 100.0 * good_days / all_days >= 60 THEN 'yellow' ELSE 'red' END AS band
FROM c
"""

GOOD_AIR_BY_STATION_SQL = """
WITH d AS (SELECT station_code, measurement_date, min(air_quality_index) AS m
           FROM analytics_pollution GROUP BY station_code, measurement_date),
c AS (SELECT station_code,
             count(*) FILTER (WHERE measurement_date IS NOT NULL AND m <= 2) AS good_days,
             count(*) FILTER (WHERE measurement_date IS NOT NULL) AS all_days
      FROM d GROUP BY station_code)
SELECT station_code, good_days, all_days,
       CASE WHEN all_days = 0 THEN NULL ELSE 100.0 * good_days / all_days END AS percentage,
       CASE WHEN all_days = 0 THEN NULL WHEN 100.0 * good_days / all_days >= 80 THEN 'green'
            WHEN 100.0 * good_days / all_days >= 60 THEN 'yellow' ELSE 'red' END AS band
FROM c
"""

QUALITY_SHARES_SQL = """
SELECT data_quality_flag, count(*) AS count, 100.0 * count(*) / sum(count(*)) OVER () AS percentage
FROM analytics_pollution GROUP BY data_quality_flag
"""

QUALITY_FLAGS_BY_DAY_SQL = """
SELECT measurement_date, data_quality_flag, count(*) AS count,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY measurement_date) AS percentage
FROM analytics_pollution GROUP BY measurement_date, data_quality_flag
"""

WEEKDAY_WEEKEND_MEANS_SQL = """
SELECT CASE WHEN isodow(measurement_date) >= 6 THEN 'weekend' ELSE 'weekday' END AS period,
       round(CAST(avg(pm25_clean) AS DECIMAL(28,10)), 2)::DOUBLE AS avg_pm25, count(*) AS readings
FROM analytics_pollution WHERE measurement_date IS NOT NULL GROUP BY 1
"""

_MEANS = ", ".join(f"avg({p}_clean) AS avg_{p}" for p in POLLUTANTS)

HOURLY_PROFILE_SQL = f"""
SELECT CAST(hour(hourly_timestamp) AS INTEGER) AS hour, {_MEANS}, count(*) AS readings
FROM analytics_pollution WHERE hourly_timestamp IS NOT NULL GROUP BY 1
"""

MONTHLY_PROFILE_SQL = f"""
SELECT CAST(date_trunc('month', measurement_date) AS DATE) AS month, {_MEANS}, count(*) AS readings
FROM analytics_pollution WHERE measurement_date IS NOT NULL GROUP BY 1
"""

WEEKDAY_PROFILE_SQL = """
SELECT CAST(isodow(measurement_date) AS INTEGER) AS day_of_week, avg(pm25_clean) AS avg_pm25,
       avg(no2_clean) AS avg_no2, count(*) AS readings
FROM analytics_pollution WHERE measurement_date IS NOT NULL GROUP BY 1
"""

STATION_HOTSPOTS_SQL = """
WITH o AS (SELECT avg(no2_clean) AS overall_mean FROM analytics_pollution)
SELECT station_code, avg(no2_clean) AS station_mean, any_value(o.overall_mean) AS overall_mean,
       CASE WHEN any_value(o.overall_mean) = 0 THEN NULL
            ELSE 100.0 * (avg(no2_clean) - any_value(o.overall_mean)) / any_value(o.overall_mean) END AS pct_vs_overall,
       count(*) AS readings
FROM analytics_pollution, o GROUP BY station_code
"""

CRITICAL_DAYS_SQL = """
SELECT measurement_date, max(air_quality_index) AS max_aqi,
       count(*) FILTER (WHERE air_quality_index >= 4) AS readings_at_or_above
FROM analytics_pollution WHERE measurement_date IS NOT NULL
GROUP BY measurement_date HAVING max(air_quality_index) >= 4
"""

CRITICAL_DAYS_BY_STATION_SQL = """
SELECT station_code, measurement_date, max(air_quality_index) AS max_aqi,
       count(*) FILTER (WHERE air_quality_index >= 4) AS readings_at_or_above
FROM analytics_pollution WHERE measurement_date IS NOT NULL
GROUP BY station_code, measurement_date HAVING max(air_quality_index) >= 4
"""

STATIONS_OVER_LIMIT_SQL = """
SELECT * FROM (
  SELECT station_code, avg(no2_clean) AS avg_no2, avg(pm10_clean) AS avg_pm10,
         coalesce(avg(no2_clean) > 50, false) AS over_no2, coalesce(avg(pm10_clean) > 60, false) AS over_pm10
  FROM analytics_pollution GROUP BY station_code)
WHERE over_no2 OR over_pm10
"""

AQI_ALERTS_SQL = """
SELECT id, hourly_timestamp, station_code, station_name, pm25_clean, air_quality_index, pollution_category
FROM analytics_pollution WHERE air_quality_index >= 4
"""

ALERT_EPISODES_SQL = """
WITH h AS (
  SELECT station_code, date_trunc('hour', hourly_timestamp) AS hr, max(pm25_clean) AS p, max(air_quality_index) AS l
  FROM analytics_pollution
  WHERE air_quality_index >= 4 AND station_code IS NOT NULL AND hourly_timestamp IS NOT NULL
  GROUP BY 1, 2),
g AS (SELECT *, date_diff('hour', TIMESTAMP '1970-01-01', hr)
               - row_number() OVER (PARTITION BY station_code ORDER BY hr) AS island FROM h)
SELECT station_code, min(hr) AS start_hour, max(hr) AS end_hour, count(*) AS hours,
       max(p) AS peak_pm25, max(l) AS peak_level
FROM g GROUP BY station_code, island
"""

CATEGORY_COUNTS_BY_STATION_SQL = """
SELECT station_code, pollution_category, count(*) AS count,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY station_code) AS share
FROM analytics_pollution GROUP BY station_code, pollution_category
"""

WORST_STATIONS_TOP10_SQL = """
SELECT month, rank, station_code, avg_pm25, readings FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY avg_pm25 DESC NULLS LAST, station_code) AS INTEGER) AS rank
  FROM (SELECT CAST(date_trunc('month', measurement_date) AS DATE) AS month, station_code,
               avg(pm25_clean) AS avg_pm25, count(*) AS readings
        FROM analytics_pollution WHERE measurement_date IS NOT NULL AND station_code IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= 10
"""

OUTLIER_REVIEW_QUEUE_SQL = """
WITH d AS (SELECT measurement_date, station_code, avg(pm25_clean) AS m FROM analytics_pollution
           WHERE data_quality_flag = 'clean' AND measurement_date IS NOT NULL AND station_code IS NOT NULL
           GROUP BY 1, 2)
SELECT a.id, a.measurement_date, a.station_code, a.hourly_timestamp, a.pm10_clean, a.pm25_clean,
       d.m AS day_clean_pm25, CASE WHEN d.m = 0 THEN NULL ELSE a.pm25_clean / d.m END AS ratio
FROM analytics_pollution a LEFT JOIN d
  ON a.measurement_date = d.measurement_date AND a.station_code = d.station_code
WHERE a.data_quality_flag = 'outlier_detected'
"""

STATION_HOURLY_COVERAGE_SQL = """
SELECT measurement_date, station_code, count(DISTINCT date_trunc('hour', hourly_timestamp)) AS hours,
       count(*) AS readings, count(DISTINCT date_trunc('hour', hourly_timestamp)) / 24.0 AS completeness
FROM analytics_pollution
WHERE hourly_timestamp IS NOT NULL AND measurement_date IS NOT NULL AND station_code IS NOT NULL
GROUP BY 1, 2
"""

STATION_GAPS_SQL = """
WITH h AS (SELECT DISTINCT station_code, date_trunc('hour', hourly_timestamp) AS hr FROM analytics_pollution
           WHERE station_code IS NOT NULL AND hourly_timestamp IS NOT NULL),
n AS (SELECT station_code, hr, lead(hr) OVER (PARTITION BY station_code ORDER BY hr) AS nx FROM h)
SELECT station_code, hr + INTERVAL 1 HOUR AS gap_start, nx - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', hr, nx) - 1 AS missing_hours
FROM n WHERE nx IS NOT NULL AND date_diff('hour', hr, nx) - 1 >= 3
"""


def station_daily_trend(raw: DataFrame) -> DataFrame:
    """Per station: the least-squares slope of its daily mean PM2.5 against the day number, in
    µg/m³ per day to six decimals, over all dates with a value; a rising slope flags a worsening site.

    Measured values only: a gap, or a negative error code, is no clean air. Readings first collapse
    to one mean per station and day (partial aggregation), so the regression aggregate sees one row
    per station-day.
    """
    day = F.col("measurement_date").cast("date").alias("measurement_date")
    per_day = (
        raw.filter(F.col("station_code").isNotNull() & F.col("measurement_date").isNotNull() & (F.col("pm25") >= 0))
        .groupBy("station_code", day)
        .agg(F.avg("pm25").alias("_mean"))
        .withColumn("_day", F.unix_date("measurement_date").cast("double"))
    )
    return per_day.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("measurement_date").alias("first_date"),
        F.max("measurement_date").alias("last_date"),
        F.round(F.regr_slope(F.col("_mean"), F.col("_day")), 6).alias("pm25_slope_per_day"),
    )


def pm_correlation(raw: DataFrame) -> DataFrame:
    """Per station: Pearson correlation of PM10 with PM2.5 over the readings that hold both, and the
    mean ratio PM2.5 / PM10 where PM10 is positive. Fine particles are part of PM10, so a low or negative
    correlation, or a ratio above 1, points at a faulty or swapped sensor."""
    pm10, pm25 = F.col("pm10"), F.col("pm25")
    return raw.filter((pm10 >= 0) & (pm25 >= 0)).groupBy("station_code").agg(
        F.count(F.lit(1)).alias("readings"),
        F.corr(pm10, pm25).alias("pm10_pm25_corr"),
        F.avg(F.when(pm10 > 0, pm25 / pm10)).alias("mean_pm25_pm10_ratio"),
    )


STATION_DAILY_TREND_SQL = """
WITH d AS (SELECT station_code, CAST(measurement_date AS DATE) AS measurement_date, avg(pm25) AS m FROM raw_pollution
           WHERE station_code IS NOT NULL AND measurement_date IS NOT NULL AND pm25 >= 0 GROUP BY 1, 2)
SELECT station_code, count(*) AS days, min(measurement_date) AS first_date, max(measurement_date) AS last_date,
       round(regr_slope(m, CAST(measurement_date - DATE '1970-01-01' AS DOUBLE)), 6) AS pm25_slope_per_day
FROM d GROUP BY station_code
"""

PM_CORRELATION_SQL = """
SELECT station_code, count(*) AS readings, corr(pm10, pm25) AS pm10_pm25_corr,
       avg(CASE WHEN pm10 > 0 THEN pm25 / pm10 END) AS mean_pm25_pm10_ratio
FROM raw_pollution WHERE pm10 >= 0 AND pm25 >= 0 GROUP BY station_code
"""
