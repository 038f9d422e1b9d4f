"""Data-quality checks of the raw and analytics layers.

Duplicates, corrections and backlog are keyed aggregates or anti joins; the integrity check is
a single pass over both layers whose result fails the job lazily through ``raise_error``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.aqi import aqi_level_nullable, category_of_level
from airledger.functions.timeparts import micros_between
from airledger.operators.transform import drop_already_transformed
from airledger.schema import DEFAULT_SCALE, POLLUTANTS, READING_KEY, AqiScale


def untransformed_raw_rows(raw: DataFrame, analytics: DataFrame) -> DataFrame:
    """Raw rows whose station-hour no analytics row holds (NULLs never match)."""
    return drop_already_transformed(raw, analytics).select(
        F.col("id").alias("raw_id"), "measurement_date", "station_code", "station_name", "loaded_at"
    )


def raw_corrections(raw: DataFrame) -> DataFrame:
    """Station-hours held with more than one distinct set of pollutant values.

    Two-level aggregate: first per value set (NULL equals NULL, as grouping does), then per
    station-hour; both levels combine map-side.
    """
    keyed = raw.filter(F.col("measurement_date").isNotNull() & F.col("station_code").isNotNull())
    per_version = keyed.groupBy("measurement_date", "station_code", *POLLUTANTS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("loaded_at").alias("_first"),
        F.max("loaded_at").alias("_last"),
    )
    return (
        per_version.groupBy("measurement_date", "station_code")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("_n").alias("rows"),
            F.min("_first").alias("first_loaded_at"),
            F.max("_last").alias("last_loaded_at"),
        )
        .filter(F.col("versions") >= 2)
    )


def duplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Reading keys (NULL equal to NULL) stored two or more times."""
    return (
        raw.groupBy(*READING_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(F.col("copies") >= 2)
    )


def late_readings_report(raw: DataFrame, threshold: dt.timedelta = dt.timedelta(hours=26)) -> DataFrame:
    """Per station: readings, how many arrived later than ``threshold``, and the largest delay."""
    limit_us = int(threshold / dt.timedelta(microseconds=1))
    delay = micros_between(F.col("measurement_date"), F.col("loaded_at"))
    return (
        raw.filter(F.col("measurement_date").isNotNull())
        .withColumn("_delay", delay)
        .groupBy("station_code")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("_delay") > F.lit(limit_us)).alias("late"),
            (F.max("_delay") / F.lit(3.6e9)).alias("max_delay_hours"),
        )
    )


def null_profile_by_station(raw: DataFrame) -> DataFrame:
    readings = F.count(F.lit(1))
    incomplete = F.count_if(F.col("so2").isNull() | F.col("no2").isNull())
    return raw.groupBy("station_code").agg(
        readings.alias("readings"),
        *[F.count_if(F.col(p).isNull()).alias(f"null_{p}") for p in POLLUTANTS],
        (incomplete / readings).alias("incomplete_share"),
    )


def negative_readings(raw: DataFrame) -> DataFrame:
    """Raw rows with any concentration below zero, naming those columns in pollutant order."""
    names = F.array(*[F.when(F.col(p) < F.lit(0.0), F.lit(p)) for p in POLLUTANTS])
    any_negative = None
    for p in POLLUTANTS:
        c = F.coalesce(F.col(p) < F.lit(0.0), F.lit(False))
        any_negative = c if any_negative is None else any_negative | c
    return raw.filter(any_negative).select(
        F.col("id").alias("raw_id"),
        "measurement_date",
        "station_code",
        F.filter(names, lambda x: x.isNotNull()).alias("negatives"),
    )


def category_level_mismatch(analytics: DataFrame, scale: AqiScale = DEFAULT_SCALE) -> DataFrame:
    """Rows whose stored level or label disagrees with the PM2.5 rule or the level-to-label map."""
    expected = aqi_level_nullable("pm25_clean", scale)
    label = category_of_level("air_quality_index", scale)
    rows = analytics.select(
        "id",
        "pm25_clean",
        "air_quality_index",
        expected.alias("expected_level"),
        "pollution_category",
        label.alias("label_of_level"),
    )
    differs = ~F.col("air_quality_index").eqNullSafe(F.col("expected_level")) | ~F.col(
        "pollution_category"
    ).eqNullSafe(F.col("label_of_level"))
    return rows.filter(differs)


def station_name_conflicts(analytics: DataFrame) -> DataFrame:
    """Codes with several names and names with several codes (exact text, NULL pairs ignored).

    The distinct pairs are small next to the readings; each side then groups them, so a list
    holds the names of one code (or codes of one name), not readings.
    """
    pairs = (
        analytics.select("station_code", "station_name")
        .filter(F.col("station_code").isNotNull() & F.col("station_name").isNotNull())
        .distinct()
    )

    def side(kind: str, key: str, other: str) -> DataFrame:
        return (
            pairs.groupBy(key)
            .agg(F.sort_array(F.collect_list(other)).alias("others"))
            .select(
                F.lit(kind).alias("kind"),
                F.col(key).alias("value"),
                "others",
                F.size("others").cast("bigint").alias("pairs"),
            )
            .filter(F.col("pairs") >= 2)
        )

    return side("code", "station_code", "station_name").unionByName(side("name", "station_name", "station_code"))


def integrity_counts(raw: DataFrame, analytics: DataFrame, strict: bool = False) -> DataFrame:
    """One row of layer counts and raw missing-value counts; evaluating it fails when raw is
    empty (or, when ``strict``, when analytics is empty).

    Both layers are read in one pass (a union of the few columns needed) and one global
    aggregate, so the check costs one scan and no join.
    """
    tagged = raw.select(
        F.lit(True).alias("_raw"), *[F.col(p).isNull().alias(f"_n_{p}") for p in ("so2", "no2", "pm25")]
    ).unionByName(
        analytics.select(F.lit(False).alias("_raw"), *[F.lit(False).alias(f"_n_{p}") for p in ("so2", "no2", "pm25")])
    )
    counts = tagged.agg(
        F.count_if(F.col("_raw")).alias("raw_records"),
        F.count_if(~F.col("_raw")).alias("analytics_records"),
        *[F.count_if(F.col(f"_n_{p}")).alias(f"null_{p}") for p in ("so2", "no2", "pm25")],
    )
    def guarded(name: str, message: str, active: bool):
        c = F.col(name)
        if not active:
            return c.alias(name)
        fail = F.when(c == 0, F.raise_error(F.lit(message)).cast("bigint"))
        return F.coalesce(fail, c).alias(name)

    return counts.select(
        guarded("raw_records", "integrity check failed: raw layer is empty", True),
        guarded("analytics_records", "integrity check failed: analytics layer is empty", strict),
        "null_so2",
        "null_no2",
        "null_pm25",
    )


# Reference SQL (DuckDB) of the checks with default parameters.
UNTRANSFORMED_RAW_ROWS_SQL = """
SELECT id AS raw_id, measurement_date, station_code, station_name, loaded_at FROM raw_pollution r
WHERE NOT EXISTS (SELECT 1 FROM analytics_pollution a
                  WHERE a.hourly_timestamp = r.measurement_date AND a.station_code = r.station_code)
"""

RAW_CORRECTIONS_SQL = """
SELECT measurement_date, station_code, count(DISTINCT (so2, no2, o3, co, pm10, pm25)) AS versions,
       count(*) AS rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM raw_pollution WHERE measurement_date IS NOT NULL AND station_code IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT (so2, no2, o3, co, pm10, pm25)) >= 2
"""

DUPLICATE_RAW_ROWS_SQL = """
SELECT measurement_date, station_code, so2, no2, o3, co, pm10, pm25, count(*) AS copies, min(id) AS first_id,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM raw_pollution GROUP BY ALL HAVING count(*) >= 2
"""

LATE_READINGS_REPORT_SQL = """
SELECT station_code, count(*) AS readings,
       count(*) FILTER (WHERE date_diff('microsecond', measurement_date, loaded_at) > CAST(26 AS BIGINT) * 3600 * 1000000) AS late,
       max(date_diff('microsecond', measurement_date, loaded_at)) / 3.6e9 AS max_delay_hours
FROM raw_pollution WHERE measurement_date IS NOT NULL GROUP BY station_code
"""

NULL_PROFILE_BY_STATION_SQL = """
SELECT station_code, count(*) AS readings,
       count(*) FILTER (WHERE so2 IS NULL) AS null_so2, count(*) FILTER (WHERE no2 IS NULL) AS null_no2,
       count(*) FILTER (WHERE o3 IS NULL) AS null_o3, count(*) FILTER (WHERE co IS NULL) AS null_co,
       count(*) FILTER (WHERE pm10 IS NULL) AS null_pm10, count(*) FILTER (WHERE pm25 IS NULL) AS null_pm25,
       count(*) FILTER (WHERE so2 IS NULL OR no2 IS NULL) / count(*) AS incomplete_share
FROM raw_pollution GROUP BY station_code
"""

NEGATIVE_READINGS_SQL = """
SELECT id AS raw_id, measurement_date, station_code,
       list_filter([CASE WHEN so2 < 0 THEN 'so2' END, CASE WHEN no2 < 0 THEN 'no2' END,
                    CASE WHEN o3 < 0 THEN 'o3' END, CASE WHEN co < 0 THEN 'co' END,
                    CASE WHEN pm10 < 0 THEN 'pm10' END, CASE WHEN pm25 < 0 THEN 'pm25' END],
                   lambda x: x IS NOT NULL) AS negatives
FROM raw_pollution WHERE so2 < 0 OR no2 < 0 OR o3 < 0 OR co < 0 OR pm10 < 0 OR pm25 < 0
"""

CATEGORY_LEVEL_MISMATCH_SQL = """
SELECT * FROM (
  SELECT id, pm25_clean, air_quality_index,
         CASE WHEN pm25_clean IS NULL THEN NULL WHEN pm25_clean <= 12 THEN 1.0 WHEN pm25_clean <= 35.4 THEN 2.0
              WHEN pm25_clean <= 55.4 THEN 3.0 WHEN pm25_clean <= 150.4 THEN 4.0
              WHEN pm25_clean <= 250.4 THEN 5.0 ELSE 6.0 END AS expected_level,
         pollution_category,
         CASE trunc(air_quality_index) WHEN 1 THEN 'Good' WHEN 2 THEN 'Moderate'
              WHEN 3 THEN 'Unhealthy for Sensitive Groups' WHEN 4 THEN 'Unhealthy'
              WHEN 5 THEN 'Very Unhealthy' WHEN 6 THEN 'Hazardous' ELSE 'Unknown' END AS label_of_level
  FROM analytics_pollution)
WHERE air_quality_index IS DISTINCT FROM expected_level OR pollution_category IS DISTINCT FROM label_of_level
"""

STATION_NAME_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT station_code, station_name FROM analytics_pollution
           WHERE station_code IS NOT NULL AND station_name IS NOT NULL)
SELECT 'code' AS kind, station_code AS value, list_sort(list(station_name)) AS others, count(*) AS pairs
FROM p GROUP BY station_code HAVING count(*) >= 2
UNION ALL
SELECT 'name', station_name, list_sort(list(station_code)), count(*)
FROM p GROUP BY station_name HAVING count(*) >= 2
"""

VERIFY_INTEGRITY_SQL = """
SELECT (SELECT count(*) FROM raw_pollution) AS raw_records,
       (SELECT count(*) FROM analytics_pollution) AS analytics_records,
       (SELECT count(*) FILTER (WHERE so2 IS NULL) FROM raw_pollution) AS null_so2,
       (SELECT count(*) FILTER (WHERE no2 IS NULL) FROM raw_pollution) AS null_no2,
       (SELECT count(*) FILTER (WHERE pm25 IS NULL) FROM raw_pollution) AS null_pm25
"""
