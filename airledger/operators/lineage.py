"""Readings and the delivered lines behind them: one current version of each, and where a figure came from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.operators import ingest
from airledger.schema import POLLUTANTS


def identified_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepted lines, typed, that came with a time and a station code of their own."""
    annotated = ingest.annotate(ingest.with_file(lines, files), F.col("arrived_at"))
    sent = [F.trim(f"_t_{c}") != "" for c in ("measurement_date", "station_code")]
    found = annotated.where(F.col("reject_reason").isNull() & sent[0] & sent[1])
    return found.select("arrived_at", *ingest.CONFORMED_COLUMNS)


def merge_deliveries(daily: tuple[DataFrame, DataFrame], live: tuple[DataFrame, DataFrame]) -> DataFrame:
    """The current version of every reading, from the files and lines of the daily and the live folder.

    Each pollutant has its last known value: later lines correct it, but a later line without a value
    erases nothing. At equal arrival a live file counts as later than a daily one. ``daily_lines`` and
    ``live_lines`` count the lines behind a reading; ``corrected`` counts the pollutants whose known values
    differ. One aggregation, combined before it shuffles, does all of it.
    """
    parts = [identified_lines(*folder).withColumn("live", F.lit(i)) for i, folder in enumerate((daily, live))]
    order = F.struct("arrived_at", "live", "file_id", "line_no")
    corrected = reduce(Column.__add__, [F.coalesce((F.min(p) != F.max(p)).cast("int"), F.lit(0)) for p in POLLUTANTS])
    return parts[0].unionByName(parts[1]).groupBy("station_code", "measurement_date").agg(
        *[F.max_by(p, F.when(F.col(p).isNotNull(), order)).alias(p) for p in POLLUTANTS],
        F.count_if(F.col("live") == 0).alias("daily_lines"),
        F.count_if(F.col("live") == 1).alias("live_lines"),
        corrected.alias("corrected"),
    )


def trace_readings(analytics: DataFrame, raw: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """For every analytics row (by ``id``) the raw row and the delivered line that it came from.

    The raw row is the first of its station and time, stored by the time of the transform, whose values are
    those of the analytics row (a missing one was filled with 0). The line is the last one delivered
    before that load with the raw row's values. ``finding`` is ``traced`` or names what is missing:
    ``no_raw_row``, ``values_differ`` or ``no_line``.
    """
    stored = raw.select(*[F.col(c).alias(f"r_{c}") for c in ("id", "station_code", "measurement_date", "loaded_at", *POLLUTANTS)])
    here = (
        (F.col("station_code") == F.col("r_station_code"))
        & (F.col("hourly_timestamp") == F.col("r_measurement_date"))
        & (F.col("r_loaded_at") <= F.col("transformed_at"))
    )
    equal = reduce(Column.__and__, [F.coalesce(f"r_{p}", F.lit(0.0)) == F.col(f"{p}_clean") for p in POLLUTANTS])
    wanted = ("id", "station_code", "hourly_timestamp", "transformed_at", *[f"{p}_clean" for p in POLLUTANTS])
    sources = analytics.select(*wanted).join(stored, here, "left").groupBy("id").agg(
        F.count("r_id").alias("candidates"), F.min(F.when(equal, F.struct(*stored.columns))).alias("raw")
    ).select("id", "candidates", "raw.*")

    delivered = identified_lines(files, lines).drop("station_name")
    same = (
        (F.col("r_station_code") == F.col("station_code"))
        & (F.col("r_measurement_date") == F.col("measurement_date"))
        & (F.col("arrived_at") <= F.col("r_loaded_at"))
    )
    same = reduce(Column.__and__, [F.col(f"r_{p}").eqNullSafe(F.col(p)) for p in POLLUTANTS], same)
    finding = (
        F.when(F.col("candidates") == 0, "no_raw_row").when(F.col("raw_id").isNull(), "values_differ")
        .when(F.col("line.file_id").isNull(), "no_line").otherwise("traced")
    )
    place = F.when(F.col("file_id").isNotNull(), F.struct("arrived_at", "file_id", "line_no"))
    found = sources.join(delivered, same, "left").groupBy("id", "candidates", F.col("r_id").alias("raw_id")).agg(F.max(place).alias("line"))
    return found.select("id", "raw_id", "line.file_id", "line.line_no", finding.alias("finding"))


# Reference SQL (DuckDB).
_DAILY_LINES_SQL = f"""
SELECT * FROM ({ingest.LANDED_ANNOTATED_SQL})
WHERE reject_reason IS NULL AND trim(measurement_date) <> '' AND trim(station_code) <> ''
"""
_LIVE_LINES_SQL = _DAILY_LINES_SQL.replace("reading_files", "live_files").replace("reading_rows", "live_rows")

MERGE_DELIVERIES_SQL = f"""
WITH l AS (SELECT *, 0 AS live FROM ({_DAILY_LINES_SQL}) UNION ALL SELECT *, 1 AS live FROM ({_LIVE_LINES_SQL})),
o AS (SELECT *, row_number() OVER (PARTITION BY code, ts ORDER BY arrived_at, live, file_id, line_no) AS place FROM l)
SELECT code AS station_code, ts AS measurement_date,
       {', '.join(f'arg_max(v_{p}, place) FILTER (WHERE v_{p} IS NOT NULL) AS {p}' for p in POLLUTANTS)},
       count(*) FILTER (WHERE live = 0) AS daily_lines, count(*) FILTER (WHERE live = 1) AS live_lines,
       {' + '.join(f'CAST(count(DISTINCT v_{p}) > 1 AS INTEGER)' for p in POLLUTANTS)} AS corrected
FROM o GROUP BY ALL
"""

TRACE_READINGS_SQL = f"""
WITH c AS (SELECT a.id, r.id AS rid, {' AND '.join(f'coalesce(r.{p}, 0) = a.{p}_clean' for p in POLLUTANTS)} AS same
           FROM analytics_pollution a JOIN raw_pollution r
             ON r.station_code = a.station_code AND r.measurement_date = a.hourly_timestamp AND r.loaded_at <= a.transformed_at),
s AS (SELECT id, min(rid) FILTER (WHERE same) AS raw_id FROM c GROUP BY id),
d AS (SELECT s.id, l.file_id, l.line_no,
             row_number() OVER (PARTITION BY s.id ORDER BY l.arrived_at DESC, l.file_id DESC, l.line_no DESC) AS place
      FROM s JOIN raw_pollution r ON r.id = s.raw_id JOIN ({_DAILY_LINES_SQL}) l
        ON l.code = r.station_code AND l.ts = r.measurement_date AND l.arrived_at <= r.loaded_at
       AND {' AND '.join(f'l.v_{p} IS NOT DISTINCT FROM r.{p}' for p in POLLUTANTS)})
SELECT a.id, s.raw_id, d.file_id, d.line_no,
       CASE WHEN s.id IS NULL THEN 'no_raw_row' WHEN s.raw_id IS NULL THEN 'values_differ'
            WHEN d.file_id IS NULL THEN 'no_line' ELSE 'traced' END AS finding
FROM analytics_pollution a LEFT JOIN s ON s.id = a.id LEFT JOIN d ON d.id = a.id AND d.place = 1
"""
