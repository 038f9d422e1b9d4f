"""Whether a measure worked: each station's change after a date, beyond that of all other stations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airledger.functions.timeparts import ntz
from airledger.operators.series import measured

#: Decimals to which two effects must agree to count as equally large; sums differ in the last bits.
TIE_DECIMALS = 9


def policy_effect(raw: DataFrame, start: dt.date, days: int = 28, pollutant: str = "no2") -> DataFrame:
    """Difference in differences per station over ``days`` before ``start`` and as many from it on.

    A station's gap on a date is its daily mean minus the mean of the other stations' daily means; of
    readings stored more than once the latest row counts. ``effect`` is the mean gap after less the mean
    gap before. ``placebo_share`` is the share of stations whose effect is at least as large in either direction: a
    measure at one station is only believable where few others changed as much. Stations without a gap on
    both sides have no row, and neither have rows without a station, a time or a measured value.

    Windows see one row per station on a date, and one per station at the end.
    """
    first = dt.datetime.combine(start, dt.time())
    span = dt.timedelta(days=days)
    time = F.col("measurement_date")
    rows = raw.where((time >= ntz(first - span)) & (time < ntz(first + span)) & F.col("station_code").isNotNull())
    rows = rows.select("id", "station_code", "measurement_date", measured(pollutant).alias("value")).where("value IS NOT NULL")
    latest = rows.groupBy("station_code", "measurement_date").agg(F.max_by("value", "id").alias("value"))
    daily = latest.groupBy("station_code", time.cast("date").alias("day")).agg(F.avg("value").alias("own"))
    day = Window.partitionBy("day")
    others = (F.sum("own").over(day) - F.col("own")) / F.nullif(F.count("own").over(day) - 1, F.lit(0))
    gaps = daily.select("station_code", (F.col("day") >= F.lit(start)).alias("after"), (F.col("own") - others).alias("gap"))
    before, after = (F.when(F.col("after") == side, F.col("gap")) for side in (False, True))
    effects = gaps.groupBy("station_code").agg(
        F.count(before).alias("days_before"), F.count(after).alias("days_after"), (F.avg(after) - F.avg(before)).alias("effect")
    ).where("effect IS NOT NULL")
    share = F.cume_dist().over(Window.orderBy(F.round(F.abs("effect"), TIE_DECIMALS).desc()))
    return effects.withColumn("placebo_share", share)


# Reference SQL (DuckDB), for NO2 in the 28 days before and after 15 February 2024.
POLICY_EFFECT_SQL = """
WITH r AS (SELECT station_code, measurement_date, arg_max(no2, id) AS v FROM raw_pollution
           WHERE station_code IS NOT NULL AND measurement_date >= '2024-01-18' AND measurement_date < '2024-03-14'
             AND no2 >= 0 AND isfinite(no2) GROUP BY ALL),
d AS (SELECT station_code, CAST(measurement_date AS DATE) AS day, avg(v) AS own FROM r GROUP BY ALL),
g AS (SELECT a.station_code, a.day, any_value(a.own) - avg(b.own) AS gap
      FROM d a JOIN d b ON a.day = b.day AND a.station_code <> b.station_code GROUP BY ALL),
e AS (SELECT station_code, count(*) FILTER (WHERE day < '2024-02-15') AS days_before,
             count(*) FILTER (WHERE day >= '2024-02-15') AS days_after,
             avg(gap) FILTER (WHERE day >= '2024-02-15') - avg(gap) FILTER (WHERE day < '2024-02-15') AS effect
      FROM g GROUP BY ALL)
SELECT *, (SELECT avg(CAST(round(abs(o.effect), 9) >= round(abs(e.effect), 9) AS INTEGER)) FROM e o WHERE o.effect IS NOT NULL)
FROM e WHERE effect IS NOT NULL
"""
