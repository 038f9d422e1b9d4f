"""Readings made complete: PM2.5 estimated where its sensor failed, and hourly series without holes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airledger.functions.aqi import aqi_level
from airledger.functions.timeparts import ntz
from airledger.schema import DEFAULT_LIMITS, DEFAULT_SCALE, POLLUTANTS, AqiScale, OutlierLimits


def measured(pollutant: str) -> Column:
    """The value where the sensor gave one; NaN, infinities and negative error codes are NULL."""
    c = F.col(pollutant)
    return F.when((c >= 0) & (c < float("inf")), c)


def estimate_pm25(raw: DataFrame, scale: AqiScale = DEFAULT_SCALE, limits: OutlierLimits = DEFAULT_LIMITS) -> DataFrame:
    """Every raw row with an estimate of its PM2.5 that its own sensor had no part in that day.

    The first of these that the data allow:

    1. the row's PM10 times the station's ratio of PM2.5 to PM10 on other dates;
    2. the station's mean on other dates times how far other stations are above theirs in that hour;
    3. that mean; 4. the mean of all other stations; 5. zero.

    Returns ``id``, ``pm25``, ``pm25_estimate`` and ``level``, the health level of ``pm25`` or, where it is
    NULL, of the estimate. Sums are kept by station and date, so that leaving a day out is a
    subtraction; windows only see one row for each station and date, or hour.
    """
    plausible = F.when(measured("pm10") <= limits.pm10, F.col("pm10"))
    rows = raw.select(
        "id", "pm25", F.col("station_code").alias("code"), F.col("measurement_date").cast("date").alias("day"),
        F.date_trunc("hour", F.col("measurement_date").cast("timestamp")).alias("hour"),
        measured("pm25").alias("value"), plausible.alias("pm10"),
    )
    paired = F.col("pm10").isNotNull() & (F.col("value") <= limits.pm25)
    sums = {
        "n": F.count("value"), "total": F.sum("value"),
        "fine": F.sum(F.when(paired, F.col("value"))), "coarse": F.sum(F.when(paired, F.col("pm10"))),
    }
    days = rows.groupBy("code", "day").agg(*[F.coalesce(v, F.lit(0)).alias(c) for c, v in sums.items()])
    station, everyone = Window.partitionBy("code"), days.agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    elsewhere = (everyone.select("total").scalar() - F.sum("total").over(station)) / F.nullif(
        everyone.select("n").scalar() - F.sum("n").over(station), F.lit(0)
    )
    other = {c: F.sum(c).over(station) - F.col(c) for c in sums}
    usual = F.coalesce(other["total"] / F.nullif(other["n"], F.lit(0)), elsewhere, F.lit(0.0))
    # A difference of sums that should be 0 may miss it by a rounding error.
    ratio = F.when(other["coarse"] > 1e-6, F.greatest(other["fine"], F.lit(0.0)) / other["coarse"])
    days = days.select(
        F.col("code").alias("_code"), F.col("day").alias("_day"), F.greatest(usual, F.lit(0.0)).alias("usual"), ratio.alias("ratio")
    )
    rows = rows.join(days, F.expr("code <=> _code AND day <=> _day"), "left").drop("_code", "_day")

    above = F.col("value") / F.greatest("usual", F.lit(1.0))
    hours = rows.groupBy("code", "hour").agg(F.coalesce(F.sum(above), F.lit(0.0)).alias("above"), F.count("value").alias("n"))
    hour = Window.partitionBy("hour")
    others = (F.sum("above").over(hour) - F.col("above")) / F.nullif(F.sum("n").over(hour) - F.col("n"), F.lit(0))
    hours = hours.select(F.col("code").alias("_code"), F.col("hour").alias("_hour"), F.greatest(others, F.lit(0.0)).alias("others"))
    rows = rows.join(hours, F.expr("code <=> _code AND hour <=> _hour"), "left")

    by_network = F.col("usual") * F.coalesce(F.when(F.col("hour").isNotNull(), F.col("others")), F.lit(1.0))
    estimate = F.coalesce(F.col("pm10") * F.col("ratio"), by_network)
    rows = rows.select("id", "pm25", estimate.alias("pm25_estimate"))
    return rows.withColumn("level", aqi_level(F.coalesce("pm25", "pm25_estimate"), scale).cast("int"))


def hourly_panel(raw: DataFrame, start: dt.date, end: dt.date, max_gap: int = 3) -> DataFrame:
    """One row for each station and clock hour from ``start`` to ``end``, both included.

    Of readings with the same station and time the one with the smallest id counts. A pollutant's value is
    the mean of the hour's valid ones. Up to ``max_gap`` hours without a value are filled on the straight
    line between their neighbours; longer gaps, and those at either end, stay NULL. ``readings`` counts
    the hour's readings and ``filled`` its filled values. Windows see the hours of one station only.
    """
    time = F.col("measurement_date")
    first, last = dt.datetime.combine(start, dt.time()), dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    period = raw.filter((time >= ntz(first)) & (time < ntz(last)) & F.col("station_code").isNotNull())
    once = period.groupBy("station_code", "measurement_date").agg(F.min(F.struct("id", *POLLUTANTS)).alias("r"))
    once = once.select("station_code", "measurement_date", *[f"r.{p}" for p in POLLUTANTS])
    hour = F.timestamp_diff("HOUR", ntz(first), time).cast("int").alias("h")
    # Infinite values stay: only NULL, NaN and negative values are missing here.
    valid = {p: F.when((F.col(p) >= 0) & ~F.isnan(p), F.col(p)) for p in POLLUTANTS}
    hours = once.groupBy("station_code", hour).agg(F.count(F.lit(1)).alias("readings"), *[F.avg(v).alias(p) for p, v in valid.items()])
    count = ((end - start).days + 1) * 24
    grid = hours.select("station_code").distinct().withColumn("h", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    panel = grid.join(hours, ["station_code", "h"], "left")

    # The next known value is the last one of the hours in falling order, which takes one pass.
    station = Window.partitionBy("station_code")
    before, after = (station.orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in (F.asc("h"), F.desc("h")))
    known = {p: F.when(F.col(p).isNotNull(), F.struct("h", p)) for p in POLLUTANTS}
    panel = panel.select(
        "*",
        *[F.last(k, ignorenulls=True).over(before).alias(f"{p}_before") for p, k in known.items()],
        *[F.last(k, ignorenulls=True).over(after).alias(f"{p}_after") for p, k in known.items()],
    )
    values, filled = [], F.lit(0)
    for p in POLLUTANTS:
        a, b = F.col(f"{p}_before"), F.col(f"{p}_after")
        short = F.col(p).isNull() & (b["h"] - a["h"] - 1 <= max_gap)
        line = a[p] + (b[p] - a[p]) * (F.col("h") - a["h"]) / (b["h"] - a["h"])
        values.append(F.when(short, line).otherwise(F.col(p)).alias(p))
        filled = filled + F.coalesce(short.cast("int"), F.lit(0))
    return panel.select(
        "station_code", F.timestamp_add("HOUR", F.col("h"), ntz(first)).alias("hour"),
        F.coalesce("readings", F.lit(0)).alias("readings"), *values, filled.alias("filled"),
    )


def _panel_sql() -> str:
    valid = ", ".join(f"avg(CASE WHEN {p} >= 0 AND NOT isnan({p}) THEN {p} END) AS {p}" for p in POLLUTANTS)
    near = ", ".join(
        f"last_value(CASE WHEN {p} IS NOT NULL THEN h END IGNORE NULLS) OVER b AS {p}_h0, last_value({p} IGNORE NULLS) OVER b AS {p}_0, "
        f"first_value(CASE WHEN {p} IS NOT NULL THEN h END IGNORE NULLS) OVER a AS {p}_h1, first_value({p} IGNORE NULLS) OVER a AS {p}_1"
        for p in POLLUTANTS
    )
    short = {p: f"({p} IS NULL AND {p}_h1 - {p}_h0 - 1 <= 3)" for p in POLLUTANTS}
    values = ", ".join(
        f"CASE WHEN {short[p]} THEN {p}_0 + ({p}_1 - {p}_0) * (h - {p}_h0) / ({p}_h1 - {p}_h0) ELSE {p} END AS {p}" for p in POLLUTANTS
    )
    filled = " + ".join(f"coalesce(CAST({short[p]} AS INTEGER), 0)" for p in POLLUTANTS)
    return f"""
WITH o AS (SELECT * FROM raw_pollution WHERE station_code IS NOT NULL
             AND measurement_date >= TIMESTAMP '2024-01-01' AND measurement_date < TIMESTAMP '2024-03-31'
           QUALIFY row_number() OVER (PARTITION BY station_code, measurement_date ORDER BY id) = 1),
h AS (SELECT station_code, date_diff('hour', TIMESTAMP '2024-01-01', date_trunc('hour', measurement_date)) AS h,
             count(*) AS readings, {valid} FROM o GROUP BY 1, 2),
g AS (SELECT * FROM (SELECT DISTINCT station_code FROM h), (SELECT unnest(range(2160)) AS h)),
p AS (SELECT * FROM g LEFT JOIN h USING (station_code, h)),
n AS (SELECT *, {near} FROM p
      WINDOW b AS (PARTITION BY station_code ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             a AS (PARTITION BY station_code ORDER BY h ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT station_code, TIMESTAMP '2024-01-01' + to_hours(h) AS hour, coalesce(readings, 0) AS readings, {values}, {filled} AS filled FROM n
"""


# Reference SQL (DuckDB) of the hourly panel from 2024-01-01 to 2024-03-30 with gaps of up to three hours filled.
HOURLY_PANEL_SQL = _panel_sql()
