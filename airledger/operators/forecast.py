"""Day-ahead probability that a station reaches an unhealthy level (a spike day).

Features of (station, day D) use only days before D, so a forecast never sees its own day:

* the station's share of spike days so far (its base rate);
* whether the station's latest earlier day was a spike, and its share over its last 7 days;
* the network's share of stations spiking on the station's latest earlier day.

The forecast is the station's base rate shrunk toward the network's rate (empirical Bayes);
:func:`fit_weights` fits a linear blend of all features on earlier days for comparison. Everything is window functions over
one row per station and day, partitioned by station; a station's partition holds one row per
day of history, bounded by the calendar, not by the number of readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SPIKE_LEVEL = 4.0


def station_days(analytics: DataFrame, spike_level: float = SPIKE_LEVEL) -> DataFrame:
    """One row per station and date: peak level and whether it was a spike day."""
    return (
        analytics.filter(F.col("station_code").isNotNull() & F.col("measurement_date").isNotNull())
        .groupBy("station_code", "measurement_date")
        .agg(F.max("air_quality_index").alias("peak_level"))
        .withColumn("spike", (F.col("peak_level") >= F.lit(spike_level)).cast("double"))
    )


FEATURES = ("base_rate", "prev_network_share")


def forecast_features(analytics: DataFrame, spike_level: float = SPIKE_LEVEL) -> DataFrame:
    """Per station and date: the spike label and features built from earlier days only."""
    days = station_days(analytics, spike_level)
    w = Window.partitionBy("station_code").orderBy("measurement_date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    history = F.count(F.lit(1)).over(before)
    per_station = (
        days.withColumn("_history", history)
        .withColumn("base_rate", F.when(F.col("_history") > 0, F.sum("spike").over(before) / F.col("_history")).otherwise(F.lit(0.0)))
        .withColumn("_prev_date", F.lag("measurement_date").over(w))
        .withColumn("prev_spike", F.coalesce(F.lag("spike").over(w), F.lit(0.0)))
        .withColumn("recent_share", F.coalesce(F.avg("spike").over(w.rowsBetween(-7, -1)), F.lit(0.0)))
    )
    network = days.groupBy(F.col("measurement_date").alias("_net_date")).agg(F.avg("spike").alias("_net"))
    joined = per_station.join(network, per_station["_prev_date"] == network["_net_date"], "left")
    return joined.select(
        "station_code",
        "measurement_date",
        "spike",
        "_history",
        "base_rate",
        "prev_spike",
        "recent_share",
        F.coalesce(F.col("_net"), F.lit(0.0)).alias("prev_network_share"),
    )


def fit_weights(train: DataFrame, ridge: float = 1e-3) -> list[float]:
    """Least-squares weights (intercept first) of the spike label on the features.

    X'X and X'y are sums over rows, computed in one distributed aggregate; only the small
    (features + 1)^2 system reaches the driver.
    """
    import numpy as np

    cols = [F.lit(1.0)] + [F.col(f) for f in FEATURES]
    k = len(cols)
    sums = [F.sum(cols[a] * cols[b]).alias(f"xx_{a}_{b}") for a in range(k) for b in range(a, k)]
    sums += [F.sum(cols[a] * F.col("spike")).alias(f"xy_{a}") for a in range(k)]
    r = train.agg(*sums).first()
    if r is None or r["xx_0_0"] is None:
        return [0.0, 1.0] + [0.0] * (k - 2)
    xx = np.zeros((k, k))
    for a in range(k):
        for b in range(a, k):
            xx[a, b] = xx[b, a] = r[f"xx_{a}_{b}"]
    xy = np.array([r[f"xy_{a}"] for a in range(k)])
    return [float(v) for v in np.linalg.solve(xx + ridge * np.eye(k), xy)]


def spike_forecast(analytics: DataFrame, cutoff: dt.date = dt.date(2024, 3, 1),
                   spike_level: float = SPIKE_LEVEL, prior_days: float = 5.0) -> DataFrame:
    """``p_spike`` per station and forecast date on or after ``cutoff``.

    The station's spike share before D, shrunk toward the whole network's share before D by
    ``prior_days`` pseudo-days (empirical Bayes): a station with little history borrows the
    network's rate instead of scoring 0, and a long history dominates its own estimate.
    """
    feats = forecast_features(analytics, spike_level)
    days = station_days(analytics, spike_level)
    per_date = days.groupBy("measurement_date").agg(F.sum("spike").alias("_s"), F.count(F.lit(1)).alias("_n"))
    # One row per date: the running totals window is bounded by the calendar.
    upto = Window.orderBy("measurement_date").rowsBetween(Window.unboundedPreceding, -1)
    network = per_date.select(
        F.col("measurement_date").alias("_d"),
        F.coalesce(F.sum("_s").over(upto) / F.sum("_n").over(upto), F.lit(0.0)).alias("_network_rate"),
    )
    joined = feats.filter(F.col("measurement_date") >= F.lit(cutoff)).join(
        network, F.col("measurement_date") == F.col("_d"), "left"
    )
    spikes = F.col("base_rate") * F.col("_history")
    prior = F.lit(prior_days)
    p = (spikes + prior * F.coalesce(F.col("_network_rate"), F.lit(0.0))) / (F.col("_history") + prior)
    return joined.select("station_code", F.col("measurement_date").alias("forecast_date"), p.alias("p_spike"))


def baseline_forecast(analytics: DataFrame, cutoff: dt.date = dt.date(2024, 3, 1),
                      spike_level: float = SPIKE_LEVEL) -> DataFrame:
    """The reference score: the station's share of spike days before D (0 with no history)."""
    days = station_days(analytics, spike_level)
    before = Window.partitionBy("station_code").orderBy("measurement_date").rowsBetween(Window.unboundedPreceding, -1)
    n = F.count(F.lit(1)).over(before)
    share = F.when(n > 0, F.sum("spike").over(before) / n).otherwise(F.lit(0.0))
    return days.select(
        "station_code", F.col("measurement_date").alias("forecast_date"), share.alias("p_spike"), "spike"
    ).filter(F.col("forecast_date") >= F.lit(cutoff))


def roc_auc(scored: DataFrame, score: str = "p_spike", label: str = "spike") -> float:
    """Area under the ROC curve with ties counted half, from one grouped pass.

    Rows collapse to one row per distinct score before the window, so the ordered window runs
    over distinct scores, not over all rows.
    """
    per_score = scored.groupBy(score).agg(
        F.sum(F.col(label)).alias("_pos"), F.sum(F.lit(1.0) - F.col(label)).alias("_neg")
    )
    w = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(w), F.lit(0.0)))
    r = ranked.agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("num"),
        F.sum("_pos").alias("p"),
        F.sum("_neg").alias("n"),
    ).first()
    if not r["p"] or not r["n"]:
        return float("nan")
    return float(r["num"]) / (float(r["p"]) * float(r["n"]))
