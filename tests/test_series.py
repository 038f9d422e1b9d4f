"""Estimates of missing PM2.5: how good they are, and that a sensor has no part in its own day's."""

from pyspark.sql import functions as F

from airledger.operators.series import estimate_pm25
from airledger.schema import RAW_SCHEMA
from airledger.sources import tables


def estimates(raw):
    return {r["id"]: (r["pm25"], r["pm25_estimate"], r["level"]) for r in estimate_pm25(raw).collect()}


def test_error_is_at_most_half_of_the_station_mean(spark, data_root):
    for folder in ("sf0.001", "odd"):
        raw = tables.raw(spark, f"{data_root}/{folder}").toPandas()
        found = estimates(tables.raw(spark, f"{data_root}/{folder}"))
        assert len(found) == len(raw) and all(0 <= e < float("inf") for _, e, _ in found.values())
        raw["day"], raw["code"] = raw["measurement_date"].dt.date.astype(str), raw["station_code"].fillna("NULL")
        known = raw[(raw["pm25"] >= 0) & (raw["pm25"] < float("inf"))]
        station = known.groupby("code")["pm25"].agg(["sum", "count"]).loc[known["code"]].to_numpy()
        day = known.groupby(["code", "day"])["pm25"].transform("sum"), known.groupby(["code", "day"])["pm25"].transform("count")
        usual = ((station[:, 0] - day[0]) / (station[:, 1] - day[1]).where(lambda n: n > 0)).fillna(known["pm25"].mean())
        baseline = (usual - known["pm25"]).abs().mean()
        error = sum(abs(found[i][1] - v) for i, v in zip(known["id"], known["pm25"])) / len(known)
        assert error <= baseline / 2


def test_own_day_has_no_part(spark, data_root):
    raw = tables.raw(spark, f"{data_root}/sf0.001").where("measurement_date < '2024-01-20'")
    station, day = raw.where("pm25 > 0").select("station_code", F.to_date("measurement_date")).first()
    own = (F.col("station_code") == station) & (F.to_date("measurement_date") == F.lit(day))
    changed = raw.withColumn("pm25", F.when(own, 999.0).otherwise(F.col("pm25")))
    ids = {r["id"] for r in raw.where(own).select("id").collect()}
    before, after = estimates(raw), estimates(changed)
    assert ids and all(abs(before[i][1] - after[i][1]) < 1e-6 for i in ids)
    assert any(before[i][1] != after[i][1] for i in before.keys() - ids)


def test_tables_without_values(spark):
    assert estimates(spark.createDataFrame([], RAW_SCHEMA)) == {}
    row = tuple(1 if f.name == "id" else None for f in RAW_SCHEMA.fields)
    assert estimates(spark.createDataFrame([row], RAW_SCHEMA)) == {1: (None, 0.0, 1)}
