import datetime as dt

import pytest
from pyspark.sql import functions as F

from airledger.functions import (
    round2,
)


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr).first()[0]


def test_round2_uses_decimal_value(spark):
    df = spark.createDataFrame([(1.00,), (1.01,)], "x double")
    assert df.agg(round2(F.avg("x"))).first()[0] == 1.01
    assert one(spark, round2("x"), 2.675, "x double") == 2.68
    assert one(spark, round2("x"), -2.675, "x double") == -2.68
    assert one(spark, round2("x"), None, "x double") is None


def test_repeated_header_name_is_no_reordering(spark):
    from airledger.operators.ingest import header_drift

    headers = [(1, "a", "SO2,SO2,NO2"), (2, "b", "NO2,SO2,NO2")]
    drift = header_drift(spark.createDataFrame(headers, "file_id long, file_name string, header_line string"))
    assert {r["file_id"]: r["reordered"] for r in drift.collect()} == {1: False, 2: True}
