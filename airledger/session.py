"""Session helpers: time zone pinning and the shared folder for lineage cuts and scratch data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Readings carry no zone; pin the session zone so date and hour functions agree everywhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (checkpoint dir as a fallback).

    Raises when neither is set: a machine-local temporary folder is never a valid place for
    data that executors on other hosts must read back.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return d.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unique folder path under the shared folder (not created here)."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """The DataFrame as a Parquet table in a new folder under the shared folder, computed once."""
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
