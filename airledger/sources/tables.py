"""Reading the layer tables and landing tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW = "raw_pollution"
ANALYTICS = "analytics_pollution"
AUDIT = "audit_log"
LANDED_FILES = "reading_files"
LANDED_LINES = "reading_rows"
LIVE_FILES = "live_files"
LIVE_LINES = "live_rows"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table ``<tables_dir>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW)


def analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ANALYTICS)


def audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, AUDIT)


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED_FILES)


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED_LINES)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame over the cluster's cores when its scan yields fewer partitions.

    For CPU-heavy row work on inputs stored as a few large row groups; on inputs that already
    split into many partitions this is a no-op and adds no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
