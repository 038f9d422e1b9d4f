"""Copying layer tables to and from a relational database over JDBC.

Reads are split into ``num_partitions`` range queries on a numeric column (the ``id`` of every
layer), so a large table is fetched by many tasks in parallel rather than through one
connection; writes insert in batches from every task. The JDBC driver jar must be on the
cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str = "id",
    num_partitions: int = 64,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range scans over ``partition_column``."""
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT min({partition_column}) AS lo, max({partition_column}) AS hi FROM {table}", **props)
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **props)
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return reader.options(
        partitionColumn=partition_column,
        lowerBound=str(bounds["lo"]),
        upperBound=str(int(bounds["hi"]) + 1),
        numPartitions=str(num_partitions),
    ).load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append", batch_size: int = 10000, max_connections: int = 32) -> None:
    """Insert ``df`` into ``table``; at most ``max_connections`` tasks write at once."""
    out = df if df.rdd.getNumPartitions() <= max_connections else df.coalesce(max_connections)
    (
        out.write.format("jdbc")
        .options(url=url, dbtable=table, batchsize=str(batch_size), **dict(properties or {}))
        .mode(mode)
        .save()
    )


def copy_layers_to_database(layers: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None,
                            prefix: str = "") -> dict[str, int]:
    """Write each named layer to ``<prefix><name>`` and return the rows written per table."""
    written = {}
    for name, df in layers.items():
        write_jdbc(df, url, f"{prefix}{name}", properties, mode="overwrite")
        written[name] = read_jdbc(df.sparkSession, url, f"{prefix}{name}", properties).count()
    return written
