"""Relational database tables through JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 5000,
               mode: str = "overwrite") -> None:
    """Replace (or append to) a database table, inserting rows in batches of ``batch_size``.

    Each partition inserts through its own connection, so the number of
    partitions bounds the number of concurrent connections; coalesce the
    frame first to respect the database's connection limit.
    """
    (df.write.mode(mode).option("batchsize", batch_size).option("truncate", "false")
       .jdbc(url, table, properties=properties or {}))


def read_jdbc(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})
