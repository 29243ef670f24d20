"""Helpers shared by the ready-to-run jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox import tables
from farebox.session import new_work_dir, prepare


def start(spark: SparkSession) -> SparkSession:
    return prepare(spark)


def load(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    return tables.read_table(spark, root, name, list(columns) or None)


def work_dir(spark: SparkSession, job: str) -> str:
    return new_work_dir(spark, job)
