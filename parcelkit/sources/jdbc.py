"""Relational databases over JDBC: partitioned reads and table writes.

A read is split into ``num_partitions`` ranges of a numeric key between its
smallest and largest value, so executors query the database in parallel.
The first and last ranges are open-ended, so no row at an edge is lost or
read twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: Mapping[str, str]) -> tuple:
    """(min, max) of ``key``, computed by the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    return row[0], row[1]


def read_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """The table read in parallel ranges of ``key``."""
    props = dict(properties or {})
    lo, hi = key_bounds(spark, url, table, key, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1, numPartitions=num_partitions, properties=props
    )


def write_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                mode: str = "errorifexists") -> None:
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))
