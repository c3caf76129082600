"""Table readers with declared schemas, and the writer every job uses."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from cinerank.schemas import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Only the declared columns are read; the Parquet reader prunes the rest
    and receives any later filters as pushed predicates.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def register_views(spark: SparkSession, **frames: DataFrame) -> None:
    """Name frames as temporary views so SQL text can query them."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a frame as Parquet; replaces earlier contents, all partitions of them, by default."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_version(df: DataFrame, target: str, version: str | None = None) -> str:
    """Write a frame as a new ``version=<stamp>`` folder below ``target`` and return that folder.

    Jobs that read an older version go on undisturbed.
    """
    version = version or datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    out = f"{target.rstrip('/')}/version={version}"
    write_table(df, out)
    return out


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a dimension table over JDBC, split into ranges of ``column`` when given."""
    props = dict(properties or {})
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions or 1, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict[str, str] | None = None) -> None:
    """Write a result table over JDBC; replaces the table by default."""
    df.write.mode(mode).jdbc(url, table, properties=dict(properties or {}))
