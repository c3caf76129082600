"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cinerank.session import scratch_path

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it again.

    Later steps neither compute it anew nor depend on executors that may be
    lost, so the shuffle files behind it are deleted at once.
    """
    conf, path = df.sparkSession.conf, scratch_path(df.sparkSession, name)
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
