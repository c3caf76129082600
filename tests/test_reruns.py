"""Reruns into one target, frequent pairs, late arrivals and strict readers."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cinerank.operators import cleaning, statistics
from cinerank.plans.ingest import run_ingest
from cinerank.sources.logs import read_rating_log

RATINGS = "seq long, user_id long, movie_id long, score double, ts long"


def test_second_run_leaves_no_old_partition(spark, tmp_path):
    line = lambda text: spark.createDataFrame([("f", 1, text)], "log_file string, line_no long, value string")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        run_ingest(spark, line("10:00 [main] INFO app - started"), str(tmp_path / "out"))
        run_ingest(spark, line("10:00 [main] INFO app - rating:1\t2\t3\t1750000000000"), str(tmp_path / "out"))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert [r.actor for r in spark.read.parquet(str(tmp_path / "out")).collect()] == ["rating"]


def test_frequent_pair_is_spread(spark):
    ratings = spark.range(2000).select(F.col("id").alias("seq"), F.lit(1).cast("long").alias("user_id"), F.lit(2).cast("long").alias("movie_id"),
                                       F.lit(3.0).alias("score"), (F.col("id") % 1000).alias("ts"))
    usable = cleaning.usable_ratings(ratings.union(ratings))
    assert usable.count() == 2000
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows are joined into one task
    try:
        held = usable.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(held) > 1
    assert sorted(r.seq for r in statistics.latest_ratings_with_ties(usable).collect()) == [999, 1999]


def test_bad_line_fails_whichever_columns_are_used(spark, tmp_path):
    (tmp_path / "log.tsv").write_text("1\t2\t3\t1750000000000\nbroken\n")
    with pytest.raises(PySparkException):
        read_rating_log(spark, str(tmp_path)).groupBy("movie_id").count().collect()
    read = read_rating_log(spark, str(tmp_path), "drop")
    assert read.columns == ["seq", "user_id", "movie_id", "score", "ts"] and read.count() == 1
