"""Correct published real-time lists after ratings that arrived late.

The real-time job scores a rating against the ratings that it knows at that
moment.  A rating that is held up and arrives after newer ones has its place in
its user's history by ``seq`` all the same: its own list, and those of the nine
ratings after it, may have to change.  This job finds these ratings, scores them
from all stored ratings, and publishes the rows that differ.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import cleaning, realtime as rt
from cinerank.sources import snapshot
from cinerank.sources.tables import write_version
from cinerank.streaming import tables

_LIST = [f"movie_{i}" for i in range(1, 11)]


def find_corrections(events: DataFrame, late: DataFrame, lookup: DataFrame, published: DataFrame) -> DataFrame:
    """Rows of ``published`` that late events add or change: ``(seq, user_id, change, movie_1..movie_10)``.

    ``change`` is 'added' for an event without a published row, else 'changed'.
    """
    true = rt.realtime_recommend(rt.events_to_repair(events, late), lookup)
    shown = published.select("seq", "user_id", F.array(*_LIST).alias("shown"))
    compared = true.join(shown, ["seq", "user_id"], "left").where(F.col("shown").isNull() | (F.col("shown") != F.array(*_LIST)))
    return compared.select("seq", "user_id", F.when(F.col("shown").isNull(), "added").otherwise("changed").alias("change"), *_LIST)


def run_repair(spark: SparkSession, ratings: DataFrame, late: DataFrame, stored_matrix: DataFrame, output: str) -> DataFrame:
    """Publish corrections below ``output``, the real-time job's output folder, and return the new ones.

    ``ratings`` holds all ratings, ``late`` the ``seq`` and ``user_id`` of the late ones.  A second run
    with the same ratings finds nothing to correct.
    """
    lookup = rt.lookup_table(snapshot.unpack_neighbors(stored_matrix))
    events = cleaning.usable_ratings(ratings).select("seq", "user_id", "movie_id", "score")
    found = find_corrections(events, late.select("seq", "user_id").distinct(), lookup, tables.realtime_event_rows(spark, output))
    new = spark.read.parquet(write_version(found, f"{output}/repairs"))
    if not new.isEmpty():
        fixed, before = new.drop("change"), tables.corrections(spark, output)
        if before is not None:
            fixed = before.join(fixed.select("seq", "user_id"), ["seq", "user_id"], "left_anti").unionByName(fixed)
        write_version(fixed, f"{output}/corrections")
    return new


def main(argv=None) -> None:
    """Command line: ``python -m cinerank.plans.repair RATINGS SNAPSHOT OUTPUT``."""
    from cinerank.session import build_session

    parser = argparse.ArgumentParser(description="Correct real-time lists after late ratings.")
    parser.add_argument("ratings", help="all ratings that have arrived")
    parser.add_argument("snapshot", help="packed similarity snapshot that the real-time job reads")
    parser.add_argument("output", help="output folder of the real-time job")
    args = parser.parse_args(argv)
    spark = build_session("cinerank-repair")
    run_repair(spark, spark.read.parquet(args.ratings), tables.late_events(spark, args.output),
               spark.read.parquet(args.snapshot), args.output).groupBy("change").count().show()


if __name__ == "__main__":
    main()
