"""Popularity, average-score and per-category statistics.

The movie catalog drives every table: unrated catalog movies appear with
zero, and ratings of movies outside the catalog are dropped.  Aggregation
happens before the catalog join, so the join sees one row per movie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import exact_sum, mean_2dp, year_month
from cinerank.operators.ranking import global_top_n, to_wide, top_n

UNRATED_MONTH = "0000-00"


def rating_counts(usable: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rating events per catalog movie; every re-rating counts, unrated gives 0."""
    counts = usable.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    return (catalog.join(counts, "movie_id", "left")
            .select("movie_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("score_count")))


def monthly_counts_raw(usable: DataFrame) -> DataFrame:
    """Rating events per (movie, UTC month), for every rated movie."""
    return (usable.withColumn("year_month", year_month("ts"))
            .groupBy("movie_id", "year_month").agg(F.count(F.lit(1)).alias("score_count")))


def monthly_rating_counts(usable: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events per catalog movie and month; an unrated movie gets (0, '0000-00')."""
    monthly = monthly_counts_raw(usable)
    return (catalog.join(monthly, "movie_id", "left")
            .select("movie_id",
                    F.coalesce("score_count", F.lit(0)).cast("bigint").alias("score_count"),
                    F.coalesce("year_month", F.lit(UNRATED_MONTH)).alias("year_month")))


def latest_ratings_with_ties(usable: DataFrame) -> DataFrame:
    """Each pair's ratings on its newest event time; every tie is kept.

    Arrival order does not decide: a late rating with a greater ``ts``
    supersedes one that arrived earlier.  The newest of each arrival part are
    found first, so only these of a very frequent pair meet in one task.
    """
    rows = usable
    for keys in (["user_id", "movie_id", "arrival_part"], ["user_id", "movie_id"]):
        newest = F.max("ts").over(Window.partitionBy(*keys))
        rows = rows.withColumn("newest_ts", newest).where(F.col("ts") == F.col("newest_ts"))
    return rows.select("seq", "user_id", "movie_id", "score", "ts")


def average_scores(usable: DataFrame, catalog: DataFrame) -> DataFrame:
    """Exact mean of each catalog movie's latest scores, half up to 2 decimals.

    The sum is an exact decimal and the rounding is integer arithmetic, so a
    movie with millions of ratings rounds exactly like one with three.
    """
    latest = latest_ratings_with_ties(usable)
    sums = latest.groupBy("movie_id").agg(exact_sum("score").alias("s"), F.count(F.lit(1)).alias("n"))
    return (catalog.join(sums, "movie_id", "left")
            .select("movie_id", mean_2dp("s", "coalesce(n, 0)").alias("avg_score")))


def release_period(year: str) -> Column:
    """The browse page's release period of a year: single years from 2016 on, then longer ones; null for null."""
    year = F.col(year)
    return (F.when(year >= 2016, year.cast("string")).when(year >= 2010, "2010-2015").when(year >= 2000, "2000-2009")
            .when(year >= 1990, "1990s").when(year >= 1980, "1980s").when(year >= 1970, "1970s").when(year.isNotNull(), "earlier"))


def category_ranks(averages: DataFrame, links: DataFrame) -> DataFrame:
    """Rank every linked catalog movie inside each category by its average.

    Ties on the rounded average are broken by ascending movie id.
    """
    joined = links.join(averages, "movie_id", "inner")
    w = Window.partitionBy("category_id").orderBy(F.desc("avg_score"), F.asc("movie_id"))
    return joined.select("category_id", "movie_id", "avg_score",
                         F.row_number().over(w).cast("int").alias("rank"))


def category_top_n(averages: DataFrame, links: DataFrame, n: int = 10) -> DataFrame:
    """Each category's best n movies as one wide row, NULL where fewer exist."""
    joined = links.join(averages, "movie_id", "inner")
    ranked = top_n(joined, ["category_id"], [F.desc("avg_score"), F.asc("movie_id")], n)
    return to_wide(ranked, "category_id", "movie_id", n, "top", "_movie_id")


def popular_top_n(counts: DataFrame, n: int = 100) -> DataFrame:
    """The n catalog movies with the most rating events."""
    top = global_top_n(counts, [F.desc("score_count"), F.asc("movie_id")], n)
    return top.select("rank", "movie_id", "score_count")


def top_rated_top_n(averages: DataFrame, n: int = 100) -> DataFrame:
    """The n catalog movies with the highest rounded average score."""
    top = global_top_n(averages, [F.desc("avg_score"), F.asc("movie_id")], n)
    return top.select("rank", "movie_id", "avg_score")


def monthly_top_n(usable: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """For every month, the n catalog movies with the most rating events."""
    monthly = monthly_counts_raw(usable.join(catalog, "movie_id", "left_semi"))
    ranked = top_n(monthly, ["year_month"], [F.desc("score_count"), F.asc("movie_id")], n)
    return ranked.select("year_month", "rank", "movie_id", F.col("score_count").cast("bigint"))


def catalog_coverage(usable: DataFrame, catalog: DataFrame) -> DataFrame:
    """How ratings and the catalog match, as one row of counts."""
    per_movie = usable.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    both = (catalog.withColumn("in_catalog", F.lit(True))
            .join(per_movie, "movie_id", "full_outer"))
    in_cat = F.col("in_catalog").isNotNull()
    return both.agg(
        F.count_if(in_cat).cast("bigint").alias("catalog_movies"),
        F.count_if(in_cat & F.col("n").isNotNull()).cast("bigint").alias("rated_catalog_movies"),
        F.count_if(in_cat & F.col("n").isNull()).cast("bigint").alias("unrated_catalog_movies"),
        F.count_if(~in_cat).cast("bigint").alias("orphan_movies"),
        F.coalesce(F.sum(F.when(~in_cat, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_ratings"))


def user_activity(usable: DataFrame) -> DataFrame:
    """Per-user rating volume, breadth and span, with the user's share of all ratings.

    Very active or scripted accounts stand out by share and by re-ratings
    (ratings minus distinct movies); aggregates combine map-side, so such an
    account never lands whole in one task.
    """
    total = usable.agg(F.count(F.lit(1))).first()[0] or 0
    per_user = usable.withColumn("year_month", year_month("ts")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("movie_id").alias("movies"),
        F.countDistinct("year_month").alias("active_months"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))
    return per_user.select(
        "user_id", "ratings", "movies", (F.col("ratings") - F.col("movies")).alias("rerated"),
        "active_months", "first_ts", "last_ts",
        (F.col("ratings") / F.lit(float(total) if total else 1.0)).alias("share"))


def score_distribution(usable: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rating events per catalog movie and score value (a histogram per movie)."""
    return (usable.join(catalog, "movie_id", "left_semi")
            .groupBy("movie_id", "score").agg(F.count(F.lit(1)).alias("n")))
