"""Approximate queries: bounded-error answers that avoid exact all-pairs work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.columns import usable_rating
from cinerank.operators import blocks, cleaning, sketches
from cinerank.sources.tables import Tables


def approx_distinct_raters_per_movie(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct raters per catalog movie (HLL)."""
    t = Tables(spark, base)
    # Distinct counting is unaffected by redelivered copies: no dedupe shuffle.
    usable = t.ratings.select("user_id", "movie_id", "score", "ts").where(usable_rating())
    return sketches.distinct_raters(usable, cleaning.catalog_movie_ids(t.movie_info))


def approx_movie_score_median(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median score per catalog movie with its exact event count."""
    t = Tables(spark, base)
    return sketches.score_median(cleaning.usable_ratings(t.ratings), cleaning.catalog_movie_ids(t.movie_info))


def approx_popular_movies(spark: SparkSession, base: str) -> DataFrame:
    """Catalog movies drawing at least 1% of rating events."""
    t = Tables(spark, base)
    return sketches.heavy_hitters(cleaning.usable_ratings(t.ratings), cleaning.catalog_movie_ids(t.movie_info))


def approx_similar_movies(spark: SparkSession, base: str) -> DataFrame:
    """Each movie's ten nearest movies from LSH candidates."""
    vecs = blocks.vectors(Tables(spark, base).movie_factors, "movie_id")
    return sketches.approx_similar(vecs)


def approx_user_top10_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Each registered user's ten best catalog movies from LSH candidates."""
    t = Tables(spark, base)
    users = blocks.vectors(t.user_factors.join(cleaning.catalog_user_ids(t.user_info), "user_id", "left_semi"),
                           "user_id", drop_zero=False)
    items = blocks.vectors(t.movie_factors.join(cleaning.catalog_movie_ids(t.movie_info), "movie_id", "left_semi"),
                           "movie_id", drop_zero=False)
    return sketches.approx_user_top(users, items)
