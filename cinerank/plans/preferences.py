"""Preference queries: behaviour weights, latest ratings and fused preferences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import cleaning, preferences as prefs
from cinerank.sources.tables import Tables
from cinerank.plans.sql_common import PREFERENCES, USABLE_RATINGS, WEIGHT


def weight_behaviors(spark: SparkSession, base: str) -> DataFrame:
    """Each behaviour event, once per arrival, with its preference weight."""
    return cleaning.weight_behaviors(Tables(spark, base).behaviors)


def latest_rating_per_pair(spark: SparkSession, base: str) -> DataFrame:
    """One newest usable rating per (user, movie)."""
    return prefs.latest_rating_per_pair(Tables(spark, base).ratings)


def distinct_behavior_weights(spark: SparkSession, base: str) -> DataFrame:
    """One row per (user, movie, distinct weight) with the newest event time."""
    return prefs.distinct_behavior_weights(Tables(spark, base).behaviors)


def user_movie_preferences(spark: SparkSession, base: str) -> DataFrame:
    """Latest score plus distinct behaviour weights for every active pair."""
    t = Tables(spark, base)
    return prefs.preferences(t.ratings, t.behaviors)


def behavior_rating_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """How users rate the movies that they clicked, searched, liked or unliked, to check the fixed weights."""
    t = Tables(spark, base)
    return prefs.rating_outcomes(t.ratings, t.behaviors, cleaning.KNOWN_BEHAVIORS)


# Reference SQL (DuckDB) restating each query's definition; tests compare.

WEIGHT_BEHAVIORS_SQL = f"""SELECT seq, user_id, movie_id, behavior, {WEIGHT} AS weight, ts FROM behaviors
QUALIFY row_number() OVER (PARTITION BY seq) = 1"""

LATEST_RATING_PER_PAIR_SQL = f"""WITH {USABLE_RATINGS}
SELECT user_id, movie_id, score, ts, seq FROM usable
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, seq DESC) = 1"""

DISTINCT_BEHAVIOR_WEIGHTS_SQL = f"""SELECT user_id, movie_id, {WEIGHT} AS weight, max(ts) AS ts
FROM behaviors GROUP BY 1, 2, 3"""

USER_MOVIE_PREFERENCES_SQL = f"""WITH {USABLE_RATINGS}, {PREFERENCES}
SELECT user_id, movie_id, preference FROM prefs"""

BEHAVIOR_RATING_OUTCOMES_SQL = f"""WITH {USABLE_RATINGS}, {PREFERENCES},
pairs AS (SELECT DISTINCT behavior, user_id, movie_id FROM behaviors)
SELECT n.behavior, count(p.user_id) AS pairs, count(l.score) AS rated_pairs, avg(l.score) AS mean_score
FROM (SELECT unnest(['click', 'search', 'like', 'unlike']) AS behavior) n LEFT JOIN pairs p USING (behavior)
LEFT JOIN latest_pair l ON l.user_id = p.user_id AND l.movie_id = p.movie_id GROUP BY n.behavior"""
