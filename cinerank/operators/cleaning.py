"""Deduplication, validity rules, catalogs and quarantine reports.

Redelivered events are identical rows sharing ``seq``.  Where a later step
groups by a key that copies share (user, movie), deduplication is folded into
that step's shuffle instead of costing one of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import behavior_weight, rating_problem, usable_rating

RATING_COLUMNS = ["seq", "user_id", "movie_id", "score", "ts"]
BEHAVIOR_COLUMNS = ["seq", "user_id", "movie_id", "behavior", "ts"]
#: Partitions over which the ratings of one (user, movie) pair spread.
ARRIVAL_PARTS = 64
KNOWN_BEHAVIORS = ("click", "search", "like", "unlike")


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies collapse, re-ratings stay."""
    return events.dropDuplicates(["seq"])


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings that can be counted and scored, one row per ``seq``.

    The validity filter runs first so the scan receives it as pushed
    predicates.  Copies share ``seq`` and so ``arrival_part``, which spreads a
    pair that is rated very often over ``ARRIVAL_PARTS`` partitions.  Windows
    per pair and part reuse this partitioning.
    """
    return (ratings.select(*RATING_COLUMNS, F.pmod("seq", F.lit(ARRIVAL_PARTS)).alias("arrival_part"))
            .where(usable_rating())
            .repartition("user_id", "movie_id", "arrival_part")
            .dropDuplicates(["user_id", "movie_id", "arrival_part", "seq"]))


def usable_log_ratings(parsed: DataFrame) -> DataFrame:
    """Like ``usable_ratings`` for ratings parsed from log lines: each line counts as one event, repeated lines too."""
    return (parsed.where(usable_rating())
            .select(F.col("line_no").alias("seq"), *RATING_COLUMNS[1:], F.pmod("line_no", F.lit(ARRIVAL_PARTS)).alias("arrival_part"))
            .repartition("user_id", "movie_id", "arrival_part"))


def _ids(df: DataFrame, column: str, bounds: tuple[int, int] | None) -> DataFrame:
    ids = df.select(column).where(F.col(column).isNotNull())
    if bounds is not None:
        ids = ids.where(F.col(column).between(*bounds))   # reaches the source as a pushed range
    return ids.distinct()


def catalog_movie_ids(movie_info: DataFrame, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Distinct catalog movie ids (reloaded catalog rows collapse), optionally within bounds."""
    return _ids(movie_info, "movie_id", bounds)


def catalog_user_ids(user_info: DataFrame, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Distinct registered user ids, optionally within bounds."""
    return _ids(user_info, "user_id", bounds)


def category_links(movie_category: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (movie, category) links with a category and a catalog movie."""
    return (movie_category.select("movie_id", "category_id")
            .where(F.col("category_id").isNotNull())
            .distinct()
            .join(catalog, "movie_id", "left_semi"))


def rating_quarantine(ratings: DataFrame) -> DataFrame:
    """Ratings that break a validity rule, one row per ``seq``, with all columns."""
    return (ratings.select(*RATING_COLUMNS)
            .where(rating_problem().isNotNull())
            .dropDuplicates(["seq"])
            .withColumn("reason", rating_problem()))


def behavior_quarantine(behaviors: DataFrame) -> DataFrame:
    """Behaviour events whose name is not one of the four known ones.

    They stay in preferences with weight 0; this report only lists them.
    """
    b = F.col("behavior")
    return (behaviors.select(*BEHAVIOR_COLUMNS)
            .where(b.isNull() | ~b.isin(*KNOWN_BEHAVIORS))
            .dropDuplicates(["seq"])
            .withColumn("reason", F.when(b.isNull() | (b == ""), F.lit("missing_behavior"))
                        .otherwise(F.lit("unknown_behavior"))))


def category_link_quarantine(movie_category: DataFrame, catalog: DataFrame) -> DataFrame:
    """Links that are incomplete, point outside the catalog or are repeated."""
    links = (movie_category.groupBy("movie_id", "category_id").agg(F.count(F.lit(1)).alias("copies"))
             .join(catalog.withColumn("in_catalog", F.lit(True)), "movie_id", "left"))
    reason = (F.when(F.col("category_id").isNull(), F.lit("missing_category"))
              .when(F.col("in_catalog").isNull(), F.lit("unknown_movie"))
              .when(F.col("copies") > 1, F.lit("repeated")))
    return (links.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("movie_id", "category_id", "copies", "reason"))


def weight_behaviors(behaviors: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Each behaviour event, once per ``seq``, with its preference weight."""
    return (dedupe_events(behaviors.select(*BEHAVIOR_COLUMNS))
            .select("seq", "user_id", "movie_id", "behavior",
                    behavior_weight("behavior", weights).alias("weight"), "ts"))
