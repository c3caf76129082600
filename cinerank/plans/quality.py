"""Deduplication and quarantine reports over the event and dimension tables.

Each report has a ``write_*`` companion that stores the quarantined rows, so
a load can keep going and the bad rows stay inspectable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import cleaning
from cinerank.sources import snapshot
from cinerank.sources.tables import Tables, write_table
from cinerank.plans.sql_common import STORED_EDGES


def dedupe_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Rating events once per arrival (redelivered copies dropped)."""
    return cleaning.dedupe_events(Tables(spark, base).ratings.select(*cleaning.RATING_COLUMNS))


def dedupe_behaviors(spark: SparkSession, base: str) -> DataFrame:
    """Behaviour events once per arrival (redelivered copies dropped)."""
    return cleaning.dedupe_events(Tables(spark, base).behaviors.select(*cleaning.BEHAVIOR_COLUMNS))


def rating_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Ratings unusable for statistics and scoring, with the first rule broken."""
    return cleaning.rating_quarantine(Tables(spark, base).ratings).select("seq", "reason")


def write_rating_quarantine(spark: SparkSession, base: str, target: str) -> None:
    """Store quarantined ratings with all their columns."""
    write_table(cleaning.rating_quarantine(Tables(spark, base).ratings), target)


def behavior_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Behaviour events with an unknown or missing name."""
    return cleaning.behavior_quarantine(Tables(spark, base).behaviors).select("seq", "behavior", "reason")


def category_link_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Category links that are incomplete, outside the catalog or repeated."""
    t = Tables(spark, base)
    return cleaning.category_link_quarantine(t.movie_category, cleaning.catalog_movie_ids(t.movie_info))


def write_category_link_quarantine(spark: SparkSession, base: str, target: str) -> None:
    write_table(category_link_quarantine(spark, base), target)


def similarity_snapshot_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Malformed tokens, repeated ids and empty rows of the stored similarity lists."""
    return snapshot.snapshot_problems(Tables(spark, base).movie_sim_matrix)


def run_quarantine(spark: SparkSession, base: str, target: str) -> None:
    """Write the four quarantine tables below ``target``, replacing earlier contents.

    Rating and behaviour rows keep all their columns plus the reason.
    """
    t = Tables(spark, base)
    target = target.rstrip("/")
    write_table(cleaning.rating_quarantine(t.ratings), f"{target}/rating_quarantine")
    write_table(cleaning.behavior_quarantine(t.behaviors), f"{target}/behavior_quarantine")
    write_table(category_link_quarantine(spark, base), f"{target}/category_link_quarantine")
    write_table(similarity_snapshot_quarantine(spark, base), f"{target}/similarity_snapshot_quarantine")


def main(argv=None) -> None:
    """Command line: ``python -m cinerank.plans.quality INPUT OUTPUT``."""
    import argparse

    from cinerank.session import build_session

    parser = argparse.ArgumentParser(description="Write quarantine reports for the input tables.")
    parser.add_argument("input", help="folder holding the input tables")
    parser.add_argument("output", help="folder receiving the quarantine tables")
    args = parser.parse_args(argv)
    run_quarantine(build_session("cinerank-quarantine"), args.input, args.output)


if __name__ == "__main__":
    main()


# Reference SQL (DuckDB) restating each query's definition; tests compare.
DEDUPE_RATINGS_SQL = """SELECT seq, user_id, movie_id, score, ts FROM ratings
QUALIFY row_number() OVER (PARTITION BY seq) = 1"""

DEDUPE_BEHAVIORS_SQL = """SELECT seq, user_id, movie_id, behavior, ts FROM behaviors
QUALIFY row_number() OVER (PARTITION BY seq) = 1"""

RATING_QUARANTINE_SQL = """SELECT seq, reason FROM (
  SELECT seq, CASE WHEN user_id IS NULL OR movie_id IS NULL OR score IS NULL OR ts IS NULL THEN 'missing_value'
                   WHEN isnan(score) THEN 'score_not_a_number'
                   WHEN score < 0 OR score > 5 THEN 'score_out_of_range' END AS reason
  FROM ratings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
WHERE reason IS NOT NULL"""

BEHAVIOR_QUARANTINE_SQL = """SELECT seq, behavior,
  CASE WHEN behavior IS NULL OR behavior = '' THEN 'missing_behavior' ELSE 'unknown_behavior' END AS reason
FROM behaviors
WHERE behavior IS NULL OR behavior NOT IN ('click', 'search', 'like', 'unlike')
QUALIFY row_number() OVER (PARTITION BY seq) = 1"""

CATEGORY_LINK_QUARANTINE_SQL = """WITH catalog AS (SELECT DISTINCT movie_id FROM movie_info),
links AS (SELECT movie_id, category_id, count(*) AS copies FROM movie_category GROUP BY movie_id, category_id)
SELECT movie_id, category_id, copies, reason FROM (
  SELECT *, CASE WHEN category_id IS NULL THEN 'missing_category'
                 WHEN movie_id NOT IN (SELECT movie_id FROM catalog) THEN 'unknown_movie'
                 WHEN copies > 1 THEN 'repeated' END AS reason FROM links)
WHERE reason IS NOT NULL"""


SIMILARITY_SNAPSHOT_QUARANTINE_SQL = f"""WITH {STORED_EDGES},
firsts AS (SELECT movie_id, other_id, min(pos) AS first_pos FROM parsed WHERE valid GROUP BY 1, 2)
SELECT p.movie_id, CAST(p.pos AS INTEGER) AS pos, p.token,
       CASE WHEN NOT p.valid THEN 'malformed' ELSE 'repeated_id' END AS reason
FROM parsed p LEFT JOIN firsts f ON p.movie_id = f.movie_id AND p.other_id = f.other_id
WHERE NOT p.valid OR p.pos > f.first_pos
UNION ALL
SELECT movie_id, 0, '', 'empty_row' FROM lists WHERE len(toks) = 0"""
