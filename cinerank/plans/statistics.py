"""Statistics queries and the statistics publishing job."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import cleaning, statistics
from cinerank.plans.ingest import PARSE_RATING_LINES_SQL, parse_rating_lines
from cinerank.sources.tables import Tables, write_table
from cinerank.plans.sql_common import LATEST_WITH_TIES, USABLE_RATINGS, wide


def _inputs(spark: SparkSession, base: str):
    t = Tables(spark, base)
    return cleaning.usable_ratings(t.ratings), cleaning.catalog_movie_ids(t.movie_info), t


def movie_rating_counts(spark: SparkSession, base: str) -> DataFrame:
    """All-time rating events per catalog movie."""
    usable, catalog, _ = _inputs(spark, base)
    return statistics.rating_counts(usable, catalog)


def movie_monthly_rating_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rating events per catalog movie and UTC month over all history."""
    usable, catalog, _ = _inputs(spark, base)
    return statistics.monthly_rating_counts(usable, catalog)


def latest_ratings_with_ties(spark: SparkSession, base: str) -> DataFrame:
    """Each pair's ratings on its newest event time, ties kept."""
    usable, _, _ = _inputs(spark, base)
    return statistics.latest_ratings_with_ties(usable)


def movie_average_scores(spark: SparkSession, base: str) -> DataFrame:
    """Average of each catalog movie's latest scores, to two decimals."""
    usable, catalog, _ = _inputs(spark, base)
    return statistics.average_scores(usable, catalog)


def category_movie_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Every linked catalog movie ranked inside its categories."""
    usable, catalog, t = _inputs(spark, base)
    links = cleaning.category_links(t.movie_category, catalog)
    return statistics.category_ranks(statistics.average_scores(usable, catalog), links)


def category_top10(spark: SparkSession, base: str) -> DataFrame:
    """Each category's ten best movies as one wide row."""
    usable, catalog, t = _inputs(spark, base)
    links = cleaning.category_links(t.movie_category, catalog)
    return statistics.category_top_n(statistics.average_scores(usable, catalog), links, 10)


def popular_movies_top100(spark: SparkSession, base: str) -> DataFrame:
    """The hundred most-rated catalog movies."""
    usable, catalog, _ = _inputs(spark, base)
    return statistics.popular_top_n(statistics.rating_counts(usable, catalog), 100)


def top_rated_movies_top100(spark: SparkSession, base: str) -> DataFrame:
    """The hundred best-averaged catalog movies."""
    usable, catalog, _ = _inputs(spark, base)
    return statistics.top_rated_top_n(statistics.average_scores(usable, catalog), 100)


def monthly_top10_movies(spark: SparkSession, base: str) -> DataFrame:
    """Per month, the ten catalog movies with the most rating events."""
    usable, catalog, _ = _inputs(spark, base)
    return statistics.monthly_top_n(usable, catalog, 10)


def catalog_movie_ids(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ids of the movie catalog."""
    return cleaning.catalog_movie_ids(Tables(spark, base).movie_info)


def catalog_user_ids(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ids of registered users."""
    return cleaning.catalog_user_ids(Tables(spark, base).user_info)


def catalog_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Counts of unrated catalog movies and of ratings outside the catalog."""
    usable, catalog, _ = _inputs(spark, base)
    return statistics.catalog_coverage(usable, catalog)


def user_rating_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per-user rating volume, distinct movies, re-ratings, active months and share."""
    usable, _, _ = _inputs(spark, base)
    return statistics.user_activity(usable)


def movie_score_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Per catalog movie, how many usable rating events gave each score."""
    usable, catalog, _ = _inputs(spark, base)
    return statistics.score_distribution(usable, catalog)


STATISTICS_TABLES = ("movie_score_count", "movie_recent_score_count", "movie_avg_score",
                     "movie_category_top10")


def run_statistics(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Publish the four statistics tables under ``target`` and report row counts."""
    usable, catalog, t = _inputs(spark, base)
    _publish(usable, catalog, t.movie_category, target)
    return _row_counts(spark, target, STATISTICS_TABLES)


def run_log_statistics(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Publish the four statistics tables straight from the raw log; return each movie's count and average."""
    t = Tables(spark, base)
    usable = cleaning.usable_log_ratings(parse_rating_lines(spark, base))
    _publish(usable, cleaning.catalog_movie_ids(t.movie_info), t.movie_category, target)
    counts, averages = (spark.read.parquet(f"{target.rstrip('/')}/{name}") for name in ("movie_score_count", "movie_avg_score"))
    return counts.join(averages, "movie_id").select("movie_id", "score_count", "avg_score")


def _publish(usable: DataFrame, catalog: DataFrame, movie_category: DataFrame, target: str) -> None:
    """Write the four tables.

    The usable ratings are persisted once and feed all of them; the averages
    feed the category ranking from the same run.
    """
    usable = usable.persist()
    catalog = catalog.persist()
    averages = statistics.average_scores(usable, catalog).persist()
    links = cleaning.category_links(movie_category, catalog)
    outputs = {
        "movie_score_count": statistics.rating_counts(usable, catalog),
        "movie_recent_score_count": statistics.monthly_rating_counts(usable, catalog),
        "movie_avg_score": averages,
        "movie_category_top10": statistics.category_top_n(averages, links, 10),
    }
    for name, df in outputs.items():
        write_table(df, f"{target.rstrip('/')}/{name}")
    for df in (averages, catalog, usable):
        df.unpersist()


def _row_counts(spark: SparkSession, target: str, names) -> DataFrame:
    parts = [spark.read.parquet(f"{target.rstrip('/')}/{name}")
             .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def main(argv=None) -> None:
    """Command line: ``python -m cinerank.plans.statistics INPUT OUTPUT [--from-log]``."""
    from cinerank.session import build_session

    parser = argparse.ArgumentParser(description="Publish rating statistics tables.")
    parser.add_argument("input", help="folder holding ratings, movie_info and movie_category")
    parser.add_argument("output", help="folder receiving the four statistics tables")
    parser.add_argument("--from-log", action="store_true", help="take the ratings from raw_log instead of ratings")
    args = parser.parse_args(argv)
    run = run_log_statistics if args.from_log else run_statistics
    run(build_session("cinerank-statistics"), args.input, args.output).show(truncate=False)


if __name__ == "__main__":
    main()


def statistics_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the statistics job into a fresh folder under the checkpoint root."""
    from cinerank.session import scratch_path

    return run_statistics(spark, base, scratch_path(spark, "statistics"))


def log_statistics_job(spark: SparkSession, base: str) -> DataFrame:
    """Statistics straight from the raw log, published into a fresh folder."""
    from cinerank.session import scratch_path

    return run_log_statistics(spark, base, scratch_path(spark, "log-statistics"))


# Reference SQL (DuckDB) restating each query's definition; tests compare.

MOVIE_RATING_COUNTS_SQL = f"""WITH {USABLE_RATINGS}
SELECT c.movie_id, CAST(coalesce(n.cnt, 0) AS BIGINT) AS score_count
FROM catalog c LEFT JOIN (SELECT movie_id, count(*) AS cnt FROM usable GROUP BY movie_id) n USING (movie_id)"""

MOVIE_MONTHLY_RATING_COUNTS_SQL = f"""WITH {USABLE_RATINGS},
m AS (SELECT movie_id, strftime(epoch_ms(ts), '%Y-%m') AS ym, count(*) AS cnt FROM usable GROUP BY 1, 2)
SELECT c.movie_id, CAST(coalesce(m.cnt, 0) AS BIGINT) AS score_count, coalesce(m.ym, '0000-00') AS year_month
FROM catalog c LEFT JOIN m USING (movie_id)"""

LATEST_RATINGS_WITH_TIES_SQL = f"""WITH {USABLE_RATINGS}, {LATEST_WITH_TIES}
SELECT seq, user_id, movie_id, score, ts FROM latest"""

MOVIE_AVERAGE_SCORES_SQL = f"""WITH {USABLE_RATINGS}, {LATEST_WITH_TIES}
SELECT movie_id, avg_score FROM averages"""

_LINKS = """links AS (
    SELECT DISTINCT movie_id, category_id FROM movie_category
    WHERE category_id IS NOT NULL AND movie_id IN (SELECT movie_id FROM catalog)),
ranked AS (
    SELECT l.category_id, l.movie_id, a.avg_score,
           CAST(row_number() OVER (PARTITION BY l.category_id ORDER BY a.avg_score DESC, l.movie_id) AS INTEGER)
             AS rank
    FROM links l JOIN averages a USING (movie_id))"""

CATEGORY_MOVIE_RANKS_SQL = f"""WITH {USABLE_RATINGS}, {LATEST_WITH_TIES}, {_LINKS}
SELECT category_id, movie_id, avg_score, rank FROM ranked"""

CATEGORY_TOP10_SQL = f"""WITH {USABLE_RATINGS}, {LATEST_WITH_TIES}, {_LINKS}
SELECT category_id, {wide("top", "movie_id", suffix="_movie_id")} FROM ranked GROUP BY category_id"""

POPULAR_MOVIES_TOP100_SQL = f"""WITH {USABLE_RATINGS},
counts AS (SELECT c.movie_id, coalesce(n.cnt, 0) AS score_count FROM catalog c
           LEFT JOIN (SELECT movie_id, count(*) AS cnt FROM usable GROUP BY movie_id) n USING (movie_id))
SELECT CAST(row_number() OVER (ORDER BY score_count DESC, movie_id) AS INTEGER) AS rank, movie_id,
       CAST(score_count AS BIGINT) AS score_count
FROM counts QUALIFY rank <= 100"""

TOP_RATED_MOVIES_TOP100_SQL = f"""WITH {USABLE_RATINGS}, {LATEST_WITH_TIES}
SELECT CAST(row_number() OVER (ORDER BY avg_score DESC, movie_id) AS INTEGER) AS rank, movie_id, avg_score
FROM averages QUALIFY rank <= 100"""

MONTHLY_TOP10_MOVIES_SQL = f"""WITH {USABLE_RATINGS},
m AS (SELECT strftime(epoch_ms(ts), '%Y-%m') AS year_month, movie_id, count(*) AS cnt
      FROM usable WHERE movie_id IN (SELECT movie_id FROM catalog) GROUP BY 1, 2)
SELECT year_month, CAST(row_number() OVER (PARTITION BY year_month ORDER BY cnt DESC, movie_id) AS INTEGER) AS rank,
       movie_id, CAST(cnt AS BIGINT) AS score_count
FROM m QUALIFY rank <= 10"""

CATALOG_MOVIE_IDS_SQL = "SELECT DISTINCT movie_id FROM movie_info"

CATALOG_USER_IDS_SQL = "SELECT DISTINCT user_id FROM user_info"

CATALOG_COVERAGE_SQL = f"""WITH {USABLE_RATINGS},
per_movie AS (SELECT movie_id, count(*) AS n FROM usable GROUP BY movie_id)
SELECT
  (SELECT count(*) FROM catalog) AS catalog_movies,
  (SELECT count(*) FROM catalog WHERE movie_id IN (SELECT movie_id FROM per_movie)) AS rated_catalog_movies,
  (SELECT count(*) FROM catalog WHERE movie_id NOT IN (SELECT movie_id FROM per_movie)) AS unrated_catalog_movies,
  (SELECT count(*) FROM per_movie WHERE movie_id NOT IN (SELECT movie_id FROM catalog)) AS orphan_movies,
  (SELECT coalesce(sum(n), 0) FROM per_movie WHERE movie_id NOT IN (SELECT movie_id FROM catalog))
    AS orphan_ratings"""

STATISTICS_JOB_SQL = f"""WITH {USABLE_RATINGS}, {LATEST_WITH_TIES}, {_LINKS}
SELECT 'movie_score_count' AS "table", (SELECT count(*) FROM catalog) AS rows
UNION ALL SELECT 'movie_recent_score_count',
  (SELECT count(*) FROM (SELECT DISTINCT movie_id, strftime(epoch_ms(ts), '%Y-%m') FROM usable
                         WHERE movie_id IN (SELECT movie_id FROM catalog)))
  + (SELECT count(*) FROM catalog WHERE movie_id NOT IN (SELECT movie_id FROM usable))
UNION ALL SELECT 'movie_avg_score', (SELECT count(*) FROM catalog)
UNION ALL SELECT 'movie_category_top10', (SELECT count(DISTINCT category_id) FROM links)"""

USER_RATING_ACTIVITY_SQL = f"""WITH {USABLE_RATINGS},
total AS (SELECT count(*) AS n FROM usable)
SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS movies,
       count(*) - count(DISTINCT movie_id) AS rerated,
       count(DISTINCT strftime(epoch_ms(ts), '%Y-%m')) AS active_months, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) / (SELECT n FROM total) AS share
FROM usable GROUP BY user_id"""

MOVIE_SCORE_DISTRIBUTION_SQL = f"""WITH {USABLE_RATINGS}
SELECT movie_id, score, count(*) AS n FROM usable
WHERE movie_id IN (SELECT movie_id FROM catalog) GROUP BY movie_id, score"""

LOG_STATISTICS_JOB_SQL = f"""WITH usable AS (SELECT * FROM ({PARSE_RATING_LINES_SQL}) WHERE score BETWEEN 0 AND 5),
catalog AS (SELECT DISTINCT movie_id FROM movie_info), {LATEST_WITH_TIES}
SELECT movie_id, (SELECT count(*) FROM usable u WHERE u.movie_id = a.movie_id) AS score_count, avg_score FROM averages a"""
