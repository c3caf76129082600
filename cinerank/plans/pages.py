"""Tables behind the pages of the site: home pages, detail pages, the browse page and the search page."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.operators import cleaning, ranking, realtime as rt, recommend, similarity as sim, statistics, texts
from cinerank.plans.realtime import REALTIME_RECOMMEND_REPLAY_SQL
from cinerank.plans.recommend import USER_TOP10_RECOMMENDATIONS_SQL
from cinerank.plans.similarity import SIMILAR_MOVIES_TOP10_SQL
from cinerank.plans.sql_common import LATEST_WITH_TIES, USABLE_RATINGS, wide
from cinerank.plans.statistics import MOVIE_AVERAGE_SCORES_SQL, MOVIE_RATING_COUNTS_SQL, POPULAR_MOVIES_TOP100_SQL
from cinerank.session import scratch_path
from cinerank.sources import snapshot
from cinerank.sources.tables import Tables, write_table

#: Movies on a home page.
SHOWN = 10


def home_pages(t: Tables) -> DataFrame:
    """Ten movies for every registered user: from the real-time list, then the model's, then the most popular ones."""
    catalog = t.movie_info.select("movie_id", "title").dropDuplicates(["movie_id"])
    ids, users = catalog.select("movie_id"), cleaning.catalog_user_ids(t.user_info)
    usable = cleaning.usable_ratings(t.ratings)
    newest = rt.newest_events(usable.select("seq", "user_id", "movie_id", "score").join(users, "user_id", "left_semi"))
    live = rt.realtime_recommend(newest, rt.lookup_table(snapshot.unpack_neighbors(t.movie_sim_matrix)))
    # No user's lists hold more than 2 * SHOWN movies, so this many popular ones always fill the page.
    popular = statistics.popular_top_n(statistics.rating_counts(usable, ids), 3 * SHOWN).collect()
    lists = {"realtime": ranking.to_long(live, ["user_id"], SHOWN, "movie_", "movie_id", pad=-1),
             "offline": recommend.user_top_n_long(t.user_factors, t.movie_factors, users, ids, SHOWN)}
    merged = ranking.merge_lists(users, lists, ids, [row.movie_id for row in popular], "popular", SHOWN)
    return merged.join(catalog, "movie_id").select("user_id", "rank", "movie_id", "title", "source")


def movie_pages(t: Tables) -> DataFrame:
    """One record per catalog movie: its data, categories, rating figures and similar catalog movies."""
    catalog = t.movie_info.select("movie_id", "title", "release_year", "runtime_min", "language", "overview").dropDuplicates(["movie_id"])
    ids, usable = catalog.select("movie_id"), cleaning.usable_ratings(t.ratings)
    categories = (cleaning.category_links(t.movie_category, ids).groupBy("movie_id")
                  .agg(F.sort_array(F.collect_set("category_id")).alias("categories")))
    closest = ranking.to_long(sim.similar_top_n(sim.item_similarity(t.movie_factors, best=10), 10), ["movie_id"], 10, "movie_", "other_id", pad=-1)
    similar = (closest.join(ids.withColumnRenamed("movie_id", "other_id"), "other_id", "left_semi").groupBy("movie_id")
               .agg(F.sort_array(F.collect_list(F.struct("rank", "other_id"))).alias("similar")))
    pages = catalog
    for part in (categories, statistics.rating_counts(usable, ids), statistics.average_scores(usable, ids), similar):
        pages = pages.join(part, "movie_id", "left")
    none = F.array().cast("array<bigint>")
    return pages.select(*catalog.columns, F.coalesce("categories", none).alias("categories"), "score_count", "avg_score",
                        F.coalesce(F.transform("similar", lambda s: s["other_id"]), none).alias("similar"))


def browse_lists(t: Tables) -> DataFrame:
    """Movies ranked by score and by age for every choice of category, language and release period; null means any."""
    catalog = t.movie_info.select("movie_id", "title", "language", "release_year").dropDuplicates(["movie_id"])
    ids = catalog.select("movie_id")
    categories = (cleaning.category_links(t.movie_category, ids).groupBy("movie_id")
                  .agg(F.collect_set("category_id").alias("categories")))
    scored = (catalog.join(statistics.average_scores(cleaning.usable_ratings(t.ratings), ids), "movie_id")
              .join(categories, "movie_id", "left"))
    none = F.lit(None)
    listed = (scored.withColumn("category_id", F.explode(F.concat(F.coalesce("categories", F.array().cast("array<bigint>")),
                                                                  F.array(none.cast("bigint")))))
              .withColumn("language", F.explode(F.array("language", none)))
              .withColumn("period", F.explode(F.array_distinct(F.array(statistics.release_period("release_year"), none)))))
    place = lambda first: F.row_number().over(Window.partitionBy("category_id", "language", "period").orderBy(first, "movie_id")).cast("int")
    return listed.select("category_id", "language", "period", "movie_id", "title", "avg_score",
                         place(F.desc("avg_score")).alias("score_rank"), place(F.desc_nulls_last("release_year")).alias("newest_rank"))


def search_index(t: Tables) -> DataFrame:
    """Which movies hold each word in their title or overview, and how often."""
    return texts.word_index(t.movie_info.select("movie_id", "title", "overview").dropDuplicates(["movie_id"]))


def new_movie_neighbors(t: Tables) -> DataFrame:
    """Ten movies of similar texts for each catalog movie that the factor model doesn't know."""
    ids = cleaning.catalog_movie_ids(t.movie_info)
    known = t.movie_factors.where(F.exists("features", lambda x: x != 0))
    vectors = texts.text_vectors(search_index(t), ids.count())
    return sim.similar_top_n(texts.text_neighbors(vectors, ids.join(known, "movie_id", "left_anti")))


PAGES = {"home_page": home_pages, "movie_page": movie_pages, "browse_page": browse_lists, "search_index": search_index,
         "new_movie_neighbors": new_movie_neighbors}


def run_pages(spark: SparkSession, base: str, target: str, page: str) -> DataFrame:
    """Write the table of one kind of page as ``<target>/<page>``, replacing earlier contents, and return it."""
    write_table(PAGES[page](Tables(spark, base)), f"{target.rstrip('/')}/{page}")
    return spark.read.parquet(f"{target.rstrip('/')}/{page}")


def main(argv=None) -> None:
    """Command line: ``python -m cinerank.plans.pages PAGE INPUT OUTPUT``."""
    from cinerank.session import build_session

    parser = argparse.ArgumentParser(description="Publish the table behind a page.")
    parser.add_argument("page", choices=PAGES)
    parser.add_argument("input", help="folder holding the input tables")
    parser.add_argument("output", help="folder receiving the page's table")
    args = parser.parse_args(argv)
    print(run_pages(build_session("cinerank-pages"), args.input, args.output, args.page).count())


if __name__ == "__main__":
    main()


def home_page_job(spark: SparkSession, base: str) -> DataFrame:
    """Every registered user's home page, published into a fresh folder."""
    return run_pages(spark, base, scratch_path(spark, "pages"), "home_page")


def movie_page_job(spark: SparkSession, base: str) -> DataFrame:
    """Every catalog movie's detail page, published into a fresh folder."""
    return run_pages(spark, base, scratch_path(spark, "pages"), "movie_page")


def browse_page_job(spark: SparkSession, base: str) -> DataFrame:
    """The browse page's ranked lists, published into a fresh folder."""
    return run_pages(spark, base, scratch_path(spark, "pages"), "browse_page")


def search_index_job(spark: SparkSession, base: str) -> DataFrame:
    """The search page's index of words in titles and overviews, published into a fresh folder."""
    return run_pages(spark, base, scratch_path(spark, "pages"), "search_index")


def new_movie_neighbors_job(spark: SparkSession, base: str) -> DataFrame:
    """Similar movies of those that the model doesn't know, published as a table beside that of the model."""
    return run_pages(spark, base, scratch_path(spark, "pages"), "new_movie_neighbors")


# Reference SQL (DuckDB) restating each query's definition; tests compare.

_PLACES = "unnest([" + ", ".join(f"movie_{i}" for i in range(1, 11)) + "]) AS movie_id, unnest(generate_series(1, 10)) AS place"

HOME_PAGE_JOB_SQL = f"""WITH
live AS (SELECT * FROM ({REALTIME_RECOMMEND_REPLAY_SQL}) QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1),
lists AS (
    SELECT user_id, {_PLACES}, 1 AS list FROM live
    UNION ALL SELECT user_id, {_PLACES}, 2 FROM ({USER_TOP10_RECOMMENDATIONS_SQL})
    UNION ALL SELECT u.user_id, p.movie_id, p.rank, 3
              FROM (SELECT DISTINCT user_id FROM user_info) u CROSS JOIN ({POPULAR_MOVIES_TOP100_SQL}) p),
titles AS (SELECT movie_id, min(title) AS title FROM movie_info GROUP BY movie_id),
first AS (SELECT * FROM lists WHERE movie_id IN (SELECT movie_id FROM titles) AND user_id IN (SELECT user_id FROM user_info)
          QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY list, place) = 1)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY list, place) AS INTEGER) AS rank, movie_id, title,
       ['realtime', 'offline', 'popular'][list] AS source
FROM first JOIN titles USING (movie_id) QUALIFY rank <= 10"""

MOVIE_PAGE_JOB_SQL = f"""WITH
similar_ids AS (SELECT movie_id AS of_id, {_PLACES} FROM ({SIMILAR_MOVIES_TOP10_SQL})),
similar_lists AS (SELECT of_id, list(movie_id ORDER BY place) AS similar FROM similar_ids
                  WHERE movie_id IN (SELECT movie_id FROM movie_info) GROUP BY of_id),
kinds AS (SELECT movie_id, list(DISTINCT category_id ORDER BY category_id) AS categories FROM movie_category
          WHERE category_id IS NOT NULL GROUP BY movie_id)
SELECT m.movie_id, m.title, m.release_year, m.runtime_min, m.language, m.overview, coalesce(k.categories, []) AS categories,
       c.score_count, a.avg_score, coalesce(s.similar, []) AS similar
FROM (SELECT DISTINCT movie_id, title, release_year, runtime_min, language, overview FROM movie_info) m
JOIN ({MOVIE_RATING_COUNTS_SQL}) c USING (movie_id) JOIN ({MOVIE_AVERAGE_SCORES_SQL}) a USING (movie_id)
LEFT JOIN kinds k USING (movie_id) LEFT JOIN similar_lists s ON s.of_id = m.movie_id"""


BROWSE_PAGE_JOB_SQL = f"""WITH {USABLE_RATINGS}, {LATEST_WITH_TIES},
movies AS (
    SELECT DISTINCT movie_id, title, language, release_year,
           CASE WHEN release_year >= 2016 THEN CAST(release_year AS VARCHAR) WHEN release_year >= 2010 THEN '2010-2015'
                WHEN release_year >= 2000 THEN '2000-2009' WHEN release_year >= 1990 THEN '1990s' WHEN release_year >= 1980 THEN '1980s'
                WHEN release_year >= 1970 THEN '1970s' WHEN release_year IS NOT NULL THEN 'earlier' END AS period
    FROM movie_info),
kinds AS (SELECT DISTINCT movie_id, category_id FROM movie_category WHERE category_id IS NOT NULL
          UNION ALL SELECT movie_id, NULL FROM catalog),
tongues AS (SELECT movie_id, language FROM movies UNION ALL SELECT movie_id, NULL FROM catalog),
periods AS (SELECT movie_id, period FROM movies WHERE period IS NOT NULL UNION ALL SELECT movie_id, NULL FROM catalog)
SELECT k.category_id, l.language, p.period, m.movie_id, m.title, a.avg_score,
       row_number() OVER (PARTITION BY k.category_id, l.language, p.period ORDER BY a.avg_score DESC, m.movie_id) AS score_rank,
       row_number() OVER (PARTITION BY k.category_id, l.language, p.period
                          ORDER BY m.release_year DESC NULLS LAST, m.movie_id) AS newest_rank
FROM movies m JOIN averages a USING (movie_id) JOIN kinds k USING (movie_id) JOIN tongues l USING (movie_id)
JOIN periods p USING (movie_id)"""

SEARCH_INDEX_JOB_SQL = r"""WITH
texts AS (SELECT DISTINCT movie_id, title AS text, 1 AS in_title FROM movie_info
          UNION ALL SELECT DISTINCT movie_id, overview, 0 FROM movie_info),
found AS (SELECT movie_id, in_title, unnest(string_split_regex(lower(text), '[^\p{L}\p{M}\p{N}]+')) AS word FROM texts)
SELECT word, movie_id, CAST(sum(in_title) AS BIGINT) AS title_hits, CAST(sum(1 - in_title) AS BIGINT) AS overview_hits,
       count(*) OVER (PARTITION BY word) AS movies
FROM found WHERE word <> '' GROUP BY word, movie_id"""

NEW_MOVIE_NEIGHBORS_JOB_SQL = f"""WITH
entries AS (SELECT movie_id, word, (title_hits + overview_hits) * ln((SELECT count(DISTINCT movie_id) FROM movie_info) / movies) AS weight
            FROM ({SEARCH_INDEX_JOB_SQL})),
lengths AS (SELECT movie_id, sqrt(sum(weight * weight)) AS length FROM entries GROUP BY movie_id),
sims AS (SELECT a.movie_id, b.movie_id AS other_id, sum(a.weight * b.weight) / any_value(la.length * lb.length) AS sim
         FROM entries a JOIN entries b ON a.word = b.word AND a.movie_id <> b.movie_id
         JOIN lengths la ON la.movie_id = a.movie_id JOIN lengths lb ON lb.movie_id = b.movie_id
         WHERE a.weight > 0 AND a.movie_id NOT IN (SELECT movie_id FROM movie_factors WHERE len(list_filter(features, lambda x: x <> 0)) > 0)
         GROUP BY a.movie_id, b.movie_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(sim, 6) DESC, other_id) AS rank FROM sims)
SELECT movie_id, {wide("movie_", "other_id", pad="-1")} FROM ranked GROUP BY movie_id"""
