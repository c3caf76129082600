"""Approximate queries against brute-force answers over the same tables."""

import math

from pyspark.sql import functions as F

from cinerank.operators import blocks, cleaning, similarity
from cinerank.operators.ranking import top_n
from cinerank.plans import approx
from cinerank.sources.tables import Tables


def _usable_catalog(spark, base):
    t = Tables(spark, base)
    usable = cleaning.usable_ratings(t.ratings)
    return usable.join(cleaning.catalog_movie_ids(t.movie_info), "movie_id", "left_semi")


def test_distinct_raters_within_bounds(spark, sf001):
    exact = {r.movie_id: r.n for r in _usable_catalog(spark, sf001).groupBy("movie_id")
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {r.movie_id: r.raters_estimate for r in approx.approx_distinct_raters_per_movie(spark, sf001).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[m] - n) / n for m, n in exact.items()]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)
    assert all(est[m] == n for m, n in exact.items() if n <= 100)


def test_median_rank_error(spark, sf001):
    scores = {}
    for r in _usable_catalog(spark, sf001).select("movie_id", "score").collect():
        scores.setdefault(r.movie_id, []).append(r.score)
    for r in approx.approx_movie_score_median(spark, sf001).collect():
        values = sorted(scores[r.movie_id])
        n = len(values)
        assert r.n == n
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_estimate]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_exact_membership(spark, sf001):
    counts = {r.movie_id: r.n for r in _usable_catalog(spark, sf001).groupBy("movie_id")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r.movie_id: r.count_estimate for r in approx.approx_popular_movies(spark, sf001).collect()}
    assert {m for m, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[m] >= 0.009 * total and abs(c - counts[m]) <= 0.001 * total for m, c in got.items())


def test_similar_movies_recall(spark, sf001):
    edges = similarity.item_similarity(Tables(spark, sf001).movie_factors)
    exact = top_n(edges, ["movie_id"], [F.desc(F.round("sim", 6)), F.asc("other_id")], 10)
    found = approx.approx_similar_movies(spark, sf001)
    assert found.join(edges, ["movie_id", "other_id"], "left_anti").count() == 0   # only true edges
    recall = exact.join(found, ["movie_id", "other_id"]).count() / exact.count()
    assert recall >= 0.9
