"""Physical-plan checks: pushdown, no row-at-a-time Python, bounded top-k."""

import numpy as np

from cinerank.plans import realtime, statistics


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_usable_filter_reaches_the_scan(spark, sf001):
    plan = _plan(statistics.movie_rating_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(user_id)" in plan or "IsNotNull(ts)" in plan
    assert "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(statistics.catalog_movie_ids(spark, sf001))
    assert "ReadSchema: struct<movie_id:bigint>" in plan


def test_top_k_uses_group_limit(spark, sf001):
    plan = _plan(statistics.monthly_top10_movies(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_replay_has_no_python_udf_and_partitioned_windows(spark, sf001):
    df = realtime.realtime_recommend_replay(spark, sf001)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_results_do_not_depend_on_block_sizes(spark):
    from cinerank.operators import blocks, similarity

    rng = np.random.default_rng(4)
    made = [(i, [float(x) for x in rng.integers(-2, 3, 3)]) for i in range(60)]   # small integers give many ties
    factors = blocks.vectors(spark.createDataFrame(made, "movie_id long, features array<double>"), "movie_id")
    top = lambda **sizes: sorted(map(tuple, blocks.top_n_by_dot(factors, factors, 5, **sizes).collect()))
    assert top() == top(users_per_group=7, items_per_group=11)
    best = lambda **sizes: sorted(map(tuple, similarity.similar_top_n(blocks.all_pairs_edges(factors, **sizes), 5).collect()))
    assert best() == best(best=5) == best(best=5, block_rows=13)


def test_neighbour_lists_shuffle_no_edges(spark):
    from cinerank.operators import similarity

    random_ = np.random.default_rng(4)
    rows = [(i, [float(x) for x in random_.normal(size=4)]) for i in range(300)] + [(300, [0.0] * 4)]
    factors = spark.createDataFrame(rows, "movie_id long, features array<double>")
    plain = lambda df: {r.movie_id: [(e.other_id, round(e.sim, 9)) for e in r.neighbors] for r in df.collect()}
    expected = plain(similarity.neighbor_lists(similarity.item_similarity(factors)))
    for block_rows in (None, 40):
        lists = similarity.item_neighbor_lists(factors, block_rows=block_rows)
        assert plain(lists) == expected
        plan = lists._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate" not in plan and plan.index("MapInPandas") < plan.index("Repartition")
