"""Users and movies that the stored factor model doesn't know, and the words of catalog texts."""

import numpy as np

from cinerank.operators import texts
from cinerank.operators.similarity import similar_top_n
from cinerank.plans import fold_in
from cinerank.plans.preferences import USER_MOVIE_PREFERENCES_SQL
from cinerank.sources.tables import Tables
from compare import duck_rows


def _expected_lists(base):
    """Top tens from one dense least-squares solution per user."""
    rows = lambda sql: duck_rows(sql, base)[1]
    movies = {m: np.array(f, float) for m, f in rows("SELECT movie_id, features FROM movie_factors")}
    catalog = sorted({m for m, in rows("SELECT movie_id FROM movie_info")} & set(movies))
    shown = np.stack([movies[m] for m in catalog])
    new = {u for u, in rows("SELECT user_id FROM user_info WHERE user_id NOT IN (SELECT user_id FROM user_factors)")}
    wanted = {}
    for user, movie, preference in rows(USER_MOVIE_PREFERENCES_SQL):
        if user in new and movie in movies:
            wanted.setdefault(user, []).append((movies[movie], preference))
    lists = {}
    for user, pairs in wanted.items():
        y, p = np.stack([v for v, _ in pairs]), np.array([p for _, p in pairs])
        x = np.linalg.solve(y.T @ y + 0.01 * len(p) * np.eye(y.shape[1]), y.T @ p)
        order = np.lexsort((catalog, -np.round(shown @ x, 6)))[:10]
        lists[user] = [catalog[i] for i in order] + [-1] * (10 - len(order))
    return lists


def test_new_users_get_the_lists_of_a_dense_solution(spark, odd, tmp_path):
    found = {r.user_id: list(r)[1:] for r in fold_in.run_fold_in(spark, odd, str(tmp_path)).collect()}
    assert found and found == _expected_lists(odd)
    assert spark.read.parquet(str(tmp_path / "new_user_factors")).count() == len(found)


def test_words_keep_accents_and_marks(spark):
    texts_ = ["  The Star-Ship ", "Élan élan", "", None, "--", "x2 Ⅷ 日本 हिन्दी"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts_)], "i int, t string").select("i", texts.words("t")).collect()
    assert [words for _, words in sorted(rows)] == [["the", "star", "ship"], ["élan", "élan"], [], [], [],
                                                    ["x2", "ⅷ", "日本", "हिन्दी"]]


def test_text_neighbours_do_not_depend_on_blocks(spark, odd):
    movies = Tables(spark, odd).movie_info.select("movie_id", "title", "overview").dropDuplicates(["movie_id"])
    vectors = texts.text_vectors(texts.word_index(movies), movies.count())
    top = lambda rows: sorted(map(tuple, similar_top_n(texts.text_neighbors(vectors, movies, block_rows=rows)).collect()))
    assert top(4096) == top(150)
