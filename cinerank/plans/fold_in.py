"""Recommendations for registered users whom the stored factor model doesn't know, without training it anew."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import blocks, cleaning, model, preferences as prefs
from cinerank.operators.ranking import to_wide
from cinerank.session import scratch_path
from cinerank.sources.tables import Tables, write_table


def run_fold_in(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Write the new users' vectors and top ten below ``target``, and return the top ten.

    They are the tables ``new_user_factors`` and ``new_user_recommend``, beside
    those of the users whom the model knows, which stay as they are.
    """
    t = Tables(spark, base)
    users = cleaning.catalog_user_ids(t.user_info).join(t.user_factors, "user_id", "left_anti")
    tables = {name: f"{target.rstrip('/')}/{name}" for name in ("new_user_factors", "new_user_recommend")}
    write_table(model.fold_in_users(prefs.preferences(t.ratings, t.behaviors), users, t.movie_factors), tables["new_user_factors"])
    vectors = blocks.vectors(spark.read.parquet(tables["new_user_factors"]), "user_id", drop_zero=False)
    movies = t.movie_factors.join(cleaning.catalog_movie_ids(t.movie_info), "movie_id", "left_semi")
    ranked = blocks.top_n_by_dot(vectors, blocks.vectors(movies, "movie_id", drop_zero=False))
    write_table(to_wide(ranked, "user_id", "movie_id", 10, "movie_", pad=-1), tables["new_user_recommend"])
    return spark.read.parquet(tables["new_user_recommend"])


def main(argv=None) -> None:
    """Command line: ``python -m cinerank.plans.fold_in INPUT OUTPUT``."""
    from cinerank.session import build_session

    parser = argparse.ArgumentParser(description="Recommend movies to users whom the stored model doesn't know.")
    parser.add_argument("input", help="folder holding the input tables and the stored factors")
    parser.add_argument("output", help="folder receiving the new users' vectors and lists")
    args = parser.parse_args(argv)
    print(run_fold_in(build_session("cinerank-fold-in"), args.input, args.output).count())


if __name__ == "__main__":
    main()


def fold_in_users_job(spark: SparkSession, base: str) -> DataFrame:
    """Top ten of every registered user without a stored vector, published into a fresh folder."""
    return run_fold_in(spark, base, scratch_path(spark, "fold-in"))
