"""Top-n rankings kept long, and reshaping them into wide rows at the edge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, keys: list[str], order: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each key group under ``order``, with their rank.

    Filtering directly on ``row_number`` lets Spark insert a group limit on
    both sides of the shuffle, so each map task ships at most ``n`` rows per
    group however large the group is.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def global_top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows overall, ranked 1..n.

    ``limit`` after a sort plans as a per-partition top-n plus a merge, so at
    most ``n`` rows per partition move; the final rank is assigned over those
    ``n`` rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def to_wide(ranked: DataFrame, key: str, value: str, n: int, prefix: str,
            suffix: str = "", pad=None, rank_col: str = "rank") -> DataFrame:
    """Spread ranks 1..n of each key over n columns, padding missing ranks."""
    cols = []
    for i in range(1, n + 1):
        picked = F.max(F.when(F.col(rank_col) == i, F.col(value)))
        if pad is not None:
            picked = F.coalesce(picked, F.lit(pad).cast("bigint"))
        cols.append(picked.cast("bigint").alias(f"{prefix}{i}{suffix}"))
    return ranked.groupBy(key).agg(*cols)


def wide_from_sorted_array(df: DataFrame, key_cols: list[str], array_col: str, field: str, n: int,
                           prefix: str, pad=None) -> DataFrame:
    """Spread the first n entries of an already-sorted array over n columns."""
    cols = []
    for i in range(1, n + 1):
        picked = F.get(F.col(array_col), i - 1)[field]
        if pad is not None:
            picked = F.coalesce(picked, F.lit(pad).cast("bigint"))
        cols.append(picked.cast("bigint").alias(f"{prefix}{i}"))
    return df.select(*key_cols, *cols)


def to_long(df: DataFrame, keys: list[str], n: int, prefix: str, value: str, pad=None, rank_col: str = "rank") -> DataFrame:
    """The reverse of ``to_wide``: one row per filled place of each row's n columns."""
    places = F.array(*[F.struct(F.lit(i).alias(rank_col), F.col(f"{prefix}{i}").alias(value)) for i in range(1, n + 1)])
    long = df.select(*keys, F.explode(places).alias("_p")).select(*keys, f"_p.{rank_col}", f"_p.{value}").where(F.col(value).isNotNull())
    return long if pad is None else long.where(F.col(value) != pad)


def merge_lists(users: DataFrame, lists: dict[str, DataFrame], allowed: DataFrame, filler: list[int], filler_name: str,
                n: int = 10) -> DataFrame:
    """One list of up to ``n`` movies per user from several ranked ones: ``(user_id, rank, movie_id, source)``.

    ``lists`` maps a name to ``(user_id, rank, movie_id)``; they follow one another in this order.
    A movie keeps its first place.  Movies outside ``allowed`` are skipped.  ``filler``, the
    same for every user, fills what is left; it needs at most ``n`` movies more than the lists hold.
    """
    rows = None
    for place, (name, ranked) in enumerate(lists.items()):
        part = ranked.select("user_id", "movie_id", F.struct(F.lit(place).alias("list"), "rank", F.lit(name).alias("source")).alias("at"))
        rows = part if rows is None else rows.unionByName(part)
    first = (rows.join(allowed, "movie_id", "left_semi").groupBy("user_id", "movie_id").agg(F.min("at").alias("at"))
             .groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("at", "movie_id"))).alias("own")))
    entry = lambda movie, source: F.struct(movie.alias("movie_id"), source.alias("source"))
    own = F.coalesce(F.transform("own", lambda e: entry(e["movie_id"], e["at"]["source"])), F.array().cast("array<struct<movie_id:bigint,source:string>>"))
    rest = F.filter(F.array(*[F.lit(m) for m in filler]).cast("array<bigint>"), lambda m: ~F.exists(own, lambda e: e["movie_id"] == m))
    merged = F.slice(F.concat(own, F.transform(rest, lambda m: entry(m, F.lit(filler_name)))), 1, n)
    return (users.join(first, "user_id", "left").select("user_id", F.posexplode(merged).alias("p0", "e"))
            .select("user_id", (F.col("p0") + 1).cast("int").alias("rank"), "e.movie_id", "e.source"))
