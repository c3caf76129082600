"""Item similarity: edges, neighbour lists, packed exports and merges.

Edges are kept long as ``(movie_id, other_id, sim)`` rows; neighbour lists
and packed text are produced only at the export edge, so nothing but the
final per-movie row ever holds a whole neighbour list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import two_decimals
from cinerank.operators import blocks
from cinerank.operators.ranking import to_wide, top_n

SIM_THRESHOLD = 0.3


def movie_vectors(movie_factors: DataFrame) -> DataFrame:
    """Movie vectors as doubles with their norms; zero vectors left out."""
    return blocks.vectors(movie_factors, "movie_id")


def item_similarity(movie_factors: DataFrame, threshold: float = SIM_THRESHOLD,
                    metric: str = "cosine", block_rows: int = 1024, best: int | None = None) -> DataFrame:
    """All-pairs similarity edges above ``threshold`` (cosine or projection).

    With ``best``, blocks leave out edges that can't be among a movie's
    ``best`` closest ones; rank the rest with ``similar_top_n``.
    """
    return blocks.all_pairs_edges(movie_vectors(movie_factors), threshold, metric, block_rows, best=best)


def _order_key(sim_col: str = "sim"):
    return F.round(F.col(sim_col), 6)


def neighbor_lists(edges: DataFrame) -> DataFrame:
    """Every movie's full neighbour list, best first (rounded sim, then id)."""
    keyed = edges.select("movie_id", F.struct((-_order_key()).alias("k"), "other_id", "sim").alias("e"))
    return (keyed.groupBy("movie_id")
            .agg(F.array_sort(F.collect_list("e")).alias("sorted"))
            .select("movie_id", F.transform("sorted", lambda e: F.struct(
                e["other_id"].alias("other_id"), e["sim"].alias("sim"))).alias("neighbors")))


def item_neighbor_lists(movie_factors: DataFrame, threshold: float = SIM_THRESHOLD, block_rows: int | None = None) -> DataFrame:
    """``neighbor_lists`` of all cosine edges above ``threshold``, without a row for each edge."""
    arrays = blocks.neighbor_arrays(movie_vectors(movie_factors), threshold, block_rows)
    keyed = F.zip_with("other_ids", "sims", lambda other, sim: F.struct((-F.round(sim, 6)).alias("k"), other.alias("other_id"), sim.alias("sim")))
    return arrays.select("movie_id", F.transform(F.array_sort(keyed), lambda e: F.struct(
        e["other_id"].alias("other_id"), e["sim"].alias("sim"))).alias("neighbors"))


def pack_neighbors(lists: DataFrame, dialect: str = "v1") -> DataFrame:
    """Text export of neighbour lists.

    ``v1``: ``id:sim`` entries each followed by a space (the form the
    real-time job reads).  ``v2``: ``id,sim`` entries joined by single spaces.
    Similarities carry exactly two decimals, rounded half up.
    """
    if dialect == "v1":
        text = F.array_join(F.transform("neighbors", lambda e: F.concat(
            e["other_id"].cast("string"), F.lit(":"), two_decimals(e["sim"]), F.lit(" "))), "")
    elif dialect == "v2":
        text = F.array_join(F.transform("neighbors", lambda e: F.concat(
            e["other_id"].cast("string"), F.lit(","), two_decimals(e["sim"]))), " ")
    else:
        raise ValueError(f"unknown packing dialect: {dialect}")
    return lists.select("movie_id", text.alias("movie_matrix"))


def similar_top_n(edges: DataFrame, n: int = 10, pad: int = -1) -> DataFrame:
    """Each movie's n closest movies as one wide row padded with ``pad``."""
    ranked = top_n(edges, ["movie_id"], [F.desc(_order_key()), F.asc("other_id")], n)
    return to_wide(ranked, "movie_id", "other_id", n, "movie_", pad=pad)


def upsert_edges(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge fresh edges into stored ones: fresh values win, other stored pairs stay."""
    none = F.lit(None).cast("double")
    rows = (fresh.select("movie_id", "other_id", F.col("sim").alias("new"), none.alias("old"))
            .unionByName(stored.select("movie_id", "other_id", none.alias("new"), F.col("sim").alias("old"))))
    # Plain numbers are aggregated by hash, without sorting all edges.
    merged = rows.groupBy("movie_id", "other_id").agg(F.min("new").alias("new"), F.min("old").alias("old"))
    return merged.select("movie_id", "other_id", F.coalesce("new", "old").alias("sim"),
                         F.when(F.col("new").isNotNull(), "new").otherwise("stored").alias("source"))


def pack_sorted_by_sim(edges: DataFrame) -> DataFrame:
    """v1 text rows ordered by sim descending, then id (no rounding of the key)."""
    keyed = edges.select("movie_id", F.struct((-F.col("sim")).alias("k"), "other_id", "sim").alias("e"))
    lists = (keyed.groupBy("movie_id").agg(F.array_sort(F.collect_list("e")).alias("sorted"))
             .select("movie_id", F.transform("sorted", lambda e: F.struct(
                 e["other_id"].alias("other_id"), e["sim"].alias("sim"))).alias("neighbors")))
    return pack_neighbors(lists, "v1")
