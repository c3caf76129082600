"""Blocked dense products for all-pairs work on factor vectors.

Exact all-pairs similarity and exact per-user top-n both need every vector
of one side against every vector of the other.  Instead of a cross join that
materialises every pair as a row, vectors are hashed into blocks, both sides
of each block pair are tagged and grouped under one key, and NumPy
multiplies the two blocks inside the task.  Only the rows that survive (edges above a threshold, or each user's
top n) ever leave the task.  Block sizes bound the memory of every task and
the number of block pairs spreads the quadratic work over the cluster.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.vectors import as_doubles, norm
from cinerank.operators.ranking import top_n
from cinerank.session import ship_package

EDGE_SCHEMA = "movie_id bigint, other_id bigint, sim double"
LIST_SCHEMA = "movie_id bigint, other_ids array<bigint>, sims array<double>"
TOP_SCHEMA = "user_id bigint, rank int, movie_id bigint, score double"

# Cells per NumPy product chunk: bounds a task's scratch memory to ~64 MB.
CHUNK_CELLS = 8_000_000
# Pairs of one block whose neighbours are held until its lists are whole.
LIST_CELLS = 32_000_000


def vectors(factors: DataFrame, id_col: str, drop_zero: bool = True) -> DataFrame:
    """``(id, v, norm)`` with ``v`` as double array; zero or NaN norms dropped on request."""
    out = factors.select(F.col(id_col).alias("id"), as_doubles("features").alias("v"))
    out = out.withColumn("norm", norm("v"))
    if drop_zero:
        out = out.where((F.col("norm") > 0) & ~F.isnan("norm"))
    return out


EDGE_COLUMNS = {"movie_id": np.int64, "other_id": np.int64, "sim": np.float64}
TOP_COLUMNS = {"user_id": np.int64, "rank": np.int32, "movie_id": np.int64, "score": np.float64}


def _concat(parts: list, columns: dict) -> pd.DataFrame:
    if not parts:
        return pd.DataFrame({name: pd.Series(dtype=dtype) for name, dtype in columns.items()})
    return pd.concat(parts, ignore_index=True)


def _missing(frame: pd.DataFrame) -> bool:
    return len(frame) == 0


def _split(group: pd.DataFrame):
    """The two tagged sides of one block-pair group."""
    side = group["side"].to_numpy()
    return (group[side == 0].reset_index(drop=True), group[side == 1].reset_index(drop=True))


def _grouped(left: DataFrame, right: DataFrame, keys: list[str], fn, schema: str) -> DataFrame:
    cols = [*keys, "id", "v", "norm"]
    tagged = (left.select(*cols, F.lit(0).alias("side"))
              .unionByName(right.select(*cols, F.lit(1).alias("side"))))
    return tagged.groupBy(*keys).applyInPandas(fn, schema)


def _stack(series: pd.Series) -> np.ndarray:
    return np.stack(series.to_numpy()).astype(np.float64, copy=False)


def _edge_block(metric: str, threshold: float, best: int | None = None):
    def emit(a_ids, b_ids, sims, keep):
        if best is not None and sims.shape[1] > best:
            # Ranks compare rounded values, so whatever may round up to the last place stays.
            last = np.partition(np.where(keep, sims, -np.inf), -best, axis=1)[:, -best]
            keep = keep & (sims >= last[:, None] - 2e-6)
        r, c = np.nonzero(keep)
        return pd.DataFrame({"movie_id": a_ids[r], "other_id": b_ids[c], "sim": sims[r, c]})

    def fn(group: pd.DataFrame) -> pd.DataFrame:
        left, right = _split(group)
        return _concat(list(pieces(left, right)), EDGE_COLUMNS)

    def pieces(left: pd.DataFrame, right: pd.DataFrame):
        if _missing(left) or _missing(right):
            return
        diagonal = int(left["bi"].iloc[0]) == int(left["bj"].iloc[0])
        a, b = _stack(left["v"]), _stack(right["v"])
        a_ids, b_ids = left["id"].to_numpy(), right["id"].to_numpy()
        a_norm, b_norm = left["norm"].to_numpy(), right["norm"].to_numpy()
        step = max(1, CHUNK_CELLS // max(1, len(b_ids)))
        for start in range(0, len(a_ids), step):
            sl = slice(start, start + step)
            dots = a[sl] @ b.T
            if metric == "cosine":
                ab = dots / (a_norm[sl, None] * b_norm[None, :])
                ba = ab.T
            else:
                ab = dots / (a_norm[sl, None] ** 2)
                ba = (dots / (b_norm[None, :] ** 2)).T
            distinct = a_ids[sl, None] != b_ids[None, :]
            yield emit(a_ids[sl], b_ids, ab, (ab > threshold) & distinct)
            if not diagonal:
                yield emit(b_ids, a_ids[sl], ba, ba > threshold)
    return fn


def block_count(rows: int, block_rows: int) -> int:
    return max(1, math.ceil(rows / max(1, block_rows)))


def all_pairs_edges(vecs: DataFrame, threshold: float = 0.3, metric: str = "cosine",
                    block_rows: int = 1024, blocks: int | None = None, best: int | None = None) -> DataFrame:
    """Directed edges ``(movie_id, other_id, sim)`` with sim above ``threshold``.

    ``metric`` is ``'cosine'`` (a·b / |a||b|) or ``'projection'`` (a·b / |a|²).
    Each unordered block pair is computed once and yields both directions.
    With ``best``, each block pair yields only its ``best`` highest edges of a
    movie, and those tied with the last of them.
    """
    ship_package(vecs.sparkSession)
    if blocks is None:
        blocks = block_count(vecs.count(), block_rows)
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    left = (vecs.withColumn("bi", block)
            .withColumn("bj", F.explode(F.sequence(F.col("bi"), F.lit(blocks - 1)))))
    right = (vecs.withColumn("bj", block)
             .withColumn("bi", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("bj")))))
    return _grouped(left, right, ["bi", "bj"], _edge_block(metric, threshold, best), EDGE_SCHEMA)


def _list_blocks(threshold: float):
    """Neighbour lists of each block of movies, past which all vectors are streamed."""
    def near(own: pd.DataFrame, others: pd.DataFrame):
        a, b, b_ids = _stack(own["v"]), _stack(others["v"]), others["id"].to_numpy()
        step = max(1, CHUNK_CELLS // len(a))
        for start in range(0, len(b), step):
            sl = slice(start, start + step)
            sims = a @ b[sl].T / (own["norm"].to_numpy()[:, None] * others["norm"].to_numpy()[None, sl])
            r, c = np.nonzero((sims > threshold) & (own["id"].to_numpy()[:, None] != b_ids[None, sl]))
            yield r.astype(np.int32), b_ids[sl][c], sims[r, c]

    def whole(own: pd.DataFrame, found: list):
        row, other, sim = (np.concatenate(column) for column in zip(*found))
        order = np.argsort(row, kind="stable")
        ends = np.cumsum(np.bincount(row, minlength=len(own)))
        for i, (movie, start, end) in enumerate(zip(own["id"], [0, *ends], ends)):
            if end > start:
                places = order[start:end]
                yield movie, other[places], sim[places]

    def fn(batches):
        block, own, found = None, None, []

        def finished():
            lists = whole(own, found) if found else iter(())
            while some := list(itertools.islice(lists, 64)):
                yield pd.DataFrame(some, columns=["movie_id", "other_ids", "sims"])

        for batch in batches:
            for (number, side), part in batch.groupby(["block", "side"]):
                if number != block:
                    yield from finished()
                    block, own, found = number, None, []
                if side == 0:
                    own = part if own is None else pd.concat([own, part])
                elif own is not None:
                    found.extend(near(own, part))
        yield from finished()
    return fn


def neighbor_arrays(vecs: DataFrame, threshold: float = 0.3, block_rows: int | None = None) -> DataFrame:
    """``(movie_id, other_ids, sims)``: the cosine edges of ``all_pairs_edges`` with each movie's in one row, in no order.

    Vectors are copied to every block of movies and sorted behind its own ones, so
    a task finds whole lists and only vectors are shuffled, never edges.
    """
    ship_package(vecs.sparkSession)
    rows = vecs.count()
    blocks = block_count(rows, block_rows or min(1024, max(64, LIST_CELLS // max(1, rows))))
    own = vecs.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("side", F.lit(0))
    others = vecs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1)))).withColumn("side", F.lit(1))
    return (own.unionByName(others).repartition(blocks, "block").sortWithinPartitions("block", "side")
            .mapInPandas(_list_blocks(threshold), LIST_SCHEMA))


def _top_block(n: int):
    def fn(group: pd.DataFrame) -> pd.DataFrame:
        users, movies = _split(group)
        return _concat(list(pieces(users, movies)), TOP_COLUMNS)

    def pieces(users: pd.DataFrame, movies: pd.DataFrame):
        if _missing(users) or _missing(movies):
            return
        movies = movies.sort_values("id", kind="stable")
        m = _stack(movies["v"])
        m_ids = movies["id"].to_numpy()
        u = _stack(users["v"])
        u_ids = users["id"].to_numpy()
        k = min(n, len(m_ids))
        step = max(1, CHUNK_CELLS // len(m_ids))
        for start in range(0, len(u_ids), step):
            scores = u[start:start + step] @ m.T
            keys = np.round(scores, 6)
            if len(m_ids) > k:
                kth = np.partition(keys, len(m_ids) - k, axis=1)[:, len(m_ids) - k]
            else:
                kth = keys.min(axis=1)
            mask = keys >= kth[:, None]
            counts = mask.sum(axis=1)
            plain = counts == k            # no tie straddles the k-th place
            out = []
            if plain.any():
                rows = np.nonzero(plain)[0]
                cols = np.nonzero(mask[rows])[1].reshape(len(rows), k)   # ascending id within a row
                order = np.argsort(-np.take_along_axis(keys[rows], cols, axis=1), axis=1, kind="stable")
                picked = np.take_along_axis(cols, order, axis=1)
                out.append(pd.DataFrame({
                    "user_id": np.repeat(u_ids[start + rows], k),
                    "rank": np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows)),
                    "movie_id": m_ids[picked].reshape(-1),
                    "score": np.take_along_axis(scores[rows], picked, axis=1).reshape(-1)}))
            for row in np.nonzero(~plain)[0]:
                cand = np.nonzero(mask[row])[0]
                order = cand[np.lexsort((m_ids[cand], -keys[row, cand]))][:k]
                out.append(pd.DataFrame({"user_id": np.full(len(order), u_ids[start + row]),
                                         "rank": np.arange(1, len(order) + 1, dtype=np.int32),
                                         "movie_id": m_ids[order], "score": scores[row, order]}))
            if out:
                yield pd.concat(out, ignore_index=True)
    return fn


def top_n_by_dot(users: DataFrame, items: DataFrame, n: int = 10,
                 users_per_group: int = 4096, groups: int | None = None, items_per_group: int = 32768) -> DataFrame:
    """Each user's n items with the highest dot product, ranked.

    Order: dot product rounded to 6 decimals descending, then item id
    ascending.  Both sides are hashed into blocks of bounded size.  Every user
    block meets every item block in one task, which keeps n items per user;
    these are then ranked across item blocks.
    """
    ship_package(users.sparkSession)
    if groups is None:
        groups = block_count(users.count(), users_per_group)
    item_groups = block_count(items.count(), items_per_group)
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))
    g_users = users.withColumn("g", block(groups)).withColumn("i", every(item_groups))
    g_items = items.withColumn("i", block(item_groups)).withColumn("g", every(groups))
    found = _grouped(g_users, g_items, ["g", "i"], _top_block(n), TOP_SCHEMA)
    if item_groups == 1:
        return found
    ranked = top_n(found.drop("rank"), ["user_id"], [F.desc(F.round("score", 6)), F.asc("movie_id")], n)
    return ranked.select("user_id", "rank", "movie_id", "score")
