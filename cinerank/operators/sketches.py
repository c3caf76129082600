"""Approximate answers with bounded error and bounded memory per key.

* Distinct raters: HyperLogLog sketches (exact in their sparse range, a
  fixed few KB per movie beyond it), merged map-side.
* Median score: Greenwald-Khanna quantile summaries (``percentile_approx``).
* Popular movies: per-movie counts combined map-side.  Movies form a bounded
  catalog, so exact partial counts cost no more than a frequency sketch.
* Similar movies and per-user top ten: random-hyperplane (SimHash) locality
  sensitive hashing; only vectors sharing a bucket are compared, and each
  bucket is multiplied as a dense block inside one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators import blocks
from cinerank.operators.ranking import top_n
from cinerank.session import ship_package

HLL_LG_K = 14


def distinct_raters(usable: DataFrame, catalog: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users per catalog movie with at least one usable rating."""
    return (usable.join(catalog, "movie_id", "left_semi")
            .groupBy("movie_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("raters_estimate")))


def score_median(usable: DataFrame, catalog: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact event count and approximate lower median score per catalog movie."""
    return (usable.join(catalog, "movie_id", "left_semi")
            .groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("score", 0.5, accuracy).cast("double").alias("median_estimate")))


def heavy_hitters(usable: DataFrame, catalog: DataFrame, share: float = 0.01) -> DataFrame:
    """Catalog movies drawing at least ``share`` of all catalog rating events."""
    counts = (usable.join(catalog, "movie_id", "left_semi")
              .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")))
    # One row per catalog movie (a bounded table): the total over it runs in
    # one small task and needs neither a second scan of the ratings nor a cache.
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("total", total)
            .where(F.col("n") >= F.lit(share) * F.col("total"))
            .select("movie_id", F.col("n").cast("double").alias("count_estimate")))


# ---------------------------------------------------------------------------
# SimHash LSH


def _hyperplanes(seed: int, tables: int, bits: int, dim: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((tables, bits, dim))


def _bucket_fn(seed: int, tables: int, bits: int, augment: str | None):
    """mapInPandas body: one (table, bucket) row per vector and table."""
    weights = (1 << np.arange(bits)).astype(np.int64)

    def fn(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            v = np.stack(pdf["v"].to_numpy()).astype(np.float64)
            if augment == "item":
                extra = pdf["pad"].to_numpy(dtype=np.float64)[:, None]
                h_in = np.hstack([v, extra])
            elif augment == "query":
                h_in = np.hstack([v, np.zeros((len(v), 1))])
            else:
                h_in = v
            planes = _hyperplanes(seed, tables, bits, h_in.shape[1])
            signs = np.einsum("nd,tbd->ntb", h_in, planes) > 0
            codes = (signs * weights[None, None, :]).sum(axis=2)
            n = len(pdf)
            out = pd.DataFrame({
                "id": np.repeat(pdf["id"].to_numpy(), tables),
                "v": list(np.repeat(v, tables, axis=0)),
                "norm": np.repeat(pdf["norm"].to_numpy(), tables),
                "side": np.repeat(pdf["side"].to_numpy(), tables),
                "tbl": np.tile(np.arange(tables, dtype=np.int32), n),
                "bucket": codes.reshape(-1).astype(np.int64)})
            yield out
    return fn


_BUCKETED = "id bigint, v array<double>, norm double, side int, tbl int, bucket bigint"


def _bucketed(df: DataFrame, seed: int, tables: int, bits: int, augment: str | None) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInPandas(_bucket_fn(seed, tables, bits, augment), _BUCKETED)


def _bucket_neighbors(n: int, threshold: float):
    def fn(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        v = np.stack(group["v"].to_numpy()).astype(np.float64)
        unit = v / group["norm"].to_numpy()[:, None]
        parts = []
        step = max(1, blocks.CHUNK_CELLS // max(1, len(ids)))
        for start in range(0, len(ids), step):
            sims = unit[start:start + step] @ unit.T
            keys = np.round(sims, 6)
            for r in range(sims.shape[0]):
                ok = np.nonzero((sims[r] > threshold) & (ids != ids[start + r]))[0]
                if len(ok) == 0:
                    continue
                order = ok[np.lexsort((ids[ok], -keys[r, ok]))][:n]
                parts.append(pd.DataFrame({"movie_id": ids[start + r], "other_id": ids[order],
                                           "sim": sims[r, order]}))
        return blocks._concat(parts, blocks.EDGE_COLUMNS)
    return fn


def approx_similar(vecs: DataFrame, n: int = 10, threshold: float = 0.3, tables: int = 12,
                   bits: int = 6, seed: int = 7) -> DataFrame:
    """Each movie's top-n cosine neighbours among LSH candidates, ranked long.

    ``vecs`` is ``(id, v, norm)`` with non-zero norms.  Every returned pair is
    a true edge with its exact similarity; recall grows with ``tables`` and
    falls with ``bits``.
    """
    hashed = _bucketed(vecs.withColumn("side", F.lit(0)), seed, tables, bits, None)
    found = (hashed.groupBy("tbl", "bucket")
             .applyInPandas(_bucket_neighbors(n, threshold), blocks.EDGE_SCHEMA)
             .dropDuplicates(["movie_id", "other_id"]))
    ranked = top_n(found, ["movie_id"], [F.desc(F.round("sim", 6)), F.asc("other_id")], n)
    return ranked.select("movie_id", "rank", "other_id", "sim")


def approx_user_top(users: DataFrame, items: DataFrame, n: int = 10, tables: int = 16,
                    bits: int = 5, seed: int = 11) -> DataFrame:
    """Per-user top-n items by dot product from LSH candidates, ranked long.

    Inner products become angles by padding each item vector to the largest
    item norm (the extra coordinate is sqrt(M² − |m|²)) and padding user
    vectors with zero; then SimHash buckets users with items of similar
    direction.  Users that end up with fewer than ``min(n, items)`` distinct
    candidates are scored exactly against all items, so every user gets a
    full list.
    """
    stats = items.agg(F.max("norm").alias("m"), F.count(F.lit(1)).alias("n")).first()
    max_norm, n_items = stats["m"] or 0.0, stats["n"]
    padded = items.withColumn("pad", F.sqrt(F.greatest(F.lit(max_norm * max_norm) - F.col("norm") ** 2, F.lit(0.0))))
    item_rows = _bucketed(padded.withColumn("side", F.lit(1)), seed, tables, bits, "item")
    user_rows = _bucketed(users.withColumn("side", F.lit(0)).withColumn("pad", F.lit(0.0)), seed, tables, bits, "query")
    found = (user_rows.unionByName(item_rows)
             .groupBy("tbl", "bucket")
             .applyInPandas(blocks._top_block(n), blocks.TOP_SCHEMA)
             .dropDuplicates(["user_id", "movie_id"]))
    ranked = top_n(found, ["user_id"], [F.desc(F.round("score", 6)), F.asc("movie_id")], n)
    need = min(n, n_items)
    full = ranked.groupBy("user_id").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") >= need)
    short = users.join(full.select(F.col("user_id").alias("id")), "id", "left_anti")
    exact = blocks.top_n_by_dot(short, items.select("id", "v", "norm"), n)
    return (ranked.join(full.select("user_id"), "user_id", "left_semi")
            .select("user_id", "rank", "movie_id", "score")
            .unionByName(exact))
