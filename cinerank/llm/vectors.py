"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: a rotation learned on a bounded sample turns each
principal component into one bit.  Codes are split into 8-bit substrings, each
with an index of its own.  If two codes differ in at most r bits, then by the
pigeonhole principle some substring differs in at most r / (number of
substrings) bits, so looking up all such values of every substring finds every
code within the radius.  These are ranked by the inner product of the original
vectors, in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors from which rotation and radius are learned.
SAMPLE_ROWS = 10_000
#: Rows of a block; every block of queries meets every block of rows in one task.
BLOCK_ROWS = 1 << 14
#: Share of true neighbours in the sample that the learned radius reaches.
TARGET_RECALL = 0.98
_ROTATION_STEPS = 30
_SAMPLE_QUERIES = 500


@dataclass
class HashModel:
    mean: np.ndarray
    rotation: np.ndarray  #: one column for each bit
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of bytes, one byte for each substring."""
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, neighbours: int = 20, recall: float = TARGET_RECALL) -> HashModel:
    """Rotate principal components so that their signs lose least, then measure the radius that neighbours need."""
    mean = sample.mean(axis=0)
    _, axes = np.linalg.eigh((sample - mean).T @ (sample - mean))
    parts = (sample - mean) @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(0).normal(size=axes.shape))
    for _ in range(_ROTATION_STEPS):
        u, _, v = np.linalg.svd(np.sign(parts @ rotation).T @ parts)
        rotation = (u @ v).T
    model = HashModel(mean, axes @ rotation, sample.shape[1])
    codes, queries = model.codes(sample), np.arange(min(len(sample), _SAMPLE_QUERIES))
    scores = sample[queries] @ sample.T
    scores[queries, queries] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :min(neighbours, max(len(sample) - 1, 0))]
    if nearest.size:
        apart = np.bitwise_count(codes[queries, None] ^ codes[nearest]).sum(axis=2, dtype=int)
        model.radius = int(np.quantile(apart, recall, method="higher"))
    return model


class SubstringIndex:
    """Rows by the value of each 8-bit substring of their codes."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        values = np.arange(256, dtype=np.uint8)
        self.near = values[np.bitwise_count(values) <= radius // codes.shape[1]]
        self.orders = [np.argsort(column, kind="stable") for column in codes.T]
        self.bounds = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(codes.T, self.orders)]
        self.probed: dict[tuple[int, int], np.ndarray] = {}

    def _probe(self, substring: int, value: int) -> np.ndarray:
        """Rows whose substring differs from ``value`` in few enough bits."""
        key = (substring, value)
        if key not in self.probed:
            order, bounds = self.orders[substring], self.bounds[substring]
            self.probed[key] = np.concatenate([order[bounds[v]:bounds[v + 1]] for v in (self.near ^ np.uint8(value)).tolist()])
        return self.probed[key]

    def within_radius(self, code: np.ndarray, at_least: int) -> np.ndarray:
        """All rows within the radius; the nearest codes of the block if these are fewer than ``at_least``."""
        found = np.zeros(len(self.codes), bool)
        for substring, value in enumerate(code.tolist()):
            found[self._probe(substring, value)] = True
        rows = np.flatnonzero(found)
        rows = rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=int) <= self.radius]
        if len(rows) < at_least:
            apart = np.bitwise_count(self.codes ^ code).sum(axis=1, dtype=int)
            rows = np.flatnonzero(apart <= np.sort(apart)[min(at_least, len(apart)) - 1])
        return rows


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """One ``(id, vector)`` for each id: without null ids, and null, empty, zero or non-finite vectors."""
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col(key).isNotNull() & finite & F.exists(value, lambda x: x != 0)
    return vectors.where(usable).groupBy(F.col(key).alias("id")).agg(F.min(vector).alias("vector"))


def nearest_neighbours(vectors: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding",
                       neighbours: int = 20) -> DataFrame:
    """The rows with the largest inner products for each query row, out of all other rows.

    ``is_query`` is a condition on the column ``id``.  Columns: ``query_id``, ``rank`` from 1, the
    neighbour's id under its own name, and ``score``; ties go to the smaller id.  Vectors
    that are null, empty, zero, or hold null or non-finite values take no part,
    nor do those of another length than most.  Of rows that repeat an id the smallest
    vector counts.  An empty table gives no rows.
    """
    usable = usable_vectors(vectors, key, vector)
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()
    lengths = [len(row["vector"]) for row in sample]
    length = max(set(lengths), key=lengths.count, default=1)
    usable = usable.where(F.size("vector") == length)
    model = learn_codes(np.array([row["vector"] for row in sample if len(row["vector"]) == length] or [[1.0]], np.float64),
                        neighbours)
    rows = usable.count()
    queries = usable.where(is_query)
    row_blocks = max(-(-rows // BLOCK_ROWS), vectors.sparkSession.sparkContext.defaultParallelism)
    query_blocks = -(-queries.count() // BLOCK_ROWS) or 1
    meet = lambda df, own, n_own, other, n_other: (
        df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))))
    index = meet(usable, "row_block", row_blocks, "query_block", query_blocks)
    asked = meet(queries, "query_block", query_blocks, "row_block", row_blocks)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(asked) and len(held):
            held = held.sort_by("id")
            ids, matrix = held["id"].to_numpy(), _matrix(held["vector"])
            substrings = SubstringIndex(model.codes(matrix), model.radius)
            wanted = _matrix(asked["vector"])
            for query, values, code in zip(asked["id"].to_numpy(), wanted, model.codes(wanted)):
                near = substrings.within_radius(code, neighbours + 1)
                near = near[ids[near] != query]
                scores = matrix[near] @ values
                if len(near) > neighbours:
                    best = scores >= np.partition(scores, -neighbours)[-neighbours]
                    near, scores = near[best], scores[best]
                order = np.argsort(-scores, kind="stable")[:neighbours]
                found.append((np.full(len(order), query), ids[near[order]], scores[order]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table({"query_id": columns[0].astype(np.int64), key: columns[1].astype(np.int64), "score": columns[2]})

    keys = ["row_block", "query_block"]
    found = asked.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInArrow(search, f"query_id long, `{key}` long, score double")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", key, "score"))
