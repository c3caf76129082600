"""Hard negatives from embeddings, by a multiway hyperplane tree with distance ranges.

Scores are inner products of vectors with whole-number components.  With one
more component that gives all rows the same length, a window of scores is a
ring around the query: an annulus of distances.  Rows belong to the nearest of
several split points, and each split point knows the range of its distances to
the rows of every subtree.  A subtree whose range does not meet the ring
cannot hold a result.

The topmost split points are drawn from a bounded sample, and Spark measures
their ranges over all rows.  Each subtree is dealt into blocks of bounded size,
so a vector that very many rows share does not fill one task.  Queries go only
to blocks that their ring can reach; there a tree of the block's own rows leads
to leaves, where all remaining rows are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.storage import stored

#: Vectors from which the topmost split points are drawn, and first bounds of the scores.
SAMPLE_ROWS = 2_000
TOP_SPLITS = 32
#: Rows of a block, and queries that are searched together in it.
BLOCK_ROWS = 1 << 14
QUERY_ROWS = 1 << 14
_SPLITS = 8
_LEAF_ROWS = 512
_QUERIES_AT_ONCE = 1024


@dataclass
class Rows:
    """Vectors with ids and labels; ``radius`` is the largest squared length of all rows anywhere."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    radius: float

    def __post_init__(self):
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)

    def part(self, rows: np.ndarray) -> Rows:
        return Rows(self.ids[rows], self.labels[rows], self.vectors[rows], self.radius)

    def distances(self, points: Rows) -> np.ndarray:
        """From each row to each point, both lengthened to the same radius."""
        added = np.sqrt(np.maximum(self.radius - self.squares, 0))[:, None] - np.sqrt(np.maximum(self.radius - points.squares, 0))
        return np.sqrt(np.maximum(self.squares[:, None] + points.squares - 2 * (self.vectors @ points.vectors.T) + added ** 2, 0))


@dataclass
class Queries:
    """Rows that look for others with scores from ``low`` to ``high``; the best ``wanted`` are enough."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    wanted: int
    same_label: bool

    def __post_init__(self):
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)

    def compare(self, asked: np.ndarray, rows: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, row and score of every result among the rows; lower scores are no longer wanted afterwards."""
        scores = self.vectors[asked] @ rows.vectors.T
        fits = (scores >= self.low[asked, None]) & (scores <= self.high[asked, None]) & (self.ids[asked, None] != rows.ids)
        fits &= (self.labels[asked, None] == rows.labels) == self.same_label
        if len(rows.ids) >= self.wanted:
            last = np.partition(np.where(fits, scores, -np.inf), -self.wanted, axis=1)[:, -self.wanted]
            self.low[asked] = np.maximum(self.low[asked], last)
            fits &= scores >= self.low[asked, None]
        query, row = np.nonzero(fits)
        return asked[query], row, scores[query, row]


@dataclass
class Splits:
    """Split points, and the nearest and farthest row of each subtree (second index) from each of them (first)."""

    points: Rows
    nearest: np.ndarray
    farthest: np.ndarray

    def reachable(self, queries: Queries, asked: np.ndarray) -> np.ndarray:
        """Whether the ring of each query can meet each subtree."""
        points, radius = self.points, self.points.radius
        whole = queries.squares[asked] + radius
        apart = np.sqrt(np.maximum(whole[:, None] - 2 * (queries.vectors[asked] @ points.vectors.T), 0))
        inner = np.sqrt(np.maximum(whole - 2 * queries.high[asked], 0))
        outer = np.sqrt(np.maximum(whole - 2 * queries.low[asked], 0))
        slack = 1e-6 * np.sqrt(whole) + 1e-9  # for rounding
        meets = np.ones((len(asked), self.nearest.shape[1]), bool)
        for distance, near, far in zip(apart.T, self.nearest, self.farthest):
            distance = distance[:, None]
            meets &= (np.maximum(distance - far, near - distance) <= (outer + slack)[:, None]) & (distance + far >= (inner - slack)[:, None])
        return meets


def choose_points(sample: Rows, wanted: int) -> Rows:
    """Different rows far from each other: each is the farthest from those chosen before."""
    chosen, apart = [0], sample.distances(sample.part(np.array([0])))[:, 0]
    while len(chosen) < wanted and apart.max() > 1e-6 * np.sqrt(sample.radius):
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, sample.distances(sample.part(np.array(chosen[-1:])))[:, 0])
    return sample.part(np.array(chosen))


def _ranges(distances: np.ndarray, subtree: np.ndarray, subtrees: int) -> tuple[np.ndarray, np.ndarray]:
    nearest, farthest = np.full((distances.shape[1], subtrees), np.inf), np.full((distances.shape[1], subtrees), -np.inf)
    for n in np.unique(subtree):
        nearest[:, n], farthest[:, n] = distances[subtree == n].min(axis=0), distances[subtree == n].max(axis=0)
    return nearest, farthest


def search(rows: Rows, queries: Queries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row id and score of all results, with a tree over the rows; at most ``wanted`` for each query, but for ties."""
    found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    open_ = [(np.arange(len(rows.ids)), part) for part in np.array_split(np.arange(len(queries.ids)), -(-len(queries.ids) // _QUERIES_AT_ONCE) or 1)]
    trees: dict[tuple[int, int], tuple[Splits, np.ndarray]] = {}
    while open_:
        inside, asked = open_.pop()
        if not len(inside) or not len(asked):
            continue
        key = (int(inside[0]), len(inside))  # subtrees have no rows in common
        if len(inside) > _LEAF_ROWS and key not in trees:
            own = rows.part(inside)
            points = choose_points(own.part(np.linspace(0, len(inside) - 1, 8 * _SPLITS).astype(int)), _SPLITS)
            distances = own.distances(points)
            subtree = distances.argmin(axis=1)
            trees[key] = Splits(points, *_ranges(distances, subtree, len(points.ids))), subtree
        if key not in trees or not trees[key][1].any():  # few rows, or no way to split them
            for part in np.array_split(inside, -(-len(inside) // _LEAF_ROWS)):
                query, row, score = queries.compare(asked, rows.part(part))
                found.append((query, rows.ids[part[row]], score))
            continue
        splits, subtree = trees[key]
        meets = splits.reachable(queries, asked)
        open_ += [(inside[subtree == n], asked[meets[:, n]]) for n in range(meets.shape[1])]
    query, row, score = map(np.concatenate, zip(*found))
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < queries.wanted], row[rank < queries.wanted], score[rank < queries.wanted]


def _matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def whole_vectors(vectors: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """``(id, label, vector)`` for each id, with components times ``scale``, rounded down."""
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    most = F.floor(F.lit(2.0 ** 26) / F.sqrt(F.size(value)))
    whole = F.transform(value, lambda x: F.greatest(F.least(F.floor(x * scale), most), -most).cast("double"))
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite & (F.size(value) > 0))
    return (usable.groupBy(F.col(key).cast("long").alias("id")).agg(F.min(F.struct(F.xxhash64(label).alias("label"), whole.alias("vector"))).alias("row"))
            .select("id", "row.label", "row.vector"))


class NegativeIndex:
    """All rows in blocks below the topmost split points."""

    def __init__(self, rows: DataFrame):
        """``rows`` has one ``(id, label, vector)`` for each id, all vectors of the same length."""
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
        self.length = length = len(sample["vector"][0])
        squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        radius = rows.agg(F.max(squares)).first()[0]
        self.sample = self._rows(sample, length, radius)
        self.radius, points = radius, choose_points(self.sample, TOP_SPLITS)
        read, subtrees = self._rows, len(points.ids)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                distances = read(batch, length, radius).distances(points)
                subtree = distances.argmin(axis=1)
                nearest, farthest = _ranges(distances, subtree, subtrees)
                for n in np.unique(subtree).tolist():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(subtrees, n)), pa.array(np.arange(subtrees)), pa.array(nearest[:, n]), pa.array(farthest[:, n]),
                         pa.array(np.full(subtrees, int((subtree == n).sum())))], ["subtree", "point", "nearest", "farthest", "size"])

        ranges = (rows.mapInArrow(measure, "subtree long, point long, nearest double, farthest double, size long")
                  .groupBy("subtree", "point").agg(F.min("nearest"), F.max("farthest"), F.sum("size")).collect())
        nearest, farthest = np.full((subtrees, subtrees), np.inf), np.full((subtrees, subtrees), -np.inf)
        blocks = np.zeros(subtrees, int)
        for subtree, point, near, far, size in ranges:
            nearest[point, subtree], farthest[point, subtree], blocks[subtree] = near, far, -(-size // BLOCK_ROWS)
        self.splits, self.blocks = Splits(points, nearest, farthest), blocks

        @F.arrow_udf("int")
        def nearest_point(column: pa.Array) -> pa.Array:
            some = _matrix(column, length)
            unnamed = np.zeros(len(some), int)
            return pa.array(Rows(unnamed, unnamed, some, radius).distances(points).argmin(axis=1).astype(np.int32))

        parts = F.get(F.lit(blocks.tolist()), F.col("subtree"))
        self.rows = stored(rows.withColumn("subtree", nearest_point("vector")).withColumn("part", F.pmod(F.xxhash64("id"), parts)), "blocks")

    @staticmethod
    def _rows(table: pa.Table | pa.RecordBatch, length: int, radius: float) -> Rows:
        return Rows(table["id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"], length), radius)

    def best(self, queries: DataFrame, wanted: int, same_label: bool) -> DataFrame:
        """The ``wanted`` highest scores of each query within its window: ``(id, number, rank, found, score)``.

        ``queries`` has ``id``, ``number``, ``label``, ``vector``, ``low`` and ``high``; id and number tell queries apart.
        """
        length, sample, splits, blocks = self.length, self.sample, self.splits, self.blocks
        rows_of, radius = self._rows, self.radius
        groups = -(-queries.count() // QUERY_ROWS) or 1

        def asked_by(table: pa.Table | pa.RecordBatch) -> Queries:
            return Queries(table["id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"], length),
                           table["low"].to_numpy().copy(), table["high"].to_numpy(), wanted, same_label)

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _QUERIES_AT_ONCE):
                    some = batch.slice(start, _QUERIES_AT_ONCE)
                    own = asked_by(some)
                    own.compare(np.arange(len(some)), sample)  # what the sample holds is a first bound
                    some = some.set_column(some.schema.get_field_index("low"), "low", pa.array(own.low))
                    meets = splits.reachable(own, np.arange(len(some)))
                    for subtree in np.flatnonzero(meets.any(axis=0)).tolist():
                        reached = some.take(pa.array(np.flatnonzero(meets[:, subtree])))
                        for part in range(blocks[subtree]):
                            place = [pa.array(np.full(len(reached), n), kind) for n, kind in ((subtree, pa.int32()), (part, pa.int64()))]
                            yield pa.RecordBatch.from_arrays([*reached.columns, *place], [*reached.schema.names, "subtree", "part"])

        asked = queries.select("id", "number", "label", "vector", "low", "high", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"))
        sent = stored(asked.mapInArrow(send, "id long, number long, label long, vector array<double>, low double, high double, group long, "
                                             "subtree int, part long"), "queries")
        place = ["subtree", "part", "group"]
        reached = sent.select(*[F.col(c).alias(c) for c in place]).distinct()
        held = self.rows.join(reached, ["subtree", "part"])

        def look(asked: pa.Table, held: pa.Table) -> pa.Table:
            if not len(asked) or not len(held):
                return pa.table({"id": pa.array([], pa.int64()), "number": pa.array([], pa.int64()), "found": pa.array([], pa.int64()),
                                 "score": pa.array([], pa.int64())})
            query, found, score = search(rows_of(held.sort_by("id"), length, radius), asked_by(asked))
            return pa.table({"id": asked["id"].to_numpy()[query], "number": asked["number"].to_numpy()[query], "found": found,
                             "score": np.rint(score).astype(np.int64)})

        found = sent.groupBy(*place).cogroup(held.groupBy(*place)).applyInArrow(look, "id long, number long, found long, score long")
        highest = Window.partitionBy("id", "number").orderBy(F.desc("score"), "found")
        return found.withColumn("rank", F.row_number().over(highest)).where(F.col("rank") <= wanted).select("id", "number", "rank", "found", "score")


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows with another label.

    ``is_anchor`` is a condition on the column ``id``.  A score is the inner product with the anchor,
    of components times ``scale``, rounded down; ties go to the smaller id.  Positives are the
    ``positives`` other rows of the anchor's label with the highest scores.  A negative's score is
    between ``least`` and ``most`` percent of the positive's, so negatives are hard but not likely
    to be mislabelled.  Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id or label, or a vector that is null, empty or not finite, take no part, nor do
    vectors of another length than most.  Of rows that repeat an id one counts, that with the smallest hash of the
    label, then the smallest vector.  Components are limited so that every score is exact (for 64 of them to 2**23).
    """
    rows = stored(whole_vectors(vectors, key, vector, label, scale), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return vectors.sparkSession.createDataFrame([], columns)
    rows = rows.where(F.size("vector") == lengths.n)
    index = NegativeIndex(rows)
    anchors = rows.where(is_anchor)
    anywhere = anchors.select("*", F.lit(0).cast("long").alias("number"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    pairs = stored(index.best(anywhere, positives, same_label=True).select("id", F.col("found").alias("number"), F.col("score").alias("positive_score")), "positives")
    # Below a score of 0 the upper limit is under the lower one.
    windows = pairs.where("positive_score >= 0").select("id", "number", F.expr(f"(positive_score * {least} + 99) div 100").cast("double").alias("low"),
                                                        F.expr(f"positive_score * {most} div 100").cast("double").alias("high"))
    found = index.best(windows.join(anchors, "id"), negatives, same_label=False)
    return found.join(pairs, ["id", "number"]).select(
        F.col("id").alias("anchor_id"), F.col("number").alias("positive_id"), "rank", F.col("found").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
