"""Text quality classifier on random-indexing word vectors.

Words are hashed into buckets.  Each bucket has a sparse random index vector,
and its word vector is the sum of the index vectors of the words beside it
anywhere in the corpus.  A document is the mean of its word vectors, which a
two-layer network turns into a probability, calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.words import Words, mix, word_chunks

BUCKETS = 1 << 14
DIMENSIONS = 64
_NONZERO = 4
#: Parts of the table of word vectors that are added up separately.
_PARTS = 16
#: Most labelled documents that the network is trained on.
TRAINING_ROWS = 20_000
#: Documents with a lower probability of good quality are rejected.
THRESHOLD = 0.3
_HIDDEN = 32
_EPOCHS = 60

#: Letters, digits, capitals, and everything else but white space form runs of their own.
_CLASSES = np.full(256, 2, np.uint8)
_CLASSES[[32, 9, 10, 11, 12, 13]] = 0
_CLASSES[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = 1
_CLASSES[ord("A"):ord("Z") + 1] = 3
_CLASSES[ord("0"):ord("9") + 1] = 4


def _buckets(words: Words) -> np.ndarray:
    """The bucket of each run.

    Numbers share one, as do runs of two or more capitals, and letters that stood up to three runs before.
    """
    kinds = _CLASSES[words.data[words.starts]]
    buckets = (words.hashes % np.uint64(BUCKETS - 3)).astype(np.int64)
    for back in (1, 2, 3):
        again = np.flatnonzero((words.hashes[back:] == words.hashes[:-back]) & (kinds[back:] % 2 == 1)) + back
        buckets[again] = BUCKETS - 3
    buckets[(kinds == 3) & (words.ends - words.starts > 1)] = BUCKETS - 2
    buckets[kinds == 4] = BUCKETS - 1
    return buckets


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the values of each bucket's index vector."""
    random = mix(np.arange(BUCKETS * _NONZERO, dtype=np.uint64), salt=3).reshape(BUCKETS, _NONZERO)
    return (random % np.uint64(DIMENSIONS)).astype(np.int64), np.where(random >> np.uint64(63), 1.0, -1.0)


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Word vectors from all documents, one row for each bucket.

    Tasks add up integers, so the result does not depend on how rows are
    spread.  Partial sums are combined on the executors, each part of the table
    in one task, so the driver gets one table whatever the number of tasks.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _index_vectors()
        sums = np.zeros(BUCKETS * DIMENSIONS)
        for batch in batches:
            for words in word_chunks(batch.column(0), _CLASSES):
                bucket = _buckets(words)
                together = np.ones(max(len(bucket) - 1, 0), bool)
                cuts = words.bounds[1:-1]
                together[cuts[(cuts > 0) & (cuts < len(bucket))] - 1] = False
                left, right = bucket[:-1][together], bucket[1:][together]
                for word, beside in ((left, right), (right, left)):
                    for n in range(_NONZERO):
                        sums += np.bincount(word * DIMENSIONS + places[beside, n], signs[beside, n], BUCKETS * DIMENSIONS)
        for part, own in enumerate(np.split(sums, _PARTS)):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([own.tobytes()])], ["part", "sums"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(own.as_buffer())
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([own.tobytes() for own in sums.values()])], ["part", "sums"])

    columns = "part int, sums binary"
    parts = docs.select(F.col(text).cast("string")).mapInArrow(add_up, columns).repartition(_PARTS, "part").mapInArrow(total, columns)
    vectors = np.zeros((_PARTS, BUCKETS * DIMENSIONS // _PARTS))
    for part, own in parts.toLocalIterator():
        vectors[part] = np.frombuffer(own)
    vectors = vectors.reshape(BUCKETS, DIMENSIONS)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1.0)
    return (vectors - vectors.mean(axis=0)).astype(np.float32)


def _pooled(texts: pa.Array, vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Mean word vector and logarithm of the length of each text."""
    for words in word_chunks(texts, _CLASSES, 1 << 18):
        bucket = _buckets(words)
        counts = np.diff(words.bounds)
        sums = np.zeros((len(words), DIMENSIONS))
        filled = counts > 0
        for start in range(0, len(bucket), 1 << 18):  # a long text is added up in parts
            part = bucket[start:start + (1 << 18)]
            rows = np.repeat(np.arange(len(words)), counts)[start:start + (1 << 18)]
            first = np.flatnonzero(np.diff(rows, prepend=-1))
            sums[rows[first]] += np.add.reduceat(vectors[part], first, axis=0, dtype=np.float64)
        sums[filled] /= counts[filled, None]
        yield np.hstack([sums * 10, np.log1p(counts)[:, None] / 10])


@dataclass
class QualityModel:
    vectors: np.ndarray
    layers: list[np.ndarray]  #: weights and biases of both layers
    temperature: float

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_logits(pooled, self.layers)[1] / self.temperature))


def _logits(x: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, np.clip(hidden @ layers[2] + layers[3], -50, 50)


def train_network(x: np.ndarray, labels: np.ndarray) -> tuple[list[np.ndarray], float]:
    """Fit the network on four fifths of the rows and its temperature on the rest."""
    random = np.random.default_rng(0)
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], _HIDDEN)), np.zeros(_HIDDEN),
              random.normal(0, _HIDDEN ** -0.5, _HIDDEN), np.zeros(1)]
    held = np.arange(len(x)) % 5 == 0
    fit_x, fit_y = (x[~held], labels[~held]) if len(x) >= 50 else (x, labels)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    step = 0
    for _ in range(_EPOCHS):
        order = random.permutation(len(fit_x))
        for rows in np.array_split(order, max(len(order) // 128, 1)) if len(order) else ():
            hidden, logits = _logits(fit_x[rows], layers)
            error = (1 / (1 + np.exp(-logits)) - fit_y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (1 - hidden ** 2)
            slopes = [fit_x[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):
                mean, square = moments[i] = (0.9 * moments[i][0] + 0.1 * slope, 0.999 * moments[i][1] + 0.001 * slope ** 2)
                layers[i] = layers[i] - 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    if len(x) < 50:
        return layers, 1.0
    logits, y = _logits(x[held], layers)[1], labels[held]
    loss = lambda t: np.logaddexp(0, np.where(y > 0, -logits, logits) / t).mean()
    return layers, float(min(np.geomspace(0.5, 10, 60), key=loss))


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                learn_from: Column | None = None) -> QualityModel:
    """Learn word vectors from all documents and the network from labelled ones.

    ``labels`` holds ids with a label of 0 or 1.  Null ids and labels, and ids with contradictory
    labels, are left out, as are rows that ``learn_from`` (a condition on the
    id) rejects.  Of more than ``TRAINING_ROWS`` labels, those with the lowest
    hash of their id are used.  Without any labels every score is 0.5 or near it.
    """
    vectors = word_vectors(docs, text)
    known = labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1))
    known = known.where(learn_from) if learn_from is not None else known
    known = known.groupBy(doc_id).agg(F.min(label).alias("_label"), F.max(label).alias("_other")).where("_label = _other")
    known = known.select(F.col(doc_id).alias("_id"), "_label").orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_ROWS)
    rows = docs.join(F.broadcast(known), F.col(doc_id) == F.col("_id")).select("_id", F.col(text).cast("string").alias("_text"), "_label")

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for pooled in _pooled(batch.column(1), vectors):
                part = batch.slice(done, len(pooled))
                done += len(pooled)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array([row.tobytes() for row in pooled])],
                                                 ["id", "label", "pooled"])

    kinds = dict(rows.dtypes)
    found = rows.mapInArrow(pool, f"id {kinds['_id']}, label {kinds['_label']}, pooled binary").collect()
    found.sort(key=lambda row: (row.id, row.pooled))
    found = found[:TRAINING_ROWS]  # ids may repeat
    x = np.array([np.frombuffer(row.pooled) for row in found]).reshape(len(found), DIMENSIONS + 1)
    layers, temperature = train_network(x, np.array([row.label for row in found], float))
    return QualityModel(vectors, layers, temperature)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that each whole text is of good quality.

    Null texts count as empty; these have a score as well.  Rows, repeated ones
    too, and other columns stay; a column named like ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.scores(pooled) for pooled in _pooled(texts, shared.value.vectors)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(into, score(F.col(text).cast("string")))
