import numpy as np
from pyspark.sql import functions as F

from cinerank.llm import hard_negatives as hn


def _brute_force(ids, labels, vectors, step, positives=5, negatives=10):
    whole = np.floor(vectors.astype(float) * 256).astype(int)
    scores, out = whole @ whole.T, []
    for a in np.flatnonzero(ids % step == 0):
        order = [i for i in np.lexsort((ids, -scores[a])) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            best = [i for i in order if labels[i] != labels[a] and 30 * scores[a, p] <= 100 * scores[a, i] <= 90 * scores[a, p]]
            out += [(ids[a], ids[p], rank, ids[n], scores[a, p], scores[a, n]) for rank, n in enumerate(best[:negatives], 1)]
    return sorted(tuple(map(int, row)) for row in out)


def _vectors(n, clusters, seed=4):
    random_ = np.random.default_rng(seed)
    centres = random_.normal(size=(clusters, 16)) * 3
    vectors = (centres[random_.integers(clusters, size=n)] + random_.normal(size=(n, 16)) * 0.3).astype(np.float32)
    vectors[n // 3:2 * n // 3] = vectors[0]  # a vector that very many rows share
    return np.arange(n) * 3, random_.integers(4, size=n), vectors


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 300)
    monkeypatch.setattr(hn, "QUERY_ROWS", 50)
    ids, labels, vectors = _vectors(2500, 12)
    rows = [(int(i), int(label), v.tolist(), "x") for i, label, v in zip(ids, labels, vectors)]
    inf, nan = float("inf"), float("nan")
    odd = [(1, None, [1.0] * 16), (4, 1, None), (7, 1, []), (10, 1, [nan] * 16), (13, 1, [None] * 16), (16, 1, [inf] * 16), (None, 1, [9.0] * 16), (19, 1, [1.0])]
    table = spark.createDataFrame(rows * 2 + [(*row, "x") for row in odd], "vec_id long, label int, embedding array<float>, id string")
    found = hn.hard_negatives(table, F.col("id") % 60 == 0)
    assert sorted(map(tuple, found.collect())) == _brute_force(ids, labels, vectors, 60)
    assert hn.hard_negatives(table.where("false"), F.col("id") % 60 == 0).collect() == []
    assert hn.hard_negatives(table.where("vec_id = 0"), F.col("id") % 60 == 0).collect() == []


def test_ranges_rule_out_subtrees():
    ids, labels, vectors = _vectors(6000, 40)
    rows = hn.Rows(ids, labels, np.floor(vectors * 256.0), 0)
    rows.radius = rows.squares.max()
    compared = []

    class Counted(hn.Queries):
        def compare(self, asked, rows):
            compared.append(len(asked) * len(rows.ids))
            return super().compare(asked, rows)

    some = np.arange(0, 6000, 100)
    best = np.sort(rows.vectors[some] @ rows.vectors.T, axis=1)[:, -1]
    hn.search(rows, Counted(ids[some], labels[some], rows.vectors[some], best * 0.8, best * 0.9, 10, False))
    assert sum(compared) < 0.6 * len(some) * len(ids)
