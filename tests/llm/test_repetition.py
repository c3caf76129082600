import hashlib
import random

from cinerank.llm import repetition


def _brute_force(words):
    """All runs, by comparing the words at every distance."""
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                runs.setdefault((start, length), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in runs.items()), key=lambda run: (run[0], run[2]))


def _summary(doc_id, text):
    words = (text or "").encode().split()
    runs = _brute_force(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    best = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=None)
    digest = lambda value: hashlib.sha256(value).hexdigest()
    return (doc_id, len(runs), *(best or (None,) * 3), best and best[1] * 1000 // best[2],
            digest("".join("%d,%d,%d\n" % run for run in runs).encode()),
            digest(b" ".join(word for i, word in enumerate(words) if i not in dropped)))


def test_equals_brute_force(spark, odd_rows):
    """Made-up texts over few words, with repeated phrases that are cut off anywhere."""
    random_, rows = random.Random(1), []
    for doc_id in range(1500):
        words = []
        for _ in range(random_.randint(0, 6)):
            words += [str(random_.randint(0, random_.choice([1, 2, 20]))) for _ in range(random_.randint(1, 9))] * random_.choice([1, 1, 3, 4, 5, 9])
            words = words[:len(words) - random_.choice([0, 0, 2])]
        rows.append((doc_id, " ".join(words)))
    rows += [(2000, "long " * 5000), (2001, "a b " * 3000 + "c"), *[row[:2] for row in odd_rows], *[row[:2] for row in odd_rows]]
    found = repetition.summarize_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted((_summary(*row) for row in rows), key=str)


def test_other_columns_stay(odd_docs, no_docs):
    marked = repetition.mark_runs(odd_docs.withColumnRenamed("start", "marked"))
    assert marked.columns == ["doc_id", "text", "marked", "runs", "collapsed"]
    assert marked.count() == odd_docs.count()
    assert repetition.mark_runs(no_docs).collect() == []


def test_collapsing(spark):
    docs = spark.createDataFrame([("stop  stop stop stop stop stop now",)], "text string")
    row = repetition.mark_runs(docs).first()
    assert row.collapsed == "stop now" and [tuple(run) for run in row.runs] == [(0, 6, 1)]
