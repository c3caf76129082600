import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cinerank.llm import fingerprints, near_duplicates, passages, vectors


def _text(random_, words):
    return " ".join(f"w{random_.randint(0, 5000)}" for _ in range(words))


def _brute_repeats(rows, window):
    first = {}
    words = [(i, (text or "").encode().split()) for i, text in rows]
    for i, w in words:
        for k in range(len(w) - window + 1):
            if i is not None:
                key = tuple(w[k:k + window])
                first[key] = min(i, first.get(key, i))
    out = []
    for i, w in words:
        removed = set()
        for k in range(len(w) - window + 1):
            if i is not None and first[tuple(w[k:k + window])] < i:
                removed.update(range(k, k + window))
        out.append((i, len(w), len(removed), b" ".join(x for k, x in enumerate(w) if k not in removed).decode()))
    return sorted(out, key=str)


def test_repeated_passages_equal_brute_force(spark, odd_rows, no_docs):
    random_ = random.Random(5)
    shared = [_text(random_, n) for n in (49, 50, 51, 120, 400)]
    rows = [(i, " ".join(random_.choice([_text(random_, random_.randint(1, 60)), random_.choice(shared)]) for _ in range(5)))
            for i in range(60)]
    rows += [(i + 100 if i else None, text) for i, text, _ in odd_rows] + [(90, "same " * 200), (91, "same " * 130)]
    cut = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, cut.select("doc_id", "n_words", "n_removed", "kept").collect()), key=str) == _brute_repeats(rows, 50)
    assert passages.remove_repeats(no_docs).collect() == []


def test_dropping_repeats_leaves_other_texts_as_they_are(odd_docs, odd_rows):
    kept = passages.drop_repeats(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(map(str, kept.collect())) == sorted(
        str(row) for row in odd_docs.withColumn("text", F.when(F.col("doc_id") == 4, "").otherwise(F.col("text"))).collect())


def test_many_copies_of_a_row_and_clashing_columns(spark):
    random_ = random.Random(11)
    shared = _text(random_, 150)
    rows = [(1, f"{_text(random_, 200)} {shared}", "a")] * 1000 + [(2, f"{_text(random_, 30)} {shared} {_text(random_, 40)}", "b")] * 3
    for names in (("doc", "spans"), ("kept", "cut"), ("n_words", "copy")):
        docs = spark.createDataFrame([(i, text, kept, "x") for i, text, kept in rows], f"doc_id long, text string, {names[0]} string, {names[1]} string")
        found = passages.drop_repeats(docs)
        assert found.columns == docs.columns
        assert sorted((r[0], len(r[1].split()), r[2], r[3]) for r in found.collect()) == [(1, 350, "a", "x")] * 1000 + [(2, 70, "b", "x")] * 3


def _edited(random_, text, changes):
    words = text.split()
    for _ in range(changes):
        words[random_.randrange(len(words))] = f"new{random_.randint(0, 10**6)}"
    return " ".join(words)


def test_near_duplicates_share_a_class(spark, odd_docs, no_docs):
    random_ = random.Random(6)
    rows, expected = [], {}
    for group in range(12):
        original = _text(random_, random_.randint(150, 400))
        for member in range(random_.choice([1, 2, 3, 30])):
            rows.append((len(rows), _edited(random_, original, 1) if member % 3 else original))
            expected[rows[-1][0]] = min(rows[-1][0], expected.get(("first", group), 10**9))
            expected.setdefault(("first", group), rows[-1][0])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {i: expected[i] for i, _ in rows}
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()) == sorted(set(found.values()))
    odd = near_duplicates.near_duplicate_classes(odd_docs).select("doc_id", "class_id").collect()
    assert sorted(map(str, (tuple(r) for r in odd))) == sorted(map(str, [
        (1, 1), (2, 2), (3, 2), (4, 1), (4, 1), (None, None), (5, 5), (6, 6), (7, 7), (8, 8), (8, 8)]))
    assert near_duplicates.drop_near_duplicates(odd_docs).count() == 8
    assert near_duplicates.near_duplicate_classes(no_docs).collect() == []


def test_near_duplicates_among_texts_with_common_passages(spark):
    random_ = random.Random(9)
    passage, rows = _text(random_, 430), []
    for pair in range(150):  # two texts of a pair are similar, those of different pairs are not quite
        own = _text(random_, 120)
        rows += [(2 * pair, f"{passage} {own}"), (2 * pair + 1, f"{passage} {own} {_text(random_, 110)}")]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_near_copies_with_many_changed_words(spark):
    """Made-up pairs with a known share of changed words."""
    random_, rows, expected = random.Random(12), [], {}
    for pair in range(120):
        original, share = _text(random_, 400), random_.choice([0.01, 0.03, 0.05, 0.1, 0.3])
        words = original.split()
        for place in random_.sample(range(400), int(400 * share)):
            words[place] = f"new{random_.random()}"
        rows += [(2 * pair, original), (2 * pair + 1, " ".join(words))]
        expected[2 * pair + 1] = 2 * pair + (share == 0.3)
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    right = [r.class_id == expected[r.doc_id] for r in found if r.doc_id % 2]
    assert sum(right) >= 0.97 * len(right)


def test_connected_nodes_without_looking_at_settled_links_again(spark, monkeypatch):
    random_ = random.Random(14)
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 400)] + [(2000 + i, 2999) for i in range(300)]
    links += [(random_.randint(4000, 5000), random_.randint(4000, 5000)) for _ in range(600)]
    links = [(min(pair), max(pair)) for pair in links if pair[0] != pair[1]]
    expected = {node: node for pair in links for node in pair}
    while any(expected[a] != expected[b] for a, b in links):
        for a, b in links:
            expected[a] = expected[b] = min(expected[a], expected[b])
    left, stored = [], near_duplicates.stored

    def counted(df, name):
        kept = stored(df, name)
        left.extend([kept.count()] if name == "left" else [])
        return kept

    monkeypatch.setattr(near_duplicates, "stored", counted)
    found = near_duplicates.connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(expected) and {r.node: r.label for r in found} == expected
    assert left[-1] == 0 and sum(left) < len(links) / 2


def test_alignment_equals_brute_force():
    random_ = random.Random(13)
    for _ in range(400):
        a = [random_.randint(0, 30) for _ in range(random_.randint(0, 60))]
        b = [x for x in a if random_.random() > 0.1]
        b = [random_.randint(0, 30) if random_.random() < 0.1 else x for x in b] + [1] * random_.randint(0, 3)
        lengths = [0] * (len(b) + 1)
        for x in a:
            before = lengths[:]
            for j, y in enumerate(b):
                lengths[j + 1] = before[j] + 1 if x == y else max(lengths[j], before[j + 1])
        share = lengths[-1] / max(len(a), len(b), 1)
        found = near_duplicates.aligned_similarity(np.array(a, np.uint64), np.array(b, np.uint64))
        assert abs(found - (share if share >= 0.8 else 0)) < 1e-9


def test_alignment_depends_on_order():
    a = np.arange(1000, dtype=np.uint64)
    assert near_duplicates.aligned_similarity(a, a) == 1
    assert near_duplicates.aligned_similarity(a, np.concatenate([a[500:], a[:500]])) == 0
    assert near_duplicates.aligned_similarity(a, a[:800]) == 0.8
    assert near_duplicates.aligned_similarity(a, a[:799]) == 0


def test_fingerprints_estimate_weighted_jaccard(spark, odd_docs, odd_rows, no_docs):
    random_ = random.Random(7)
    rows = [(i, " ".join(f"w{int(random_.expovariate(0.1))}" for _ in range(random_.randint(100, 600)))) for i in range(150)]
    found = {r.doc_id: r for r in fingerprints.fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    errors = []
    terms = lambda text: Counter(zip(text.split(" "), [*text.split(" ")[1:], None]))
    for i, text in rows:
        half, following = len(text) // 2, rows[(i + 1) % len(rows)][1]
        edited = text[:len(text) - half] + following[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for other, near in ((edited, found[i].near_edited), (following, found[i].near_next)):
            a, b = terms(text), terms(other)
            errors.append(near - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.08
    odd = fingerprints.fingerprints(odd_docs).collect()
    assert len(odd) == len(odd_rows)
    assert len({r.fingerprint for r in odd if r.doc_id in (1, 4)}) == 1
    assert fingerprints.fingerprints(no_docs).collect() == []


def test_terms_are_counted_in_smaller_tasks_than_texts_are_joined(spark, monkeypatch):
    seen, signatures = [], fingerprints.signatures
    monkeypatch.setattr(fingerprints, "signatures", lambda texts, *rest: seen.append(texts) or signatures(texts, *rest))
    rows = [(i, f"made up text number {i}") for i in range(200)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")   # as with tables too large to broadcast
    try:
        assert fingerprints.fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).count() == 200
        tasks = seen[0].select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert tasks > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_fingerprints_of_repeated_terms(spark):
    random_ = random.Random(10)
    terms = lambda text: Counter(zip(text.split(" "), [*text.split(" ")[1:], None]))
    for phrase, times, others in ((10, 50, 200), (2, 500, 60)):
        rows, exact = [], []
        for i in range(40):
            shared = " ".join([f"s{i}-{n}" for n in range(phrase)] * times)
            a, b = (f"{shared} " + " ".join(f"o{random_.random()}" for _ in range(others)) for _ in range(2))
            rows.append((i, a, b))
            exact.append(sum((terms(a) & terms(b)).values()) / sum((terms(a) | terms(b)).values()))
        texts = spark.createDataFrame(rows, "i long, a string, b string")
        first, second = (fingerprints.signatures(texts.select("i", F.col(side).alias("text")), ["i"], "text") for side in "ab")
        both = first.join(second.withColumnRenamed("signature", "other"), "i")
        near = [r[0] for r in both.select(fingerprints.likeness(F.col("signature"), F.col("other"))).collect()]
        assert abs(np.mean(near) - np.mean(exact)) < 0.04


def test_every_sample_is_drawn_over_all_terms(spark):
    """Texts of few terms still have all samples, so their likeness is as exact as that of long texts."""
    texts = spark.range(300).selectExpr("id", "concat_ws(' ', 'a' || id, 'b' || id, 'c' || id, 'd' || id) AS a",
                                        "concat_ws(' ', 'a' || id, 'b' || id, 'c' || id, 'e' || id) AS b")
    first, second = (fingerprints.signatures(texts.select("id", side), ["id"], side) for side in "ab")
    both = first.join(second.withColumnRenamed("signature", "other"), "id")
    rows = both.select(F.size("signature"), fingerprints.likeness(F.col("signature"), F.col("other"))).collect()
    assert len(rows) == 300 and {r[0] for r in rows} == {fingerprints.SAMPLES}
    near = [r[1] for r in rows]
    assert abs(np.mean(near) - 2 / 6) < 0.015 and np.std(near) < 0.08   # two of six pairs of words are common


def test_nearest_neighbours_recall(spark):
    random_ = np.random.default_rng(8)
    matrix = random_.normal(size=(1500, 32)).astype(np.float32)
    matrix[700:760] = matrix[700]  # a vector that is very common
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    rows += [(2000, None), (2001, []), (2002, [0.0] * 32), (2003, [float("nan")] * 32), (2004, [None] * 32), (None, [1.0] * 32)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vectors.nearest_neighbours(table, F.col("id") % 20 == 0).collect()
    exact = matrix.astype(float)
    hits = 0
    for query in range(0, 1500, 20):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21)) and all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in own)
        hits += len({r.vec_id for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 75 * 20
    assert vectors.nearest_neighbours(table.where("false"), F.col("id") % 20 == 0).collect() == []
