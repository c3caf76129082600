import random
import re

from cinerank.llm import decontamination


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_force(docs, items, window):
    out = []
    for doc_id, text in docs:
        found, hit, names = _words(text), set(), set()
        for item_id, item in items:
            own = _words(item)
            for cut in {tuple(own[k:k + window]) for k in range(max(len(own) - window, 0) + 1)} - {()}:
                for at in range(len(found) - len(cut) + 1):
                    if tuple(found[at:at + len(cut)]) == cut:
                        hit.update(range(at, at + len(cut)))
                        names.add(item_id)
        out.append((doc_id, len(found), len(hit), sorted(str(n) for n in names if n is not None), bool(hit)))
    return sorted(out, key=str)


def _found(docs, items, **options):
    rows = decontamination.find_contamination(docs, items, **options)
    return sorted(((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows.collect()), key=str)


def _tables():
    """Made-up texts over few words, so that parts of windows meet everywhere."""
    random_ = random.Random(3)
    text = lambda n: " ".join(random_.choice(["the", "Of", "a", "É", "é", "x1", "y-z"]) for _ in range(n))
    items = [(i, text(random_.randint(8, 30))) for i in range(25)]
    items += [(3, "short One"), (30, "short"), (31, "the of A"), (32, ""), (33, None), (None, "an item without an id"), (34, items[0][1])]
    docs = [(i, " ".join(random_.choice([text(12), random_.choice(items)[1] or ""]) for _ in range(4))) for i in range(80)]
    docs += [(100, None), (101, ""), (5, "SHORT one!"), (5, "short\none"), (None, "An item -- without an ID"), (102, "short " * 500)]
    return docs + docs[:3], items


def test_equals_brute_force(spark):
    docs, items = _tables()
    doc_table = spark.createDataFrame([(*row, "kept") for row in docs], "doc_id long, text string, copy string")
    item_table = spark.createDataFrame(items, "item_id long, text string")
    expected = _brute_force(docs, items, 10)
    assert _found(doc_table, item_table) == expected
    assert _found(doc_table, item_table, broadcast_rows=0) == expected
    assert _found(doc_table, item_table, window=4) == _brute_force(docs, items, 4)


def test_odd_documents_and_empty_tables(spark, odd_docs, odd_rows, no_docs):
    items = spark.createDataFrame([(1, odd_rows[0][1]), (2, "日本語 é日本語")], "item_id long, text string")
    assert _found(odd_docs, items) == _brute_force([row[:2] for row in odd_rows], [(1, odd_rows[0][1]), (2, "日本語 é日本語")], 10)
    assert _found(no_docs, items) == []
    assert {row[2:] for row in map(tuple, ((r[0], r[1], r[2], len(r[3]), r[4]) for r in _found(odd_docs, items.where("false"))))} == {(0, 0, False)}


def test_plan_has_no_python(spark, odd_docs):
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    plan = decontamination.find_contamination(odd_docs, items)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan
