"""Near-duplicate documents by order MinHash and banded alignment.

A document is its sequence of five-word shingles, each labelled with the number
of its occurrence.  A sketch holds the ``SAMPLED`` shingles with the smallest
hashes in the order of the text, so it depends on edits and not only on the
set of shingles.  Documents that share any of ``SKETCHES`` sketches are
candidates.

Equal texts are one node.  Nodes of a bucket are not compared all with all but
with hubs: the node with the smallest id, one drawn at random for each
sketch, and the smallest node that shares the next sketch as well.  The later two
serve only nodes that are not connected yet.

Where a bucket is still in several parts after that, its nodes are joined on
shingles.  With every text's shingles in one common order, two texts that share
enough of them (``SIMILARITY`` of all their shingles) share one of their first, so no such pair is missed.  The
order puts rare shingles first, so texts with nothing but common passages
between them rarely meet.  Every link is confirmed by aligning the words of both texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.storage import stored
from cinerank.llm.words import mix, range_hashes, word_chunks

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 12
SAMPLED = 2
#: Words that are aligned before the next look at whether the rest can suffice.
_BLOCK = 512
#: Counters that tell rare shingles from common ones; each is shared by all shingles with the same first bits.
COUNTER_BITS = 22


def shingles(words: np.ndarray) -> np.ndarray:
    """Occurrence-labelled shingles of a document's word hashes; a shorter text is one shingle."""
    if not len(words):
        return np.zeros(0, np.uint64)
    starts = np.arange(max(len(words) - SHINGLE + 1, 1))
    plain = range_hashes(words, starts, np.minimum(starts + SHINGLE, len(words)))
    order = np.argsort(plain, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], plain[order][1:] != plain[order][:-1]]))
    occurrence = np.empty(len(plain), np.uint64)
    occurrence[order] = np.arange(len(plain)) - np.repeat(first, np.diff(first, append=len(plain)))
    return mix(plain + occurrence * np.uint64(0xD6E8FEB86659FD93))


_SALTS = mix(np.arange(SKETCHES, dtype=np.uint64), salt=5)


def order_sketches(labelled: np.ndarray) -> np.ndarray:
    """One hash for each sketch: the sampled shingles in text order."""
    hashes = mix(labelled ^ _SALTS[:, None])
    if hashes.shape[1] > SAMPLED:
        places = np.sort(np.argpartition(hashes, SAMPLED - 1, axis=1)[:, :SAMPLED], axis=1)
        hashes = np.take_along_axis(hashes, places, axis=1)
    out = _SALTS
    for sampled in hashes.T:
        out = mix(out ^ sampled)
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Aligned words out of the words of the longer text; 0 if that is below ``least``.

    An alignment that reaches ``least`` leaves few words out, so places that
    differ by more than these (the band) are never aligned.
    """
    longer, shorter = max(len(a), len(b)), min(len(a), len(b))
    needed = least * longer - 1e-9
    if shorter < needed or not longer:
        return 0.0
    band = int(longer - needed)
    differ = np.flatnonzero(a[:shorter] != b[:shorter])
    head = int(differ[0]) if len(differ) else shorter
    differ = np.flatnonzero(a[len(a) - shorter + head:][::-1] != b[len(b) - shorter + head:][::-1])
    tail = int(differ[0]) if len(differ) else shorter - head
    a, b = a[head:len(a) - tail], b[head:len(b) - tail]
    aligned = head + tail + _common_subsequence(a, b, band, needed - head - tail)
    return aligned / longer if aligned >= needed else 0.0


def _common_subsequence(a: np.ndarray, b: np.ndarray, band: int, needed: float) -> int:
    """Length of the longest common subsequence within the band; it may stop short if ``needed`` is out of reach.

    Each bit of ``steps`` stands for a word of ``a``, and is 0 where the length rises by one.
    """
    if np.isin(a, b).sum() < needed:
        return 0
    steps = full = (1 << len(a)) - 1
    words_a, words_b = a.tolist(), b.tolist()
    for start in range(0, len(b), _BLOCK):
        first = max(start - band, 0)
        places: dict[int, int] = {}
        for place, word in enumerate(words_a[first:start + _BLOCK + band], first):
            places[word] = places.get(word, 0) | 1 << place
        for word in words_b[start:start + _BLOCK]:
            found = steps & places.get(word, 0)
            steps = ((steps + found) | (steps - found)) & full
        if len(a) - steps.bit_count() + max(len(b) - start - _BLOCK, 0) < needed:
            return 0
    return len(a) - steps.bit_count()


def _sketched(keyed: DataFrame) -> DataFrame:
    kind = dict(keyed.dtypes)["_doc"]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_chunks(batch.column(2)):
                values = [order_sketches(shingles(words.hashes[a:b])).view(np.int64) if b > a else np.zeros(0, np.int64)
                          for a, b in zip(words.bounds, words.bounds[1:])]
                part = batch.slice(words.first_row, len(words))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(values, pa.list_(pa.int64()))],
                                                 ["_doc", "_copy", "sketches"])

    return keyed.mapInArrow(sketch, f"_doc {kind}, _copy binary, sketches array<long>")


def _text_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    sequences = ([words.hashes[i:j] for words in word_chunks(column) for i, j in zip(words.bounds, words.bounds[1:])]
                 for column in (a, b))
    return pa.array([aligned_similarity(x, y) for x, y in zip(*sequences)], pa.float64())


def connected(links: DataFrame) -> DataFrame:
    """``(node, label)`` of every linked node: the smallest node that it is connected to.

    Every node follows its smallest neighbour, that one's smallest neighbour and so on to
    the end.  Nodes with the same end count as one from then on, so
    only links between different ends are looked at again.
    """
    labels, left = None, links.select("a", "b")
    while True:
        both = left.union(left.select("b", "a"))
        ends = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "ends")
        while True:
            further = ends.select(F.col("node").alias("label"), F.col("label").alias("next"))
            moved = stored(ends.join(further, "label").select("node", F.col("label").alias("old"), F.col("next").alias("label")), "ends")
            ends = moved.select("node", "label")
            if moved.where("old != label").isEmpty():
                break
        labels = ends if labels is None else _relabelled(labels, ends)
        left = stored(_between(left, ends), "left")
        if left.isEmpty():
            return labels


def _between(links: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs of different labels that ``links`` connect; a node without a label is its own."""
    label = lambda side: labels.select(F.col("node").alias(side), F.col("label").alias(f"label_{side}"))
    ends = [F.coalesce(f"label_{side}", side).alias(side) for side in "ab"]
    return links.join(label("a"), "a", "left").join(label("b"), "b", "left").select(*ends).where("a != b").distinct()


def _relabelled(labels: DataFrame, further: DataFrame) -> DataFrame:
    """``labels`` after their labels were labelled in turn, with the nodes that only ``further`` has."""
    moved = labels.join(further.toDF("label", "next"), "label", "left").select("node", F.coalesce("next", "label").alias("label"))
    return stored(moved.union(further.join(labels, "node", "left_anti").select("node", "label")), "labels")


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How common the shingles of each counter are, on a logarithmic scale."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_chunks(batch.column(0)):
                found = [shingles(words.hashes[a:b]) >> np.uint64(64 - COUNTER_BITS) for a, b in zip(words.bounds, words.bounds[1:])]
                counters, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(counters.astype(np.int32)), pa.array(n)], ["counter", "n"])

    counted = texts.select("_text").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    table = counted.where("n > 1").toArrow()
    scale = np.zeros(1 << COUNTER_BITS, np.uint8)
    scale[table["counter"].to_numpy()] = np.minimum(8 * np.log2(table["n"].to_numpy()), 255)
    return scale


def first_shingles(labelled: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, int]:
    """The shingles, rare ones first, of which any text of enough similarity shares one.

    The number says how many of them are enough if the other text is not shorter.
    """
    n = len(labelled)
    order = np.lexsort((labelled, scale[labelled >> np.uint64(64 - COUNTER_BITS)]))
    least = lambda share: n - int(np.ceil(share * n - 1e-9)) + 1
    return labelled[order[:least(SIMILARITY)]], least(2 * SIMILARITY / (1 + SIMILARITY))


def _meeting(texts: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of nodes with different labels that can be similar enough, from ``(_text, node, label)``."""
    scale = _shingle_counts(texts)
    kinds = dict(texts.dtypes)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_chunks(batch.column(0)):
                for row, (a, b) in enumerate(zip(words.bounds, words.bounds[1:]), words.first_row):
                    if a == b:
                        continue
                    labelled = shingles(words.hashes[a:b])
                    found, shorter = first_shingles(labelled, scale)
                    places = np.arange(len(found), dtype=np.int32)
                    same = pa.array(np.full(len(found), row))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(1).take(same), batch.column(2).take(same), pa.array(found.view(np.int64)),
                         pa.array(np.full(len(found), len(labelled), np.int32)), pa.array(places), pa.array(places < shorter)],
                        ["node", "label", "shingle", "size", "place", "early"])

    columns = f"node {kinds['node']}, label {kinds['label']}, shingle long, size int, place int, early boolean"
    rows = stored(texts.select("_text", "node", "label").mapInArrow(first, columns), "first-shingles")
    # Nodes of the most frequent label of a shingle are joined with those of other labels only.
    by_label = rows.groupBy("shingle", "label").agg(F.count("*").alias("n"), F.max("early").alias("early"))
    shared = (by_label.groupBy("shingle").agg(F.max_by("label", "n").alias("main"), F.count("*").alias("labels"), F.max("early").alias("any"))
              .where("labels > 1 and any").select("shingle", "main"))
    rows = stored(rows.join(shared, "shingle").withColumn("other", F.expr("label != main")).drop("main"), "shared-shingles")
    side = lambda name, which: rows.where(which).select("shingle", *[F.col(c).alias(f"{c}_{name}") for c in ("node", "label", "size", "place")])
    # What follows the shared shingle in both texts must suffice for the similarity.
    possible = F.expr(f"size_a <= size_b and least(size_a - place_a, size_b - place_b) * {1 + SIMILARITY}D + 1e-6D"
                      f" >= {SIMILARITY}D * (size_a + size_b) and label_a != label_b")
    met = [side("a", a).join(side("b", b), "shingle").where(possible).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
           for a, b in (("early and other", "true"), ("early and not other", "other"))]
    return met[0].union(met[1]).distinct()


def _value(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def _digest(text: str) -> Column:
    return F.unhex(F.md5(_value(text)))


def _classes(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``(_copy, node, class)`` of each different text: itself and the smallest node that it is connected to."""
    keyed = docs.select(F.col(doc_id).alias("_doc"), _digest(text).alias("_copy"), _value(text).alias("_text")).where("_doc is not null")
    sketched = stored(_sketched(keyed), "sketches")
    nodes = sketched.groupBy("_copy").agg(F.min("_doc").alias("_doc"), F.min("sketches").alias("sketches"))
    node = F.struct("_doc", "_copy")
    following = F.concat(F.slice("sketches", 2, SKETCHES), F.slice("sketches", 1, 1))
    members = nodes.select(node.alias("node"), F.explode(F.arrays_zip("sketches", following.alias("next"))).alias("s"))
    members = members.select("node", F.col("s.sketches").alias("bucket"), F.col("s.next").alias("next"))
    by_bucket = members.groupBy("bucket").agg(
        F.min("node").alias("smallest"), F.min_by("node", F.xxhash64("node", "bucket")).alias("drawn"), F.count("*").alias("n")).where("n > 1")
    by_both = members.groupBy("bucket", "next").agg(F.min("node").alias("closest"))
    hubs = stored(members.join(by_bucket, "bucket").join(by_both, ["bucket", "next"])
                  .select("node", "smallest", "drawn", "closest").distinct(), "hubs")
    wanted = hubs.select("node._copy").distinct()
    texts = stored(keyed.join(nodes.select("_doc", "_copy"), ["_doc", "_copy"]).join(wanted, "_copy")
                   .select(node.alias("node"), "_text").dropDuplicates(["node"]), "texts")

    similarity = F.arrow_udf(_text_similarity, "double")

    def similar(pairs: DataFrame) -> DataFrame:
        compared = (pairs.join(texts.select(F.col("node").alias("a"), F.col("_text").alias("text_a")), "a")
                    .join(texts.select(F.col("node").alias("b"), F.col("_text").alias("text_b")), "b"))
        return stored(compared.where(similarity("text_a", "text_b") > 0).select("a", "b"), "links")

    labels = None
    label = lambda side: labels.select(F.col("node").alias(side), F.col("label").alias(f"label_{side}"))
    for group in (["smallest"], ["drawn", "closest"]):
        pairs = (hubs.select(F.explode(F.array(*group)).alias("a"), F.col("node").alias("b")).where("a != b")
                 .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        if labels is not None:
            pairs = (pairs.join(label("a"), "a", "left").join(label("b"), "b", "left")
                     .where("label_a is null or label_b is null or label_a != label_b").select("a", "b"))
        links = similar(pairs)
        labels = connected(links) if labels is None else _relabelled(labels, connected(_between(links, labels)))

    # Nodes whose buckets have the same smallest node, but not all the same label.
    parts = (hubs.select("node", "smallest").distinct().join(label("node"), "node", "left").join(label("smallest"), "smallest", "left")
             .select("node", "smallest", F.coalesce("label_node", "node").alias("label"), F.coalesce("label_smallest", "smallest").alias("main")))
    parts = stored(parts, "parts")
    divided = parts.where("label != main").select("smallest").distinct()
    apart = parts.join(divided, "smallest", "left_semi").select("node", "label").distinct()
    apart = stored(texts.join(apart, "node").select("_text", "node", "label"), "apart")
    if not apart.isEmpty():
        labels = _relabelled(labels, connected(_between(similar(_meeting(apart)), labels)))

    return (nodes.select("_copy", node.alias("node")).join(labels, "node", "left")
            .select("_copy", "node", F.coalesce("label", "node").alias("class")))


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row with its ``class_id``: the smallest id among documents it is connected to by links.

    A link joins equal texts, or texts of which ``SIMILARITY`` of the longer one's words
    can be aligned with the other's.  Null texts count as empty, and empty texts are equal.  A
    row with a null id is no duplicate of any other, and has a null class.  Rows
    that repeat an id are compared by their texts.  Other columns stay; one
    named ``class_id`` is replaced.
    """
    classes = _classes(docs, doc_id, text).select("_copy", F.col("class._doc").alias("_class"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "class_id"]
    rows = docs.select(*kept, F.when(F.col(doc_id).isNotNull(), _digest(text)).alias("_copy"))
    return rows.join(classes, "_copy", "left").select(*kept, F.col("_class").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the document with the smallest id of every class, and of rows equal in id and text one.

    Rows with a null id belong to no class and stay.  All columns stay.
    """
    survivors = _classes(docs, doc_id, text).where("node = class").select("node._doc", "node._copy", F.lit(True).alias("_stays"))
    rows = docs.withColumns({"_doc": F.col(doc_id), "_copy": _digest(text)})
    return (rows.join(survivors, ["_doc", "_copy"], "left").where("_stays or _doc is null")
            .dropDuplicates(["_doc", "_copy"]).select(*[F.col(f"`{c}`") for c in docs.columns]))
