"""Removal of passages that repeat earlier documents, by relative Lempel-Ziv parsing.

The reference is the text of all documents with smaller ids, cut into blocks
where its content says so: the windows of ``WINDOW`` words that share their
smallest anchor (a run of ``ANCHOR`` words, by hash) form a block.  Equal
passages are cut alike wherever they stand, so every block can be looked up in
an index of all reference blocks by one equi-join.

* Blocks found in an earlier document belong to a factor.
* Where a factor begins or ends, only part of a block agrees with the
  reference.  The windows of such blocks are looked up one by one.

Each document is then parsed greedily into the longest factors, and the words
of these are removed.  A window counts as repeated if its word sequence also
starts in a document with a smaller id, whatever is removed there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.columns import unused
from cinerank.llm.storage import stored
from cinerank.llm.words import Words, mix, range_hashes, word_chunks

WINDOW = 50
ANCHOR = 10
_PLACE = np.uint64((1 << 28) - 1)  # the low bits of a sort key hold a word's place


def _blocks(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Row, first window, number of windows, anchor and content hash of each block."""
    n = len(words.hashes) - window + 1
    if n < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    size = min(ANCHOR, window)
    places = np.arange(len(words.hashes) - size + 1)
    anchors = range_hashes(words.hashes, places, places + size)
    smallest = (anchors & ~_PLACE) | places.astype(np.uint64)
    width, wanted = 1, window - size + 1
    while width < wanted:  # the minimum over ever wider stretches
        step = min(width, wanted - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    row = np.repeat(np.arange(len(words)), np.diff(words.bounds))
    whole = row[:n] == row[window - 1:]
    first = whole.copy()
    first[1:] &= ~whole[:-1] | (smallest[1:] != smallest[:-1])
    starts = np.flatnonzero(first)
    inside = np.flatnonzero(whole)
    counts = np.diff(np.searchsorted(inside, starts), append=len(inside))
    content = range_hashes(words.hashes, starts, starts + counts + window - 1)
    anchor = anchors[(smallest[starts] & _PLACE).astype(np.int64)]
    return row[starts], starts - words.bounds[row[starts]], counts, anchor, mix(content ^ counts.astype(np.uint64))


def _windows(words: Words, row: int, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of each window of a row."""
    own = words.hashes[words.bounds[row]:words.bounds[row + 1]]
    return range_hashes(own, starts, starts + window), range_hashes(mix(own, salt=1), starts, starts + window)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _shared(rows: DataFrame, *content: str) -> DataFrame:
    """The earliest document of whatever stands in several documents."""
    return (rows.groupBy(*content).agg(F.min("_doc").alias("earliest"), F.max("_doc").alias("latest"))
            .where("earliest < latest").drop("latest"))


def _repeats(keyed: DataFrame, window: int) -> DataFrame:
    """Repeated stretches of each document: ``(_doc, _copy, spans array<struct<start, count>>)`` in windows."""
    kind = dict(keyed.dtypes)["_doc"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_chunks(batch.column(2)):
                row, start, count, anchor, content = _blocks(words, window)
                rows = pa.array(row + words.first_row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start.astype(np.int32)),
                     pa.array(count.astype(np.int32)), _signed(anchor), _signed(content)],
                    ["_doc", "_copy", "start", "count", "anchor", "content"])

    def look_closer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_chunks(batch.column(2)):
                for row in range(len(words)):
                    at = words.first_row + row
                    starts = np.concatenate([np.arange(s["start"], s["start"] + s["count"]) for s in batch.column(3)[at].as_py()])
                    one, two = _windows(words, row, starts, window)
                    same = pa.array(np.full(len(starts), at))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(same), batch.column(1).take(same),
                                                      pa.array(starts.astype(np.int32)), _signed(one), _signed(two)],
                                                     ["_doc", "_copy", "start", "one", "two"])

    blocks = stored(keyed.where(F.col("_doc").isNotNull())
                    .mapInArrow(cut, f"_doc {kind}, _copy long, start int, count int, anchor long, content long"), "blocks")
    # What many documents share is counted first and stored, so that joins can split it among tasks.
    reference = stored(_shared(blocks, "anchor", "content"), "reference")
    parsed = stored(blocks.join(reference, ["anchor", "content"], "left")
                    .withColumn("earliest", F.coalesce("earliest", "_doc")), "parsed")
    factors = parsed.where("earliest < _doc").select("_doc", "_copy", "start", "count")
    # A block that is new as a whole may still share windows with other blocks of the same anchor.
    new = parsed.where("earliest = _doc").select("_doc", "_copy", "start", "count", "anchor", "content")
    varied = new.groupBy("anchor").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low < high")
    edges = (new.join(stored(varied.select("anchor"), "anchors"), "anchor").groupBy("_doc", "_copy")
             .agg(F.collect_set(F.struct("start", "count")).alias("spans")))
    # Of repeated rows one is enough; the join has them together already.
    windows = stored(keyed.join(edges, ["_doc", "_copy"]).select("_doc", "_copy", "_text", "spans").dropDuplicates(["_doc", "_copy"])
                     .mapInArrow(look_closer, f"_doc {kind}, _copy long, start int, one long, two long"), "windows")
    ends = (windows.join(stored(_shared(windows, "one", "two"), "reference"), ["one", "two"]).where("earliest < _doc")
            .select("_doc", "_copy", "start", F.lit(1).alias("count")))
    return factors.unionByName(ends).groupBy("_doc", "_copy").agg(F.collect_set(F.struct("start", "count")).alias("spans"))


def _factors(spans: list[dict], window: int) -> list[tuple[int, int]]:
    """Parse greedily from the left: each factor reaches as far as a repeated stretch does."""
    out, done = [], 0
    for start, end in sorted((s["start"], s["start"] + s["count"] + window - 1) for s in spans):
        if end > done:
            out.append((max(start, done), end))
            done = end
    return out


def _cut(docs: DataFrame, doc_id: str, text: str, window: int, into: str) -> DataFrame:
    """Add the struct ``into``: number of words, number of removed ones, and the text of the others."""
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    own = [F.col(f"`{c}`") for c in docs.columns]
    doc, copy, spans = unused(docs, "doc", "copy", "spans")
    keys = (F.col(doc_id), F.xxhash64(value))
    repeats = _repeats(docs.select(keys[0].alias("_doc"), keys[1].alias("_copy"), value.alias("_text")), window)
    marked = docs.select(*own, keys[0].alias(doc), keys[1].alias(copy)).join(repeats.toDF(doc, copy, spans), [doc, copy], "left")

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut_out(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        out = []
        for value, spans in zip(texts, repeated):
            words = value.as_py().encode().split()
            kept, done = [], 0
            for start, end in _factors(spans.as_py() or [], window):
                kept += words[done:start]
                done = end
            kept += words[done:]
            out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    return marked.select(*own, cut_out(value, F.col(spans)).alias(into))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove words of passages that an earlier document has too.

    Adds ``n_words``, ``n_removed`` and ``kept``: the remaining words joined by
    single spaces.  A null text has no words.  Documents with a null id are
    kept whole and are no reference; rows that repeat an id are not compared
    with each other.  Other columns stay, unless they have one of these names.
    """
    [cut] = unused(docs, "cut")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_words", "n_removed", "kept")]
    return _cut(docs, doc_id, text, window, cut).select(*kept, f"{cut}.n_words", f"{cut}.n_removed", f"{cut}.kept")


def drop_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """The same columns and rows, with repeated passages removed from the texts that have any."""
    [cut] = unused(docs, "cut")
    changed = F.when(F.col(f"{cut}.n_removed") > 0, F.col(f"{cut}.kept")).otherwise(F.col(f"`{text}`")).alias(text)
    return _cut(docs, doc_id, text, window, cut).select(*[changed if c == text else F.col(f"`{c}`") for c in docs.columns])
