"""Documents that hold passages of a benchmark, by a prefix-filtered join of shingles.

A benchmark item is cut into windows of ``WINDOW`` words.  A window occurs in a
document only if all its shingles do, so it is enough to look for one of them:
with shingles ordered by how often they occur in the corpus, the rarest comes
first, and this prefix of one shingle is joined with the documents.  Windows
with a shingle that occurs nowhere are left out before.  Each match tells
where the window has to begin; it must lie inside the document and is then
compared word by word.

Only DataFrame functions are used.  Texts are read once to count shingles and
once to find windows, and are never shuffled while the benchmark is small
enough to broadcast.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.columns import unused

WINDOW = 10
SHINGLE = 5
#: Most benchmark shingles or windows that are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 200_000
#: Words hold digits, letters a to z and everything beyond ASCII.
_BETWEEN_WORDS = r"[\x00-/:-`{-\x7f]+"


def words(text: Column) -> Column:
    """The words of a text, with A to Z in lower case; null has none."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _shingle(found: Column, start: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(found, start + n) for n in range(size)])


def benchmark_windows(items: DataFrame, item_id: str, text: str, window: int = WINDOW) -> DataFrame:
    """Each different window: ``(window, items)``, its words and the ids of the items that hold it, as strings.

    An item of fewer words is one window; one without words has none.
    """
    cut = items.select(F.col(item_id).cast("string").alias("item"), words(F.col(text)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    return (cut.select("item", "words", F.explode(starts).alias("start"))
            .groupBy(F.slice("words", F.col("start"), window).alias("window")).agg(F.array_sort(F.collect_set("item")).alias("items")))


def _places(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """A row for each shingle of each text: ``(copy, words, place, shingle)``."""
    # Outer, as a plain explode makes Spark split every text once more to leave out empty ones.
    each = texts.select("copy", "words", F.explode_outer(F.sequence(F.lit(0), F.size("words") - 1)).alias("place"))
    hashes = F.array(*[_shingle(F.col("words"), F.col("place"), size) for size in sizes])
    return each.select("copy", "words", "place", F.explode_outer(hashes).alias("shingle"))


def find_windows(texts: DataFrame, windows: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Every occurrence of a window: ``(copy, start, length, items)``, with places counted from 0.

    ``texts`` has ``copy``, which is the same for equal texts only, and ``words``.
    """
    length = F.size("window")
    sizes = [row.n for row in windows.select(F.least(length, F.lit(SHINGLE)).alias("n")).distinct().orderBy("n").collect()]
    if not sizes:
        return texts.sparkSession.createDataFrame([], f"copy {dict(texts.dtypes)['copy']}, start int, length int, items array<string>")
    own = F.coalesce(*[F.when(F.least(length, F.lit(SHINGLE)) == size, _shingle(F.col("window"), F.col("offset"), size)) for size in sizes])
    shingles = (windows.withColumn("offset", F.explode(F.sequence(F.lit(0), F.greatest(length - SHINGLE, F.lit(0)))))
                .withColumn("shingle", own))
    known = shingles.select("shingle").distinct()
    small = known.count() <= broadcast_rows
    fits = F.broadcast if small else lambda df: df
    counts = _places(texts, sizes).select("shingle").join(fits(known), "shingle").groupBy("shingle").agg(F.count("*").alias("times"))
    # The inner join leaves out shingles of no document; a window needs all of its own.
    rarest = (shingles.join(counts, "shingle").groupBy("window", "items")
              .agg(F.min(F.struct("times", "shingle", "offset")).alias("first"), F.count("*").alias("present"))
              .where(F.col("present") == F.greatest(length - SHINGLE, F.lit(0)) + 1)
              .select("window", "items", "first.shingle", "first.offset"))
    places = _places(texts, sizes)
    start, inside = F.col("place") - F.col("offset"), F.col("place") - F.col("offset") + length <= F.size("words")
    if small:
        met = places.join(F.broadcast(rarest), "shingle")
    else:
        met = places.drop("words").join(rarest, "shingle").join(texts.dropDuplicates(["copy"]), "copy")
    same = F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window")
    return met.where((start >= 0) & inside & same).select("copy", start.alias("start"), length.alias("length"), "items")


def _covered(spans: Column) -> Column:
    """Number of places inside any of the spans."""
    def add(done, span):
        end = span["start"] + span["length"]
        return F.struct((done["n"] + F.greatest(end - F.greatest(done["end"], span["start"]), F.lit(0))).alias("n"),
                        F.greatest(done["end"], end).alias("end"))
    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add, lambda done: done["n"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``contaminated`` to every document.

    ``n_hit`` counts words inside any occurrence of a window, and ``items`` lists the
    benchmark items with such windows, sorted as strings.  A null or empty text
    has no words; an item without words occurs nowhere.  Items with a null id
    count for ``n_hit`` but are not listed, and items that repeat an id are listed once.
    Rows stay as they are, repeated ones too; columns with one of the new names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_hit", "items", "contaminated")]
    copy, found = unused(docs, "copy", "found")
    digest = F.unhex(F.md5(F.coalesce(F.col(text).cast("string"), F.lit(""))))
    texts = docs.select(digest.alias("copy"), words(F.col(text)).alias("words"))
    hits = (find_windows(texts, benchmark_windows(benchmark, item_id, item_text, window), broadcast_rows).groupBy("copy")
            .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("items").alias("items"))
            .select(F.col("copy").alias(copy), F.struct(_covered(F.col("spans")).alias("n_hit"),
                                                        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")).alias(found)))
    own = [F.col(f"`{c}`") for c in kept]
    rows = docs.select(*own, F.size(words(F.col(text))).cast("long").alias("n_words"), digest.alias(copy)).join(hits, copy, "left")
    return rows.select(*own, "n_words", F.coalesce(F.col(f"{found}.n_hit"), F.lit(0)).cast("long").alias("n_hit"),
                       F.coalesce(F.col(f"{found}.items"), F.array().cast("array<string>")).alias("items"),
                       F.col(found).isNotNull().alias("contaminated"))
