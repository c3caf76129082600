"""Document fingerprints by consistent weighted sampling, in DataFrame functions only.

A text is a weighted set of terms: its pairs of neighbouring words, weighted by
how often they occur.  For each sample, a term draws two values r and c from the
gamma distribution of shape 2 and a shift b from 0 to 1, which depend on nothing but the
term and the sample.  Its weight w is rounded down to y = exp(r * (t - b)) with a
whole number t, and the term with the smallest c / (y * exp(r)) is sampled, as (term, t).

Two texts sample alike with the probability of their generalised Jaccard
similarity, the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.storage import stored

SAMPLES = 64
#: The smallest value of a text of total weight W is above ENOUGH / W, and its sample missing, with a probability of exp(-ENOUGH).
ENOUGH = 24
#: Each of the five uniform numbers of a draw has so many leading bits, and as many that are looked at only when needed.
BITS = 12
#: Tasks that count terms for each shuffle partition: counted terms take many times the room of their texts, and a task's should fit its memory.
SPREAD = 4
UNIT = 2.0 ** -BITS


def _field(bits: Column, i: int) -> Column:
    return F.shiftrightunsigned(bits, BITS * i).bitwiseAND(2 ** BITS - 1).cast("double")


def _possible(leading: Column) -> Column:
    """Whether a term's value can be the smallest of its text, by a lower bound that needs no logarithms.

    For this, -log(x) >= 2 * (1 - x) / (1 + x), and a weighted geometric mean is at least the harmonic one.
    """
    x = (_field(leading, 0) + 1) * (_field(leading, 1) + 1) * UNIT ** 2
    shrink = _field(leading, 2) * _field(leading, 3) * UNIT ** 2
    kept = F.when(F.col("log_weight") == 0, _field(leading, 4) * UNIT).otherwise(0.0)
    return 2 * (1 - x) * shrink <= F.col("limit") * (1 + x) * (1 - kept + kept * shrink)


def _drawn(leading: Column, rest: Column) -> Column:
    """A term's value and name for one sample, as a long that is ordered by value."""
    uniform = [(_field(leading, i) + (_field(rest, i) + 0.5) * UNIT) * UNIT for i in range(5)]
    c, r, b = -F.ln(uniform[0] * uniform[1]), -F.ln(uniform[2] * uniform[3]), uniform[4]
    t = F.floor(F.col("log_weight") / r + b)
    value = ((F.ln(c) - r * (t - b + 1) + 128) * 2.0 ** 23).cast("long")
    return F.shiftleft(value, 32).bitwiseOR(F.xxhash64("term", t).bitwiseAND(0xFFFFFFFF))


def signatures(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` with ``signature array<long>``: number and name of each sample; keys are unique and not null."""
    words = texts.select(*keys, F.split(text, " ").alias("word")).withColumn("total", F.size("word"))
    pairs = F.arrays_zip("word", F.slice("word", F.lit(2), F.size("word")).alias("next"))
    terms = (words.select(*keys, "total", F.explode(pairs).alias("pair"))
             .select(*keys, "total", F.xxhash64("pair.word", "pair.next").alias("term")))
    weights = terms.groupBy(*keys, "total", "term").agg(F.count("*").alias("weight"))
    limited = weights.select(*keys, "term", F.ln("weight").alias("log_weight"), (F.col("weight") * ENOUGH / F.col("total")).alias("limit"))
    every = limited.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(SAMPLES - 1))))
    leading, rest = F.xxhash64("number", "term"), F.xxhash64("number", "term", F.lit(1))
    smallest = every.where(_possible(leading)).groupBy(*keys, "number").agg(F.min(_drawn(leading, rest)).alias("drawn"))
    sample = F.shiftleft(F.col("number").cast("long"), 32).bitwiseOR(F.col("drawn").bitwiseAND(0xFFFFFFFF))
    return smallest.groupBy(*keys).agg(F.sort_array(F.collect_list(sample)).alias("signature"))


def likeness(a: Column, b: Column) -> Column:
    """Share of alike samples among those that either text has, which is all of them as a rule."""
    numbers = F.array_union(*[F.transform(x, lambda sample: F.shiftright(sample, 32)) for x in (a, b)])
    return F.size(F.array_intersect(a, b)) / F.size(numbers)


def as_text(signature: Column) -> Column:
    """Ten hexadecimal digits for each sample."""
    return F.lower(F.array_join(F.transform(signature, lambda sample: F.lpad(F.hex(sample), 10, "0")), ""))


def _in_order(ids: DataFrame) -> DataFrame:
    """Every row of ``ids`` with the keys of the next one by ``_doc``; after the last comes the first.

    Rows are sorted into ranges, each in a task of its own.  Only the first row
    of each range is compared across ranges.
    """
    ranged = stored(ids.repartitionByRange("_doc", "_one", "_two").withColumn("_range", F.spark_partition_id()), "ranges")
    row = F.struct("_doc", "_one", "_two")
    heads = ranged.groupBy("_range").agg(F.min(row).alias("head"))
    by_range = Window.orderBy("_range")
    following = heads.select("_range", F.coalesce(F.lead("head").over(by_range),
                                                  F.first("head").over(by_range)).alias("head"))
    inside = F.lead(row).over(Window.partitionBy("_range").orderBy("_doc", "_one", "_two"))
    linked = ranged.withColumn("_next", inside).join(following, "_range")
    following_row = F.coalesce("_next", "head")
    return linked.select("_one", "_two", "_chars", following_row["_one"].alias("_next_one"), following_row["_two"].alias("_next_two"))


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited version, with their likeness.

    In the edited text the last half (rounded down, in code points) gives way to
    as long a beginning of the next document by id.  Columns: the id, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``.  Null texts count as empty; all empty texts are alike.  Null
    ids come first in the order.  Rows equal in id and text have equal results and
    count once in the order; those that only repeat an id are ordered by a hash.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    known = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("_doc"), F.xxhash64(known, value).alias("_one"),
                       F.xxhash64(F.lit(1), value, known).alias("_two"), value.alias("_text"))
    order = stored(_in_order(rows.select("_doc", "_one", "_two", F.length("_text").alias("_chars")).distinct()), "order")
    keys = ["_one", "_two"]
    tasks = SPREAD * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = rows.select(*keys, "_text").repartition(tasks, *keys)
    half = F.floor(F.col("_chars") / 2).cast("int")
    beginnings = (order.join(own.toDF("_next_one", "_next_two", "_text"), ["_next_one", "_next_two"])
                  .select(*keys, F.col("_text").substr(F.lit(1), half).alias("_beginning"), (F.col("_chars") - half).alias("_left")))
    texts = (own.join(beginnings, keys).dropDuplicates(keys)
             .withColumn("_edited", F.concat(F.col("_text").substr(F.lit(1), F.col("_left")), "_beginning")))
    version = F.explode(F.array(F.struct(F.lit(False).alias("edited"), F.col("_text").alias("text")),
                                F.struct(F.lit(True).alias("edited"), F.col("_edited").alias("text"))))
    signed = signatures(texts.select(*keys, version.alias("version")).select(*keys, "version.*"), [*keys, "edited"], "text")
    digests = texts.select(*keys, F.sha2("_edited", 256).alias("edited_sha256"))
    signed = stored(signed.join(digests, keys), "signatures")

    first = signed.where("not edited").select(*keys, F.col("signature").alias("own"))
    second = signed.where("edited").select(*keys, "edited_sha256", F.col("signature").alias("changed"))
    results = (order.join(first, keys).join(second, keys).join(first.toDF("_next_one", "_next_two", "next"), ["_next_one", "_next_two"])
               .select(*keys, F.col("_chars").cast("long").alias("n_chars"), "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                       as_text(F.col("changed")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                       likeness(F.col("own"), F.col("next")).alias("near_next")))
    return rows.select(F.col("_doc").alias(doc_id), *keys).join(results, keys).drop(*keys)
