"""Words of catalog texts: the search index, and movies that are similar by their texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.operators.blocks import EDGE_COLUMNS, EDGE_SCHEMA, block_count
from cinerank.session import ship_package


def words(text: str | Column) -> Column:
    """A text's words in lower case: unbroken letters, combining marks and numbers. Null has none."""
    text = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.filter(parts, lambda word: word != "")


def word_index(movies: DataFrame) -> DataFrame:
    """How often each word occurs in each movie's title and overview, and how many movies hold it.

    ``movies`` has one row per ``movie_id``.
    """
    hits = lambda column, title: F.transform(words(column), lambda word: F.struct(word.alias("word"), F.lit(title).alias("in_title")))
    found = (movies.select("movie_id", F.explode(F.concat(hits("title", True), hits("overview", False))).alias("hit"))
             .groupBy("hit.word", "movie_id")
             .agg(F.count_if("hit.in_title").alias("title_hits"), F.count_if(~F.col("hit.in_title")).alias("overview_hits")))
    # Joined counts, unlike a window, leave the rows of a very common word in many partitions.
    return found.join(found.groupBy("word").agg(F.count("*").alias("movies")), "word")


def text_vectors(index: DataFrame, movies: int) -> DataFrame:
    """Each movie's words with their weights: occurrences times ln(all movies / movies with the word), scaled to length 1.

    Words of weight 0, which every movie holds, are left out, and so are movies without any other word.
    """
    weight = (F.col("title_hits") + F.col("overview_hits")) * F.ln(F.lit(float(movies)) / F.col("movies"))
    grouped = (index.select("movie_id", "word", weight.alias("weight")).where(F.col("weight") > 0).groupBy("movie_id")
               .agg(F.collect_list(F.struct("word", "weight")).alias("entries"), F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")))
    return grouped.select("movie_id", F.col("entries.word").alias("words"),
                          F.transform("entries.weight", lambda w: w / F.col("length")).alias("weights"))


def _closest(best: int):
    def edges(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        found = {name: [np.empty(0, dtype)] for name, dtype in EDGE_COLUMNS.items()}
        if len(ours) and len(theirs):
            ids = theirs["other_movie_id"].to_numpy()
            codes, vocabulary = pd.factorize(np.concatenate(theirs["other_words"].to_numpy()))
            vocabulary, weights = pd.Index(vocabulary), np.concatenate(theirs["other_weights"].to_numpy())
            starts = np.cumsum([0, *theirs["other_words"].map(len)[:-1]])
            for movie, own_words, own_weights in zip(ours["movie_id"], ours["words"], ours["weights"]):
                at = vocabulary.get_indexer(own_words)
                own = np.zeros(len(vocabulary))
                own[at[at >= 0]] = own_weights[at >= 0]
                sims = np.add.reduceat(own[codes] * weights, starts)
                sims[ids == movie] = 0
                # Ranks compare rounded values, so whatever may round up to the last place stays.
                last = np.partition(sims, -best)[-best] - 2e-6 if len(sims) > best else 0
                keep = np.flatnonzero((sims > 0) & (sims >= last))
                for name, values in zip(EDGE_COLUMNS, (np.full(len(keep), movie), ids[keep], sims[keep])):
                    found[name].append(values)
        return pd.DataFrame({name: np.concatenate(parts) for name, parts in found.items()})
    return edges


def text_neighbors(vectors: DataFrame, movies: DataFrame, best: int = 10, block_rows: int = 4096) -> DataFrame:
    """Edges ``(movie_id, other_id, sim)`` from ``movies`` to at least the ``best`` movies of the most similar texts.

    Rank them with ``similar_top_n``.  Both sides are hashed into blocks of
    bounded size, and each pair of blocks is compared in one task, which keeps
    only the closest movies of each one.
    """
    ship_package(vectors.sparkSession)
    ours = vectors.join(movies, "movie_id", "left_semi")
    our_blocks, their_blocks = block_count(movies.count(), block_rows), block_count(vectors.count(), block_rows)
    own = lambda count: F.pmod(F.xxhash64("movie_id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))
    left = ours.withColumn("a", own(our_blocks)).withColumn("b", every(their_blocks))
    right = (vectors.withColumn("b", own(their_blocks)).withColumn("a", every(our_blocks))
             .select("a", "b", *[F.col(name).alias(f"other_{name}") for name in vectors.columns]))  # tells the sides apart
    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(_closest(best), EDGE_SCHEMA)
