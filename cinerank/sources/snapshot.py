"""Reading and checking the packed similarity lists (``movie_sim_matrix``).

Each stored row packs one movie's neighbours, best first, either as
``id:sim`` entries each followed by a space or as ``id,sim`` entries joined
by single spaces.  Both forms are read; malformed tokens are skipped and a
neighbour listed twice keeps its first entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOKEN_PATTERN = r"^(-?[0-9]+)[:,](-?[0-9]+(\.[0-9]+)?)\z"


def distinct_lists(matrix: DataFrame) -> DataFrame:
    """One stored row per movie (copies of a row are identical)."""
    return matrix.select("movie_id", "movie_matrix").dropDuplicates(["movie_id"])


def snapshot_tokens(matrix: DataFrame) -> DataFrame:
    """Every non-empty token of every stored row, with its 1-based position.

    Adds ``valid`` and, for valid tokens, ``other_id`` and ``sim``.  Rows
    without tokens are kept once with a NULL token so callers can report them.
    """
    rows = distinct_lists(matrix).withColumn(
        "tokens", F.filter(F.split(F.trim(F.col("movie_matrix")), " ", -1), lambda t: t != ""))
    exploded = rows.select("movie_id", F.posexplode_outer("tokens").alias("pos0", "token"))
    other = F.regexp_extract("token", TOKEN_PATTERN, 1)
    sim = F.regexp_extract("token", TOKEN_PATTERN, 2).try_cast("double")
    shaped = F.coalesce(F.col("token").rlike(TOKEN_PATTERN), F.lit(False))
    valid = shaped & other.try_cast("bigint").isNotNull() & ~F.isnan(sim) & (F.abs(sim) < F.lit(float("inf")))
    return exploded.select(
        "movie_id",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        "token",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(valid, other.cast("bigint")).alias("other_id"),
        F.when(valid, sim).alias("sim"))


def unpack_neighbors(matrix: DataFrame) -> DataFrame:
    """Stored lists as ranked edges ``(movie_id, rank, other_id, sim)``.

    ``rank`` is the position among the row's kept tokens in text order; the
    stored order is kept, not re-sorted.
    """
    tokens = snapshot_tokens(matrix).where("valid")
    first = tokens.withColumn(
        "first_pos", F.min("pos").over(Window.partitionBy("movie_id", "other_id")))
    kept = first.where(F.col("pos") == F.col("first_pos"))
    ranked = kept.withColumn(
        "rank", F.row_number().over(Window.partitionBy("movie_id").orderBy("pos")).cast("int"))
    return ranked.select("movie_id", "rank", "other_id", "sim")


def snapshot_problems(matrix: DataFrame) -> DataFrame:
    """Malformed tokens, repeated neighbour ids and empty rows of the stored lists."""
    tokens = snapshot_tokens(matrix)
    first = tokens.withColumn(
        "first_pos",
        F.when(F.col("valid"), F.min("pos").over(Window.partitionBy("movie_id", "other_id"))))
    reason = (F.when(F.col("token").isNull(), F.lit("empty_row"))
              .when(~F.col("valid"), F.lit("malformed"))
              .when(F.col("pos") > F.col("first_pos"), F.lit("repeated_id")))
    return (first.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("movie_id",
                    F.when(F.col("token").isNull(), F.lit(0)).otherwise(F.col("pos")).cast("int").alias("pos"),
                    F.coalesce(F.col("token"), F.lit("")).alias("token"),
                    "reason"))
