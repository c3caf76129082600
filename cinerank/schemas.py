"""Explicit schemas for every input table.

Reading with a declared schema keeps scans stable when files drift, and a
schema that lists only some columns prunes the rest at the Parquet reader.
"""

from pyspark.sql.types import (ArrayType, DoubleType, FloatType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RATINGS = _schema(("seq", LongType()), ("user_id", LongType()), ("movie_id", LongType()),
                  ("score", DoubleType()), ("ts", LongType()))
BEHAVIORS = _schema(("seq", LongType()), ("user_id", LongType()), ("movie_id", LongType()),
                    ("behavior", StringType()), ("ts", LongType()))
RAW_LOG = _schema(("log_file", StringType()), ("line_no", LongType()), ("value", StringType()))
MOVIE_INFO = _schema(("movie_id", LongType()), ("title", StringType()), ("release_year", IntegerType()), ("runtime_min", IntegerType()),
                     ("language", StringType()), ("overview", StringType()))
USER_IDS = _schema(("user_id", LongType()))
MOVIE_CATEGORY = _schema(("movie_id", LongType()), ("category_id", LongType()))
MOVIE_FACTORS = _schema(("movie_id", LongType()), ("features", ArrayType(FloatType())))
USER_FACTORS = _schema(("user_id", LongType()), ("features", ArrayType(FloatType())))
MOVIE_SIM_MATRIX = _schema(("movie_id", LongType()), ("movie_matrix", StringType()),
                           ("updated_at", TimestampType()))

TABLE_SCHEMAS = {
    "ratings": RATINGS,
    "behaviors": BEHAVIORS,
    "raw_log": RAW_LOG,
    "movie_info": MOVIE_INFO,
    "user_info": USER_IDS,
    "movie_category": MOVIE_CATEGORY,
    "movie_factors": MOVIE_FACTORS,
    "user_factors": USER_FACTORS,
    "movie_sim_matrix": MOVIE_SIM_MATRIX,
}

HISTORY_ENTRY = StructType([StructField("movie_id", LongType(), True),
                            StructField("score", DoubleType(), True)])
HISTORY = ArrayType(HISTORY_ENTRY)
