"""Log ingest: route raw lines, parse payloads, quarantine the rest.

The batch job writes one table partitioned by ``actor`` (parsed ratings,
parsed behaviours and untouched other lines) plus a rejects table, and
replaces earlier output at the target.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.sources import logs
from cinerank.sources.tables import Tables, read_table, write_table

OUTPUTS = ("rating", "behavior", "other", "rejected")


def route_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every raw line with its actor and stripped body."""
    return logs.route_log_lines(Tables(spark, base).raw_log).select("log_file", "line_no", "actor", "body")


def parse_rating_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed rating rows from the lines routed as ratings."""
    return logs.parse_events(logs.route_log_lines(Tables(spark, base).raw_log), "rating")


def parse_behavior_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed behaviour rows from the lines routed as behaviours."""
    return logs.parse_events(logs.route_log_lines(Tables(spark, base).raw_log), "behavior")


def log_parse_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Routed lines whose payload does not parse, with the reason."""
    return logs.log_parse_rejects(logs.route_log_lines(Tables(spark, base).raw_log))


def ingest_rows(lines: DataFrame) -> DataFrame:
    """One row per log line, tagged with the ingest table partition it belongs to.

    ``actor`` is 'rating' or 'behavior' for parsed events (typed columns
    filled), 'other' for lines without a marker (``value`` kept unchanged)
    and 'rejected' for tagged lines whose payload does not parse (``value``
    and ``reason`` kept).  One pass over the log feeds every partition.
    """
    c = logs.classify_lines(lines)
    keep_value = F.col("output").isin("other", "rejected")
    return c.select("log_file", "line_no", "user_id", "movie_id", "score", "behavior", "ts",
                    F.when(keep_value, F.col("value")).alias("value"),
                    F.when(F.col("output") == "rejected", F.col("problem")).alias("reason"),
                    F.col("output").alias("actor"))


def output_counts(rows: DataFrame) -> DataFrame:
    """Lines per output partition, with a zero row for empty partitions."""
    spark = rows.sparkSession
    counted = rows.groupBy(F.col("actor").alias("output")).agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(o,) for o in OUTPUTS], "output string")
    return (names.join(counted, "output", "left")
            .select("output", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows")))


def run_ingest(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Write the ingest table under ``target``, partitioned by actor, and count each partition.

    Parsed ratings and behaviours, untouched other lines and the quarantined
    rejects (``actor=rejected``, with the reason) are written in one pass and
    replace earlier output.
    """
    write_table(ingest_rows(lines), target, partition_by=["actor"])
    return output_counts(spark.read.parquet(target))


def main(argv=None) -> None:
    """Command line: ``python -m cinerank.plans.ingest INPUT_FOLDER OUTPUT_FOLDER``."""
    from cinerank.session import build_session

    parser = argparse.ArgumentParser(description="Route and parse raw application logs.")
    parser.add_argument("input", help="folder holding raw_log.parquet")
    parser.add_argument("output", help="folder receiving the ingest table, partitioned by actor")
    args = parser.parse_args(argv)
    spark = build_session("cinerank-ingest")
    run_ingest(spark, read_table(spark, args.input, "raw_log"), args.output).show()


if __name__ == "__main__":
    main()


def ingest_log_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the batch ingest into a fresh folder under the checkpoint root."""
    from cinerank.session import scratch_path

    return run_ingest(spark, read_table(spark, base, "raw_log"), scratch_path(spark, "ingest"))


# Reference SQL (DuckDB) restating each query's definition; tests compare.
ROUTED = r"""routed AS (
  SELECT log_file, line_no, value, actor,
         CASE WHEN actor IS NULL THEN value ELSE split_part(value, actor || ':', 2) END AS body
  FROM (SELECT *, CASE WHEN contains(value, 'behavior:') THEN 'behavior'
                       WHEN contains(value, 'rating:') THEN 'rating' END AS actor FROM raw_log)),
checked AS (
  SELECT *, string_split(body, chr(9)) AS f FROM routed),
status AS (
  SELECT *, CASE WHEN actor IS NULL THEN NULL
                 WHEN len(f) < 4 THEN 'too_few_fields'
                 WHEN NOT (regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
                           AND regexp_full_match(f[2], '-?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
                           AND regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS BIGINT) IS NOT NULL
                           AND (actor <> 'rating' OR regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?')))
                   THEN 'bad_number' END AS problem
  FROM checked)"""

ROUTE_LOG_LINES_SQL = f"""WITH {ROUTED} SELECT log_file, line_no, actor, body FROM routed"""

PARSE_RATING_LINES_SQL = f"""WITH {ROUTED}
SELECT log_file, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id,
       CAST(f[3] AS DOUBLE) AS score, CAST(f[4] AS BIGINT) AS ts
FROM status WHERE actor = 'rating' AND problem IS NULL"""

PARSE_BEHAVIOR_LINES_SQL = f"""WITH {ROUTED}
SELECT log_file, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id,
       f[3] AS behavior, CAST(f[4] AS BIGINT) AS ts
FROM status WHERE actor = 'behavior' AND problem IS NULL"""

LOG_PARSE_REJECTS_SQL = f"""WITH {ROUTED}
SELECT log_file, line_no, actor, value, problem AS reason FROM status WHERE problem IS NOT NULL"""

INGEST_LOG_JOB_SQL = f"""WITH {ROUTED},
outs AS (SELECT CASE WHEN actor IS NULL THEN 'other' WHEN problem IS NOT NULL THEN 'rejected' ELSE actor END AS o
         FROM status),
names AS (SELECT unnest(['rating', 'behavior', 'other', 'rejected']) AS output)
SELECT n.output, CAST(count(o.o) AS BIGINT) AS rows FROM names n LEFT JOIN outs o ON n.output = o.o GROUP BY n.output"""
