"""Routing and parsing of raw application log lines.

A log line carries an event after a marker: ``behavior:`` or ``rating:``
followed by a tab-separated payload (user id, movie id, behaviour or score,
epoch milliseconds).  Routing tags each line by the first marker test that
matches (behaviour before rating) and keeps the payload up to the marker's
next occurrence.  Parsing is strict: numbers must be plain ASCII, so values
with blanks, full-width digits or carriage returns go to the rejects table
instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import DECIMAL_PATTERN, INTEGER_PATTERN

# Marker text of each event kind, tested in this order.
EVENT_MARKERS = (("behavior", "behavior:"), ("rating", "rating:"))


def route_log_lines(lines: DataFrame, markers=EVENT_MARKERS) -> DataFrame:
    """Tag each line with its actor and strip everything up to the marker.

    Adds ``actor`` (NULL for lines without a marker) and ``body``: the text
    between the first and second occurrence of the marker, or the whole
    value for untagged lines.
    """
    value = F.col("value")
    actor = None
    body = None
    for name, marker in markers:
        hit = value.contains(marker)
        part = F.split_part(value, F.lit(marker), F.lit(2))
        actor = F.when(hit, F.lit(name)) if actor is None else actor.when(hit, F.lit(name))
        body = F.when(hit, part) if body is None else body.when(hit, part)
    return lines.withColumn("actor", actor).withColumn("body", body.otherwise(value))


def _fields(body: Column) -> Column:
    return F.split(body, "\t", -1)


def _is_int(c: Column) -> Column:
    return F.coalesce(c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull(), F.lit(False))


def _is_decimal(c: Column) -> Column:
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_problem(actor: Column, body: Column) -> Column:
    """Why a routed payload cannot be parsed, or NULL when it can."""
    f = _fields(body)
    ints_ok = _is_int(F.get(f, 0)) & _is_int(F.get(f, 1)) & _is_int(F.get(f, 3))
    third_ok = F.when(actor == "rating", _is_decimal(F.get(f, 2))).otherwise(F.lit(True))
    return (F.when(F.size(f) < 4, F.lit("too_few_fields"))
            .when(~(ints_ok & third_ok), F.lit("bad_number")))


def with_parse_status(routed: DataFrame) -> DataFrame:
    """Add ``problem`` (reject reason or NULL) to routed lines with an actor."""
    return routed.withColumn(
        "problem", F.when(F.col("actor").isNotNull(), parse_problem(F.col("actor"), F.col("body"))))


def parse_events(routed: DataFrame, kind: str, keep: tuple[str, ...] = ("log_file", "line_no")) -> DataFrame:
    """Typed events of one kind from routed lines; unparsable lines are left out.

    ``kind`` is ``'rating'`` (score as double) or ``'behavior'`` (name kept
    exactly as written).  Extra payload fields are ignored.
    """
    f = _fields(F.col("body"))
    third = (F.get(f, 2).cast("double").alias("score") if kind == "rating"
             else F.get(f, 2).alias("behavior"))
    status = with_parse_status(routed.where(F.col("actor") == kind))
    return status.where(F.col("problem").isNull()).select(
        *keep,
        F.get(f, 0).cast("bigint").alias("user_id"),
        F.get(f, 1).cast("bigint").alias("movie_id"),
        third,
        F.get(f, 3).cast("bigint").alias("ts"))


def parse_or_fail(routed: DataFrame, kind: str, keep: tuple[str, ...] = ("log_file", "line_no")) -> DataFrame:
    """Like ``parse_events``, but a payload that does not parse fails the job."""
    f = _fields(F.col("body"))
    status = with_parse_status(routed.where(F.col("actor") == kind))
    message = F.concat(F.lit("unparsable log payload ("), F.col("problem"), F.lit("): "), F.coalesce("body", F.lit("null")))
    # A filter applies whichever columns are used later.
    parsed = F.when(F.col("problem").isNotNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    third = (F.get(f, 2).cast("double").alias("score") if kind == "rating"
             else F.get(f, 2).alias("behavior"))
    return status.where(parsed).select(*keep, F.get(f, 0).try_cast("bigint").alias("user_id"),
                         F.get(f, 1).try_cast("bigint").alias("movie_id"), third,
                         F.get(f, 3).try_cast("bigint").alias("ts"))


def read_event_log(spark, path: str, kind: str, on_error: str = "fail") -> DataFrame:
    """Scan headerless TSV event files (a file or a folder) into typed events.

    Each line is one payload: user id, movie id, score (ratings) or behaviour
    name, epoch milliseconds; extra fields are ignored.  ``seq`` numbers the
    lines: it is unique and grows along each file.  ``on_error`` is
    ``'fail'`` (an unparsable line fails the job) or ``'drop'`` (it is left
    out; ``log_parse_rejects`` over the same lines reports it).
    """
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("seq"), F.lit(kind).alias("actor"), F.col("value").alias("body"))
    if on_error == "fail":
        return parse_or_fail(lines, kind, keep=("seq",))
    if on_error == "drop":
        return parse_events(lines, kind, keep=("seq",))
    raise ValueError(f"unknown on_error mode: {on_error}")


def read_rating_log(spark, path: str, on_error: str = "fail") -> DataFrame:
    """Headerless TSV ratings: user id, movie id, score, epoch ms."""
    return read_event_log(spark, path, "rating", on_error)


def read_behavior_log(spark, path: str, on_error: str = "fail") -> DataFrame:
    """Headerless TSV behaviours: user id, movie id, behaviour name, epoch ms."""
    return read_event_log(spark, path, "behavior", on_error)


def log_parse_rejects(routed: DataFrame) -> DataFrame:
    """Lines with an actor whose payload does not parse, with the reason."""
    return (with_parse_status(routed)
            .where(F.col("problem").isNotNull())
            .select("log_file", "line_no", "actor", "value", F.col("problem").alias("reason")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Route and parse in one pass: every line gets an ``output`` bucket.

    ``output`` is 'rating' or 'behavior' for parsed events, 'rejected' for
    tagged lines that do not parse and 'other' for untagged lines; typed
    columns are filled for parsed events only.
    """
    routed = with_parse_status(route_log_lines(lines))
    f = _fields(F.col("body"))
    parsed = F.col("actor").isNotNull() & F.col("problem").isNull()
    output = (F.when(F.col("actor").isNull(), F.lit("other"))
              .when(F.col("problem").isNotNull(), F.lit("rejected"))
              .otherwise(F.col("actor")))
    return routed.select(
        "log_file", "line_no", "value", "actor", "problem",
        output.alias("output"),
        F.when(parsed, F.get(f, 0).cast("bigint")).alias("user_id"),
        F.when(parsed, F.get(f, 1).cast("bigint")).alias("movie_id"),
        F.when(parsed & (F.col("actor") == "rating"), F.get(f, 2).cast("double")).alias("score"),
        F.when(parsed & (F.col("actor") == "behavior"), F.get(f, 2)).alias("behavior"),
        F.when(parsed, F.get(f, 3).cast("bigint")).alias("ts"))
