"""Scalar column expressions: validity rules, weights, calendar and text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Preference weight of each known behaviour name; any other value weighs 0.
BEHAVIOR_WEIGHTS = {"click": 1.0, "search": 2.0, "like": 2.0, "unlike": -2.0}

# A rating above this score counts as liked in real-time scoring.
LIKED_ABOVE = 3.0

# Strict ASCII number forms accepted in log payloads and packed lists.
# \z anchors at the very end, so a trailing carriage return does not match.
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

MS_PER_DAY = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_rating() -> Column:
    """True for a rating that can take part in statistics and scoring.

    Never NULL: a missing value fails its null check, and AND of false with
    anything is false.  Kept free of wrappers so the scan receives the null
    checks and range bounds as pushed predicates.
    """
    score = F.col("score")
    return (F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
            & score.isNotNull() & F.col("ts").isNotNull()
            & ~F.isnan(score) & (score >= 0.0) & (score <= 5.0))


def rating_problem() -> Column:
    """The first rule a rating breaks, or NULL when it is usable."""
    score = F.col("score")
    missing = (F.col("user_id").isNull() | F.col("movie_id").isNull() | score.isNull()
               | F.col("ts").isNull())
    return (F.when(missing, F.lit("missing_value"))
            .when(F.isnan(score), F.lit("score_not_a_number"))
            .when((score < 0.0) | (score > 5.0), F.lit("score_out_of_range")))


def behavior_weight(column: str | Column = "behavior",
                    weights: dict[str, float] | None = None) -> Column:
    """Exact, case-sensitive weight lookup; unknown or NULL names weigh 0."""
    col = _col(column)
    expr = None
    for name, weight in (weights or BEHAVIOR_WEIGHTS).items():
        expr = (F.when(col == name, F.lit(float(weight))) if expr is None
                else expr.when(col == name, F.lit(float(weight))))
    return expr.otherwise(F.lit(0.0))


def year_month(ts: str | Column = "ts") -> Column:
    """UTC calendar month 'yyyy-MM' of an epoch-millisecond value.

    Works on whole days, so the result does not depend on the session zone.
    """
    days = F.floor(_col(ts) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM")


def exact_sum(score: str | Column = "score") -> Column:
    """Exact decimal sum of scores (nine decimal places kept)."""
    return F.sum(_col(score).cast("decimal(20,9)"))


def mean_2dp(sum_col: str, count_col: str) -> Column:
    """Exact mean rounded half up to two decimals, as decimal(10,2); 0 when empty.

    ``sum_col`` is an exact decimal sum with scale 9.  Rounding happens on
    integers (units of 1e-9), so no intermediate rounding can cross a
    midpoint however many scores are averaged.
    """
    units = f"cast({sum_col} * 1000000000 as decimal(38,0))"
    n = f"cast({count_col} as decimal(38,0))"
    hundredths = f"(2 * {units} + 10000000 * {n}) div (20000000 * {n})"
    return F.expr(f"cast(if({count_col} > 0, {hundredths}, 0) / 100 as decimal(10,2))")


def round_half_up(value: str | Column, places: int) -> Column:
    """Half-up rounding of a double on its shortest decimal form."""
    return F.round(_col(value), places)


def two_decimals(value: str | Column) -> Column:
    """Text of a value rounded half up to exactly two decimals."""
    return F.format_string("%.2f", F.round(_col(value), 2))


def log2_or_zero(count: str | Column) -> Column:
    """Base-2 logarithm with log2(0) defined as 0."""
    c = _col(count)
    return F.when(c > 0, F.log2(c)).otherwise(F.lit(0.0))
