"""Dense-vector expressions over array<double> columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_doubles(features: str | Column) -> Column:
    col = F.col(features) if isinstance(features, str) else features
    return col.cast("array<double>")


def dot(a: str | Column, b: str | Column) -> Column:
    """Inner product of two equal-length double arrays."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(a: str | Column) -> Column:
    """Euclidean norm of a double array."""
    a = F.col(a) if isinstance(a, str) else a
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))
