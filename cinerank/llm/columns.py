"""Names for working columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many leading underscores as it takes to clash with no column."""
    taken = {c.lower() for c in df.columns}
    return [next(free for n in range(len(taken) + 1) if (free := "_" * n + name).lower() not in taken) for name in names]
