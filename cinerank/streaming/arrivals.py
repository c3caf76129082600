"""Which log lines have arrived, remembered as unbroken ranges of line numbers.

Nearly all lines arrive, so the state holds a few ranges: it grows with the gaps
and not with the lines.  No line is ever too late: it extends a range, joins two
or starts its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from cinerank.session import ship_package

#: Lines of a log file whose ranges are kept together; a longer file is spread over several tasks.
BLOCK_LINES = 1 << 20

_STATE = "starts array<bigint>, ends array<bigint>"


def extend_ranges(starts: np.ndarray, ends: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with some more places, which may be in them already."""
    unique = np.unique(places)
    at = np.searchsorted(starts, unique, "right") - 1
    inside = (at >= 0) & (unique <= ends[np.maximum(at, 0)]) if len(starts) else np.zeros(len(unique), bool)
    low, high = np.concatenate([starts, unique[~inside]]), np.concatenate([ends, unique[~inside]])
    order = np.argsort(low)
    low, high = low[order], high[order]
    begins = np.ones(len(low), bool)
    begins[1:] = low[1:] != high[:-1] + 1
    return low[begins], high[np.append(begins[1:], True)] if len(low) else high


def _held(state) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = state.get if state.exists else ([], [])
    return np.asarray(starts, np.int64), np.asarray(ends, np.int64)


def _arrived(key, batches, state):
    starts, ends = _held(state)
    for pdf in batches:
        starts, ends = extend_ranges(starts, ends, pdf["line_no"].to_numpy())
    state.update((starts.tolist(), ends.tolist()))
    yield pd.DataFrame({"log_file": [key[0]], "block": [key[1]], "starts": [starts.tolist()], "ends": [ends.tolist()]})


def arrived_ranges(lines: DataFrame) -> DataFrame:
    """For each log file and block of lines that a micro-batch touches, the ranges of all lines that have arrived."""
    ship_package(lines.sparkSession)
    block = F.floor(F.col("line_no") / F.lit(BLOCK_LINES)).cast("bigint")
    return (lines.select("log_file", "line_no", block.alias("block")).groupBy("log_file", "block")
            .applyInPandasWithState(_arrived, f"log_file string, block bigint, {_STATE}", _STATE, "update", GroupStateTimeout.NoTimeout))
