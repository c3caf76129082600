"""Periodic runs in texts: stretches that repeat a phrase four times or more.

A run with period p is a maximal pair: its words from the start on, and the
same words p places later, are equal up to the end of the run and not beyond.
Maximal pairs come from the tree of LCP intervals over the sorted suffixes of
a text, from the deepest interval up: two suffixes of different branches agree
in exactly as many words as the interval is deep.  Each interval keeps its
suffixes by the word on their left, so only pairs that differ there are seen.
A pair whose distance is small enough for its length is a run as it is.

Suffixes that share fewer words than the shortest run needs are never sorted:
only stretches of words in repeated phrases of that length enter the tree.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.columns import unused
from cinerank.llm.words import Words, mix, range_hashes, word_chunks

#: A run holds its period at least so often, and so many words.
TIMES = 4
LEAST_WORDS = 6
#: Fewest words that both suffixes of a run's pair have in common.
_COMMON = min(max(LEAST_WORDS, TIMES * period) - period for period in range(1, LEAST_WORDS + 1))

RUNS = "array<struct<start:long,length:long,period:long>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _repeated_stretches(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words in phrases that their text repeats, and which of them begin such a phrase.

    Each stretch also has the word that follows it, where suffixes that begin in it may differ.
    """
    starts = np.arange(max(len(hashes) - _COMMON + 1, 0))
    starts = starts[row[starts] == row[starts + _COMMON - 1]]
    phrases = range_hashes(hashes, starts, starts + _COMMON)
    order = np.argsort(phrases, kind="stable")
    again = np.flatnonzero(phrases[order][1:] == phrases[order][:-1])
    begins = np.zeros(len(hashes), bool)
    begins[starts[order[np.concatenate([again, again + 1])]]] = True
    change = np.zeros(len(hashes) + _COMMON + 2, np.int64)
    change[:len(hashes)] += begins
    change[_COMMON + 1:_COMMON + 1 + len(hashes)] -= begins
    at = np.flatnonzero(np.cumsum(change)[:len(hashes)])
    return at, begins[at]


def _sorted_suffixes(words: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The wanted suffixes in order, and how many words each has in common with the one before it."""
    n = len(words)
    levels, step = [np.unique(words, return_inverse=True)[1]], 1
    while step < n and levels[-1].max() + 1 < n:  # ranks by the first 1, 2, 4, ... words
        following = np.zeros(n, np.int64)
        following[:-step] = levels[-1][step:] + 1
        levels.append(np.unique(levels[-1].astype(np.int64) * (n + 1) + following, return_inverse=True)[1])
        step *= 2
    suffixes = np.argsort(levels[-1], kind="stable")
    suffixes = suffixes[wanted[suffixes]]
    common = np.zeros(len(suffixes), np.int64)
    a, b = suffixes[:-1], suffixes[1:]
    for level in range(len(levels) - 1, -1, -1):
        at_a, at_b = a + common[1:], b + common[1:]
        inside = np.maximum(at_a, at_b) < n
        equal = inside & (levels[level][np.minimum(at_a, n - 1)] == levels[level][np.minimum(at_b, n - 1)])
        common[1:] += equal * (1 << level)
    return suffixes, common


class _Interval:
    """Suffixes of an LCP interval, all together and by the word on their left."""

    __slots__ = ("places", "classes")

    def __init__(self, place: int, left: int):
        self.places, self.classes = [place], {left: [place]}


def _join(a: _Interval, b: _Interval, depth: int, left: dict[int, int], runs: dict[tuple[int, int], int]) -> _Interval:
    """Merge two branches of an interval; note pairs between them that are runs."""
    if len(a.places) < len(b.places):
        a, b = b, a
    reach = depth // (TIMES - 1)
    for place in b.places:
        low, high = bisect_left(a.places, place - reach), bisect_right(a.places, place + reach)
        if low == high:
            continue
        own = left[place]
        if high - low <= len(a.classes):
            others = [other for other in a.places[low:high] if left[other] != own]
        else:
            others = [other for word, places in a.classes.items() if word != own
                      for other in places[bisect_left(places, place - reach):bisect_right(places, place + reach)]]
        for other in others:
            start, period = min(place, other), abs(place - other)
            if depth + period >= LEAST_WORDS:  # a multiple of the period gives the same stretch
                span = (start, start + period + depth)
                runs[span] = min(period, runs.get(span, period))
    for word, places in b.classes.items():
        held = a.classes.setdefault(word, [])
        for place in places:
            insort(held, place)
            insort(a.places, place)
    return a


def _runs_of_group(places: list[int], common: list[int], left: dict[int, int], runs: dict[tuple[int, int], int]) -> None:
    """Walk the LCP intervals of neighbouring suffixes from the deepest up."""
    open_: list[tuple[_Interval, int]] = []
    for place, depth in zip(places, common):
        while len(open_) > 1 and open_[-1][1] > depth:
            last, within = open_.pop()
            before, outer = open_.pop()
            open_.append((_join(before, last, within, left, runs), outer))
        open_.append((_Interval(place, left[place]), depth))
    while len(open_) > 1:
        last, within = open_.pop()
        before, outer = open_.pop()
        open_.append((_join(before, last, within, left, runs), outer))


def find_runs(words: Words) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of all runs of each text, by start, then period."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in range(len(words))]
    row = np.repeat(np.arange(len(words)), np.diff(words.bounds))
    own = mix(words.hashes + mix(row.astype(np.uint64), salt=2))  # texts have no words in common
    at, begins = _repeated_stretches(own, row)
    if not len(at):
        return out
    suffixes, common = _sorted_suffixes(own[at], begins)
    places = at[suffixes]
    first = np.flatnonzero(common < _COMMON)
    # Groups in which even the nearest suffixes are too far apart for their common words hold no run.
    group = np.repeat(np.arange(len(first)), np.diff(first, append=len(places)))
    by_place = np.lexsort((places, group))
    gaps = np.diff(places[by_place], prepend=-len(own))
    gaps[first] = len(own) + 1
    wanted = np.minimum.reduceat(gaps, first) * (TIMES - 1) <= np.maximum.reduceat(np.where(common < _COMMON, 0, common), first)
    ends = np.append(first[1:], len(places))
    texts_start = words.bounds[row[places]]
    lefts = np.where(places > texts_start, own[places - 1].view(np.int64), 0)
    runs: dict[tuple[int, int], int] = {}
    for start, end in zip(first[wanted].tolist(), ends[wanted].tolist()):
        group_places = places[start:end].tolist()
        _runs_of_group(group_places, common[start:end].tolist(), dict(zip(group_places, lefts[start:end].tolist())), runs)
    for (start, end), period in sorted(runs.items(), key=lambda run: (run[0][0], run[1])):
        text = int(row[start])
        out[text].append((start - int(words.bounds[text]), end - start, period))
    return out


def _collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    found = text.split()
    if runs:
        keep = np.ones(len(found), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        found = [found[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(found)


def mark_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every document.

    ``runs`` lists each stretch of words that repeats its first ``period`` words
    ``TIMES`` times or more, has at least ``LEAST_WORDS`` words and cannot be made
    longer; a period is never a multiple of a shorter one.  ``collapsed`` is
    the text with each run cut to its first period, words joined by single spaces.
    Null, empty and blank texts have no words.  Rows stay as they are, repeated
    ones too; columns named like the new ones are replaced.
    """
    @F.arrow_udf(f"struct<runs:{RUNS},collapsed:string>")
    def mark(texts: pa.Array) -> pa.Array:
        found, short = [], []
        for words in word_chunks(texts):
            for row, runs in enumerate(find_runs(words), words.first_row):
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                short.append(_collapsed((texts[row].as_py() or "").encode(), runs))
        return pa.StructArray.from_arrays([pa.array(found, pa.list_(_RUN)), pa.array(short, pa.binary()).cast(pa.string())],
                                          ["runs", "collapsed"])

    [marked] = unused(docs, "marked")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    return docs.select(*kept, mark(F.col(text).cast("string")).alias(marked)).select(*kept, f"{marked}.runs", f"{marked}.collapsed")


def strongest_run(runs: Column) -> Column:
    """The run with the most repetitions; the first one, then the one with the shortest period, among equals."""
    def order(a, b):
        return F.coalesce(*[F.when(x < y, F.lit(-1)).when(x > y, F.lit(1)) for x, y in (
            (b["length"] * a["period"], a["length"] * b["period"]), (a["start"], b["start"]), (a["period"], b["period"]))], F.lit(0))
    return F.get(F.array_sort(runs, order), F.lit(0))


def summarize_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by figures on its runs.

    ``n_runs``; ``start``, ``length`` and ``period`` of the strongest run, with
    ``exponent_milli``, its repetitions in thousandths, all null without runs;
    ``runs_sha256`` of all runs as lines ``start,length,period``; and
    ``collapsed_sha256`` of the text with runs cut to their first period.
    """
    marked = mark_runs(docs, text)
    kept = [F.col(f"`{c}`") for c in marked.columns if c not in (text, "runs", "collapsed")]
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    [best] = unused(marked, "best")
    return marked.withColumn(best, strongest_run(F.col("runs"))).select(
        *kept, F.size("runs").cast("long").alias("n_runs"), f"{best}.start", f"{best}.length", f"{best}.period",
        F.expr(f"{best}.length * 1000 div {best}.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
