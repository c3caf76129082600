"""Real-time lists from streams: late ratings, log lines, and any split into micro-batches."""

import numpy as np
import pytest

from cinerank.operators import realtime as rt
from cinerank.sources import snapshot
from cinerank.sources.tables import read_table
from cinerank.streaming import arrivals
from compare import diff


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _stream(spark, parts, start, folder):
    """Let the job catch up after each part, starting it anew each time."""
    for part in parts:
        part.write.mode("append").parquet(f"{folder}/in")
        start(spark, f"{folder}/in").awaitTermination()


def test_ranges_grow_with_gaps():
    random_ = np.random.default_rng(2)
    places = np.concatenate([random_.permutation(np.delete(np.arange(5000), [17, 2500])), random_.integers(18, 2000, 500)])
    starts = ends = np.zeros(0, np.int64)
    for part in np.array_split(places, 40):
        starts, ends = arrivals.extend_ranges(starts, ends, part)
    assert list(zip(starts.tolist(), ends.tolist())) == [(0, 16), (18, 2499), (2501, 4999)]


def test_lookup_holds_what_a_batch_needs_until_the_whole_table_pays(spark):
    # Made-up snapshot in which all 30 movies are similar.
    edges = spark.createDataFrame([(m, (o - m) % 30, o, 0.5 + (m * o % 7) / 20) for m in range(30) for o in range(30) if o != m],
                                  "movie_id long, rank int, other_id long, sim double")
    events = spark.createDataFrame([(1, 1, 3, [(3, 4.0), (5, 2.0)]), (2, 2, 8, [(8, 1.0), (99, 3.0)])],
                                   "seq long, user_id long, movie_id long, history array<struct<movie_id: long, score: double>>")
    rows = lambda table: {(r.rated_id, r.recent_id): r.candidates for r in table.collect()}
    whole, lookup = rows(rt.lookup_table(edges)), rt.GrowingLookup(edges)
    pairs = {(3, 3), (3, 5), (8, 8)}
    assert rows(lookup.table(events, 2)) == {pair: whole[pair] for pair in pairs}
    assert rows(lookup.table(events, 100)) == whole == rows(lookup.table(events, 2))
    lookup.unpersist()
