"""Real-time recommendation queries replayed in batch over the rating log, and the lookup table that the scorer reads."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import cleaning, realtime as rt
from cinerank.sources import snapshot
from cinerank.session import scratch_path
from cinerank.sources.tables import Tables, table_path, write_version
from cinerank.plans.ingest import ROUTED
from cinerank.plans.sql_common import EVENTS, STORED_EDGES, USABLE_RATINGS, wide


def _events(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.usable_ratings(Tables(spark, base).ratings).select("seq", "user_id", "movie_id", "score")


def _stored_edges(spark: SparkSession, base: str) -> DataFrame:
    return snapshot.unpack_neighbors(Tables(spark, base).movie_sim_matrix)


def _lookup(spark: SparkSession, base: str) -> DataFrame:
    return rt.lookup_table(_stored_edges(spark, base))


def user_history_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Each user's last ten ratings by arrival, newest first."""
    return rt.user_history(_events(spark, base))


def rating_event_history(spark: SparkSession, base: str) -> DataFrame:
    """Every rating event with the user's last ten ratings up to and including it."""
    return rt.event_history(_events(spark, base)).select("seq", "user_id", "movie_id", "history")


def realtime_candidates(spark: SparkSession, base: str) -> DataFrame:
    """First ten stored neighbours of each event's movie."""
    return rt.candidates(_events(spark, base), _stored_edges(spark, base))


def realtime_candidate_evidence(spark: SparkSession, base: str) -> DataFrame:
    """(candidate, recent rating) pairs with stored similarity above 0.3."""
    ev = rt.candidate_evidence(rt.event_history(_events(spark, base)), _lookup(spark, base))
    return ev.select("seq", "candidate_id", "pos", "movie_id", "score", "sim")


def realtime_priorities(spark: SparkSession, base: str) -> DataFrame:
    """Priority of every candidate with evidence."""
    ev = rt.candidate_evidence(rt.event_history(_events(spark, base)), _lookup(spark, base))
    return rt.priorities(ev).select("seq", "candidate_id", "priority")


def realtime_recommend_replay(spark: SparkSession, base: str) -> DataFrame:
    """Every rating event's real-time top ten, as the streaming job produces it."""
    return rt.realtime_recommend(rt.event_history(_events(spark, base)), _lookup(spark, base))


def realtime_backtest(spark: SparkSession, base: str) -> DataFrame:
    """How often the list shown after a rating holds the movie that the user rates next, by position."""
    events = _events(spark, base).persist()
    span = dict(zip(("first_seq", "width"), rt.seq_range_width(events, 5_000_000)))
    lists = rt.realtime_recommend(rt.event_history(events, **span), _lookup(spark, base))
    return rt.hits_by_position(lists, rt.next_event(events, **span))


def realtime_recommend_reasons(spark: SparkSession, base: str) -> DataFrame:
    """For each movie of a user's current list, the liked movie that speaks for it most."""
    newest = rt.newest_events(_events(spark, base))
    lookup = _lookup(spark, base)
    return rt.reasons(rt.realtime_recommend(newest, lookup), rt.candidate_evidence(newest, lookup))


def run_lookup_table(spark: SparkSession, snapshot_path: str, target: str, version: str | None = None) -> str:
    """Write the scorer's lookup table from a packed snapshot as a new version below ``target``; returns its folder.

    The real-time job picks it up with its next micro-batch and reads the old version until then.
    """
    stored = snapshot.unpack_neighbors(spark.read.parquet(snapshot_path).select("movie_id", "movie_matrix"))
    return write_version(rt.lookup_table(stored), target, version)


def main(argv=None) -> None:
    """Command line: ``python -m cinerank.plans.realtime SNAPSHOT TARGET``."""
    from cinerank.session import build_session

    parser = argparse.ArgumentParser(description="Build the lookup table of the real-time job.")
    parser.add_argument("snapshot", help="packed similarity snapshot (movie_id, movie_matrix)")
    parser.add_argument("target", help="folder receiving version=<stamp> subfolders")
    args = parser.parse_args(argv)
    print(run_lookup_table(build_session("cinerank-realtime-lookup"), args.snapshot, args.target))


if __name__ == "__main__":
    main()


def realtime_lookup_table(spark: SparkSession, base: str) -> DataFrame:
    """The lookup table of the stored snapshot, written as a version in a fresh folder."""
    return spark.read.parquet(run_lookup_table(spark, table_path(base, "movie_sim_matrix"), scratch_path(spark, "lookup")))


# Reference SQL (DuckDB) restating each query's definition; tests compare.

USER_HISTORY_BACKFILL_SQL = f"""WITH {USABLE_RATINGS},
last AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) <= 10)
SELECT user_id, list({{'movie_id': movie_id, 'score': score}} ORDER BY seq DESC) AS history
FROM last GROUP BY user_id"""

RATING_EVENT_HISTORY_SQL = f"""WITH {USABLE_RATINGS}, {STORED_EDGES}, {EVENTS}
SELECT seq, user_id, movie_id, history FROM histories"""

REALTIME_CANDIDATES_SQL = f"""WITH {USABLE_RATINGS}, {STORED_EDGES}, {EVENTS}
SELECT seq, user_id, CAST(rank AS INTEGER) AS rank, candidate_id FROM cands"""

REALTIME_CANDIDATE_EVIDENCE_SQL = f"""WITH {USABLE_RATINGS}, {STORED_EDGES}, {EVENTS}
SELECT seq, candidate_id, CAST(pos AS INTEGER) AS pos, movie_id, score, sim FROM evidence"""

REALTIME_PRIORITIES_SQL = f"""WITH {USABLE_RATINGS}, {STORED_EDGES}, {EVENTS}
SELECT seq, candidate_id, priority FROM prios"""

_RANKED = """ranked AS (
    SELECT seq, user_id, candidate_id,
           row_number() OVER (PARTITION BY seq ORDER BY round(priority, 6) DESC, candidate_id) AS rank
    FROM prios)"""

REALTIME_RECOMMEND_REPLAY_SQL = f"""WITH {USABLE_RATINGS}, {STORED_EDGES}, {EVENTS}, {_RANKED}
SELECT e.seq, e.user_id, {wide("movie_", "r.candidate_id", pad="-1", rank_col="r.rank")}
FROM events e LEFT JOIN ranked r ON e.seq = r.seq AND r.rank <= 10
GROUP BY e.seq, e.user_id"""

#: The current list of each user of a raw log, whose ratings count in the order of file and line.
LOG_REALTIME_SQL = f"""WITH {ROUTED}, usable AS (
    SELECT *, row_number() OVER (ORDER BY log_file, line_no) AS seq
    FROM (SELECT log_file, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id, CAST(f[3] AS DOUBLE) AS score
          FROM status WHERE actor = 'rating' AND problem IS NULL)
    WHERE score BETWEEN 0 AND 5), {STORED_EDGES}, {EVENTS}, {_RANKED}
SELECT e.user_id, {wide("movie_", "r.candidate_id", pad="-1", rank_col="r.rank")}
FROM (SELECT user_id, max(seq) AS seq FROM events GROUP BY user_id) e LEFT JOIN ranked r ON e.seq = r.seq AND r.rank <= 10
GROUP BY e.user_id"""

REALTIME_LOOKUP_TABLE_SQL = f"""WITH {STORED_EDGES}
SELECT a.movie_id AS rated_id, b.other_id AS recent_id,
       list({{'rank': a.rank, 'candidate_id': a.other_id, 'sim': b.sim}} ORDER BY a.rank) AS candidates
FROM stored a JOIN stored b ON a.other_id = b.movie_id
WHERE a.rank <= 10 AND b.sim > 0.3 GROUP BY a.movie_id, b.other_id"""

REALTIME_BACKTEST_SQL = f"""WITH {USABLE_RATINGS}, {STORED_EDGES}, {EVENTS}, {_RANKED},
judged AS (SELECT * FROM (SELECT seq, lead(movie_id) OVER (PARTITION BY user_id ORDER BY seq) AS answer FROM events)
           WHERE answer IS NOT NULL),
places AS (SELECT unnest(generate_series(1, 10)) AS position),
found AS (SELECT r.rank, count(*) AS shown, count_if(r.candidate_id = j.answer) AS hits
          FROM judged j JOIN ranked r USING (seq) GROUP BY r.rank)
SELECT CAST(p.position AS INTEGER) AS position, j.n AS judged, coalesce(f.shown, 0) AS shown, coalesce(f.hits, 0) AS hits,
       CASE WHEN j.n > 0 THEN coalesce(f.hits, 0) / j.n END AS hit_rate
FROM places p CROSS JOIN (SELECT count(*) AS n FROM judged) j LEFT JOIN found f ON f.rank = p.position"""

REALTIME_RECOMMEND_REASONS_SQL = f"""WITH {USABLE_RATINGS}, {STORED_EDGES}, {EVENTS}, {_RANKED},
newest AS (SELECT max(seq) AS seq FROM events GROUP BY user_id),
reason AS (SELECT seq, candidate_id, movie_id AS because_id FROM evidence WHERE score > 3
           QUALIFY row_number() OVER (PARTITION BY seq, candidate_id ORDER BY round(sim * round(score, 2), 6) DESC, pos) = 1)
SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.candidate_id AS movie_id, e.because_id
FROM ranked r JOIN newest USING (seq) LEFT JOIN reason e ON e.seq = r.seq AND e.candidate_id = r.candidate_id
WHERE r.rank <= 10"""
