"""Real-time recommendation scoring, shared by batch replay and streaming.

For each rating event the scorer takes the rated movie's first ten stored
neighbours as candidates and scores each against the user's last ten
ratings (the event included): the mean of similarity × score over recent
ratings the candidate is similar to, plus log2(liked) − log2(disliked).

History is an as-of lookup: each event sees only events of its user that
arrived before it.  A plain window per user would put a very active account
in one task, so events are also cut into ranges of ``seq`` and each
(user, range) group receives the tail it needs from earlier ranges.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import LIKED_ABOVE, log2_or_zero
from cinerank.operators.ranking import top_n, wide_from_sorted_array

HISTORY_LEN = 10
CANDIDATES = 10
SIM_THRESHOLD = 0.3

#: What a history holds of each event.
ENTRY = ("movie_id", "score")


def _entry(fields=ENTRY):
    return F.struct("seq", *fields)


def _newest_first(entries, fields=ENTRY):
    """Sort entries by seq descending and keep the other fields."""
    ordered = F.sort_array(entries, asc=False)
    return F.transform(ordered, lambda e: F.struct(*[e[field].alias(field) for field in fields]))


def seq_range_width(events: DataFrame, rows_per_range: int) -> tuple[int, int]:
    """(first seq, width) of ``seq`` ranges holding about ``rows_per_range`` events each."""
    stats = events.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                       F.count(F.lit(1)).alias("n")).first()
    if stats is None or stats["n"] == 0:
        return 0, 1
    ranges = max(1, stats["n"] // max(1, rows_per_range))
    return int(stats["lo"]), max(1, math.ceil((stats["hi"] - stats["lo"] + 1) / ranges))


def event_history(events: DataFrame, n: int = HISTORY_LEN, rows_per_range: int = 5_000_000,
                  first_seq: int | None = None, width: int | None = None, fields: tuple[str, ...] = ENTRY) -> DataFrame:
    """Add ``history``: the user's last ``n`` events up to and including this one.

    ``events`` has one row per ``seq`` with ``user_id``, ``movie_id`` and
    ``score``; history is newest first and holds ``fields`` of each event.
    """
    if width is None:
        first_seq, width = seq_range_width(events, rows_per_range)
    ranged = events.withColumn("range", F.floor((F.col("seq") - F.lit(first_seq)) / F.lit(width)).cast("bigint"))

    columns = ["seq", *dict.fromkeys([*ENTRY, *fields])]
    # Last n-1 events of every (user, range): the only rows a later range can need.
    tails = top_n(ranged.select("user_id", "range", *columns),
                  ["user_id", "range"], [F.desc("seq")], max(1, n - 1), "tail_rank")
    by_user = Window.partitionBy("user_id").orderBy("seq").rowsBetween(-(n - 2) if n > 1 else 0, 0)
    running = tails.withColumn("upto", F.collect_list(_entry(fields)).over(by_user))
    ends = running.where(F.col("tail_rank") == 1).select("user_id", "range", "upto")
    carry = (ends.withColumn("carry", F.lag("upto").over(Window.partitionBy("user_id").orderBy("range")))
             .where(F.col("carry").isNotNull())
             .select("user_id", "range", F.explode("carry").alias("e"))
             .select("user_id", "range", "e.*", F.lit(False).alias("is_event")))

    rows = ranged.select("user_id", "range", *columns, F.lit(True).alias("is_event")).unionByName(carry)
    frame = Window.partitionBy("user_id", "range").orderBy("seq").rowsBetween(-(n - 1), 0)
    with_hist = rows.withColumn("h", F.collect_list(_entry(fields)).over(frame)).where("is_event")
    return with_hist.select("seq", "user_id", "movie_id", "score", _newest_first("h", fields).alias("history"))


def user_history(events: DataFrame, n: int = HISTORY_LEN) -> DataFrame:
    """Each user's last ``n`` events, newest first: the state a live scorer starts from."""
    last = top_n(events, ["user_id"], [F.desc("seq")], n)
    return (last.groupBy("user_id").agg(F.collect_list(_entry()).alias("h"))
            .select("user_id", _newest_first("h").alias("history")))


def newest_events(events: DataFrame, n: int = HISTORY_LEN) -> DataFrame:
    """Each user's newest event with its history, as ``event_history`` gives it."""
    last = top_n(events, ["user_id"], [F.desc("seq")], n)
    return (last.groupBy("user_id").agg(F.collect_list(_entry()).alias("h"), F.max(_entry()).alias("newest"))
            .select("newest.seq", "user_id", "newest.movie_id", "newest.score", _newest_first("h").alias("history")))


def neighbor_arrays(stored_edges: DataFrame, k: int = CANDIDATES) -> DataFrame:
    """Each movie's first ``k`` stored neighbours as an array of (rank, candidate_id)."""
    return (stored_edges.where(F.col("rank") <= k)
            .groupBy("movie_id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", F.col("other_id").alias("candidate_id"))))
                 .alias("candidates")))


def candidates(events: DataFrame, stored_edges: DataFrame, k: int = CANDIDATES) -> DataFrame:
    """One row per (event, candidate): the rated movie's first ``k`` stored neighbours."""
    joined = events.join(neighbor_arrays(stored_edges, k), "movie_id", "inner")
    return (joined.select("seq", "user_id", F.explode("candidates").alias("c"))
            .select("seq", "user_id", F.col("c.rank").cast("int").alias("rank"), "c.candidate_id"))


def _first_and_near(stored_edges: DataFrame, k: int, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The rated movies' first ``k`` stored neighbours, and the movies to which these are similar enough."""
    first = stored_edges.where(F.col("rank") <= k).select(
        F.col("movie_id").alias("rated_id"), F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("candidate_id"))
    near = stored_edges.where(F.col("sim") > threshold).select(
        F.col("movie_id").alias("candidate_id"), F.col("other_id").alias("recent_id"), "sim")
    return first, near


def lookup_table(stored_edges: DataFrame, k: int = CANDIDATES, threshold: float = SIM_THRESHOLD,
                 wanted: DataFrame | None = None) -> DataFrame:
    """What the scorer needs for a rated movie and a recently rated one: ``(rated_id, recent_id, candidates)``.

    ``candidates`` lists those of the rated movie's first ``k`` stored neighbours
    whose stored similarity to the recent movie is above ``threshold``, as
    ``(rank, candidate_id, sim)`` by rank.  Pairs without any are left out, and so are
    those that are not among the distinct pairs ``wanted``, if given.
    """
    first, near = _first_and_near(stored_edges, k, threshold)
    joined = (first.join(near, "candidate_id") if wanted is None else
              first.join(wanted, "rated_id").join(near, ["candidate_id", "recent_id"]))
    return joined.groupBy("rated_id", "recent_id").agg(F.sort_array(F.collect_list(F.struct("rank", "candidate_id", "sim"))).alias("candidates"))


class GrowingLookup:
    """The lookup table of a snapshot for one batch of events after another.

    A snapshot in which most movies are similar has a table far larger than a batch
    needs.  So each batch gets the pairs of its own events, until these have taken as
    much work as the whole table would.  Then that is made and kept.
    """

    def __init__(self, stored_edges: DataFrame):
        self.edges = stored_edges.persist()
        first, near = _first_and_near(self.edges, CANDIDATES, SIM_THRESHOLD)
        sizes = near.groupBy("candidate_id").agg(F.count("*").alias("n"))
        self.spare = first.join(sizes, "candidate_id").agg(F.sum("n")).first()[0] or 0
        self.whole: DataFrame | None = None

    def table(self, events_with_history: DataFrame, n_events: int) -> DataFrame:
        """A table with all that these events need."""
        self.spare -= n_events * HISTORY_LEN * CANDIDATES
        if self.whole is None and self.spare > 0:
            return lookup_table(self.edges, wanted=_recent(events_with_history).select("rated_id", "recent_id").distinct())
        if self.whole is None:
            self.whole = lookup_table(self.edges).persist()
        return self.whole

    def unpersist(self) -> None:
        self.edges.unpersist()
        if self.whole is not None:
            self.whole.unpersist()


def _recent(events_with_history: DataFrame) -> DataFrame:
    """One row per event and recent rating: at most ten rows an event."""
    return (events_with_history
            .select("seq", "user_id", F.col("movie_id").alias("rated_id"), F.posexplode("history").alias("p0", "h"))
            .select("seq", "user_id", "rated_id", (F.col("p0") + 1).cast("int").alias("pos"),
                    F.col("h.movie_id").alias("recent_id"), F.col("h.score").alias("score")))


def _looked_up(events_with_history: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """One row per event and recent rating, with the candidates that it speaks for: at most ten rows an event."""
    return _recent(events_with_history).join(lookup, ["rated_id", "recent_id"], how)


def candidate_evidence(events_with_history: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pairs of (candidate, recent rating) in the lookup table, one row each."""
    return (_looked_up(events_with_history, lookup, "inner")
            .select("seq", "user_id", "pos", F.col("recent_id").alias("movie_id"), "score", F.explode("candidates").alias("c"))
            .select("seq", "user_id", "c.candidate_id", "pos", "movie_id", "score", "c.sim"))


def priorities(evidence: DataFrame, liked_above: float = LIKED_ABOVE) -> DataFrame:
    """``mean(sim × score) + log2(liked) − log2(disliked)`` per (event, candidate)."""
    contribution = F.col("sim") * F.round(F.col("score"), 2)
    agg = evidence.groupBy("seq", "candidate_id").agg(
        F.first("user_id").alias("user_id"),
        F.avg(contribution).alias("mean"),
        F.count_if(F.col("score") > liked_above).alias("liked"),
        F.count_if(F.col("score") <= liked_above).alias("disliked"))
    return agg.select("seq", "user_id", "candidate_id",
                      (F.col("mean") + log2_or_zero("liked") - log2_or_zero("disliked")).alias("priority"))


def realtime_recommend(events_with_history: DataFrame, lookup: DataFrame, n: int = CANDIDATES, pad: int = -1) -> DataFrame:
    """Per-event real-time top-n lists from events that already carry their history.

    ``user_id`` and ``seq`` together tell events apart.  The lookup is a left
    join of at most ten rows an event, so an event without candidates or
    evidence still reaches the final list (as padding).  These rows are shuffled once;
    candidates are expanded after that, where both aggregations need them.
    """
    event = ["user_id", "seq"]
    found = _looked_up(events_with_history, lookup, "left").select(*event, "score", "candidates").repartition(*event)
    evidence = (found.select(*event, "score", F.explode_outer("candidates").alias("c"))
                .select(*event, "score", "c.candidate_id", "c.sim"))
    has = F.col("sim").isNotNull()
    per_candidate = evidence.groupBy(*event, "candidate_id").agg(
        F.avg(F.col("sim") * F.round(F.col("score"), 2)).alias("mean"),
        F.count_if(has & (F.col("score") > LIKED_ABOVE)).alias("liked"),
        F.count_if(has & (F.col("score") <= LIKED_ABOVE)).alias("disliked"))
    priority = F.col("mean") + log2_or_zero("liked") - log2_or_zero("disliked")
    keyed = per_candidate.select(
        *event, F.when(F.col("mean").isNotNull(), F.struct((-F.round(priority, 6)).alias("k"), "candidate_id")).alias("c"))
    lists = keyed.groupBy(*event).agg(F.array_sort(F.collect_list("c")).alias("ranked"))
    return wide_from_sorted_array(lists, ["seq", "user_id"], "ranked", "candidate_id", n, "movie_", pad)


def next_event(events: DataFrame, rows_per_range: int = 5_000_000, first_seq: int | None = None,
               width: int | None = None) -> DataFrame:
    """Add ``next_movie_id``: the movie of the user's next event, null for the last one.

    Events are cut into ranges of ``seq`` as in ``event_history``; each range of a
    user also gets the first event of the user's next range, so no user is in one task.
    """
    if width is None:
        first_seq, width = seq_range_width(events, rows_per_range)
    ranged = events.select("seq", "user_id", "movie_id",
                           F.floor((F.col("seq") - F.lit(first_seq)) / F.lit(width)).cast("bigint").alias("range"))
    starts = ranged.groupBy("user_id", "range").agg(F.min(F.struct("seq", "movie_id")).alias("e"))
    before = F.lag("range").over(Window.partitionBy("user_id").orderBy("range"))
    following = (starts.withColumn("range", before).where(F.col("range").isNotNull())
                 .select("e.seq", "user_id", "e.movie_id", "range", F.lit(False).alias("is_event")))
    within = Window.partitionBy("user_id", "range").orderBy("seq")
    return (ranged.withColumn("is_event", F.lit(True)).unionByName(following)
            .withColumn("next_movie_id", F.lead("movie_id").over(within)).where("is_event")
            .select("seq", "user_id", "movie_id", "next_movie_id"))


def hits_by_position(lists: DataFrame, following: DataFrame, n: int = CANDIDATES, pad: int = -1) -> DataFrame:
    """How often the list shown after a rating holds the user's next movie, for each position.

    ``lists`` has ``seq``, ``user_id`` and ``movie_1`` to ``movie_n``, ``following`` comes from
    ``next_event``.  Lists without a next event are not judged.
    """
    judged = lists.join(following.where(F.col("next_movie_id").isNotNull()).select("seq", "user_id", "next_movie_id"), ["seq", "user_id"])
    places = range(1, n + 1)
    counts = judged.agg(
        F.count("*").alias("judged"),
        *[F.count_if(F.col(f"movie_{i}") != pad).alias(f"shown_{i}") for i in places],
        *[F.count_if((F.col(f"movie_{i}") == F.col("next_movie_id")) & (F.col(f"movie_{i}") != pad)).alias(f"hits_{i}") for i in places])
    rows = F.array(*[F.struct(F.lit(i).alias("position"), F.col(f"shown_{i}").alias("shown"), F.col(f"hits_{i}").alias("hits"))
                     for i in places])
    return (counts.select("judged", F.explode(rows).alias("r"))
            .select("r.position", "judged", "r.shown", "r.hits", F.try_divide("r.hits", "judged").alias("hit_rate")))


def reasons(lists: DataFrame, evidence: DataFrame, n: int = CANDIDATES, pad: int = -1, liked_above: float = LIKED_ABOVE) -> DataFrame:
    """``(user_id, rank, movie_id, because_id)``: the liked movie that adds most to each listed movie's priority.

    The newer of equal contributions counts; ``because_id`` is null if the user liked none of them.
    """
    places = F.array(*[F.struct(F.lit(i).alias("rank"), F.col(f"movie_{i}").alias("movie_id")) for i in range(1, n + 1)])
    shown = lists.select("seq", "user_id", F.explode(places).alias("p")).select("seq", "user_id", "p.rank", "p.movie_id").where(F.col("movie_id") != pad)
    weight = F.struct(F.round(F.col("sim") * F.round("score", 2), 6), -F.col("pos"))
    best = (evidence.where(F.col("score") > liked_above).groupBy("seq", "user_id", F.col("candidate_id").alias("listed"))
            .agg(F.max_by("movie_id", weight).alias("because_id")))
    return (shown.withColumnRenamed("movie_id", "listed").join(best, ["seq", "user_id", "listed"], "left")
            .select("user_id", "rank", F.col("listed").alias("movie_id"), "because_id"))


def events_to_repair(events: DataFrame, late: DataFrame, n: int = HISTORY_LEN, **ranges) -> DataFrame:
    """Events, with their histories, whose real-time lists late events can change: the late ones and those with one in their history.

    ``late`` holds the ``seq`` and ``user_id`` of events that are among ``events``.
    Only users with late events are looked at.
    """
    marks = late.select("seq", "user_id", F.lit(True).alias("late"))
    own = (events.join(late.select("user_id").distinct(), "user_id", "left_semi").join(marks, ["seq", "user_id"], "left")
           .withColumn("late", F.coalesce("late", F.lit(False))))
    return event_history(own, n, fields=(*ENTRY, "late"), **ranges).where(F.exists("history", lambda e: e["late"]))
