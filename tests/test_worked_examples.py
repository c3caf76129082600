"""Small hand-built inputs with known answers, including awkward rows."""

from decimal import Decimal

import math

from pyspark.sql import functions as F

from cinerank.operators import cleaning, realtime, similarity, statistics
from cinerank.operators.blocks import all_pairs_edges, vectors
from cinerank.sources import logs, snapshot

RATINGS = "seq long, user_id long, movie_id long, score double, ts long"
BEHAVIORS = "seq long, user_id long, movie_id long, behavior string, ts long"


def _ratings(spark):
    return spark.createDataFrame([
        (1, 1, 10, 2.0, 1611039929077),   # superseded
        (2, 1, 10, 5.0, 1612137600000),   # first millisecond of February
        (3, 2, 10, 3.0, 1612137599999),   # last millisecond of January
        (4, 2, 10, 4.0, 1612137599999),   # tied with seq 3
        (4, 2, 10, 4.0, 1612137599999),   # redelivered copy of seq 4
        (5, 1, 20, 0.0, 1611039929077),   # a real zero
        (6, 3, 99, 5.0, 1611039929077),   # not in the catalog
        (7, 3, 10, float("nan"), 1611039929077),
        (8, 3, 10, 5.5, 1611039929077),
        (9, 3, 10, None, 1611039929077),
    ], RATINGS)


def _catalog(spark):
    return spark.createDataFrame([(10,), (20,), (30,), (30,)], "movie_id long").distinct()


def test_counts_months_and_averages(spark):
    usable = cleaning.usable_ratings(_ratings(spark))
    catalog = _catalog(spark)
    counts = {r.movie_id: r.score_count for r in statistics.rating_counts(usable, catalog).collect()}
    assert counts == {10: 4, 20: 1, 30: 0}
    monthly = {tuple(r) for r in statistics.monthly_rating_counts(usable, catalog).collect()}
    assert monthly == {(10, 3, "2021-01"), (10, 1, "2021-02"), (20, 1, "2021-01"), (30, 0, "0000-00")}
    avgs = {r.movie_id: r.avg_score for r in statistics.average_scores(usable, catalog).collect()}
    assert avgs == {10: Decimal("4.00"), 20: Decimal("0.00"), 30: Decimal("0.00")}


def test_average_rounds_half_up_exactly(spark):
    # 0.125 is a midpoint after two decimals; many ratings make float sums drift.
    rows = [(i, i, 1, 0.0, 1) for i in range(1, 8)] + [(8, 8, 1, 1.0, 1)]
    usable = cleaning.usable_ratings(spark.createDataFrame(rows, RATINGS))
    avg = statistics.average_scores(usable, spark.createDataFrame([(1,)], "movie_id long")).first()
    assert avg.avg_score == Decimal("0.13")


def test_category_top_pads_with_null(spark):
    usable = cleaning.usable_ratings(_ratings(spark))
    catalog = _catalog(spark)
    links = cleaning.category_links(spark.createDataFrame(
        [(10, 1), (20, 1), (30, 1), (10, 2), (99, 3), (10, 1), (20, None)], "movie_id long, category_id long"),
        catalog)
    wide = {r.category_id: r for r in statistics.category_top_n(statistics.average_scores(usable, catalog),
                                                               links, 10).collect()}
    assert set(wide) == {1, 2}
    assert [wide[1][f"top{i}_movie_id"] for i in range(1, 4)] == [10, 20, 30]
    assert wide[1]["top4_movie_id"] is None and wide[2]["top2_movie_id"] is None


def _factors(spark):
    return spark.createDataFrame([
        (10, [1.0, 0.0]), (20, [3.0, 4.0]), (30, [0.0, 2.0]), (40, [-1.0, 0.0]), (50, [4.0, 3.0]),
        (60, [0.0, 0.0])], "movie_id long, features array<float>")


def test_cosine_and_projection_edges(spark):
    cos = {(r.movie_id, r.other_id): round(r.sim, 6) for r in similarity.item_similarity(_factors(spark)).collect()}
    assert cos[(10, 50)] == 0.8 and cos[(10, 20)] == 0.6 and cos[(20, 50)] == 0.96
    assert not any(60 in k or 40 in k for k in cos)
    proj = {(r.movie_id, r.other_id): round(r.sim, 6)
            for r in similarity.item_similarity(_factors(spark), metric="projection").collect()}
    assert proj[(10, 50)] == 4.0 and proj[(20, 30)] == 0.32 and (50, 30) not in proj


def test_blocked_edges_equal_single_block(spark):
    rows = [(i, [math.sin(i * k) for k in range(1, 6)]) for i in range(1, 300)]
    vecs = vectors(spark.createDataFrame(rows, "movie_id long, features array<double>"), "movie_id")
    one = {(r.movie_id, r.other_id) for r in all_pairs_edges(vecs, blocks=1).collect()}
    many = {(r.movie_id, r.other_id) for r in all_pairs_edges(vecs, blocks=7).collect()}
    assert one == many and len(one) > 1000


def test_packing_and_top10(spark):
    edges = similarity.item_similarity(_factors(spark))
    lists = similarity.neighbor_lists(edges)
    v1 = {r.movie_id: r.movie_matrix for r in similarity.pack_neighbors(lists, "v1").collect()}
    v2 = {r.movie_id: r.movie_matrix for r in similarity.pack_neighbors(lists, "v2").collect()}
    assert v1[10] == "50:0.80 20:0.60 " and v2[10] == "50,0.80 20,0.60"
    top = {r.movie_id: r for r in similarity.similar_top_n(edges).collect()}
    assert [top[10][f"movie_{i}"] for i in range(1, 4)] == [50, 20, -1]


def test_realtime_worked_example(spark):
    # The user rated 40, 30, 20 and then 10; candidates come from movie 10's stored row.
    events = spark.createDataFrame([(1, 7, 40, 1.0), (2, 7, 30, 3.0), (3, 7, 20, 4.0), (4, 7, 10, 5.0)],
                                   "seq long, user_id long, movie_id long, score double")
    stored = snapshot.unpack_neighbors(spark.createDataFrame([
        (10, "50:0.80 20:0.70 60:0.60 70:0.304 "),
        (20, "10:0.70 50:0.50 "),
        (50, "10:0.80 20:0.50 30:0.40 "),
        (60, "40,0.90 10,0.60 30,0.50"),
        (70, "10:0.304 "),
        (80, "   "),
    ], "movie_id long, movie_matrix string").withColumn("updated_at", F.current_timestamp()))
    lookup = realtime.lookup_table(stored)
    hist = realtime.event_history(events)
    last = hist.where("seq = 4").first().history
    assert [(h.movie_id, h.score) for h in last] == [(10, 5.0), (20, 4.0), (30, 3.0), (40, 1.0)]
    prios = {r.candidate_id: round(r.priority, 6)
             for r in realtime.priorities(realtime.candidate_evidence(hist.where("seq = 4"), lookup)).collect()}
    assert prios == {20: 3.5, 50: 3.4, 60: 0.8, 70: 1.52}   # similarities count as stored, 0.304 too
    rows = {r.seq: [r[f"movie_{i}"] for i in range(1, 11)] for r in realtime.realtime_recommend(hist, lookup).collect()}
    assert rows[4] == [20, 50, 70, 60] + [-1] * 6
    assert sorted(rows) == [1, 2, 3, 4]


def test_history_ranges_equal_one_range(spark):
    rows = [(s, s % 3, 100 + s % 7, float(s % 6)) for s in range(1, 400)]
    events = spark.createDataFrame(rows, "seq long, user_id long, movie_id long, score double")
    a = {r.seq: [tuple(h) for h in r.history] for r in realtime.event_history(events).collect()}
    b = {r.seq: [tuple(h) for h in r.history]
         for r in realtime.event_history(events, first_seq=1, width=13).collect()}
    assert a == b
    for seq, hist in a.items():
        mine = [(100 + s % 7, float(s % 6)) for s in range(seq, 0, -1) if s % 3 == seq % 3][:10]
        assert hist == mine


def test_next_events_and_repairs_across_ranges(spark):
    rows = [(s, s % 3, 100 + s % 7, float(s % 6)) for s in range(1, 400)]
    events = spark.createDataFrame(rows, "seq long, user_id long, movie_id long, score double")
    found = {r.seq: r.next_movie_id for r in realtime.next_event(events, first_seq=1, width=13).collect()}
    assert found == {s: 100 + (s + 3) % 7 if s + 3 < 400 else None for s in range(1, 400)}
    late = events.where("seq in (30, 31, 399)")
    again = realtime.events_to_repair(events, late, first_seq=1, width=13)
    assert {r.seq for r in again.collect()} == {399} | {s + 3 * n for s in (30, 31) for n in range(10)}


def test_routing_and_parsing(spark):
    # Made-up log lines covering both markers, an unknown marker and broken payloads.
    lines = spark.createDataFrame([
        ("f", 1, "INFO - rating:1\t10\t5\t1000"),
        ("f", 2, "INFO - behavior:1\t10\tclick\t1001"),
        ("f", 3, "INFO - rating:1\t10\t4.5\t1002\textra"),
        ("f", 4, "INFO - score:1\t10\t5\t1003"),
        ("f", 5, "INFO - started"),
        ("f", 6, "rating:x behavior:2\t20\tlike\t1004"),
        ("f", 7, "INFO - rating:1\tten\t5\t1005"),
        ("f", 8, "INFO - rating:1\t10"),
        ("f", 9, "INFO - rating:1\t10\t5\t1006\r"),
    ], "log_file string, line_no long, value string")
    routed = logs.route_log_lines(lines)
    actors = {r.line_no: r.actor for r in routed.collect()}
    assert actors == {1: "rating", 2: "behavior", 3: "rating", 4: None, 5: None, 6: "behavior",
                      7: "rating", 8: "rating", 9: "rating"}
    ratings = {r.line_no: (r.user_id, r.movie_id, r.score, r.ts) for r in logs.parse_events(routed, "rating").collect()}
    assert ratings == {1: (1, 10, 5.0, 1000), 3: (1, 10, 4.5, 1002)}
    rejects = {r.line_no: r.reason for r in logs.log_parse_rejects(routed).collect()}
    assert rejects == {7: "bad_number", 8: "too_few_fields", 9: "bad_number"}


def test_snapshot_problems(spark):
    matrix = spark.createDataFrame([
        (1, "5:0.50 x:0.1 5:0.40 6,NaN 7,0.30"), (2, ""), (2, ""), (3, "  ")],
        "movie_id long, movie_matrix string").withColumn("updated_at", F.current_timestamp())
    problems = {(r.movie_id, r.pos, r.reason) for r in snapshot.snapshot_problems(matrix).collect()}
    assert problems == {(1, 2, "malformed"), (1, 3, "repeated_id"), (1, 4, "malformed"),
                        (2, 0, "empty_row"), (3, 0, "empty_row")}
    kept = [(r.rank, r.other_id) for r in snapshot.unpack_neighbors(matrix).orderBy("rank").collect()]
    assert kept == [(1, 5), (2, 7)]


def test_tsv_logs_round_trip(spark, tmp_path):
    rows = [(1, 10, 5.0, 1000), (2, 20, 4.5, 1001), (3, 30, 0.0, 1002)]
    text = spark.createDataFrame(rows, "u long, m long, s double, t long").select(
        F.concat_ws("\t", "u", "m", "s", "t").alias("value"))
    text.write.text(str(tmp_path / "ok"))
    back = logs.read_rating_log(spark, str(tmp_path / "ok")).collect()
    assert {tuple(r)[1:] for r in back} == set(rows) and len({r.seq for r in back}) == len(rows)
    spark.createDataFrame([("1\t10\t5\t1000",), ("1\tten\t5\t1",)], "value string").write.text(str(tmp_path / "bad"))
    assert logs.read_rating_log(spark, str(tmp_path / "bad"), on_error="drop").count() == 1
    import pytest
    with pytest.raises(Exception):
        logs.read_rating_log(spark, str(tmp_path / "bad")).collect()


def test_catalog_bounds(spark):
    ids = spark.createDataFrame([(1,), (5,), (5,), (200,), (None,)], "movie_id long")
    assert sorted(r.movie_id for r in cleaning.catalog_movie_ids(ids, (0, 100)).collect()) == [1, 5]


def test_quarantine_job_writes_four_tables(spark, tmp_path, odd):
    from cinerank.plans.quality import run_quarantine

    run_quarantine(spark, odd, str(tmp_path))
    ratings = spark.read.parquet(str(tmp_path / "rating_quarantine"))
    assert set(ratings.columns) >= {"seq", "user_id", "movie_id", "score", "ts", "reason"}
    for name in ("behavior_quarantine", "category_link_quarantine", "similarity_snapshot_quarantine"):
        assert "reason" in spark.read.parquet(str(tmp_path / name)).columns
