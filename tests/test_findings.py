"""Breakouts, ranks and rounding on hand-built counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from encore.functions.rates import half_up_ratio
from encore.operators.findings import breakout_vs_median, peak_hours
from encore.operators.questions import viral_breakouts
from encore.operators.staging import build_calendar
from tests.rows import LISTEN_SCHEMA, TRACK_SCHEMA, listen


def _events(spark, per_month: dict[int, dict[int, int]]):
    rows = []
    for track, months in per_month.items():
        for month, n in months.items():
            rows += [listen(track, "Radio", 100, False, False, date=dt.date(2024, month, 3))] * n
    return spark.createDataFrame(rows, LISTEN_SCHEMA)


def test_breakouts_mean_and_median(spark):
    tracks = spark.createDataFrame(
        [(t, f"T{t}", 1, "Pop", 200, True) for t in (1, 2, 3, 4)] + [(2, None, 1, "Pop", 200, True)],
        TRACK_SCHEMA,
    )
    counts = {
        1: {**{m: 10 for m in range(1, 13) if m != 10}, 10: 140},  # mean 6.7, median 14.0
        2: {1: 1, 2: 1, 3: 1, 4: 9},  # mean 3.0 kept at the threshold; median 9.0
        3: {1: 1, 2: 1, 3: 1, 4: 8},  # mean 2.9 dropped; median 8.0
        4: {5: 500},  # 1.0 dropped
    }
    events = _events(spark, counts)
    cal = build_calendar(spark, 2024)
    mean = [(r.track_id, r.track_title, r.month, r.streams, r.spike_ratio) for r in viral_breakouts(events, cal, tracks).collect()]
    assert mean == [(1, "T1", 10, 140, 6.7), (2, "T2", 4, 9, 3.0), (2, None, 4, 9, 3.0)]
    median = [(r.track_id, r.spike_ratio) for r in breakout_vs_median(events, cal, tracks).collect()]
    assert median == [(1, 14.0), (2, 9.0), (2, 9.0), (3, 8.0)]
    assert viral_breakouts(events, cal, tracks, limit=1).count() == 1


def test_peak_hours_ties_go_to_the_earlier_hour(spark):
    rows = [listen(1, "Radio", 100, False, False, hour=h) for h in (5, 5, 7, 7, 3, 3, 9, 24, 24, 24, -1)]
    got = [(r.rank, r.listen_hour, r.streams) for r in peak_hours(spark.createDataFrame(rows, LISTEN_SCHEMA)).collect()]
    assert got == [(1, 3, 2), (2, 5, 2), (3, 7, 2)]


def test_half_up_rounding_is_exact_at_ties(spark):
    df = spark.createDataFrame([(57, 20000), (1, 8), (201, 20000), (1, 3), (0, 0), (2, 3)], "a bigint, b bigint")
    got = [r[0] for r in df.select(half_up_ratio(F.col("a"), F.col("b"), 100, 2)).collect()]
    assert got == [0.29, 12.5, 1.01, 33.33, None, 66.67]


def test_engagement_by_slices_any_attribute(spark, mid_dir):
    import os

    from encore.operators.measures import engagement_by, engagement_by_country_genre
    from encore.operators.staging import stage_listens

    def read(table):
        return spark.read.parquet(os.path.join(mid_dir, f"{table}.parquet"))

    staged = stage_listens(read("listens"))
    dims = {"listeners": read("listeners"), "tracks": read("tracks"), "calendar": read("calendar_days")}
    generic = engagement_by(staged, ["country", "main_genre"], dimensions=dims)
    specific = engagement_by_country_genre(staged, read("listeners"), read("tracks"))
    assert sorted(map(tuple, generic.collect()), key=str) == sorted(map(tuple, specific.collect()), key=str)
    sliced = engagement_by(staged, ["stream_source", "is_weekend"], {"main_genre": ["Pop"], "month": [12]}, dims)
    pop_december = (
        staged.join(read("tracks").where("main_genre = 'Pop'").select("track_id"), "track_id")
        .join(read("calendar_days").where("month = 12"), F.col("listen_date") == F.col("time_key"))
        .count()
    )
    assert sliced.agg(F.sum("streams")).first()[0] == pop_december


def test_growth_accounting_adds_up(spark, mid_dir):
    import os

    from encore.operators.lifecycle import growth_accounting
    from encore.operators.staging import stage_listens

    staged = stage_listens(spark.read.parquet(os.path.join(mid_dir, "listens.parquet")))
    rows = growth_accounting(staged).collect()
    months = {r.month_start for r in rows}
    assert months == {r.m for r in staged.where("user_id IS NOT NULL").select(F.trunc("listen_date", "month").alias("m")).distinct().collect() if r.m}
    assert all(r.new_users + r.retained_users + r.resurrected_users == r.active_users for r in rows)
    assert rows[0].retained_users == 0 and rows[0].churned_users == 0
    for prev, cur in zip(rows, rows[1:]):
        assert cur.retained_users + cur.churned_users == prev.active_users


def test_engagement_by_joins_only_needed_dimensions(spark, mid_dir):
    import os

    from encore.operators.measures import engagement_by
    from encore.operators.staging import stage_listens

    staged = stage_listens(spark.read.parquet(os.path.join(mid_dir, "listens.parquet")))
    dims = {t: spark.read.parquet(os.path.join(mid_dir, f"{f}.parquet"))
            for t, f in (("listeners", "listeners"), ("tracks", "tracks"), ("calendar", "calendar_days"))}
    plan = engagement_by(staged, ["stream_source"], dimensions=dims)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    plan = engagement_by(staged, ["main_genre"], dimensions=dims)._jdf.queryExecution().executedPlan().toString()
    assert "tracks.parquet" in plan and "listeners.parquet" not in plan


def test_drill_down_shares_and_ranks(spark):
    from encore.operators.measures import drill_down

    leaves = spark.createDataFrame(
        [("A", "x", 6), ("A", "y", 2), ("A", None, 2), ("B", "x", 5), (None, "z", 5)],
        "source string, genre string, n bigint",
    )
    got = {(r.depth, r.source, r.genre): (r.value, round(r.share_of_parent, 6), r.sibling_rank)
           for r in drill_down(leaves, ["source", "genre"], "n").collect()}
    assert got[(0, None, None)] == (20, 1.0, 1)
    assert got[(1, "A", None)] == (10, 0.5, 1)
    assert got[(1, "B", None)] == (5, 0.25, 2)
    assert got[(1, None, None)] == (5, 0.25, 2)
    assert got[(2, "A", "x")] == (6, 0.6, 1)
    assert got[(2, "A", None)] == (2, 0.2, 2)
    assert got[(2, None, "z")] == (5, 1.0, 1)
    assert len(got) == 9


def test_key_influencers_against_brute_force(spark):
    from collections import defaultdict

    from encore.operators.measures import key_influencers

    rows = []
    for i in range(60):
        source = ["Radio", "Search", None][i % 3]
        hour = i % 4
        liked = (i % 5 == 0) if source != "Radio" else (i % 2 == 0)
        rows.append((source, hour, None if i == 7 else liked))
    frame = spark.createDataFrame(rows, "stream_source string, listen_hour bigint, is_liked boolean")
    got = {(r.factor, r.level): r for r in key_influencers(frame, "is_liked", ("stream_source", "listen_hour"), 10).collect()}
    known = [r for r in rows if r[2] is not None]
    for f, idx in (("stream_source", 0), ("listen_hour", 1)):
        n, hits = defaultdict(int), defaultdict(int)
        for r in known:
            level = None if r[idx] is None else str(r[idx])
            n[level] += 1
            hits[level] += r[2]
        for level in n:
            other_n, other_hits = len(known) - n[level], sum(hits.values()) - hits[level]
            rate, elsewhere = hits[level] / n[level], other_hits / other_n
            g = got[(f, level)]
            assert g.streams == n[level]
            assert abs(g.rate - rate) < 1e-12 and abs(g.rate_elsewhere - elsewhere) < 1e-12
            assert (g.lift is None) if elsewhere == 0 else abs(g.lift - rate / elsewhere) < 1e-12


def test_artist_engagement_same_with_split_join(spark, mid_dir, monkeypatch):
    import os

    from encore.operators import engagement, joins
    from encore.operators.staging import stage_listens

    staged = stage_listens(spark.read.parquet(os.path.join(mid_dir, "listens.parquet")))
    tracks = spark.read.parquet(os.path.join(mid_dir, "tracks.parquet"))
    broadcast = sorted(map(tuple, engagement.artist_engagement(staged, tracks).collect()), key=str)
    # a tiny broadcast bound forces the hot-track split
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 20)
    original = joins.skew_split_join
    monkeypatch.setattr(engagement, "skew_split_join", lambda f, d, k, how: original(f, d, k, how, max_rows=20))
    split = sorted(map(tuple, engagement.artist_engagement(staged, tracks).collect()), key=str)
    assert split == broadcast


def test_completion_ties_round_up(spark):
    from encore.operators.marts import discovery_mart_from_staged
    from encore.operators.questions import genre_quality
    from tests.rows import LISTEN_SCHEMA, TRACK_SCHEMA, listen

    tracks = spark.createDataFrame([(1, "One", 1, "Pop", 200, True)], TRACK_SCHEMA)
    plays = spark.createDataFrame([listen(1, "Radio", 56, False, False), listen(1, "Radio", 57, False, False)], LISTEN_SCHEMA)
    # 28.25 percent
    assert discovery_mart_from_staged(plays, tracks).first().avg_completion_pct == 28.3
    assert genre_quality(plays, tracks).first().avg_completion_pct == 28.3
