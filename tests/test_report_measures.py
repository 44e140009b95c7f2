"""Segments, breakout alerts and stored bitmaps on rows with a known answer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from encore.operators.findings import daily_breakout_alerts
from encore.operators.reach import reach_bitmaps, reach_by, slicer_measures
from encore.operators.segments import skip_segments
from encore.sources.warehouse import save_table

FACTORS = ("stream_source", "listen_hour", "main_genre")


def test_a_joint_effect_stands_out_that_neither_factor_shows_alone(spark):
    # made up: Radio at night is skipped, and so is Search by day; each source and hour alone is skipped half the time
    cells = [
        (source, hour, genre, skipped, 90 if skipped == ((source == "Radio") == (hour == 2)) else 10)
        for source in ("Radio", "Search")
        for hour in (2, 14)
        for genre in ("Pop", None)
        for skipped in (True, False)
    ]
    counted = spark.createDataFrame(cells, "stream_source string, listen_hour bigint, main_genre string, is_skipped boolean, n bigint")
    found = skip_segments(counted, FACTORS).where("stands_out").collect()
    assert {(r.level_1, r.level_2, r.factor_3, r.streams, r.rate, r.parts_rate) for r in found} == {
        ("Radio", "2", None, 200, 0.9, 0.5),
        ("Search", "14", None, 200, 0.9, 0.5),
    }


def test_segments_of_no_events_are_none(spark):
    empty = spark.createDataFrame([], "stream_source string, listen_hour bigint, main_genre string, is_skipped boolean, n bigint")
    assert skip_segments(empty, FACTORS).count() == 0


def test_an_alert_needs_a_known_usual_week(spark):
    start = dt.date(2024, 1, 1)
    days = [(1, start + dt.timedelta(d), 10) for d in range(60)]  # ten streams every day
    days += [(1, start + dt.timedelta(50), 140), (2, start + dt.timedelta(5), 500), (2, start + dt.timedelta(40), 100)]
    events = spark.createDataFrame(days, "track_id bigint, listen_date date, n int").select(
        "track_id", "listen_date", F.explode(F.sequence(F.lit(1), "n"))
    )
    alerts = [tuple(r) for r in daily_breakout_alerts(events).orderBy("track_id", "alert_date").collect()]
    week = [(1, start + dt.timedelta(50 + i), 210, 70.0, 3.0) for i in range(7)]
    # the sixth day is too early to alert, and 35 days later it no longer counts as usual
    assert alerts == [*week, (2, start + dt.timedelta(40), 100, 0.0, None)]


def test_bitmaps_count_users_of_any_grain_without_the_events(spark):
    rows = [(u, u % 3, dt.date(2024, 1 + u % 2, 1 + u % 28), u) for u in (1, 2, 3, 40_000, 40_001, 5_000_000_000)] * 2
    rows += [(None, 1, dt.date(2024, 1, 1), 5), (1, None, None, None)]
    events = spark.createDataFrame(rows, "user_id bigint, platform_id bigint, listen_date date, revenue_cents bigint")
    spark.sql("CREATE DATABASE IF NOT EXISTS reach_test")
    save_table(spark, reach_bitmaps(events), "reach_test.users")
    stored = spark.table("reach_test.users")
    for grain in ([], ["platform_id"], ["listen_date"], ["listen_date", "platform_id"]):
        direct = events.groupBy(*grain).agg(F.count("*"), F.count_distinct("user_id"), F.sum("revenue_cents"))
        got = reach_by(stored, *grain).drop("rpm").fillna(0, ["revenue_cents"])
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, direct.fillna(0, ["sum(revenue_cents)"]).collect()), key=str)
    assert [tuple(r) for r in reach_by(stored.limit(0)).collect()] == [(0, 0, 0, None)]


def test_slicer_measures_shuffle_every_event_once(spark):
    january, may = dt.date(2024, 1, 5), dt.date(2024, 5, 5)
    events = spark.createDataFrame(
        [(1, 10, january, 5), (1, 11, january, 1), (1, 10, may, None), (2, 10, may, 2), (None, 10, may, 3), (None, 99, None, 4), (1, 99, january, 1)],
        "user_id bigint, track_id bigint, listen_date date, revenue_cents bigint",
    ).withColumns({"listen_hour": F.lit(1), "listen_duration_sec": F.lit(1)})
    listeners = spark.createDataFrame([(1, "Peru"), (1, "Spain"), (2, None), (None, "Chad")], "user_id bigint, country string")
    tracks = spark.createDataFrame([(10, "Pop"), (11, "Rock"), (11, "Soul")], "track_id bigint, main_genre string")
    measures = slicer_measures(events, listeners, tracks)
    # the two dimensions, the events, and two sums over few groups
    assert measures._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 5
    rows = {tuple(r)[:-1] for r in measures.collect()}
    assert {r[3:] for r in rows if r[:3] == (False, False, False)} == {(None, None, None, 7, 2, 16)}
    assert {r[3:] for r in rows if r[:3] == (True, False, False)} == {
        (dt.date(2024, 1, 1), None, None, 3, 1, 7),
        (dt.date(2024, 5, 1), None, None, 3, 2, 5),
        (None, None, None, 1, 0, 4),
    }
    assert {r[3:] for r in rows if r[:3] == (False, True, True)} == {
        (None, "Peru", "Pop", 2, 1, 5),
        (None, "Peru", "Rock", 1, 1, 1),
        (None, "Peru", None, 1, 1, 1),
        (None, None, "Pop", 2, 1, 5),
        (None, None, None, 1, 0, 4),
    }
