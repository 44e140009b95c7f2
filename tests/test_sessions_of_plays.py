"""Sessions, their exits and recommendations on small logs of plays made up for the tests."""

from __future__ import annotations

import datetime as dt

from encore.operators.recommendations import recommend_tracks
from encore.operators.sessions import listening_sessions, session_exits_by_source
from encore.plans.sessions import recommendation_hits
from tests.rows import TRACK_SCHEMA

PLAYS = (
    "play_id bigint, user_id bigint, track_id bigint, started_at timestamp_ntz, stream_source string, "
    "seconds_played bigint, is_skipped boolean"
)


def at(day, hour, minute, second=0):
    return dt.datetime(2024, 5, day, hour, minute, second)


def test_sessions_cross_midnight_and_end_after_half_an_hour(spark):
    rows = [
        (1, 7, 1, at(1, 23, 40), "Radio", 100, False),
        (2, 7, 1, at(2, 0, 10), "Radio", None, True),  # exactly 30 minutes later
        (2, 7, 1, at(2, 0, 10), "Radio", None, True),  # uploaded twice
        (3, 7, 2, at(2, 0, 10), "Search", 50, None),  # starts together with the one before
        (4, 7, 2, at(2, 0, 40, 1), "Search", 5, True),  # one second too late
        (5, None, 2, at(2, 0, 41), "Search", 5, True),
        (6, 7, 2, None, "Search", 5, True),
    ]
    plays = spark.createDataFrame(rows, PLAYS)
    assert sorted(map(tuple, listening_sessions(plays).collect())) == [
        (7, at(1, 23, 40), at(2, 0, 10), 3, 1, 150),
        (7, at(2, 0, 40, 1), at(2, 0, 40, 1), 1, 1, 5),
    ]
    exits = {(r.stream_source, r.is_skipped): (r.plays, r.exits, r.exit_rate_pct) for r in session_exits_by_source(plays).collect()}
    assert exits == {
        ("Radio", False): (1, 0, 0.0), ("Radio", True): (1, 0, 0.0),
        ("Search", None): (1, 1, 100.0), ("Search", True): (1, 1, 100.0),
    }


def test_recommendations_are_new_complete_and_by_taste(spark):
    tracks = spark.createDataFrame([(i, "", 1, "Jazz" if i % 2 else "Pop ", 9, None) for i in range(1, 25)] + [(1, "", 1, None, 9, None)], TRACK_SCHEMA)
    rows = [(i, 1, t, at(1, 1, i), "Radio", 9, False) for i, t in enumerate((1, 3, 5))]
    rows += [(10 + t, 2, t, at(1, 2, t), "Radio", 9, False) for t in range(1, 21)]
    rows += [(50, 3, None, at(1, 3, 0), "Radio", 9, True), (51, 4, 999, at(1, 3, 0), "Radio", 9, True)]
    got: dict = {}
    for r in recommend_tracks(spark.createDataFrame(rows, PLAYS), tracks).orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append((r.rank, r.track_id, r.score))
    assert {u: len(x) for u, x in got.items()} == {1: 10, 2: 4, 3: 10, 4: 10}
    assert all([rank for rank, _, _ in x] == list(range(1, len(x) + 1)) for x in got.values())
    assert all(a[2] >= b[2] for x in got.values() for a, b in zip(x, x[1:]))
    assert {t for _, t, _ in got[2]} == {21, 22, 23, 24}
    assert all(t % 2 for _, t, _ in got[1][:9]) and not {1, 3, 5} & {t for _, t, _ in got[1]}


def test_recommendations_beat_the_most_played_tracks(spark, mid_dir):
    hits = {r.list: r.hits for r in recommendation_hits(spark, mid_dir).collect()}
    assert hits["personal"] > hits["most_played"]
