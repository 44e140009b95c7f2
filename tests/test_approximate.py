"""Approximate jobs stay within their error bounds against exact answers."""

from __future__ import annotations

import bisect
import os

import pytest

from encore.plans import approximate as a
from tests.oracle import duckdb_rows

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_monthly_active_users_within_three_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {r.month_start: r.active_users_estimate for r in a.approx_monthly_active_users(spark, folder).collect()}
    _, exact = duckdb_rows(
        folder,
        "SELECT date_trunc('month', listen_date)::DATE, count(DISTINCT user_id) FROM listens "
        "WHERE listen_duration_sec >= 0 AND user_id IS NOT NULL AND listen_date IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.03 * n, (month, got[month], n)


@pytest.mark.parametrize("scale", SCALES)
def test_track_reach_within_five_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {r.track_id: (r.streams, r.listeners_estimate) for r in a.approx_track_reach(spark, folder).collect()}
    _, exact = duckdb_rows(
        folder,
        "SELECT track_id, count(*), count(DISTINCT user_id) FROM listens "
        "WHERE listen_duration_sec >= 0 AND track_id IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {t for t, _, _ in exact}
    for track, streams, listeners in exact:
        assert got[track][0] == streams
        assert abs(got[track][1] - listeners) <= max(0.05 * listeners, 1), (track, got[track], listeners)


@pytest.mark.parametrize("scale", SCALES)
def test_duration_quantiles_within_rank_error(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {r.main_genre: r for r in a.approx_duration_quantiles(spark, folder).collect()}
    _, rows = duckdb_rows(
        folder,
        "SELECT t.main_genre, l.listen_duration_sec FROM listens l JOIN tracks t ON l.track_id = t.track_id "
        "WHERE l.listen_duration_sec >= 0",
    )
    values: dict = {}
    for genre, sec in rows:
        values.setdefault(genre, []).append(sec)
    assert set(got) == set(values)
    for genre, secs in values.items():
        secs.sort()
        n = len(secs)
        assert got[genre].rows == n
        for q, est in ((0.5, got[genre].median_sec), (0.9, got[genre].p90_sec)):
            lo, hi = bisect.bisect_left(secs, est), bisect.bisect_right(secs, est)
            assert hi > lo, (genre, est)
            # the estimate's rank range [lo, hi] comes within 0.01 n of q n
            target = q * n
            nearest = min(max(target, lo), hi)
            assert abs(nearest - target) <= 0.01 * n, (genre, q, est, lo, hi, n)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_complete_and_exact(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {r.track_id: r.streams_estimate for r in a.approx_heavy_hitter_tracks(spark, folder).collect()}
    _, exact = duckdb_rows(
        folder,
        "SELECT track_id, count(*), sum(count(*)) OVER () FROM listens WHERE listen_duration_sec >= 0 GROUP BY 1",
    )
    total = exact[0][2]
    for track, streams, _ in exact:
        if track is None:
            continue
        if streams > 0.01 * total:
            assert track in got
        if streams < 0.009 * total:
            assert track not in got
        if track in got:
            assert abs(got[track] - streams) <= 0.001 * total
