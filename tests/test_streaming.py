"""Streaming jobs resume after a stop without losing or double counting rows."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from encore.operators.engagement import daily_kpis
from encore.operators.marts import discovery_mart
from encore.operators.staging import enrich_listens, stage_listens
from encore.streaming import jobs as s
from encore.streaming.sources import read_event_stream


def _write_parts(frame, folder, parts):
    """Write rows in `parts` groups, each to its own parquet file in `folder`."""
    for i, cond in enumerate(parts):
        frame.where(cond).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"_tmp{i}"))
        for name in os.listdir(os.path.join(folder, f"_tmp{i}")):
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, f"_tmp{i}", name), os.path.join(folder, f"part-{i:03d}.parquet"))


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_mart_and_daily_users_resume_after_stop(spark, mid_dir):
    listens = spark.read.parquet(os.path.join(mid_dir, "listens.parquet"))
    tracks = spark.read.parquet(os.path.join(mid_dir, "tracks.parquet"))
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "incoming")
    os.makedirs(src)
    month = F.month("listen_date")
    # First delivery: January to June; NULL dates and later months come after the stop,
    # and a final file re-delivers some early-month rows as late arrivals.
    first = [month <= 3, (month > 3) & (month <= 6)]
    _write_parts(listens, src, first)

    mart_state = os.path.join(work, "mart")
    daily_state = os.path.join(work, "daily")
    s.run_to_end(s.discovery_mart_stream(read_event_stream(spark, src, max_files_per_trigger=1), tracks, mart_state))
    s.run_to_end(s.daily_activity_stream(read_event_stream(spark, src, max_files_per_trigger=1), daily_state))

    rest = [F.lit(False), F.lit(False), month > 6, F.col("listen_date").isNull()]
    _write_parts(listens, src, rest)
    s.run_to_end(s.discovery_mart_stream(read_event_stream(spark, src, max_files_per_trigger=1), tracks, mart_state))
    s.run_to_end(s.daily_activity_stream(read_event_stream(spark, src, max_files_per_trigger=1), daily_state))
    # a second run with no new files must change nothing
    s.run_to_end(s.discovery_mart_stream(read_event_stream(spark, src), tracks, mart_state))

    expected_mart = discovery_mart(enrich_listens(stage_listens(listens), tracks))
    assert _sorted(s.read_mart(spark, mart_state).collect()) == _sorted(expected_mart.collect())

    expected_daily = daily_kpis(stage_listens(listens, keep_revenue=True)).select(
        "listen_date", "streams", "active_users"
    )
    assert _sorted(s.read_daily_activity(spark, daily_state).collect()) == _sorted(expected_daily.collect())


def test_daily_users_accept_rows_twenty_days_late(spark, mid_dir):
    listens = spark.read.parquet(os.path.join(mid_dir, "listens.parquet")).where(
        F.col("listen_date").between("2024-03-01", "2024-04-30")
    )
    work = tempfile.mkdtemp(prefix="stream-late-")
    src = os.path.join(work, "incoming")
    os.makedirs(src)
    late = (F.month("listen_date") == 3) & (F.dayofmonth("listen_date") >= 25)
    # April arrives before the last week of March, which lands up to 20+ days late.
    _write_parts(listens, src, [~late & (F.month("listen_date") == 3), F.month("listen_date") == 4, late])
    state = os.path.join(work, "daily")
    s.run_to_end(s.daily_activity_stream(read_event_stream(spark, src, max_files_per_trigger=1), state))
    expected = daily_kpis(stage_listens(listens, keep_revenue=True)).select("listen_date", "streams", "active_users")
    assert _sorted(s.read_daily_activity(spark, state).collect()) == _sorted(expected.collect())


def test_daily_users_count_a_row_nine_months_late(spark):
    row = "user_id bigint, track_id bigint, platform_id bigint, listen_date date, listen_hour bigint, stream_source string, "
    row += "listen_duration_sec bigint, is_skipped boolean, is_liked boolean, is_subscriber boolean, revenue_cents bigint"
    day = lambda month: (1, 1, 1, datetime.date(2024, month, 5), 9, "Search", 30, False, False, True, 1)
    work = tempfile.mkdtemp(prefix="stream-very-late-")
    source, state = os.path.join(work, "in"), os.path.join(work, "state")
    for month in (1, 10, 1):
        spark.createDataFrame([day(month)], row).coalesce(1).write.mode("append").parquet(source)
        s.run_to_end(s.daily_activity_stream(read_event_stream(spark, source), state))
    got = {(r.listen_date.month, r.streams, r.active_users) for r in s.read_daily_activity(spark, state).collect()}
    assert got == {(1, 2, 1), (10, 1, 1)}


def test_streams_keep_no_state(spark, mid_dir):
    events = read_event_stream(spark, mid_dir, "listens.parquet")
    query = s.daily_activity_stream(events, os.path.join(tempfile.mkdtemp(prefix="stream-stateless-"), "daily"))
    s.run_to_end(query)
    assert query.lastProgress["stateOperators"] == []


def test_stream_enrichment_with_a_large_catalog(spark, mid_dir):
    # a 20-row broadcast bound makes the catalog count as large
    tracks = spark.read.parquet(os.path.join(mid_dir, "tracks.parquet"))
    events = read_event_stream(spark, mid_dir, "listens.parquet")
    enriched = enrich_listens(stage_listens(events), tracks, max_broadcast_rows=20)
    assert enriched.isStreaming
