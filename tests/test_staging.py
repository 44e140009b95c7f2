"""Staging, enrichment and the calendar builder on hand-built rows."""

from __future__ import annotations

import datetime as dt

from encore.operators.marts import discovery_mart, discovery_mart_from_staged
from encore.operators.questions import frontline_vs_catalog, genre_quality
from encore.operators.charts import frontline_share
from encore.operators.staging import build_calendar, enrich_listens, stage_listens
from tests.rows import enrichment_case


def test_stage_drops_only_negative_and_null_durations(spark):
    listens, _ = enrichment_case(spark)
    staged = stage_listens(listens)
    assert staged.count() == 9
    assert "revenue_cents" not in staged.columns
    assert stage_listens(listens, keep_revenue=True).columns[-1] == "revenue_cents"


def test_enrichment_ratio_and_engaged_flag(spark):
    listens, tracks = enrichment_case(spark)
    rows = enrich_listens(stage_listens(listens), tracks).collect()
    got = sorted(
        ((r.track_id, r.stream_source, r.listen_duration_sec, r.completion_ratio, r.is_engaged_stream) for r in rows),
        key=str,
    )
    expected = sorted(
        [
            (1, "Algorithmic", 150, 0.75, True),
            (1, "Algorithmic", 100, 0.5, False),
            (1, "Algorithmic", 10, 0.05, False),
            (2, "Editorial", 150, 1.0, True),
            (3, "Radio", 50, None, None),
            (99, "Radio", 50, None, None),
            (99, "Radio", 10, None, False),
            (1, "Search", 150, 0.75, None),
            (1, "Search", 20, 0.1, False),
        ],
        key=str,
    )
    assert got == expected


def test_questions_on_edge_rows(spark):
    listens, tracks = enrichment_case(spark)
    staged = stage_listens(listens)
    assert [tuple(r) for r in genre_quality(staged, tracks).collect()] == [
        ("Pop", 6, 25.0, 43.0),
        ("Rock", 1, 0.0, 150.0),
    ]
    assert [tuple(r) for r in frontline_vs_catalog(staged, tracks).collect()] == [
        ("Frontline (new)", 5, 71.4, 33.3),
        ("Catalog", 2, 28.6, 0.0),
    ]
    shares = {r.is_frontline: r.share_pct for r in frontline_share(staged, tracks).collect()}
    assert abs(shares[True] - 500 / 6) < 1e-9 and abs(shares[False] - 100 / 6) < 1e-9


def test_mart_on_edge_rows_and_preaggregated_equal(spark):
    listens, tracks = enrichment_case(spark)
    staged = stage_listens(listens)
    mart = [tuple(r) for r in discovery_mart(enrich_listens(staged, tracks)).collect()]
    expected = {
        ("Algorithmic", 3, 33.3, 33.3, 43.3, 33.33),
        ("Radio", 3, 33.3, 0.0, None, 0.0),
        ("Editorial", 1, 0.0, 100.0, 100.0, 100.0),
        ("Search", 2, None, 0.0, 42.5, 0.0),
    }
    assert set(mart) == expected
    assert [r[0] for r in mart] == ["Algorithmic", "Radio", "Editorial", "Search"]
    assert set(tuple(r) for r in discovery_mart_from_staged(staged, tracks).collect()) == expected


def test_duplicate_catalog_rows_multiply_events(spark):
    listens, tracks = enrichment_case(spark)
    doubled = tracks.unionByName(tracks.where("track_id = 2"))
    rows = enrich_listens(stage_listens(listens), doubled)
    assert rows.where("track_id = 2").count() == 2
    assert rows.count() == 10


def test_calendar_of_a_leap_year(spark):
    cal = build_calendar(spark, 2024)
    assert cal.count() == 366
    days = {r.day_of_week: r.n for r in cal.groupBy("day_of_week").count().withColumnRenamed("count", "n").collect()}
    assert days["Monday"] == 53 and days["Tuesday"] == 53 and days["Sunday"] == 52
    assert cal.where("is_weekend").count() == 104
    first = cal.orderBy("time_key").first()
    assert first.time_key == dt.date(2024, 1, 1) and first.day_of_week == "Monday"


def test_enrichment_splits_hot_tracks_when_the_catalog_is_large(spark, mid_dir):
    import os

    listens = spark.read.parquet(os.path.join(mid_dir, "listens.parquet"))
    tracks = spark.read.parquet(os.path.join(mid_dir, "tracks.parquet"))
    staged = stage_listens(listens)
    broadcast = enrich_listens(staged, tracks)
    # a 20-row bound forbids broadcasting the catalog, so events of hot tracks are dealt by track and salt
    split = enrich_listens(staged, tracks, max_broadcast_rows=20)
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, broadcast.collect()), key=str)
