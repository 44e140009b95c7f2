"""Checks fail on data built to break them and pass on clean rows."""

from __future__ import annotations

import pytest

from encore.operators import quality as qc
from encore.operators.marts import discovery_mart
from encore.operators.staging import enrich_listens, stage_listens
from tests.rows import LISTEN_SCHEMA, TRACK_SCHEMA, listen


@pytest.fixture()
def dims(spark):
    tracks = spark.createDataFrame([(1, "A", 1, "Pop", 200, True), (2, "B", 1, "Rock", 100, False)], TRACK_SCHEMA)
    platforms = spark.createDataFrame([(1, "One"), (2, "Two")], "platform_id bigint, service_name string")
    return tracks, platforms


def _clean(spark):
    rows = []
    for i in range(20):
        rows.append(listen(1, "Algorithmic", 100, i < 6, False, user=i))
        rows.append(listen(2, "Editorial", 100, i < 4, False, user=i))
    return spark.createDataFrame(rows, LISTEN_SCHEMA)


def _report(spark, listens, dims):
    tracks, platforms = dims
    return {r.check_name: r.violations for r in qc.raw_listens_gate(spark, listens, tracks, platforms).collect()}


def test_clean_rows_pass_every_gate_check(spark, dims):
    report = _report(spark, _clean(spark), dims)
    assert set(report) == set(qc.GATE_CHECKS)
    assert all(v == 0 for v in report.values())


def test_dirty_rows_fail_the_matching_checks(spark, dims):
    dirty = _clean(spark).unionByName(
        spark.createDataFrame(
            [
                (None, 1, 1, None, 10, "Radio", 10, False, False, False, 0),  # NULL user and date
                listen(9999, "Radio", 10, False, False),  # unknown track
                listen(None, "Radio", 10, False, False),  # NULL track
                listen(1, "Radio", 10, False, False, platform=99),  # unknown platform
                listen(1, "Radio", 10, False, False, hour=24),  # hour out of range
                listen(1, "Radio", 10, False, False, hour=None),  # NULL hour
                listen(1, "Radio", -1, False, False),  # negative duration
                listen(1, "Podcast", 10, False, False),  # unknown source
                listen(1, "radio ", 10, False, False),  # case and space variant
                listen(1, None, 10, False, False),  # NULL source
            ],
            LISTEN_SCHEMA,
        )
    )
    report = _report(spark, dirty, dims)
    assert report["not_null_user_id"] == 1
    assert report["not_null_listen_date"] == 1
    assert report["not_null_track_id"] == 1
    assert report["track_in_tracks"] == 2
    assert report["platform_in_platforms"] == 1
    assert report["hour_in_range"] == 2
    assert report["duration_non_negative"] == 1
    assert report["source_accepted"] == 3
    with pytest.raises(qc.QualityGateError):
        qc.enforce_gate(qc.raw_listens_gate(spark, dirty, *dims))


def test_behavioural_checks(spark, dims):
    all_skipped = _clean(spark).selectExpr(*[c if c != "is_skipped" else "true AS is_skipped" for c in _clean(spark).columns])
    report = _report(spark, all_skipped, dims)
    assert report["skip_rate_plausible"] == 1
    swapped = _clean(spark).selectExpr(
        "*", "CASE stream_source WHEN 'Algorithmic' THEN 'Editorial' ELSE 'Algorithmic' END AS s"
    ).drop("stream_source").withColumnRenamed("s", "stream_source")
    assert _report(spark, swapped, dims)["algorithmic_above_editorial"] == 1
    only_algo = _clean(spark).where("stream_source = 'Algorithmic'")
    assert "algorithmic_above_editorial" not in _report(spark, only_algo, dims)
    assert qc.check_source_ordering(only_algo).count() == 0


def test_missing_column_and_empty_table(spark, dims):
    report = _report(spark, _clean(spark).drop("listen_hour"), dims)
    assert report == {"columns_present": 1, "non_empty": 0}
    empty = _report(spark, _clean(spark).where("false"), dims)
    assert empty["non_empty"] == 1


def test_dimension_key_profiles(spark):
    tracks = spark.createDataFrame(
        [(1, "A", 1, "Pop", 200, True), (1, "A", 1, "Pop", 200, True), (2, "B", 1, "Rock", 100, None),
         (2, "B", 1, "Jazz", 100, None), (None, "C", 1, "Pop", 1, True), (3, None, None, None, None, None),
         (3, None, None, None, None, None)],
        TRACK_SCHEMA,
    )
    platforms = spark.createDataFrame([(1, "One")], "platform_id bigint, service_name string")
    cal = spark.createDataFrame([], "time_key date, year bigint, month bigint, day_of_week string, is_weekend boolean")
    users = spark.createDataFrame([(1, "Spain", None), (1, "Spain", None)], "user_id bigint, country string, signup_date date")
    got = {r.target: tuple(r)[1:] for r in qc.check_dimension_keys(tracks, platforms, cal, users).collect()}
    assert got["tracks.track_id"] == (3, 1, 1, False)
    assert got["platforms.platform_id"] == (0, 0, 0, True)
    assert got["listeners.user_id"] == (1, 0, 0, False)


def test_unique_mart_detects_repeats(spark):
    mart = spark.createDataFrame([("Radio", 1.0), ("Radio", 2.0), (None, 1.0)], "stream_source string, skip_rate_pct double")
    assert tuple(qc.check_unique_mart(mart).first()) == (1, 1, False)


def test_model_tests_on_edge_rows(spark):
    from encore.operators.model_tests import run_model_tests
    from tests.rows import enrichment_case

    listens, tracks = enrichment_case(spark)
    fct = enrich_listens(stage_listens(listens), tracks)
    tests = {r.test_name: r.failures for r in run_model_tests(fct, tracks, discovery_mart(fct)).collect()}
    assert tests["relationships_fct_track_id"] == 2
    assert tests["not_null_fct_is_engaged_stream"] == 3
    assert tests["not_null_mart_skip_rate_pct"] == 1
    assert sum(1 for v in tests.values() if v) == 3


def test_generic_checks_follow_the_null_policy(spark):
    frame = spark.createDataFrame([(1,), (5,), (None,), (-2,), (30,)], "v bigint")
    assert tuple(qc.check_range(frame, "v", 0, 23, "fail").first()) == (3, 1, False)
    assert tuple(qc.check_range(frame, "v", 0, 23, "ignore").first()) == (2, 0, False)
    assert tuple(qc.check_non_negative(frame, "v", "ignore").first()) == (1, 0, False)
    words = spark.createDataFrame([("a",), ("A",), (None,), ("b",)], "w string")
    assert {tuple(r) for r in qc.check_accepted_values(words, "w", ["a", "b"], "fail").collect()} == {("A", 1), (None, 1)}
    assert {tuple(r) for r in qc.check_accepted_values(words, "w", ["a", "b"], "ignore").collect()} == {("A", 1)}
    parent = spark.createDataFrame([(1,), (5,)], "k bigint")
    assert tuple(qc.check_foreign_key(frame, "v", parent, "k", "fail").first()) == (3, False)
    assert tuple(qc.check_foreign_key(frame, "v", parent, "k", "ignore").first()) == (2, False)
    with pytest.raises(ValueError):
        qc.check_range(frame, "v", 0, 1, "skip")
