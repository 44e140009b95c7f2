"""Publishing the report model, growing the raw fact and judging delivered files."""

from __future__ import annotations

import pytest

from encore.operators.file_gate import gate_files
from encore.operators.quality import QualityGateError
from encore.operators.staging import build_calendar
from encore.sources.publishing import append_delivered_events, publish_model, require_published
from tests.rows import LISTEN_SCHEMA, TRACK_SCHEMA, D, listen

DROPS = "file_name string, line_no bigint, line string"
HEADER = (
    "user_id,track_id,platform_id,listen_date,listen_hour,stream_source,listen_duration_sec,is_skipped,is_liked,is_subscriber"
)


def _dims(spark):
    tracks = spark.createDataFrame(
        [(1, "A", 1, "Pop", 200, True), (1, "A", 1, "Rock", 200, True), (2, "B", 1, "Rock", 100, False)], TRACK_SCHEMA
    )
    platforms = spark.createDataFrame([(1, "One")], "platform_id bigint, service_name string")
    return tracks, platforms


def _events(spark, skipped_algorithmic):
    rows = [listen(1, "Algorithmic", 100, i < skipped_algorithmic, False) for i in range(10)]
    rows += [listen(2, "Editorial", 100, i < 2, False) for i in range(10)]
    rows += [listen(77, "Radio", 100, True, False), listen(1, "Podcast", None, True, False), listen(1, "Radio", 9, True, False, user=None)]
    return spark.createDataFrame(rows, LISTEN_SCHEMA)


def test_publishing_sets_rows_aside_and_keeps_the_model_when_the_gate_fails(spark):
    tracks, platforms = _dims(spark)
    listeners = spark.createDataFrame([(1, "Peru", D)], "user_id bigint, country string, signup_date date")
    rest = (listeners, tracks, platforms, build_calendar(spark, 2024))

    def publish(skipped):
        outcome = publish_model(spark, _events(spark, skipped), *rest, database="report_test")
        return outcome, {r.table_name: tuple(r)[1:] for r in outcome.collect()}

    for _ in range(2):
        outcome, rows = publish(4)
        assert rows["fct_streams"] == (23, 20, 3, True) and rows["dim_track"] == (3, 2, 1, True)
        require_published(outcome)
    reasons = {r.reason for r in spark.table("report_test.fct_streams_set_aside").collect()}
    assert reasons == {"track_in_tracks", "duration_non_negative, source_accepted", "not_null_user_id"}

    outcome, rows = publish(1)  # algorithmic plays are skipped less than editorial ones
    assert rows["fct_streams"] == (23, 20, 3, False) and not rows["dim_user"][3]
    assert spark.table("report_test.fct_streams").where("is_skipped").count() == 6
    failed = spark.table("report_test.gate_report").where("NOT passed").collect()
    assert [r.check_name for r in failed] == ["algorithmic_above_editorial"]
    with pytest.raises(QualityGateError):
        require_published(outcome)


def test_delivered_events_join_the_fact_once(spark):
    listens = spark.createDataFrame([listen(1, "Radio", 5, False, False), listen(1, "Radio", 5, False, False, date=None)], LISTEN_SCHEMA)
    line = "1,1,1,2024-03-04,10,Radio,5,False,False,True"
    other = line.replace("03-04", "03-09")

    def land(first_file):
        lines = [("a.csv", i, x) for i, x in enumerate(first_file)] + [("b.csv", 1, line)]
        rows = append_delivered_events(spark, listens, spark.createDataFrame(lines, DROPS), "raw_test").collect()
        return {r.listen_date.day: tuple(r)[1:] for r in rows}

    for _ in range(2):
        assert land([HEADER, line, line, other, "x"]) == {4: (1, 3, 4), 9: (0, 1, 1)}
        assert spark.table("raw_test.events").count() == 6 and spark.table("raw_test.rejected_lines").count() == 1
    # the first file is sent again without a good line
    assert land(["y", ""]) == {4: (1, 1, 2)}
    assert [r.line for r in spark.table("raw_test.rejected_lines").collect()] == ["y"]


def test_files_are_judged_by_their_own_header(spark):
    swapped = HEADER.replace("user_id,track_id", "track_id,user_id")
    tail = ",1,2024-03-04,10,{},5,{},False,True"
    events = [f"1,{i}" + tail.format("Algorithmic", i < 4) for i in range(10)]
    events += [f"2,{i}" + tail.format("Editorial", i < 2) for i in range(10)]
    files = {
        "good": ["", "﻿" + swapped + ",extra\r", *events],
        "bad": [swapped, *events, "9,,x,,24,,-5,maybe", "one,x,1,2024-99-01,ten,Radio,two,False,False,False"],
        "headless": events,
        "empty": ["", "\r"],
        "only_header": [HEADER],
    }
    lines = [(name, i, x) for name, some in files.items() for i, x in enumerate(some)]
    got: dict = {}
    admitted = {}
    for r in gate_files(spark.createDataFrame(lines, DROPS), *_dims(spark)).collect():
        got.setdefault(r.file_name, {})[r.check_name] = r.violations
        admitted[r.file_name] = r.admitted
        assert r.passed == (r.violations == 0)
    assert admitted == {"good": True, "bad": False, "headless": False, "empty": False, "only_header": False}
    assert len(got["good"]) == 13
    assert got["headless"] == {"columns_present": 10} and got["empty"] == {"columns_present": 10}
    assert {k: v for k, v in got["bad"].items() if v} == {
        "not_null_user_id": 1, "not_null_listen_date": 1, "track_in_tracks": 2, "platform_in_platforms": 1,
        "hour_in_range": 2, "duration_non_negative": 2, "source_accepted": 1,
    }
    assert {k for k, v in got["only_header"].items() if v} == {"non_empty", "skip_rate_plausible"}
    assert "algorithmic_above_editorial" not in got["only_header"]
