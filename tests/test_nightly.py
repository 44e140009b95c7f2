"""The nightly run passes clean data through every stage and stops at the first failure."""

from __future__ import annotations

import datetime as dt

from encore.operators.staging import build_calendar
from encore.plans.models import validate_load_build_from
from tests.rows import LISTEN_SCHEMA, TRACK_SCHEMA, listen


def _inputs(spark):
    tracks = spark.createDataFrame([(1, "A", 1, "Pop", 200, True), (2, "B", 1, "Rock", 100, False)], TRACK_SCHEMA)
    platforms = spark.createDataFrame([(1, "One"), (2, "Two")], "platform_id bigint, service_name string")
    rows = []
    for i in range(20):
        rows.append(listen(1, "Algorithmic", 150, i < 6, False, user=i, date=dt.date(2024, 1, 1 + i)))
        rows.append(listen(2, "Editorial", 80, i < 4, i == 7, user=i, platform=2))
    return spark.createDataFrame(rows, LISTEN_SCHEMA), tracks, platforms, build_calendar(spark, 2024)


def test_clean_data_passes_every_stage(spark):
    listens, tracks, platforms, calendar = _inputs(spark)
    got = [tuple(r) for r in validate_load_build_from(
        spark, listens, tracks, platforms, calendar, "nightly_star", "nightly_models").collect()]
    assert got == [("validate", "passed"), ("load", "passed"), ("build", "passed")]
    assert spark.table("nightly_star.fct_streams").count() == 40
    assert spark.table("nightly_models.mart_discovery_efficiency").count() == 2


def test_a_failed_gate_skips_later_stages_and_writes_nothing(spark):
    listens, tracks, platforms, calendar = _inputs(spark)
    dirty = listens.unionByName(spark.createDataFrame([listen(1, "Podcast", 100, False, False)], LISTEN_SCHEMA))
    got = [tuple(r) for r in validate_load_build_from(
        spark, dirty, tracks, platforms, calendar, "nightly_star_2", "nightly_models_2").collect()]
    assert got == [("validate", "failed"), ("load", "skipped"), ("build", "skipped")]
    assert not spark.catalog.databaseExists("nightly_star_2")
    assert not spark.catalog.databaseExists("nightly_models_2")


def test_failed_model_tests_fail_the_build(spark):
    listens, tracks, platforms, calendar = _inputs(spark)
    # a catalog length of 0 leaves the engaged flag NULL, which a model test rejects
    zero_length = tracks.selectExpr(*[c if c != "total_duration_sec" else "0 AS total_duration_sec" for c in tracks.columns])
    got = [tuple(r) for r in validate_load_build_from(
        spark, listens, zero_length, platforms, calendar, "nightly_star_3", "nightly_models_3").collect()]
    assert got == [("validate", "passed"), ("load", "passed"), ("build", "failed")]
    assert spark.table("nightly_models_3.build_status").first().status == "failed"
