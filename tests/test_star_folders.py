"""Star exports delivered as CSV folders: choice of files, stages, stored stars and lines set aside."""

from __future__ import annotations

import pytest

from encore.operators.quality import QualityGateError
from encore.sources.star_folders import load_star_folders, require_loaded

EVENT_HEADER = "user_id,track_id,platform_id,listen_date,listen_hour,stream_source,listen_duration_sec,is_skipped,is_liked,is_subscriber"

# Made-up exports: three dimensions that all folders share, and twenty events of which five are skipped.
DIMENSIONS = {
    "D_Tracks.csv": [
        "track_id,track_title,artist_id,main_genre,total_duration_sec,is_frontline",
        '1,"Here, There",7,Pop,200,True',
        '2,"Say ""Hi""",7,Rock,100,False\r',
    ],
    "D_Platform.csv": ["platform_id,service_name", "1,Phone"],
    "D_Time.csv": ["time_key,year,month,day_of_week,is_weekend", "2024-03-04,2024,3,Monday,False"],
}


def events(**changes) -> list[str]:
    """A sound fact file; `changes` replaces fields of its first event."""
    rows = [
        {"user_id": i, "track_id": 1 + i % 2, "platform_id": 1, "listen_date": "2024-03-04", "listen_hour": 10,
         "stream_source": "Algorithmic" if i % 2 else "Editorial", "listen_duration_sec": 90,
         "is_skipped": i in (1, 3, 5, 7, 9), "is_liked": False, "is_subscriber": True}
        for i in range(20)
    ]
    rows[0] |= changes
    return [EVENT_HEADER, *[",".join(str(v) for v in row.values()) for row in rows]]


def delivered(spark, folders: dict):
    rows = [
        (folder, name, number, line)
        for folder, files in folders.items()
        for name, lines in files.items()
        for number, line in enumerate(lines, 1)
    ]
    return spark.createDataFrame(rows, "folder string, file_name string, line_no bigint, line string")


@pytest.fixture(scope="module")
def loaded(spark):
    full, sample, named = "F_Streams.csv", "sample/F_Streams_sample.csv", "F_Streams_march.csv"
    folders = {
        "sound": DIMENSIONS | {full: events(), sample: events(listen_hour=99)},
        "sampled": DIMENSIONS | {sample: events()},
        "named": DIMENSIONS | {full: events(listen_hour=99), named: events()},
        "no fact": DIMENSIONS,
        "empty fact": DIMENSIONS | {full: [""]},
        "two files": {"D_Tracks.csv": DIMENSIONS["D_Tracks.csv"], full: events()},
        "bad hour": DIMENSIONS | {full: events(listen_hour=24)},
        "foreign track": DIMENSIONS | {full: events(track_id=3)},
        "more tracks": DIMENSIONS | {"D_Tracks.csv": [*DIMENSIONS["D_Tracks.csv"], "3,C,7,Pop,9,True"], full: events(track_id=3)},
        "bad day": DIMENSIONS | {"D_Time.csv": [*DIMENSIONS["D_Time.csv"], "04/03/2024,2024,3,Monday,False"], full: events()},
        "unknown skip": DIMENSIONS | {full: events(is_skipped="maybe")},
    }
    report = load_star_folders(spark, delivered(spark, folders), named, "exports_test")
    return {(r.folder, r.stage): r for r in report.collect()}, report


def stages(loaded, folder):
    return [(loaded[0][folder, s].status, loaded[0][folder, s].failures) for s in ("validate", "load", "build")]


PASSED, SKIPPED = ("passed", 0), ("skipped", None)


def test_each_folder_passes_its_stages_in_turn(loaded):
    assert stages(loaded, "sound") == stages(loaded, "sampled") == stages(loaded, "named") == [PASSED] * 3
    assert stages(loaded, "no fact") == stages(loaded, "empty fact") == [("failed", 1), SKIPPED, SKIPPED]
    assert stages(loaded, "two files") == [("failed", 2), SKIPPED, SKIPPED]
    assert stages(loaded, "bad hour") == [("failed", 1), SKIPPED, SKIPPED]
    assert stages(loaded, "bad day") == stages(loaded, "unknown skip") == [PASSED, ("failed", 1), SKIPPED]


def test_events_use_the_tracks_of_their_own_folder(loaded):
    assert stages(loaded, "foreign track") == [("failed", 1), SKIPPED, SKIPPED]
    assert stages(loaded, "more tracks") == [PASSED] * 3


def test_the_named_fact_file_goes_before_the_full_one_and_the_sample(loaded):
    chosen = {folder: loaded[0][folder, "load"].fact_file for folder in ("named", "sound", "sampled", "no fact")}
    assert chosen == {
        "named": "F_Streams_march.csv", "sound": "F_Streams.csv", "sampled": "sample/F_Streams_sample.csv", "no fact": None
    }


def test_only_whole_exports_are_stored(spark, loaded):
    whole = ["more tracks", "named", "sampled", "sound"]
    counts = {r.folder: r["count"] for r in spark.table("exports_test.fct_streams").groupBy("folder").count().collect()}
    assert counts == dict.fromkeys(whole, 20)
    titles = spark.table("exports_test.dim_track").where("folder = 'sound'").orderBy("track_id")
    assert [r.track_title for r in titles.collect()] == ["Here, There", 'Say "Hi"']
    marts = spark.table("exports_test.mart_discovery_efficiency").where("folder = 'sound'").collect()
    assert {r.stream_source: r.skip_rate_pct for r in marts} == {"Algorithmic": 50.0, "Editorial": 0.0}


def test_lines_that_do_not_fit_are_kept_with_file_and_reason(spark, loaded):
    rows = spark.table("exports_test.rejected_lines").orderBy("folder").collect()
    assert [(r.folder, r.file_name, r.line_no, r.reason) for r in rows] == [
        ("bad day", "D_Time.csv", 3, "bad_value"),
        ("unknown skip", "F_Streams.csv", 2, "bad_value"),
    ]


def test_a_scheduled_run_ends_with_an_error_that_names_the_folders(loaded):
    with pytest.raises(QualityGateError, match=r"bad day \(load\)"):
        require_loaded(loaded[1])
    require_loaded(loaded[1].where("folder = 'sound'"))


def test_a_rerun_replaces_the_exports_of_the_last_one(spark, loaded):
    before = spark.table("exports_test.fct_streams")
    only = delivered(spark, {"later": DIMENSIONS | {"F_Streams.csv": events()}})
    load_star_folders(spark, only, database="exports_test")
    assert [r.folder for r in spark.table("exports_test.fct_streams").select("folder").distinct().collect()] == ["later"]
    assert before.count() == 80  # a frame read earlier keeps its rows


def test_no_files_give_an_empty_report(spark):
    report = load_star_folders(spark, delivered(spark, {"x": {"a": ["b"]}}).limit(0), database="exports_none")
    assert report.count() == 0
