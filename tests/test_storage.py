"""Star load, partitioned fact, CSV export and the delivered-file parser."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from encore.sources import drops
from encore.sources.csv_export import export_csv
from encore.sources.warehouse import LoadRejected, load_star_schema, read_fact, write_partitioned_fact
from encore.tables import Star
from tests.rows import LISTEN_SCHEMA, listen


def test_load_stores_rejected_rows_with_a_reason(spark, small_dir):
    star = Star(spark, small_dir)
    db = "star_reject_test"
    for _ in range(2):  # a rerun gives the same tables
        rows = load_star_schema(spark, star.listens, star.tracks, star.platforms, star.calendar, db).collect()
        fact = {r.table_name: r for r in rows}["fct_streams"]
        assert fact.rejected_count > 0 and fact.row_count + fact.rejected_count == star.listens.count()
    rejects = spark.table(f"{db}.fct_streams_rejects")
    assert rejects.count() == fact.rejected_count and rejects.where("reason IS NULL").count() == 0
    assert set(star.listens.columns) < set(rejects.columns)
    # the fact keeps its column order when read back and is partitioned by day
    assert read_fact(spark, f"{db}.fct_streams").columns == star.listens.columns


def test_partitioned_fact_prunes_days_and_orders_files(spark):
    rows = [listen(t, s, 100, False, False, date=dt.date(2024, 1, d)) for d in (1, 2, 3) for t in (5, 3, 9) for s in ("Radio", "Editorial")]
    rows.append(listen(4, "Radio", 100, False, False, date=None))
    events = spark.createDataFrame(rows, LISTEN_SCHEMA)
    spark.sql("CREATE DATABASE IF NOT EXISTS part_test")
    write_partitioned_fact(events, "part_test.by_day")
    stored = read_fact(spark, "part_test.by_day")
    assert stored.columns == events.columns
    counts = {r.listen_date: r["count"] for r in stored.groupBy("listen_date").count().collect()}
    assert counts == {dt.date(2024, 1, 1): 6, dt.date(2024, 1, 2): 6, dt.date(2024, 1, 3): 6, None: 1}
    plan = stored.where(F.col("listen_date") == dt.date(2024, 1, 2))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(listen_date" in plan
    # rows inside each day's files are ordered by track, then source
    location = spark.sql("DESCRIBE TABLE EXTENDED part_test.by_day").where("col_name = 'Location'").first().data_type
    day = location.replace("file:", "") + "/listen_date=2024-01-02"
    for name in os.listdir(day):
        if name.endswith(".parquet"):
            t = pq.read_table(os.path.join(day, name)).to_pydict()
            keys = list(zip(t["track_id"], t["stream_source"]))
            assert keys == sorted(keys)
    # a rewrite replaces the whole table: dates absent from the new input disappear
    write_partitioned_fact(events.where("listen_date = DATE'2024-01-01'"), "part_test.by_day")
    assert [r.listen_date for r in read_fact(spark, "part_test.by_day").select("listen_date").distinct().collect()] == [dt.date(2024, 1, 1)]


def test_csv_export_round_trips_odd_values(spark):
    # made-up source labels chosen to stress CSV quoting
    odd = ["", None, " Radio", "Editorial ", "a,b", 'say "hi"', "Solboñu ♪ 🎵", "two\nlines", "cr\r", '""']
    rows = [listen(i, s, i, i % 2 == 0, None, user=i) for i, s in enumerate(odd)]
    rows += [rows[3]]  # a repeated row
    frame = spark.createDataFrame(rows, LISTEN_SCHEMA)
    back = export_csv(spark, frame, os.path.join(tempfile.mkdtemp(prefix="csv-"), "out"))
    assert back.schema == frame.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, frame.collect()), key=str)


def test_drop_lines_classification(spark):
    header = "user_id,track_id,platform_id,listen_date,listen_hour,stream_source,listen_duration_sec,is_skipped,is_liked,is_subscriber"
    # made-up delivered lines, one per parsing rule
    lines = [
        "﻿" + header.upper(),
        "1,2,3,2024-02-29,5,Radio,30,True,false,TRUE",
        '1,2,3,2024-02-29,5,"Radio",30,True,False,False\r',
        "",
        "1,2,3,2024-02-29,5,Radio,30,True,False",
        ",2,3,2024-02-29,5,Radio,30,True,False,False",
        "1,2,3,2023-02-29,5,Radio,30,True,False,False",
        "1,2,3,2024-01-01,5,Radio,7.5,True,False,False",
        "1,2,3,2024-01-01,5,Radio,30,yes,False,False",
        "u1,2,3,2024-01-01,5,Radio,30,True,False,False",
        "1,2,3,2024-01-01,24,Podcast,-1,,,",
        "99999999999999999999,2,3,2024-01-01,5,Radio,30,True,False,False",
    ]
    frame = spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no bigint, line string")
    good = {r.line_no: r for r in drops.parse_listen_drops(frame).collect()}
    assert sorted(good) == [2, 3, 11]
    assert good[3].stream_source == "Radio" and good[2].is_liked is False and good[2].is_subscriber is True
    assert good[11].listen_hour == 24 and good[11].is_skipped is None
    rejected = {r.line_no: r.reason for r in drops.reject_drop_lines(frame).collect()}
    assert rejected == {5: "field_count", 6: "missing_required", 7: "bad_value", 8: "bad_value",
                        9: "bad_value", 10: "bad_value", 12: "bad_value"}
    types = {r.column_name: (r.inferred_type, r.null_count) for r in drops.infer_drop_schema(frame).collect()}
    assert types["user_id"] == ("string", 1)
    assert types["listen_duration_sec"] == ("double", 0)
    assert types["is_liked"] == ("boolean", 1)
    assert types["listen_date"] == ("string", 0)


def test_landing_a_file_twice_keeps_one_copy(spark):
    from encore.sources.landing import land_listen_drops

    # made-up delivered lines for two files
    lines = [("a.csv", 1, "1,2,3,2024-01-01,5,Radio,30,True,False,False"),
             ("a.csv", 2, "bad"),
             ("b.csv", 1, "4,5,6,2024-01-02,7,Search,40,False,False,True")]
    frame = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    good, bad = land_listen_drops(spark, frame, "landing_test")
    assert good.count() == 2 and bad.count() == 1
    good, bad = land_listen_drops(spark, frame.where("file_name = 'a.csv'"), "landing_test")
    assert good.count() == 1 and bad.count() == 1
    assert spark.table("landing_test.delivered_lines").count() == 3
    # the file comes again, corrected: nothing of the old line stays
    good, bad = land_listen_drops(spark, spark.createDataFrame(
        [("a.csv", 1, "1,2,3,2024-01-01,5,Radio,30,True,False,False\r"), ("a.csv", 2, "5\r,2,3,2024-01-01,5,Radio,30,True,False,False")],
        frame.schema), "landing_test")
    assert good.count() == 1 and [r.reason for r in bad.collect()] == ["bad_value"]
    good, bad = land_listen_drops(spark, frame.where("line_no = 1 AND file_name = 'a.csv'"), "landing_test")
    assert good.count() == 1 and bad.count() == 0


def test_typed_csv_read_fails_on_bad_values_and_null_keys(spark):
    from encore.sources.csv_export import read_typed_csv
    from encore.streaming.sources import LISTENS_SCHEMA

    folder = tempfile.mkdtemp(prefix="typed-")
    header = ",".join(LISTENS_SCHEMA.names)
    good = os.path.join(folder, "good")
    os.makedirs(good)
    with open(os.path.join(good, "a.csv"), "w") as f:
        f.write(header + "\n1,2,3,2024-01-01,5,Radio,30,True,False,false,7\n4,5,6,2024-01-02,,Search,,,,,\n")
    rows = read_typed_csv(spark, good, LISTENS_SCHEMA, ["user_id", "track_id"]).collect()
    assert rows[0].is_skipped is True and rows[0].revenue_cents == 7 and rows[1].listen_hour is None
    bad = os.path.join(folder, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "a.csv"), "w") as f:
        f.write(header + "\n1,2,3,2024-01-01,5,Radio,30,True,False,False,abc\n")
    with pytest.raises(Exception):
        read_typed_csv(spark, bad, LISTENS_SCHEMA)
    nulls = os.path.join(folder, "nulls")
    os.makedirs(nulls)
    with open(os.path.join(nulls, "a.csv"), "w") as f:
        f.write(header + "\n,2,3,2024-01-01,5,Radio,30,True,False,False,1\n")
    with pytest.raises(LoadRejected):
        read_typed_csv(spark, nulls, LISTENS_SCHEMA, ["user_id"])


def test_day_write_splits_a_large_group_of_copies(spark):
    from encore.sources.warehouse import ordered_by_day

    # one identical event repeated many times, plus a few others
    same = [listen(7, "Radio", 100, False, False, date=dt.date(2024, 1, 1))] * 3000
    other = [listen(t, "Search", 50, False, False, date=dt.date(2024, 1, 2)) for t in range(30)]
    frame = spark.createDataFrame(same + other, LISTEN_SCHEMA).repartition(4)
    # tiny test data would otherwise be merged back into one partition
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        sizes = ordered_by_day(frame).groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set(key, previous)
    assert len(sizes) > 1
    assert max(r["count"] for r in sizes) < 3000


def test_inferred_csv_read_names_and_types_from_the_header(spark):
    from encore.sources.csv_export import read_inferred_csv

    folder = os.path.join(tempfile.mkdtemp(prefix="inferred-"), "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("user_id,listen_date,is_skipped,stream_source\n1,2024-01-01,True,Radio\n2,2024-01-02,False,\n")
    frame = read_inferred_csv(spark, folder)
    types = dict(frame.dtypes)
    assert frame.columns == ["user_id", "listen_date", "is_skipped", "stream_source"]
    assert types["user_id"] == "int" and types["listen_date"] == "date" and types["is_skipped"] == "boolean"
    assert frame.count() == 2


def test_frames_outlive_rebuilds_and_a_stopped_rebuild_changes_nothing(spark):
    from encore.sources.warehouse import register_existing, save_table, store_version, table_versions

    spark.sql("CREATE DATABASE IF NOT EXISTS version_test")
    days = "day date, n int"
    save_table(spark, spark.createDataFrame([(dt.date(2024, 1, 1), 1), (None, 2)], days), "version_test.t", ["day"])
    before = spark.table("version_test.t")
    save_table(spark, spark.createDataFrame([(dt.date(2024, 1, 2), 3)], days), "version_test.t", ["day"])
    store_version(spark, spark.createDataFrame([], days), "version_test.t", ["day"])  # never made current
    assert {(r.n, r.day) for r in before.collect()} == {(1, dt.date(2024, 1, 1)), (2, None)}
    assert [r.n for r in spark.table("version_test.t").collect()] == [3]
    # a catalog that forgot the table finds its latest version again
    spark.sql("DROP TABLE version_test.t")
    assert register_existing(spark, "version_test.t") and not register_existing(spark, "version_test.other")
    assert [r.n for r in spark.table("version_test.t").collect()] == [3]
    # a table can change its columns
    save_table(spark, spark.createDataFrame([], "other string"), "version_test.t")
    assert spark.table("version_test.t").columns == ["other"] and spark.table("version_test.t").count() == 0
    versions = table_versions(spark).where("table_name = 'version_test.t'")
    assert versions.count() == 3 and versions.where("is_current").count() == 1


def test_models_can_be_rebuilt_while_their_report_is_read(spark, small_dir):
    from encore.plans.models import build_models, model_tests

    report = build_models(spark, small_dir)
    first = sorted(map(tuple, report.collect()))
    model_tests(spark, small_dir)
    assert sorted(map(tuple, report.collect())) == first and len(first) == 4
