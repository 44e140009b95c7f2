"""Physical plans keep work on the JVM and read only what they need."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.operators.joins import skew_split_join
from encore.plans import approximate, charts, engagement, lifecycle, measures, questions, quality

JVM_ONLY = [
    questions.discovery_efficiency,
    questions.genre_quality,
    questions.viral_breakouts,
    charts.discovery_mart,
    measures.engagement_by_country_genre,
    measures.decomposition_tree,
    engagement.monthly_top_tracks,
    approximate.approx_heavy_hitter_tracks,
    quality.validate_raw_listens,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, mid_dir, job):
    plan = _plan(job(spark, mid_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_are_pruned_and_filtered(spark, mid_dir):
    plan = _plan(questions.discovery_efficiency(spark, mid_dir))
    assert "PushedFilters: [IsNotNull(listen_duration_sec), GreaterThanOrEqual(listen_duration_sec,0)]" in plan
    assert "ReadSchema: struct<stream_source:string,listen_duration_sec:bigint,is_skipped:boolean,is_liked:boolean>" in plan


def test_gate_reads_the_fact_once(spark, mid_dir):
    plan = _plan(quality.validate_raw_listens(spark, mid_dir))
    listens_scans = plan.count("listens.parquet")
    assert listens_scans == 1


def test_top_tracks_limit_runs_before_the_shuffle(spark, mid_dir):
    plan = _plan(engagement.monthly_top_tracks(spark, mid_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hot_track_is_aggregated_before_the_catalog_join(spark, mid_dir):
    plan = _plan(questions.genre_quality(spark, mid_dir))
    join_at = plan.find("Join")
    assert "partial_count" in plan[join_at:]


YEARLY = [
    engagement.monthly_top_tracks,
    engagement.frontline_share_by_month,
    lifecycle.monthly_churn_rate,
    lifecycle.signup_cohort_retention,
    lifecycle.rpm_by_month_platform,
]


@pytest.mark.parametrize("job", YEARLY, ids=lambda j: j.__name__)
def test_year_filters_reach_the_scan(spark, mid_dir, job):
    length = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(length)
    spark.conf.set(length, "2000")  # else the plan's text leaves filters out
    try:
        plan = _plan(job(spark, mid_dir))
    finally:
        spark.conf.set(length, before)
    assert "GreaterThanOrEqual(listen_date,2024-01-01)" in plan and "LessThanOrEqual(listen_date,2024-12-31)" in plan


def test_training_rows_are_counted_in_parallel(spark, mid_dir):
    from encore.operators import learning
    from encore.operators.staging import stage_listens
    from encore.tables import Star

    factors = ["stream_source"]
    rows = learning.as_levels(stage_listens(Star(spark, mid_dir).listens), factors)
    plan = _plan(learning.weighted_rows(rows, factors, "is_skipped"))
    assert "Coalesce" not in plan and "hashpartitioning(_lvl_stream_source" in plan


def test_hot_and_missing_keys_are_spread_over_one_join(spark):
    # made-up plays: track 1 has most of them, some have no track
    fact = spark.range(3000).select("id", F.expr("CASE WHEN id % 3 < 2 THEN 1 WHEN id % 5 > 0 THEN id END").alias("track_id"))
    dim = spark.range(0, 3000, 2).select(F.col("id").alias("track_id"), (F.col("id") * 2).alias("x"))
    dim = dim.union(spark.createDataFrame([(1, 7), (1, 8), (None, 9)], "track_id bigint, x bigint"))
    for how in ("inner", "left"):
        joined = skew_split_join(fact, dim, "track_id", how, max_rows=10)
        key = lambda r: tuple((v is None, v) for v in r)
        expected = fact.join(dim, "track_id", how)
        assert joined.columns == expected.columns
        assert sorted(map(tuple, joined.collect()), key=key) == sorted(map(tuple, expected.collect()), key=key)
        plan = joined._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join ") == 1 and "Union" not in plan.split("Join ")[0]
