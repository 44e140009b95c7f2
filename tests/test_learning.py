"""Learned models and forecasts: held-out accuracy and brute-force fits."""

from __future__ import annotations

import calendar
import datetime as dt
import os

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from encore.operators import forecasting as fc
from encore.operators import learning as ml
from encore.operators.staging import enrich_listens, stage_listens
from encore.plans import learning as jobs


def _auc(scored, label):
    ev = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", weightCol="weight")
    return ev.evaluate(scored.withColumn("label", F.col(label).cast("double")).withColumn("weight", F.lit(1.0)))


def test_skip_model_beats_chance_on_held_out_events(spark, mid_dir):
    listens = spark.read.parquet(os.path.join(mid_dir, "listens.parquet"))
    tracks = spark.read.parquet(os.path.join(mid_dir, "tracks.parquet"))
    events = ml.skip_events(enrich_listens(stage_listens(listens), tracks, carry=["main_genre"]))
    train, held = events.randomSplit([0.8, 0.2], seed=7)
    model = ml.fit_skip_model(train)
    auc = _auc(model.transform(held), "is_skipped")
    assert auc > 0.6, auc


def test_skip_scores_every_enriched_event(spark, mid_dir):
    scored = jobs.skip_propensity_model(spark, mid_dir)
    listens = spark.read.parquet(os.path.join(mid_dir, "listens.parquet"))
    tracks = spark.read.parquet(os.path.join(mid_dir, "tracks.parquet"))
    assert scored.count() == enrich_listens(stage_listens(listens), tracks).count()
    assert scored.where(F.col("skip_probability").isNull() | (F.col("skip_probability") < 0)
                        | (F.col("skip_probability") > 1)).count() == 0


def test_driver_ranking_puts_algorithmic_above_editorial(spark, mid_dir):
    drivers = {(r.factor, r.level): r for r in jobs.key_driver_model(spark, mid_dir).collect()}
    assert drivers[("stream_source", "Algorithmic")].coefficient > drivers[("stream_source", "Editorial")].coefficient
    ranks = sorted(r.importance_rank for r in drivers.values())
    assert ranks == list(range(1, len(ranks) + 1))


def test_churn_model_beats_chance_on_a_held_out_month(spark, mid_dir):
    staged = stage_listens(spark.read.parquet(os.path.join(mid_dir, "listens.parquet")))
    listeners = spark.read.parquet(os.path.join(mid_dir, "listeners.parquet"))
    scores, model = ml.churn_scores(staged, listeners, train_until=dt.date(2024, 10, 1))
    held = ml.as_levels(ml.user_months(staged, listeners), ml.CHURN_FACTORS).where("month_start = DATE'2024-11-01'")
    auc = _auc(model.transform(held), "churned")
    assert auc > 0.6, auc
    assert scores.where("churn_probability IS NULL").count() == 0


def test_revenue_trend_equals_least_squares(spark, mid_dir):
    staged = stage_listens(spark.read.parquet(os.path.join(mid_dir, "listens.parquet")), keep_revenue=True)
    got = fc.revenue_forecast(staged, 3).collect()
    monthly = (
        staged.where("listen_date IS NOT NULL")
        .groupBy(F.trunc("listen_date", "month").alias("m"))
        .agg(F.sum("revenue_cents").alias("r"), F.count_distinct("listen_date").alias("d"))
        .orderBy("m")
        .collect()
    )
    x = np.array([12 * (r.m.year - monthly[0].m.year) + r.m.month - monthly[0].m.month for r in monthly], float)
    daily = np.array([float(r.r) / r.d for r in monthly])
    slope, intercept = np.polyfit(x, daily, 1, w=np.sqrt([r.d for r in monthly]))
    for row in got:
        t = 12 * (row.month_start.year - monthly[0].m.year) + row.month_start.month - monthly[0].m.month
        expected = (intercept + slope * t) * calendar.monthrange(row.month_start.year, row.month_start.month)[1]
        assert abs(row.revenue_cents_forecast - max(expected, 0.0)) < 1e-6 * max(1.0, abs(expected))


def test_streams_forecast_backtest(spark, mid_dir):
    listens = spark.read.parquet(os.path.join(mid_dir, "listens.parquet"))
    calendar = spark.read.parquet(os.path.join(mid_dir, "calendar_days.parquet"))
    staged = stage_listens(listens)
    history = calendar.where("month <= 9")
    forecast = fc.streams_forecast(staged.where(F.month("listen_date") <= 9), history, 3)
    actual = fc.daily_history(staged, calendar).where(F.month("day") >= 10)
    joined = forecast.join(actual, forecast.forecast_date == actual.day).collect()
    assert len(joined) == 92
    mape = np.mean([abs(r.streams_forecast - r.streams) / r.streams for r in joined])
    flat = np.mean([r.streams for r in fc.daily_history(staged, history).collect()])
    flat_mape = np.mean([abs(flat - r.streams) / r.streams for r in joined])
    assert mape < 0.2, mape
    assert mape <= flat_mape + 1e-9, (mape, flat_mape)


def test_churn_labels_follow_the_end_of_the_data(spark):
    # made-up listeners: 1 listens from January to June 2023, 2 stops in March; one event is dated long after the end
    days = spark.sql("SELECT explode(sequence(DATE'2023-01-01', DATE'2023-06-30')) AS listen_date").selectExpr(
        "listen_date", "explode(IF(listen_date < DATE'2023-04-01', array(1L, 2L), array(1L))) AS user_id"
    )
    stray = spark.sql("SELECT DATE'2024-01-01' AS listen_date, 1L AS user_id")
    events = days.union(stray).selectExpr("*", "false AS is_skipped", "false AS is_liked", "true AS is_subscriber")
    listeners = spark.createDataFrame([(1, "Spain", dt.date(2022, 5, 1))], "user_id bigint, country string, signup_date date")
    got = {(r.user_id, r.month_start.month): r.churned for r in ml.user_months(events, listeners).where("year(month_start) = 2023").collect()}
    assert got == {(1, 1): False, (1, 2): False, (1, 3): False, (1, 4): False, (1, 5): False, (1, 6): None,
                   (2, 1): False, (2, 2): False, (2, 3): True}
    last = ml.churn_prediction(events, listeners).collect()
    assert [(r.user_id, r.month_start) for r in last] == [(1, dt.date(2023, 6, 1))]
