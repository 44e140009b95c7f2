"""Jobs for the learned models and the forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import forecasting as fc
from encore.operators import learning as ml
from encore.operators.staging import enrich_listens, stage_listens
from encore.tables import Star


def _events_with_genre(spark: SparkSession, folder: str) -> DataFrame:
    star = Star(spark, folder)
    return enrich_listens(stage_listens(star.listens), star.tracks, carry=["main_genre"])


def skip_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every enriched event with its modelled skip probability."""
    return ml.skip_propensity(_events_with_genre(spark, folder))


def key_driver_model(spark: SparkSession, folder: str) -> DataFrame:
    """Factor levels ranked by their learned effect on skipping."""
    return ml.skip_drivers(spark, _events_with_genre(spark, folder))


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each listener of the last month stops in the next one."""
    star = Star(spark, folder)
    return ml.churn_prediction(stage_listens(star.listens), star.listeners)


def streams_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily streams forecast for the three months after the calendar."""
    star = Star(spark, folder)
    return fc.streams_forecast(stage_listens(star.listens), star.calendar, 3)


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, users and revenue per thousand users for the next three months."""
    return fc.revenue_forecast(stage_listens(Star(spark, folder).listens, keep_revenue=True), 3)
