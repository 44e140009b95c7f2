"""Jobs for the measured findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import findings as f
from encore.operators.questions import genre_quality
from encore.operators.staging import stage_listens
from encore.tables import Star


def genre_rank_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Genre rank by volume against rank by completion."""
    star = Star(spark, folder)
    return f.genre_rank_shift(genre_quality(stage_listens(star.listens), star.tracks))


def seasonality_index(spark: SparkSession, folder: str) -> DataFrame:
    """Events per day of each month against the median month."""
    star = Star(spark, folder)
    return f.seasonality_index(stage_listens(star.listens), star.calendar)


def weekend_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Mean events per weekend day over mean per weekday."""
    star = Star(spark, folder)
    return f.weekend_lift(stage_listens(star.listens), star.calendar)


def breakout_vs_median(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 track-months at three times the track's median month."""
    star = Star(spark, folder)
    return f.breakout_vs_median(stage_listens(star.listens), star.calendar, star.tracks)


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest hours of the day."""
    return f.peak_hours(stage_listens(Star(spark, folder).listens), 3)


def daily_breakout_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks and days whose last seven days reach three times the usual week."""
    return f.daily_breakout_alerts(stage_listens(Star(spark, folder).listens))
