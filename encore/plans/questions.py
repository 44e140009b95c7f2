"""Jobs for the seven product questions over the folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import questions as q
from encore.operators.staging import stage_listens
from encore.tables import Star


def discovery_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Skip and like rate per discovery source over staged events."""
    star = Star(spark, folder)
    return q.discovery_efficiency(stage_listens(star.listens))


def genre_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Streams, skip rate and uncapped completion per genre."""
    star = Star(spark, folder)
    return q.genre_quality(stage_listens(star.listens), star.tracks)


def frontline_vs_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Streams, share and skip rate per release type."""
    star = Star(spark, folder)
    return q.frontline_vs_catalog(stage_listens(star.listens), star.tracks)


def seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday and weekend events per month number."""
    star = Star(spark, folder)
    return q.seasonality(stage_listens(star.listens), star.calendar)


def viral_breakouts(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 track-months at three times the track's mean month."""
    star = Star(spark, folder)
    return q.viral_breakouts(stage_listens(star.listens), star.calendar, star.tracks)


def circadian_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Events and skip rate per hour of day."""
    star = Star(spark, folder)
    return q.circadian_profile(stage_listens(star.listens))


def subscriber_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Users, streams and skip rate by the event's subscriber flag."""
    star = Star(spark, folder)
    return q.subscriber_behaviour(stage_listens(star.listens))
