"""Jobs for the approximate answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import approximate as a
from encore.operators.staging import stage_listens
from encore.tables import Star


def approx_monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listeners per month."""
    return a.approx_monthly_active_users(stage_listens(Star(spark, folder).listens))


def approx_track_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Streams and estimated distinct listeners per track."""
    return a.approx_track_reach(stage_listens(Star(spark, folder).listens))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile of listening time per genre."""
    star = Star(spark, folder)
    return a.approx_duration_quantiles(stage_listens(star.listens), star.tracks)


def approx_heavy_hitter_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks with at least one percent of all events."""
    return a.approx_heavy_hitter_tracks(stage_listens(Star(spark, folder).listens))
