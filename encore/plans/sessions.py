"""Jobs over the player's log of plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import sessions as s
from encore.operators.recommendations import recommend_tracks, recommendation_hits as count_hits
from encore.tables import Star


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listening session."""
    return s.listening_sessions(Star(spark, folder).plays)


def session_exits_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """How often a play ends the session, per source, skipped or not."""
    return s.session_exits_by_source(Star(spark, folder).plays)


def track_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten tracks for every listener that are new to them and suit their taste."""
    star = Star(spark, folder)
    return recommend_tracks(star.plays, star.tracks)


def recommendation_hits(spark: SparkSession, folder: str, split: str = "2024-12-01") -> DataFrame:
    """Recommended tracks that listeners played from `split` on, beside those of most-played lists."""
    star = Star(spark, folder)
    return count_hits(star.plays, star.tracks, split)


def discovery_payoff(spark: SparkSession, folder: str) -> DataFrame:
    """How many tracks new to a listener they keep playing, per source."""
    return s.discovery_payoff(Star(spark, folder).plays)
