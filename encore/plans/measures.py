"""Jobs for the report measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import measures as m
from encore.operators.joins import join_dimension
from encore.operators.segments import skip_segments as find_segments
from encore.operators.staging import stage_listens
from encore.tables import Star


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listeners with at least one staged event."""
    return m.active_users(stage_listens(Star(spark, folder).listens))


def revenue_per_mille(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per thousand active users."""
    return m.revenue_per_mille(stage_listens(Star(spark, folder).listens, keep_revenue=True))


def retention_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Active users over signed-up users."""
    star = Star(spark, folder)
    return m.retention_rate(stage_listens(star.listens), star.listeners)


def mau_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly active users and change from the previous month."""
    return m.mau_growth(stage_listens(Star(spark, folder).listens))


def subscription_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Premium against free active users."""
    return m.subscription_mix(stage_listens(Star(spark, folder).listens))


def retention_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly active users over all signed-up users."""
    star = Star(spark, folder)
    return m.retention_trend(stage_listens(star.listens), star.listeners)


def engagement_by_country_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Streams, skip and like rate by listener country and track genre."""
    star = Star(spark, folder)
    return m.engagement_by_country_genre(stage_listens(star.listens), star.listeners, star.tracks)


def genre_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of streams per genre."""
    star = Star(spark, folder)
    return m.genre_share(stage_listens(star.listens), star.tracks)


def streams_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Streams per calendar day, zero-filled."""
    star = Star(spark, folder)
    return m.streams_over_time(stage_listens(star.listens), star.calendar)


def streams_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Streams and active users per listener country."""
    star = Star(spark, folder)
    return m.streams_by_country(stage_listens(star.listens), star.listeners)


def factor_counts(star: Star) -> DataFrame:
    """Events counted in `n` per track and influence factors, skipped or not."""
    # the catalog joins one row per track and factor values, not one per event
    keys = ["track_id", "is_skipped", *[f for f in m.INFLUENCE_FACTORS if f != "main_genre"]]
    counted = stage_listens(star.listens).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return join_dimension(counted, star.tracks.select("track_id", "main_genre"), "track_id", "left")


def key_influencers(spark: SparkSession, folder: str) -> DataFrame:
    """Factor levels ranked by their lift on the skip rate."""
    return m.key_influencers(factor_counts(Star(spark, folder)), weight="n")


def skip_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of factor levels that are skipped more than any of their parts explains."""
    return find_segments(factor_counts(Star(spark, folder)))


def decomposition_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Drill-down of streams by source, genre and platform."""
    star = Star(spark, folder)
    return m.decomposition_tree(stage_listens(star.listens), star.tracks, star.platforms)
