"""Jobs for the per-entity engagement tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import engagement as e
from encore.operators.joins import checked_broadcast
from encore.operators.staging import stage_listens
from encore.sources.landing import replace_partitions
from encore.tables import Star


def platform_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement and revenue per platform."""
    star = Star(spark, folder)
    return e.platform_kpis(stage_listens(star.listens, keep_revenue=True), star.platforms)


def artist_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Reach and engagement per artist."""
    star = Star(spark, folder)
    return e.artist_engagement(stage_listens(star.listens), star.tracks)


def daily_kpis(spark: SparkSession, folder: str, database: str = "listening_marts") -> DataFrame:
    """Compute daily KPIs, store them by date and return the stored rows of those dates.

    A rerun replaces the dates it recomputes and leaves other dates alone.
    The computed table holds one row per date, so it is cached to select the
    stored dates without recomputing it.
    """
    kpis = e.daily_kpis(stage_listens(Star(spark, folder).listens, keep_revenue=True)).cache()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = f"{database}.daily_kpis"
    replace_partitions(spark, kpis, table, ["listen_date"])
    stored = spark.table(table).join(checked_broadcast(kpis.select("listen_date")), "listen_date", "left_semi")
    return stored.select(*kpis.columns)


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per active user."""
    return e.user_profiles(stage_listens(Star(spark, folder).listens, keep_revenue=True))


def track_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Streams, listeners and replays per listener per track."""
    return e.track_reach(stage_listens(Star(spark, folder).listens))


def weekday_hour_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Streams and skip rate by day of week and hour."""
    star = Star(spark, folder)
    return e.weekday_hour_matrix(stage_listens(star.listens), star.calendar)


def monthly_top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten tracks of each 2024 month."""
    return e.monthly_top_tracks(stage_listens(Star(spark, folder).listens), 10)


def frontline_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """New-release share of streams per 2024 month."""
    star = Star(spark, folder)
    return e.frontline_share_by_month(stage_listens(star.listens), star.tracks)


def completion_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Events per source and completion decile."""
    star = Star(spark, folder)
    return e.completion_histogram(stage_listens(star.listens), star.tracks)


def genre_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Each genre's share of streams per month."""
    star = Star(spark, folder)
    return e.genre_seasonality(stage_listens(star.listens), star.tracks)
