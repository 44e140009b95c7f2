"""Jobs for the chart datasets, the discovery mart and the dataset summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import charts as c
from encore.operators.marts import discovery_mart_from_staged, weekly_discovery_mart
from encore.operators.staging import stage_listens
from encore.sources.warehouse import save_table
from encore.tables import Star


def skip_rate_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded skip rate per source over raw events, flagged at 25 percent."""
    return c.skip_rate_by_source(Star(spark, folder).listens)


def monthly_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Raw events per month number."""
    return c.monthly_streams(Star(spark, folder).listens)


def track_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Raw events per month number of track 50."""
    return c.track_monthly_trend(Star(spark, folder).listens, 50)


def frontline_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of raw events on new releases against the catalog."""
    star = Star(spark, folder)
    return c.frontline_share(star.listens, star.tracks)


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Event count, skip rate and algorithmic skip rate over raw events."""
    return c.dataset_summary(Star(spark, folder).listens)


def discovery_mart(spark: SparkSession, folder: str, database: str = "listening_marts") -> DataFrame:
    """Rebuild the stored mart of per-source KPIs over the enriched event fact; return it."""
    star = Star(spark, folder)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    save_table(spark, discovery_mart_from_staged(stage_listens(star.listens), star.tracks), f"{database}.discovery_mart")
    return spark.table(f"{database}.discovery_mart").orderBy(F.desc_nulls_last("skip_rate_pct"), F.asc_nulls_last("stream_source"))


def discovery_mart_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Per-source KPIs for each week of dated events."""
    star = Star(spark, folder)
    return weekly_discovery_mart(stage_listens(star.listens), star.tracks)
