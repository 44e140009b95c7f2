"""Jobs for the staging models and the enriched event fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import staging as st
from encore.tables import Star


def stage_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Events with a known, non-negative listening time; ten typed columns."""
    return st.stage_listens(Star(spark, folder).listens)


def stage_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog's six columns, every row kept."""
    return st.stage_tracks(Star(spark, folder).tracks)


def enrich_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Staged events with their completion ratio and engaged flag."""
    star = Star(spark, folder)
    return st.enrich_listens(st.stage_listens(star.listens), star.tracks)
