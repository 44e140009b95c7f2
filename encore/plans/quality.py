"""Jobs for the data-quality checks and the raw-event gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import quality as qc
from encore.operators.marts import discovery_mart_from_staged
from encore.operators.staging import stage_listens
from encore.tables import Star


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Presence of the ten event columns in the raw table."""
    return qc.check_columns(spark, Star(spark, folder).listens)


def check_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of the raw event table."""
    return qc.check_non_empty(Star(spark, folder).listens)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL rows per required event key."""
    return qc.check_not_null(Star(spark, folder).listens)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose track or platform is NULL or unknown."""
    star = Star(spark, folder)
    return qc.check_foreign_keys(star.listens, star.tracks, star.platforms)


def check_hour_range(spark: SparkSession, folder: str) -> DataFrame:
    """Events with a NULL or out-of-range hour."""
    return qc.check_hour_range(Star(spark, folder).listens)


def check_non_negative_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Events with a NULL or negative listening time."""
    return qc.check_non_negative_duration(Star(spark, folder).listens)


def check_accepted_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Source values outside the accepted four, with row counts."""
    return qc.check_accepted_sources(Star(spark, folder).listens)


def check_unique_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Key uniqueness of the per-source KPI mart."""
    star = Star(spark, folder)
    return qc.check_unique_mart(discovery_mart_from_staged(stage_listens(star.listens), star.tracks))


def check_skip_rate_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Plausibility of the overall skip rate."""
    return qc.check_skip_rate_bounds(Star(spark, folder).listens)


def check_source_ordering(spark: SparkSession, folder: str) -> DataFrame:
    """Algorithmic events must be skipped more often than editorial ones."""
    return qc.check_source_ordering(Star(spark, folder).listens)


def check_calendar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Event dates missing from the calendar."""
    star = Star(spark, folder)
    return qc.check_calendar_coverage(star.listens, star.calendar)


def check_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated, conflicting and NULL keys of the four dimensions."""
    star = Star(spark, folder)
    return qc.check_dimension_keys(star.tracks, star.platforms, star.calendar, star.listeners)


def validate_raw_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Report of every gate check over the raw event table."""
    star = Star(spark, folder)
    return qc.raw_listens_gate(spark, star.listens, star.tracks, star.platforms)


def require_valid_listens(spark: SparkSession, folder: str) -> DataFrame:
    """`validate_raw_listens` for schedulers: raises an error that names the failed checks."""
    report = validate_raw_listens(spark, folder)
    qc.enforce_gate(report)
    return report
