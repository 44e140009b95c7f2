"""Jobs that run the streaming queries over a folder's events to the end and
return their final results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.streaming import jobs as s
from encore.streaming.sources import job_state_dir, read_event_stream, stream_input
from encore.tables import Star, table_path


def _events(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    path = table_path(folder, "listens")
    source_folder, pattern = stream_input(spark, path)
    return read_event_stream(spark, source_folder, pattern), path


def streaming_discovery_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The per-source mart, kept current by a stream over the events."""
    events, path = _events(spark, folder)
    state = job_state_dir(spark, "discovery_mart", path)
    s.run_to_end(s.discovery_mart_stream(events, Star(spark, folder).tracks, state))
    return s.read_mart(spark, state)


def streaming_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Daily streams and exact active users from a stream that accepts late rows."""
    events, path = _events(spark, folder)
    state = job_state_dir(spark, "daily_active_users", path)
    s.run_to_end(s.daily_activity_stream(events, state))
    return s.read_daily_activity(spark, state)


def streaming_quality_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Running violation counts of the row-level gate checks."""
    events, path = _events(spark, folder)
    star = Star(spark, folder)
    state = job_state_dir(spark, "quality_counters", path)
    s.run_to_end(s.quality_counter_stream(events, star.tracks, star.platforms, state))
    return s.read_quality_counters(spark, state)


def streaming_breakout_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Track-months at three times the track's mean month, from a stream."""
    events, path = _events(spark, folder)
    state = job_state_dir(spark, "breakout_watch", path)
    s.run_to_end(s.breakout_stream(events, Star(spark, folder).calendar, state))
    return s.read_breakouts(spark, state)
