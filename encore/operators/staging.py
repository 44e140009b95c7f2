"""Staging and enrichment models of the event fact and the catalog.

stage_listens -> clean typed events; stage_tracks -> catalog projection;
enrich_listens -> events with the share of the track heard and an engaged flag;
build_calendar -> one row per day of a year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.rates import completion_ratio, engaged_flag
from encore.operators.joins import BROADCAST_MAX_ROWS, skew_split_join
from encore.tables import EVENT_COLUMNS, TRACK_COLUMNS

_EVENT_TYPES = {
    "user_id": "bigint",
    "track_id": "bigint",
    "platform_id": "bigint",
    "listen_date": "date",
    "listen_hour": "bigint",
    "stream_source": "string",
    "listen_duration_sec": "bigint",
    "is_skipped": "boolean",
    "is_liked": "boolean",
    "is_subscriber": "boolean",
}

_TRACK_TYPES = {
    "track_id": "bigint",
    "track_title": "string",
    "artist_id": "bigint",
    "main_genre": "string",
    "total_duration_sec": "bigint",
    "is_frontline": "boolean",
}


def stage_listens(listens: DataFrame, keep_revenue: bool = False) -> DataFrame:
    """Keep events with a known, non-negative listening time.

    The filter also drops NULL durations.  Nothing else is removed: repeated
    rows are valid repeated events, and odd keys, hours and sources are left
    for the quality checks.  Output: the ten event columns, typed, and
    `revenue_cents` as an eleventh when `keep_revenue` is set.
    """
    columns = [F.col(c).cast(t).alias(c) for c, t in _EVENT_TYPES.items()]
    if keep_revenue:
        columns.append(F.col("revenue_cents").cast("bigint").alias("revenue_cents"))
    return listens.where(F.col("listen_duration_sec") >= 0).select(*columns)


def stage_tracks(tracks: DataFrame) -> DataFrame:
    """Project the six catalog columns; no filter and no deduplication."""
    return tracks.select(*[F.col(c).cast(t).alias(c) for c, t in _TRACK_TYPES.items()])


def enrich_listens(
    staged: DataFrame,
    tracks: DataFrame,
    carry: Sequence[str] = (),
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Staged events with `completion_ratio` and `is_engaged_stream`.

    A left join to every catalog row: a track listed k times yields k rows and
    an unknown or NULL track keeps one row with a NULL ratio.  The catalog is
    broadcast only when a row count proves it small; otherwise the events of
    hot tracks are spread over many tasks (see `skew_split_join`).  Catalog columns named in `carry` are appended from
    the same join.
    """
    catalog = tracks.select(
        F.col("track_id").cast("bigint").alias("track_id"),
        F.col("total_duration_sec").cast("bigint").alias("_track_length"),
        *[F.col(c).alias(f"_carry_{c}") for c in carry],
    )
    joined = skew_split_join(staged, catalog, "track_id", how="left", max_rows=max_broadcast_rows)
    return joined.select(
        *EVENT_COLUMNS,
        completion_ratio("listen_duration_sec", "_track_length").alias("completion_ratio"),
        engaged_flag("is_skipped", "listen_duration_sec", "_track_length").alias(
            "is_engaged_stream"
        ),
        *[F.col(f"_carry_{c}").alias(c) for c in carry],
    )


def calendar_of(years: DataFrame) -> DataFrame:
    """One row per day of every year in `years` (year): time_key, year, month, day_of_week, is_weekend.

    Day names are full English names; Saturday and Sunday are the weekend.
    """
    january, december = (F.make_date("year", F.lit(month), F.lit(day)) for month, day in ((1, 1), (12, 31)))
    return years.select(F.explode(F.sequence(january, december)).alias("time_key")).select(
        "time_key",
        F.year("time_key").cast("bigint").alias("year"),
        F.month("time_key").cast("bigint").alias("month"),
        F.date_format("time_key", "EEEE").alias("day_of_week"),
        (F.weekday("time_key") >= 5).alias("is_weekend"),
    )


def build_calendar(spark: SparkSession, year: int) -> DataFrame:
    """The calendar of one year."""
    return calendar_of(spark.range(1).select(F.lit(year).alias("year")))


def event_calendar(events: DataFrame) -> DataFrame:
    """The calendar of every year that has an event, so that joins on the date lose none."""
    return calendar_of(events.where("listen_date IS NOT NULL").select(F.year("listen_date").alias("year")).distinct())


__all__ = ["stage_listens", "stage_tracks", "enrich_listens", "build_calendar", "event_calendar", "TRACK_COLUMNS"]
