"""Small hand-built frames for edge-case tests."""

from __future__ import annotations

import datetime as dt

LISTEN_SCHEMA = (
    "user_id bigint, track_id bigint, platform_id bigint, listen_date date, listen_hour bigint, "
    "stream_source string, listen_duration_sec bigint, is_skipped boolean, is_liked boolean, "
    "is_subscriber boolean, revenue_cents bigint"
)
TRACK_SCHEMA = (
    "track_id bigint, track_title string, artist_id bigint, main_genre string, "
    "total_duration_sec bigint, is_frontline boolean"
)

D = dt.date(2024, 3, 4)


def listen(track, source, seconds, skipped, liked, user=1, date=D, hour=10, platform=1, sub=False, cents=0):
    return (user, track, platform, date, hour, source, seconds, skipped, liked, sub, cents)


def enrichment_case(spark):
    """Three catalog tracks and eleven events covering the enrichment edge cases."""
    tracks = spark.createDataFrame(
        [
            (1, "One", 1, "Pop", 200, True),
            (2, "Two", 1, "Rock", 100, False),
            (3, "Three", 2, "Pop", 0, None),
        ],
        TRACK_SCHEMA,
    )
    listens = spark.createDataFrame(
        [
            listen(1, "Algorithmic", 150, False, True),  # ordinary
            listen(1, "Algorithmic", 100, False, False),  # exactly half
            listen(1, "Algorithmic", 10, True, False),  # skip
            listen(2, "Editorial", 150, False, True),  # longer than the track
            listen(3, "Radio", 50, False, False),  # zero-length track
            listen(99, "Radio", 50, False, False),  # unknown track
            listen(99, "Radio", 10, True, False),  # unknown track, skipped
            listen(1, "Search", 150, None, False),  # NULL flag, long play
            listen(1, "Search", 20, None, False),  # NULL flag, short play
            listen(1, "Editorial", -1, False, False),  # negative duration
            listen(1, "Editorial", None, False, False),  # NULL duration
        ],
        LISTEN_SCHEMA,
    )
    return listens, tracks
