"""Streaming queries over arriving listening events.

Each query counts every batch on its own and appends the counts under the batch
id; readers add up the latest attempt of each batch.  A restart that replays the
last unfinished batch therefore never counts a row twice, nothing is deleted,
and no state grows with the listeners or tracks seen.  Events are counted per key
before they meet a dimension, so a hot track is one row in the join.
`run_to_end` processes what is available and stops, which is how the batch
jobs and the tests drive them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.operators.joins import checked_broadcast
from encore.operators.marts import MART_COLUMNS, mart_counters, mart_from_counters
from encore.operators.quality import row_level_checks
from encore.operators.staging import stage_listens
from encore.streaming.sources import append_batch, stored_batches


def run_to_end(query: StreamingQuery) -> None:
    """Wait until the query has processed all available input, then return."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _count_batches(
    events: DataFrame, count: Callable[[DataFrame], DataFrame], out: str, state_dir: str
) -> StreamingQuery:
    """Append `count(batch)` to the log `out` for every batch of `events`."""
    return (
        events.writeStream.foreachBatch(lambda batch, batch_id: append_batch(count(batch), batch_id, out))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


# Per-source KPI mart ---------------------------------------------------------

MART_COUNTERS = (
    "stream_source string, streams bigint, skipped bigint, skip_known bigint, engaged bigint, engaged_known bigint, "
    "completion_sum double, completion_known bigint, liked bigint, like_known bigint"
)


def discovery_mart_stream(events: DataFrame, tracks: DataFrame, state_dir: str) -> StreamingQuery:
    """Keep the mart's counters per source and batch under `<state_dir>/mart`."""
    return _count_batches(
        stage_listens(events), lambda batch: mart_counters(batch, tracks), f"{state_dir}/mart", state_dir
    )


def read_mart(spark: SparkSession, state_dir: str) -> DataFrame:
    """The mart over all events seen so far."""
    batches = stored_batches(spark, f"{state_dir}/mart", MART_COUNTERS)
    counters = batches.groupBy("stream_source").agg(
        *[F.sum(c).alias(c) for c in batches.columns if c != "stream_source"]
    )
    return mart_from_counters(counters).select(*MART_COLUMNS).orderBy(
        F.col("skip_rate_pct").desc_nulls_last(), F.col("stream_source").asc_nulls_last()
    )


# Daily streams and active users ---------------------------------------------


def daily_activity_stream(events: DataFrame, state_dir: str) -> StreamingQuery:
    """Streams per (day, user) and batch; every row counts, however late it arrives."""
    return _count_batches(
        stage_listens(events).where(F.col("listen_date").isNotNull()),
        lambda batch: batch.groupBy("listen_date", "user_id").agg(F.count(F.lit(1)).alias("streams")),
        f"{state_dir}/log",
        state_dir,
    )


def read_daily_activity(spark: SparkSession, state_dir: str) -> DataFrame:
    """Streams and active users per day over all events seen so far."""
    batches = stored_batches(spark, f"{state_dir}/log", "listen_date date, user_id bigint, streams bigint")
    per_pair = batches.groupBy("listen_date", "user_id").agg(F.sum("streams").alias("streams"))
    return per_pair.groupBy("listen_date").agg(
        F.sum("streams").cast("bigint").alias("streams"),
        F.count("user_id").alias("active_users"),
    )


# Row-level quality counters --------------------------------------------------

QUALITY_CHECKS = [
    "not_null_user_id",
    "not_null_track_id",
    "not_null_platform_id",
    "not_null_listen_date",
    "track_in_tracks",
    "platform_in_platforms",
    "hour_in_range",
    "duration_non_negative",
    "source_accepted",
]


def quality_counters(events: DataFrame, tracks: DataFrame, platforms: DataFrame) -> DataFrame:
    """One row: the events and how many of them violate each row-level check.

    The keys are looked up once per (track, platform), not once per event.
    """
    row_checks = dict(row_level_checks())
    per_key = events.groupBy("track_id", "platform_id").agg(
        F.count(F.lit(1)).alias("rows_seen"), *[F.count_if(check).alias(name) for name, check in row_checks.items()]
    )
    known = {
        "track_in_tracks": tracks.select("track_id").distinct().withColumn("track_in_tracks", F.lit(True)),
        "platform_in_platforms": platforms.select("platform_id").distinct().withColumn("platform_in_platforms", F.lit(True)),
    }
    for keys in known.values():
        per_key = per_key.join(checked_broadcast(keys), keys.columns[0], "left")
    counts = {name: F.sum(name) for name in ("rows_seen", *row_checks)}
    counts |= {name: F.sum(F.when(F.col(name).isNull(), F.col("rows_seen"))) for name in known}
    return per_key.agg(*[F.coalesce(counts[n], F.lit(0)).alias(n) for n in ("rows_seen", *QUALITY_CHECKS)])


def quality_counter_stream(
    events: DataFrame, tracks: DataFrame, platforms: DataFrame, state_dir: str
) -> StreamingQuery:
    """Violation counts of the gate's row-level checks, per batch."""
    return _count_batches(
        events, lambda batch: quality_counters(batch, tracks, platforms), f"{state_dir}/counters", state_dir
    )


def read_quality_counters(spark: SparkSession, state_dir: str) -> DataFrame:
    """Violations of each check over all events seen so far."""
    names = ["rows_seen", *QUALITY_CHECKS]
    batches = stored_batches(spark, f"{state_dir}/counters", ", ".join(f"{n} bigint" for n in names))
    wide = batches.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    rows = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("violations")) for n in QUALITY_CHECKS])
    return wide.select(F.inline(rows), "rows_seen")


# Breakout watch --------------------------------------------------------------


def breakout_stream(events: DataFrame, calendar: DataFrame, state_dir: str) -> StreamingQuery:
    """Event counts per (track, calendar month) and batch."""
    days = calendar.select("time_key", F.col("month").cast("bigint").alias("month"))

    def count(batch: DataFrame) -> DataFrame:
        per_day = batch.groupBy("track_id", "listen_date").agg(F.count(F.lit(1)).alias("streams"))
        dated = per_day.join(checked_broadcast(days), F.col("listen_date") == F.col("time_key"))
        return dated.groupBy("track_id", "month").agg(F.sum("streams").alias("streams"))

    return _count_batches(
        stage_listens(events).where(F.col("track_id").isNotNull()), count, f"{state_dir}/log", state_dir
    )


def read_breakouts(spark: SparkSession, state_dir: str, threshold: int = 3) -> DataFrame:
    """Track-months at `threshold` times the track's mean month, no limit."""
    batches = stored_batches(spark, f"{state_dir}/log", "track_id bigint, month bigint, streams bigint")
    counts = batches.groupBy("track_id", "month").agg(F.sum("streams").alias("streams"))
    per_track = Window.partitionBy("track_id")
    n = F.count(F.lit(1)).over(per_track)
    total = F.sum("streams").over(per_track)
    scored = counts.select("track_id", "month", "streams", n.alias("n"), total.alias("total"))
    return scored.where(F.col("streams") * F.col("n") >= F.col("total") * threshold).select(
        "track_id",
        "month",
        F.col("streams").cast("bigint").alias("streams"),
        (F.col("streams") / (F.col("total") / F.col("n"))).alias("spike_ratio"),
    )


__all__ = [
    "run_to_end",
    "discovery_mart_stream",
    "read_mart",
    "daily_activity_stream",
    "read_daily_activity",
    "quality_counter_stream",
    "read_quality_counters",
    "breakout_stream",
    "read_breakouts",
]
