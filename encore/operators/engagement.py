"""Per-entity engagement tables: platforms, artists, days, users, tracks,
weekday-by-hour, monthly charts, monthly new-release share and completion
distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.rates import completion_ratio, half_up_ratio, in_year, rate_pct
from encore.operators.joins import join_dimension, skew_split_join


def platform_kpis(staged_with_revenue: DataFrame, platforms: DataFrame) -> DataFrame:
    """Streams, active users, skip and like rates and revenue per platform.

    Revenue is the sum of known revenues (NULL when a platform has none).
    Platform ids are unique in their dimension, so events are aggregated per
    platform_id first and the inner join only attaches the service name.
    """
    per_platform = staged_with_revenue.where(F.col("platform_id").isNotNull()).groupBy("platform_id").agg(
        F.count(F.lit(1)).alias("streams"),
        F.count_distinct("user_id").alias("active_users"),
        rate_pct("is_skipped", 1).alias("skip_rate_pct"),
        rate_pct("is_liked", 2).alias("like_rate_pct"),
        F.sum("revenue_cents").cast("bigint").alias("revenue_cents"),
    )
    names = platforms.select(F.col("platform_id").cast("bigint").alias("platform_id"), "service_name")
    return join_dimension(per_platform, names, "platform_id").select(
        "platform_id",
        "service_name",
        "streams",
        "active_users",
        "skip_rate_pct",
        "like_rate_pct",
        "revenue_cents",
    )


def artist_engagement(staged: DataFrame, tracks: DataFrame) -> DataFrame:
    """Tracks played, streams, listeners, skip and like rates per artist.

    Events are summed per (track, user) before the catalog join; repeated
    catalog rows multiply the sums as the row-level join would.
    """
    per_pair = (
        staged.where(F.col("track_id").isNotNull())
        .groupBy("track_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("streams"),
            F.count_if("is_skipped").alias("skipped"),
            F.count("is_skipped").alias("skip_known"),
            F.count_if("is_liked").alias("liked"),
            F.count("is_liked").alias("like_known"),
        )
    )
    # a hot track keeps one row per listener here, so split hot tracks off
    # when the catalog is too large to broadcast
    joined = skew_split_join(per_pair, tracks.select("track_id", "artist_id"), "track_id", "inner")
    return joined.groupBy("artist_id").agg(
        F.size(F.collect_set("track_id")).cast("bigint").alias("tracks_played"),  # an artist's tracks are few
        F.sum("streams").cast("bigint").alias("streams"),
        F.count_distinct("user_id").alias("listeners"),
        half_up_ratio(F.sum("skipped"), F.sum("skip_known"), 100, 1).alias("skip_rate_pct"),
        half_up_ratio(F.sum("liked"), F.sum("like_known"), 100, 2).alias("like_rate_pct"),
    )


def daily_kpis(staged_with_revenue: DataFrame) -> DataFrame:
    """Streams, active users, skip and like rates and revenue per event date."""
    return (
        staged_with_revenue.where(F.col("listen_date").isNotNull())
        .groupBy("listen_date")
        .agg(
            F.count(F.lit(1)).alias("streams"),
            F.count_distinct("user_id").alias("active_users"),
            rate_pct("is_skipped", 1).alias("skip_rate_pct"),
            rate_pct("is_liked", 2).alias("like_rate_pct"),
            F.coalesce(F.sum("revenue_cents"), F.lit(0)).cast("bigint").alias("revenue_cents"),
        )
    )


def user_profiles(staged_with_revenue: DataFrame) -> DataFrame:
    """One profile per active user: volume, breadth, skips, likes, span, plan, revenue."""
    return (
        staged_with_revenue.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("streams"),
            F.count_distinct("track_id").alias("distinct_tracks"),
            rate_pct("is_skipped", 1).alias("skip_rate_pct"),
            F.count_if("is_liked").alias("likes"),
            F.min("listen_date").alias("first_date"),
            F.max("listen_date").alias("last_date"),
            F.size(F.collect_set("listen_date")).cast("bigint").alias("active_days"),
            (F.count_if("is_subscriber") > 0).alias("is_premium"),
            F.coalesce(F.sum("revenue_cents"), F.lit(0)).cast("bigint").alias("revenue_cents"),
        )
    )


def track_reach(staged: DataFrame) -> DataFrame:
    """Streams, distinct listeners and streams per listener per track."""
    return (
        staged.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("streams"), F.count_distinct("user_id").alias("listeners"))
        .select(
            "track_id",
            "streams",
            "listeners",
            F.try_divide(F.col("streams").cast("double"), F.col("listeners").cast("double")).alias(
                "streams_per_listener"
            ),
        )
    )


def weekday_hour_matrix(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Streams and skip rate by day of week and hour (hours as they are).

    Events are counted per (date, hour) before the calendar join.
    """
    per_slot = (
        staged.where(F.col("listen_date").isNotNull())
        .groupBy("listen_date", "listen_hour")
        .agg(
            F.count(F.lit(1)).alias("streams"),
            F.count_if("is_skipped").alias("skipped"),
            F.count("is_skipped").alias("skip_known"),
        )
    )
    days = calendar.select("time_key", "day_of_week")
    joined = join_dimension(per_slot, days, F.col("listen_date") == F.col("time_key"))
    return joined.groupBy("day_of_week", "listen_hour").agg(
        F.sum("streams").cast("bigint").alias("streams"),
        half_up_ratio(F.sum("skipped"), F.sum("skip_known"), 100, 1).alias("skip_rate_pct"),
    )


def monthly_top_tracks(staged: DataFrame, k: int = 10) -> DataFrame:
    """The k most-streamed tracks of each 2024 month, ties by track_id.

    The rank filter lets Spark keep only the top k rows per month in each
    task before the shuffle on month, so no task sorts a month's full list.
    """
    counts = (
        staged.where(F.col("track_id").isNotNull() & in_year("listen_date", 2024))
        .groupBy(F.month("listen_date").cast("bigint").alias("month"), "track_id")
        .agg(F.count(F.lit(1)).alias("streams"))
    )
    order = Window.partitionBy("month").orderBy(F.col("streams").desc(), F.col("track_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "month", F.col("rank").cast("bigint").alias("rank"), "track_id", "streams"
    )


def frontline_share_by_month(staged: DataFrame, tracks: DataFrame) -> DataFrame:
    """New-release and catalog streams per 2024 month, with the new-release share."""
    per_month_track = (
        staged.where(F.col("track_id").isNotNull() & in_year("listen_date", 2024))
        .groupBy(F.month("listen_date").cast("bigint").alias("month"), "track_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = join_dimension(per_month_track, tracks.select("track_id", "is_frontline"), "track_id")
    per_month = joined.groupBy("month").agg(
        F.sum(F.when(F.col("is_frontline"), F.col("n")).otherwise(0)).cast("bigint").alias("frontline_streams"),
        F.sum(F.when(F.col("is_frontline"), 0).otherwise(F.col("n"))).cast("bigint").alias("catalog_streams"),
    )
    return per_month.select(
        "month",
        "frontline_streams",
        "catalog_streams",
        half_up_ratio(
            F.col("frontline_streams"), F.col("frontline_streams") + F.col("catalog_streams"), 100, 1
        ).alias("frontline_share_pct"),
    ).orderBy("month")


def completion_histogram(staged: DataFrame, tracks: DataFrame) -> DataFrame:
    """Events per (source, completion decile); a full listen is bucket 1.0.

    Events are counted per source, track and seconds before the catalog join.
    """
    counted = staged.groupBy("stream_source", "track_id", "listen_duration_sec").agg(F.count(F.lit(1)).alias("n"))
    lengths = tracks.select("track_id", F.col("total_duration_sec").alias("_len"))
    r = completion_ratio("listen_duration_sec", "_len")
    bucket = F.when(r >= 1.0, F.lit(1.0)).otherwise(F.floor(r * 10) / 10.0)
    return (
        join_dimension(counted, lengths, "track_id", "left")
        .groupBy("stream_source", bucket.alias("bucket"))
        .agg(F.sum("n").alias("streams"))
    )


__all__ = [
    "platform_kpis",
    "artist_engagement",
    "daily_kpis",
    "user_profiles",
    "track_reach",
    "weekday_hour_matrix",
    "monthly_top_tracks",
    "frontline_share_by_month",
    "completion_histogram",
    "genre_seasonality",
]


def genre_seasonality(staged: DataFrame, tracks: DataFrame) -> DataFrame:
    """Each genre's streams and share of the month's streams, for every month.

    Events are counted per (month, track) before the catalog join; shares are
    of all joined events of the month, 1 dp.
    """
    per_month_track = (
        staged.where(F.col("track_id").isNotNull() & F.col("listen_date").isNotNull())
        .groupBy(F.trunc("listen_date", "month").alias("month_start"), "track_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = join_dimension(per_month_track, tracks.select("track_id", "main_genre"), "track_id")
    per_genre = joined.groupBy("month_start", "main_genre").agg(F.sum("n").cast("bigint").alias("streams"))
    month_total = F.sum("streams").over(Window.partitionBy("month_start"))
    return per_genre.select(
        "month_start", "main_genre", "streams", half_up_ratio(F.col("streams"), month_total, 100, 1).alias("share_pct")
    )
