"""The seven product questions over staged listening events.

Each takes staged events (see `stage_listens`) and, where needed, a
dimension.  Questions that attach catalog attributes first aggregate the events
per track, so the join sees one row per track rather than one per event; a
track listed k times in the catalog still counts its events k times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.rates import half_up_ratio, rate_pct, round_mean
from encore.operators.joins import checked_broadcast, join_dimension


def per_track_counts(staged: DataFrame) -> DataFrame:
    """Additive per-track counters: streams, skip counts and listened seconds."""
    return (
        staged.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(
            F.count(F.lit(1)).alias("streams"),
            F.count_if("is_skipped").alias("skipped"),
            F.count("is_skipped").alias("skip_known"),
            F.sum("listen_duration_sec").alias("listened_sec"),
        )
    )


def discovery_efficiency(staged: DataFrame) -> DataFrame:
    """Skip rate (1 dp) and like rate (2 dp) per discovery source.

    Sources are compared exactly; NULL is a source of its own.  Highest skip
    rate first.
    """
    return (
        staged.groupBy("stream_source")
        .agg(
            F.count(F.lit(1)).alias("streams"),
            rate_pct("is_skipped", 1).alias("skip_rate_pct"),
            rate_pct("is_liked", 2).alias("like_rate_pct"),
        )
        .orderBy(F.col("skip_rate_pct").desc_nulls_last(), F.col("stream_source").asc_nulls_last())
    )


def genre_quality(staged: DataFrame, tracks: DataFrame) -> DataFrame:
    """Streams, skip rate and uncapped mean completion per genre.

    Completion is the mean of listened / track length over events whose track
    length is neither NULL nor 0, not capped at 1.  Per track the sum of those
    ratios is listened seconds / length, so events are aggregated per track
    before the catalog join.  Most streams first.
    """
    catalog = tracks.select("track_id", "main_genre", F.col("total_duration_sec").alias("len"))
    joined = join_dimension(per_track_counts(staged), catalog, "track_id", "inner")
    usable = F.col("len").isNotNull() & (F.col("len") != 0)
    return (
        joined.groupBy("main_genre")
        .agg(
            F.sum("streams").alias("streams"),
            F.sum("skipped").alias("skipped"),
            F.sum("skip_known").alias("skip_known"),
            F.sum(F.when(usable, F.col("listened_sec") / F.col("len"))).alias("ratio_sum"),
            F.sum(F.when(usable, F.col("streams"))).alias("ratio_rows"),
        )
        .select(
            "main_genre",
            F.col("streams").cast("bigint").alias("streams"),
            half_up_ratio(F.col("skipped"), F.col("skip_known"), 100, 1).alias("skip_rate_pct"),
            round_mean(F.try_divide(F.col("ratio_sum"), F.col("ratio_rows")) * 100.0, 1).alias(
                "avg_completion_pct"
            ),
        )
        .orderBy(F.col("streams").desc(), F.col("main_genre").asc_nulls_last())
    )


def frontline_vs_catalog(staged: DataFrame, tracks: DataFrame) -> DataFrame:
    """Streams, share and skip rate of new releases against the back catalog.

    A NULL release flag counts as catalog.  Shares are of all joined events.
    Most streams first.
    """
    catalog = tracks.select("track_id", "is_frontline")
    joined = join_dimension(per_track_counts(staged), catalog, "track_id", "inner")
    grouped = joined.groupBy(
        F.when(F.col("is_frontline"), F.lit("Frontline (new)")).otherwise(F.lit("Catalog")).alias(
            "release_type"
        )
    ).agg(
        F.sum("streams").alias("streams"),
        F.sum("skipped").alias("skipped"),
        F.sum("skip_known").alias("skip_known"),
    )
    total = F.sum("streams").over(Window.partitionBy())
    return grouped.select(
        "release_type",
        F.col("streams").cast("bigint").alias("streams"),
        half_up_ratio(F.col("streams"), total, 100, 1).alias("share_pct"),
        half_up_ratio(F.col("skipped"), F.col("skip_known"), 100, 1).alias("skip_rate_pct"),
    ).orderBy(F.col("streams").desc(), "release_type")


def daily_counts(staged: DataFrame) -> DataFrame:
    """Events per listen_date (NULL dates dropped)."""
    return (
        staged.where(F.col("listen_date").isNotNull())
        .groupBy("listen_date")
        .agg(F.count(F.lit(1)).alias("streams"))
    )


def seasonality(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekday, weekend and total events per calendar month number.

    Events join the calendar on their date, so NULL dates and dates outside
    the calendar drop out; years are merged.  Events are counted per day first,
    so the calendar join sees at most one row per day.
    """
    days = calendar.select("time_key", "month", "is_weekend")
    joined = join_dimension(daily_counts(staged), days, F.col("listen_date") == F.col("time_key"))
    return (
        joined.groupBy(F.col("month").cast("bigint").alias("month"))
        .agg(
            F.sum(F.when(~F.col("is_weekend"), F.col("streams")).otherwise(0)).alias("weekday_streams"),
            F.sum(F.when(F.col("is_weekend"), F.col("streams")).otherwise(0)).alias("weekend_streams"),
            F.sum("streams").alias("total_streams"),
        )
        .select(
            "month",
            F.col("weekday_streams").cast("bigint"),
            F.col("weekend_streams").cast("bigint"),
            F.col("total_streams").cast("bigint"),
        )
        .orderBy("month")
    )


def track_month_counts(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Events per (track_id, calendar month) for events dated in the calendar.

    The calendar has one row per day and is broadcast after its size check;
    the count is aggregated map-side, so a hot track costs one partial row per
    task before the shuffle.
    """
    days = calendar.select("time_key", F.col("month").cast("bigint").alias("month"))
    events = staged.where(F.col("track_id").isNotNull()).select("track_id", "listen_date")
    joined = events.join(checked_broadcast(days), F.col("listen_date") == F.col("time_key"))
    return joined.groupBy("track_id", "month").agg(F.count(F.lit(1)).alias("streams"))


def _top_breakouts(spikes: DataFrame, tracks: DataFrame, limit: int) -> DataFrame:
    titles = tracks.select("track_id", "track_title")
    joined = join_dimension(spikes, titles, "track_id", "inner")
    return (
        joined.select("track_id", "track_title", "month", "streams", "spike_ratio")
        .orderBy(
            F.col("spike_ratio").desc(),
            F.col("track_id").asc(),
            F.col("month").asc(),
            F.col("track_title").asc_nulls_last(),
        )
        .limit(limit)
    )


def viral_breakouts(
    staged: DataFrame,
    calendar: DataFrame,
    tracks: DataFrame,
    threshold: int = 3,
    limit: int = 20,
) -> DataFrame:
    """Track-months whose events reach `threshold` times the track's mean month.

    The mean is over the months in which the track has events, so it includes
    the spike itself.  The ratio count / mean equals count * months / total, so
    the filter and the 1-decimal rounding are done in exact integers.  The top
    `limit` rows by ratio, ties by track, month and title, are returned.
    """
    counts = track_month_counts(staged, calendar)
    per_track = Window.partitionBy("track_id")
    scaled = counts.select(
        "track_id",
        "month",
        "streams",
        (F.col("streams") * F.count(F.lit(1)).over(per_track)).alias("num"),
        F.sum("streams").over(per_track).alias("den"),
    )
    spikes = scaled.where(F.col("num") >= F.col("den") * threshold).select(
        "track_id",
        "month",
        "streams",
        half_up_ratio(F.col("num"), F.col("den"), 1, 1).alias("spike_ratio"),
    )
    return _top_breakouts(spikes, tracks, limit)


def circadian_profile(staged: DataFrame) -> DataFrame:
    """Events and skip rate per listen_hour value present, ascending.

    Out-of-range hours and NULL are kept as their own rows.
    """
    return (
        staged.groupBy("listen_hour")
        .agg(F.count(F.lit(1)).alias("streams"), rate_pct("is_skipped", 1).alias("skip_rate_pct"))
        .orderBy(F.col("listen_hour").asc_nulls_first())
    )


def subscriber_behaviour(staged: DataFrame) -> DataFrame:
    """Users, streams, streams per user and skip rate per event subscriber flag.

    The flag belongs to the event, so a user who converts counts in both groups.
    """
    return staged.groupBy("is_subscriber").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("streams"),
        half_up_ratio(F.count(F.lit(1)), F.count_distinct("user_id"), 1, 1).alias("streams_per_user"),
        rate_pct("is_skipped", 1).alias("skip_rate_pct"),
    )
