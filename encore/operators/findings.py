"""Measured versions of the published findings: rank shifts, seasonal index,
weekend lift, breakouts against the median month and peak hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.rates import half_up_ratio
from encore.operators.questions import _top_breakouts, daily_counts, track_month_counts


def genre_rank_shift(genre_rows: DataFrame) -> DataFrame:
    """Volume rank against completion rank per genre (from genre_quality rows).

    Ranks are 1 + the number of genres strictly ahead; genres with NULL
    completion share the last completion rank.  A positive shift means the
    genre rises when ranked by completion.
    """
    whole = Window.partitionBy()
    ranked = genre_rows.select(
        "main_genre",
        F.rank().over(whole.orderBy(F.col("streams").desc())).cast("bigint").alias("volume_rank"),
        F.rank()
        .over(whole.orderBy(F.col("avg_completion_pct").desc_nulls_last()))
        .cast("bigint")
        .alias("completion_rank"),
    )
    return ranked.withColumn("rank_shift", F.col("volume_rank") - F.col("completion_rank"))


def _monthly_calendar_counts(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar month: calendar days and joined events (0 when none)."""
    days = calendar.select("time_key", F.col("month").cast("bigint").alias("month"), "is_weekend")
    per_day = days.join(daily_counts(staged), F.col("time_key") == F.col("listen_date"), "left")
    return per_day.select("month", "is_weekend", F.coalesce(F.col("streams"), F.lit(0)).alias("streams"))


def seasonality_index(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each month's events per calendar day against the median month.

    The median of the twelve monthly figures is the mean of the 6th and 7th
    smallest; the index is NULL when that median is 0.
    """
    monthly = (
        _monthly_calendar_counts(staged, calendar)
        .groupBy("month")
        .agg(F.sum("streams").alias("streams"), F.count(F.lit(1)).alias("days"))
        .select("month", (F.col("streams") / F.col("days")).alias("streams_per_day"))
    )
    ordered = monthly.withColumn(
        "pos", F.row_number().over(Window.partitionBy().orderBy("streams_per_day", "month"))
    )
    n = F.count(F.lit(1)).over(Window.partitionBy())
    lower = F.max(F.when(F.col("pos") == F.floor((n + 1) / 2), F.col("streams_per_day"))).over(
        Window.partitionBy()
    )
    upper = F.max(F.when(F.col("pos") == F.floor(n / 2) + 1, F.col("streams_per_day"))).over(
        Window.partitionBy()
    )
    median = (lower + upper) / 2.0
    return ordered.select(
        "month",
        "streams_per_day",
        F.when(median != 0, F.col("streams_per_day") / median).alias("seasonal_index"),
    ).orderBy("month")


def weekend_lift(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean events per weekend day over mean per weekday; empty days count."""
    per_day = _monthly_calendar_counts(staged, calendar)
    sums = per_day.agg(
        F.sum(F.when(~F.col("is_weekend"), F.col("streams"))).alias("wd_rows"),
        F.count_if(~F.col("is_weekend")).alias("wd_days"),
        F.sum(F.when(F.col("is_weekend"), F.col("streams"))).alias("we_rows"),
        F.count_if(F.col("is_weekend")).alias("we_days"),
    )
    weekday = F.try_divide(F.col("wd_rows").cast("double"), F.col("wd_days").cast("double"))
    weekend = F.try_divide(F.col("we_rows").cast("double"), F.col("we_days").cast("double"))
    return sums.select(weekday.alias("weekday_per_day"), weekend.alias("weekend_per_day")).select(
        "weekday_per_day",
        "weekend_per_day",
        F.when(F.col("weekday_per_day") != 0, F.col("weekend_per_day") / F.col("weekday_per_day")).alias(
            "lift"
        ),
    )


def breakout_vs_median(
    staged: DataFrame,
    calendar: DataFrame,
    tracks: DataFrame,
    threshold: int = 3,
    limit: int = 20,
) -> DataFrame:
    """Breakouts against the track's median month instead of its mean.

    The median of the monthly counts (months with events) is exact: twice the
    median is an integer, so the ratio 2 * count / (2 * median) is filtered and
    rounded in integers.
    """
    counts = track_month_counts(staged, calendar)
    per_track = Window.partitionBy("track_id")
    twice_median = (F.median("streams").over(per_track) * 2).cast("bigint")
    scaled = counts.select("track_id", "month", "streams", twice_median.alias("den")).withColumn(
        "num", F.col("streams") * 2
    )
    spikes = scaled.where(F.col("num") >= F.col("den") * threshold).select(
        "track_id",
        "month",
        "streams",
        half_up_ratio(F.col("num"), F.col("den"), 1, 1).alias("spike_ratio"),
    )
    return _top_breakouts(spikes, tracks, limit)


def peak_hours(staged: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest hours (0-23); ties go to the earlier hour."""
    hourly = (
        staged.where(F.col("listen_hour").between(0, 23))
        .groupBy("listen_hour")
        .agg(F.count(F.lit(1)).alias("streams"))
    )
    ranked = hourly.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy().orderBy(F.col("streams").desc(), "listen_hour")).cast(
            "bigint"
        ),
    )
    return ranked.where(F.col("rank") <= k).select("rank", "listen_hour", "streams").orderBy("rank")


def daily_breakout_alerts(staged: DataFrame, min_streams: int = 100, times_usual: float = 3.0) -> DataFrame:
    """Days on which a track's last seven days reach `times_usual` its usual week.

    The usual week is a quarter of the 28 days before those seven.  Only days
    whose 28 days lie within the data can alert.  Events are counted per track
    and day first, so a hot track has one row per day to order.
    """
    daily = (
        staged.where("track_id IS NOT NULL AND listen_date IS NOT NULL")
        .groupBy("track_id", "listen_date")
        .agg(F.count(F.lit(1)).alias("streams"))
    )
    by_day = Window.partitionBy("track_id").orderBy(F.unix_date("listen_date"))
    earliest = daily.agg(F.min("listen_date")).scalar()
    return (
        daily.select(
            "track_id",
            F.col("listen_date").alias("alert_date"),
            F.sum("streams").over(by_day.rangeBetween(-6, 0)).alias("recent_streams"),
            (F.coalesce(F.sum("streams").over(by_day.rangeBetween(-34, -7)), F.lit(0)) / 4).alias("usual_streams"),
        )
        .where((F.col("recent_streams") >= min_streams) & (F.col("recent_streams") >= times_usual * F.col("usual_streams")))
        .where(F.col("alert_date") >= F.date_add(earliest, 34))
        .withColumn("spike_ratio", F.try_divide(F.col("recent_streams").cast("double"), F.col("usual_streams")))
    )
