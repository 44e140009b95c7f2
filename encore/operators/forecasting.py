"""Forecasts of daily streams and monthly revenue beyond the observed data.

Both start from one aggregation pass over the events (a row per day or per
month), so the fitting works on a few hundred rows whatever the event volume.

Daily streams: a multiplicative seasonal model (month level, year-over-year
growth, weekday index); see `streams_forecast`.

Monthly revenue: a least-squares linear trend of monthly revenue and of
monthly active users, both fitted with Spark aggregates (slope = covariance /
variance); revenue per thousand users is the ratio of the two forecasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.questions import daily_counts


def daily_history(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Events per calendar day, 0 for calendar days without events."""
    days = calendar.select(F.col("time_key").alias("day"))
    return days.join(daily_counts(staged), F.col("day") == F.col("listen_date"), "left").select(
        "day", F.coalesce(F.col("streams"), F.lit(0)).cast("double").alias("streams")
    )


def streams_forecast(staged: DataFrame, calendar: DataFrame, horizon_months: int = 3) -> DataFrame:
    """Forecast streams for each day of the `horizon_months` months after the calendar.

    forecast(day) = level(month) x growth x weekday_index(weekday), where
    level is the mean daily volume of that calendar month in the latest year
    that has it (the overall mean day when none does), growth is the mean
    year-over-year ratio of months present in two consecutive years (1 with
    less history), and weekday_index is the weekday's mean day over the
    overall mean day.
    """
    # one row per calendar day: computed once from the events, then reused by
    # every statistic below
    history = (
        daily_history(staged, calendar)
        .select("day", "streams", F.year("day").alias("year"), F.month("day").alias("month"),
                F.weekday("day").alias("dow"))
        .cache()
    )
    mean_day = history.agg(F.avg("streams")).first()[0]
    month_means = history.groupBy("year", "month").agg(F.avg("streams").alias("level"))
    latest = Window.partitionBy("month").orderBy(F.col("year").desc())
    month_level = month_means.withColumn("_r", F.row_number().over(latest)).where("_r = 1").select("month", "level")
    prev = month_means.select(
        (F.col("year") + 1).alias("year"), "month", F.col("level").alias("prev_level")
    )
    yoy = month_means.join(prev, ["year", "month"]).agg(F.avg(F.try_divide(F.col("level"), F.col("prev_level"))))
    growth = F.lit(yoy.first()[0] or 1.0)
    weekday_index = history.groupBy("dow").agg((F.avg("streams") / mean_day).alias("weekday_index"))
    first_day = F.date_add(F.max("day"), 1)
    future = history.agg(
        F.explode(F.sequence(first_day, F.date_sub(F.add_months(first_day, horizon_months), 1))).alias("forecast_date")
    ).select("forecast_date", F.month("forecast_date").alias("month"), F.weekday("forecast_date").alias("dow"))
    month_level = month_level.cache()
    weekday_index = weekday_index.cache()
    level = F.when(F.col("level").isNotNull(), F.col("level") * growth).otherwise(F.lit(mean_day))
    # the statistics are a handful of rows held on the executors; the small
    # fitted numbers come to the driver as plain values
    # month_level has at most 12 rows and weekday_index 7, so both broadcasts are bounded
    return (
        future.join(F.broadcast(month_level), "month", "left")
        .join(F.broadcast(weekday_index), "dow", "left")
        .select(
            "forecast_date",
            (level * F.coalesce(F.col("weekday_index"), F.lit(1.0))).alias("streams_forecast"),
        )
        .orderBy("forecast_date")
    )


def _linear_fit(series: DataFrame, x: str, y: str, weight: str):
    """(slope, intercept) of the weighted least-squares line through `series`."""
    w, wx, wy = F.sum(weight), F.sum(F.col(weight) * F.col(x)), F.sum(F.col(weight) * F.col(y))
    wxx, wxy = F.sum(F.col(weight) * F.col(x) * F.col(x)), F.sum(F.col(weight) * F.col(x) * F.col(y))
    stats = series.agg(w.alias("w"), wx.alias("wx"), wy.alias("wy"), wxx.alias("wxx"), wxy.alias("wxy"))
    spread = F.col("w") * F.col("wxx") - F.col("wx") * F.col("wx")
    slope = F.coalesce(F.try_divide(F.col("w") * F.col("wxy") - F.col("wx") * F.col("wy"), spread), F.lit(0.0))
    return stats.select(slope.alias("slope"), ((F.col("wy") - slope * F.col("wx")) / F.col("w")).alias("intercept"))


def revenue_forecast(staged_with_revenue: DataFrame, horizon_months: int = 3) -> DataFrame:
    """Monthly revenue, active users and revenue per thousand users for the next months.

    Revenue is fitted per observed day and each month weighs as much as it has
    observed days, so a month that is only begun counts for what it shows.
    The forecast starts after the latest month observed on at least half its days.
    """
    monthly = (
        staged_with_revenue.where(F.col("listen_date").isNotNull())
        .groupBy("listen_date", "user_id")
        .agg(F.coalesce(F.sum("revenue_cents"), F.lit(0)).alias("cents"))
        .groupBy(F.trunc("listen_date", "month").alias("month_start"))
        .agg(
            F.sum("cents").cast("double").alias("revenue"),
            F.count_distinct("user_id").cast("double").alias("users"),
            F.size(F.collect_set("listen_date")).cast("double").alias("days"),
        )
    )
    # one row per month, so the series itself is small: it comes to the driver once
    rows = monthly.collect()
    spark = staged_with_revenue.sparkSession
    columns = "month_start date, revenue double, users double, days double"
    series = spark.createDataFrame([tuple(r) for r in rows], columns).coalesce(1)
    span = series.agg(
        F.min("month_start").alias("first"),
        F.max(F.when(F.col("days") * 2 >= F.dayofmonth(F.last_day("month_start")), F.col("month_start"))).alias("full"),
        F.max("month_start").alias("last"),
    ).first()
    first, last = F.lit(span["first"]).cast("date"), F.lit(span["full"] or span["last"]).cast("date")
    indexed = series.select(
        F.months_between("month_start", first).alias("t"), "users", "days", (F.col("revenue") / F.col("days")).alias("daily")
    )
    rev, users = (_linear_fit(indexed, "t", y, "days").first() for y in ("daily", "users"))
    future = spark.range(1, horizon_months + 1).select(F.add_months(last, F.col("id").cast("int")).alias("month_start"))
    t = F.months_between("month_start", first)

    def line(fit):
        return F.greatest(F.lit(fit["intercept"]) + F.lit(fit["slope"]) * t, F.lit(0.0))

    return (
        future.where(F.col("month_start").isNotNull())
        .select(
            "month_start",
            (line(rev) * F.dayofmonth(F.last_day("month_start"))).alias("revenue_cents_forecast"),
            line(users).alias("active_users_forecast"),
        )
        .withColumn("rpm_forecast", F.try_divide("revenue_cents_forecast", "active_users_forecast") * 1000.0)
        .orderBy("month_start")
    )
