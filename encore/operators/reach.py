"""Active users and revenue at any grain, and under every setting of the report's slicers.

Distinct users of several days or platforms can't be added up.  `reach_bitmaps`
therefore keeps, beside the sums, one bit per user; these bitmaps merge exactly,
so that any grain is read from them without the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.joins import checked_broadcast, skew_split_join


def revenue_per_thousand(revenue: Column, users: Column) -> Column:
    """Revenue per thousand users, unrounded; NULL without users."""
    return F.try_divide(revenue.cast("double"), users.cast("double")) * 1000.0


def reach_bitmaps(staged: DataFrame, dims=("platform_id",)) -> DataFrame:
    """(listen_date, *dims, bucket, users, streams, revenue_cents): the users of every day as bitmaps.

    A bucket covers 32,768 successive user ids in 4 KB, so the table is small
    where ids are numbered as listeners sign up.  Events without a user count
    as streams and revenue, in a bucket NULL.
    """
    return staged.groupBy("listen_date", *dims, F.bitmap_bucket_number("user_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users"),
        F.count(F.lit(1)).alias("streams"),
        F.coalesce(F.sum("revenue_cents"), F.lit(0)).cast("bigint").alias("revenue_cents"),
    )


def reach_by(bitmaps: DataFrame, *grain) -> DataFrame:
    """(*grain, streams, active_users, revenue_cents, rpm) from the stored bitmaps; no grain gives the total."""
    keyed = bitmaps.select(*grain, "bucket", "users", "streams", "revenue_cents")
    names = keyed.columns[: len(grain)]
    merged = keyed.groupBy(*names, "bucket").agg(
        F.when(F.col("bucket").isNotNull(), F.bitmap_count(F.bitmap_or_agg("users"))).alias("n_users"),
        F.sum("streams").alias("streams"),
        F.sum("revenue_cents").alias("revenue_cents"),
    )
    totals = merged.groupBy(*names).agg(
        F.coalesce(F.sum("streams"), F.lit(0)).alias("streams"),
        F.coalesce(F.sum("n_users"), F.lit(0)).alias("active_users"),
        F.coalesce(F.sum("revenue_cents"), F.lit(0)).alias("revenue_cents"),
    )
    return totals.withColumn("rpm", revenue_per_thousand(F.col("revenue_cents"), F.col("active_users")))


def reach_report(bitmaps: DataFrame) -> DataFrame:
    """Reach per day, per month, per platform and per month and platform.

    `grain` names the grouping; a column that isn't part of it is NULL.
    """
    month = F.trunc("listen_date", "month").alias("period_start")
    day = F.col("listen_date").alias("period_start")
    no_day, no_platform = F.lit(None).cast("date").alias("period_start"), F.lit(None).cast("bigint").alias("platform_id")
    grains = {
        "day": [day, no_platform],
        "month": [month, no_platform],
        "platform": [no_day, "platform_id"],
        "month and platform": [month, "platform_id"],
    }
    parts = [reach_by(bitmaps, F.lit(name).alias("grain"), *columns) for name, columns in grains.items()]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def slicer_measures(staged: DataFrame, listeners: DataFrame, tracks: DataFrame) -> DataFrame:
    """Streams, users and revenue for every setting of the month, country and genre slicers.

    by_month, by_country and by_genre tell which slicers are set; the others'
    columns are NULL.  A key that a dimension lists repeatedly has its smallest
    value.  All events of a user come together once.  There the user's first
    event of all, of each month, of each genre and of each month and genre are
    marked, so that distinct users of any setting are sums of marks.  Each user
    has one country, so users of several countries add up.
    """
    country = listeners.groupBy(F.col("user_id").alias("listener")).agg(F.min("country").alias("country"))
    genre = tracks.groupBy("track_id").agg(F.min("main_genre").alias("main_genre"))
    month, tag = "month_start", "main_genre"
    events = staged.select(
        # events without a user are spread over all tasks
        F.coalesce("user_id", F.xxhash64("track_id", "listen_date", "listen_hour", "listen_duration_sec")).alias("listener"),
        F.col("user_id").isNotNull().alias("known"),
        F.trunc("listen_date", "month").alias(month),
        "track_id",
        "revenue_cents",
    )
    by_user = skew_split_join(events, genre, "track_id", "left").drop("track_id").repartition("listener")
    user = ["listener", "known"]
    in_time = Window.partitionBy(*user).orderBy(month, tag)
    in_genre = Window.partitionBy(*user, tag).orderBy(month)
    marked = (
        by_user.withColumns({"nth": F.row_number().over(in_time), "last_month": F.lag(month).over(in_time)})
        .withColumns({"nth_of_genre": F.row_number().over(in_genre), "last_of_genre": F.lag(month).over(in_genre)})
        .select(
            *user, month, tag, "revenue_cents",
            (F.col("known") & (F.col("nth") == 1)).alias("first"),
            (F.col("known") & ((F.col("nth") == 1) | ~F.col(month).eqNullSafe(F.col("last_month")))).alias("first_of_month"),
            (F.col("known") & (F.col("nth_of_genre") == 1)).alias("first_of_genre"),
            (F.col("known") & ((F.col("nth_of_genre") == 1) | ~F.col(month).eqNullSafe(F.col("last_of_genre")))).alias("first_of_both"),
        )
    )
    marks = ["first", "first_of_month", "first_of_genre", "first_of_both"]
    finest = (
        marked.join(checked_broadcast(country), "listener", "left")
        .groupBy(month, F.when(F.col("known"), F.col("country")).alias("country"), tag)
        .agg(
            F.count(F.lit(1)).alias("streams"),
            F.coalesce(F.sum("revenue_cents"), F.lit(0)).alias("revenue_cents"),
            *[F.count_if(F.col(m)).alias(m) for m in marks],
        )
    )
    settings = finest.cube(month, "country", tag).agg(
        (F.grouping(month) == 0).alias("by_month"),
        (F.grouping("country") == 0).alias("by_country"),
        (F.grouping(tag) == 0).alias("by_genre"),
        *[F.sum(c).alias(c) for c in ["streams", "revenue_cents", *marks]],
    )
    users = (
        F.when(F.col("by_month") & F.col("by_genre"), F.col("first_of_both"))
        .when(F.col("by_month"), F.col("first_of_month"))
        .when(F.col("by_genre"), F.col("first_of_genre"))
        .otherwise(F.col("first"))
    )
    return settings.select(
        "by_month", "by_country", "by_genre", month, "country", tag, "streams", users.alias("active_users"), "revenue_cents"
    ).withColumn("rpm", revenue_per_thousand(F.col("revenue_cents"), F.col("active_users")))
