"""Listener lifecycle: churn, signup cohorts, conversions and monthly revenue
per thousand users by platform.

Month-to-month questions keep one 13-bit activity mask per user (bit m set
when the user listened in month m of 2024).  The masks are built with a
bitwise-OR aggregate, which Spark combines map-side, so a listener with a
huge share of events still costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.rates import half_up_ratio, in_year
from encore.operators.joins import join_dimension


def activity_masks(staged: DataFrame, year: int = 2024) -> DataFrame:
    """user_id -> bitmask of the months of `year` with at least one event."""
    return (
        staged.where(F.col("user_id").isNotNull() & in_year("listen_date", year))
        .groupBy("user_id")
        .agg(F.bit_or(F.expr("shiftleft(1, month(listen_date))")).alias("mask"))
    )


def _has_month(mask, month):
    return F.getbit(mask, month.cast("int")) == 1


def monthly_churn_rate(staged: DataFrame) -> DataFrame:
    """Share of each month's active users with no event in the next month (1-11).

    Users are reduced to activity masks, masks to user counts per distinct
    mask, and only those few rows are expanded to months.
    """
    per_mask = activity_masks(staged).groupBy("mask").agg(F.count(F.lit(1)).alias("users"))
    expanded = per_mask.select("mask", "users", F.explode(F.sequence(F.lit(1), F.lit(11))).alias("month"))
    active = expanded.where(_has_month(F.col("mask"), F.col("month")))
    churned = ~_has_month(F.col("mask"), F.col("month") + 1)
    return (
        active.groupBy(F.col("month").cast("bigint").alias("month"))
        .agg(
            F.sum("users").cast("bigint").alias("active_users"),
            F.sum(F.when(churned, F.col("users")).otherwise(0)).cast("bigint").alias("churned_users"),
        )
        .select(
            "month",
            "active_users",
            "churned_users",
            (F.col("churned_users") / F.col("active_users")).alias("churn_rate"),
        )
        .orderBy("month")
    )


def signup_cohorts(listeners: DataFrame, year: int = 2024) -> DataFrame:
    """user_id -> month of the earliest non-NULL signup date, when in `year`."""
    first = listeners.where(F.col("signup_date").isNotNull()).groupBy("user_id").agg(
        F.min("signup_date").alias("signup_date")
    )
    return first.where(in_year("signup_date", year)).select(
        "user_id", F.month("signup_date").cast("bigint").alias("cohort_month")
    )


def signup_cohort_retention(staged: DataFrame, listeners: DataFrame) -> DataFrame:
    """For each 2024 signup month c and k = 0..12-c: users active in month c + k.

    Cohort users and activity masks are joined once per user, then reduced to
    counts per (cohort, mask) before months are expanded, so the expansion
    works on at most 12 x 8192 rows.
    """
    cohorts = signup_cohorts(listeners)
    joined = cohorts.join(activity_masks(staged), "user_id", "left").select(
        "cohort_month", F.coalesce(F.col("mask"), F.lit(0)).alias("mask")
    )
    per_mask = joined.groupBy("cohort_month", "mask").agg(F.count(F.lit(1)).alias("users"))
    expanded = per_mask.select(
        "cohort_month",
        "mask",
        "users",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(12) - F.col("cohort_month"))).alias("months_since"),
    )
    active = _has_month(F.col("mask"), (F.col("cohort_month") + F.col("months_since")).cast("int"))
    counts = expanded.groupBy("cohort_month", "months_since").agg(
        F.sum("users").cast("bigint").alias("cohort_size"),
        F.sum(F.when(active, F.col("users")).otherwise(0)).cast("bigint").alias("retained_users"),
    )
    return counts.select(
        "cohort_month",
        F.col("months_since").cast("bigint"),
        "cohort_size",
        "retained_users",
        half_up_ratio(F.col("retained_users"), F.col("cohort_size"), 100, 1).alias("retention_pct"),
    ).orderBy("cohort_month", "months_since")


def subscription_conversions(staged: DataFrame) -> DataFrame:
    """Users whose first subscriber event falls on a later day than their first free event.

    Events are reduced to one row per (user, day) first, so the per-user window
    holds at most one row per calendar day.
    """
    per_day = (
        staged.where(F.col("user_id").isNotNull() & F.col("listen_date").isNotNull())
        .groupBy("user_id", "listen_date")
        .agg(
            F.bool_or(F.col("is_subscriber") == F.lit(False)).alias("free"),
            F.bool_or(F.col("is_subscriber")).alias("paid"),
        )
    )
    first_free = F.min(F.when(F.col("free"), F.col("listen_date"))).over(Window.partitionBy("user_id"))
    marked = per_day.withColumn("first_free_date", first_free)
    converted = marked.groupBy("user_id").agg(
        F.min("first_free_date").alias("first_free_date"),
        F.min(
            F.when(F.col("paid") & (F.col("listen_date") > F.col("first_free_date")), F.col("listen_date"))
        ).alias("conversion_date"),
    )
    return converted.where(F.col("conversion_date").isNotNull())


def rpm_by_month_platform(staged_with_revenue: DataFrame, platforms: DataFrame) -> DataFrame:
    """Revenue, active users and revenue per thousand users per (2024 month, platform)."""
    grouped = (
        staged_with_revenue.where(in_year("listen_date", 2024) & F.col("platform_id").isNotNull())
        .groupBy(F.month("listen_date").cast("bigint").alias("month"), "platform_id")
        .agg(
            F.coalesce(F.sum("revenue_cents"), F.lit(0)).cast("bigint").alias("revenue_cents"),
            F.count_distinct("user_id").alias("active_users"),
        )
    )
    known = platforms.select(F.col("platform_id").cast("bigint").alias("platform_id")).distinct()
    kept = join_dimension(grouped, known, "platform_id", "left_semi")
    return kept.select(
        "month",
        "platform_id",
        "revenue_cents",
        "active_users",
        (F.try_divide(F.col("revenue_cents").cast("double"), F.col("active_users").cast("double")) * 1000.0).alias(
            "rpm"
        ),
    )


def growth_accounting(staged: DataFrame) -> DataFrame:
    """Where each month's active listeners come from, and who left.

    New listeners have no earlier event; retained ones were active in the month
    before; resurrected ones were active earlier, but not in the month before;
    churned counts the listeners of the month before who have no event.
    new + retained + resurrected = active.  All months up to the last one with
    events are covered.  The per-user window holds one row per active month.
    """
    months = (
        staged.where(F.col("user_id").isNotNull() & F.col("listen_date").isNotNull())
        .select("user_id", F.trunc("listen_date", "month").alias("month_start"))
        .distinct()
    )
    by_user = Window.partitionBy("user_id").orderBy("month_start")
    month, before, after = F.col("month_start"), F.lag("month_start").over(by_user), F.lead("month_start").over(by_user)
    seen = months.select(month, before.alias("before"), after.alias("after"))
    retained = F.col("before") == F.add_months(month, -1)
    active = seen.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("before").isNull()).alias("new_users"),
        F.count_if(retained).alias("retained_users"),
        F.count_if(~retained).alias("resurrected_users"),
        F.count_if(~F.col("after").eqNullSafe(F.add_months(month, 1))).alias("gone"),
    )
    # who is gone after a month is churned in the next one
    rows = active.select("*", F.lit(0).cast("bigint").alias("churned_users")).drop("gone")
    churned = active.select(
        F.add_months(month, 1).alias("month_start"), *[F.lit(0).cast("bigint").alias(c) for c in rows.columns[1:-1]], "gone"
    )
    last = active.agg(F.max("month_start").alias("_last"))
    totals = rows.union(churned).groupBy("month_start").agg(*[F.sum(c).alias(c) for c in rows.columns[1:]])
    return (
        totals.crossJoin(F.broadcast(last))  # one row
        .where((month <= F.col("_last")) & (F.col("active_users") + F.col("churned_users") > 0))
        .drop("_last")
        .orderBy("month_start")
    )


def conversion_by_source(staged: DataFrame) -> DataFrame:
    """Share of free listeners who later subscribe, by the sources they used while free.

    A listener counts under every source of a free event (is_subscriber
    false) dated before their conversion day, or of any free event when they
    never convert; conversion is as in `subscription_conversions`.  Both sides
    are per-user aggregates, so the join never sees single events.
    """
    conversions = subscription_conversions(staged).select("user_id", "conversion_date")
    free_sources = (
        staged.where(
            F.col("user_id").isNotNull() & F.col("listen_date").isNotNull() & (F.col("is_subscriber") == F.lit(False))
        )
        .groupBy("user_id", "stream_source")
        .agg(F.min("listen_date").alias("first_free_on_source"))
    )
    joined = free_sources.join(conversions, "user_id", "left")
    attributed = joined.where(
        F.col("conversion_date").isNull() | (F.col("first_free_on_source") < F.col("conversion_date"))
    )
    per_source = attributed.groupBy("stream_source").agg(
        F.count(F.lit(1)).alias("free_users"),
        F.count("conversion_date").alias("converted_users"),
    )
    return per_source.select(
        "stream_source",
        "free_users",
        "converted_users",
        half_up_ratio(F.col("converted_users"), F.col("free_users"), 100, 1).alias("conversion_pct"),
    )


def revenue_bridge(staged_with_revenue: DataFrame) -> DataFrame:
    """Each month's revenue change by new, returned, staying and lost listeners.

    Revenue is summed per listener and month first.  Every such row counts in
    its own month and, as previous or lost revenue, in the month after it, so
    no month is joined with another.
    """
    per_month = (
        staged_with_revenue.where(F.col("user_id").isNotNull() & F.col("listen_date").isNotNull())
        .groupBy("user_id", F.trunc("listen_date", "month").alias("month"))
        .agg(F.coalesce(F.sum("revenue_cents"), F.lit(0)).alias("cents"))
    )
    in_order = Window.partitionBy("user_id").orderBy("month")
    last, following = F.lag("month").over(in_order), F.lead("month").over(in_order)
    next_month = F.add_months("month", 1)
    cents, none = F.col("cents"), F.lit(0).cast("bigint")
    stayed = F.add_months("last", 1) == F.col("month")

    def part(month, active, **amounts):
        names = ["revenue_cents", "previous_cents", "new_cents", "returned_cents", "retained_change_cents", "lost_cents"]
        return F.struct(
            month.alias("month_start"), F.lit(active).alias("active"), *[amounts.get(n, none).alias(n) for n in names]
        )

    parts = per_month.withColumns({"last": last, "next": following, "last_cents": F.lag("cents").over(in_order)}).select(
        F.inline(
            F.array(
                part(
                    F.col("month"),
                    True,
                    revenue_cents=cents,
                    new_cents=F.when(F.col("last").isNull(), cents).otherwise(none),
                    returned_cents=F.when(~stayed, cents).otherwise(none),
                    retained_change_cents=F.when(stayed, cents - F.col("last_cents")).otherwise(none),
                ),
                part(
                    next_month,
                    False,
                    previous_cents=cents,
                    lost_cents=F.when(F.col("next").eqNullSafe(next_month), none).otherwise(cents),
                ),
            )
        )
    )
    amounts = [c for c in parts.columns if c not in ("month_start", "active")]
    months = parts.groupBy("month_start").agg(F.max("active").alias("active"), *[F.sum(c).alias(c) for c in amounts])
    return months.where("active").select("month_start", *amounts)


def plan_history(staged_with_revenue: DataFrame) -> DataFrame:
    """Each listener's successive premium and free periods, from the plan seen on the days with events.

    A day is Premium if any of its events is a subscriber's.  A period lasts
    until the day before the next one; the last has no end.  Events are
    counted per day first, so a listener has at most one row per day to order.
    """
    known = staged_with_revenue.where("user_id IS NOT NULL AND listen_date IS NOT NULL AND is_subscriber IS NOT NULL")
    days = known.groupBy("user_id", "listen_date").agg(
        F.max("is_subscriber").alias("premium"),
        F.count(F.lit(1)).alias("streams"),
        F.sum("revenue_cents").alias("revenue_cents"),
    )
    in_order = Window.partitionBy("user_id").orderBy("listen_date")
    changes = (~F.lag("premium").over(in_order).eqNullSafe(F.col("premium"))).cast("int")
    periods = (
        days.withColumn("changes", changes)
        .withColumn("period", F.sum("changes").over(in_order))
        .groupBy("user_id", "period")
        .agg(
            F.min("listen_date").alias("valid_from"),
            F.when(F.first("premium"), "Premium").otherwise("Free").alias("plan"),
            F.sum("streams").alias("streams"),
            F.coalesce(F.sum("revenue_cents"), F.lit(0)).cast("bigint").alias("revenue_cents"),
        )
    )
    next_start = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from"))
    return periods.select("user_id", "valid_from", F.date_sub(next_start, 1).alias("valid_to"), "plan", "streams", "revenue_cents")
