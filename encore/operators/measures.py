"""Report measures: active users, revenue per mille, retention, monthly growth,
plan mix, engagement slices, genre share, streams over time, country map,
driver analysis and the decomposition tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.rates import half_up_ratio
from encore.operators.joins import join_dimension
from encore.operators.questions import daily_counts, per_track_counts


def active_users(staged: DataFrame) -> DataFrame:
    """Distinct non-NULL listeners with at least one event."""
    return staged.agg(F.count_distinct("user_id").alias("active_users"))


def revenue_per_mille(staged_with_revenue: DataFrame) -> DataFrame:
    """Revenue in cents, active users and revenue per thousand active users."""
    return staged_with_revenue.agg(
        F.coalesce(F.sum("revenue_cents"), F.lit(0)).cast("bigint").alias("revenue_cents"),
        F.count_distinct("user_id").alias("active_users"),
    ).select(
        "revenue_cents",
        "active_users",
        (F.try_divide(F.col("revenue_cents").cast("double"), F.col("active_users").cast("double")) * 1000.0).alias(
            "rpm"
        ),
    )


def signed_up_users(listeners: DataFrame) -> DataFrame:
    """One row: distinct user_id among signed-up listeners."""
    return listeners.agg(F.count_distinct("user_id").alias("signed_up_users"))


def retention_rate(staged: DataFrame, listeners: DataFrame) -> DataFrame:
    """Active users over all signed-up users (not cohort retention)."""
    signed = signed_up_users(listeners).scalar()
    return active_users(staged).select(
        "active_users",
        signed.alias("signed_up_users"),
    ).select(
        "active_users",
        "signed_up_users",
        F.try_divide(F.col("active_users").cast("double"), F.col("signed_up_users").cast("double")).alias(
            "retention_rate"
        ),
    )


def monthly_active_users(staged: DataFrame) -> DataFrame:
    """Distinct listeners per calendar month (first day of month, year kept)."""
    return (
        staged.where(F.col("listen_date").isNotNull())
        .groupBy(F.trunc("listen_date", "month").alias("month_start"))
        .agg(F.count_distinct("user_id").alias("active_users"))
    )


def mau_growth(staged: DataFrame) -> DataFrame:
    """Monthly active users and percentage change from the previous month.

    The change is NULL when the immediately preceding calendar month has no
    events or no users.
    """
    mau = monthly_active_users(staged)
    prev = F.lag("month_start").over(Window.partitionBy().orderBy("month_start"))
    prev_users = F.lag("active_users").over(Window.partitionBy().orderBy("month_start"))
    with_prev = mau.select(
        "month_start",
        "active_users",
        F.when(prev == F.add_months("month_start", -1), prev_users).alias("previous"),
    )
    return with_prev.select(
        "month_start",
        "active_users",
        F.try_divide(
            (F.col("active_users") - F.col("previous")).cast("double") * 100.0,
            F.col("previous").cast("double"),
        ).alias("growth_pct"),
    ).orderBy("month_start")


def subscription_mix(staged: DataFrame) -> DataFrame:
    """Premium against free users; premium means any subscriber event."""
    per_user = (
        staged.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg((F.count_if("is_subscriber") > 0).alias("premium"))
    )
    plans = per_user.groupBy(
        F.when(F.col("premium"), F.lit("Premium")).otherwise(F.lit("Free")).alias("plan")
    ).agg(F.count(F.lit(1)).alias("users"))
    total = F.sum("users").over(Window.partitionBy())
    return plans.select("plan", "users", half_up_ratio(F.col("users"), total, 100, 1).alias("share_pct"))


def retention_trend(staged: DataFrame, listeners: DataFrame) -> DataFrame:
    """Monthly active users against all signed-up users, per month."""
    signed = signed_up_users(listeners).scalar()
    return (
        monthly_active_users(staged)
        .select("month_start", "active_users", signed.alias("signed_up_users"))
        .select(
            "month_start",
            "active_users",
            "signed_up_users",
            F.try_divide(
                F.col("active_users").cast("double"), F.col("signed_up_users").cast("double")
            ).alias("retention_rate"),
        )
        .orderBy("month_start")
    )


def _flag_counters(frame: DataFrame, keys) -> DataFrame:
    return frame.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("streams"),
        F.count_if("is_skipped").alias("skipped"),
        F.count("is_skipped").alias("skip_known"),
        F.count_if("is_liked").alias("liked"),
        F.count("is_liked").alias("like_known"),
    )


def _sum_counters(frame: DataFrame, keys) -> DataFrame:
    return frame.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("streams", "skipped", "skip_known", "liked", "like_known")]
    )


def engagement_by_country_genre(staged: DataFrame, listeners: DataFrame, tracks: DataFrame) -> DataFrame:
    """Streams, skip rate and like rate by listener country and track genre.

    Both dimensions are left-joined, so unknown keys keep their events with a
    NULL attribute and repeated keys multiply them.  Counters are additive, so
    events are first summed per (user, track), then per (country, track), and
    each join sees aggregated rows instead of single events.
    """
    per_pair = _flag_counters(staged, ["user_id", "track_id"])
    countries = listeners.select("user_id", "country")
    with_country = per_pair.join(countries, "user_id", "left")
    per_country_track = _sum_counters(with_country, ["country", "track_id"])
    genres = tracks.select("track_id", "main_genre")
    with_genre = join_dimension(per_country_track, genres, "track_id", "left")
    return _sum_counters(with_genre, ["country", "main_genre"]).select(
        "country",
        "main_genre",
        F.col("streams").cast("bigint"),
        half_up_ratio(F.col("skipped"), F.col("skip_known"), 100, 1).alias("skip_rate_pct"),
        half_up_ratio(F.col("liked"), F.col("like_known"), 100, 2).alias("like_rate_pct"),
    )


def genre_share(staged: DataFrame, tracks: DataFrame) -> DataFrame:
    """Share of joined events per genre, 1 dp."""
    joined = join_dimension(per_track_counts(staged), tracks.select("track_id", "main_genre"), "track_id")
    per_genre = joined.groupBy("main_genre").agg(F.sum("streams").cast("bigint").alias("streams"))
    total = F.sum("streams").over(Window.partitionBy())
    return per_genre.select("main_genre", "streams", half_up_ratio(F.col("streams"), total, 100, 1).alias("share_pct"))


def streams_over_time(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Events per calendar day, 0 for days without events."""
    days = calendar.select(F.col("time_key").alias("period"))
    return (
        days.join(daily_counts(staged), F.col("period") == F.col("listen_date"), "left")
        .select("period", F.coalesce(F.col("streams"), F.lit(0)).cast("bigint").alias("streams"))
        .orderBy("period")
    )


def streams_by_country(staged: DataFrame, listeners: DataFrame) -> DataFrame:
    """Streams and active users per listener country (inner join on user).

    Events are counted per user first; a user listed twice counts under each
    listed row.
    """
    per_user = (
        staged.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("streams"))
    )
    joined = per_user.join(listeners.select("user_id", "country"), "user_id")
    return joined.groupBy("country").agg(
        F.sum("streams").cast("bigint").alias("streams"),
        F.count_distinct("user_id").alias("active_users"),
    )


INFLUENCE_FACTORS = ["stream_source", "platform_id", "listen_hour", "is_subscriber", "main_genre"]


def key_influencers(
    star_events: DataFrame,
    target: str = "is_skipped",
    factors=tuple(INFLUENCE_FACTORS),
    min_support: int = 100,
    weight: str | None = None,
) -> DataFrame:
    """Rank factor levels by how much they raise the target rate.

    For each factor and level (values as text, NULL a level of its own): the
    target rate at the level, the rate among the factor's other rows and
    their ratio (lift).  Rows with a NULL target are left out.  Events are
    counted per combination of factor values first, then unpivoted, so the
    wide table never holds one row per event and factor.  With `weight`, a row
    stands for that many events.
    """
    events = star_events.where(F.col(target).isNotNull())
    n = F.col(weight) if weight else F.lit(1)
    combos = events.groupBy(*factors).agg(
        F.sum(n).alias("n"), F.sum(F.when(F.col(target), n).otherwise(0)).alias("hits")
    )
    stacked = combos.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level"))
                    for f in factors
                ]
            )
        ).alias("fl"),
        "n",
        "hits",
    ).select("fl.factor", "fl.level", "n", "hits")
    levels = stacked.groupBy("factor", "level").agg(
        F.sum("n").alias("streams"), F.sum("hits").alias("hits")
    )
    per_factor = Window.partitionBy("factor")
    others_n = F.sum("streams").over(per_factor) - F.col("streams")
    others_hits = F.sum("hits").over(per_factor) - F.col("hits")
    rated = levels.select(
        "factor",
        "level",
        F.col("streams").cast("bigint").alias("streams"),
        (F.col("hits") / F.col("streams")).alias("rate"),
        F.try_divide(others_hits.cast("double"), others_n.cast("double")).alias("rate_elsewhere"),
    )
    return rated.where(F.col("streams") >= min_support).select(
        "factor",
        "level",
        "streams",
        "rate",
        "rate_elsewhere",
        F.when(F.col("rate_elsewhere") != 0, F.col("rate") / F.col("rate_elsewhere")).alias("lift"),
    )


DECOMPOSITION_DIMS = ["stream_source", "main_genre", "service_name"]


def drill_down(leaves: DataFrame, dims, value: str = "n") -> DataFrame:
    """Rollup of an additive measure along an ordered list of dimensions.

    `leaves` holds one row per combination of `dims` with the measure in
    `value`.  depth d groups by the first d dimensions (0 is the total);
    deeper columns are NULL, and a real NULL value is a group of its own,
    told apart by depth.  share_of_parent is the node's value over its
    parent's; sibling_rank is 1 + the number of siblings with a larger value.
    """
    n = len(dims)
    rolled = leaves.rollup(*dims).agg(F.sum(value).cast("bigint").alias("value"), F.grouping_id().alias("gid"))
    nodes = rolled.where(F.col("value") > 0).withColumn(
        "depth", (F.lit(n) - F.bit_count(F.col("gid"))).cast("bigint")
    )
    parent = Window.partitionBy(
        "depth", *[F.when(F.col("depth") >= i + 2, F.col(d)) for i, d in enumerate(dims[:-1])]
    )
    return nodes.select(
        "depth",
        *dims,
        "value",
        (F.col("value") / F.sum("value").over(parent)).alias("share_of_parent"),
        F.rank().over(parent.orderBy(F.col("value").desc())).cast("bigint").alias("sibling_rank"),
    )


def decomposition_tree(staged: DataFrame, tracks: DataFrame, platforms: DataFrame) -> DataFrame:
    """Drill-down of event counts by source, then genre, then platform name.

    Events are counted per (source, track, platform) before the dimension
    joins, so the joins and the rollup work on counted rows.
    """
    base = staged.groupBy("stream_source", "track_id", "platform_id").agg(F.count(F.lit(1)).alias("n"))
    with_genre = join_dimension(base, tracks.select("track_id", "main_genre"), "track_id", "left")
    with_platform = join_dimension(
        with_genre, platforms.select("platform_id", "service_name"), "platform_id", "left"
    )
    leaves = with_platform.groupBy(*DECOMPOSITION_DIMS).agg(F.sum("n").alias("n"))
    return drill_down(leaves, DECOMPOSITION_DIMS, "n")


# Which dimension carries each star attribute: (table name, join key on the
# event side, key in the dimension).
STAR_ATTRIBUTES = {
    "country": ("listeners", "user_id", "user_id"),
    "signup_date": ("listeners", "user_id", "user_id"),
    "track_title": ("tracks", "track_id", "track_id"),
    "artist_id": ("tracks", "track_id", "track_id"),
    "main_genre": ("tracks", "track_id", "track_id"),
    "is_frontline": ("tracks", "track_id", "track_id"),
    "service_name": ("platforms", "platform_id", "platform_id"),
    "year": ("calendar", "listen_date", "time_key"),
    "month": ("calendar", "listen_date", "time_key"),
    "day_of_week": ("calendar", "listen_date", "time_key"),
    "is_weekend": ("calendar", "listen_date", "time_key"),
}


def engagement_by(
    staged: DataFrame,
    by,
    filters: dict | None = None,
    dimensions: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Streams, skip rate and like rate by any event or dimension attributes, under slicers.

    `by` names the output attributes; `filters` maps attributes to the values
    kept (a slicer).  Only the dimensions those attributes need are joined,
    each as a left join (a repeated key multiplies, a missing one gives NULL).
    Events are first counted per event attribute and dimension key, so the
    joins work on counted rows.  `dimensions` maps 'listeners', 'tracks',
    'platforms' and 'calendar' to their frames.
    """
    filters = filters or {}
    dimensions = dimensions or {}
    wanted = list(dict.fromkeys([*by, *filters]))
    from_dims = [a for a in wanted if a in STAR_ATTRIBUTES and a not in staged.columns]
    joins: dict[str, tuple[str, str, list[str]]] = {}
    for attr in from_dims:
        table, event_key, dim_key = STAR_ATTRIBUTES[attr]
        joins.setdefault(table, (event_key, dim_key, []))[2].append(attr)
    event_keys = list(dict.fromkeys([a for a in wanted if a not in from_dims] + [j[0] for j in joins.values()]))
    counted = _flag_counters(staged, event_keys)
    for table, (event_key, dim_key, attrs) in joins.items():
        dim = dimensions[table].select(F.col(dim_key).alias(f"_{table}_key"), *attrs)
        counted = join_dimension(counted, dim, counted[event_key] == F.col(f"_{table}_key"), "left").drop(
            f"_{table}_key"
        )
    for attr, values in filters.items():
        counted = counted.where(F.col(attr).isin(*values))
    return _sum_counters(counted, list(by)).select(
        *by,
        F.col("streams").cast("bigint").alias("streams"),
        half_up_ratio(F.col("skipped"), F.col("skip_known"), 100, 1).alias("skip_rate_pct"),
        half_up_ratio(F.col("liked"), F.col("like_known"), 100, 2).alias("like_rate_pct"),
    )
