"""The per-source KPI mart over the enriched event fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.rates import completion_ratio, engaged_flag, half_up_ratio, rate_pct, round_mean
from encore.operators.joins import join_dimension

MART_COLUMNS = [
    "stream_source",
    "streams",
    "skip_rate_pct",
    "engaged_rate_pct",
    "avg_completion_pct",
    "like_rate_pct",
]


def discovery_mart(enriched: DataFrame, by=()) -> DataFrame:
    """Volume, skip, engaged, capped completion and like rates per source.

    Rates are of non-NULL flags; completion is the mean of the capped ratio.
    Highest skip rate first.  Columns of `by` split the mart further.
    """
    return (
        enriched.groupBy(*by, "stream_source")
        .agg(
            F.count(F.lit(1)).alias("streams"),
            rate_pct("is_skipped", 1).alias("skip_rate_pct"),
            rate_pct("is_engaged_stream", 1).alias("engaged_rate_pct"),
            round_mean(F.avg("completion_ratio") * 100.0, 1).alias("avg_completion_pct"),
            rate_pct("is_liked", 2).alias("like_rate_pct"),
        )
        .orderBy(*by, F.col("skip_rate_pct").desc_nulls_last(), F.col("stream_source").asc_nulls_last())
    )


def mart_from_counters(counters: DataFrame, by=()) -> DataFrame:
    """The mart from additive per-source counters (used by incremental builds).

    `counters` has stream_source, streams, skipped, skip_known, engaged,
    engaged_known, completion_sum, completion_known, liked, like_known, and
    any extra keys named in `by`, which lead the output.
    """
    return counters.select(
        *by,
        "stream_source",
        F.col("streams").cast("bigint").alias("streams"),
        half_up_ratio(F.col("skipped"), F.col("skip_known"), 100, 1).alias("skip_rate_pct"),
        half_up_ratio(F.col("engaged"), F.col("engaged_known"), 100, 1).alias("engaged_rate_pct"),
        round_mean(F.try_divide(F.col("completion_sum"), F.col("completion_known")) * 100.0, 1).alias(
            "avg_completion_pct"
        ),
        half_up_ratio(F.col("liked"), F.col("like_known"), 100, 2).alias("like_rate_pct"),
    )


def mart_counters(staged: DataFrame, tracks: DataFrame, by=()) -> DataFrame:
    """Additive counters behind the mart, per source and `by`.

    Events are first counted per (source, track, seconds, skip and like
    flags); the catalog join and the ratio then work on those counted rows,
    and every counter is weighted by the count.  A hot track collapses to a
    few thousand rows before any shuffle, whatever its event volume.
    """
    keys = [*by, "stream_source", "track_id", "listen_duration_sec", "is_skipped", "is_liked"]
    counted = staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    lengths = tracks.select("track_id", F.col("total_duration_sec").alias("_len"))
    joined = join_dimension(counted, lengths, "track_id", "left")
    completion = completion_ratio("listen_duration_sec", "_len")
    engaged = engaged_flag("is_skipped", "listen_duration_sec", "_len")
    n = F.col("n")

    def weighted_true(flag):
        return F.coalesce(F.sum(F.when(flag, n)), F.lit(0))

    def weighted_known(flag):
        return F.coalesce(F.sum(F.when(flag.isNotNull(), n)), F.lit(0))

    return joined.groupBy(*by, "stream_source").agg(
        F.sum(n).alias("streams"),
        weighted_true(F.col("is_skipped")).alias("skipped"),
        weighted_known(F.col("is_skipped")).alias("skip_known"),
        weighted_true(engaged).alias("engaged"),
        weighted_known(engaged).alias("engaged_known"),
        F.sum(completion * n).alias("completion_sum"),
        weighted_known(completion).alias("completion_known"),
        weighted_true(F.col("is_liked")).alias("liked"),
        weighted_known(F.col("is_liked")).alias("like_known"),
    )


def discovery_mart_from_staged(staged: DataFrame, tracks: DataFrame, by=()) -> DataFrame:
    """The mart over the enriched fact, computed without enriching every event.

    The result equals `discovery_mart(enrich_listens(staged, tracks))`.  Columns
    of `by` (already on `staged`) split the mart further, e.g. by week.
    """
    mart = mart_from_counters(mart_counters(staged, tracks, by), by)
    return mart.orderBy(
        *by, F.col("skip_rate_pct").desc_nulls_last(), F.col("stream_source").asc_nulls_last()
    )


def weekly_discovery_mart(staged: DataFrame, tracks: DataFrame) -> DataFrame:
    """The per-source mart for every week (Monday first) of dated events."""
    dated = staged.where(F.col("listen_date").isNotNull()).withColumn(
        "week_start", F.date_trunc("week", F.col("listen_date")).cast("date")
    )
    return discovery_mart_from_staged(dated, tracks, by=("week_start",))
