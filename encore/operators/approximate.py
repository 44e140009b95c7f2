"""Approximate answers for very large event volumes, built on mergeable summaries.

Each summary is computed per group or per partition on the executors and
merged, so only small sketches cross the shuffle:

* HLL sketches (DataSketches, built into Spark) for distinct listeners.
* KLL sketches for listening-time quantiles, one per track, merged per genre
  after the catalog join, so the join sees one sketch per track.
* Plain counts per track for heavy-hitter tracks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.frequent import frequent_keys
from encore.operators.joins import join_dimension

# HLL precision: relative standard error about 1.04 / sqrt(2 ** lg_k).
MONTHLY_USERS_LG_K = 14  # about 0.8 percent
TRACK_REACH_LG_K = 12  # about 1.6 percent
# KLL size: normalised rank error well under 0.5 percent at this k.
DURATION_KLL_K = 1000


def approx_monthly_active_users(staged: DataFrame, lg_k: int = MONTHLY_USERS_LG_K) -> DataFrame:
    """Estimated distinct listeners per calendar month.

    One HLL sketch per day is merged into one per month, so the same daily
    sketches also serve any coarser period.
    """
    daily = (
        staged.where(F.col("user_id").isNotNull() & F.col("listen_date").isNotNull())
        .groupBy("listen_date")
        .agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    )
    return daily.groupBy(F.trunc("listen_date", "month").alias("month_start")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("active_users_estimate")
    )


def approx_track_reach(staged: DataFrame, lg_k: int = TRACK_REACH_LG_K) -> DataFrame:
    """Exact streams and estimated distinct listeners per track.

    HLL sketches start as exact lists and grow only for popular tracks, so a
    long tail of rarely played tracks stays cheap.
    """
    return (
        staged.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(
            F.count(F.lit(1)).alias("streams"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint").alias("listeners_estimate"),
        )
    )


def approx_duration_quantiles(staged: DataFrame, tracks: DataFrame, k: int = DURATION_KLL_K) -> DataFrame:
    """Exact row count and estimated median and 90th percentile of listening time per genre.

    Events join every catalog row of their track; a track listed twice merges
    its sketch twice, which doubles its weight as the row-level join would.
    """
    per_track = (
        staged.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_bigint("listen_duration_sec", k).alias("sketch"))
    )
    joined = join_dimension(per_track, tracks.select("track_id", "main_genre"), "track_id")
    merged = joined.groupBy("main_genre").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.kll_merge_agg_bigint("sketch", k).alias("sketch")
    )
    return merged.select(
        "main_genre",
        "rows",
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.5)).alias("median_sec"),
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.9)).alias("p90_sec"),
    )


def approx_heavy_hitter_tracks(staged: DataFrame, share: float = 0.01) -> DataFrame:
    """Tracks with at least `share` of all events, with their event counts.

    The counts are exact: one partial count per track and task is cheap enough
    for any event volume.
    """
    return frequent_keys(staged, "track_id", share).select("track_id", F.col("rows").alias("streams_estimate"))
