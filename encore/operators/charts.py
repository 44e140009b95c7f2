"""Chart datasets and the one-line dataset summary, over raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.rates import half_up_ratio, unrounded_pct
from encore.operators.joins import join_dimension


def skip_rate_by_source(listens: DataFrame, alert_pct: float = 25) -> DataFrame:
    """Unrounded skip percentage per non-NULL source, flagged at `alert_pct`.

    Ascending by rate.
    """
    rate = unrounded_pct(F.count_if("is_skipped"), F.count("is_skipped"))
    return (
        listens.where(F.col("stream_source").isNotNull())
        .groupBy("stream_source")
        .agg(rate.alias("skip_rate_pct"))
        .select(
            "stream_source",
            "skip_rate_pct",
            (F.col("skip_rate_pct") >= F.lit(float(alert_pct))).alias("is_high_skip"),
        )
        .orderBy(F.col("skip_rate_pct").asc_nulls_last(), "stream_source")
    )


def monthly_streams(listens: DataFrame) -> DataFrame:
    """Events per month number of the event date, years merged."""
    return (
        listens.where(F.col("listen_date").isNotNull())
        .groupBy(F.month("listen_date").cast("bigint").alias("month"))
        .agg(F.count(F.lit(1)).alias("streams"))
        .orderBy("month")
    )


def track_monthly_trend(listens: DataFrame, track_id: int = 50) -> DataFrame:
    """Monthly events of one track; months without events are absent."""
    return monthly_streams(listens.where(F.col("track_id") == F.lit(track_id)))


def frontline_share(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Unrounded share of joined events on new releases and on the catalog.

    Events join every catalog row of their track; rows whose release flag is
    NULL leave both parts of the share.  Always two rows, true then false.
    """
    per_track = (
        listens.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("streams"))
    )
    joined = join_dimension(per_track, tracks.select("track_id", "is_frontline"), "track_id")
    totals = joined.agg(
        F.sum(F.when(F.col("is_frontline"), F.col("streams")).otherwise(0)).alias("t"),
        F.sum(F.when(~F.col("is_frontline"), F.col("streams")).otherwise(0)).alias("f"),
    )
    both = F.col("t") + F.col("f")
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit(True).alias("is_frontline"), unrounded_pct(F.col("t"), both).alias("share_pct")),
                F.struct(F.lit(False).alias("is_frontline"), unrounded_pct(F.col("f"), both).alias("share_pct")),
            )
        )
    )


def dataset_summary(listens: DataFrame) -> DataFrame:
    """One row: events, overall skip rate and the algorithmic skip rate (1 dp)."""
    algorithmic = F.col("stream_source") == F.lit("Algorithmic")
    algo_flag = F.when(algorithmic, F.col("is_skipped"))
    return listens.agg(
        F.count(F.lit(1)).alias("streams"),
        half_up_ratio(F.count_if("is_skipped"), F.count("is_skipped"), 100, 1).alias("skip_rate_pct"),
        half_up_ratio(F.count_if(algo_flag), F.count(algo_flag), 100, 1).alias(
            "algorithmic_skip_rate_pct"
        ),
    )
