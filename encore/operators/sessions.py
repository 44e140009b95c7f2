"""Listening sessions from the player's log of plays.

A listener's plays belong together while each starts at most half an hour
after the one before it.  Plays are first grouped per listener and day, so even
a device that plays around the clock is spread over many tasks; the few
sessions of each day are then joined across midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP = "INTERVAL '30' MINUTE"


def opens_session(start: Column, previous: Column) -> Column:
    """True when a play that starts at `start` is too late for the session that `previous` belongs to."""
    return previous.isNull() | (start - previous > F.expr(SESSION_GAP))


def timed_plays(plays: DataFrame) -> DataFrame:
    """Plays with a listener and a start, each once, with their number of session within the day.

    Copies of a play share its id and its start, so they are neighbours in
    time order and need no shuffle of their own.
    """
    in_order = Window.partitionBy("user_id", "day").orderBy("started_at", "play_id")
    known = plays.where("user_id IS NOT NULL AND started_at IS NOT NULL").withColumn("day", F.to_date("started_at"))
    return (
        known.withColumns(
            {
                "copy": F.col("play_id") == F.lag("play_id").over(in_order),
                "opens": opens_session(F.col("started_at"), F.lag("started_at").over(in_order)).cast("int"),
            }
        )
        .withColumn("part", F.sum("opens").over(in_order))
        .where("copy IS NOT TRUE")
        .drop("copy", "opens")
    )


def sessions_of(timed: DataFrame) -> DataFrame:
    """One row per session of `timed_plays`, with `exit`: its last play."""
    parts = timed.groupBy("user_id", "day", "part").agg(
        F.min("started_at").alias("session_start"),
        F.max("started_at").alias("session_end"),
        F.count(F.lit(1)).alias("plays"),
        F.count_if("is_skipped").alias("skips"),
        F.coalesce(F.sum("seconds_played"), F.lit(0)).alias("seconds_played"),
        F.max(F.struct("started_at", "play_id", "stream_source", "is_skipped")).alias("exit"),
    )
    in_order = Window.partitionBy("user_id").orderBy("session_start")
    opens = opens_session(F.col("session_start"), F.lag("session_end").over(in_order)).cast("int")
    return (
        parts.withColumn("opens", opens)
        .withColumn("session", F.sum("opens").over(in_order))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("plays").alias("plays"),
            F.sum("skips").alias("skips"),
            F.sum("seconds_played").alias("seconds_played"),
            F.max("exit").alias("exit"),
        )
    )


def listening_sessions(plays: DataFrame) -> DataFrame:
    """Start, end, plays, skips and seconds of every session.

    Plays without a listener or a start are left out; a missing playing time
    adds nothing.
    """
    return sessions_of(timed_plays(plays)).select(
        "user_id", "session_start", "session_end", "plays", "skips", "seconds_played"
    )


def session_exits_by_source(plays: DataFrame) -> DataFrame:
    """How often a play ends its session, per discovery source and skip flag.

    Of plays that start together, the one with the highest id is the exit.
    """
    timed = timed_plays(plays)
    group = ["stream_source", "is_skipped"]
    counted = timed.groupBy(*group).agg(F.count(F.lit(1)).alias("plays"), F.lit(0).cast("bigint").alias("exits"))
    exits = sessions_of(timed).groupBy("exit.stream_source", "exit.is_skipped").agg(
        F.lit(0).cast("bigint").alias("plays"), F.count(F.lit(1)).alias("exits")
    )
    both = counted.union(exits).groupBy(*group).agg(F.sum("plays").alias("plays"), F.sum("exits").alias("exits"))
    return both.withColumn("exit_rate_pct", 100.0 * F.col("exits") / F.col("plays"))


def discovery_payoff(plays: DataFrame, since: str = "2024-01-01") -> DataFrame:
    """Per source, how many tracks new to a listener they later play again without skipping.

    Plays before `since` come from devices whose clock was never set.  A copy
    of a play is neither earlier nor later than the play, so copies need no
    removal: only the first play and the last unskipped one matter.
    """
    known = plays.where("user_id IS NOT NULL AND track_id IS NOT NULL").where(F.col("started_at") >= F.lit(since).cast("timestamp_ntz"))
    order = ["started_at", "play_id"]
    pairs = known.groupBy("user_id", "track_id").agg(
        F.min(F.struct(*order, "stream_source")).alias("first"),
        F.max(F.when(~F.col("is_skipped"), F.struct(*order))).alias("liked"),
    )
    later = F.col("liked") > F.struct("first.started_at", "first.play_id")
    return (
        pairs.groupBy(F.col("first.stream_source").alias("stream_source"))
        .agg(F.count(F.lit(1)).alias("discoveries"), F.count_if(later).alias("kept"))
        .withColumn("kept_rate_pct", 100.0 * F.col("kept") / F.col("discoveries"))
    )
