"""Recommend tracks that are new to a listener and suit their taste.

A listener's taste is the share of each genre in what they played to the end.
A track scores by that share times its popularity within the genre, plus a
little for its popularity overall.  The best new tracks of a listener are
therefore near the top of the charts of their genres or of the overall chart:
of each, only as many ranks are looked at as the listener can have played
there, plus the number wanted.  So no listener is paired with the whole catalog
and none misses a track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.joins import join_dimension

ANY_GENRE = "*"
OVERALL_WEIGHT = 0.05
TIE_GROUPS = 64


def track_charts(heard: DataFrame, tracks: DataFrame) -> DataFrame:
    """(track_id, genre, popularity, overall) of every track; repeated track ids are one track."""
    plays = heard.groupBy("track_id").agg(F.sum("plays").alias("n"))
    genre = F.coalesce(F.min(F.lower(F.trim("main_genre"))), F.lit(""))
    catalog = tracks.groupBy("track_id").agg(genre.alias("genre"))
    counted = catalog.join(plays, "track_id", "left").withColumn("n", F.coalesce("n", F.lit(0)) + 1)
    totals = (
        counted.groupBy("genre")
        .agg(F.sum("n").alias("genre_n"))
        .withColumn("all_n", F.sum("genre_n").over(Window.partitionBy(F.lit(0))))  # over one row per genre
    )
    return join_dimension(counted, totals, "genre").select(
        "track_id",
        "genre",
        "n",
        (F.col("n") / F.col("genre_n")).alias("popularity"),
        (F.col("n") / F.col("all_n")).alias("overall"),
    )


def ranked(charts: DataFrame) -> DataFrame:
    """(chart, rank, track_id): the chart of every genre and the overall one, most played first.

    Ranks come from counts per number of plays, so that no task sorts a whole
    chart; the many tracks with equally few plays are split by a hash.
    """
    entries = charts.select(
        F.explode(F.array("genre", F.lit(ANY_GENRE))).alias("chart"),
        "n",
        F.pmod(F.xxhash64("track_id"), F.lit(TIE_GROUPS)).alias("tie"),
        "track_id",
    )
    above = Window.partitionBy("chart").orderBy(F.desc("n"), "tie").rowsBetween(Window.unboundedPreceding, -1)
    offsets = entries.groupBy("chart", "n", "tie").agg(F.count(F.lit(1)).alias("size")).select(
        "chart", "n", "tie", F.coalesce(F.sum("size").over(above), F.lit(0)).alias("offset")
    )
    place = F.row_number().over(Window.partitionBy("chart", "n", "tie").orderBy("track_id"))
    return entries.withColumn("place", place).join(offsets, ["chart", "n", "tie"]).select(
        "chart", (F.col("offset") + F.col("place")).alias("rank"), "track_id"
    )


def recommend_tracks(plays: DataFrame, tracks: DataFrame, wanted: int = 10) -> DataFrame:
    """(user_id, rank, track_id, score): the `wanted` best tracks that a listener never played.

    Every listener in `plays` gets as many, or all that are left.  Copies of a
    play count once.
    """
    once = plays.where("user_id IS NOT NULL").dropDuplicates(["user_id", "play_id"])
    heard = once.groupBy("user_id", "track_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.col("is_skipped").isNull() | ~F.col("is_skipped")).alias("liked")
    )
    charts = track_charts(heard, tracks)
    by_genre = heard.join(charts.select("track_id", "genre"), "track_id").groupBy("user_id", "genre").agg(
        F.sum("liked").alias("liked"), F.count(F.lit(1)).alias("known")
    )
    taste = by_genre.select(
        "user_id",
        "genre",
        "known",
        (F.col("liked") / F.greatest(F.sum("liked").over(Window.partitionBy("user_id")), F.lit(1))).alias("share"),
    )
    # a listener may have played only tracks that no catalog lists
    everyone = heard.groupBy("user_id").agg(F.lit(ANY_GENRE).alias("chart"), F.count("track_id").alias("known"))
    looks = taste.select("user_id", F.col("genre").alias("chart"), "known").union(everyone)
    candidates = (
        looks.select("user_id", "chart", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("known") + wanted)).alias("rank"))
        .join(ranked(charts), ["chart", "rank"])
        .select("user_id", "track_id")
        .distinct()
        .join(heard.select("user_id", "track_id"), ["user_id", "track_id"], "left_anti")
    )
    score = F.coalesce("share", F.lit(0.0)) * F.col("popularity") + OVERALL_WEIGHT * F.col("overall")
    scored = candidates.join(charts, "track_id").join(taste, ["user_id", "genre"], "left").withColumn("score", score)
    best = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "track_id"))
    return (
        scored.withColumn("rank", best)
        .where(F.col("rank") <= wanted)
        .select("user_id", F.col("rank").cast("bigint").alias("rank"), "track_id", "score")
    )


def recommendation_hits(plays: DataFrame, tracks: DataFrame, split: str, wanted: int = 10) -> DataFrame:
    """(list, recommended, hits): how many recommended tracks listeners went on to play from `split` on.

    Learns from the plays before `split` only.  The list `most_played` is for
    comparison: equally long, of the most-played tracks new to each listener.
    """
    moment = F.lit(split).cast("timestamp_ntz")
    before = plays.where(F.col("started_at") < moment)
    later = plays.where(F.col("started_at") >= moment).select("user_id", "track_id", F.lit(1).alias("hit")).distinct()

    def count(name: str, catalog: DataFrame) -> DataFrame:
        lists = recommend_tracks(before, catalog, wanted).join(later, ["user_id", "track_id"], "left")
        return lists.agg(F.count(F.lit(1)).alias("recommended"), F.count("hit").alias("hits")).select(
            F.lit(name).alias("list"), "recommended", "hits"
        )

    return count("personal", tracks).union(count("most_played", tracks.withColumn("main_genre", F.lit(""))))
