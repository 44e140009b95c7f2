"""The declared tests of the built models: not-null, relationship,
accepted-values and uniqueness, each reported with its failure count.

NULLs pass every test except the not-null ones.  The fact-level tests share
one grouped pass over the fact, grouped by (track_id, stream_source); the
relationship and accepted-values tests then read those aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.quality import mark_known
from encore.tables import ACCEPTED_SOURCES

MODEL_TESTS = [
    "not_null_fct_user_id",
    "not_null_fct_track_id",
    "not_null_fct_is_engaged_stream",
    "relationships_fct_track_id",
    "accepted_values_fct_stream_source",
    "not_null_mart_stream_source",
    "not_null_mart_skip_rate_pct",
    "unique_mart_stream_source",
]


def run_model_tests(fct: DataFrame, stg_tracks: DataFrame, mart: DataFrame, by=()) -> DataFrame:
    """(test_name, failures, passed), one row per declared test.

    With columns `by`, every group of the fact and the mart is tested on its
    own; tests of a group without rows have no row.
    """
    per_key = fct.groupBy(*by, "track_id", "stream_source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(F.col("is_engaged_stream").isNull()).alias("null_engaged"),
    )
    marked = mark_known(per_key, "track_id", stg_tracks, "track_id", "_track_known")
    unaccepted = F.col("stream_source").isNotNull() & ~F.col("stream_source").isin(*ACCEPTED_SOURCES)
    orphan = F.col("track_id").isNotNull() & ~F.col("_track_known")
    fact = marked.groupBy(*by).agg(
        F.sum("null_user").alias("not_null_fct_user_id"),
        F.sum(F.when(F.col("track_id").isNull(), F.col("rows"))).alias("not_null_fct_track_id"),
        F.sum("null_engaged").alias("not_null_fct_is_engaged_stream"),
        F.sum(F.when(orphan, F.col("rows"))).alias("relationships_fct_track_id"),
        F.count_distinct(F.when(unaccepted, F.col("stream_source"))).alias("accepted_values_fct_stream_source"),
    )
    per_source = mart.groupBy(*by, "stream_source").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("skip_rate_pct").isNull()).alias("null_skip")
    )
    sources = per_source.groupBy(*by).agg(
        F.sum(F.when(F.col("stream_source").isNull(), F.col("n"))).alias("not_null_mart_stream_source"),
        F.sum("null_skip").alias("not_null_mart_skip_rate_pct"),
        F.count_if(F.col("stream_source").isNotNull() & (F.col("n") > 1)).alias("unique_mart_stream_source"),
    )

    def listed(counts: DataFrame) -> DataFrame:
        pairs = [
            F.struct(F.lit(t).alias("test_name"), F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias("failures"))
            for t in MODEL_TESTS
            if t in counts.columns
        ]
        return counts.select(*by, F.inline(F.array(*pairs)))

    return listed(fact).union(listed(sources)).withColumn("passed", F.col("failures") == 0)
