"""Data-quality checks on the raw event table, the dimensions and the mart.

Every check returns a small DataFrame.  Counts are of rows, repeats included.
The gate (`raw_listens_gate`) computes all row-level counters in one grouped
pass over the events; the grouping by (track_id, platform_id) lets the two
foreign-key checks reuse the same aggregated rows instead of joining events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.tables import ACCEPTED_SOURCES, EVENT_COLUMNS, REQUIRED_EVENT_COLUMNS


class QualityGateError(RuntimeError):
    """Raised when a quality gate or model test fails."""


def _fraction(true_count, known_count):
    return F.try_divide(true_count.cast("double"), known_count.cast("double"))


def _accepted(col: str = "stream_source"):
    return F.coalesce(F.col(col).isin(*ACCEPTED_SOURCES), F.lit(False))


def check_columns(spark: SparkSession, frame: DataFrame, expected=tuple(EVENT_COLUMNS)) -> DataFrame:
    """One row per expected column: present when a column of that name exists."""
    present = set(frame.columns)
    schema = T.StructType(
        [T.StructField("column_name", T.StringType()), T.StructField("present", T.BooleanType())]
    )
    return spark.createDataFrame([(c, c in present) for c in expected], schema)


def check_non_empty(frame: DataFrame) -> DataFrame:
    """Row count and whether it is positive."""
    return frame.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", (F.col("row_count") > 0).alias("passed")
    )


def _unpivot_counts(one_row: DataFrame, names, name_col: str) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(n).alias(name_col), F.col(n).cast("bigint").alias("violations")) for n in names]
    )
    return one_row.select(F.inline(pairs)).select(
        name_col, "violations", (F.col("violations") == 0).alias("passed")
    )


def check_not_null(frame: DataFrame, columns=tuple(REQUIRED_EVENT_COLUMNS)) -> DataFrame:
    """NULL rows per required column."""
    counts = frame.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot_counts(counts, columns, "column_name")


def _keys(dim: DataFrame, key: str, alias: str = "_parent_key") -> DataFrame:
    return dim.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def mark_known(per_key: DataFrame, key: str, dim: DataFrame, dim_key: str, marker: str) -> DataFrame:
    """`per_key` with `marker` true when its key exists in the dimension.

    A left outer join of aggregated rows against the distinct dimension keys;
    unlike an anti join, Catalyst keeps it above the aggregation, so the join
    sees one row per key rather than one per event.
    """
    keys = _keys(dim, dim_key, f"_{marker}_key").withColumn(marker, F.lit(True))
    joined = per_key.join(keys, per_key[key] == F.col(f"_{marker}_key"), "left").drop(f"_{marker}_key")
    return joined.withColumn(marker, F.coalesce(F.col(marker), F.lit(False)))


def orphan_rows(per_key: DataFrame, key: str, dim: DataFrame, dim_key: str, rows: str = "rows") -> DataFrame:
    """One row: sum of `rows` over keys that are NULL or absent from the dimension."""
    marked = mark_known(per_key, key, dim, dim_key, "_known")
    return marked.agg(
        F.coalesce(F.sum(F.when(~F.col("_known"), F.col(rows))), F.lit(0)).cast("bigint").alias("violations")
    )


def check_foreign_keys(listens: DataFrame, tracks: DataFrame, platforms: DataFrame) -> DataFrame:
    """Rows whose track or platform key is NULL or missing from its dimension.

    One aggregation of the events per (track_id, platform_id), then both key
    lookups on the aggregated rows.
    """
    per_key = listens.groupBy("track_id", "platform_id").agg(F.count(F.lit(1)).alias("rows"))
    marked = mark_known(mark_known(per_key, "track_id", tracks, "track_id", "_track_known"),
                        "platform_id", platforms, "platform_id", "_platform_known")
    totals = marked.agg(
        F.coalesce(F.sum(F.when(~F.col("_track_known"), F.col("rows"))), F.lit(0)).cast("bigint").alias("track_id"),
        F.coalesce(F.sum(F.when(~F.col("_platform_known"), F.col("rows"))), F.lit(0)).cast("bigint").alias(
            "platform_id"
        ),
    )
    pairs = F.array(
        *[F.struct(F.lit(t).alias("target"), F.col(t).alias("violations")) for t in ("track_id", "platform_id")]
    )
    return totals.select(F.inline(pairs)).select("target", "violations", (F.col("violations") == 0).alias("passed"))


def _null_policy(nulls: str) -> bool:
    if nulls not in ("fail", "ignore"):
        raise ValueError("nulls must be 'fail' or 'ignore'")
    return nulls == "fail"


def check_violations(frame: DataFrame, column: str, bad, nulls: str = "fail") -> DataFrame:
    """Rows where `bad` holds, plus NULL rows when `nulls` is 'fail'.

    Returns (violations, null_violations, passed); null_violations is the NULL
    part of the count (0 when NULLs are ignored).
    """
    null = F.col(column).isNull()
    counted_nulls = null if _null_policy(nulls) else F.lit(False)
    return frame.agg(
        F.count_if(counted_nulls | (~null & bad)).alias("violations"),
        F.count_if(counted_nulls).alias("null_violations"),
    ).select("violations", "null_violations", (F.col("violations") == 0).alias("passed"))


def check_range(frame: DataFrame, column: str, lo, hi, nulls: str = "fail") -> DataFrame:
    """Rows whose value lies outside [lo, hi] (bounds inclusive)."""
    return check_violations(frame, column, ~F.col(column).between(lo, hi), nulls)


def check_non_negative(frame: DataFrame, column: str, nulls: str = "fail") -> DataFrame:
    """Rows whose value is below 0."""
    return check_violations(frame, column, F.col(column) < 0, nulls)


def check_hour_range(frame: DataFrame, lo: int = 0, hi: int = 23) -> DataFrame:
    """Rows whose hour is NULL or outside [lo, hi]."""
    return check_range(frame, "listen_hour", lo, hi, "fail")


def check_non_negative_duration(frame: DataFrame) -> DataFrame:
    """Rows whose listening time is NULL or negative: the rows staging drops."""
    return check_non_negative(frame, "listen_duration_sec", "fail")


def check_accepted_values(frame: DataFrame, column: str, values, nulls: str = "fail") -> DataFrame:
    """One row per offending value with its row count; NULL offends when `nulls` is 'fail'.

    Comparison is exact, so case and white space matter.
    """
    known = F.coalesce(F.col(column).isin(*values), F.lit(False))
    offending = ~known if _null_policy(nulls) else (F.col(column).isNotNull() & ~known)
    return frame.where(offending).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, key: str, nulls: str = "fail") -> DataFrame:
    """Child rows whose key is absent from the parent (NULL keys per `nulls`).

    The child is counted per key first; the lookup joins those counts.
    """
    per_key = child.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("rows"))
    if not _null_policy(nulls):
        per_key = per_key.where(F.col("_k").isNotNull())
    return orphan_rows(per_key, "_k", parent, key).select("violations", (F.col("violations") == 0).alias("passed"))


def check_accepted_sources(frame: DataFrame) -> DataFrame:
    """One row per source value outside the accepted list, NULL included."""
    return check_accepted_values(frame, "stream_source", ACCEPTED_SOURCES, "fail")


def check_unique(frame: DataFrame, column: str) -> DataFrame:
    """Repeated non-NULL values and NULL rows of a key column."""
    return check_unique_mart(frame, column)


def check_unique_mart(mart: DataFrame, column: str = "stream_source") -> DataFrame:
    """Repeated non-NULL values and NULL rows in the mart's key column."""
    per_value = mart.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.count_if(F.col(column).isNotNull() & (F.col("n") > 1)).alias("duplicated_values"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
    ).select(
        "duplicated_values",
        "null_rows",
        ((F.col("duplicated_values") == 0) & (F.col("null_rows") == 0)).alias("passed"),
    )


def check_rate_bounds(frame: DataFrame, flag: str, lo: float, hi: float, name: str = "rate") -> DataFrame:
    """Share of true among non-NULL `flag` values and whether it lies in [lo, hi]; NULL fails."""
    rate = _fraction(F.count_if(flag), F.count(flag))
    return frame.agg(rate.alias(name)).select(
        name, F.coalesce(F.col(name).between(lo, hi), F.lit(False)).alias("passed")
    )


def check_skip_rate_bounds(frame: DataFrame, lo: float = 0.15, hi: float = 0.45) -> DataFrame:
    """Overall skip fraction and whether it lies in [lo, hi]; NULL fails."""
    return check_rate_bounds(frame, "is_skipped", lo, hi, "skip_rate")


def check_group_ordering(
    frame: DataFrame, group: str, flag: str, higher: str, lower: str, names=("higher_rate", "lower_rate")
) -> DataFrame:
    """Flag rates of two groups; passes when the first is strictly higher.

    No row when either group has no rows at all.
    """
    hi = F.col(group) == F.lit(higher)
    lo = F.col(group) == F.lit(lower)
    hi_flag = F.when(hi, F.col(flag))
    lo_flag = F.when(lo, F.col(flag))
    rates = frame.agg(
        F.count_if(hi).alias("hi_rows"),
        F.count_if(lo).alias("lo_rows"),
        _fraction(F.count_if(hi_flag), F.count(hi_flag)).alias(names[0]),
        _fraction(F.count_if(lo_flag), F.count(lo_flag)).alias(names[1]),
    )
    return rates.where((F.col("hi_rows") > 0) & (F.col("lo_rows") > 0)).select(
        names[0], names[1], F.coalesce(F.col(names[0]) > F.col(names[1]), F.lit(False)).alias("passed")
    )


def check_source_ordering(frame: DataFrame, higher: str = "Algorithmic", lower: str = "Editorial") -> DataFrame:
    """Algorithmic events must be skipped more often than editorial ones."""
    return check_group_ordering(
        frame, "stream_source", "is_skipped", higher, lower, ("algorithmic_skip_rate", "editorial_skip_rate")
    )


def check_calendar_coverage(frame: DataFrame, calendar: DataFrame) -> DataFrame:
    """Event dates missing from the calendar, with their row counts."""
    per_date = frame.where(F.col("listen_date").isNotNull()).groupBy("listen_date").agg(
        F.count(F.lit(1)).alias("rows")
    )
    days = calendar.select(F.col("time_key"))
    return per_date.join(days, per_date["listen_date"] == days["time_key"], "left_anti")


def key_profile(dim: DataFrame, key: str, target: str) -> DataFrame:
    """Repeated, conflicting and NULL keys of one dimension, one row."""
    others = [c for c in dim.columns if c != key]
    per_key = dim.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct(*others)).alias("versions") if others else F.lit(1).alias("versions"),
    )
    known = F.col(key).isNotNull()
    return per_key.agg(
        F.count_if(known & (F.col("n") > 1)).alias("duplicated_keys"),
        F.count_if(known & (F.col("versions") > 1)).alias("conflicting_keys"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
    ).select(
        F.lit(target).alias("target"),
        "duplicated_keys",
        "conflicting_keys",
        "null_keys",
        ((F.col("duplicated_keys") == 0) & (F.col("conflicting_keys") == 0) & (F.col("null_keys") == 0)).alias(
            "passed"
        ),
    )


def check_dimension_keys(tracks: DataFrame, platforms: DataFrame, calendar: DataFrame, listeners: DataFrame) -> DataFrame:
    """Key uniqueness of the four dimensions, one row each."""
    profiles = [
        key_profile(tracks, "track_id", "tracks.track_id"),
        key_profile(platforms, "platform_id", "platforms.platform_id"),
        key_profile(calendar, "time_key", "calendar_days.time_key"),
        key_profile(listeners, "user_id", "listeners.user_id"),
    ]
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


def row_level_checks(is_missing=lambda column: F.col(column).isNull()):
    """Row-level counters of the gate, as (name, predicate) pairs over raw events."""
    return [
        *[(f"not_null_{c}", is_missing(c)) for c in REQUIRED_EVENT_COLUMNS],
        ("hour_in_range", F.col("listen_hour").isNull() | ~F.col("listen_hour").between(0, 23)),
        ("duration_non_negative", F.col("listen_duration_sec").isNull() | (F.col("listen_duration_sec") < 0)),
        ("source_accepted", ~_accepted()),
    ]


GATE_CHECKS = [
    "columns_present",
    "non_empty",
    "not_null_user_id",
    "not_null_track_id",
    "not_null_platform_id",
    "not_null_listen_date",
    "track_in_tracks",
    "platform_in_platforms",
    "hour_in_range",
    "duration_non_negative",
    "source_accepted",
    "skip_rate_plausible",
    "algorithmic_above_editorial",
]


def raw_listens_gate(spark: SparkSession, listens: DataFrame, tracks: DataFrame, platforms: DataFrame) -> DataFrame:
    """Run every gate check and report (check_name, violations, passed).

    All checks run before any decision; `enforce_gate` then fails the run.
    When event columns are missing, only the column and emptiness checks are
    reported, since the others cannot be evaluated.
    """
    missing = [c for c in EVENT_COLUMNS if c not in listens.columns]
    if missing:
        head = listens.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(len(missing)).cast("bigint").alias("columns_present"),
            F.when(F.col("n") == 0, 1).otherwise(0).cast("bigint").alias("non_empty"),
        )
        return _unpivot_counts(head, ["columns_present", "non_empty"], "check_name")

    totals = gate_totals(listens, tracks, platforms)
    return _unpivot_counts(totals.select(*gate_violations()), GATE_CHECKS, "check_name").where("violations IS NOT NULL")


# Sums behind the two checks on skip rates.
RATE_SUMS = ["skip_true", "skip_known", "algo_rows", "algo_true", "algo_known", "edit_rows", "edit_true", "edit_known"]


def rate_counters() -> list[Column]:
    """Aggregates behind the two checks on skip rates."""
    algo = F.col("stream_source") == F.lit("Algorithmic")
    edit = F.col("stream_source") == F.lit("Editorial")
    return [
        F.count_if("is_skipped").alias("skip_true"),
        F.count("is_skipped").alias("skip_known"),
        F.count_if(algo).alias("algo_rows"),
        F.count_if(algo & F.col("is_skipped")).alias("algo_true"),
        F.count_if(algo & F.col("is_skipped").isNotNull()).alias("algo_known"),
        F.count_if(edit).alias("edit_rows"),
        F.count_if(edit & F.col("is_skipped")).alias("edit_true"),
        F.count_if(edit & F.col("is_skipped").isNotNull()).alias("edit_known"),
    ]


def gate_totals(listens: DataFrame, tracks: DataFrame, platforms: DataFrame, by=(), row_checks=None) -> DataFrame:
    """Counters behind the gate, one row for all events or one per value of `by`."""
    row_checks = row_checks or row_level_checks()
    names = [n for n, _ in row_checks]
    per_key = listens.groupBy(*by, "track_id", "platform_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(pred).alias(name) for name, pred in row_checks], *rate_counters()
    )
    marked = mark_known(
        mark_known(per_key, "track_id", tracks, "track_id", "_track_known"),
        "platform_id",
        platforms,
        "platform_id",
        "_platform_known",
    )
    orphans = {"track_in_tracks": "_track_known", "platform_in_platforms": "_platform_known"}
    return marked.groupBy(*by).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ["rows", *names, *RATE_SUMS]],
        *[
            F.coalesce(F.sum(F.when(~F.col(known), F.col("rows"))), F.lit(0)).cast("bigint").alias(name)
            for name, known in orphans.items()
        ],
    )


def table_level_violations() -> list[Column]:
    """Violations of the checks on all rows together; NULL when a check doesn't apply."""
    skip_rate = _fraction(F.col("skip_true"), F.col("skip_known"))
    algo_rate = _fraction(F.col("algo_true"), F.col("algo_known"))
    edit_rate = _fraction(F.col("edit_true"), F.col("edit_known"))
    return [
        F.when(F.col("rows") == 0, 1).otherwise(0).cast("bigint").alias("non_empty"),
        F.when(F.coalesce(skip_rate.between(0.15, 0.45), F.lit(False)), 0).otherwise(1).alias("skip_rate_plausible"),
        F.when(
            (F.col("algo_rows") > 0) & (F.col("edit_rows") > 0),
            F.when(F.coalesce(algo_rate > edit_rate, F.lit(False)), 0).otherwise(1),
        ).alias("algorithmic_above_editorial"),
    ]


def gate_violations() -> list[Column]:
    """Violations of every check from `gate_totals`."""
    return [
        F.lit(0).cast("bigint").alias("columns_present"),
        *[F.col(n) for n, _ in row_level_checks()],
        "track_in_tracks",
        "platform_in_platforms",
        *table_level_violations(),
    ]


def gate_failures(report: DataFrame, name_col: str = "check_name") -> list[str]:
    """Names of failed checks in a small report (collected to the Spark driver)."""
    return [r[0] for r in report.where(~F.col("passed")).select(name_col).collect()]


def enforce_gate(report: DataFrame, name_col: str = "check_name") -> None:
    """Fail the run when any check of the report failed."""
    failed = gate_failures(report, name_col)
    if failed:
        raise QualityGateError("failed checks: " + ", ".join(failed))
