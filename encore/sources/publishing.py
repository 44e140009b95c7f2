"""Publish the report's tables, and keep the raw event fact complete.

The published model holds only events that pass every row-level check; all
others are set aside with the reason.  It is replaced only if the events that
would be stored pass the checks on skip rates, so a bad delivery never reaches
the report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.joins import checked_broadcast
from encore.operators.quality import QualityGateError, rate_counters, row_level_checks, table_level_violations
from encore.sources.drops import classify_lines, rejected_rows, typed_rows
from encore.sources.warehouse import save_table, store_fact, store_version, switch_to, write_partitioned_fact
from encore.tables import EVENT_COLUMNS

REPORT_DATABASE = "listening_report"
RAW_DATABASE = "listening_raw"


def judged_events(listens: DataFrame, tracks: DataFrame, platforms: DataFrame) -> DataFrame:
    """`listens` with `reason`: the row-level checks that a row fails, NULL for a sound row."""
    out, checks = listens, row_level_checks()
    for dim, key, name in ((tracks, "track_id", "track_in_tracks"), (platforms, "platform_id", "platform_in_platforms")):
        known = dim.where(F.col(key).isNotNull()).select(key).distinct().withColumn(f"_{name}", F.lit(True))
        out = out.join(checked_broadcast(known), key, "left")
        checks = [*checks, (name, F.col(f"_{name}").isNull())]
    reason = F.concat_ws(", ", *[F.when(fails, F.lit(name)) for name, fails in checks])
    return out.select(*listens.columns, F.nullif(reason, F.lit("")).alias("reason"))


def judged_keys(dimension: DataFrame) -> DataFrame:
    """`dimension` with `reason`: NULL for one row of each value of its first column."""
    key, *others = dimension.columns
    place = F.row_number().over(Window.partitionBy(key).orderBy(*others))
    return dimension.withColumn("reason", F.when(place > 1, F.lit(f"repeated {key}")))


def publish_model(
    spark: SparkSession,
    listens: DataFrame,
    listeners: DataFrame,
    tracks: DataFrame,
    platforms: DataFrame,
    calendar: DataFrame,
    database: str = REPORT_DATABASE,
) -> DataFrame:
    """Replace the five report tables, unless the events to be stored fail the gate.

    Returns (table_name, source_rows, stored_rows, set_aside_rows, published).
    The gate's report is stored as `gate_report` before anything is replaced,
    and rows left out as `<table>_set_aside`.  All other tables change together.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    judged = {
        "dim_user": judged_keys(listeners),
        "dim_track": judged_keys(tracks),
        "dim_platform": judged_keys(platforms),
        "dim_time": judged_keys(calendar),
        "fct_streams": judged_events(listens, tracks, platforms),
    }
    sound = judged["fct_streams"].where("reason IS NULL")
    violations = sound.agg(F.count(F.lit(1)).alias("rows"), *rate_counters()).select(*table_level_violations())
    checks = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("violations")) for c in violations.columns])
    report = violations.select(F.inline(checks)).where("violations IS NOT NULL")
    save_table(spark, report.withColumn("passed", F.col("violations") == 0), f"{database}.gate_report")
    published = spark.table(f"{database}.gate_report").where("NOT passed").isEmpty()

    counts, versions = [], []
    for name, rows in judged.items():
        versions.append(store_version(spark, rows.where("reason IS NOT NULL"), f"{database}.{name}_set_aside"))
        if published:
            accepted, table = rows.where("reason IS NULL").drop("reason"), f"{database}.{name}"
            versions.append(store_fact(accepted, table) if name == "fct_streams" else store_version(spark, accepted, table))
        counts.append(
            rows.agg(F.count(F.lit(1)).alias("source_rows"), F.count("reason").alias("set_aside_rows")).select(
                F.lit(name).alias("table_name"),
                "source_rows",
                (F.col("source_rows") - F.col("set_aside_rows")).alias("stored_rows"),
                "set_aside_rows",
                F.lit(published).alias("published"),
            )
        )
    switch_to(spark, versions)
    return reduce(DataFrame.union, counts)


def require_published(outcome: DataFrame) -> None:
    """End a scheduled run with an error if the gate kept the model from being replaced."""
    if not outcome.where("NOT published").isEmpty():
        raise QualityGateError("the report model was not published; see its table gate_report")


def append_delivered_events(
    spark: SparkSession, listens: DataFrame, drops: DataFrame, database: str = RAW_DATABASE
) -> DataFrame:
    """Store the raw fact: all `listens` and every good delivered line, partitioned by day.

    The fact `events` and the bad lines, `rejected_lines`, are replaced in full
    from the two sources.  So landing the same files again changes nothing, a
    file that was sent again brings only its new lines, and a run that was
    stopped is simply started again.  Returns rows before, added and after, as
    stored, for each day that gained events.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    columns = [*EVENT_COLUMNS, "revenue_cents"]
    lines = classify_lines(drops)
    save_table(spark, rejected_rows(lines), f"{database}.rejected_lines")
    delivered = typed_rows(lines).withColumn("revenue_cents", F.lit(None).cast("bigint"))
    events = listens.select(*columns, F.lit(False).alias("delivered")).union(
        delivered.select(*columns, F.lit(True).alias("delivered"))
    )
    write_partitioned_fact(events, f"{database}.events")
    per_day = spark.table(f"{database}.events").where("listen_date IS NOT NULL").groupBy("listen_date")
    return (
        per_day.agg(
            F.count_if(~F.col("delivered")).alias("rows_before"),
            F.count_if("delivered").alias("rows_added"),
            F.count(F.lit(1)).alias("rows_after"),
        )
        .where("rows_added > 0")
    )
