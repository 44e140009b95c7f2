"""Jobs that store data: the star load, the date-partitioned fact, the CSV
export, the chart datasets and the daily KPI table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import charts as c
from encore.operators.reach import reach_bitmaps, reach_report, slicer_measures
from encore.operators.staging import event_calendar, stage_listens
from encore.sources.csv_export import export_csv
from encore.plans.models import build_models_from
from encore.sources.publishing import REPORT_DATABASE, publish_model, require_published
from encore.sources.warehouse import (
    STAR_DATABASE,
    load_star_schema as load_star,
    new_work_path,
    read_fact,
    save_table,
    table_counts,
    write_partitioned_fact,
)
from encore.tables import Star

CHARTS_DATABASE = "listening_charts"


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the star's tables with typed copies; report loaded and rejected rows."""
    star = Star(spark, folder)
    return load_star(spark, star.listens, star.tracks, star.platforms, star.calendar)


def write_partitioned_listens(spark: SparkSession, folder: str, database: str = STAR_DATABASE) -> DataFrame:
    """Store every event row partitioned by day; return row counts per day read back."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = f"{database}.listens_by_day"
    write_partitioned_fact(Star(spark, folder).listens, table)
    return read_fact(spark, table).groupBy("listen_date").agg(F.count(F.lit(1)).alias("row_count"))


def export_listens_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the raw event table as headed CSV and return the rows read back."""
    return export_csv(spark, Star(spark, folder).listens, new_work_path(spark, "listens_csv"))


CHART_DATASETS = ["skip_rate_by_source", "monthly_streams", "track_monthly_trend", "frontline_share"]


def export_chart_data(
    spark: SparkSession, listens: DataFrame, tracks: DataFrame, database: str = CHARTS_DATABASE
) -> DataFrame:
    """Store the four chart datasets as tables (replaced) and report their row counts."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    frames = {
        "skip_rate_by_source": c.skip_rate_by_source(listens),
        "monthly_streams": c.monthly_streams(listens),
        "track_monthly_trend": c.track_monthly_trend(listens, 50),
        "frontline_share": c.frontline_share(listens, tracks),
    }
    for name, frame in frames.items():
        save_table(spark, frame, f"{database}.{name}")
    return table_counts(spark, [(n, f"{database}.{n}") for n in CHART_DATASETS]).select(
        F.col("table_name").alias("dataset"), "row_count"
    )


def chart_data_export(spark: SparkSession, folder: str) -> DataFrame:
    """Produce and store the four chart datasets from the folder's raw events."""
    star = Star(spark, folder)
    return export_chart_data(spark, star.listens, star.tracks)


def publish_report_model(spark: SparkSession, folder: str, database: str = REPORT_DATABASE) -> DataFrame:
    """Publish the report's five tables from sound events and build the models on them."""
    star = Star(spark, folder)
    outcome = publish_model(
        spark, star.listens, star.listeners, star.tracks, star.platforms, star.calendar, database
    )
    if outcome.where("NOT published").isEmpty():
        build_models_from(spark, spark.table(f"{database}.fct_streams"), spark.table(f"{database}.dim_track"), f"{database}_models")
    return outcome


def nightly_report(spark: SparkSession, folder: str) -> DataFrame:
    """`publish_report_model` for schedulers: raises an error if the gate fails."""
    outcome = publish_report_model(spark, folder)
    require_published(outcome)
    return outcome


def build_calendar(spark: SparkSession, folder: str, database: str = STAR_DATABASE) -> DataFrame:
    """Replace the star's calendar by one that covers every year with events; return its days."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    save_table(spark, event_calendar(Star(spark, folder).listens), f"{database}.dim_time")
    return spark.table(f"{database}.dim_time")


def report_slicer_measures(spark: SparkSession, folder: str, database: str = REPORT_DATABASE) -> DataFrame:
    """Store the measures under every setting of the report's slicers as one table and return it."""
    star = Star(spark, folder)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    measures = slicer_measures(stage_listens(star.listens, keep_revenue=True), star.listeners, star.tracks)
    save_table(spark, measures, f"{database}.slicer_measures")
    return spark.table(f"{database}.slicer_measures")


def active_users_by_grain(spark: SparkSession, folder: str, database: str = REPORT_DATABASE) -> DataFrame:
    """Store each day's users per platform as bitmaps; read active users of every grain from them."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    bitmaps = reach_bitmaps(stage_listens(Star(spark, folder).listens, keep_revenue=True))
    save_table(spark, bitmaps, f"{database}.user_bitmaps")
    return reach_report(spark.table(f"{database}.user_bitmaps"))
