"""Jobs over the delivered CSV event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators.file_gate import events_by_header, gate_files, headed_lines
from encore.operators.joins import checked_broadcast
from encore.sources import drops as d
from encore.sources.landing import land_listen_drops
from encore.sources.publishing import RAW_DATABASE, append_delivered_events as append
from encore.sources.star_folders import load_star_folders as load_folders, require_loaded
from encore.sources.warehouse import save_table
from encore.tables import Star


def load_listen_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Land the delivered files; return their typed good rows as stored."""
    good, _ = land_listen_drops(spark, Star(spark, folder).listen_drops)
    return good


def reject_drop_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Land the delivered files; return their quarantined lines with reasons."""
    _, bad = land_listen_drops(spark, Star(spark, folder).listen_drops)
    return bad


def infer_drop_schema(spark: SparkSession, folder: str) -> DataFrame:
    """A type per delivered field position."""
    return d.infer_drop_schema(Star(spark, folder).listen_drops)


def append_delivered_events(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw fact with all delivered events; return what every day gained."""
    star = Star(spark, folder)
    return append(spark, star.listens, star.listen_drops)


def gate_delivered_files(spark: SparkSession, folder: str, database: str = RAW_DATABASE) -> DataFrame:
    """Judge every delivered file by its own header; store the report and the events of sound files."""
    star = Star(spark, folder)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    save_table(spark, gate_files(star.listen_drops, star.tracks, star.platforms), f"{database}.file_gate_report")
    report = spark.table(f"{database}.file_gate_report")
    admitted = checked_broadcast(report.where("admitted").select("file_name").distinct())
    events = events_by_header(*headed_lines(star.listen_drops)).drop("missing")
    save_table(spark, events.join(admitted, "file_name", "left_semi"), f"{database}.admitted_events")
    return report


def load_star_folders(spark: SparkSession, folder: str, fact_file: str | None = None) -> DataFrame:
    """Gate, load and build every delivered star export; report each folder's stages."""
    return load_folders(spark, Star(spark, folder).star_files, fact_file)


def nightly_exports(spark: SparkSession, folder: str, fact_file: str | None = None) -> DataFrame:
    """`load_star_folders` for schedulers: raises an error if any folder fails."""
    report = load_star_folders(spark, folder, fact_file)
    require_loaded(report)
    return report
