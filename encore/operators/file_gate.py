"""The quality gate over delivered CSV files, each read by its own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.joins import join_dimension
from encore.operators.quality import GATE_CHECKS, gate_totals, gate_violations, row_level_checks
from encore.sources.drops import FIELD_KINDS, is_valid, typed_value, unquoted_fields
from encore.tables import EVENT_COLUMNS


def headed_lines(drops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(files with their header, lines of events): the first line with content is a file's header.

    files: file_name, header (column names, null without any line) and
    header_line.  lines: file_name, line_no and the line's fields.
    """
    text = F.regexp_replace("line", r"\r\z", "")
    filled = F.array_join(unquoted_fields(text), ",") != ""
    first = F.min(F.when(filled, F.struct("line_no", text.alias("text")))).alias("first")
    files = drops.groupBy("file_name").agg(first).select(
        "file_name",
        unquoted_fields(F.regexp_replace("first.text", "^﻿", "")).alias("header"),
        F.col("first.line_no").alias("header_line"),
    )
    return files, drops.where(filled).select("file_name", "line_no", unquoted_fields(text).alias("fields"))


def events_by_header(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Events of all files whose header names every event column.

    Columns: file_name, line_no, the typed event columns (NULL when empty or
    not of the column's type) and `missing`, the columns without any value.
    """
    headed = join_dimension(lines, files, "file_name").where(F.col("line_no") > F.col("header_line"))
    place = {c: F.array_position("header", F.lit(c)).cast("int") for c in EVENT_COLUMNS}
    raw = headed.where(F.size(F.array_intersect("header", F.array(*map(F.lit, EVENT_COLUMNS)))) == len(EVENT_COLUMNS))
    values = raw.select("file_name", "line_no", *[F.nullif(F.get("fields", p - 1), F.lit("")).alias(c) for c, p in place.items()])
    return values.select(
        "file_name",
        "line_no",
        *[F.when(is_valid(kind, F.col(c)), typed_value(kind, F.col(c))).alias(c) for c, kind in FIELD_KINDS.items()],
        F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in EVENT_COLUMNS])).alias("missing"),
    )


def own_key(key: str, owner: str) -> Column:
    """A key that is only equal within one owner, such as the tracks of one file; NULL stays NULL."""
    return F.concat(F.col(key).cast("string"), F.lit("\n"), F.col(owner))


def gate_files(drops: DataFrame, tracks: DataFrame, platforms: DataFrame) -> DataFrame:
    """`gate_headed_files` for files given by their lines."""
    return gate_headed_files(*headed_lines(drops), tracks, platforms)


def gate_headed_files(files: DataFrame, lines: DataFrame, tracks: DataFrame, platforms: DataFrame) -> DataFrame:
    """(file_name, check_name, violations, passed, admitted): every gate check of every file.

    A file without all event columns has one row, `columns_present`.  Values
    of a wrong type aren't missing, but fail the checks that read them.  Tracks
    and platforms with a column file_name count for the events of that file alone.
    """
    checks = row_level_checks(lambda c: F.array_contains("missing", c))
    events = events_by_header(files, lines)
    if "file_name" in tracks.columns:
        events, tracks = (x.withColumn("track_id", own_key("track_id", "file_name")) for x in (events, tracks))
    if "file_name" in platforms.columns:
        events, platforms = (x.withColumn("platform_id", own_key("platform_id", "file_name")) for x in (events, platforms))
    totals = gate_totals(events, tracks, platforms, ["file_name"], checks)
    named = F.coalesce(F.size(F.array_intersect("header", F.array(*map(F.lit, EVENT_COLUMNS)))), F.lit(0))
    absent = files.select("file_name", F.greatest(len(EVENT_COLUMNS) - named, F.lit(0)).cast("bigint").alias("absent"))
    # files without events have no totals and count as zero
    judged = absent.join(totals, "file_name", "left").fillna(0).select("file_name", "absent", *gate_violations())
    counts = [
        F.struct(
            F.lit(c).alias("check_name"),
            F.when(F.col("absent") == 0, F.col(c).cast("bigint")).alias("violations") if c != "columns_present" else F.col("absent").alias("violations"),
        )
        for c in GATE_CHECKS
    ]
    reported = F.filter(F.array(*counts), lambda x: x["violations"].isNotNull())
    return (
        judged.select("file_name", reported.alias("checks"))
        .select("file_name", F.forall("checks", lambda x: x["violations"] == 0).alias("admitted"), F.inline("checks"))
        .select("file_name", "check_name", "violations", (F.col("violations") == 0).alias("passed"), "admitted")
    )
