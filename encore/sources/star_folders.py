"""Run whole star exports, delivered as folders of CSV files, through gate, load and build.

Every folder is judged and stored on its own, with its own catalog, but all
folders go through each stage together: rows carry their folder, and keys only
match within it.  So many small folders cost no more jobs than one, and a large
folder is spread over the cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.rates import completion_ratio, engaged_flag
from encore.operators.file_gate import gate_headed_files, own_key
from encore.operators.joins import checked_broadcast, skew_split_join
from encore.operators.marts import discovery_mart
from encore.operators.model_tests import run_model_tests
from encore.operators.quality import QualityGateError
from encore.sources.drops import FIELD_KINDS, is_valid, typed_value
from encore.sources.warehouse import (
    REQUIRED_COLUMNS,
    STAR_TABLES,
    new_work_path,
    ordered_by_day,
    store_version,
    switch_to,
)

EXPORTS_DATABASE = "listening_exports"

DIMENSION_FILES = {"dim_track": "D_Tracks.csv", "dim_platform": "D_Platform.csv", "dim_time": "D_Time.csv"}
FACT_FILES = ["F_Streams.csv", "sample/F_Streams_sample.csv"]  # the first one present is used

# Columns of each table's files, in order, with their kinds of value.
FILE_COLUMNS = {
    table: dict(column.split() for column in STAR_TABLES[table].lower().split(", ")) for table in DIMENSION_FILES
} | {"fct_streams": FIELD_KINDS}

# A field in double quotes, which may hold commas and doubled quotes, or anything up to the next comma.
_FIELD = r'("[^"]*(?:""[^"]*)*"|[^,]*),'


def csv_fields(text: Column) -> Column:
    """Fields of a CSV line, without the quotes around a wholly quoted one."""
    fields = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_FIELD), F.lit(1))
    quoted = r'^"([\s\S]*)"\z'
    return F.transform(fields, lambda f: F.when(f.rlike(quoted), F.replace(F.regexp_extract(f, quoted, 1), F.lit('""'), F.lit('"'))).otherwise(f))


def folder_files(files: DataFrame, fact_file: str | None = None) -> DataFrame:
    """(folder, fact_file, missing) for each folder: the fact file to use and how many files are absent."""
    candidates = [fact_file, *FACT_FILES] if fact_file else FACT_FILES

    def present(name: str) -> Column:
        return F.max(F.when(F.col("file_name") == name, F.col("file_name")))

    found = {table: present(name) for table, name in DIMENSION_FILES.items()}
    fact = F.coalesce(*[present(name) for name in candidates])
    missing = reduce(lambda a, b: a + b, [c.isNull().cast("bigint") for c in (fact, *found.values())])
    return files.groupBy("folder").agg(fact.alias("fact_file"), missing.alias("missing"))


def split_files(spark: SparkSession, files: DataFrame, folders: DataFrame) -> DataFrame:
    """Lines with content of the files in use: (folder, table_name, line_no, text, fields).

    Each line is split once and kept in the work folder, since every stage reads the fields.
    """
    used = F.when(F.col("file_name") == F.col("fact_file"), F.lit("fct_streams"))
    for table, name in DIMENSION_FILES.items():
        used = used.when(F.col("file_name") == name, F.lit(table))
    text = F.regexp_replace("line", r"\r\z", "")
    lines = (
        files.join(checked_broadcast(folders.select("folder", "fact_file")), "folder")
        .select("folder", used.alias("table_name"), "line_no", text.alias("text"), csv_fields(text).alias("fields"))
        .where("table_name IS NOT NULL")
    )
    path = new_work_path(spark, "export_lines")
    lines.write.parquet(path)
    return spark.read.schema(lines.schema).parquet(path).where(F.array_join("fields", ",") != "")


def headed_tables(lines: DataFrame) -> DataFrame:
    """(folder, table_name, header, header_line): the first line with content names the columns."""
    first = F.min(F.struct("line_no", "text")).alias("first")
    return lines.groupBy("folder", "table_name").agg(first).select(
        "folder",
        "table_name",
        csv_fields(F.regexp_replace("first.text", "^\ufeff", "")).alias("header"),
        F.col("first.line_no").alias("header_line"),
    )


def named_keys(rows: DataFrame, table: str, key: str) -> DataFrame:
    """(file_name, key) of a dimension: its keys by the name in the file's own header, per folder."""
    value = F.get("fields", F.array_position("header", F.lit(key)).cast("int") - 1)
    typed = F.when(is_valid("bigint", value), typed_value("bigint", value))
    return rows.where(F.col("table_name") == table).select(F.col("folder").alias("file_name"), typed.alias(key))


def judged_rows(rows: DataFrame, table: str) -> DataFrame:
    """Rows of one table, typed by position, with `reason` where one doesn't fit."""
    columns, required = FILE_COLUMNS[table], REQUIRED_COLUMNS[table]
    place = {c: F.get("fields", F.lit(i)) for i, c in enumerate(columns)}
    missing = reduce(lambda a, b: a | b, [place[c] == "" for c in required])
    bad = reduce(lambda a, b: a | b, [(v != "") & ~is_valid(columns[c], v) for c, v in place.items()])
    reason = (
        F.when(F.size("fields") != len(columns), "field_count").when(missing, "missing_required").when(bad, "bad_value")
    )
    typed = [F.when(v != "", typed_value(columns[c], v)).cast(columns[c]).alias(c) for c, v in place.items()]
    return rows.where(F.col("table_name") == table).select(
        "folder", "fact_file", "line_no", "fields", reason.alias("reason"), *typed
    )


def enriched_by_folder(events: DataFrame, tracks: DataFrame) -> DataFrame:
    """Staged events of all folders with completion ratio and engaged flag from their own catalog."""
    catalog = tracks.select(own_key("track_id", "folder").alias("_key"), F.col("total_duration_sec").alias("_length"))
    joined = skew_split_join(events.withColumn("_key", own_key("track_id", "folder")), catalog, "_key", "left")
    return joined.select(
        *events.columns,
        completion_ratio("listen_duration_sec", "_length").alias("completion_ratio"),
        engaged_flag("is_skipped", "listen_duration_sec", "_length").alias("is_engaged_stream"),
    )


def load_star_folders(
    spark: SparkSession, files: DataFrame, fact_file: str | None = None, database: str = EXPORTS_DATABASE
) -> DataFrame:
    """Gate, load and build every export among `files` (folder, file_name, line_no, line).

    The fact is the file named `fact_file` where a folder has it, else the full
    one, else the sample.  Returns (folder, stage, fact_file, status,
    failures) with the stages validate, load and build; what follows a failed
    stage is skipped.  Stored, each with its folder: the stars of folders whose
    lines all fit, their enriched events and per-source marts, the lines that
    don't fit (`rejected_lines`) and this report (`folder_report`).  A run
    replaces all of them together at its end.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    folders = folder_files(files, fact_file)
    lines = split_files(spark, files, folders)
    headers = headed_tables(lines)
    rows = lines.join(checked_broadcast(headers), ["folder", "table_name"]).where("line_no > header_line")
    fact_lines = [x.where("table_name = 'fct_streams'").withColumnRenamed("folder", "file_name") for x in (headers, lines)]
    gate = gate_headed_files(
        *fact_lines, named_keys(rows, "dim_track", "track_id"), named_keys(rows, "dim_platform", "platform_id")
    )
    # a fact without any line has no report: not one of its columns is there
    judged = gate.groupBy(F.col("file_name").alias("folder")).agg(F.count_if(~F.col("passed")).alias("failed"))
    failures = F.when(F.col("missing") > 0, F.col("missing")).otherwise(F.coalesce("failed", F.lit(1)))
    validated = folders.join(judged, "folder", "left").select("folder", "fact_file", failures.alias("validate"))
    validated = store_version(spark, validated, f"{database}.folder_gate").read(spark)

    admitted = validated.where("validate = 0")
    sound = rows.join(checked_broadcast(admitted.select("folder", "fact_file")), "folder")
    judged_tables = {name: judged_rows(sound, name) for name in FILE_COLUMNS}
    misfits = [
        part.where("reason IS NOT NULL").select("folder", file_name.alias("file_name"), "line_no", "fields", "reason")
        for part, file_name in zip(judged_tables.values(), [*map(F.lit, DIMENSION_FILES.values()), F.col("fact_file")])
    ]
    rejected = store_version(spark, reduce(DataFrame.union, misfits), f"{database}.rejected_lines")
    per_folder = rejected.read(spark).groupBy("folder").agg(F.count(F.lit(1)).alias("misfits"))
    loaded = admitted.join(per_folder, "folder", "left").select("folder", F.coalesce("misfits", F.lit(0)).alias("load"))
    whole = loaded.where("load = 0")

    stored = {}
    for name, part in judged_tables.items():
        fitting = part.join(checked_broadcast(whole.select("folder")), "folder", "left_semi").select("folder", *FILE_COLUMNS[name])
        frame, days = (ordered_by_day(fitting), ["listen_date"]) if name == "fct_streams" else (fitting, [])
        stored[name] = store_version(spark, frame, f"{database}.{name}", days)
    fact, tracks = stored["fct_streams"].read(spark), stored["dim_track"].read(spark)
    events = fact.where("listen_duration_sec >= 0")
    enriched = store_version(spark, enriched_by_folder(events, tracks), f"{database}.enriched_streams")
    mart = store_version(spark, discovery_mart(enriched.read(spark), ["folder"]), f"{database}.mart_discovery_efficiency")
    tests = run_model_tests(
        enriched.read(spark).withColumn("track_id", own_key("track_id", "folder")),
        tracks.withColumn("track_id", own_key("track_id", "folder")),
        mart.read(spark),
        ["folder"],
    )
    broken = tests.where("NOT passed").groupBy("folder").agg(F.count(F.lit(1)).alias("broken"))
    built = whole.join(broken, "folder", "left").select("folder", F.coalesce("broken", F.lit(0)).alias("build"))

    stages = validated.join(loaded, "folder", "left").join(built, "folder", "left")
    listed = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("failures")) for s in ("validate", "load", "build")])
    status = F.when(F.col("failures").isNull(), "skipped").when(F.col("failures") == 0, "passed").otherwise("failed")
    report = stages.select("folder", "fact_file", F.inline(listed)).select("folder", "stage", "fact_file", status.alias("status"), "failures")
    report = store_version(spark, report, f"{database}.folder_report")
    switch_to(spark, [*stored.values(), rejected, enriched, mart, report])
    return report.read(spark)


def require_loaded(report: DataFrame) -> None:
    """End a scheduled run with an error that names the folders in which a stage failed."""
    failed = [f"{r.folder} ({r.stage})" for r in report.where("status = 'failed'").orderBy("folder").collect()]
    if failed:
        raise QualityGateError("exports with failures: " + ", ".join(failed))
