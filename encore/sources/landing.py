"""Land delivered event files: every line, judged and typed, in one table
partitioned by delivered file.

Good rows and rejected lines are two views of that table, so they always stem
from the same delivery: sending a corrected file again replaces all that was
known of it, its old rejects included, and leaves other files untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.joins import checked_broadcast
from encore.sources.drops import judged_lines, rejected_rows, typed_fields
from encore.sources.warehouse import overwrite_mode, register_existing, save_table
from encore.tables import EVENT_COLUMNS

LANDING_DATABASE = "listening_star"
LANDED_TABLE = "delivered_lines"


def replace_partitions(spark: SparkSession, frame: DataFrame, table: str, partition_by: list[str]) -> None:
    """Write `frame` into `table`, replacing only the partitions present in `frame`."""
    if register_existing(spark, table):
        with overwrite_mode(spark, "dynamic"):
            frame.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    else:
        save_table(spark, frame, table, partition_by)


def landed_rows(lines: DataFrame) -> DataFrame:
    """Typed event rows among landed lines, traceable by file_name and line_no."""
    good = lines.where((F.col("kind") == "data") & F.col("reason").isNull())
    return good.select("file_name", "line_no", *EVENT_COLUMNS)


def land_listen_drops(
    spark: SparkSession, drops: DataFrame, database: str = LANDING_DATABASE
) -> tuple[DataFrame, DataFrame]:
    """Land delivered lines; return (landed good rows, rejected lines) of these files.

    Header and empty lines are stored too, so a file that holds nothing else
    still replaces what an earlier delivery of it left.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = f"{database}.{LANDED_TABLE}"
    typed = judged_lines(drops).select("file_name", "line_no", "line", "kind", "reason", *typed_fields())
    replace_partitions(spark, typed, table, ["file_name"])
    files = checked_broadcast(drops.select("file_name").distinct())
    lines = spark.table(table).join(files, "file_name", "left_semi")
    return landed_rows(lines), rejected_rows(lines)
