"""Parse delivered CSV event files, line by line, against the fixed event schema.

Each delivered line is one CSV record of the ten event fields in their stored
order.  Fields are split on commas; a field wholly inside double quotes is
unquoted; a trailing carriage return is removed.  Empty lines and header
lines (the ten column names joined by commas, in any case, after an optional
byte-order mark) are skipped.  A good line has ten fields whose values parse:

    integers  an optional minus and digits, within 64 bits
    dates     a real yyyy-MM-dd day
    booleans  True or False in any case
    empty     NULL, except for user_id, track_id, platform_id and listen_date

Everything runs as column expressions on the executors; no line reaches the
driver.  Domain rules (hour 24, source Podcast) are left to the quality gate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.tables import EVENT_COLUMNS, REQUIRED_EVENT_COLUMNS

HEADER_TEXT = ",".join(EVENT_COLUMNS)

# Parse kind of each event field, by position.
FIELD_KINDS = {
    "user_id": "bigint",
    "track_id": "bigint",
    "platform_id": "bigint",
    "listen_date": "date",
    "listen_hour": "bigint",
    "stream_source": "string",
    "listen_duration_sec": "bigint",
    "is_skipped": "boolean",
    "is_liked": "boolean",
    "is_subscriber": "boolean",
}

_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

REJECT_REASONS = ["field_count", "missing_required", "bad_value"]


def is_integer(value: Column) -> Column:
    return value.rlike(_INTEGER) & value.try_cast("bigint").isNotNull()


def is_decimal(value: Column) -> Column:
    return value.rlike(_DECIMAL) & value.try_cast("double").isNotNull()


def is_boolean(value: Column) -> Column:
    return F.lower(value).isin("true", "false")


def is_date(value: Column) -> Column:
    return value.rlike(_DATE) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()


def is_valid(kind: str, value: Column) -> Column:
    if kind == "bigint":
        return is_integer(value)
    if kind == "date":
        return is_date(value)
    if kind == "boolean":
        return is_boolean(value)
    return F.lit(True)


def typed_value(kind: str, value: Column) -> Column:
    if kind == "bigint":
        return value.try_cast("bigint")
    if kind == "date":
        return F.try_to_date(value, "yyyy-MM-dd")
    if kind == "boolean":
        return F.lower(value) == F.lit("true")
    return value


def unquoted_fields(text: Column) -> Column:
    """Fields of a line, without the quotes around a wholly quoted one."""
    return F.transform(
        F.split(text, ",", -1),
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'), f.substr(F.lit(2), F.length(f) - 2)
        ).otherwise(f),
    )


def split_lines(drops: DataFrame) -> DataFrame:
    """Lines with their unquoted fields and a line kind.

    Output: file_name, line_no, line, fields (array of strings), kind
    ('empty', 'header' or 'data').
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    joined = F.regexp_replace(F.array_join(F.col("fields"), ","), "^﻿", "")
    return (
        drops.select("file_name", "line_no", "line", text.alias("_text"), unquoted_fields(text).alias("fields"))
        .withColumn(
            "kind",
            F.when(F.col("_text") == "", F.lit("empty"))
            .when(F.lower(joined) == F.lit(HEADER_TEXT), F.lit("header"))
            .otherwise(F.lit("data")),
        )
        .drop("_text")
    )


def _field(i: int) -> Column:
    return F.get(F.col("fields"), F.lit(i))


def classify_lines(drops: DataFrame) -> DataFrame:
    """Data lines with their first failing rule (`reason`, NULL when good)."""
    return judged_lines(drops).where(F.col("kind") == "data")


def judged_lines(drops: DataFrame) -> DataFrame:
    """All lines with their kind and, for data lines, the first failing rule as `reason`."""
    lines = split_lines(drops)
    missing = F.lit(False)
    bad = F.lit(False)
    for i, (name, kind) in enumerate(FIELD_KINDS.items()):
        value = _field(i)
        if name in REQUIRED_EVENT_COLUMNS:
            missing = missing | (value == "")
        bad = bad | ((value != "") & ~is_valid(kind, value))
    reason = (
        F.when(F.size("fields") != len(FIELD_KINDS), F.lit("field_count"))
        .when(missing, F.lit("missing_required"))
        .when(bad, F.lit("bad_value"))
    )
    return lines.withColumn("reason", F.when(F.col("kind") == "data", reason))


def typed_rows(classified: DataFrame) -> DataFrame:
    """Typed event rows of the good lines among classified lines."""
    return classified.where(F.col("reason").isNull()).select("file_name", "line_no", *typed_fields())


def typed_fields() -> list[Column]:
    """The ten fields of a good line, typed; an empty field is NULL."""
    return [
        F.when(_field(i) != "", typed_value(kind, _field(i))).cast(kind).alias(name)
        for i, (name, kind) in enumerate(FIELD_KINDS.items())
    ]


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Failing lines among classified lines, with the original text and reason."""
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def parse_listen_drops(drops: DataFrame) -> DataFrame:
    """Typed event rows of the good lines, with file_name and line_no."""
    return typed_rows(classify_lines(drops))


def reject_drop_lines(drops: DataFrame) -> DataFrame:
    """Lines that fail parsing, with the original text and one reason each."""
    return rejected_rows(classify_lines(drops))


def infer_drop_schema(drops: DataFrame) -> DataFrame:
    """A type per field position, judged over all non-empty values of ten-field lines.

    The first of bigint, double, boolean, date that every non-empty value
    satisfies, else string (also for a column with no value).  One pass with
    six counters per position.
    """
    lines = split_lines(drops).where((F.col("kind") == "data") & (F.size("fields") == len(FIELD_KINDS)))
    counters = []
    for i in range(len(FIELD_KINDS)):
        v = _field(i)
        filled = v != ""
        counters += [
            F.count_if(filled).alias(f"filled_{i}"),
            F.count_if(~filled).alias(f"empty_{i}"),
            F.count_if(filled & is_integer(v)).alias(f"int_{i}"),
            F.count_if(filled & is_decimal(v)).alias(f"dec_{i}"),
            F.count_if(filled & is_boolean(v)).alias(f"bool_{i}"),
            F.count_if(filled & is_date(v)).alias(f"date_{i}"),
        ]
    wide = lines.agg(*counters)

    def inferred(i: int) -> Column:
        n = F.col(f"filled_{i}")
        return (
            F.when(n == 0, F.lit("string"))
            .when(F.col(f"int_{i}") == n, F.lit("bigint"))
            .when(F.col(f"dec_{i}") == n, F.lit("double"))
            .when(F.col(f"bool_{i}") == n, F.lit("boolean"))
            .when(F.col(f"date_{i}") == n, F.lit("date"))
            .otherwise(F.lit("string"))
        )

    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("bigint").alias("position"),
                F.lit(name).alias("column_name"),
                inferred(i).alias("inferred_type"),
                F.col(f"empty_{i}").cast("bigint").alias("null_count"),
            )
            for i, name in enumerate(FIELD_KINDS)
        ]
    )
    return wide.select(F.inline(rows))
