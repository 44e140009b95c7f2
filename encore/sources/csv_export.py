"""Export tables as headed CSV files that read back to the same rows.

Conventions of the files: one header row of column names, comma separators,
double quotes around values that need them (a quote inside a value is
doubled), dates as yyyy-MM-dd, booleans as True or False, NULL as an empty
field and the empty string as "".  Leading and trailing spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Stand-in the reader gives a quoted empty field, so it can be told from NULL.
_EMPTY_MARK = "\u0000"


def write_csv(frame: DataFrame, path: str) -> None:
    """Write `frame` as headed CSV part files into the new folder `path`.

    The folder must not exist yet; nothing already stored is replaced.
    """
    columns = []
    for field in frame.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        columns.append(c.alias(field.name))
    frame.select(*columns).write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files written by `write_csv` back with their types.

    Values may span lines, so each file is parsed whole by one task; the
    writer emits one file per task, so this keeps the read parallel.
    """
    raw = (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("emptyValue", _EMPTY_MARK)
        .schema(schema)
        .csv(path)
    )
    columns = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        columns.append(c.alias(field.name))
    return raw.select(*columns)


def export_csv(spark: SparkSession, frame: DataFrame, path: str) -> DataFrame:
    """Write `frame` to `path` as headed CSV and return the rows read back."""
    write_csv(frame, path)
    return read_csv(spark, path, frame.schema)


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with names from the header and inferred types."""
    return spark.read.options(**_CSV_OPTIONS).option("inferSchema", "true").csv(path)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType, required=()) -> DataFrame:
    """Read headed CSV files by position against `schema`, failing on bad input.

    A value that does not parse as its column's type fails the read, and a
    NULL in a `required` column raises `LoadRejected`.  One validation pass
    touches every column (a bare count would parse none), then the lazily
    read frame is returned.
    """
    from encore.sources.warehouse import LoadRejected

    frame = (
        spark.read.option("header", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .schema(schema)
        .csv(path)
    )
    probe = frame.agg(
        *[F.count(F.col(c)).alias(f"_seen_{i}") for i, c in enumerate(frame.columns)],
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in required],
    ).first()
    missing = {c: probe[f"_null_{c}"] for c in required if probe[f"_null_{c}"]}
    if missing:
        raise LoadRejected(f"NULL required values: {missing}")
    return frame
