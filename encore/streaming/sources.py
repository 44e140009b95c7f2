"""Event streams and the idempotent sinks the incremental jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.joins import checked_broadcast
from encore.sources.warehouse import work_dir

LISTENS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("platform_id", T.LongType()),
        T.StructField("listen_date", T.DateType()),
        T.StructField("listen_hour", T.LongType()),
        T.StructField("stream_source", T.StringType()),
        T.StructField("listen_duration_sec", T.LongType()),
        T.StructField("is_skipped", T.BooleanType()),
        T.StructField("is_liked", T.BooleanType()),
        T.StructField("is_subscriber", T.BooleanType()),
        T.StructField("revenue_cents", T.LongType()),
    ]
)


def read_event_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet event files arriving in `folder` as a stream, in file order.

    `file_pattern` limits the stream to matching file names, for folders that
    hold other tables too.
    """
    reader = spark.readStream.schema(LISTENS_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_input(spark: SparkSession, table_path: str) -> tuple[str, str | None]:
    """(folder, file pattern) to stream a table stored as one file or a folder.

    Spark lists the table, so this works on any storage that Spark reads.
    """
    stored_file = spark.read.parquet(table_path).inputFiles()[:1]
    name = os.path.basename(table_path)
    if stored_file and os.path.basename(stored_file[0]) == name:
        return os.path.dirname(table_path), name
    return table_path, None


# Raise when a streaming query's state or output layout changes, so new code
# never resumes from a checkpoint written by an incompatible query.
STATE_LAYOUT_VERSION = 3


def job_state_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for one job's checkpoint and output over one source.

    Keyed by the source path and the state layout version, so a rerun over the
    same source resumes from its checkpoint, and runs over different sources
    (or with an incompatible query) never share state.
    """
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{work_dir(spark)}/streams/{job}/v{STATE_LAYOUT_VERSION}/{key}"


def append_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append a batch's rows under its batch id, stamped with the write time.

    Nothing is ever replaced.  A batch replayed after a failure is written
    again with a later stamp, and readers keep only the latest attempt of each
    batch, so every batch counts exactly once.
    """
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .withColumn("written_at", F.current_timestamp())
        .write.mode("append")
        .partitionBy("batch_id")
        .parquet(path)
    )


def stored_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows (`schema`, a DDL string) of the latest attempt of every batch."""
    log = spark.read.schema(f"{schema}, batch_id bigint, written_at timestamp").parquet(path)
    last = log.groupBy("batch_id").agg(F.max("written_at").alias("written_at"))
    return log.join(checked_broadcast(last), ["batch_id", "written_at"], "left_semi").drop("batch_id", "written_at")
