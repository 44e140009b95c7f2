"""The star schema in the session catalog: namespaces, typed tables and the
date-partitioned event fact.

Every rebuild of a table writes a folder of its own, and the catalog is pointed
to it at the end.  So a rebuild that stops leaves the old table, frames that
were read before stay readable, and several tables can change together.  Row
counts are read back from storage.
"""

from __future__ import annotations

import json
import time
import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.tables import EVENT_COLUMNS, REQUIRED_EVENT_COLUMNS

STAR_DATABASE = "listening_star"

# DDL of the star: the raw fact and three dimensions.
STAR_TABLES = {
    "dim_track": "track_id BIGINT, track_title STRING, artist_id BIGINT, main_genre STRING, "
    "total_duration_sec BIGINT, is_frontline BOOLEAN",
    "dim_platform": "platform_id BIGINT, service_name STRING",
    "dim_time": "time_key DATE, year BIGINT, month BIGINT, day_of_week STRING, is_weekend BOOLEAN",
    "fct_streams": "user_id BIGINT, track_id BIGINT, platform_id BIGINT, listen_hour BIGINT, "
    "stream_source STRING, listen_duration_sec BIGINT, is_skipped BOOLEAN, is_liked BOOLEAN, "
    "is_subscriber BOOLEAN, revenue_cents BIGINT, listen_date DATE",
}

# Required (non-NULL) columns per star table.
REQUIRED_COLUMNS = {
    "dim_track": ["track_id"],
    "dim_platform": ["platform_id"],
    "dim_time": ["time_key"],
    "fct_streams": REQUIRED_EVENT_COLUMNS,
}


class LoadRejected(RuntimeError):
    """Raised when input rows lack a value in a required column; nothing is written."""


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate and exported files.

    The cluster's checkpoint folder (spark.checkpoint.dir) when set, else a
    folder under the catalog's warehouse; both live on shared storage.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext (Spark Connect)
            folder = None
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_encore_work"
    return folder.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def table_location(spark: SparkSession, table: str) -> str:
    """Storage folder of `database.name` under the catalog's warehouse."""
    database, name = table.split(".", 1)
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database}.db/{name}"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Run statements with a session setting changed, and put it back."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def overwrite_mode(spark: SparkSession, mode: str):
    """Run a write with the session's partition overwrite mode set to `mode`.

    The mode is read from the session by writes into catalog tables; setting
    it as a writer option instead would be stored with the table and override
    every later write.
    """
    return session_setting(spark, "spark.sql.sources.partitionOverwriteMode", mode)


@dataclass(frozen=True)
class Version:
    """Stored rows of a table: a folder that is written once and never changed by a rebuild."""

    table: str
    path: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)


VERSION_LOG_SCHEMA = "table_name string, path string, columns string, partition_by array<string>, saved_at bigint"


def version_log(spark: SparkSession) -> str:
    """Folder that records which version of each table became current, and when."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_encore_versions"


def store_version(spark: SparkSession, frame: DataFrame, table: str, partition_by=()) -> Version:
    """Write `frame` into a new folder of `table`; the table itself stays as it is."""
    path = f"{table_location(spark, table)}/{uuid.uuid4().hex}"
    writer = frame.write.partitionBy(*partition_by) if partition_by else frame.write
    writer.parquet(path)
    fields = sorted(frame.schema.fields, key=lambda f: f.name in partition_by)  # partition columns come last
    return Version(table, path, T.StructType([T.StructField(f.name, f.dataType) for f in fields]), tuple(partition_by))


def point_table(spark: SparkSession, version: Version) -> None:
    """Make the catalog's table read the rows of `version`."""
    table, columns = version.table, spark.catalog.listColumns(version.table) if spark.catalog.tableExists(version.table) else []
    known = [(c.name, c.dataType, c.isPartition) for c in columns]
    if known == [(f.name, f.dataType.simpleString(), f.name in version.partition_by) for f in version.schema]:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version.path}'")
        return
    spark.sql(f"DROP TABLE IF EXISTS {table}")  # forgets the entry; the files stay
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in version.schema)
    partition = f" PARTITIONED BY ({', '.join(version.partition_by)})" if version.partition_by else ""
    # the partitions are those in the folder, so a frame keeps to the folder it was read from
    with session_setting(spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
        spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet{partition} LOCATION '{version.path}'")


def switch_to(spark: SparkSession, versions: list[Version]) -> None:
    """Make all `versions` current together.

    They are recorded in one write first: a session that starts later finds
    all of them or none.  Frames read from earlier versions stay readable.
    """
    now = time.time_ns()
    rows = [(v.table, v.path, v.schema.json(), list(v.partition_by), now) for v in versions]
    spark.createDataFrame(rows, VERSION_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(version_log(spark))
    for version in versions:
        point_table(spark, version)


def save_table(spark: SparkSession, frame: DataFrame, table: str, partition_by=()) -> None:
    """Replace `table` with `frame` in full, once all of it is stored."""
    switch_to(spark, [store_version(spark, frame, table, partition_by)])


def table_versions(spark: SparkSession) -> DataFrame:
    """Every version that ever was current: (table_name, path, saved_at, is_current).

    Folders of versions that are not current can be deleted once nothing reads
    them any more; this library never does so.
    """
    log = spark.read.schema(VERSION_LOG_SCHEMA).parquet(version_log(spark))
    latest = Window.partitionBy("table_name")
    return log.select(
        "table_name",
        "path",
        F.timestamp_micros(F.floor(F.col("saved_at") / 1000)).alias("saved_at"),
        (F.col("saved_at") == F.max("saved_at").over(latest)).alias("is_current"),
    )


def register_existing(spark: SparkSession, table: str) -> bool:
    """Make `table` known to the catalog, adopting data an earlier session left.

    A session catalog that forgets tables between sessions still leaves their
    files in the warehouse; the latest recorded version is adopted.  False when
    there is none.
    """
    if spark.catalog.tableExists(table):
        return True
    try:
        log = spark.read.schema(VERSION_LOG_SCHEMA).parquet(version_log(spark))
    except AnalysisException:  # nothing was ever stored
        return False
    last = log.where(F.col("table_name") == table).orderBy(F.desc("saved_at")).first()
    if last:
        schema = T.StructType.fromJson(json.loads(last.columns))
        point_table(spark, Version(table, last.path, schema, tuple(last.partition_by)))
    return last is not None


def create_star_schema(spark: SparkSession, database: str = STAR_DATABASE) -> None:
    """Create the namespace and the four empty tables when they are absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, ddl in STAR_TABLES.items():
        if not register_existing(spark, f"{database}.{name}"):
            partition = ["listen_date"] if name == "fct_streams" else []
            save_table(spark, spark.createDataFrame([], ddl), f"{database}.{name}", partition)


def ordered_by_day(events: DataFrame) -> DataFrame:
    """Events arranged for a date-partitioned write, ordered by track then source.

    Range partitioning on (date, track, source, row id) splits a busy day, a
    hot track within it and even a large group of identical rows over several
    tasks, while every file stays ordered by track and source.  The row id
    depends only on the input split and row position, so a retried task
    produces the same ids; it only spreads rows and is not written.
    """
    return (
        events.withColumn("_spread", F.monotonically_increasing_id())
        .repartitionByRange("listen_date", "track_id", "stream_source", "_spread")
        .sortWithinPartitions("listen_date", "track_id", "stream_source")
        .drop("_spread")
    )


def store_fact(events: DataFrame, table: str) -> Version:
    """Write `events` into a new version of `table`, partitioned by listen_date."""
    return store_version(events.sparkSession, ordered_by_day(events), table, ["listen_date"])


def write_partitioned_fact(events: DataFrame, table: str) -> None:
    """Replace `table` with `events`, partitioned by listen_date.

    A full replace: dates absent from the new input disappear.
    """
    switch_to(events.sparkSession, [store_fact(events, table)])


def read_fact(spark: SparkSession, table: str, columns=None) -> DataFrame:
    """The stored fact with its original column order (partition column in place)."""
    stored = spark.table(table)
    order = columns or [c for c in EVENT_COLUMNS + ["revenue_cents"] if c in stored.columns]
    return stored.select(*order)


def null_reason(required: list[str]):
    """Text that names the required columns without a value, NULL when there are none."""
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return F.when(missing != "", F.concat(F.lit("no value: "), missing))


def table_counts(spark: SparkSession, tables: list[tuple[str, str]]) -> DataFrame:
    """(table_name, row_count) read back from storage for (name, qualified) pairs."""
    parts = [
        spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, qualified in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_star_schema(
    spark: SparkSession,
    listens: DataFrame,
    tracks: DataFrame,
    platforms: DataFrame,
    calendar: DataFrame,
    database: str = STAR_DATABASE,
) -> DataFrame:
    """Replace the three dimensions and the fact, all together, with typed copies.

    A row without a value in a required column goes to the table's reject
    table, `<table>_rejects`, with all its values and a reason; so loaded and
    rejected rows add up to the source.  Both are replaced in full, which makes
    a rerun safe.  Returns (table_name, row_count, rejected_count) read back
    from storage.
    """
    sources = {"dim_track": tracks, "dim_platform": platforms, "dim_time": calendar, "fct_streams": listens}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    versions = []
    for name, source in sources.items():
        typed = source.selectExpr(*[f"CAST({c} AS {t})" for c, t in _columns(name)])
        judged = typed.withColumn("reason", null_reason(REQUIRED_COLUMNS[name]))
        versions.append(store_version(spark, judged.where("reason IS NOT NULL"), f"{database}.{name}_rejects"))
        accepted, table = judged.where("reason IS NULL").drop("reason"), f"{database}.{name}"
        versions.append(store_fact(accepted, table) if name == "fct_streams" else store_version(spark, accepted, table))
    switch_to(spark, versions)
    loaded = table_counts(spark, [(n, f"{database}.{n}") for n in sources])
    rejected = table_counts(spark, [(n, f"{database}.{n}_rejects") for n in sources])
    return loaded.join(rejected.withColumnRenamed("row_count", "rejected_count"), "table_name")


def _columns(name: str) -> list[tuple[str, str]]:
    pairs = [part.strip().split(" ") for part in STAR_TABLES[name].split(",")]
    cols = [(c, t) for c, t in pairs]
    if name == "fct_streams":
        order = EVENT_COLUMNS + ["revenue_cents"]
        cols = sorted(cols, key=lambda ct: order.index(ct[0]))
    return cols
