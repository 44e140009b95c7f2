"""Table names, column lists and readers for the listening star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The ten event columns of the fact, in their stored order.
EVENT_COLUMNS = [
    "user_id",
    "track_id",
    "platform_id",
    "listen_date",
    "listen_hour",
    "stream_source",
    "listen_duration_sec",
    "is_skipped",
    "is_liked",
    "is_subscriber",
]

# Event columns that must hold a value in the loaded fact.
REQUIRED_EVENT_COLUMNS = ["user_id", "track_id", "platform_id", "listen_date"]

# The six catalog columns of a track.
TRACK_COLUMNS = [
    "track_id",
    "track_title",
    "artist_id",
    "main_genre",
    "total_duration_sec",
    "is_frontline",
]

# The discovery sources the product knows; comparison is exact.
ACCEPTED_SOURCES = ["Algorithmic", "Editorial", "Radio", "Search"]


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet file or folder that holds table `name`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the star from `folder`."""
    return spark.read.parquet(table_path(folder, name))


class Star:
    """Lazy access to the tables of one folder, read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def listens(self) -> DataFrame:
        return self.table("listens")

    @property
    def tracks(self) -> DataFrame:
        return self.table("tracks")

    @property
    def listeners(self) -> DataFrame:
        return self.table("listeners")

    @property
    def platforms(self) -> DataFrame:
        return self.table("platforms")

    @property
    def calendar(self) -> DataFrame:
        return self.table("calendar_days")

    @property
    def listen_drops(self) -> DataFrame:
        return self.table("listen_drops")

    @property
    def plays(self) -> DataFrame:
        return self.table("plays")

    @property
    def star_files(self) -> DataFrame:
        return self.table("star_files")
