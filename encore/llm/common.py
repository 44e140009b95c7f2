"""Column builders and helpers that several text operators share."""

from __future__ import annotations

import tempfile
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def text_or_empty(column: str = "text") -> Column:
    """The text with null read as an empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """Array of the words of a text: runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row.

    Higher-order functions evaluate their lambda per element, and an
    expression used inside one would be computed again for every element;
    binding it to a lambda variable avoids that.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make checkpoints possible: use the cluster's shared folder.

    The folder is the session's spark.checkpoint.dir.  Only a local session
    without one gets a temporary folder; on a cluster that would lose data
    with an executor, so there it is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        master = context.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="encore-checkpoints-")
    context.setCheckpointDir(folder)


def stored(frame: DataFrame) -> DataFrame:
    """`frame` computed once and kept on shared storage, its lineage cut.

    Later steps read the stored rows, so a lost executor costs only the tasks
    it was running, and steps that read it twice see the same rows.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)
