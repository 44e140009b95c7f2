"""Keys that hold a large share of a frame's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_keys(frame: DataFrame, key: str, share: float) -> DataFrame:
    """(key, rows) for every non-NULL key that holds at least `share` of all rows.

    One scan counts every key; each task sends one partial count per key, so a
    hot key costs no more than a rare one.  The total is summed from the same
    counts.
    """
    counts = frame.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_total"))  # one row
    frequent = F.col(key).isNotNull() & (F.col("rows") >= F.col("_total") * F.lit(share))
    return counts.crossJoin(F.broadcast(total)).where(frequent).select(key, "rows")
