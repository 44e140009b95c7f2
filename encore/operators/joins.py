"""Joining events to dimensions without moving the fact more than needed.

Dimensions such as tracks and listeners grow with the event volume, so they
are broadcast only after a bounded pass proves them small in rows and bytes;
beyond the bound the join shuffles both sides.  Row-level joins that may meet
a hot key use `skew_split_join`, which spreads the hot keys' events over many
tasks.  Where the measure allows it, callers
first aggregate the fact per key so the join sees one row per key instead of
one row per event.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.frequent import frequent_keys

# Largest dimension broadcast to every task, in rows and in bytes.  Callers
# project the dimension to the few columns they need first.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


# Bytes per value of fixed-width types; other fixed types count 8.
_FIXED_WIDTH = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4, T.FloatType: 4}


def _row_bytes(dim: DataFrame):
    """Approximate bytes of a row: fixed widths plus the actual length of strings and nested values."""
    size = F.lit(0).cast("bigint")
    for field in dim.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size = size + F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            size = size + F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        else:
            size = size + F.lit(_FIXED_WIDTH.get(type(field.dataType), 8))
    return size


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when `dim` holds at most `max_rows` rows and about `max_bytes` bytes.

    Counted by one aggregate: each task sends a single partial row, however
    large the dimension is.
    """
    size = dim.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(_row_bytes(dim)), F.lit(0)).alias("bytes")).first()
    return size["rows"] <= max_rows and size["bytes"] <= max_bytes


def checked_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`dim` with a broadcast hint when its size is proven small, else as is."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join `fact` to a dimension, broadcasting the dimension when it is small."""
    return fact.join(checked_broadcast(dim, max_rows), on=on, how=how)


# Share of all rows above which a key is treated as hot in a row-level join.
HOT_KEY_SHARE = 0.01


def skew_split_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
    hot_share: float = HOT_KEY_SHARE,
) -> DataFrame:
    """Row-level join of events to a dimension that survives a hot key.

    A small dimension is broadcast.  Otherwise the keys holding at least
    `hot_share` of the events are split by a salt into 1 / hot_share parts, and
    their few dimension rows are repeated once per part, so that one shuffle
    join moves every event once and no part is hot.  Events without a key are
    split too.  The list of hot keys has at most 1 / hot_share values and is
    fetched to build the filter.  `how` is inner or left.
    """
    if fits_broadcast(dim, max_rows):
        return fact.join(F.broadcast(dim), key, how)
    if fact.isStreaming:
        # a stream cannot be scanned ahead for its hot keys
        return fact.join(dim, key, how)
    hot_keys = [r[0] for r in frequent_keys(fact, key, hot_share).select(key).collect()]
    parts = math.ceil(1 / hot_share)
    is_hot = F.col(key).isin(hot_keys) if hot_keys else F.lit(False)
    # the row number is the same when a lost task runs again, unlike a random salt
    salt = F.when(is_hot | F.col(key).isNull(), F.monotonically_increasing_id() % parts).otherwise(0)
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    salted = fact.withColumn("_salt", salt.cast("int"))
    return salted.join(dim.withColumn("_salt", F.explode(salts)), [key, "_salt"], how).drop("_salt")
