"""Find documents that contain passages of a benchmark.

A window of a document as long as a benchmark item is compared with the item
by SimHash and, if the fingerprints are close, by exact similarity of their
word shingles, repeats counted.  Fingerprints are looked up by blocks: with one
block more than the bits that may differ, two fingerprints within the radius
have at least one block in common, so none is missed.

Windows are only formed where a document has a shingle of an item at the
place the item has it; a window without any has similarity zero.  Everything is
DataFrame expressions, without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import let, stored, text_or_empty, words_of
from encore.operators.joins import checked_broadcast

SHINGLE_WORDS = 5
# Texts of similarity 0.8 differ in about 10 of 64 bits, give or take 3.
MAX_DISTANCE = 20


def shingle_hashes(text: Column) -> Column:
    """Hashes of the runs of five lower-cased words at each position of a text."""

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (SHINGLE_WORDS - 1), F.lit(0)))
        return F.transform(
            starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, SHINGLE_WORDS)])
        )

    return let(F.transform(words_of(F.lower(text)), lambda w: F.xxhash64(w)), windows)


def simhash(shingles: Column) -> Column:
    """64 bits, each set if it is in over half of the hashes."""

    def with_bit(total: Column, bit: Column) -> Column:
        ones = F.size(F.filter(shingles, lambda h: F.getbit(h, bit) == 1))
        return total.bitwiseOR(F.call_function("shiftleft", (2 * ones > F.size(shingles)).cast("bigint"), bit))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), with_bit)


def blocks(fingerprint: Column, max_distance: int) -> Column:
    """Array of (number, value) of max_distance + 1 blocks that make up the fingerprint."""
    n = max_distance + 1
    edges = [64 * i // n for i in range(n + 1)]
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("block"),
                F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"),
            )
            for i, (a, b) in enumerate(zip(edges, edges[1:]))
        ]
    )


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared over joint shingles of two arrays, each counted as often as it occurs."""

    def count(array: Column, value: Column) -> Column:
        return F.size(F.filter(array, lambda x: x == value))

    shared = F.aggregate(
        F.array_distinct(a), F.lit(0), lambda total, h: total + F.least(count(a, h), count(b, h))
    )
    return let(shared, lambda n: n / (F.size(a) + F.size(b) - n))


def benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document and benchmark item that it contains.

    Returns doc_id, text_key (tells rows with equal ids apart), item_id,
    start_word and n_words of the most similar window, and its similarity.
    Words are compared in lower case.  Items of fewer than five words are not
    searched, as such phrases occur by chance; null texts match nothing.
    """
    items = stored(
        benchmark.select("item_id", shingle_hashes(text_or_empty()).alias("item_shingles"))
        .where(F.size("item_shingles") > 0)
        .withColumn("item_print", simhash(F.col("item_shingles")))
    )
    # for each shingle also the one before it: of a run in common only the first anchors a window
    anchors = checked_broadcast(
        items.select("item_shingles", F.posexplode("item_shingles").alias("item_pos", "shingle"))
        .select(
            "shingle",
            "item_pos",
            F.get("item_shingles", F.col("item_pos") - 1).alias("item_before"),
            F.size("item_shingles").alias("n"),
        )
        .distinct()
    )
    text = text_or_empty()
    shingled = documents.select("doc_id", F.xxhash64(text).alias("text_key"), shingle_hashes(text).alias("shingles"))
    found = (
        # the outer form, as the plain one would filter by size first and so hash every text twice
        shingled.select("*", F.posexplode_outer("shingles").alias("pos", "shingle"))
        .join(anchors, "shingle")
        .where(~F.get("shingles", F.col("pos") - 1).eqNullSafe(F.col("item_before")) | (F.col("item_pos") == 0))
    )
    start = F.greatest(F.lit(0), F.least(F.col("pos") - F.col("item_pos"), F.size("shingles") - F.col("n")))
    windows = stored(
        found.select(
            "doc_id", "text_key", start.alias("start"), "n", F.slice("shingles", start + 1, F.col("n")).alias("window")
        )
    )
    printed = windows.withColumn("print", simhash(F.col("window")))
    by_block = printed.select("*", F.inline(blocks(F.col("print"), max_distance)))
    item_blocks = items.select(
        "item_id", "item_shingles", "item_print", F.size("item_shingles").alias("n"),
        F.inline(blocks(F.col("item_print"), max_distance)),
    )
    close = by_block.join(item_blocks, ["n", "block", "value"]).where(
        F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= max_distance
    )
    scored = close.withColumn("similarity", weighted_similarity(F.col("window"), F.col("item_shingles")))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"), "n")).alias("best")
    return (
        scored.where(F.col("similarity") >= min_similarity)
        .groupBy("doc_id", "text_key", "item_id")
        .agg(best)
        .select(
            "doc_id",
            "text_key",
            "item_id",
            (-F.col("best.start")).cast("bigint").alias("start_word"),
            (F.col("best.n") + SHINGLE_WORDS - 1).cast("bigint").alias("n_words"),
            F.col("best.similarity").alias("similarity"),
        )
    )
