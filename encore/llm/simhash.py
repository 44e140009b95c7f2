"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles.  Documents whose fingerprints differ in few bits
are linked, and linked documents form components.

Links are found without comparing all pairs.  Fingerprints that differ in at
most `max_distance` bits differ in at most half of that in one of their two
segments, so both lie in a small Hamming ball around a common segment value:
each distinct fingerprint is entered under the segment values of its balls, and
only fingerprints under the same value are compared in full.  Exact copies
share a fingerprint and are never compared at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import stored, text_or_empty

HASH_SEED = 42
SEGMENTS = 2
SEGMENT_BITS = 64 // SEGMENTS
BUCKET_LIMIT = 20_000  # distinct fingerprints that one task compares at once


def fingerprint_of(text: str, shingle_words: int) -> int:
    """SimHash of a text over its lower-cased (A-Z) word shingles; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, n
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 255):  # so that counts fit a byte
        bits = np.unpackbits(hashes[i : i + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_key, fingerprint) per row; text_key tells rows of one id apart."""

    @F.pandas_udf("bigint")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            values = np.fromiter((fingerprint_of(t, shingle_words) for t in batch), np.uint64, len(batch))
            yield pd.Series(values.view(np.int64))

    text = text_or_empty()
    return documents.select("doc_id", F.xxhash64(text).alias("text_key"), simhash(text).alias("fingerprint"))


def ball_keys(fingerprint, max_distance: int):
    """Array of the segment values near a fingerprint's own segments.

    Of two fingerprints within `max_distance` bits, one segment differs in at
    most max_distance // SEGMENTS bits, and two values that close have a
    common neighbour within half of that, rounded up, of either.
    """
    radius = (max_distance // SEGMENTS + 1) // 2
    flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(SEGMENT_BITS), r)]
    keys = []
    for s in range(SEGMENTS):
        value = F.shiftrightunsigned(fingerprint, s * SEGMENT_BITS).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
        keys += [value.bitwiseXOR(F.lit(flip + (s << SEGMENT_BITS))) for flip in flips]
    return F.array(*keys)


def bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of 64-bit values; unsigned, as a negative count would use the absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def links_within(values: np.ndarray, max_distance: int) -> list[tuple[int, np.ndarray]]:
    """Links that connect whatever is connected among `values`, one fewer than members.

    A value leaves the search once it is reached, so a dense cluster costs
    little more than one pass over it.
    """
    left, out = np.unique(values), []
    while left.size > 1:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            one = reached.pop()
            near = bits_apart(left, one) <= max_distance
            if near.any():
                out.append((one, left[near]))
                reached.extend(left[near])
                left = left[~near]
    return out


def bucket_links(entries: DataFrame, max_distance: int, limit: int | None) -> DataFrame:
    """(a, b, key) from rows (key, fingerprint): links of all buckets.

    Entries arrive sorted by key and are read as a stream.  The members of a
    bucket beyond `limit` come back as (a = fingerprint, b = null, key) to be
    compared in blocks.
    """

    def run(batches):
        def output(a, b, keys=None):
            keys = pa.nulls(len(a), pa.int64()) if keys is None else pa.array(keys, pa.int64())
            b = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b, pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), b, keys], ["a", "b", "key"])

        def closed(keys, values):
            """Links of the whole buckets in these arrays."""
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            sizes = np.diff(np.append(first, len(keys)))
            two = first[sizes == 2]  # by far the most frequent case
            near = bits_apart(values[two], values[two + 1]) <= max_distance
            a, b = [values[two][near]], [values[two + 1][near]]
            for i, n in zip(first[sizes > 2], sizes[sizes > 2]):
                for one, others in links_within(values[i : i + n], max_distance):
                    a.append(np.full(len(others), one))
                    b.append(others)
            pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
            return output(*pairs) if pairs.size else None

        keys, values, large = np.empty(0, np.int64), np.empty(0, np.int64), None
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            values = np.concatenate([values, batch["fingerprint"].to_numpy()])
            if large is not None:  # inside a bucket that is too large already
                n = int(np.searchsorted(keys, large, side="right"))
                if n:
                    yield output(values[:n], None, keys[:n])
                keys, values = keys[n:], values[n:]
                if not keys.size:
                    continue
                large = None
            n = int(np.searchsorted(keys, keys[-1])) if keys.size else 0  # the last bucket may go on
            if n:
                if (found := closed(keys[:n], values[:n])) is not None:
                    yield found
                keys, values = keys[n:], values[n:]
            if limit and keys.size > limit:
                large = keys[0]
                yield output(values, None, keys)
                keys, values = keys[:0], values[:0]
        if keys.size and (found := closed(keys, values)) is not None:
            yield found

    ordered = entries.repartition("key").sortWithinPartitions("key")
    return ordered.select("key", "fingerprint").mapInArrow(run, "a bigint, b bigint, key bigint")


def fingerprint_links(distinct: DataFrame, max_distance: int, limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `max_distance`."""
    entries = distinct.select(F.explode(ball_keys(F.col("fingerprint"), max_distance)).alias("key"), "fingerprint")
    found = stored(bucket_links(entries, max_distance, limit))
    links, large = found.where("b IS NOT NULL").select("a", "b"), found.where("b IS NULL").select("key", F.col("a").alias("fingerprint"))
    if not large.isEmpty():
        # every pair of blocks of a large bucket makes a bucket of its own
        blocks = large.groupBy("key").agg(F.ceil(F.count(F.lit(1)) * 2 / limit).alias("n"))
        own = F.pmod(F.xxhash64("fingerprint"), F.col("n"))
        others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1))
        paired = large.join(blocks, "key").select("key", "fingerprint", own.alias("own"), others.alias("other"))
        by_blocks = paired.select(
            F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "fingerprint"
        )
        links = links.union(bucket_links(by_blocks, max_distance, None).select("a", "b"))
    return links.distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node is connected to.

    Alternates two steps that hang nodes below the smallest neighbour (large
    star, small star) until every component is one star; that takes about as
    many rounds as the logarithm of the longest chain.  Nothing but two sums
    reaches the driver.
    """

    def state(edges):
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    before = state(edges)
    while True:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        below = large.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = below.union(smallest).where("u != v").distinct()
        edges = stored(small)
        after = state(edges)
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = after


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Component of every document under links of at most `max_distance` bits.

    Returns per row doc_id, text_key, fingerprint (bigint), component_id (the
    smallest doc_id of the component, null if none has one) and
    representative (true for the rows that stand for their component: those
    with the smallest id, and of equal ids the smallest text_key; only exact
    repeats of one row share it).  Texts without words have fingerprint zero
    and are linked like any other.
    """
    marked = stored(fingerprints(documents, shingle_words))
    # rows without an id come last
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(key).alias("first")))
    roots = connected(fingerprint_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component"))
    components = rooted.join(firsts, "root").select("fingerprint", "component")
    return marked.join(components, "fingerprint").select(
        "doc_id",
        "text_key",
        "fingerprint",
        F.col("component.doc_id").alias("component_id"),
        (key == F.col("component")).alias("representative"),
    )
