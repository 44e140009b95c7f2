"""Fingerprints of texts whose distance tells how much two texts have in common.

Every pair of consecutive words votes with its hash on the bits of the
fingerprint: for a one or against it, with a weight that grows with the logarithm of how
often the pair occurs.  Texts that share half of their word pairs agree in
about two thirds of the bits, unrelated texts in half of them.

Fingerprints within a few bits of each other are found by tables.  Cut into one
block more than the bits that may differ, two near fingerprints agree in at
least one block.  Table i holds all fingerprints with block i moved to the
front, and only those with the same front are compared in full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import stored
from encore.llm.simhash import connected
from encore.llm.words import numbered_words, slices

PARTS = 4  # 64-bit numbers that make up a fingerprint
BITS = 64 * PARTS
# odd multipliers that turn one 64-bit hash into several independent ones
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
BUCKET_LIMIT = 4096  # fingerprints that one task compares at once


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, from its UTF-8 bytes."""
    _, offsets, data = words.buffers()
    edges = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    length = np.diff(edges)
    if not length.sum():
        return np.zeros(len(words), np.uint64)
    place = np.arange(edges[0], edges[-1]) - np.repeat(edges[:-1], length)
    powers = np.cumprod(np.full(int(length.max()), MIX[0]))
    letters = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]].astype(np.uint64) + np.uint64(1)
    total = np.concatenate(([np.uint64(0)], np.cumsum(letters * powers[place])))
    hashes = total[edges[1:] - edges[0]] - total[edges[:-1] - edges[0]]
    return (hashes ^ (hashes >> np.uint64(32))) * MIX[1]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """One row of PARTS hashes for each hash."""
    h = (hashes ^ (hashes >> np.uint64(32)))[:, None] * MIX
    return h ^ (h >> np.uint64(32))


def majority(hashes: np.ndarray) -> np.ndarray:
    """Fingerprint of a text with these hashes of word pairs, repeats included."""
    terms, count = np.unique(hashes, return_counts=True)
    single, repeated = terms[count == 1], terms[count > 1]
    votes = np.zeros(BITS)
    for i in range(0, len(single), 255):  # so that counts fit a byte
        bits = np.unpackbits(mixed(single[i : i + 255]).view(np.uint8), axis=1, bitorder="little")
        votes += np.add.reduce(bits, axis=0, dtype=np.uint8)
    total = float(len(single))
    for i in range(0, len(repeated), 4096):
        weight = 1 + np.log(count[count > 1][i : i + 4096])
        votes += weight @ np.unpackbits(mixed(repeated[i : i + 4096]).view(np.uint8), axis=1, bitorder="little")
        total += weight.sum()
    return np.packbits(2 * votes > total, bitorder="little").view(np.int64)


def fingerprint_texts(texts: pa.Array) -> np.ndarray:
    """One row of PARTS numbers for each text."""
    ids, ends, vocabulary = numbered_words(texts)
    hashed = hash_words(vocabulary)[ids]
    out = np.zeros((len(texts), PARTS), np.int64)
    start = 0
    for i, end in enumerate(ends.tolist()):
        words = hashed[start:end]
        start = end
        if len(words):
            # order counts: the first word's hash is turned before the second is added
            out[i] = majority(words[:-1] * MIX[0] + words[1:] if len(words) > 1 else words)
    return out


def fingerprint(text: Column | str = "text") -> Column:
    """Fingerprint of a text, as an array of numbers of 64 bits each.

    Words are runs of anything but ASCII white space; a single word stands for
    itself.  Null, empty and blank texts have a fingerprint of zeros.
    """

    @F.arrow_udf("array<bigint>")
    def votes(texts: pa.Array) -> pa.Array:
        rows = [fingerprint_texts(part) for part in slices(texts)]
        values = np.concatenate(rows).ravel() if rows else np.empty(0, np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * PARTS, pa.int32()), pa.array(values))

    return votes(text)


def as_hex(value: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits."""
    return F.lower(F.array_join(F.transform(value, lambda part: F.lpad(F.hex(part), 16, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of word pairs that two texts have in common, from 0 to 1.

    It is the cosine of the angle that the share of differing bits stands for;
    texts without anything in common come out at 0 or little above.
    """
    differing = F.aggregate(
        F.zip_with(one, other, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda sum, n: sum + n
    )
    return F.greatest(F.lit(0.0), F.round(F.cos(differing * (math.pi / BITS)), 6))


def table_keys(value: Column, max_distance: int) -> Column:
    """Array of the keys of a fingerprint, one for each table: its number and the block in front."""
    edges = [BITS * i // (max_distance + 1) for i in range(max_distance + 2)]
    keys = []
    for table, (low, high) in enumerate(zip(edges, edges[1:])):
        parts = []
        for part in range(low // 64, (high - 1) // 64 + 1):
            first, last = max(low, 64 * part), min(high, 64 * part + 64)
            number = F.shiftrightunsigned(F.get(value, F.lit(part)), first - 64 * part)
            parts.append(number.bitwiseAND(F.lit((1 << (last - first)) - 1)) if last - first < 64 else number)
        keys.append(F.xxhash64(F.lit(table), *parts))
    return F.array(*keys)


def link_near(ids: np.ndarray, values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints within reach of each other, one fewer than members.

    A fingerprint leaves the search once it is reached, so a dense group costs
    little more than one pass over it.
    """
    links = []
    while len(ids) > 1:
        reached, ids, values = [(ids[0], values[0])], ids[1:], values[1:]
        while reached and len(ids):
            one, value = reached.pop()
            near = np.bitwise_count((values ^ value).view(np.uint64)).sum(axis=1) <= max_distance
            links += [(one, other) for other in ids[near]]
            reached += zip(ids[near], values[near])
            ids, values = ids[~near], values[~near]
    return links


def bucket_links(entries: DataFrame, max_distance: int, limit: int | None) -> DataFrame:
    """(a, b, key) from rows (key, id, value): links within each key.

    The members of a key with more than `limit` come back as (a = id, b = null,
    key), to be compared block by block.
    """

    def scan(batches):
        def output(rows):
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3
            return pa.RecordBatch.from_arrays(columns, ["a", "b", "key"])

        def closed(keys, ids, values):
            first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
            sizes = np.diff(np.append(first, len(keys)))
            found = []
            for i, n in zip(first[sizes > 1], sizes[sizes > 1]):
                found += [(a, b, None) for a, b in link_near(ids[i : i + n], values[i : i + n], max_distance)]
            return output(found)

        keys, ids, values, large = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, PARTS), np.int64), None
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            ids = np.concatenate([ids, batch["id"].to_numpy()])
            values = np.concatenate([values, batch["value"].flatten().to_numpy().reshape(-1, PARTS)])
            if large is not None:  # more of a key that has too many
                n = int(np.searchsorted(keys, large, side="right"))
                yield output([(i, None, large) for i in ids[:n]])
                keys, ids, values = keys[n:], ids[n:], values[n:]
            if not len(keys):
                continue
            n = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if n:
                yield closed(keys[:n], ids[:n], values[:n])
                keys, ids, values = keys[n:], ids[n:], values[n:]
            large = keys[0] if limit and len(keys) > limit else None
            if large is not None:
                yield output([(i, None, large) for i in ids])
                keys, ids, values = keys[:0], ids[:0], values[:0]
        if len(keys):
            yield closed(keys, ids, values)

    ordered = entries.select("key", "id", "value").repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(scan, "a bigint, b bigint, key bigint")


def near_fingerprints(fingerprinted: DataFrame, max_distance: int = 8, limit: int = BUCKET_LIMIT) -> DataFrame:
    """(fingerprint, near_id): the group of each fingerprint of rows (doc_id, fingerprint).

    Fingerprints that differ in at most `max_distance` bits are linked, and
    linked ones form a group, named by its smallest doc_id.  Equal fingerprints
    are compared once.  Rows without an id or a fingerprint are left out.
    """
    known = fingerprinted.where("doc_id IS NOT NULL AND fingerprint IS NOT NULL")
    distinct = stored(known.groupBy(F.col("fingerprint").alias("value")).agg(F.min("doc_id").alias("id")))
    entries = distinct.select(F.explode(table_keys(F.col("value"), max_distance)).alias("key"), "id", "value")
    found = stored(bucket_links(entries, max_distance, limit))
    links, large = found.where("b IS NOT NULL").select("a", "b"), found.where("b IS NULL").select("key", F.col("a").alias("id"))
    if not large.isEmpty():
        # every two blocks of a key with too many members are compared on their own
        blocks = large.groupBy("key").agg(F.ceil(F.count(F.lit(1)) * 2 / limit).alias("n"))
        own = F.pmod(F.xxhash64("id"), F.col("n"))
        other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1))
        dealt = large.join(blocks, "key").select("key", "id", own.alias("own"), other.alias("other"))
        paired = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key")
        again = dealt.select(paired, "id").join(distinct, "id")
        links = links.union(bucket_links(again, max_distance, None).select("a", "b"))
    roots = connected(links.distinct())
    return distinct.join(roots, distinct["id"] == roots["node"], "left").select(
        F.col("value").alias("fingerprint"), F.coalesce("root", "id").alias("near_id")
    )
