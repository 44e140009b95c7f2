"""Remove lines that many documents share.

Every line becomes a row of a hash, its document and its position.  The rows
are range-partitioned and sorted on all three, so a line that half the corpus
contains is spread over many tasks, each of which reads its share in order as a
stream.  What the tasks decide is kept as one compressed bitmap per document,
one bit per line; the texts stay where they are until the bitmaps are applied.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import SPACE_CHARS, stored, text_or_empty

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_keys(text: Column) -> Column:
    """Array of the texts by which lines are compared: no outer white space, A-Z lower-cased."""
    return F.transform(F.split(F.translate(text, UPPER, LOWER), "\n", -1), lambda x: F.btrim(x, F.lit(SPACE_CHARS)))


def sorted_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Stored rows (key, doc, text_key, pos) in global order, a hot key over many tasks.

    `doc` is the document's id, or a hash of its text where it has none.
    """
    text = text_or_empty()
    lines = documents.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(text)).alias("doc"),
        F.xxhash64(text).alias("text_key"),
        F.posexplode(line_keys(text)).alias("pos", "line"),
    ).where(F.length("line") >= min_chars)
    order = ["key", "doc", "text_key", "pos"]
    rows = lines.select(F.xxhash64("line").alias("key"), "doc", "text_key", "pos")
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order))


def runs(batches):
    """Chunks (key, doc, text_key, pos) of sorted rows that each hold whole keys' rows.

    The rows of one key in one task are held together; range partitioning
    bounds them by the size of a partition.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.stack([batch[i].to_numpy() for i in range(4)])
        held = new if held is None else np.concatenate([held, new], axis=1)
        cut = int(np.searchsorted(held[0], held[0, -1]))
        if cut:
            yield held[:, :cut]
            held = held[:, cut:]
    if held is not None:
        yield held


def documents_per_run(chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first row of each key, rows that open a document, documents of each key)."""
    new_key = np.concatenate(([True], chunk[0, 1:] != chunk[0, :-1]))
    new_doc = new_key | np.concatenate(([True], chunk[1, 1:] != chunk[1, :-1]))
    first = np.flatnonzero(new_key)
    return first, new_doc, np.add.reduceat(new_doc.astype(np.int64), first)


def border_counts(lines: DataFrame) -> dict[int, int]:
    """Documents of each key that begins or ends a partition, over all partitions.

    Only such keys can reach into another task; there are at most two for each
    partition, so this fits the driver whatever the size of the corpus.
    """

    def edges(batches):
        rows, last = [], None
        for chunk in runs(batches):
            first, _, docs = documents_per_run(chunk)
            ends = np.append(first[1:], chunk.shape[1]) - 1
            if not rows:
                rows.append((chunk[0, 0], docs[0], chunk[1, 0], chunk[1, ends[0]]))
            last = (chunk[0, -1], docs[-1], chunk[1, first[-1]], chunk[1, -1])
        if last and last[0] != rows[0][0]:
            rows.append(last)
        part = TaskContext.get().partitionId()
        columns = list(zip(*[(part, *r) for r in rows])) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "key", "n", "low", "high"])

    found = lines.mapInArrow(edges, "part bigint, key bigint, n bigint, low bigint, high bigint").collect()
    counts: dict[int, int] = {}
    ended: dict[int, int] = {}
    for r in sorted(found, key=lambda r: r["part"]):
        # a document cut by the border counts once
        counts[r["key"]] = counts.get(r["key"], 0) + r["n"] - (ended.get(r["key"]) == r["low"])
        ended[r["key"]] = r["high"]
    return counts


def repeated_line_bitmaps(
    documents: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """(doc, text_key, keep): a compressed bitmap for every document that loses lines.

    Lines whose key has at least `min_chars` characters and occurs in at least
    `min_documents` documents are dropped, all of them or, with `keep_first`,
    all but the first by document and position.  `keep` is a zlib-compressed
    bit string with one bit per line, 1 to keep; it ends with the byte of the
    last dropped line, and later lines stay.
    """
    lines = sorted_lines(documents, min_chars)
    borders = border_counts(lines)

    def dropped(batches):
        for chunk in runs(batches):
            first, _, docs = documents_per_run(chunk)
            total = np.array([borders.get(int(k), int(n)) for k, n in zip(chunk[0, first], docs)])
            drop = np.repeat(total >= min_documents, np.diff(np.append(first, chunk.shape[1])))
            rows = chunk[:, drop]
            if rows.shape[1]:
                yield pa.RecordBatch.from_arrays([pa.array(r) for r in rows], ["key", "doc", "text_key", "pos"])

    losses = lines.selectExpr("key", "doc", "text_key", "CAST(pos AS BIGINT) AS pos").mapInArrow(
        dropped, "key bigint, doc bigint, text_key bigint, pos bigint"
    )
    if keep_first:
        firsts = losses.groupBy("key").agg(F.min(F.struct("doc", "text_key", "pos")).alias("first"))
        losses = losses.join(firsts, "key").where(F.struct("doc", "text_key", "pos") != F.col("first"))

    @F.pandas_udf("binary")
    def bitmap(positions: pd.Series) -> pd.Series:
        def pack(gone):
            keep = np.ones((max(gone) // 8 + 1) * 8, np.uint8)
            keep[gone] = 0
            return zlib.compress(np.packbits(keep).tobytes())

        return positions.map(pack)

    return losses.groupBy("doc", "text_key").agg(F.collect_set("pos").alias("gone")).select(
        "doc", "text_key", bitmap("gone").alias("keep")
    )


def drop_repeated_lines(
    documents: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """`documents` with the shared lines taken out of `text`.

    Adds n_lines (before dropping; an empty or null text has one empty line)
    and n_dropped.  A null text becomes an empty one.
    """
    bitmaps = repeated_line_bitmaps(documents, min_documents, min_chars, keep_first)

    @F.pandas_udf("text string, n_dropped bigint")
    def apply(text: pd.Series, keep: pd.Series) -> pd.DataFrame:
        def one(text, keep):
            if keep is None:
                return None, 0
            lines = text.split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).tolist()
            kept = [line for line, bit in zip(lines, bits) if bit] + lines[len(bits) :]
            return "\n".join(kept), len(lines) - len(kept)

        return pd.DataFrame([one(t, k) for t, k in zip(text, keep)], columns=["text", "n_dropped"])

    text = text_or_empty()
    keyed = documents.withColumns(
        {
            "_doc": F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(text)),
            "_text_key": F.xxhash64(text),
        }
    )
    bitmaps = bitmaps.toDF("_doc", "_text_key", "_keep")
    # texts that lose nothing aren't sent to Python
    changed = F.when(F.col("_keep").isNotNull(), text)
    return (
        keyed.join(bitmaps, ["_doc", "_text_key"], "left")
        .withColumn("_new", apply(changed, "_keep"))
        .withColumns(
            {
                "n_lines": F.size(F.split(text, "\n", -1)).cast("bigint"),
                "n_dropped": F.col("_new.n_dropped"),
                "text": F.coalesce("_new.text", text),
            }
        )
        .select(*[c for c in documents.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
    )
