"""Pack tokenized documents into fixed-length training sequences.

The sequences are filled by cutting stock.  Each document is cut into whole
sequences, one body whose length is a multiple of `BODY_UNIT` and one shorter
tail, so there are few different piece lengths however many documents there
are.  A linear program over patterns (how many pieces of each length share a
sequence) is solved on the histogram of those lengths by column generation:
the duals of the program price the lengths, and a knapsack finds the pattern
worth adding.  Rounded patterns then take the pieces of each length by rank.

Tokenizing and placing run on the executors; only the histogram, whose size is
bounded by the number of piece lengths, reaches the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import text_or_empty
from encore.operators.joins import checked_broadcast
from encore.sources.warehouse import new_work_path

SEQUENCE_LENGTH = 2048
BODY_UNIT = 64
END_OF_DOCUMENT = 1

PIECES = "start bigint, length bigint, ids binary, ids_crc32 bigint, doc_tokens bigint, _part bigint, _rank bigint"


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit bytes.

    The tokenizer's rules never reach across white space, so a text's ids are
    those of its words.  Most words repeat; each is tokenized once.  Words of
    `plain` characters are further taken apart at the borders the tokenizer
    itself splits at, so that `The,` and `the` share an entry, and only the
    tokenizer's vocabulary model sees the runs: its normalizing and splitting
    cost several times as much.

    When the table holds `limit` entries, it is set aside and a new one begun,
    which takes over the words still in use; the one set aside before is
    dropped.  This bounds the memory and affects speed only.
    """

    # Latin and Cyrillic letters, digits and punctuation: each is lower-cased by itself and combines with no other
    plain = "".join(
        c
        for c in map(chr, (*range(0x180), *range(0x400, 0x460), *range(0x2010, 0x2028)))
        if not c.isspace() and len(c.lower()) == 1
    )
    letters = "".join(c for c in plain if c.isalpha() and c == c.lower())
    digits = "".join(c for c in plain if c.isnumeric())
    runs = re.compile(rf"[{letters}]+|[{digits}]|'(?:[stmd]|re|ve|ll)|[^{letters}{digits}]+")
    unusual = re.compile(f"[^{re.escape(plain)}]")
    separators = "\x1c\x1d\x1e\x1f"  # white space to Python, but part of a word to the tokenizer

    def __init__(self, path: str, limit: int = 600_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.limit = limit
        self.older: dict[str, bytes] = {}
        self.spelling = {ord(c): "".join(self.split(c)) for c in self.plain}  # as the vocabulary writes them
        self.splits_at_runs = self.has_these_runs()

    def split(self, text: str) -> list[str]:
        """What the tokenizer hands to its vocabulary model for a text."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [part for part, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def has_these_runs(self) -> bool:
        """Whether the tokenizer splits at the borders of `runs`, tried with every plain character."""
        words = ["we're", "we've", "we'll", *(f"a{c}a1{c}{c}1!{c}!a'{c}a" for c in self.plain)]
        expected = [run.translate(self.spelling) for word in words for run in self.runs.findall(word.lower())]
        added = self.tokenizer.get_added_tokens_decoder().values()
        return self.split(" ".join(words)) == expected and all("<|" in token.content for token in added)

    def encode(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_run(self, run: str) -> bytes:
        tokens = self.model.tokenize(run.translate(self.spelling))
        return np.array([token.id for token in tokens], "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if self.splits_at_runs and "<|" not in word and (word.isascii() or not self.unusual.search(word)):
                lower = word.lower()
                parts = [lower] if lower.isalpha() else self.runs.findall(lower)
                ids = self.encode_run(word) if parts == [word] else b"".join(map(self.__getitem__, parts))
            else:
                ids = self.encode(word)
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if len(self) > self.limit:
            self.older = dict(self)
            self.clear()
        if any(c in text for c in self.separators):
            return b"".join(map(self.encode, re.findall(rf"(?:\S|[{self.separators}])+", text)))
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One table per worker process, kept from task to task."""
    return WordIds(path)


def cut_points(n_tokens: int, capacity: int = SEQUENCE_LENGTH, unit: int = BODY_UNIT) -> list[int]:
    """Lengths of the pieces of a document: whole sequences, a body, a tail."""
    whole, rest = divmod(n_tokens, capacity)
    body = rest // unit * unit
    return [capacity] * whole + [n for n in (body, rest - body) if n]


def tokenize_and_cut(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece of every document, with its ids and its rank.

    `_rank` counts the pieces of the same length within the task (`_part`)
    that wrote them; the rows must be stored before ranks are used, so that
    all later steps see the same ones.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def pieces(batches):
        words, part, seen = word_ids(tokenizer_path), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for i in range(0, batch.num_rows, 64):  # few texts at a time bounds the memory
                some = batch.slice(i, 64)
                rows = []
                for doc_id, text in zip(some["doc_id"].to_pylist(), some["text"].to_pylist()):
                    ids = words.of_text(text) + END_OF_DOCUMENT.to_bytes(4, "little")
                    lengths = cut_points(len(ids) // 4, capacity)
                    for length, end in zip(lengths, accumulate(lengths)):
                        start = end - length
                        piece = ids[4 * start : 4 * end]
                        rows.append((doc_id, start, length, piece, crc32(piece), len(ids) // 4, part, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [batch["doc_id"].type, *kinds])],
                    ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "_part", "_rank"],
                )

    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    return documents.select("doc_id", text_or_empty().alias("text")).mapInArrow(pieces, f"doc_id {id_type}, {PIECES}")


def best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of the highest total price that fits: an unbounded knapsack."""
    worth = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    useful = np.flatnonzero(prices > 1e-12)
    useful = useful[np.argsort(lengths[useful])]
    sizes, gains = lengths[useful], prices[useful]
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        worth[room] = worth[room - 1]
        if n := fitting[room]:
            values = worth[room - sizes[:n]] + gains[:n]
            k = int(values.argmax())
            if values[k] > worth[room] + 1e-12:
                worth[room], choice[room] = values[k], useful[k]
    pattern, room = np.zeros(len(lengths), int), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= lengths[choice[room]]
    return worth[capacity], pattern


def solve_patterns(lengths: np.ndarray, demand: np.ndarray, capacity: int, max_steps: int = 2000):
    """Column generation for the fewest sequences: (patterns, uses), uses fractional.

    Starts from patterns of one length each and lets the pattern with the best
    reduced cost enter the basis until none is left.  Any stop gives a valid,
    at worst wasteful, plan.
    """
    basis = np.diag(capacity // lengths).astype(float)  # columns are patterns
    for _ in range(max_steps):
        inverse = np.linalg.inv(basis)
        uses = inverse @ demand
        value, pattern = best_pattern(lengths, inverse.sum(axis=0), capacity)
        if value <= 1 + 1e-7:
            break
        direction = inverse @ pattern
        positive = direction > 1e-9
        if not positive.any():
            break
        ratios = np.where(positive, np.maximum(uses, 0) / np.where(positive, direction, 1), np.inf)
        basis[:, int(ratios.argmin())] = pattern
    return basis.T.round().astype(int), np.maximum(np.linalg.inv(basis) @ demand, 0)


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> list[tuple[dict[int, int], int]]:
    """Patterns {length: pieces} with the number of sequences that use each.

    The plan places every piece exactly once: fractional uses are rounded
    down, and what is left over is packed longest piece first.
    """
    plan = [({capacity: 1}, histogram[capacity])] if histogram.get(capacity) else []
    left = {n: k for n, k in sorted(histogram.items()) if n < capacity and k}
    if left:
        lengths, demand = np.array(list(left)), np.array(list(left.values()), float)
        for pattern, uses in zip(*solve_patterns(lengths, demand, capacity)):
            used = {int(n): int(k) for n, k in zip(lengths, pattern) if k}
            times = min([int(uses + 1e-6), *(left[n] // k for n, k in used.items())])
            if times > 0:
                plan.append((used, times))
                for n, k in used.items():
                    left[n] -= times * k
    while any(left.values()):
        room, used = capacity, {}
        for n in sorted(left, reverse=True):
            if k := min(left[n], room // n):
                used[n] = k
                room -= n * k
        times = min(left[n] // k for n, k in used.items())
        plan.append((used, times))
        for n, k in used.items():
            left[n] -= times * k
    return plan


def slots_by_length(plan: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """Per piece length the rows (first rank, pieces per sequence, first sequence, offset)."""
    slots: dict[int, list] = {}
    taken: Counter = Counter()
    sequence = 0
    for used, times in plan:
        offset = 0
        for length, copies in sorted(used.items(), reverse=True):
            slots.setdefault(length, []).append((taken[length], copies, sequence, offset))
            taken[length] += times * copies
            offset += length * copies
        sequence += times
    return {length: np.array(rows) for length, rows in slots.items()}


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Stored `pieces` with sequence_id and offset.  No piece moves between tasks."""
    counts = pieces.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = slots_by_length(plan_sequences(histogram, capacity))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        out = np.zeros((len(lengths), 2), "int64")
        for n in np.unique(lengths):
            here = np.flatnonzero(lengths == n)
            rows = slots[int(n)]
            row = rows[np.searchsorted(rows[:, 0], ranks[here], side="right") - 1]
            sequence, copy = np.divmod(ranks[here] - row[:, 0], row[:, 1])
            out[here, 0], out[here, 1] = row[:, 2] + sequence, row[:, 3] + copy * n
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_part", "length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # a few dozen short rows for each task; ids only move where even that is too much to broadcast
    placed = pieces.join(checked_broadcast(before), ["_part", "length"]).withColumn(
        "_place", place("length", F.col("_rank") + F.col("_before"))
    )
    return placed.select(
        "doc_id", "start", "length", "doc_tokens", "_place.sequence_id", "_place.offset", "ids", "ids_crc32"
    )


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Cut and pack all documents into sequences of at most `capacity` tokens.

    Returns one row per piece: doc_id, start (tokens of the document before
    it), length, doc_tokens, sequence_id, offset (its place in the sequence),
    ids (little-endian unsigned 32-bit) and ids_crc32, their checksum, which
    tells whether pieces are equal without reading them.  Every document ends with token 1,
    so an empty or null text is one token long.  Concatenating the pieces of a
    sequence by offset gives its tokens; only its end may need padding.

    The pieces are written once to the session's shared work folder.
    """
    spark = documents.sparkSession
    pieces = tokenize_and_cut(documents, tokenizer_path, capacity)
    path = new_work_path(spark, "pieces")
    pieces.write.option("compression", "zstd").parquet(path)
    return place_pieces(spark.read.schema(pieces.schema).parquet(path), capacity)
