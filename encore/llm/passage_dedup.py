"""Remove passages that repeat across documents, sentence by sentence.

A window of consecutive sentences slides over every document; where sentences
are short it takes in more of them.  Equal windows of the whole corpus are
brought together by one shuffle of their keys and places, and every sentence that lies in any but the first of them is
removed.  The first occurrence, by document and position, stays, so each
passage is kept once.

Long sentences are cut at clause marks first, so that a passage which starts or
ends inside a sentence, or is a single long one, is found by its clauses.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import text_or_empty

# A sentence keeps the white space before it, so joining sentences gives the text back.
SENTENCE_END = re.compile(r"[.!?…](?=[ \t\x0b\f\r])")
CLAUSE_END = re.compile(r"[,;:)–—](?=\s)")
WORD = re.compile(r"\s*\S+|\s+")


def cut_after(marks: re.Pattern, text: str) -> list[str]:
    """`text` in parts that end with a match of `marks`, none of them empty."""
    cuts = [0, *[m.end() for m in marks.finditer(text)], len(text)]
    return [text[i:j] for i, j in pairwise(cuts) if i < j]


def sentences_of(text: str) -> list[str]:
    """Sentences of a text, in order; together they are the text."""
    lines = text.split("\n")
    lines[1:] = ["\n" + line for line in lines[1:]]
    return [s for line in lines for s in cut_after(SENTENCE_END, line)] or [""]


def units_of(text: str, min_words: int) -> list[tuple[str, int, int]]:
    """(text, sentence, weight) of the units of a text, in order; together they are the text.

    A unit is a sentence, or a clause of one with over twice `min_words` words;
    a clause that is as long itself comes word by word.  Words of a whole
    sentence weigh 2 and others 1, so that a phrase isn't taken for a passage.
    """
    units = []
    for i, sentence in enumerate(sentences_of(text)):
        words = len(sentence.split())
        if words <= 2 * min_words:
            units.append((sentence, i, 2 * words))
            continue
        for clause in cut_after(CLAUSE_END, sentence):
            long = len(clause.split()) > 2 * min_words
            units += [(part, i, len(part.split())) for part in (WORD.findall(clause) if long else [clause])]
    return units


# Odd, so that its powers have inverses modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15


def runs_of(hashes: np.ndarray, weights: np.ndarray, sizes: np.ndarray, length: int, min_weight: int) -> tuple[np.ndarray, ...]:
    """(key, first, last) of the shortest runs with `length` units and `min_weight`.

    The units of several texts follow each other, `sizes` of each.  There is one
    run from each unit on and one up to each unit, so the runs inside a passage
    cover it to both ends.  A key is the polynomial of its units' hashes.
    """
    unit = np.arange(len(hashes))
    total = np.append(0, np.cumsum(weights))
    text_end = np.repeat(np.cumsum(sizes), sizes)
    text_start = text_end - np.repeat(sizes, sizes)
    last = np.maximum(unit + length, np.searchsorted(total, total[:-1] + min_weight)) - 1
    first = np.minimum(unit + 1 - length, np.searchsorted(total, total[1:] - min_weight, "right") - 1)
    up_to = unit[first >= text_start]
    onward = unit[last < text_end]
    onward = onward[first[last[onward]] != onward]  # the others are there already
    first, last = np.append(first[up_to], onward), np.append(up_to, last[onward])
    order = np.argsort(first, kind="stable")  # runs of a text together compress well
    first, last = first[order], last[order]
    powers, inverses = (np.cumprod(np.full(len(hashes), b, np.uint64)) for b in (BASE, pow(BASE, -1, 2**64)))
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    return (sums[last + 1] - sums[first]) * inverses[first], first, last


def repeats_elsewhere(keys: np.ndarray, texts: list[np.ndarray], place: list[np.ndarray]) -> np.ndarray:
    """True for runs that an earlier one of another text equals.

    `texts` tells texts apart; `place` gives the order, its last array first.
    """
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    among = order[(np.append(same, False) | np.append(False, same))[: len(keys)]]
    among = among[np.lexsort([*(p[among] for p in place), keys[among]])]
    starts = np.append(True, keys[among][1:] != keys[among][:-1])[: len(among)]
    earliest = among[starts][np.cumsum(starts) - 1]
    found = np.zeros(len(keys), bool)
    found[among] = np.any([p[among] != p[earliest] for p in texts], axis=0)
    return found


def remove_repeated_passages(documents: DataFrame, span_sentences: int = 2, min_words: int = 12) -> DataFrame:
    """`documents` with repeated passages taken out of `text`.

    Adds n_sentences (before) and n_removed, which counts sentences removed in
    whole or in part.  A passage counts as repeated when at least
    `span_sentences` consecutive sentences with at least `min_words` words in
    all occur more than once, in other documents or the same one; of clauses of
    long sentences it takes as many, with twice the words.  Letter case and
    white space don't matter.  Exact repeats of a row count as one document.  A
    null text becomes an empty one.
    """
    text = text_or_empty()
    keyed = documents.withColumns({"_text_key": F.xxhash64(text), "_id": F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(text))})

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            ids, text_keys = (c.to_numpy() for c in batch.columns[:2])
            # units without words, such as blank lines, lie inside a run but don't count
            hashes, weights, places, sizes = array("Q"), array("q"), array("i"), []
            for text in batch.column(2):
                before = len(hashes)
                for place, (unit, _, weight) in enumerate(units_of(text.as_py(), min_words)):
                    if weight:
                        hashes.append(xxhash.xxh64_intdigest(" ".join(unit.lower().split()).encode("utf-8", "replace")))
                        weights.append(weight)
                        places.append(place)
                sizes.append(len(hashes) - before)
            hashes, weights, places = np.array(hashes, np.uint64), np.array(weights, np.int64), np.array(places, np.int32)
            keys, first, last = runs_of(hashes, weights, np.array(sizes, np.int64), span_sentences, 2 * min_words)
            row = np.repeat(np.arange(len(sizes)), sizes)[first]
            ids, text_keys, pos, end = ids[row], text_keys[row], places[first], places[last]
            repeated = repeats_elsewhere(keys, [ids, text_keys], [end, pos, text_keys, ids])
            # a repeat that is certain needn't meet its equals, so common passages make no large groups
            keys = np.where(repeated, ids, keys.view(np.int64))
            # one number for three keeps the shuffle small
            span = pos.astype(np.int64) << 32 | end.astype(np.int64) << 1 | repeated
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys, ids, text_keys, span)], ["key", "_id", "_text_key", "span"])

    found = keyed.select("_id", "_text_key", text.alias("text")).mapInArrow(
        find_runs, "key bigint, _id bigint, _text_key bigint, span bigint"
    ).repartition("key")  # before the window, which would shuffle its argument too
    repeated = F.col("span").bitwiseAND(1) == 1
    place = F.struct("_id", "_text_key", "span")
    first = F.min(F.when(~repeated, place)).over(Window.partitionBy("key"))

    def pos_of(span: Column) -> Column:
        return F.shiftright(span, 32).cast("int")

    def end_of(span: Column) -> Column:
        return F.shiftright(span.bitwiseAND(0xFFFFFFFF), 1).cast("int")

    # a repeat that overlaps the first occurrence leaves that whole
    same_document = ~repeated & (F.col("_id") == F.col("first._id")) & (F.col("_text_key") == F.col("first._text_key"))
    pos = pos_of(F.col("span"))
    pos = F.when(same_document, F.greatest(pos, end_of(F.col("first.span")) + 1)).otherwise(pos)
    covered = (
        found.withColumn("first", first)
        .where(repeated | (place != F.col("first")))
        .select("_id", "_text_key", pos.alias("pos"), end_of(F.col("span")).alias("end"))
        .where("pos <= end")
        .groupBy("_id", "_text_key")
        .agg(F.collect_set(F.struct("pos", "end")).alias("_runs"))
    )

    @F.pandas_udf("text string, n_sentences bigint, n_removed bigint")
    def keep(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without_runs(*row, min_words) for row in zip(texts, runs)], columns=["text", "n_sentences", "n_removed"])

    kept = keyed.join(covered, ["_id", "_text_key"], "left").withColumn("_kept", keep(text, "_runs"))
    others = [c for c in documents.columns if c not in ("n_sentences", "n_removed")]
    return kept.select(*[F.col("_kept.text") if c == "text" else F.col(c) for c in others], "_kept.n_sentences", "_kept.n_removed")


def without_runs(text: str, runs, min_words: int) -> tuple[str, int, int]:
    """(text without the units of `runs`, its sentences before, how many of them lost something)."""
    if runs is None:
        return text, len(sentences_of(text)), 0
    units = units_of(text, min_words)
    gone = {i for r in runs for i in range(r["pos"], r["end"] + 1)}
    kept = "".join(part for i, (part, _, _) in enumerate(units) if i not in gone)
    return kept, units[-1][1] + 1, len({units[i][1] for i in gone})
