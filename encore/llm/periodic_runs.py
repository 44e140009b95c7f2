"""Find stretches of text that repeat themselves, such as a phrase said over and over.

A run is a stretch of consecutive words in which words a fixed period apart are
equal, at least two periods long and as long as it can be.  Short periods are
found by comparing every word with the one a lag further on.  Longer ones are
found scale by scale: at each scale the smallest word sequence of every window
is a seed.  Windows one period apart inside a run are equal, so equal seeds
recur at the distance of the period, and each such pair is extended both ways.

Equal word sequences are recognised by number: sequences of 1, 2, 4, ... words
are numbered by the numbers of their two halves.  Comparisons are exact, and
extending a pair takes one step per scale whatever the length of the run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.words import numbered_words, slices

FIRST_SCALE = 32  # shorter periods are found by direct comparison
NO_SEED = np.iinfo(np.int64).max
RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def number_sequences(words: np.ndarray, texts: np.ndarray) -> list[np.ndarray]:
    """Numbers of the sequences of 1, 2, 4, ... words that start at each place.

    Two places of one text have the same number exactly if their sequences are
    equal.  Sequences that occur once in their text get a number of their own
    below zero.  The list ends with the longest repeated sequences.
    """
    alone = -1 - np.arange(len(words), dtype=np.int64)
    levels, places = [words.astype(np.int64)], np.arange(len(words) - 1)
    n_words, n_texts = int(words.max()) + 1, int(texts[-1]) + 1
    if n_words**2 * n_texts >= 2**63:
        raise ValueError("too many different words in one slice of texts")
    key = (texts[places] * n_words + levels[0][places]) * n_words + levels[0][places + 1]
    while True:
        _, number, count = np.unique(key, return_inverse=True, return_counts=True)
        again = count[number] > 1
        if not again.any():
            return levels
        names = alone.copy()
        names[places[again]] = number[again]
        levels.append(names)
        size = 1 << (len(levels) - 1)
        places = places[again]
        places = places[places + size < len(words)]
        places = places[names[places + size] >= 0]
        key = names[places] << 32 | names[places + size]


def extend(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of the longest stretch around each place `a` that equals the one around `b`."""
    left, right, shift = a.copy(), a.copy(), b - a
    for k in range(len(levels) - 1, -1, -1):
        names, size = levels[k], 1 << k
        right += size * (names[right] == names[right + shift])
        before = left - size
        left -= size * ((before >= 0) & (names[before] == names[before + shift]))
    return left, right


def short_runs(levels: list[np.ndarray], min_length: int) -> list[np.ndarray]:
    """Runs with periods below the first scale, as rows (start, length, period)."""
    # words a period apart agree at least half of min_length times in a row
    k = min(len(levels) - 1, max(1, min_length // 2).bit_length() - 1)
    names, size, found = levels[k], 1 << k, []
    places = np.flatnonzero(names >= 0) if k else np.arange(len(names))
    for period in range(1, FIRST_SCALE):
        inside = places[: np.searchsorted(places, len(names) - period)]
        same = inside[names[inside] == names[inside + period]]
        if not same.size:
            continue
        first = np.flatnonzero(np.diff(same, prepend=-2) != 1)
        length = np.diff(np.append(first, same.size)) + size - 1 + period
        long = length >= max(min_length, 2 * period)
        found.append(np.stack([same[first[long]], length[long], np.full(long.sum(), period)], axis=1))
    return found


def window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest value of every window, without those that have no value."""
    padded = np.full((len(values) // window + 2) * window, NO_SEED)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[: len(values)], ahead[window - 1 : window - 1 + len(values)])
    return np.unique(least[least != NO_SEED]) & 0xFFFFFFFF


def seed_pairs(names: np.ndarray, scale: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) whose distance may be a period of `scale` up to twice that.

    Sequences that are periodic themselves would pair up with all their
    neighbours, so they are no seeds.  A run made of nothing else consists of
    two adjacent runs of one shorter period; it is looked for around the place
    where the first of them ends.
    """
    size = scale // 2
    usable = names >= 0
    start, length, period = runs[(runs[:, 2] <= size // 2) & (runs[:, 1] >= size)].T
    covered = np.zeros(len(names) + 1, np.int64)
    np.add.at(covered, start, 1)
    np.add.at(covered, start + length - size + 1, -1)
    usable &= np.cumsum(covered[:-1]) == 0
    places = np.flatnonzero(usable)
    values = np.full(len(names), NO_SEED)
    mixed = (names[places] * 0x9E3779B1 & 0x7FFFFFFF) ^ (names[places] >> 7)
    values[places] = (mixed & 0x7FFFFFFF) << 32 | places
    seeds = window_minima(values, size)
    seeds = seeds[np.lexsort((seeds, names[seeds]))]
    a, b = [], []
    for step in range(1, len(seeds)):
        one, other = seeds[:-step], seeds[step:]
        distance = other - one
        near = (names[one] == names[other]) & (distance < 2 * scale)
        if not near.any():
            break
        near &= distance >= scale
        a.append(one[near])
        b.append(other[near])

    order = np.lexsort((start, period))
    start, end, period = start[order], (start + length)[order], period[order]
    adjacent = (period[1:] == period[:-1]) & (start[1:] > end[:-1] - period[:-1]) & (start[1:] <= end[:-1])
    for i in np.flatnonzero(adjacent):
        back = end[i] - np.arange(scale, min(2 * scale, end[i] - start[i] + 1))
        back = back[names[back] == names[end[i]]]
        a.append(back)
        b.append(np.full(len(back), end[i]))
    return (np.concatenate(a), np.concatenate(b)) if a else (seeds[:0], seeds[:0])


def smallest_periods(found: list[np.ndarray]) -> np.ndarray:
    """Each run once, with its smallest period, ordered by start and period."""
    runs = np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 3), np.int64)
    # np.unique sorts by start, length, period, and multiples of a period give the same stretch
    runs = runs[(np.diff(runs[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(words: np.ndarray, texts: np.ndarray, min_length: int = 12) -> np.ndarray:
    """All runs of at least `min_length` words, as rows (start, length, period).

    `words` holds word numbers, `texts` the ascending number of each word's text.
    Between two texts, and after the last, must lie a word that occurs only once.
    """
    if len(words) < 2:
        return smallest_periods([])
    levels = number_sequences(words, texts)
    found = short_runs(levels, min_length)
    scale = FIRST_SCALE
    while scale.bit_length() - 2 < len(levels):
        runs = smallest_periods(found)
        a, b = seed_pairs(levels[scale.bit_length() - 2], scale, runs)
        start, end = extend(levels, a, b)
        period = b - a
        whole = (end - start >= period) & (end - start + period >= min_length)
        if whole.any():
            found.append(np.stack([start, end - start + period, period], axis=1)[whole])
        scale *= 2
    return smallest_periods(found)


def collapse(texts: pa.Array, min_length: int) -> pa.StructArray:
    """(runs, collapsed) of each text."""
    ids, ends, vocabulary = numbered_words(texts)
    n_texts = len(ends)
    text_of = np.repeat(np.arange(n_texts), np.diff(ends, prepend=0))
    # a word of its own after each text keeps runs from going on in the next
    place = np.arange(len(ids)) + text_of
    words = np.empty(len(ids) + n_texts, np.int64)
    owner = np.empty(len(words), np.int64)
    after = ends + np.arange(n_texts)
    words[place], owner[place] = ids, text_of
    words[after], owner[after] = len(vocabulary) + np.arange(n_texts), np.arange(n_texts)
    runs = find_runs(words, owner, min_length)

    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(dropped[:-1])[place] == 0
    kept_ends = np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], ends))]
    kept_words = vocabulary.take(pa.array(ids[kept]))
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_ends, pa.int32()), kept_words), " ")

    text_of_run = owner[runs[:, 0]]
    first_word = np.concatenate(([0], after[:-1] + 1))
    rows = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - first_word[text_of_run]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
        ["start", "length", "period"],
    )
    run_ends = np.searchsorted(text_of_run, np.arange(n_texts + 1))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(run_ends, pa.int32()), rows), collapsed], ["runs", "collapsed"]
    )


def periodic_runs(text: Column | str = "text", min_length: int = 12) -> Column:
    """Struct (runs, collapsed) of a text.

    `runs` lists every run of at least `min_length` words and two periods by
    start and period: the number of its first word (from 0), its words and its
    smallest period.  `collapsed` is the text with one space between words and
    without the words that any run repeats, so of each run its first period
    stays.  A null, empty or blank text has no runs and an empty collapsed text.
    """

    @F.arrow_udf(RESULT)
    def find(texts: pa.Array) -> pa.Array:
        parts = [collapse(part, min_length) for part in slices(texts)]
        return pa.concat_arrays(parts) if parts else collapse(texts, min_length)

    return find(text)


def collapse_runs(documents: DataFrame, min_length: int = 12) -> DataFrame:
    """`documents` with each text's repetitions taken out; all other columns stay."""
    return documents.withColumn("text", periodic_runs("text", min_length)["collapsed"])
