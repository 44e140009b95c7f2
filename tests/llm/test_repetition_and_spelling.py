"""Periodic runs, spelling variants and fingerprints against plain searches.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.llm import fingerprints, periodic_runs, spelling_variants


def runs_of(words: list[str], min_length: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) by comparing words at every lag."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(min_length, 2 * period):
                found.setdefault((i, j - i + period), period)
            i = max(j, i + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def repetitive_text(rnd: random.Random) -> list[str]:
    kind, size = rnd.random(), rnd.randint(0, 400)
    if kind < 0.15:
        return [rnd.choice("ab") for _ in range(size)]
    if kind < 0.3:  # Fibonacci words hold as many nested runs as a text can
        a, b = "a", "ab"
        while len(b) < size:
            a, b = b, b + a
        return list(b[:size])
    words: list[str] = []
    while len(words) < size:
        letters = "abcd"[: rnd.randint(1, 4)]
        phrase = [rnd.choice(letters) for _ in range(rnd.randint(1, rnd.choice([3, 10, 40, 90])))]
        words += phrase * rnd.randint(1, 6) + phrase[: rnd.randint(0, len(phrase))]
        words += [str(rnd.randrange(1000)) for _ in range(rnd.randint(0, 9))]
    return words + words[: rnd.randint(0, 120)]


@pytest.mark.parametrize("min_length", [4, 12, 30])
def test_runs_equal_a_search_over_all_lags(min_length):
    rnd = random.Random(min_length)
    for _ in range(60):
        texts = [repetitive_text(rnd) for _ in range(rnd.randint(1, 9))]
        found = periodic_runs.collapse(pa.array([" ".join(t) for t in texts]), min_length).to_pylist()
        for words, result in zip(texts, found):
            expected = runs_of(words, min_length)
            assert [(r["start"], r["length"], r["period"]) for r in result["runs"]] == expected
            dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
            assert result["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_of_odd_texts(spark):
    # white space is ASCII only, so U+00A0 belongs to a word
    texts = ["x " * 300_000, None, "", " \n\t ", "one", "a\x0bb " * 6, "a b " * 12, "no no " * 3, "a b " * 6]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    rows = docs.select("doc_id", periodic_runs.periodic_runs().alias("found")).orderBy("doc_id").collect()
    runs = [[tuple(r) for r in row.found.runs] for row in rows]
    assert runs == [[(0, 300_000, 1)], [], [], [], [], [(0, 12, 2)], [(0, 12, 1)], [], [(0, 12, 2)]]
    assert [row.found.collapsed for row in rows] == ["x", "", "", "", "one", "a b", "a b", "no no no no no no", "a b"]
    collapsed = periodic_runs.collapse_runs(docs)
    assert collapsed.columns == docs.columns and collapsed.where("text = 'x'").count() == 1
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def edits(word: str, letters: str) -> set[str]:
    """All words one inserted, deleted or replaced letter away."""
    cut = {word[:i] + word[i + 1 :] for i in range(len(word))}
    replaced = {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}
    added = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    return (cut | replaced | added) - {word}


def test_variants_equal_a_search_over_all_edits(spark):
    rnd = random.Random(3)
    counts = {}
    while len(counts) < 1500:
        counts["".join(rnd.choice("abé") for _ in range(rnd.randint(1, 8)))] = rnd.choice([5, 6, 30, 31, 200, 1000, 5001, 30_000])
    words = spark.createDataFrame([*counts.items(), (None, 7)], "word string, n bigint").withColumn("root", F.lit("x"))
    found = {r.word: r for r in spelling_variants.spelling_variants(words).collect()}
    assert set(found) == set(counts)
    forms = {}
    for word, n in counts.items():
        near = edits(word, "abé") & set(counts)
        assert found[word].n_near == len(near)
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if near and counts[best] >= 5 * n else None
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert (found[word].form, found[word].root, found[word].form_n) == (forms[word], root, counts.get(forms[word]))


def test_word_counts(spark):
    texts = ["Straße STRAßE straße, ÄPFEL äpfel", None, "", "apfelsine7apfelsine", "x" * 100_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {tuple(r) for r in spelling_variants.count_words(docs, 5, 1).collect()} == {
        ("straße", 3), ("Äpfel", 1), ("äpfel", 1), ("apfelsine", 2), ("x" * 100_000, 1),
    }
    assert {r.word for r in spelling_variants.count_words(docs, 6, 2).collect()} == {"straße", "apfelsine"}
    none = spelling_variants.count_words(docs.limit(0))
    assert spelling_variants.spelling_variants(none).count() == 0


def prose(rnd: random.Random, n: int) -> str:
    return " ".join("".join(rnd.choice("aeioklmnst") for _ in range(rnd.randint(2, 6))) for _ in range(n))


def test_likeness_follows_shared_text(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(40):
        one, other = prose(rnd, 200), prose(rnd, 200)
        rows.append((i, one, one[: len(one) // 2] + other[: len(other) // 2], other))
    texts = spark.createDataFrame(rows, "i int, one string, half string, other string")
    prints = texts.select(*[fingerprints.fingerprint(c).alias(c) for c in ("one", "half", "other")])
    near = prints.select(
        fingerprints.likeness(F.col("one"), F.col("one")), fingerprints.likeness(F.col("one"), F.col("half")),
        fingerprints.likeness(F.col("one"), F.col("other")),
    ).collect()
    assert all(same == 1 and half > 0.25 > other for same, half, other in near)
    assert 0.4 < np.mean([half for _, half, _ in near]) < 0.6


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", " \n", "one", " one\t", "one two", "two one", "a b " * 100_000, "one"]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, fingerprint int").select(
        fingerprints.as_hex(fingerprints.fingerprint()).alias("f")
    )
    f = [r.f for r in rows.collect()]
    assert f[0] == f[1] == f[2] == "0" * 64 and f[3] == f[4] == f[8] and len(set(f)) == 5


@pytest.mark.parametrize("limit", [7, 4096])
def test_near_fingerprints_equal_a_comparison_of_all(spark, limit):
    rnd = random.Random(limit)
    values: list[int] = []
    for _ in range(30):  # chains of small steps, so that groups are wider than the distance
        value = rnd.getrandbits(256)
        for _ in range(rnd.randint(1, 25)):
            value ^= sum(1 << b for b in rnd.sample(range(256), rnd.randint(0, 11)))
            values.append(value)
    rows = [(i, np.frombuffer(v.to_bytes(32, "little"), np.int64).tolist()) for i, v in enumerate(values)]
    docs = spark.createDataFrame([*rows, (None, rows[0][1]), (9999, None)], "doc_id bigint, fingerprint array<bigint>")
    found = {tuple(r.fingerprint): r.near_id for r in fingerprints.near_fingerprints(docs, 8, limit).collect()}
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 8 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [found[tuple(value)] for _, value in rows] == group
    assert fingerprints.near_fingerprints(docs.limit(0)).count() == 0
