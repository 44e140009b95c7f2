"""Group spelling variants: words that differ from each other in one character.

Neighbours are found through rotations of each word with a terminator behind
it.  Turned so that an edited character comes last, two words that differ in
that character alone have the same rotation but for its last character, and a
word that lacks the character has exactly the rest as a rotation of its own.  So
all neighbours meet under a common prefix.  A prefix fits at most one word per
possible character and one without, whatever the size of the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import stored

LETTERS = r"A-Za-zÀ-ÿ"
END = "$"  # terminator; no word holds it
COUNTED_AT_ONCE = 500_000  # different words that a task counts before it passes them on
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(documents: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) of all words of at least `min_chars` letters that occur `min_count` times.

    Words are runs of Latin letters (up to U+00FF) with A-Z lower-cased.  Null
    texts have none.
    """
    word = re.compile(f"[{LETTERS}]{{{min_chars},}}")

    def count(batches):
        def output():
            columns = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["spelled", "n"])

        counts = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                counts.update(word.findall(text or ""))
                if len(counts) > COUNTED_AT_ONCE:
                    yield output()
                    counts.clear()
        yield output()

    counted = documents.select("text").mapInArrow(count, "spelled string, n bigint")
    spelled = counted.groupBy("spelled").agg(F.sum("n").alias("n"))
    lowered = spelled.groupBy(F.translate("spelled", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return lowered.where(F.col("n") >= min_count)


def rotations(word: Column) -> Column:
    """Array of (prefix, edited) under which a word meets its neighbours.

    Every rotation appears whole, with no edited character, and without its
    last character, which is then the edited one; the terminator is never edited.
    """
    marked, length = F.concat(word, F.lit(END)), F.char_length(word)

    def turned(i: Column, keep: Column) -> Column:
        return F.concat(F.substr(marked, i + 1, length + 1 - i), F.substr(marked, F.lit(1), keep))

    whole = F.transform(
        F.sequence(F.lit(0), length), lambda i: F.struct(turned(i, i).alias("prefix"), F.lit("").alias("edited"))
    )
    open_ended = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.struct(turned(i, i - 1).alias("prefix"), F.substr(marked, i, F.lit(1)).alias("edited")),
    )
    return F.concat(whole, open_ended)


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, best) of every word that has neighbours one edit away.

    `best` is the neighbour (n, word) of largest n, of equal ones the first in
    code-point order.
    """
    turned = words.select("word", "n", F.inline(rotations(F.col("word"))))
    member = F.struct((-F.col("n")).alias("rank"), "word", "edited")
    groups = turned.groupBy("prefix").agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)

    def near(one: Column, other: Column) -> Column:
        # of equal characters in a row only the first counts as inserted, so each pair meets once
        inserted = F.concat(one["edited"], other["edited"]) != F.right("prefix", F.lit(1))
        both = (one["edited"] != "") & (other["edited"] != "")
        return (one["edited"] != other["edited"]) & (both | inserted)

    def summary(one: Column) -> Column:
        others = F.filter("members", lambda other: near(one, other))
        return F.struct(one["word"].alias("word"), F.size(others).alias("n_near"), F.array_min(others).alias("best"))

    found = groups.select(F.inline(F.transform("members", summary))).where("n_near > 0")
    best = F.min(F.struct("best.rank", "best.word"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.rank")).alias("n"), F.col("best.word").alias("word")).alias("best")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the word that each chain of forms ends in.

    Every round doubles the steps taken, so few rounds are needed.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(reached.join(ahead, "root", "left"))
        reached = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further IS NOT NULL").isEmpty():
            return reached


def spelling_variants(words: DataFrame, min_ratio: int = 5) -> DataFrame:
    """The usual spelling of each word, from (word, n) with each word once.

    Two words are near if one inserted, deleted or replaced character makes one
    the other.  Returns word, form (the near word of largest n, if that is at
    least `min_ratio` times the word's own; else null), root (where following
    the forms ends; the word itself if it has none), n, n_near (how many words
    are near) and form_n.  Null words are left out.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be over 1, or forms could go round in circles")
    words = stored(words.select("word", "n").where("word IS NOT NULL"))
    common = F.col("best.n") >= min_ratio * F.col("n")
    judged = stored(
        words.join(neighbours(words), "word", "left").select(
            "word",
            F.when(common, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(common, F.col("best.n")).alias("form_n"),
        )
    )
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
