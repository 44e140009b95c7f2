"""Line-first quality filter.

Every line of a document is judged alone: lines of navigation (menu entries
and separators), of broken punctuation (runs of symbols after most words) and
of boilerplate (licences, cookie notes, share buttons) are removed.  A document
that loses too much of its text this way is rejected; so are documents that
are too short or mostly repeat themselves.

All of it is DataFrame expressions over one row at a time: no shuffle, no
Python workers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import SPACE_CHARS, let, text_or_empty, words_of

WINDOW = 5  # words per window when looking for repeated passages

# Lines that carry no content of their own, whatever the document is about.
BOILERPLATE = (
    r"(?i)^\W*(?:all rights reserved\b|copyright\b|©|\(c\) \d{4}\b"
    r"|(?:this (?:work|software|page|file) is |re)?(?:licensed|leased) under (?:the|an?|cc)\b"
    r"|(?:we|this (?:site|website|page)) uses? cookies\b|accept (?:all )?cookies\b"
    r"|(?:terms of (?:use|service)|privacy policy|cookie policy)\W*$"
    r"|(?:sign up|subscribe) (?:now|to|for)\b.{0,60}\bnewsletter\b"
    r"|(?:share|follow us) on (?:facebook|twitter|linkedin|instagram)\b"
    r"|enable javascript\b)"
)
SEPARATORS = r"[|»«•·›‹→]"
SYMBOL_RUN = r"[!?#*$%&<>=~^_]{2,}"


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of what a document may lose."""

    max_separators_per_word: float = 0.2
    max_symbol_runs_per_word: float = 0.3
    min_menu_lines: int = 5  # that many short lines without an end mark make a menu
    menu_line_words: int = 3
    menu_line_chars: int = 60
    min_kept_share: float = 0.5  # of the words
    min_words: int = 10
    max_repeat_percent: int = 20


def line_passes(line: Column, rules: LineRules = LineRules()) -> Column:
    """True when the line is content; empty lines pass, as they separate text."""
    in_proportion = let(
        F.size(words_of(line)),
        lambda n: (F.regexp_count(line, F.lit(SEPARATORS)) <= rules.max_separators_per_word * n)
        & (F.regexp_count(line, F.lit(SYMBOL_RUN)) <= rules.max_symbol_runs_per_word * n),
    )
    # most lines have neither, and then nothing needs counting
    plain = ~F.rlike(line, F.lit(f"{SEPARATORS}|{SYMBOL_RUN}"))
    return (plain | in_proportion) & ~F.rlike(line, F.lit(BOILERPLATE))


def is_menu_entry(line: Column, rules: LineRules = LineRules()) -> Column:
    """A line of few words that no punctuation ends: a menu entry, or a heading."""
    return (
        (F.length(line) <= rules.menu_line_chars)
        & F.size(words_of(line)).between(1, rules.menu_line_words)
        & ~F.rlike(line, F.lit(r"[.!?:;…。\"”')\]]\s*$"))
    )


def clean_lines(text: Column, rules: LineRules = LineRules()) -> Column:
    """The text without the lines that fail.

    Menu entries only go when the document has several of them; a single short
    line without an end mark is a heading.
    """

    def keep(lines: Column) -> Column:
        return let(
            F.size(F.filter(lines, lambda x: is_menu_entry(x, rules))) >= rules.min_menu_lines,
            lambda menu: F.filter(lines, lambda x: line_passes(x, rules) & ~(menu & is_menu_entry(x, rules))),
        )

    return F.array_join(let(F.split(text, "\n", -1), keep), "\n")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five that occurs at least twice in the text.

    Windows are compared by a 64-bit hash.  Only texts that have a repeated
    window pay for sorting theirs.
    """

    def of_keys(keys: Column) -> Column:
        # equal windows are neighbours once sorted by hash
        ordered = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))

        def covered(rows: Column) -> Column:
            after = F.slice(rows, 2, F.greatest(F.size(rows) - 1, F.lit(0)))
            pairs = F.zip_with(
                rows,
                after,
                lambda a, b: F.when(a["k"] == b["k"], F.array(a["i"], b["i"])),
            )
            starts = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
            return let(
                starts,
                lambda s: F.aggregate(
                    F.zip_with(
                        s,
                        F.slice(s, 2, F.greatest(F.size(s) - 1, F.lit(0))),
                        lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)),
                    ),
                    F.lit(0).cast("bigint"),
                    lambda total, step: total + step,
                ),
            )

        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0).cast("bigint")).otherwise(
            let(ordered, covered)
        )

    def of_hashes(hashes: Column) -> Column:
        # with under five words there is no window
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        windows = F.transform(
            starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)])
        )
        return let(windows, of_keys)

    return let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def judge_documents(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """All columns of `documents` plus the verdict and the figures it rests on.

    Added columns (an input column of the same name is replaced): clean_text,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    and kept.  A null text has no words, so its document is rejected.
    """
    text = text_or_empty()
    lines_with_words = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.translate(x, SPACE_CHARS, "")) > 0)
    with_words = documents.withColumns(
        {
            "_words": words_of(text),
            "word_chars": F.length(F.translate(text, SPACE_CHARS, "")).cast("bigint"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"),
            "n_dup_lines": let(lines_with_words, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
            "clean_text": clean_lines(text, rules),
        }
    )
    counted = with_words.withColumns(
        {
            "n_words": F.size("_words").cast("bigint"),
            "n_repeat_words": repeated_words(F.col("_words")),
            "_kept_words": F.size(words_of(F.col("clean_text"))),
        }
    ).drop("_words")
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    return (
        counted.withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("_kept_words") >= rules.min_kept_share * F.col("n_words")))
        .drop("_kept_words")
    )
