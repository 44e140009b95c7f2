"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language's
dictionary is raw sample text; every block of a text is compressed with each of
them, and the smallest total names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BLOCK_CHARS = 2000  # short blocks, so that a long text doesn't become its own dictionary


NO_LETTERS = str.maketrans({i: " " for i in range(128) if not chr(i).isalpha()})


def letters_of(text: str) -> str:
    """Lower-case text without ASCII digits and signs, which say nothing about the language."""
    return " ".join(text.lower().translate(NO_LETTERS).split())


def learn_dictionaries(labelled: DataFrame, documents: int = 600, chars: int = 400) -> dict[str, bytes]:
    """Dictionary per value of `lang`, from about `documents` passages of `chars` characters.

    The sample is bounded whatever the size of the table: it is spread evenly
    over each language's documents by a hash of the id, and the passages over
    the whole texts by a hash of the text.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    step = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, max(1, n // documents))])[F.col("lang")]
    passages = F.greatest(F.ceil(F.length("text") / chars), F.lit(1))
    start = (F.pmod(F.xxhash64("text"), passages) * chars + 1).cast("int")
    rows = (
        labelled.where(F.pmod(F.xxhash64("doc_id"), step) == 0)
        .select("lang", F.xxhash64("doc_id", "text").alias("order"), F.substring("text", start, F.lit(chars)).alias("text"))
        .groupBy("lang")
        .agg(F.slice(F.array_sort(F.collect_list(F.struct("order", "text"))), 1, 2 * documents).alias("texts"))
        .collect()
    )
    return {r["lang"]: "\n".join(letters_of(t["text"]) for t in r["texts"]).encode("utf-8", "replace") for r in rows}


@lru_cache(maxsize=2)
def compressors(dictionaries: tuple[tuple[str, bytes], ...]):
    """One compressor per language, made once for each worker process.

    Matches of three bytes count, as languages differ most in short endings.
    """
    made = []
    options = zstandard.ZstdCompressionParameters.from_level(
        3, write_content_size=False, min_match=3, strategy=zstandard.STRATEGY_BTOPT
    )
    for _, content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=options)
        made.append(zstandard.ZstdCompressor(compression_params=options, dict_data=dictionary))
    return made


def identify_language(dictionaries: dict[str, bytes], min_margin: float = 0.01) -> Column:
    """Struct (lang_pred, score) of the column `text`.

    `und` with score 0 stands for null texts, texts without a letter, and
    texts whose two smallest sizes differ by less than `min_margin` of the
    smaller; with 0, every text with a letter gets a language.  The score is the share of the best language when each weighs less
    the more bytes it needs.
    """
    learned = tuple(sorted(dictionaries.items()))

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tools = compressors(learned)

        def one(text):
            if text is None or not tools or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0
            text = letters_of(text)
            blocks = [text[i : i + BLOCK_CHARS].encode("utf-8", "replace") for i in range(0, len(text), BLOCK_CHARS)]
            sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in tools], float)
            best = int(sizes.argmin())
            over = np.sort(sizes - sizes[best])
            if len(over) > 1 and over[1] < min_margin * sizes[best]:
                return UNKNOWN, 0.0
            return learned[best][0], float(1 / np.exp(-over / (1 + 0.02 * sizes[best])).sum())

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang_pred", "score"])

    return identify(F.col("text"))
