"""Words of many texts at once, as numbers, for operators that compare words in bulk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000  # texts that are taken apart together; a longer text comes alone


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in consecutive slices of bounded size; null counts as empty."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield texts[start:stop]
        start = stop


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(ids, ends, vocabulary) of texts without nulls.

    Words are runs of anything but ASCII white space.  `ids` holds the words of
    all texts in order as places in `vocabulary`, `ends` where each text's words end.
    """
    split = pc.ascii_split_whitespace(texts)
    encoded = split.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy(zero_copy_only=False)
    ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64))
    # white space at either end of a text leaves an empty piece
    blank = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    if blank >= 0:
        full = ids != blank
        ends = np.concatenate(([0], np.cumsum(full)))[ends]
        ids = ids[full]
    return ids, ends, encoded.dictionary
