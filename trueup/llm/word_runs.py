"""Whole texts as runs of words, so that each different word of a run is worked on once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A run holds texts of about this many bytes, which bounds a task's memory.
RUN_BYTES = 1 << 23


class WordRun(NamedTuple):
    """Rows first .. first + len(bounds) - 2 of an array; row i has the words codes[bounds[i]:bounds[i + 1]]."""

    first: int
    words: list[str]
    codes: np.ndarray
    bounds: np.ndarray


def word_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[WordRun]:
    """Cut a string array into runs of rows and their texts into words between ASCII white space.

    Null and empty texts have no words that aren't empty. A single text longer than run_bytes
    forms a run by itself. Codes are positions in `words`, which holds no word twice.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    sizes = np.cumsum(np.r_[0, pc.binary_length(texts).to_numpy(zero_copy_only=False)])
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + run_bytes, "right")) - 1)
        parts = pc.ascii_split_whitespace(texts[start:end])
        bounds = parts.offsets.to_numpy().astype(np.int64)
        coded = parts.flatten().dictionary_encode()
        yield WordRun(start, coded.dictionary.to_pylist(), coded.indices.to_numpy(), bounds - bounds[0])
        start = end


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[0], starts[0] + 1, ..., then those from starts[1] on, lengths[i] of each."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
