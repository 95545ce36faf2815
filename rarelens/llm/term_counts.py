"""Words of many texts at once, with Arrow.

A column of texts is cut into words and each different word gets a number, so
that counting handles numbers and touches a string once for each batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def batch_words(texts: pa.Array, between: str) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(row, word, words): for every word of the texts in order, its row and
    its place in ``words``, the different words of the batch.

    ``between`` is a regular expression for what separates words.  A-Z are
    lower-cased, other letters are left as they are.  Null and empty texts have
    no words."""
    cut = pc.split_pattern_regex(pc.ascii_lower(texts), between)
    row, word = pc.list_parent_indices(cut), pc.list_flatten(cut)
    filled = pc.greater(pc.binary_length(word), 0)
    coded = word.filter(filled).dictionary_encode()
    return np.asarray(row.filter(filled), np.int64), np.asarray(coded.indices, np.int64), coded.dictionary


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs (left, right) of two columns of numbers from 0 and
    how often each occurs."""
    width = int(right.max(initial=0)) + 1
    pairs, times = np.unique(left * width + right, return_counts=True)
    return pairs // width, pairs % width, times
