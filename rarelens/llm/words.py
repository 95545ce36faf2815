"""Word arrays and text digests as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII characters that are neither a digit nor a lower-case letter separate
#: words (after lower-casing A-Z).
_NON_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _keys(text: Column) -> Column:
    # The UTF-8 bytes read as Latin-1: ``lower`` then lower-cases A-Z and maps
    # some lead bytes of longer characters one to one, so non-ASCII letters of
    # different case stay different.
    return F.lower(F.decode(text.cast("binary"), "ISO-8859-1"))


def ascii_words(text: Column) -> Column:
    """The words of a text: A-Z lower-cased, then runs of digits, a-z and
    non-ASCII characters.  Null stays null; a text without words is [].

    The words are keys to compare and hash, not text to show: non-ASCII
    characters are given as their UTF-8 bytes.
    """
    return F.array_remove(F.split(_keys(text), _NON_WORD), "")


def count_words(text: Column) -> Column:
    """How many words ``ascii_words`` finds; 0 for null."""
    return F.coalesce(F.array_size(ascii_words(text)), F.lit(0)).cast("long")


def text_digest(text: Column) -> Column:
    """A 16-byte key of the exact text, for joins between equal texts."""
    return F.unhex(F.md5(text))


def run_hash(hashes: Column, at: Column, n: int, seed: int = 0) -> Column:
    """A hash of the ``n`` entries from position ``at`` of an array of longs.
    Positions past the end add nothing; callers leave those runs out."""
    return F.xxhash64(F.lit(seed), *[F.get(hashes, at + F.lit(j)) for j in range(n)])
