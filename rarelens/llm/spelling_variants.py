"""Grouping the spelling variants of words.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  A word that is much rarer than a near one is taken for a
variant of it; following variants leads to the root.

Near words are found by pivotal bigrams.  The bigrams of the vocabulary are
ordered from rare to common, and the first three of a word are its prefix.  Two
of them that do not overlap are its pivots, chosen as the rarest pair.  One edit
leaves one pivot whole, and of two near words, the one whose prefix ends earlier
in the order has that pivot in the prefix of the other.  The edit also leaves
what lies on one side of the whole pivot: either the word up to the end of the
first pivot or the word from the start of the second.  So a word is looked up by
these two pieces among the same pieces of the others' prefixes, which fixes the
place of the bigram and brings few other words together.  What meets is verified
by edit distance.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, saved
from .term_counts import batch_words, count_pairs

#: Characters and occurrences that a word needs.
LEAST_LENGTH = 6
LEAST_TIMES = 5
#: A form is this many times as frequent as its variant.
RATIO = 5
#: One in so many words of a document loses a character (see ``document_words``).
TYPO_EVERY = 199
_BETWEEN = r"[^A-Za-z\x{00C0}-\x{00FF}]+"


def _with_typos(batches: Iterator[pa.RecordBatch], least_length: int, typo_every: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, word, words = batch_words(batch.column("text"), _BETWEEN)
        row, word, times = count_pairs(row, word)
        ids = [zlib.crc32(f"{i}:".encode()) for i in batch.column("id").to_pylist()]
        raw = [w.encode() for w in words.to_pylist()]
        # The checksum of the id goes on into that of the word.
        sums = np.fromiter((zlib.crc32(raw[w], ids[r]) for r, w in zip(row.tolist(), word.tolist())),
                           np.int64, len(row))
        typo = sums % typo_every == 0
        found = []
        for w, at, n in zip(word[typo].tolist(), sums[typo].tolist(), times[typo].tolist()):
            text = raw[w].decode()
            at %= len(text)
            found.append((text[:at] + text[at + 1:], n))
        totals = np.bincount(word[~typo], times[~typo], len(words)).astype(np.int64)
        out = pa.table({"word": pa.concat_arrays([words.cast(pa.string()), pa.array([w for w, _ in found], pa.string())]),
                        "n": np.concatenate([totals, np.array([n for _, n in found], np.int64)])})
        long = pc.and_(pc.greater_equal(pc.utf8_length(out["word"]), least_length), pc.greater(out["n"], 0))
        yield from out.filter(long).to_batches()


def document_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_length: int = LEAST_LENGTH,
                   least_times: int = LEAST_TIMES, typo_every: int = TYPO_EVERY) -> DataFrame:
    """``word`` and ``n``, its occurrences, for words of at least
    ``least_length`` characters and ``least_times`` occurrences.

    Words are runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) with A-Z
    lower-cased.  About one in ``typo_every`` words of a document loses a
    character, which adds the slips of the keyboard that edited texts lack: those
    whose checksum with the document's id is divisible by that number.  Null
    texts have no words."""
    rows = docs.select(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("id"), F.col(text).alias("text"))
    return (rows.mapInArrow(lambda batches: _with_typos(batches, least_length, typo_every), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times))


def choose_pivots(word: str, rank: dict[str, int], cost: dict[str, int]) -> tuple[int, int, int, list[int]]:
    """(last, first pivot, second pivot, prefix) of a word of four characters or
    more: the rank of the third bigram in order, the places of the rarest two
    prefix bigrams that do not overlap, and those of all bigrams up to that rank.

    Going through the places in order, the cheapest single bigram that ended
    before the current one makes the cheapest pair with it."""
    ranks = [rank[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(ranks)[2]
    prefix = [i for i, r in enumerate(ranks) if r <= last]
    best, single, waiting = None, None, []
    for i in prefix:
        own = cost[word[i:i + 2]]
        while waiting and waiting[0][1] <= i - 2:
            ended = waiting.pop(0)
            single = ended if single is None else min(single, ended)
        if single is not None and (best is None or single[0] + own < best[0]):
            best = (single[0] + own, single[1], i)
        waiting.append((own, i))
    return last, best[1], best[2], prefix


def near_words(words: DataFrame) -> DataFrame:
    """``a`` and ``b`` for all pairs of near words in ``words`` (``word``, each
    once, of four characters or more), with a < b.

    The bigrams of Latin letters are fewer than ten thousand, so their
    frequencies fit in every task."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    bigrams = (words.select(F.explode(F.transform(places, lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
               .groupBy("gram").count().orderBy("count", "gram").collect())
    rank = {row["gram"]: i for i, row in enumerate(bigrams)}
    cost = {row["gram"]: row["count"] for row in bigrams}

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for word in batch.column("word").to_pylist():
                last, first, second, prefix = choose_pivots(word, rank, cost)
                out.append((word, last, "<" + word[:first + 2], True))
                out.append((word, last, ">" + word[second:], True))
                for i in prefix:
                    out.append((word, last, "<" + word[:i + 2], False))
                    out.append((word, last, ">" + word[i:], False))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.int64(), pa.string(), pa.bool_()))]
                if out else [pa.array([], t) for t in (pa.string(), pa.int64(), pa.string(), pa.bool_())],
                names=["word", "last", "piece", "pivot"])

    listed = saved(words.select("word").mapInArrow(pieces, "word string, last long, piece string, pivot boolean"))
    pivots = listed.where("pivot").select("piece", F.col("word").alias("x"), F.col("last").alias("x_last"))
    others = listed.where("not pivot").select("piece", F.col("word").alias("y"), F.col("last").alias("y_last"))
    return (pivots.join(others, "piece")
            .where("x_last <= y_last and x <> y and abs(length(x) - length(y)) <= 1")
            .where(F.levenshtein("x", "y", 1) == 1)
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for words
    with their occurrences (``word``, ``n``; each word once, none null, of four
    characters or more).

    ``n_near`` counts the near words.  ``form`` is the most frequent of them
    (the first in code-point order on ties) if it has ``ratio`` times the
    occurrences, else null; ``form_n`` is its count.  ``root`` is the last word
    that forms lead to, the word itself if it has none.  An empty table gives an
    empty result."""
    words = saved(words.select("word", "n"))
    pairs = saved(near_words(words))
    ends = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = (ends.join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
            .groupBy(F.col("a").alias("word"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), "b")).alias("top")))
    frequent = -F.col("top.less") >= ratio * F.col("n")
    found = saved(words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("top.b")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, -F.col("top.less")).alias("form_n")))

    # Every step doubles how far a word has been followed.  Counts grow by
    # ``ratio`` from form to form, so a few steps reach every root.
    roots = saved(found.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved(roots.join(onward, "root", "left").select("word", "root", "further"))
        if moved.where("further is not null").isEmpty():
            break
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of the documents with the more usual spelling of each."""
    return spelling_variants(document_words(read_table(spark, data_dir, "documents")))
