"""Benchmark decontamination by winnowing.

A training text is contaminated where it repeats ``span`` consecutive words
of a benchmark item.  Each side is reduced to winnowing fingerprints: the
smallest hash of ``gram`` consecutive words in every run of ``span`` words.
Equal runs have equal smallest hashes, so every shared run shares a
fingerprint, and texts that share none need no closer look.  Hits are then
extended: in the texts that share a fingerprint, every run of ``span`` words
is compared with the benchmark's runs, which gives the exact words covered.

All of it is DataFrame functions.  Results depend on the text alone and are
computed under a digest of it, so copies of a text and repeated document ids
are each given their own, equal result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import broadcast_if_small, packed, read_table, saved, unpacked
from .words import ascii_words, count_words, run_hash, text_digest

SPAN = 10
GRAM = 8
#: Words of a text that are handled beside each of its positions.
BLOCK = 512


def _hashed(df: DataFrame, text: str, *keep: Column) -> DataFrame:
    """``keep`` and ``h``, the hash of each word of the text column."""
    words = df.select(*keep, ascii_words(F.col(text)).alias("_w"))
    return words.select(*[c for c in words.columns if c != "_w"],
                        F.transform("_w", lambda w: F.xxhash64(w)).alias("h"))


def _starts(df: DataFrame, most: int, *keep: str) -> DataFrame:
    """One row for each word position: ``base + at``.

    A text is cut into blocks, so that a position carries ``BLOCK`` word hashes
    at most, however long the text is.  The hashes ``h`` of a block go on for
    ``most`` - 1 words, and runs of up to ``most`` words that begin in a block
    are whole.  (The outer form keeps Spark from computing ``h`` once more to
    leave out texts without words; their single row has a null ``at``.)"""
    last = F.greatest(F.size("h") - 1, F.lit(0))
    blocks = F.transform(F.sequence(F.lit(0), last, F.lit(BLOCK)), lambda base: F.struct(
        base.alias("base"), F.slice("h", base + 1, F.lit(BLOCK + most - 1)).alias("h")))
    cut = df.select(*keep, F.explode(blocks).alias("b")).select(*keep, "b.*")
    return cut.select(*keep, "base", "h", F.posexplode_outer("h").alias("at", "_x")).where(
        F.col("at").isNull() | (F.col("at") < BLOCK))


def _fits(n: int) -> Column:
    return F.col("at") <= F.size("h") - F.lit(n)


def _fingerprints(df: DataFrame, short: list[int], span: int, gram: int, *keep: str) -> DataFrame:
    """``keep`` and ``fp``: the winnowing fingerprints, and the hashes of all
    runs of the lengths in ``short``."""
    h, at = F.col("h"), F.col("at")
    smallest = F.least(*[run_hash(h, at + F.lit(i), gram) for i in range(span - gram + 1)])
    starts = _starts(df, span, *keep)
    if not short:
        return starts.where(_fits(span)).select(*keep, smallest.alias("fp"))
    found = [F.when(_fits(span), smallest), *[F.when(_fits(n), _short_key(n)) for n in short]]
    return starts.select(*keep, F.explode(F.array_compact(F.array(*found))).alias("fp"))


def _short_key(n: int) -> Column:
    return run_hash(F.col("h"), F.col("at"), n, seed=n)


def _windows(df: DataFrame, lengths: list[int], *keep: str) -> DataFrame:
    """The runs of the given lengths with their start: ``at``, ``len`` and
    two independent hashes of the words, ``w1`` and ``w2``."""
    h, at = F.col("h"), F.col("at")
    runs = [F.when(_fits(n), F.struct(F.lit(n).alias("len"), run_hash(h, at, n).alias("w1"),
                                      run_hash(h, at, n, seed=-1).alias("w2"))) for n in lengths]
    return (_starts(df, max(lengths), *keep).select(*keep, (F.col("base") + at).alias("at"), F.explode(F.array_compact(F.array(*runs))).alias("r"))
            .select(*keep, "at", "r.*"))


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text",
                  span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """One row for each distinct contaminated text: ``digest`` (16 bytes, see
    ``text_digest``), ``n_hit`` (words inside any shared run) and ``items``
    (sorted ids, as strings, of the items whose runs occur).

    An item of fewer than ``span`` words counts as one run; an item without
    words matches nothing.  Null texts match nothing.  Items without an id
    mark words but are not listed.  Empty tables give an empty result.
    """
    items = _hashed(benchmark.where(F.col(item_text).isNotNull()), item_text,
                    F.col(item_id).cast("string").alias("item")).where(F.size("h") > 0)
    # At most span - 1 numbers, however many items there are.
    short = sorted(r[0] for r in items.where(F.size("h") < span)
                   .select(F.size("h")).distinct().collect())
    long_items = items.where(F.size("h") >= span)
    known = _fingerprints(long_items, [], span, gram)
    item_runs = _windows(long_items, [span], "item")
    for n in short:
        exact = items.where(F.size("h") == n)
        known = known.unionByName(_starts(exact, n).where(_fits(n)).select(_short_key(n).alias("fp")))
        item_runs = item_runs.unionByName(_windows(exact, [n], "item"))

    texts = docs.where(F.col(text).isNotNull())
    marks = _fingerprints(_hashed(texts, text, text_digest(F.col(text)).alias("digest")),
                          short, span, gram, "digest")
    suspects = saved(marks.join(known.distinct(), "fp", "left_semi").select("digest").distinct())

    run = ["len", "w1", "w2"]
    closer = texts.select(F.col(text).alias("_t"), text_digest(F.col(text)).alias("digest")) \
                  .join(broadcast_if_small(suspects), "digest", "left_semi")
    hits = (_windows(_hashed(closer, "_t", F.col("digest")), [span, *short], "digest")
            .join(item_runs.select(*run).distinct(), run)
            .groupBy("digest")
            .agg(F.array_sort(F.collect_set(F.struct("at", "len"))).alias("at"),
                 F.collect_set(F.struct(*run)).alias("runs")))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate("at", start, lambda acc, x: F.struct(
        F.greatest(acc["end"], x["at"] + x["len"]).alias("end"),
        (acc["n"] + F.greatest(x["at"] + x["len"] - F.greatest(acc["end"], x["at"]), F.lit(0)))
        .alias("n")), lambda acc: acc["n"])
    hits = hits.select("digest", covered.alias("n_hit"), F.explode("runs").alias("r")) \
               .select("digest", "n_hit", "r.*")
    return (hits.join(item_runs.select(*run, "item").distinct(), run)
            .groupBy("digest")
            .agg(F.first("n_hit").alias("n_hit"),
                 F.array_sort(F.collect_set("item")).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text shares a run with the benchmark."""
    found = saved(contamination(docs, benchmark, text).select("digest"))
    return (docs.select(packed(docs.columns), text_digest(F.col(text)).alias("digest"))
            .join(broadcast_if_small(found), "digest", "left_anti").select(*unpacked(docs.columns)))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats the benchmark: its words, those
    inside a shared run, and the items they come from."""
    docs = read_table(spark, data_dir, "documents")
    found = saved(contamination(docs, read_table(spark, data_dir, "benchmark")))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (docs.select("doc_id", count_words(F.col("text")).alias("n_words"),
                        text_digest(F.col("text")).alias("digest"))
            .join(broadcast_if_small(found), "digest", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                    (n_hit > 0).alias("contaminated")))
