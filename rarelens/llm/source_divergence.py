"""How far the vocabularies of a language's sources lie apart.

For every source of a language and for the language as a whole, each term that
enough of the language's documents hold gets a share of the occurrences there.
Two sources diverge by the sum of f = (p - q)^2 / (p + q) over all terms, and a
source stands out from its language by the terms whose f is largest.

Strings come last.  Tasks write the terms of their texts beside fixed-width
digests; counting, choosing and comparing shuffle digests only.  Terms with the
same digest are told apart by the smallest and the largest string under it and
split, and text is joined back for the terms that are reported.

Shares are whole billionths and all arithmetic is exact, so the result does not
depend on how the rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import broadcast_if_small, read_table, saved
from .term_counts import batch_words, count_pairs

#: Documents of a language that a term must occur in.
LEAST_DOCS = 10
#: Terms reported for each source.
TOP_TERMS = 10
#: Everything in ASCII but letters separates terms.
_BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_BILLION = 1_000_000_000
#: Rows of a table of digests that every task may hold.
SMALL = 1_000_000

_GROUP = ["lang", "source"]
#: A term: its digest and, where different terms share one, its text.
_TERM = ["digest", "split"]


def _codes(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = values.dictionary_encode()
    return np.asarray(coded.indices, np.int64), coded.dictionary


def _occurrences(batches: Iterator[pa.RecordBatch], digest_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, langs = _codes(batch.column("lang"))
        source, sources = _codes(batch.column("source"))
        row, word, words = batch_words(batch.column("text"), _BETWEEN)
        row, word, times = count_pairs(row, word)
        # Here is one entry for each document and term.  Those of a language
        # together give a row, those of a source within it an entry of its list.
        keys, key, docs = np.unique(lang[row] * max(1, len(words)) + word, return_inverse=True, return_counts=True)
        uses, use = np.unique(key * max(1, len(sources)) + source[row], return_inverse=True)
        ends = np.searchsorted(uses, np.arange(len(keys) + 1) * max(1, len(sources)))
        used = pa.StructArray.from_arrays(
            [sources.take(pa.array(uses % max(1, len(sources)))),
             pa.array(np.bincount(use, times, len(uses)).astype(np.int64))], ["source", "n"])
        digests = np.array([xxhash.xxh3_64_intdigest(w.as_buffer()) for w in words], np.uint64) >> np.uint64(64 - digest_bits)
        of_lang, of_word = keys // max(1, len(words)), keys % max(1, len(words))
        yield pa.RecordBatch.from_arrays(
            [langs.take(pa.array(of_lang)), pa.array(digests.view(np.int64)[of_word]), pa.array(docs.astype(np.int64)),
             words.take(pa.array(of_word)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), used)],
            names=["lang", "digest", "docs", "term", "used"])


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 (count + 2) / (total + 2 terms)), in whole numbers of any
    size that occurs."""
    return 1 + F.call_function("div", (count + 2).cast("decimal(20,0)") * F.lit(_BILLION).cast("decimal(10,0)"),
                               (total + 2 * terms).cast("decimal(20,0)"))


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def term_table(docs: DataFrame, least_docs: int = LEAST_DOCS, digest_bits: int = 64
               ) -> tuple[DataFrame, DataFrame]:
    """The counts of the terms that a language keeps, and their text.

    ``docs`` has ``lang``, ``source`` and ``text``, none null.  The first table
    has ``lang``, ``source``, ``digest``, ``split`` and ``n``, occurrences in the
    source; the second ``lang``, ``digest``, ``split`` and ``term``."""
    found = saved(docs.select(*_GROUP, "text").mapInArrow(
        lambda batches: _occurrences(batches, digest_bits),
        "lang string, digest long, docs long, term string, used array<struct<source string, n long>>"))
    key = ["lang", "digest"]
    kept = F.sum("docs") >= least_docs
    # Terms under one digest together are in at least as many documents as
    # each of them, so this leaves none out.
    able = saved(found.groupBy(*key).agg(kept.alias("kept")).where("kept").drop("kept"))
    texts = saved(found.select(*key, "term").join(broadcast_if_small(able, SMALL), key, "left_semi")
                  .groupBy(*key).agg(F.min("term").alias("term"), F.max("term").alias("last")))
    mixed = found.join(saved(texts.where("term <> last").select(*key)), key, "left_semi").withColumn("split", F.col("term"))
    split = mixed.groupBy("lang", *_TERM).agg(kept.alias("kept")).where("kept").drop("kept")
    alone = saved(texts.where("term = last").select(*key))
    whole = (found.select(*key, "used").join(broadcast_if_small(alone, SMALL), key, "left_semi")
             .withColumn("split", F.lit(None).cast("string")))
    counts = (whole.unionByName(mixed.join(split, ["lang", *_TERM], "left_semi").select(*whole.columns))
              .select("lang", *_TERM, F.inline("used")).groupBy(*_GROUP, *_TERM).agg(F.sum("n").alias("n")))
    names = (texts.where("term = last").select(*key, F.lit(None).cast("string").alias("split"), "term")
             .unionByName(split.select("lang", *_TERM, F.col("split").alias("term"))))
    return saved(counts), names


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      least_docs: int = LEAST_DOCS, top: int = TOP_TERMS, digest_bits: int = 64) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` compares a source with each other source of its language; part
    ``term`` lists up to ``top`` terms that are more frequent in the source than
    in its language.  The largest value has rank 1, ties go by the item's UTF-8.

    Terms are runs of letters and non-ASCII characters, with A-Z lower-cased.
    Null texts, languages and sources count as ''.  A source without terms takes
    part with the shares of one that has not used any; a language that keeps no
    term has only pairs, all 0.  Repeated rows count again.  An empty table gives
    an empty result."""
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n)
                         for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts, names = term_table(rows, least_docs, digest_bits)

    kept = counts.groupBy("lang", *_TERM).agg(F.sum("n").alias("n_lang"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("total_lang"))
    zero = F.lit(0).cast("long")
    groups = saved(rows.select(*_GROUP).distinct()
                   .join(counts.groupBy(*_GROUP).agg(F.sum("n").alias("total")), _GROUP, "left")
                   .join(langs, "lang", "left")
                   .select(*_GROUP, *[F.coalesce(c, zero).alias(c) for c in ("total", "terms", "total_lang")])
                   .withColumn("unused", F.when(F.col("terms") > 0, _share(zero, F.col("total"), F.col("terms")))))
    used = saved(counts.join(groups, _GROUP)
                 .withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms"))))

    standing = (used.join(kept, (used["lang"] == kept["lang"]) & (used["digest"] == kept["digest"])
                          & used["split"].eqNullSafe(kept["split"]))
                .select(*[used[c] for c in (*_GROUP, *_TERM, "p")],
                        _share(F.col("n_lang"), F.col("total_lang"), F.col("terms")).alias("q"))
                .where("p > q").withColumn("value", _apart(F.col("p"), F.col("q"))))
    # Ties at the last rank are settled once the terms have their text.
    best = Window.partitionBy(*_GROUP).orderBy(F.desc("value"))
    top_terms = standing.withColumn("r", F.rank().over(best)).where(F.col("r") <= top).drop("r").alias("t")
    named = names.alias("n")
    terms = (top_terms.join(named, (F.col("t.lang") == F.col("n.lang")) & (F.col("t.digest") == F.col("n.digest"))
                            & F.col("t.split").eqNullSafe(F.col("n.split")))
             .select("t.lang", "t.source", F.lit("term").alias("part"), F.col("n.term").alias("item"), "t.value"))

    ranked = _source_pairs(used, groups).unionByName(terms)
    order = Window.partitionBy(*_GROUP, "part").orderBy(F.desc("value"), "item")
    return (ranked.withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= top)))


def _source_pairs(used: DataFrame, groups: DataFrame) -> DataFrame:
    """The sum of f over all terms for every source and other source.

    Most sources use few of a language's terms, so the sum is put together from
    what they do use: a term that neither uses gives the same f each time, one
    that a single source uses depends on that source's share alone, and only
    terms that both use are compared one by one."""
    a, b = groups.alias("a"), groups.alias("b")
    pairs = (a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.source") != F.col("b.source")))
             .select("a.lang", "a.source", F.col("b.source").alias("item"), "a.terms",
                     F.col("a.unused").alias("p0"), F.col("b.unused").alias("q0")))
    neither = _apart(F.col("p0"), F.col("q0"))
    # Terms of one source by their share: many rare terms have the same one.
    shares = used.groupBy(*_GROUP, "p").agg(F.count("*").alias("times"))
    alone = (pairs.join(shares, _GROUP)
             .groupBy(*_GROUP, "item").agg(F.sum(F.col("times") * (_apart(F.col("p"), F.col("q0")) - neither)).alias("v")))
    back = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "v")

    users = (used.groupBy("lang", *_TERM)
             .agg(F.collect_list(F.struct("source", "p", F.col("unused").alias("p0"))).alias("u"))
             .where(F.size("u") > 1))
    both = (users.select("lang", "u", F.explode("u").alias("x")).select("lang", "x", F.explode("u").alias("y"))
            .where("x.source < y.source")
            .groupBy("lang", F.col("x.source").alias("source"), F.col("y.source").alias("item"))
            .agg(F.sum(_apart(F.col("x.p"), F.col("y.p")) - _apart(F.col("x.p"), F.col("y.p0"))
                       - _apart(F.col("x.p0"), F.col("y.p")) + _apart(F.col("x.p0"), F.col("y.p0"))).alias("v")))
    other = both.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "v")
    none = pairs.select(*_GROUP, "item", F.coalesce(F.col("terms") * neither, F.lit(0).cast("long")).alias("v"))
    return (none.unionByName(alone).unionByName(back).unionByName(both).unionByName(other)
            .groupBy(*_GROUP, "item").agg(F.sum("v").alias("value"))
            .select(*_GROUP, F.lit("pair").alias("part"), "item", "value"))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents differ in their words, by language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
