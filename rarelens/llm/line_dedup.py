"""Removing repeated lines, exact or with one word or character changed.

Two lines are the same if they are equal, or if one word was replaced, added or
left out in a line of ten words or more.  In a line of fewer words, which may
be a long one in a script without spaces, one character may differ if it has
ten or more.  Blank lines stay.

Equal lines meet under their hash.  The others meet in a deletion
neighbourhood: every line is listed under the hash of itself and of itself
without each one of its words (or characters; what follows holds for both), and
lines under the same hash are one edit apart.  Where the word left out stood tells a replaced
word (one edit) from one added here and another there (two), which verifies
the distance without comparing texts pair by pair.

A line has as many variants as words, so only lines that can have a partner
are listed.  One edit leaves either the first or the second half of a line as
it was; lines that share neither half with another are left out first.  All of
it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import broadcast_if_small, join_keys, packed, read_table, saved, unpacked

#: From here on a line may differ by one word, or else by one character; that
#: is a tenth of it at most.
EDIT_UNITS = 10

_LINE = ["k1", "k2"]


def _own_key(doc_id: str, text: str) -> list[Column]:
    return [F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63)).alias("id"),
            F.xxhash64(F.col(text)).alias("text_key")]


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``id``, ``text_key``, ``nth`` and ``line`` (lower-case, trimmed), with
    two hashes, whether it is compared by words, and its count ``n`` of words
    or characters."""
    cut = docs.select(*_own_key(doc_id, text), F.split(F.lower(text), "\n").alias("parts"))
    return (cut.select("id", "text_key", F.posexplode_outer("parts").alias("nth", "line"))
            .withColumn("line", F.trim("line", F.lit(" \t\r"))).where("line <> ''")
            .withColumn("n", F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
            .withColumn("by_word", F.col("n") >= EDIT_UNITS)
            .withColumn("n", F.when(F.col("by_word"), F.col("n")).otherwise(F.length("line")))
            .withColumns({"k1": F.xxhash64("line"), "k2": F.xxhash64(F.lit(1), "line")}))


def _halves() -> Column:
    """Hashes of the halves of ``line``, cut as for its own count of words
    or characters and as for one fewer."""
    keys = []
    for less in (0, 1):
        n = F.col("n") - less
        cut = F.floor(n / 2).cast("int")
        for side, count in ((0, cut), (1, (cut - n).cast("int"))):
            words = F.call_function("substring_index", F.col("line"), F.lit(" "), count)
            # A negative start counts from the end.
            characters = F.substring("line", F.lit(1) if side == 0 else count, F.abs(count))
            part = F.when(F.col("by_word"), words).otherwise(characters)
            keys.append(F.xxhash64(n, F.lit(side), part))
    return F.array(*keys)


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The lines to take out: ``id``, ``text_key`` and ``lines``, their numbers
    from 0.

    A line goes if an earlier one is the same.  Earlier means a smaller id,
    then a smaller line number; a null id comes first.  Rows with the same id
    and text are one document."""
    lines = _lines(docs.where(F.col(text).isNotNull()), doc_id, text)
    long_line = F.when(F.col("n") >= EDIT_UNITS, _halves())
    place = F.struct("id", "nth", "text_key")
    places = saved(lines.select("id", "text_key", "nth", *_LINE, long_line.alias("halves")))
    first = saved(places.groupBy(*_LINE).agg(F.min(place).alias("first"), F.count("*").alias("times")))

    halves = places.select(*_LINE, F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("k1").alias("a"), F.max("k1").alias("z")).where("a < z")
    able = saved(halves.join(shared.select("half"), "half", "left_semi").select(*_LINE).distinct())

    parts = F.when(F.col("by_word"), F.split("line", " ")).otherwise(F.split("line", ""))
    words = F.transform(parts, lambda w: F.xxhash64(w))
    w, at = F.col("w"), F.col("at")
    rest = F.xxhash64(F.slice(w, F.lit(1), at), F.slice(w, at + 2, F.size(w)))
    whole = F.xxhash64(w, F.array().cast("array<bigint>"))
    variants = (lines.where(F.col("n") >= EDIT_UNITS).join(broadcast_if_small(able), _LINE, "left_semi")
                .join(first.select("first.*"), ["id", "nth", "text_key"], "left_semi")
                .select(*_LINE, place.alias("first"), words.alias("w"))
                .select(*_LINE, "first", "w", F.posexplode_outer(F.concat("w", F.array(F.lit(0)))).alias("at", "_x"))
                .select(*_LINE, "first", F.when(at < F.size(w), at).otherwise(-1).alias("at"),
                        F.when(at < F.size(w), rest).otherwise(whole).alias("variant")))
    variants = saved(variants)
    best = variants.groupBy("variant", "at").agg(F.min("first").alias("earliest"))
    replaced = variants.where("at >= 0").join(best, ["variant", "at"]).where("earliest < first").select(*_LINE)
    short = variants.where("at < 0").select("variant", F.col("k1").alias("s1"), F.col("k2").alias("s2"),
                                            F.col("first").alias("short_first"))
    added = (variants.where("at >= 0").join(short, "variant")
             .select(F.when(F.col("short_first") < F.col("first"), F.struct(*_LINE))
                     .otherwise(F.struct(F.col("s1").alias("k1"), F.col("s2").alias("k2"))).alias("l")).select("l.*"))
    near = replaced.unionByName(added).distinct().withColumn("near", F.lit(True))

    gone = saved(first.join(near, _LINE, "left").where("near or times > 1")
                 .select(*_LINE, "times", "first", F.coalesce("near", F.lit(False)).alias("near")))
    return (join_keys(places.select("id", "text_key", "nth", *_LINE), gone, _LINE)
            .where(F.col("near") | (place != F.col("first")))
            .groupBy("id", "text_key").agg(F.collect_set("nth").alias("lines")))


def remove_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of ``text`` and their count in
    ``n_removed``.

    A text that loses every line becomes empty.  Null and empty texts have no
    lines to lose.  A column named ``n_removed`` is replaced."""
    columns = [c for c in docs.columns if c != "n_removed"]
    gone = saved(repeated_lines(docs, doc_id, text))
    whole = F.col("row").getField(text)
    stay = F.filter(F.split(whole, "\n"), lambda x, i: ~F.array_contains("lines", i))
    left = F.when(F.col("lines").isNull(), whole).otherwise(F.array_join(stay, "\n"))
    return (docs.select(packed(columns), *_own_key(doc_id, text))
            .join(broadcast_if_small(gone), ["id", "text_key"], "left")
            .select(*unpacked(columns, **{text: left, "n_removed": F.coalesce(F.size("lines"), F.lit(0))})))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand earlier in the corpus."""
    return remove_lines(read_table(spark, data_dir, "documents"))
