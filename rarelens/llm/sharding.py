"""Shuffling documents into shards by a permutation that can be computed.

Rows are numbered through the whole table in the order of their id.  A Feistel
network permutes these numbers: a number is split into two parts, and each round
adds a keyed hash of one part to the other, which can be undone.  Its parts count
to ``a`` and ``b`` with ``a * b`` just over the number of rows; a number that
lands outside the table is permuted again until it lands inside (cycle walking).

The permuted number gives the shard and the place there, so shards have equal
row counts and anyone who knows the seed and the number of rows can compute where
a row went, or which row stands at a place, without a lookup table.  All of it is
DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table, saved

SHARDS = 24
ROUNDS = 6
#: Rows in a file of a shard.
FILE_ROWS = 1_000_000


def _div(x: Column, y: Column | int) -> Column:
    return F.call_function("div", x, y if isinstance(y, Column) else F.lit(y))


def _walk(number: Column, rows: int, step: Callable[[Column], Column], outside: int) -> Column:
    """``step`` once, and again while the result is not below ``rows``.

    A walk passes each of the ``outside`` numbers beyond the table at most once.
    They are about as many as the square root of ``rows``, and so are the
    numbers whose walk is longer than one step."""
    once = step(number)
    if not outside:
        return once
    again = F.sequence(F.lit(1), F.lit(outside))
    return F.aggregate(F.array(once), F.lit(0).cast("long"), lambda _, x: F.when(x < rows, x).otherwise(
        F.aggregate(again, x, lambda at, _: F.when(at < rows, at).otherwise(step(at)))))


def permute(number: Column, rows: int, seed: int = 17, inverse: bool = False) -> Column:
    """The place of row ``number`` (0 to ``rows`` - 1) in a random order of
    that many rows; with ``inverse``, the row at a place."""
    a = max(1, math.isqrt(max(0, rows - 1)) + 1)
    b = max(1, -(-rows // a))

    def turn(x: Column, r: Column) -> Column:
        left, right = _div(x, b), x % b
        on_left = r % 2 == 0
        key = F.xxhash64(F.lit(seed), r, F.when(on_left, right).otherwise(left))
        if inverse:
            key = F.bitwise_not(key)  # -key - 1; the 1 is taken back below
        shift = F.when(on_left, F.pmod(key, F.lit(a))).otherwise(F.pmod(key, F.lit(b))) + (1 if inverse else 0)
        return F.when(on_left, (left + shift) % a * b + right).otherwise(left * b + (right + shift) % b)

    order = range(ROUNDS - 1, -1, -1) if inverse else range(ROUNDS)
    rounds = F.array(*[F.lit(r) for r in order])
    return _walk(number.cast("long"), rows, lambda x: F.aggregate(rounds, x, turn), a * b - rows)


def numbered(rows: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """``rows`` with ``_number``, their place (from 0) in the given order, and
    how many there are.

    Rows are sorted by ranges, each in a task of its own, and a range starts
    where the ones before it end.  Rows that tie go by a hash of all their
    columns; equal rows by where they were read, so that many copies do not
    meet in one range."""
    keys = [*[F.col(c) for c in order], F.xxhash64(*rows.columns), F.monotonically_increasing_id()]
    names = [f"_key{i}" for i in range(len(keys))]
    at = F.monotonically_increasing_id()  # the task in the upper bits, the row below
    placed = saved(rows.select("*", *[k.alias(n) for k, n in zip(keys, names)])
                   .repartitionByRange(*names).sortWithinPartitions(*names).drop(*names)
                   .withColumns({"_range": F.shiftright(at, 33), "_at": at.bitwiseAND(F.lit(2**33 - 1))}))
    # One row for each range.
    sizes = saved(placed.groupBy("_range").agg(F.count("*").alias("_rows")))
    before = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    starts = sizes.select("_range", before.alias("_start"))
    total = sizes.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
    return (placed.join(F.broadcast(starts), "_range")
            .withColumn("_number", F.col("_start") + F.col("_at")).drop("_range", "_at", "_start")), total


def shard_rows(docs: DataFrame, order: str = "doc_id", shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0,
    without gaps in a shard), in a random order that depends on the rows and the
    seed alone.

    Shards differ by one row at most.  Null ids come first in the numbering and
    repeated ids are rows of their own.  With fewer rows than shards, some
    shards are empty; an empty table gives an empty result.  Columns named
    ``shard`` and ``slot`` are replaced."""
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    # Names of our own, so that no column of the documents is in the way.
    plain = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])
    rows, total = numbered(plain, f"c{columns.index(order)}")
    place = rows.withColumn("_place", permute(F.col("_number"), total, seed))
    return place.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(columns)],
                        (F.col("_place") % shards).cast("int").alias("shard"),
                        _div(F.col("_place"), shards).alias("slot"))


def write_shards(docs: DataFrame, path: str, order: str = "doc_id", shards: int = SHARDS, seed: int = 17,
                 file_rows: int = FILE_ROWS) -> None:
    """Writes ``docs`` as Parquet, a folder for each shard and files of at most
    ``file_rows`` rows in the order of their slots."""
    part = _div(F.col("slot"), file_rows)
    (shard_rows(docs, order, shards, seed).withColumn("part", part)
     .repartition("shard", "part").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard", "part").parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                   F.lit(None).cast("int").alias("grown_shard"))
