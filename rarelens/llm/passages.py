"""Removing repeated passages by winnowing and extension.

A passage is a run of words that stands at an earlier place too, wherever it
begins and ends in its sentences.  Of every text, winnowing lists some shorter
runs of words, so that two places that share a passage list the same ones at
most a window apart.  Listed runs that stand earlier cover the passage but for
a few words at its ends.  Around those ends every run is compared, which gives
the exact words.  A short phrase that many texts share by itself stays.
Offsets always refer to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shingles import blocks, mix, word_hashes
from .tables import broadcast_if_small, join_keys, packed, read_table, saved, unpacked

#: Words of the shortest passage that is removed.
LEAST_WORDS = 30
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_WORD = re.compile(r"\S+")

_Batches = Iterator[pa.RecordBatch]


def _runs(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the ``size`` words from each word on, and where each text's
    words begin and end.  The last runs of a text reach into the next one."""
    words, bounds = word_hashes([" ".join(t.lower().split()) for t in texts])
    run = np.zeros(len(words), np.uint64)
    for i in range(size):
        held = max(0, len(words) - i)
        run[:held] = run[:held] * _FACTOR + words[i:]
    return mix(run), bounds


def _listed(size: int, window: int) -> Callable[[_Batches], _Batches]:
    """Lists the run with the smallest hash of every ``window`` in a row."""
    def cut(batches: _Batches) -> _Batches:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in blocks(texts):
                run, bounds = _runs(texts[part], size)
                if len(run) < window:
                    continue
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                first = np.arange(len(run) - window + 1)
                least = first + np.lib.stride_tricks.sliding_window_view(run, window).argmin(1)
                at = np.unique(least[first + window + size - 1 <= bounds[1:][text[first]]])
                rows = pa.array(part.start + text[at])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(rows), batch.column("text_key").take(rows),
                     pa.array((at - bounds[text[at]]).astype(np.int32)), pa.array(run[at].view(np.int64))],
                    names=["id", "text_key", "at", "key"])
    return cut


def _around(size: int) -> Callable[[_Batches], _Batches]:
    """Lists every run that begins in one of the ``zones`` of its text."""
    def cut(batches: _Batches) -> _Batches:
        for whole in batches:
            for part in blocks(whole.column("text").to_pylist()):
                batch = whole.slice(part.start, part.stop - part.start)
                texts, zones = batch.column("text").to_pylist(), batch.column("zones")
                run, bounds = _runs(texts, size)
                low, high = (zones.flatten().field(i).to_numpy() for i in (0, 1))
                text = np.repeat(np.arange(len(texts)), zones.value_lengths().to_numpy())
                last = np.minimum(high, np.diff(bounds)[text] - size)
                low = np.maximum(low, 0)
                counts = np.maximum(last - low + 1, 0)
                nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                at = np.unique(np.repeat(bounds[text] + low, counts) + nth)
                text = np.searchsorted(bounds, at, "right") - 1
                # One more entry for each text: where it ends.
                begins = np.array([b for t in texts for b in [*[m.start() for m in _WORD.finditer(t)], len(t)]], np.int32)
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(rows), batch.column("text_key").take(rows),
                     pa.array((at - bounds[text]).astype(np.int32)), pa.array(run[at].view(np.int64)),
                     pa.array(begins[at + text]), pa.array(begins[at + text + size])],
                    names=["id", "text_key", "at", "key", "start", "end"])
    return cut


def _counted(runs: DataFrame) -> DataFrame:
    """The runs listed more than once, with their first place."""
    return saved(runs.groupBy("key").agg(F.min(F.struct("id", "text_key", "at")).alias("first"),
                                         F.count("*").alias("times")).where("times > 1"))


def _later(size: int) -> Column:
    """Whether a run begins after the first one like it has ended."""
    same = (F.col("id") == F.col("first.id")) & (F.col("text_key") == F.col("first.text_key"))
    return ~same | (F.col("at") >= F.col("first.at") + size)


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      least_words: int = LEAST_WORDS) -> DataFrame:
    """Texts that repeat a passage from an earlier place: ``id``, ``text_key``
    and ``removed``, the spans to take out, in order.

    Every run of ``least_words`` or more words that stands together at an
    earlier place is removed to its ends.  Earlier means a smaller id, then a
    smaller offset; a null id comes first.  Words are compared in lower case,
    whatever white space is between them.  Rows with the same id and text are
    one document and get the same spans."""
    # Listed runs of a passage begin at most a window apart, so they touch.
    size = least_words // 2 + 1
    window = least_words + 1 - size
    own = docs.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63)).alias("id"),
        F.xxhash64(F.col(text)).alias("text_key"), F.col(text).alias("text"))
    listed = saved(own.mapInArrow(_listed(size, window), "id long, text_key long, at int, key long"))
    counted = _counted(listed)
    hits = saved(join_keys(listed, counted, ["key"]).withColumn("later", _later(size)).drop("first"))

    in_text = Window.partitionBy("id", "text_key").orderBy("at")
    place = ["id", "text_key", "at"]
    gap_before = F.col("at") - F.lag("at").over(in_text)
    gap_after = F.lead("at").over(in_text) - F.col("at")
    ends = (hits.where("later").select(*place, "key").distinct()
            .select("key", F.coalesce(gap_before > size, F.lit(True)).alias("begins"),
                    F.coalesce(gap_after > size, F.lit(True)).alias("ends"))
            .where("begins or ends").groupBy("key")
            .agg(F.bool_or("begins").alias("begins"), F.bool_or("ends").alias("ends")))
    ends = saved(ends.join(counted.select("key", "times"), "key"))
    zone = F.struct((F.col("at") - F.when(F.col("begins"), window - 1).otherwise(0)).alias("low"),
                    (F.col("at") + F.when(F.col("ends"), window - 1).otherwise(0)).alias("high"))
    zones = saved(join_keys(hits.select(*place, "key"), ends, ["key"])
                  .groupBy("id", "text_key").agg(F.collect_set(zone).alias("zones")))
    near = saved(own.join(broadcast_if_small(zones, 100_000), ["id", "text_key"])
                 .mapInArrow(_around(size), "id long, text_key long, at int, key long, start int, end int"))
    edges = join_keys(near, _counted(near), ["key"]).where(_later(size)).select(*place, "start", "end")

    # The runs at both ends of a passage are among the edges and have offsets.
    none = F.lit(None).cast("int")
    found = (edges.unionByName(hits.where("later").select(*place, none.alias("start"), none.alias("end")))
             .withColumn("new", F.coalesce(gap_before > size, F.lit(True)).cast("int")))
    return (found.withColumn("passage", F.sum("new").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("id", "text_key", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.max("at") - F.min("at") + size).alias("words"))
            .where(F.col("words") >= least_words)
            .groupBy("id", "text_key")
            .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed")))


def remove_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and two more
    columns: ``removed`` and ``kept``, the spans of the original text that
    went and stayed (both empty for null and empty texts)."""
    found = saved(repeated_passages(docs, doc_id, text, least_words))
    spans = "array<struct<start:int,end:int>>"
    whole = F.col("row").getField(text)
    size = F.coalesce(F.length(whole), F.lit(0))
    removed = F.coalesce("removed", F.array().cast(spans))
    # What stays lies between the end of one removed span and the start of the next.
    starts = F.concat(F.array(F.lit(0)), F.col("removed.end"))
    ends = F.concat(F.col("removed.start"), F.array(size))
    kept = F.filter(F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))),
                    lambda s: s["start"] < s["end"])
    pieces = F.transform("kept", lambda s: F.substring(whole, s["start"] + 1, s["end"] - s["start"]))
    rest = [c for c in docs.columns if c not in ("removed", "kept")]
    left = F.when(F.size("removed") == 0, whole).otherwise(F.array_join(pieces, ""))
    return (docs.select(packed(rest), F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63)).alias("id"),
                        F.xxhash64(F.col(text)).alias("text_key"))
            .join(broadcast_if_small(found, 100_000), ["id", "text_key"], "left")
            .select("row", removed.alias("removed"))
            .select("row", "removed", kept.alias("kept"))
            .select(*unpacked(rest, **{text: left, "removed": F.col("removed"), "kept": F.col("kept")})))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus,
    with the spans removed and kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (remove_passages(docs).withColumn("n_removed", F.size("removed"))
            .select("doc_id", (F.col("n_removed") > 0).alias("repeats"), "n_removed", "removed", "kept", "text"))
