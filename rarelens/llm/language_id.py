"""Language identification by compression.

A text is compressed with one Zstandard dictionary for each language, made of
raw text in that language.  The dictionary that gives the fewest bytes names
the language; when the runner-up is almost as good, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

#: A language's dictionary: up to this many labelled texts, this many
#: characters of each.  It bounds what the driver holds and ships.
SAMPLE_TEXTS = 128
SAMPLE_CHARS = 1_000
#: Characters compressed at a time.  Whole texts are read; in one piece, a long
#: one would soon be compressed by itself rather than by the dictionary.
PIECE = 4_096
#: The runner-up must need this share of bytes more, or the text is rejected.
MARGIN = 0.005
UNKNOWN = "und"
#: Short matches tell languages apart, so they are searched from three bytes on.
_SETTINGS = {"window_log": 17, "chain_log": 16, "hash_log": 16, "search_log": 3, "min_match": 3,
             "target_length": 16, "strategy": zstandard.STRATEGY_GREEDY, "write_content_size": 0}
#: Letters, with the marks that some scripts put on them.
_WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def _letters(text: str) -> str:
    return " ".join(_WORDS.findall(text.lower()))


def language_samples(labelled: DataFrame, text: str = "text", lang: str = "lang",
                     texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """Text to make each language's dictionary from.

    Texts are dealt by hash into ``texts`` bins for each language, and the one
    with the smallest hash stands for its bin; the choice depends on the texts
    alone.  ``chars`` characters are taken from a place in the text that the hash
    chooses, so openings count no more than the rest.  Rows without text or label
    teach nothing."""
    key = F.xxhash64(F.col(text))
    place = F.pmod(key, F.greatest(F.length(F.col(text)) - chars + 1, F.lit(1))).cast("int") + 1
    picked = (labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
              .select(F.col(lang).alias("lang"), F.substring(F.col(text), place, F.lit(chars)).alias("part"),
                      key.alias("key"), F.pmod(key, F.lit(texts)).alias("bin"))
              .groupBy("lang", "bin").agg(F.min(F.struct("key", "part")).alias("pick")))
    found: dict[str, list[str]] = {}
    for row in picked.orderBy("lang", "bin").collect():
        if letters := _letters(row["pick"]["part"]):
            found.setdefault(row["lang"], []).append(letters)
    return {k: " ".join(v) for k, v in sorted(found.items())}


def identify_language(docs: DataFrame, samples: dict[str, str], text: str = "text",
                      margin: float = MARGIN) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (the share of bytes that the best
    dictionary saves against the next, 0 to 1; 1 if there is one language) and
    ``accepted`` (the score reaches ``margin``).

    A null text, one without letters, or any text when there are no samples is
    ``und`` with score 0 and not accepted.  On a tie the language that is first
    by name is given, not accepted.  Columns of the same names are replaced.
    """
    names = list(samples)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "accepted")]
    source = docs.select(F.col(text).alias("text"), *[F.col(c).alias(f"c_{c}") for c in kept])
    schema = docs.select(*kept).withColumns(
        {"lang_pred": F.lit(""), "score": F.lit(0.0), "accepted": F.lit(True)}).schema

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settings = zstandard.ZstdCompressionParameters(**_SETTINGS)
        compressors = []
        for name in names:
            content = zstandard.ZstdCompressionDict(samples[name].encode(),
                                                    dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=settings)
            compressors.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=content))
        for batch in batches:
            langs, scores = [], []
            for value in batch.column("text"):
                letters = _letters(value.as_py() or "")
                if not letters or not names:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                pieces = [letters[i:i + PIECE].encode("utf-8", "replace")
                          for i in range(0, len(letters), PIECE)]
                sizes = [sum(len(c.compress(p)) for p in pieces) for c in compressors]
                best = min(range(len(sizes)), key=sizes.__getitem__)
                rest = min((s for i, s in enumerate(sizes) if i != best), default=None)
                langs.append(names[best])
                scores.append(1.0 if rest is None else 1 - sizes[best] / rest)
            columns = [batch.column(i) for i, n in enumerate(batch.schema.names) if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array([s > 0 and s >= margin for s in scores], pa.bool_())],
                names=[*kept, "lang_pred", "score", "accepted"])

    return source.mapInArrow(label, schema)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of the id, that no dictionary
    is made from; they measure accuracy.  A null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are
    not held out."""
    docs = read_table(spark, data_dir, "documents")
    samples = language_samples(docs.where(~held_out(F.col("doc_id"))))
    return (identify_language(docs.select("doc_id", "text"), samples)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted"))
