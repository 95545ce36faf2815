"""Source divergence, spelling variants and sharding against plain versions.
All texts are made up for the tests."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarelens.llm import sharding, source_divergence, spelling_variants

LOWER = str.maketrans({i: i + 32 for i in range(65, 91)})


def _apart(p, q):
    return (p - q) ** 2 // (p + q)


def _plain_divergence(rows, least, top=10):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        docs[lang].update(set(words))
        for where in (source, None):
            counts[lang, where].update(words)
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        share = {}
        for s in [*sources, None]:
            total = sum(counts[lang, s][t] for t in kept)
            share[s] = {t: 1 + 10**9 * (counts[lang, s][t] + 2) // (total + 2 * len(kept)) for t in kept}
        for s in sources:
            pairs = [(sum(_apart(share[s][t], share[o][t]) for t in kept), o) for o in sources - {s}]
            terms = [(_apart(p, share[None][t]), t) for t, p in share[s].items() if counts[lang, s][t] and p > share[None][t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                for rank, (value, item) in enumerate(found[:top] if part == "term" else found, 1):
                    yield lang, s, part, item, value, rank


@pytest.fixture(scope="module")
def corpus(spark):
    rng = np.random.default_rng(8)
    words = ["Alpha", "beta", "straße", "Éa", "éa", "gamma", "x", "delta", "日本", "Zeta"] + [f"w{chr(97 + i)}" for i in range(15)]
    rows = [(i, " ".join(rng.choice(words, rng.integers(0, 12))), rng.choice(["a", "b"]).item(),
             rng.choice(["s1", "s2", "s3"]).item(), "extra") for i in range(150)]
    rows += [(200, None, None, None, "extra"), (201, "", "a", "empty", None), (202, "12 34", "c", "s1", None),
             (203, "7", "c", "s2", None), (204, "alpha " * 50_000, "b", "s1", None), rows[0], rows[0]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term string")


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_source_divergence(corpus, digest_bits):
    want = sorted(_plain_divergence([(r.text, r.lang, r.source) for r in corpus.collect()], 10))
    found = source_divergence.source_divergence(corpus, digest_bits=digest_bits)
    assert sorted(tuple(r) for r in found.collect()) == want
    assert {"pair", "term"} == {r[2] for r in want}
    assert source_divergence.source_divergence(corpus.limit(0)).count() == 0


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_words_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    words = {"".join(rng.choice(list("abé"), rng.integers(6, 9))) for _ in range(500)} | {"aaaaaa", "aaaaaaa", "abababab"}
    found = spelling_variants.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    want = {(a, b) for a in words for b in words if a < b and _near(a, b)}
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 200


def test_spelling_variants(spark):
    counts = {"receive": 1000, "recieve": 30, "receeve": 200, "receve": 5, "received": 200, "unrelated": 9}
    found = {r.word: tuple(r)[1:] for r in spelling_variants.spelling_variants(
        spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert found["receive"] == (None, "receive", 1000, 3, None)
    assert found["receve"] == ("receive", "receive", 5, 3, 1000)
    assert found["received"] == ("receive", "receive", 200, 1, 1000)
    assert found["unrelated"] == (None, "unrelated", 9, 0, None)
    chain = [("aaaaaaaa", 1), ("aaaaaaab", 5), ("aaaaaabb", 25), ("aaaaabbb", 125), ("aaaabbbb", 625), ("aaabbbbb", 3125)]
    found = spelling_variants.spelling_variants(spark.createDataFrame(chain, "word string, n long")).collect()
    assert {r.root for r in found} == {"aaabbbbb"}
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_document_words(spark):
    rows = [(i, "Straßen Übungen, übungen short ÀÉÎÕÜ÷× " * 3) for i in range(300)] + [(None, None), (5, ""), (7, "Übungen " * 9)]
    want = Counter()
    for i, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            h = zlib.crc32(f"{i}:{word}".encode())
            want[word if h % 199 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    found = spelling_variants.document_words(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.word: r.n for r in found.collect()} == {w: n for w, n in want.items() if len(w) >= 6 and n >= 5}


@pytest.mark.parametrize("rows", [1, 2, 7, 24, 1000, 40_001])
def test_permutation_and_its_inverse(spark, rows):
    place = spark.range(rows).select("id", sharding.permute(F.col("id"), rows).alias("p"))
    found = place.withColumn("back", sharding.permute(F.col("p"), rows, inverse=True)).collect()
    assert sorted(r.p for r in found) == list(range(rows)) and all(r.back == r.id for r in found)


def test_shards(spark, tmp_path):
    rows = [(i, f"text {i % 5}", i, "kept") for i in range(100)] + [(None, None, 1, None), (3, "text 3", 3, "kept"), (3, "text 3", 3, "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int, _number string")
    found = sharding.shard_rows(docs, shards=8).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert len(found) == 103 and {len(s) for s in slots.values()} == {12, 13} and set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shard_rows(docs.repartition(5), shards=8).collect()
    assert sorted(found, key=str) == sorted(again, key=str)
    assert sharding.shard_rows(docs.limit(0)).count() == 0
    path = str(tmp_path / "shards")
    sharding.write_shards(docs, path, shards=8, file_rows=5)
    written = spark.read.parquet(path)
    assert written.count() == 103 and written.groupBy("shard", "part").count().agg(F.max("count")).first()[0] == 5
