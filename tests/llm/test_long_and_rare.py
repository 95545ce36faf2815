"""Very long texts, rare sources and odd pages.  All texts are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarelens.llm import decontaminate, language_id, mixing, page_text


def test_contamination_of_a_very_long_text(spark):
    words = np.random.default_rng(1).integers(0, 10**6, 1_000_000).astype(str).tolist()
    item = " ".join(words[700_005:700_030])
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "nothing to see")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item), (6, " ".join(words[508:520]))], "item_id long, text string")
    found = decontaminate.contamination(docs, benchmark).collect()
    assert [(r.n_hit, r["items"]) for r in found] == [(25 + 12, ["5", "6"])]


@pytest.mark.parametrize("mean", [0.3, 900.0, 1_000_000.0])
def test_copies_are_poisson(spark, mean):
    rows = {0.3: 20_000, 900.0: 5_000}.get(mean, 40)
    draws = int(np.ceil(mean / mixing.LARGEST_MEAN))
    below = spark.range(1).select(mixing.poisson_distribution(F.lit(mean / draws))).first()[0]
    n = spark.range(rows).select(
        mixing.poisson_draw(F.array(*[F.lit(p) for p in below]), F.lit(draws), 3, F.col("id")).alias("n"))
    found = n.agg(F.avg("n"), F.var_samp("n")).first()
    assert abs(found[0] - mean) < 5 * (mean / rows) ** 0.5
    assert abs(found[1] / mean - 1) < 5 * (2 / rows + 1 / (mean * rows)) ** 0.5


def test_a_source_with_a_single_row(spark):
    docs = (spark.range(200_000).select(F.lit("common").alias("source"), "id")
            .union(spark.createDataFrame([("rare", 7)], "source string, id long")))
    sizes = {r.source: r["count"] for r in mixing.mix_sources(docs).groupBy("source").count().collect()}
    assert all(abs(n - 100_000) < 2_000 for n in sizes.values()) and len(sizes) == 2


def test_signs_are_no_letters(spark):
    samples = {"a": "some words of one language", "b": "quelques mots"}
    docs = spark.createDataFrame([(1, "½ ② 12"), (2, "words"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_language(docs, samples).collect()}
    assert found == {1: "und", 2: "a", 3: "und"}


@pytest.mark.parametrize(("page", "text"), [
    ('<nav>Menu</nav><div class="site has-sidebar"><article><h1>T</h1><p>One.</p></article>'
     '<div class="sidebar">More</div></div>', "T\nOne."),
    ('<div class="login-guide"><p>How to log in.</p></div><footer>Imprint</footer>', "How to log in."),
    ('<article><p>A.</p><section class="related work"><p>B.</p></section></article>', "A.\nB."),
    ('<article><p title="5" tall">Right.</p></article>', "Right."),
    ("<article><p>One <big>big</big> <acronym>A</acronym> <picture><source><img></picture> end</p></article>",
     "One big A end"),
])
def test_article_of_odd_pages(page, text):
    assert page_text.main_text(page) == text
