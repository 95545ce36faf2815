"""From raw documents to a training mixture.

Each stage takes the session, the documents that the stage before kept and the
folder of tables, and returns documents with the same columns; the last one
adds ``copy``.  Between stages the documents are a saved table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.llm.decontaminate import drop_contaminated
from rarelens.llm.language_id import identify_language, language_samples
from rarelens.llm.line_dedup import remove_lines
from rarelens.llm.mixing import mix_sources
from rarelens.llm.near_duplicates import drop_near_duplicates
from rarelens.llm.tables import read_table, saved


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out texts without letters or without a clear language."""
    return identify_language(docs, language_samples(docs)).where("accepted").select(*docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes repeated lines out, and documents of which nothing is left."""
    found = remove_lines(docs).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that is alike by 80 % or more."""
    return drop_near_duplicates(docs, similarity=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that repeat benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def training_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws copies so that all sources weigh the same, in random order."""
    return mix_sources(docs)


STAGES = [
    ("language", known_language),
    ("lines", unrepeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mixture", training_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
