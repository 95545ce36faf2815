"""Repeated lines of few words, or in scripts without spaces.

All texts here are made up for the tests."""

from __future__ import annotations

from rarelens.llm import line_dedup


def test_lines_of_few_words(spark):
    rows = [(1, "Read more\n\nSubscribe to our weekly letter\n今日は天気がとても良いので散歩に行きます\nten"),
            (2, "read more\n\nown\nSubscribe to our weekly letters\n今日は天気がとても良いので散歩に行きます\r"),
            (3, "\n\r\n今日は天気がとても悪いので散歩に行きます\nSubscribe to your weekly letter\nten"),
            (4, "Subscribe to my monthly letter\nden\n今日は天気がとても良いので買い物に行きます")]
    got = {r.doc_id: r.text for r in line_dedup.remove_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "\nown", 3: "\n\r", 4: rows[3][1]}
