"""Templates of hosts that show one page under many addresses."""

from __future__ import annotations

from rarelens.llm import page_text


def test_copied_article_is_no_template(spark):
    def page(story):
        return f"<body><div><p>Join our club today</p></div><p>{story}</p><h2>More of {story}</h2></body>"
    stories = [f"Story {i}" for i in range(12)] + ["Often copied"] * 14
    rows = [(i, f"http://h.example/{i}", page(s)) for i, s in enumerate(stories)]
    got = {r.page_id: r.text for r in page_text.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{s}\nMore of {s}" for i, s in enumerate(stories)}
