"""Main text of web pages by template deduction.

The pages of one host come from a template: markup and phrases that stand on
page after page.  Every token of a page, an element with its place or a block
of text, has an occurrence vector, which says how often it occurs on each page
of the host.  Tokens with equal vectors form an equivalence class; classes of
several tokens on at least half of the pages are the template, nested as their
elements are.  What a page says between the tokens of its template are its
slots.  Slots inside menus, headers, footers, adverts, forms and comments are
left out, and the others are the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import broadcast_if_small, read_table, saved

#: A host needs this many different pages, and a token this share of them, for
#: a template.
LEAST_PAGES = 10
LEAST_SHARE = 0.5
#: Tokens that a class needs.
LEAST_TOKENS = 2

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?>=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
           "i", "img", "ins", "kbd", "label", "mark", "nobr", "picture", "q", "rp", "rt", "ruby", "s", "samp", "small",
           "source", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end when one of the same group begins.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ARTICLE = {"article", "main"}
_ASIDE = {"head", "nav", "footer", "aside", "form", "button", "menu", "dialog"}
#: Parts of class, id and role names that mark what is not the article.
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|"
    r"subscri\w*|sidebar|menu|nav\w*|breadcrumbs?|footer|comments?|replies|respond|disqus|share|sharing|social|"
    r"related(?![\s_-]+work)|widget|login|search|complementary|contentinfo|toolbar)(?:$|[\s_-])", re.I)
_SEPARATE = re.compile(r"(?<=[a-z])(?=[A-Z])")


def page_blocks(page: str) -> list[tuple[str, str, int, bool]]:
    """The blocks of text of a page in order: (place, text, beside, inside).

    ``place`` names the open elements, ``beside`` tells that one of them holds
    something other than the article (2 by what it is, 1 by its name alone),
    ``inside`` that one is an article.
    References are decoded and white space is one space.  Unclosed and
    misnested elements end where browsers end them."""
    blocks, words = [], []
    # name, place, beside, inside
    open_: list[tuple[str, str, int, bool]] = [("", "", 0, False)]

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            _, place, beside, inside = top
            blocks.append((place, text, beside, inside))
        words.clear()

    top = open_[0]
    for m in _TOKEN.finditer(page):
        text = m["text"]
        if text is not None:
            words.append(text)
            continue
        if m["name"] is None:
            continue
        name = m["name"].lower()
        if name in _INLINE:
            if name == "br":
                words.append(" ")
            continue
        end_block()
        if m["close"]:
            if any(o[0] == name for o in open_):
                while open_.pop()[0] != name:
                    pass
        elif name not in _VOID:
            if open_[-1][0] == "p":  # a paragraph holds no other block
                open_.pop()
            if open_[-1][0] in _SIBLINGS.get(name, ()):
                open_.pop()
            _, place, beside, inside = open_[-1]
            names = " ".join(_SEPARATE.sub("-", a or b or c) for a, b, c in _NAMES.findall(m["rest"])) \
                if m["rest"] else ""
            inside = inside or name in _ARTICLE
            if name in _ASIDE or name == "header" and not inside:
                beside = 2
            elif name not in ("body", "html", "article", "main") and names and _ASIDE_NAMES.search(names):
                beside = max(beside, 1)
            open_.append((name, f"{place}/{name}.{names}" if names else f"{place}/{name}", beside, inside))
        top = open_[-1]
    end_block()
    return blocks


def _tokens(blocks: list[tuple[str, str, int, bool]]) -> list[int]:
    """A number for each block's place and one for the block with its text."""
    def number(token: str) -> int:
        return xxhash.xxh3_64_intdigest(token.encode("utf-8", "replace")) - 2**63
    return [n for place, text, _, _ in blocks for n in (number(place), number(f"{place}\n{text}"))]


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, tokens, marks = [], [], []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            counts = Counter(_tokens(page_blocks(page)))
            mark = xxhash.xxh3_64_intdigest(page.encode("utf-8", "replace"))
            hosts += [host] * len(counts)
            tokens += counts
            marks += [xxhash.xxh3_64_intdigest(b"%d %d" % (mark, n)) - 2**63 for n in counts.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(tokens, pa.int64()), pa.array(marks, pa.int64())],
            names=["host", "token", "mark"])


def _different(pages: DataFrame) -> DataFrame:
    """``pages`` with one row for each host and html.  Only the html of pages
    that have copies is moved."""
    key = ["host", "h1", "h2"]
    marked = pages.withColumns({"h1": F.xxhash64("html"), "h2": F.xxhash64(F.lit(1), "html")})
    copied = broadcast_if_small(saved(marked.groupBy(*key).count().where("count > 1").select(*key)))
    return (marked.join(copied, key, "left_anti")
            .unionByName(marked.join(copied, key, "left_semi").dropDuplicates(key)).select("host", "html"))


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``, the tokens of its template, from ``host`` and
    ``html`` (neither null).  Copies of a page count once, so an article that
    stands under many addresses is not taken for a template.

    A token's vector is not kept but summed up: the exclusive or of a hash of
    (page, count) is equal for equal vectors."""
    pages = _different(pages)
    sizes = pages.groupBy("host").agg(F.count("*").alias("n_host")).where(F.col("n_host") >= LEAST_PAGES)
    vectors = (pages.mapInArrow(_occurrences, "host string, token long, mark long")
               .groupBy("host", "token").agg(F.bit_xor("mark").alias("vector"), F.count("*").alias("n_pages"))
               .join(sizes, "host").where(F.col("n_pages") >= LEAST_SHARE * F.col("n_host")))
    return (vectors.groupBy("host", "vector", "n_pages").agg(F.collect_list("token").alias("tokens"))
            .where(F.size("tokens") >= LEAST_TOKENS)
            .groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template")))


def main_text(page: str, template: set[int] = frozenset()) -> str:
    """The article of a page, its blocks joined by line ends.

    If the page marks an article, only what is inside counts.  Where the names
    of elements leave nothing, one of them names the whole page (as in
    ``has-sidebar``), and what the elements are decides alone."""
    blocks = page_blocks(page)
    own = _tokens(blocks)[1::2] if template else [None] * len(blocks)
    for least in (1, 2):
        marked = any(inside and beside < least for _, _, beside, inside in blocks)
        found = [text for (_, text, beside, inside), token in zip(blocks, own)
                 if beside < least and (inside or not marked) and token not in template]
        if found:
            return "\n".join(found)
    return ""


def extract_pages(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with ``text``, the article, in place of the html.

    Null and empty pages have an empty text.  Pages without a readable host
    share one template.  A column named ``text`` is replaced."""
    host = F.coalesce(F.lower(F.try_parse_url(F.col(url), F.lit("HOST"))), F.lit("")).alias("host")
    source = pages.select(host, F.coalesce(F.col(page), F.lit("")).alias("html"))
    templates = saved(host_templates(source.where("html <> ''")))
    columns = [c for c in pages.columns if c not in (page, "text")]
    joined = (pages.select(*[F.col(c).alias(f"c_{c}") for c in columns], host, F.coalesce(F.col(page), F.lit("")).alias("html"))
              .join(broadcast_if_small(templates, 10_000), "host", "left"))
    schema = pages.select(*columns).withColumn("text", F.lit("")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, set[int]] = {}
        for batch in batches:
            texts = []
            for i, (name, raw) in enumerate(zip(batch.column("host").to_pylist(), batch.column("html"))):
                if name not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[name] = set(batch.column("template")[i].as_py() or ())
                texts.append(main_text(raw.as_py(), known[name]))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f"c_{c}") for c in columns], pa.array(texts, pa.string())], names=[*columns, "text"])

    return joined.mapInArrow(extract, schema)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return (extract_pages(read_table(spark, data_dir, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
