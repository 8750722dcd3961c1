"""Main text of web pages: the best-scoring stretch of a page, where words count for it and tags against it.

A page is read as a row of words and tags.  Each word scores one point.  A tag's weight comes from labelled pages,
those that mark their article with an ``<article>`` element: tags usually found inside an article cost next to nothing,
tags found outside or around it cost the more the surer the sign.  One linear scan finds the stretch with the highest sum.

Elements that never belong to an article (menus, forms, scripts, adverts and the like, by element name or by a
whole class name, id or role) score nothing and are left out, also in the middle of an article.  A header inside an
article is part of it.

Defined results for unusual rows: a null or empty page, and one without words, has an empty text; unclosed tags and
comments run to the end of the page; repeated rows have equal texts; without labelled pages all tags cost alike.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetops.llm.common import corpus_table

INSIDE_COST = 0.01  # of a tag that is as common in articles as around them
UNKNOWN_COST = 0.5
OUTSIDE_COST = 100.0  # per unit of log-odds

RAW = "script|style|textarea|title|noscript|template|iframe|svg"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<(/?)([a-z][a-z0-9:-]*)[^>]*(?:>|\Z)|[^<]+|<", re.I | re.S)
LEFT_OUT = frozenset("nav header footer aside form head button select menu dialog".split())
NAMED = re.compile(r"""(?:\bclass|\bid|\brole)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
SIGNS = frozenset("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo cookie cookies consent
notice notices menu nav navbar navigation breadcrumb breadcrumbs sidebar footer masthead comment comments disqus
related share sharing social newsletter subscribe popup modal widget complementary contentinfo search""".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span
strike strong sub sup time tt u var wbr img""".split())
BLOCKS = frozenset("""html body main article section div p h1 h2 h3 h4 h5 h6 hgroup address blockquote pre ul ol li dl dt dd
figure figcaption picture video audio table caption thead tbody tfoot tr td th fieldset details summary""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
KNOWN = frozenset(end + t for t in INLINE | BLOCKS | EMPTY for end in ("", "/"))


def page_tokens(page: str) -> Iterator[tuple[str, str]]:
    """(tag, text) in page order: a tag name with ``/`` for its end, or a text; without the elements to leave out."""
    skipped, depth, within = "", 0, False
    for m in TOKEN.finditer(page):
        end, name = (m[2] or m[5] or ""), (m[3] or m[6] or "").lower()
        if skipped:
            if name == skipped:
                depth += -1 if end else 1
            # An element that was never closed ends where the article begins.
            if depth and not (name in ("article", "main") and not end):
                continue
            skipped = ""
            if end:
                continue
        if name:
            if name in ("article", "main"):
                within = not end
            elif within and name == "header":
                name = "p"  # an article's own header is a block like any other
            signs = NAMED.findall(m[4]) if m[4] and not end else ()
            if not end and name not in EMPTY and name not in ("html", "body", "article", "main") and (
                    name in LEFT_OUT or any(SIGNS & set(s.strip("\"'").lower().split()) for s in signs)):
                skipped, depth = name, 1
                continue
            yield end + name, ""
        elif m[0][0] != "<" or m[0] == "<":
            yield "", m[0]


def tag_counts(pages: Iterable[str]) -> tuple[Counter, Counter]:
    """How often each tag lies inside and outside the marked articles."""
    inside, outside = Counter(), Counter()
    for page in pages:
        within = False
        for tag, _ in page_tokens(page):
            if tag == "article":
                within = True
                outside[tag] += 1
            elif tag:
                within = within and tag != "/article"
                (inside if within else outside)[tag] += 1
    return inside, outside


def tag_weights(inside: dict[str, int], outside: dict[str, int]) -> dict[str, float]:
    """Cost of each tag, as a negative score."""
    odds = {t: math.log((inside.get(t, 0) + 1) / (outside.get(t, 0) + 1)) for t in {*inside, *outside}}
    return {t: -INSIDE_COST if o >= 0 else OUTSIDE_COST * o for t, o in odds.items()}


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best-scoring stretch, joined by blank lines."""
    tokens = list(page_tokens(page or ""))
    best, begin, end, total, start = 0.0, 0, 0, 0.0, 0
    for i, (tag, text) in enumerate(tokens):
        total += weights.get(tag, -UNKNOWN_COST) if tag else len(text.split())
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, begin, end = total, start, i + 1
    blocks, block = [], []
    for tag, text in [*tokens[begin:end], ("/", "")]:
        if not tag:
            block.append(text)
        elif tag == "br":
            block.append("\n")
        elif tag.removeprefix("/") not in INLINE:
            if words := html.unescape("".join(block)).split():
                blocks.append(" ".join(words))
            block = []
    return "\n\n".join(blocks)


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each row's ``html``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            inside, outside = tag_counts(batch["html"])
            tags = sorted({*inside, *outside} & KNOWN)
            yield pd.DataFrame({"tag": tags, "inside": [inside[t] for t in tags], "outside": [outside[t] for t in tags]})

    # All labelled pages count; the driver gets a row for each standard tag at most.
    counts = pages.where(F.col("html").ilike("%<article%")).select("html").mapInPandas(
        count, "tag string, inside long, outside long").groupBy("tag").agg(F.sum("inside"), F.sum("outside")).collect()
    weights = tag_weights({r[0]: r[1] for r in counts}, {r[0]: r[2] for r in counts})

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page, weights))

    return pages.withColumn("text", extract("html"))


def main_text_report(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = with_main_text(corpus_table(spark, base, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
