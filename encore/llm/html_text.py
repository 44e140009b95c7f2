"""Main text of web pages, with the help of the other pages of their host.

Pages of one host are made from a template.  Its wording shows in texts that
many different pages share, its menus in regions that are mostly links on all
pages.  What is left, outside of regions named as something else than content,
is the main text; an article or main element marks it directly.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import stored, text_or_empty
from encore.operators.joins import checked_broadcast

# Every alternative reads on to the next < at most or takes the rest of the page, so that broken pages take linear time.
# A quote only opens a value after an equals sign.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"  # comments
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"'=]++|=\s*\"[^\"]*\"|=\s*'[^']*'|[\"'=])*+)>"
    r"|<[!?][^<>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body br dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
REGIONS = set("address article aside details dialog div fieldset footer form header main nav section table ul ol dl".split())
# Names of regions that never hold the article, as tags or in class, id and role.
OUTSIDE_NAMES = (
    "nav navigation menu header footer aside sidebar form dialog ad ads advert advertisement banner promo sponsored cookie "
    "cookies consent notice popup modal newsletter subscribe share social related comment comments respond breadcrumb "
    "breadcrumbs pagination widget toolbar login search"
)
OUTSIDE_PART, OUTSIDE_WHOLE = (
    re.compile(rf"(?:^|[{ends}])(?:{'|'.join(OUTSIDE_NAMES.split())})(?:$|[{ends}])", re.I) for ends in (r"\s/._-", r"\s/.")
)

# Elements that a page marks as its article; their links don't make them navigation.
MARKED = re.compile(r"(?:^|/)(?:article|main)\b")
ARTICLE = re.compile(r"(?:^|/)article\b")
ARTICLE_START = re.compile(r"(?:.*?/)?article\b[^/]*")


@lru_cache(maxsize=100_000)
def is_outside(region: str) -> bool:
    """True for regions named as something else than content.

    Parts of names count, as in `site-footer`.  On an article and around it
    only whole names do: `comments` holds no article, but `search-results` and
    `category-social` may.
    """
    around = ARTICLE_START.match(region)
    if not around:
        return bool(OUTSIDE_PART.search(region))
    return bool(OUTSIDE_WHOLE.search(around[0]) or OUTSIDE_PART.search(region[around.end() :]))


def blocks_of(page: str) -> Iterator[tuple[str, str, int]]:
    """(region path, text, characters of it inside links) of each text block in page order.

    Tags that are never closed end with the region around them.  White space
    inside a block becomes one space and character references are decoded.
    """
    path: list[tuple[str, str]] = []
    parts: list[str] = []
    links: list[str] = []
    in_link = False
    at = 0

    def add(part: str):
        parts.append(part)
        if in_link:
            links.append(part)

    def spaced(pieces: list[str]) -> str:
        text = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
        pieces.clear()
        return text

    def flush():
        text, link_text = spaced(parts), spaced(links)
        if text:
            yield "/".join(label for _, label in path), text, len(link_text)

    for tag in MARKUP.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        if not (name := (tag[3] or "").lower()):
            continue
        if name == "a":
            in_link = not tag[2]
        if name in BLOCKS:
            yield from flush()
        if name in REGIONS:
            if not tag[2]:
                names = " ".join(a or b or c for a, b, c in NAMES.findall(tag[4] or ""))
                path.append((name, f"{name}.{names}" if names else name))
            elif any(open_ == name for open_, _ in path):
                while path.pop()[0] != name:
                    pass
    add(page[at:])
    yield from flush()


def deduce_templates(pages: DataFrame, min_pages: int = 10, min_share: float = 0.5) -> DataFrame:
    """(host, fixed, link_regions): hashes of each host's fixed texts, and its regions made of links.

    A text is fixed when it occurs in at least `min_pages` page contents and
    `min_share` of the host's.  Pages with the same content, such as copies of
    an article, count as one.
    """

    @F.pandas_udf("struct<content: bigint, blocks: array<struct<region: string, text: string, chars: int, links: int>>>")
    def tokens(pages: pd.Series) -> pd.DataFrame:
        blocks = [list(blocks_of(page)) for page in pages]
        contents = [hash_of("\n".join(t for _, t in content_of([(r, t) for r, t, _ in b]))) for b in blocks]
        # an empty text on every page, whose count is that of the host's contents
        rows = [[("", "", 0, 0), *((r, t, len(t), links) for r, t, links in b)] for b in blocks]
        return pd.DataFrame({"content": contents, "blocks": rows})

    found = pages.select("host", tokens("html").alias("p")).select("host", "p.content", F.explode("p.blocks").alias("t"))
    # kept, as the counts below would parse the pages again
    texts = stored(
        found.groupBy("host", "content", "t.region", F.xxhash64("t.text").alias("text"))
        .agg(F.sum("t.chars").alias("chars"), F.sum("t.links").alias("links"))
        .groupBy("host", "region", "text")
        .agg(F.count(F.lit(1)).alias("contents"), F.sum("chars").alias("chars"), F.sum("links").alias("links"))
    )
    is_count = F.col("text") == F.xxhash64(F.lit(""))
    sizes = texts.where(is_count).select("host", F.col("contents").alias("host_contents"))
    fixed = (
        texts.where(~is_count & (F.col("contents") >= min_pages))
        .join(sizes, "host")
        .where(F.col("contents") >= min_share * F.col("host_contents"))
        .groupBy("host")
        .agg(F.collect_set("text").alias("fixed"))
    )
    regions = (
        texts.groupBy("host", "region")
        .agg(F.sum("chars").alias("chars"), F.sum("links").alias("links"))
        .where((F.col("links") * 2 > F.col("chars")) & ~F.col("region").rlike(MARKED.pattern))
        .groupBy("host")
        .agg(F.collect_set("region").alias("link_regions"))
    )
    return sizes.select("host").join(fixed, "host", "left").join(regions, "host", "left")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`pages` with `text`: the main text of `html`, its blocks joined by blank lines.

    Blocks of regions made of links and of regions named as something else than
    content are left out.  Where a page marks an article or main region, only
    its blocks count, and all of an article stays; elsewhere the host's fixed
    texts are left out too.  A null or empty page has an empty text.  Pages
    without a host form a group of their own.
    """
    source = pages.withColumns(
        {
            "_html": text_or_empty("html"),
            "_host": F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]+)", 1)), F.lit("")),
        }
    )
    templates = deduce_templates(source.select(F.col("_host").alias("host"), F.col("_html").alias("html"))).toDF(
        "_host", "_fixed", "_links"
    )

    @F.pandas_udf("string")
    def main_text(htmls: pd.Series, fixed: pd.Series, links: pd.Series) -> pd.Series:
        return pd.Series([select_blocks(*row) for row in zip(htmls, fixed, links)], dtype=object)

    joined = source.join(checked_broadcast(templates), "_host", "left")
    return joined.withColumn("text", main_text("_html", "_fixed", "_links")).select(
        *[c for c in pages.columns if c != "text"], "text"
    )


def hash_of(text: str) -> int:
    """The same number as Spark's xxhash64."""
    import xxhash

    value = xxhash.xxh64_intdigest(text.encode("utf-8", "replace"), 42)
    return value - (1 << 64) if value >> 63 else value


def content_of(blocks: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The blocks that can be main text: those of an article or main element, if there is one."""
    blocks = [(r, t) for r, t in blocks if not is_outside(r)]
    return [(r, t) for r, t in blocks if MARKED.search(r)] or blocks


def select_blocks(page: str, fixed, link_regions) -> str:
    """Main text of one page, given its host's template."""
    fixed = set() if fixed is None else set(fixed)
    link_regions = set() if link_regions is None else set(link_regions)
    blocks = content_of([(r, t) for r, t, _ in blocks_of(page) if r not in link_regions])
    # a main element can hold template texts around its article
    article = ARTICLE if any(ARTICLE.search(r) for r, _ in blocks) else MARKED
    return "\n\n".join(t for r, t in blocks if article.search(r) or not (fixed and hash_of(t) in fixed))
