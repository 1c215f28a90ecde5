"""Main text of web pages: flat text blocks, told apart by a decision tree.

A page is cut into blocks of text at block-level tags.  A block is described by its
number of words and its link density, those of its neighbours, and the kind of
region it stands in.  A decision tree trained on the small table BLOCKS says which
blocks belong to the article.

Defined results: a null or empty page, and one without article blocks, has an empty
text.  Unclosed and stray tags are passed over; only an unclosed comment, script or style
hides the rest of its page.  Repeated pages are each extracted.
Columns other than page_id, url and html are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.decision_tree import Tree, train
from shelfscope.llm.tables import read, whole_text

#: A comment or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(?:([a-z]+)|[/!?])[^>]*>",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that hold no text of the page, each with its closing tag.
HIDDEN = {
    name: re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE)
    for name in "script style noscript template svg iframe textarea select button title".split()
}
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Tags that hold a region; the others may stay open without harm.
REGION_TAGS = frozenset("article aside body details dialog div fieldset footer form header main menu nav section table ul ol".split())
BESIDES = frozenset("aside dialog footer form menu nav".split())
#: Class names, ids and roles of what stands beside the text.  The whole name counts: 'has-sidebar' says only that there is one.
BESIDES_NAME = re.compile(
    r"(?<!\S)(?:(?:site|page|main|global|top|bottom|post|entry|article|blog|user|primary|secondary|mobile|wp|block)[_-]+)*+"
    r"(?:(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|legal|menu|nav|navbar|navigation|newsletter|notice|pagination"
    r"|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)"
    r"(?:[_-]+(?:area|articles|bar|body|box|buttons?|container|content|form|icons|inner|items?|links?|list|posts|section|slot|thread|wrap|wrapper|[0-9]+))*+(?:[_-]+|(?!\S)))++(?!\S)",
    re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Labelled blocks: region (1 article, 0 none, -1 beside it), words, link density, the same
#: two of the block before and of the block after, and whether the block is main text.
BLOCKS = [
    (1, 9, 0.0, 6, 0.0, 60, 0.0, 1), (1, 60, 0.0, 9, 0.0, 45, 0.0, 1), (1, 2, 0.0, 80, 0.0, 70, 0.0, 1),
    (1, 120, 0.05, 2, 0.0, 35, 0.0, 1), (1, 35, 0.1, 120, 0.05, 12, 0.0, 1), (1, 1, 0.0, 30, 0.0, 40, 0.0, 1),
    (1, 12, 0.5, 40, 0.0, 50, 0.0, 1), (1, 5, 1.0, 50, 0.0, 20, 0.0, 1), (1, 200, 0.0, 0, 0.0, 8, 0.1, 1),
    (1, 14, 0.0, 200, 0.0, 10, 0.0, 1), (1, 3, 1.0, 2, 1.0, 2, 1.0, 1), (1, 2, 1.0, 3, 1.0, 60, 0.0, 1),
    (1, 5, 0.8, 40, 0.0, 4, 0.9, 1), (1, 20, 0.9, 5, 0.8, 20, 0.9, 1), (1, 4, 0.0, 2, 1.0, 3, 1.0, 1),
    (1, 6, 0.0, 3, 1.0, 0, 0.0, 1), (1, 8, 0.0, 4, 0.9, 5, 0.8, 1), (1, 30, 0.9, 2, 1.0, 25, 1.0, 1),
    (1, 5, 0.0, 3, 1.0, 12, 1.0, 1), (1, 9, 1.0, 70, 0.0, 60, 0.0, 1), (1, 4, 1.0, 30, 0.0, 0, 0.0, 1),
    (0, 60, 0.0, 10, 0.0, 55, 0.0, 1), (0, 45, 0.05, 60, 0.0, 30, 0.1, 1),
    (0, 30, 0.1, 45, 0.05, 70, 0.0, 1), (0, 90, 0.0, 3, 1.0, 40, 0.0, 1), (0, 25, 0.0, 90, 0.0, 3, 1.0, 1),
    (0, 40, 0.4, 60, 0.0, 50, 0.0, 1), (0, 70, 0.0, 2, 1.0, 3, 1.0, 1), (0, 30, 0.0, 3, 1.0, 2, 1.0, 1),
    # headings and short paragraphs beside text with few links
    (0, 5, 0.0, 2, 1.0, 60, 0.0, 1), (0, 3, 0.0, 1, 1.0, 8, 0.0, 1), (0, 7, 0.0, 0, 0.0, 45, 0.0, 1),
    (0, 6, 0.0, 2, 1.0, 3, 0.0, 1), (0, 9, 0.0, 4, 0.9, 20, 0.1, 1), (0, 4, 0.0, 8, 1.0, 2, 0.0, 1),
    (0, 2, 0.0, 70, 0.0, 55, 0.0, 1), (0, 9, 0.0, 5, 0.0, 12, 0.1, 1), (0, 12, 0.1, 40, 0.0, 2, 1.0, 1),
    (0, 6, 0.0, 8, 0.0, 3, 1.0, 1), (0, 4, 0.0, 50, 0.0, 0, 0.0, 1), (0, 15, 0.4, 30, 0.0, 9, 0.0, 1),
    (0, 4, 0.0, 3, 0.0, 2, 1.0, 1), (0, 8, 0.0, 30, 0.0, 0, 0.0, 1), (0, 2, 0.0, 2, 0.1, 9, 1.0, 1),
    (0, 2, 0.0, 3, 1.0, 60, 0.0, 1), (0, 1, 0.0, 9, 1.0, 30, 0.0, 1), (0, 90, 0.0, 3, 1.0, 0, 0.0, 1),
    (0, 26, 0.0, 3, 1.0, 0, 0.0, 1),
    # linked headings and single links between paragraphs
    (0, 5, 1.0, 50, 0.0, 60, 0.0, 1), (0, 3, 1.0, 40, 0.1, 30, 0.0, 1), (0, 9, 1.0, 12, 0.0, 45, 0.0, 1),
    (0, 6, 1.0, 90, 0.0, 20, 0.0, 1), (0, 4, 1.0, 60, 0.0, 12, 0.1, 1), (0, 7, 1.0, 5, 0.0, 25, 0.0, 1), (0, 2, 1.0, 200, 0.0, 150, 0.1, 1),
    # links, and short text among links
    (0, 3, 1.0, 2, 1.0, 2, 1.0, 0), (0, 2, 1.0, 3, 1.0, 60, 0.0, 0), (0, 5, 0.8, 40, 0.0, 4, 0.9, 0),
    (0, 20, 0.9, 5, 0.8, 20, 0.9, 0), (0, 4, 0.0, 2, 1.0, 3, 1.0, 0), (0, 6, 0.0, 3, 1.0, 0, 0.0, 0),
    (0, 8, 0.0, 4, 0.9, 5, 0.8, 0), (0, 1, 0.0, 1, 1.0, 1, 1.0, 0), (0, 30, 0.9, 2, 1.0, 25, 1.0, 0),
    (0, 5, 0.0, 3, 1.0, 12, 1.0, 0), (0, 7, 0.0, 2, 1.0, 30, 0.9, 0), (0, 60, 1.0, 3, 1.0, 4, 1.0, 0),
    (0, 4, 1.0, 30, 0.0, 0, 0.0, 0), (0, 12, 0.0, 3, 1.0, 2, 1.0, 0), (0, 18, 0.0, 15, 1.0, 9, 1.0, 0),
    (0, 6, 0.0, 20, 1.0, 3, 1.0, 0), (0, 3, 0.0, 2, 1.0, 0, 0.0, 0), (0, 14, 0.0, 9, 0.9, 0, 0.0, 0),
    (0, 9, 1.0, 2, 1.0, 50, 0.0, 0), (0, 90, 1.0, 3, 1.0, 20, 0.0, 0), (0, 80, 1.0, 3, 1.0, 0, 0.0, 0),
    (0, 5, 1.0, 40, 0.0, 20, 1.0, 0), (0, 3, 1.0, 60, 0.0, 90, 1.0, 0),
    (-1, 1, 1.0, 1, 1.0, 1, 1.0, 0), (-1, 12, 0.0, 1, 1.0, 9, 0.0, 0), (-1, 60, 0.0, 12, 0.0, 50, 0.0, 0),
    (-1, 14, 0.0, 70, 0.0, 0, 0.0, 0), (-1, 35, 0.0, 14, 0.0, 35, 0.0, 0), (-1, 8, 0.2, 60, 0.0, 8, 0.2, 0),
    (-1, 90, 0.0, 35, 0.0, 40, 0.0, 0), (-1, 25, 0.1, 90, 0.0, 60, 0.0, 0), (-1, 5, 0.0, 9, 0.0, 80, 0.0, 0),
]


def _region(tag: str, attributes: str, around: int) -> int:
    if tag == "main":  # the page's own text, whatever the elements around it are called
        return 1
    if around < 0 or tag in BESIDES or (tag == "header" and around < 1):
        return -1
    if tag == "article":
        return 1
    if tag != "body" and attributes and any(BESIDES_NAME.search("".join(x)) for x in NAMES.findall(attributes)):
        return -1
    return around


def blocks(page: str) -> list[tuple[int, str, float]]:
    """(region, text, link density) of every block that holds text."""
    found: list[tuple[int, str, float]] = []
    parts: list[str] = []
    open_regions: list[tuple[str, int]] = [("", 0)]
    linked = in_link = 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                found.append((open_regions[-1][1], text, min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    at = 0
    unclosed: set[str] = set()
    while tag := MARKUP.search(page, at):
        if at < tag.start():
            parts.append(text := unescape(page[at : tag.start()]))
            linked += len(text) * in_link
        at, name = tag.end(), (tag[2] or tag[4] or "").lower()
        if name in HIDDEN:
            if not tag[1] and name not in unclosed and not (name == "svg" and tag[0].endswith("/>")):
                if end := HIDDEN[name].search(page, at):
                    at = end.end()
                elif name in ("script", "style"):
                    at = len(page)
                else:
                    unclosed.add(name)
        elif name in BLOCK_TAGS:
            close()
            if name in REGION_TAGS:
                if not tag[1]:
                    open_regions.append((name, _region(name, tag[3], open_regions[-1][1])))
                elif any(name == x for x, _ in open_regions):
                    while open_regions.pop()[0] != name:
                        pass
        elif name == "a":
            in_link = 0 if tag[1] else 1
        elif name == "br":
            parts.append(" ")
    parts.append(unescape(page[at:]))
    close()
    return found


def main_text(page: str, tree: Tree) -> str:
    """The text of the article's blocks, in page order."""
    found = blocks(page)
    sizes = [(0, 0.0), *((text.count(" ") + 1, density) for _, text, density in found), (0, 0.0)]
    return " ".join(
        text for i, (region, text, _) in enumerate(found) if tree.predict((region, *sizes[i + 1], *sizes[i], *sizes[i + 2]))
    )


def extract(pages: DataFrame, table: list[tuple] = BLOCKS) -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""
    tree = train([row[:-1] for row in table], [row[-1] for row in table], depth=7)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tree) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    rows = pages.select("page_id", F.col("url").cast("string"), whole_text("html").alias("html"))
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    return extract(read(spark, folder, "pages"))
