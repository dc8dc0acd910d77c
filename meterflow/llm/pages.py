"""The main text of web pages.

Markup tells an article from menus, headers, footers, notices and the like on many pages. Where there is
no article element, the page next to it on the same host, by URL path, tells the rest: lines that both
have in the same order, by their longest common subsequence, belong to the site and not to the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.sources.tables import read_table

# Comments and elements whose content is never text, then any other tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*+>"
    r"|<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<rest>[^>]*+)>",
    re.S | re.I,
)
#: Names that tell what an element has or lacks, such as "has-sidebar", not what it is.
_ABOUT = re.compile(r"(?<!\S)(?:has|with|no|without)[-_]\S*")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

ARTICLE = {"article", "main"}
FURNITURE = {"nav", "menu", "header", "footer", "aside", "form", "button", "select", "dialog"}
#: Words in class, id and role attributes that name an element which isn't article text.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
    "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "toolbar", "widget",
}
INLINE = {
    "a", "abbr", "b", "bdi", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
    "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements whose class names tell about the whole page.
PAGE = {"html", "head", "body"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


#: A form, or an element named like furniture, that has this share of the text around it is a wrapper.
WRAPPER_SHARE = 0.9
PLAIN, WRAPPER, CLOSED = range(3)


class Region:
    """Text of the page, of an article or of a piece of furniture, without that of regions in it."""

    def __init__(self, kind: int, parent: Region | None = None, article: bool = False):
        self.kind, self.parent, self.article = kind, parent, article
        self.within = article or bool(parent and parent.within)  # whether an article is around the text
        self.size = self.total = 0
        self.open = kind == PLAIN


def _open_wrappers(regions: list[Region]) -> None:
    """Show the wrappers: the page, or an article, would have next to no text without theirs."""
    inner: dict[int, list[Region]] = {}
    for region in reversed(regions):  # a region comes after the one around it
        region.total += region.size
        if region.parent and region.kind != CLOSED:
            region.parent.total += region.total
            inner.setdefault(id(region.parent), []).append(region)
    for top in regions:
        here = top if top.kind == PLAIN else None
        while here:
            here = next((r for r in inner.get(id(here), []) if r.kind == WRAPPER and r.total >= WRAPPER_SHARE * top.total > 0), None)
            if here:
                here.open = True


def _depth(region: Region | None) -> tuple[int, int]:
    """How many pieces of furniture are around a text, without the wrappers and with them."""
    closed = around = 0
    while region:
        closed += not region.open
        around += region.kind != PLAIN
        region = region.parent
    return closed, around


def _top(region: Region) -> Region | None:
    """The article, or else the page, that shows the region's text; None when furniture hides it."""
    while region.open and region.kind != PLAIN:
        region = region.parent
    return region if region.open else None


def blocks(page: str) -> tuple[list[str], list[str]]:
    """The page's blocks of text in order: those in its article, and others that may be its text.

    Furniture hides its text, but not an article in it, unless that is shorter than the text outside, as
    a teaser is, or lies deeper in furniture than another article."""
    here = root = Region(PLAIN)
    regions = [root]
    stack: list[tuple[str, Region]] = []  # open elements, each with the region around it
    held: dict[Region, list[str]] = {}
    found: list[tuple[Region, str]] = []
    at = 0

    def close_block() -> None:
        for region, parts in held.items():
            if text := " ".join(html.unescape("".join(parts)).split()):
                found.append((region, text))
                region.size += len(text)
        held.clear()

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            held.setdefault(here, []).append(page[at : m.start()])
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag not in INLINE:
            close_block()
        if m["end"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                here = stack[depth][1]
                del stack[depth:]
        elif tag not in VOID and not m["rest"].endswith("/"):
            stack.append((tag, here))
            kind = None
            if tag in ARTICLE:
                kind = None if here.within else PLAIN
            elif tag in FURNITURE and not (tag == "header" and here.within):
                kind = WRAPPER if tag == "form" else CLOSED
            elif "=" in m["rest"] and tag not in PAGE:
                names = {w for n in _NAMES.findall(m["rest"]) for w in re.split(r"[\s_-]+", _ABOUT.sub("", "".join(n).lower()))}
                kind = WRAPPER if names & FURNITURE_NAMES else None
            if kind is not None:
                here = Region(kind, here, article=kind == PLAIN)
                regions.append(here)
    held.setdefault(here, []).append(page[at:].partition("<")[0] if re.match(r"[^<]*<[a-z/!]", page[at:], re.I) else page[at:])
    close_block()

    _open_wrappers(regions)
    shown = [(top, region, text) for region, text in found if (top := _top(region))]
    other = [text for top, _, text in shown if top is root]
    depths = {top: _depth(top) for top, _, _ in shown if top is not root}
    least = min(depths.values(), default=(0, 0))
    chosen = {top for top in depths if depths[top] == least}
    article = [text for top, _, text in shown if top in chosen]
    outside = sum(len(text) for top, region, text in shown if top is root and _depth(region)[1] < least[1])
    if outside:
        if max(top.total for top in chosen) < outside:
            return [], other
        if len(chosen) > 1:  # as comments can be, so the text beside them stays
            return [], [text for top, _, text in shown if top is root or top in chosen]
    return article, other


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.

    The rows of the usual table are the bits of whole numbers, so a row costs one addition."""
    where: dict[str, int] = {}
    for j, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    row, rows = full, []
    for line in a:
        found = row & where.get(line, 0)
        row = ((row + found) | (row - found)) & full
        rows.append(row)
    out, i, j = set(), len(a), len(b)
    while i and j:
        if rows[i - 1] >> (j - 1) & 1:
            j -= 1
            continue
        i -= 1
        if not i or rows[i - 1] >> (j - 1) & 1:
            out.add(i)
            j -= 1
    return out


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, len(whole), 200):
            batch = whole.slice(start, 200)
            parsed = [blocks(p or "") for p in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1],
                    pa.array([" ".join(a) if a else None for a, _ in parsed], pa.string()),
                    pa.array([o for _, o in parsed], pa.list_(pa.string())),
                ],
                [*batch.schema.names[:-1], "article", "lines"],
            )


def own_text(page: dict, before: dict | None, after: dict | None) -> str:
    """The text of a parsed page, given the pages on both sides of it in order of host and path."""
    if page["article"] is not None:
        return page["article"]
    near = [p for p in (before, after) if p and p["host"] == page["host"] and p["lines"]]
    lines = page["lines"]
    if near:
        nearest = max(near, key=lambda p: len(commonprefix([p["path"], page["path"]])))
        shared = shared_lines(lines, nearest["lines"])
        if len(shared) < len(lines):  # a copy of the page says nothing about it
            lines = [x for i, x in enumerate(lines) if i not in shared]
    return " ".join(lines)


def extract(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row.

    Character references are decoded, white space within a block becomes one space, and blocks follow
    one another with one space between. A null or empty page, or one without text, has the text "". A
    null URL is on no host with others like it. Repeated rows are all returned, other columns don't
    matter, and no rows give no rows.

    Pages are dealt out by ranges of host and path, so the pages of a large host go to many tasks; each
    task passes over its pages in order and holds three of them.
    """
    url = F.coalesce(F.col(url_column), F.lit(""))
    rest = F.regexp_replace(url, r"^[a-zA-Z][\w+.-]*://", "")
    rows = pages.select(
        F.col(id_column).alias("page_id"),
        F.col(url_column).alias("url"),
        F.lower(F.regexp_extract(rest, "^[^/?#]*", 0)).alias("host"),
        F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1).alias("path"),
        F.col(html_column).alias("html"),
    )
    parsed = T.StructType([*rows.schema.fields[:-1], T.StructField("article", T.StringType()), T.StructField("lines", T.ArrayType(T.StringType()))])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = page = None
        kinds: list[pa.DataType] = []
        out: list[tuple] = []

        def batch_of() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [()] * 3
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["page_id", "url", "text"])

        for whole in batches:
            kinds = [whole.schema.field("page_id").type, pa.string(), pa.string()]
            for start in range(0, len(whole), 200):
                for after in whole.slice(start, 200).to_pylist():
                    if page:
                        out.append((page["page_id"], page["url"], own_text(page, before, after)))
                    before, page = page, after
                yield batch_of()
        if page:
            out.append((page["page_id"], page["url"], own_text(page, before, None)))
            yield batch_of()

    order = ["host", "path", "page_id"]
    result = T.StructType([parsed["page_id"], parsed["url"], T.StructField("text", T.StringType())])
    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.mapInArrow(_parse, parsed).repartitionByRange(n, *order).sortWithinPartitions(*order).mapInArrow(choose, result)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    return extract(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
