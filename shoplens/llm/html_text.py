"""Main text of web pages, found with the help of a neighbouring page of the same site."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import PAGES, stored
from shoplens.sources.tables import read_table

# Pages of one host that are compared in one group. Larger hosts get several groups.
GROUP_PAGES = 512

# Elements whose text is never part of an article.
DROPPED_TAGS = frozenset(
    "head script style noscript template nav aside form button select textarea iframe object svg canvas dialog footer menu".split()
)
# Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article blockquote body dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li "
    "main ol p pre section summary table tbody tfoot thead tr ul".split()
)
SPACE_TAGS = frozenset(("br", "td", "th"))
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id or role that mark page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies disqus footer menu nav navbar navigation newsletter notice popup promo related respond search share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# First words of class names that describe a layout, such as no-sidebar.
LAYOUT = frozenset("no has with without".split())
ARTICLE_TAGS = frozenset(("article", "main"))
# Elements whose content is not shown as part of the page, an article inside included.
HIDDEN_TAGS = frozenset("script style noscript template select textarea iframe object svg canvas dialog".split())
# Elements that may lack an end tag, with the start tags that end them.
ENDED_BY = {
    "p": (BLOCK_TAGS | set("aside div footer form menu nav".split())) - set("body dd dt html li summary tbody tfoot thead tr".split()),
    "li": frozenset(("li",)),
    "dt": frozenset(("dt", "dd")),
    "dd": frozenset(("dt", "dd")),
    "td": frozenset(("td", "th", "tr", "tbody", "tfoot")),
    "th": frozenset(("td", "th", "tr", "tbody", "tfoot")),
    "tr": frozenset(("tr", "tbody", "tfoot")),
}
# Elements whose items belong to them, not to an item around them.
LIST_TAGS = ("ul", "ol", "menu", "dl", "table")


class _Blocks(HTMLParser):
    """Splits a page into blocks ``(text, kind)``; kind is article, open or furniture."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str]] = []
        self.held: list[str] = []
        self.article = 0
        self.dropped = ""  # the tag that began the furniture we are in
        self.inside: Counter[str] = Counter()  # open elements by tag, from that one on
        self.last = ""  # the latest start tag

    def flush(self) -> None:
        text = " ".join("".join(self.held).split())
        self.held.clear()
        if text:
            kind = "furniture" if self.dropped else "article" if self.article else "open"
            self.blocks.append((text, kind))

    def end_furniture(self) -> None:
        self.flush()
        self.dropped = ""
        self.inside.clear()

    def is_furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        around_page = tag == "form" and self.last == "body"
        if (tag in DROPPED_TAGS and not around_page) or (tag == "header" and not self.article):
            return True
        if tag in ("html", "body", "main"):
            return False
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower().split()
        words = (re.split("[_-]+", name) for name in names)
        return any(w[0] not in LAYOUT and not FURNITURE.isdisjoint(w) for w in words)

    def ends_article_wrapper(self, tag: str) -> bool:
        """Whether ``tag`` begins an article that the furniture around it must not swallow."""
        if tag not in ARTICLE_TAGS or self.article or self.dropped in HIDDEN_TAGS:
            return False
        # Beside an article, those of an aside are teasers.
        return self.dropped != "aside" or all(kind != "article" for _, kind in self.blocks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in BLOCK_TAGS:
                self.flush()
            elif tag in SPACE_TAGS:
                self.held.append(" ")
            return
        furniture = self.is_furniture(tag, attrs)
        self.last = tag
        if self.dropped:
            ended = tag in ENDED_BY.get(self.dropped, ()) and not any(self.inside[t] for t in LIST_TAGS)
            if ended or (not furniture and self.ends_article_wrapper(tag)):
                self.end_furniture()
        if self.dropped:
            self.inside[tag] += 1
            if tag in BLOCK_TAGS:
                self.flush()
            return
        if furniture:
            self.flush()
            self.dropped = tag
            self.inside[tag] = 1
        elif tag in BLOCK_TAGS:
            self.flush()
            self.article += tag in ARTICLE_TAGS
        elif tag in SPACE_TAGS:
            self.held.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if self.dropped in ENDED_BY and not self.inside[tag] and tag in (BLOCK_TAGS | DROPPED_TAGS):
            self.end_furniture()  # an element around it ends
        if self.dropped:
            if self.inside[tag]:
                self.inside[tag] -= 1
            nested = any(self.inside[t] for t in LIST_TAGS) if tag in ENDED_BY else self.inside[tag]
            if tag == self.dropped and not nested:
                self.end_furniture()
            elif tag in BLOCK_TAGS:
                self.flush()
        elif tag in BLOCK_TAGS:
            self.flush()
            if tag in ARTICLE_TAGS and self.article:
                self.article -= 1
        elif tag in SPACE_TAGS:
            self.held.append(" ")

    def handle_data(self, data: str) -> None:
        self.held.append(data)


def page_blocks(html: str) -> list[tuple[str, str]]:
    """Blocks of text of a page in page order, each with its kind."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of lines with ``b``.

    Each line of ``b`` updates a row of bits, one per line of ``a``, in a few
    whole-number operations. A zero bit marks where the subsequence grows.
    """
    shared = set(a) & set(b)
    at = [i for i, line in enumerate(a) if line in shared]
    other = [line for line in b if line in shared]
    where: dict[str, int] = {}
    for k, i in enumerate(at):
        where[a[i]] = where.get(a[i], 0) | (1 << k)
    full = (1 << len(at)) - 1
    rows = [full]
    for line in other:
        row, match = rows[-1], where[line]
        rows.append(((row + (row & match)) | (row & ~match)) & full)
    found, i, k = set(), len(other), len(at) - 1
    while i and k >= 0:
        if rows[i] >> k & 1:
            k -= 1
        elif not rows[i - 1] >> k & 1:
            i -= 1
        else:
            found.add(at[k])
            i -= 1
            k -= 1
    return found


def main_text(blocks: list[tuple[str, str]], neighbour: list[tuple[str, str]]) -> str:
    """The article's blocks, joined by empty lines.

    Lines that align with lines of the neighbouring page are the site's, not
    the page's, and go. Two things the comparison cannot know are read off
    the markup: text inside the element a page marks as its article stays
    even when another page reprints it, and marked furniture goes even when
    its words differ from page to page. A page that marks no article keeps
    all other text.
    """
    repeated = common_lines([text for text, _ in blocks], [text for text, _ in neighbour])
    wanted = "article" if any(kind == "article" for _, kind in blocks) else "open"
    return "\n\n".join(
        text for i, (text, kind) in enumerate(blocks) if kind == wanted and (kind == "article" or i not in repeated)
    )


def is_copy(page: dict, other: dict) -> bool:
    """Whether two pages have the same article, so that comparing them says nothing about the site's lines.

    Judged by the text in lines that both have, furniture left out. Under one
    path (``?print=1``, ``?utm_source=x``) half of the shorter page is enough;
    under two paths it takes three quarters of the longer one, since pages
    with short articles share much of their text anyway.
    """
    sizes = sorted(sum(map(len, p["lines"])) for p in (page, other))
    shared = sum(map(len, page["lines"] & other["lines"]))
    if page["url"] is not None and page["path"] == other["path"]:
        return 2 * shared >= sizes[0]
    return 4 * shared >= 3 * sizes[1]


class _Neighbours:
    """Pairs pages that come in URL order with the nearest page of their group that is no copy.

    That is a page before it, or the next one after it where there is none.
    """

    def __init__(self) -> None:
        self.group: tuple[str, int] | None = None  # host and number
        self.recent: list[dict] = []  # the last page, and one before it that is no copy of it
        self.held: list[dict] = []  # pages still without a neighbour

    def add(self, page: dict) -> Iterator[tuple[dict, list[tuple[str, str]]]]:
        """Take the next page; yields the pages that are settled by it, each with its neighbour's blocks."""
        if (page["host"], page["nth"]) != self.group:
            yield from self.finish()
            self.group = page["host"], page["nth"]
        if self.recent and page["blocks"] == self.recent[0]["blocks"]:
            # Copies that wait take no memory of their own.
            page["blocks"], page["lines"] = self.recent[0]["blocks"], self.recent[0]["lines"]
        if not page["lines"]:
            yield page, []  # without text there is nothing to compare
            return
        other = next((p for p in self.recent if not is_copy(page, p)), None)
        if self.held and other is self.recent[0]:
            waiting, self.held = self.held, []
            for p in waiting:
                if is_copy(p, page):
                    self.held.append(p)
                else:
                    yield p, page["blocks"]
        if any(kind == "article" for _, kind in page["blocks"]):
            yield page, []  # a marked article stays whatever other pages have
        elif other:
            yield page, other["blocks"]
        else:
            self.held.append(page)
        self.recent = [page, *([other] if other else self.recent[1:])]

    def finish(self) -> Iterator[tuple[dict, list[tuple[str, str]]]]:
        """Pages of the group that found no neighbour."""
        yield from ((page, []) for page in self.held)
        self.recent, self.held = [], []


def extract_text(pages: DataFrame, group_pages: int = GROUP_PAGES) -> DataFrame:
    """Main text of every page, found by comparing it with the page of the nearest URL that is no copy of it.

    A host's pages are compared in order of their URL path. Those of a host
    with more than ``group_pages`` pages are first dealt to groups of about
    that size by a hash of address and id, so that a host of any size is
    spread out, and so are many copies under one path. Groups depend on the
    pages alone: the texts are the same however the table is partitioned.
    Each page is compared with one before it, or one after it where it comes
    first in its group. A task holds two pages at a time, and copies until a
    different page comes.

    A NULL or empty html gives an empty text; pages with a NULL url are
    compared among themselves. A host's only page is compared with nothing,
    and neither are the pages of a host that has only copies.
    Other columns are ignored. Returns ``page_id``, ``url``, ``text`` and
    ``n_chars``.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        neighbours = _Neighbours()

        def row(page: dict, neighbour: list[tuple[str, str]]) -> dict:
            text = main_text(page["blocks"], neighbour)
            return {"page_id": page["page_id"], "url": page["url"], "text": text, "n_chars": len(text)}

        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                page["blocks"] = page_blocks(page.pop("html") or "")
                page["lines"] = {text for text, kind in page["blocks"] if kind != "furniture"}
                rows.extend(row(*settled) for settled in neighbours.add(page))
            yield pa.RecordBatch.from_pylist(rows, schema)
        yield pa.RecordBatch.from_pylist([row(*settled) for settled in neighbours.finish()], schema)

    address = F.coalesce("url", F.lit(""))
    keyed = pages.select(
        "page_id",
        "url",
        F.lower(F.regexp_extract(address, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(address, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)?([^?#]*)", 1).alias("path"),
        "html",
    )
    # Few hosts are that large, and Spark weighs the saved table before it sends it to every task.
    sizes = keyed.groupBy("host").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > group_pages)
    large = stored(sizes.select("host", F.ceil(F.col("n") / group_pages).alias("groups")), "large-hosts")
    nth = F.pmod(F.xxhash64("url", "page_id"), F.coalesce("groups", F.lit(1)))
    dealt = keyed.join(large, "host", "left").withColumn("nth", nth).drop("groups")
    group = ["host", "nth"]
    return dealt.repartition(*group).sortWithinPartitions(*group, "path", "page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, PAGES))
