"""The main text of web pages, by what the pages of each site have in common.

The pages of a host are laid over each other as one tree.  A node of it counts as
important if its text, and the children it is built from, differ from page to page:
menus and notices repeat, articles don't.  Branches of low importance are taken out of
every page.  What an element declares itself to be counts as well, since reader comments
and rotating adverts differ as much as articles do.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tables import stored

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr
    ul""".split())
# Elements without readable text of their own.
SILENT = set("audio button canvas head iframe noscript object script select style svg template textarea title video".split())
MAIN = {"article", "main"}
# Elements, and words in class, id and role, that declare something other than main text.
ASIDE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
ASIDE_NAMES = set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies footer masthead menu modal nav navbar navigation newsletter notice popup promo related respond share sharing
    sidebar social sponsor sponsored subscribe widget""".split())
# An element that starts one of these ends an open one, unless a list or table lies between.
REPEATED = {"li": {"ol", "ul", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}}

ASIDE_TRUST = 0.2  # weight of text that declares itself aside
SHAPE = 0.1  # weight of how a block's surroundings are built against its own text
LEAST = 0.3  # importance below which a branch goes
NEW_SITE = 4  # pages for which a site counts as if all its text were important


def declares_aside(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    """Whether an element says by its tag, class, id or role that it holds no main text."""
    if tag in ASIDE_TAGS:
        return True
    if tag in {"html", "body", "main"}:
        return False
    names = " ".join(value or "" for name, value in attributes if name in {"class", "id", "role"}).lower().split()
    words = [re.split(r"[^a-z]+", name) for name in names]
    return any(ASIDE_NAMES & {w[0], w[-1]} and w[0] not in {"has", "no", "with", "without"} for w in words)


@dataclass
class Element:
    """An open element: ``node`` identifies its path from the root within a site."""

    tag: str
    node: int
    aside: bool
    main: bool
    silent: bool
    children: list[str] = field(default_factory=list)


class PageReader(HTMLParser):
    """Collects the text blocks of a page and how its elements are built.

    ``blocks`` holds ``(node, parent, declared main text, declared aside, text)``, ``built``
    the node of every element with inner blocks and a hash of their tags, runs of one tag as one.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0, False, False, False)]
        self.counts: Counter[str] = Counter()
        self.text: list[str] = []
        self.blocks: list[tuple[int, int, bool, bool, str]] = []
        self.built: list[tuple[int, int]] = []

    def end_block(self) -> None:
        text, self.text = " ".join("".join(self.text).split()), []
        if text:
            at = next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i].tag in BLOCKS or not i)
            top, parent = self.open[at], self.open[max(0, at - 1)]
            self.blocks.append((top.node, parent.node, top.main, top.aside, text))

    def close_to(self, at: int) -> None:
        """Close all elements from position ``at`` on."""
        for element in reversed(self.open[at:]):
            self.counts[element.tag] -= 1
            if element.children:
                self.built.append((element.node, number(" ".join(element.children), 0)))
        del self.open[at:]

    def close_open(self, tag: str, within: set[str]) -> None:
        if self.counts[tag] > 0:
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag == tag:
                    return self.close_to(at)
                if self.open[at].tag in within:
                    return None

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.close_open("p", BLOCKS - {"p"})
            if tag in REPEATED:
                self.close_open(tag, REPEATED[tag])
        elif tag in {"br", "td", "th"}:
            self.text.append(" ")
        if tag in VOID:
            return
        above = self.open[-1]
        if tag in BLOCKS and above.children[-1:] != [tag]:
            above.children.append(tag)
        named = next((value or "" for name, value in attributes if name == "class"), "")
        node = number(f"{tag}.{named}", above.node) if tag in BLOCKS else above.node
        aside = above.aside or declares_aside(tag, attributes) or (tag == "header" and not above.main)
        self.counts[tag] += 1
        self.open.append(Element(tag, node, aside, above.main or tag in MAIN, above.silent or tag in SILENT))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if self.counts[tag] > 0:
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag == tag:
                    return self.close_to(at)
                if tag not in BLOCKS and self.open[at].tag in BLOCKS:
                    return None  # the end of an inline element outside this block

    def handle_data(self, data: str) -> None:
        if not self.open[-1].silent:
            self.text.append(data)

    def close(self) -> None:
        super().close()
        self.end_block()
        self.close_to(1)


def number(name: str, seed: int) -> int:
    """A signed 64-bit hash."""
    return xxhash.xxh64_intdigest(name.encode("utf-8", "replace"), seed & (2**64 - 1)) - 2**63


def read_page(html: str) -> tuple[list[dict], list[dict]]:
    """The text blocks of a page with the trust they start with, and how its elements are built.

    If the page declares an article or main element, text outside it counts as aside.
    """
    reader = PageReader()
    reader.feed(html)
    reader.close()
    declared = any(main and not aside for _, _, main, aside, _ in reader.blocks)
    blocks = [{"node": node, "parent": parent, "text": text, "trust": ASIDE_TRUST if aside or (declared and not main) else 1.0}
              for node, parent, main, aside, text in reader.blocks]
    return blocks, [{"node": node, "print": shape} for node, shape in reader.built]


BLOCK_TYPE = "array<struct<node: long, parent: long, text: string, trust: double>>"
BUILT_TYPE = "array<struct<node: long, print: long>>"


def read_pages(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(key, url, host, blocks, built)`` of every page, see :func:`read_page`; hosts without case or port."""
    block_type = pa.list_(pa.struct([("node", pa.int64()), ("parent", pa.int64()), ("text", pa.string()), ("trust", pa.float64())]))
    built_type = pa.list_(pa.struct([("node", pa.int64()), ("print", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [read_page(page.as_py() or "") for page in part.column(3)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), pa.array([b for b, _ in found], block_type),
                     pa.array([s for _, s in found], built_type)], names=[key, url, "host", "blocks", "built"])

    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    chosen = pages.select(key, url, host.alias("host"), html)
    kinds = {f.name: f.dataType.simpleString() for f in chosen.schema}
    return chosen.mapInArrow(run, f"`{key}` {kinds[key]}, `{url}` {kinds[url]}, host string, blocks {BLOCK_TYPE}, built {BUILT_TYPE}")


def node_importance(pages: DataFrame) -> DataFrame:
    """``(host, node, parent, importance)`` of every node of each host's tree, from 0 to 1.

    A text or shape on one page alone counts 1, one on all pages that have the node
    counts 0, by the entropy of its spread; a node has the mean of its texts and shapes.
    Pages with equal texts count once.
    """
    texts = F.transform("blocks", lambda b: F.struct(b["node"].alias("node"), b["parent"].alias("parent"), F.xxhash64(b["text"]).alias("print")))
    shapes = F.transform("built", lambda b: F.struct(b["node"].alias("node"), F.lit(None).cast("long").alias("parent"), b["print"].alias("print")))
    features = F.array_distinct(F.concat(texts, shapes))
    # One entry without a print per node counts the pages that have it.
    nodes = F.transform(F.array_distinct(F.transform(features, lambda f: f["node"])), lambda n: F.struct(
        n.alias("node"), F.lit(None).cast("long").alias("parent"), F.lit(None).cast("long").alias("print")))
    different = (pages.select("host", F.xxhash64(F.transform("blocks", lambda b: b["text"])).alias("page"),
                              F.concat(features, nodes).alias("features"))
                 .dropDuplicates(["host", "page"]))
    spread = (different.select("host", F.explode("features").alias("f")).groupBy("host", "f.node", "f.print")
              .agg(F.count("*").alias("pages"), F.max("f.parent").alias("parent")))
    owned = F.col("print").isNotNull()
    tree = spread.groupBy("host", "node").agg(
        F.max("parent").alias("parent"), F.max(F.when(~owned, F.col("pages"))).alias("pages"),
        F.avg(F.when(owned, F.ln("pages"))).alias("spread"))
    measured = F.when(F.col("pages") > 1, 1 - F.col("spread") / F.ln("pages")).otherwise(1.0)
    return tree.select("host", "node", "parent",
                       ((F.col("pages") * measured + NEW_SITE) / (F.col("pages") + NEW_SITE)).alias("importance"))


def low_branches(pages: DataFrame) -> DataFrame:
    """``(host, low)``: per host, the nodes whose text is of low importance, with it."""
    tree = stored(node_importance(pages), "site-trees")
    around = tree.select("host", F.col("node").alias("parent"), F.col("importance").alias("around"))
    weighed = tree.join(around, ["host", "parent"], "left").withColumn(
        "importance", (1 - SHAPE) * F.col("importance") + SHAPE * F.coalesce("around", "importance"))
    return (weighed.where(F.col("importance") < LEAST).groupBy("host")
            .agg(F.map_from_entries(F.collect_list(F.struct("node", "importance"))).alias("low")))


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(key, url, text)``: the main text of every page, its blocks apart by an empty line.

    White space within a block becomes one space.  Null and empty pages, and pages
    without main text, give an empty text.  Pages without a host in their ``url`` count
    as one site.  Repeated rows stay, and other columns are ignored.
    """
    read = stored(read_pages(pages, key, url, html), "page-blocks")
    # Stored, so that Spark knows its size before it chooses how to join.
    low = stored(low_branches(read), "low-branches")

    def important(block: Column) -> Column:
        return block["trust"] * F.coalesce(F.try_element_at("low", block["node"]), F.lit(1.0)) >= LEAST

    kept = F.transform(F.filter("blocks", important), lambda b: b["text"])
    return read.join(low, "host", "left").select(key, url, F.array_join(kept, "\n\n").alias("text"))
