"""Main text of web pages, by what the pages of a site have in common.

All pages of a host are merged into a style tree: a node is a path of elements with
their classes.  A node matters by how varied it is over the site: in presentation
(the entropy of its sequences of child elements) and in content (how few pages share
one text).  Links count against it, and nodes named for a page's frame do not matter
at all.  Each page then keeps the text blocks of the branches that matter.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import run_folder

# Elements that never hold text to read.
HIDDEN = {"script", "style", "template", "noscript", "head", "title", "svg", "iframe", "object", "button", "select", "textarea"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that end an open element of the same row of this table.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
# A page's frame, by element and by words in class, id or role.
FRAME_ELEMENTS = {"nav", "footer", "aside", "form", "menu", "dialog"}
FRAME_WORDS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
                         r"footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|"
                         r"related|replies|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
TEXT_ELEMENTS = {"article", "main"}
# Part of a page's text that must lie outside all frames for it to be the page's own.
LEAST_OUTSIDE = 0.1

# Weight of content beside presentation, and the least importance of a branch that stays.
CONTENT_WEIGHT, LEAST_IMPORTANCE = 0.9, 0.3


class Element(NamedTuple):
    """An open element, with what follows for the text inside."""

    tag: str
    path: int      # stands for the elements and classes down to here
    hidden: bool
    frame: int     # number of the innermost branch that is named for a page's frame
    in_text: bool  # inside an article
    in_link: bool


class Block(NamedTuple):
    path: int
    text: str
    links: int     # characters in links
    children: str  # elements inside


@lru_cache(maxsize=100_000)
def _path(above: int, name: str) -> int:
    return int.from_bytes(blake2b(f"{above} {name}".encode(), digest_size=8).digest(), "big", signed=True)


class PageBlocks(HTMLParser):
    """Text blocks of a page outside its frame.

    Branches named for a frame are left out, unless they hold the page's text: many
    sites wrap everything in an element called a widget, a search or a form.  So each
    such branch is weighed by the text it has outside further ones.  If next to none of
    the page's text is left outside of all, the branch with the most text stays."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[Block, int]] = []
        self.weights, self.articles = [0], set()
        self.open = [Element("", 0, False, 0, False, False)]
        self.tags: Counter = Counter()
        self.text: list[str] = []
        self.links, self.children = 0, []
        self.feed(html)
        self.close()
        self.end_block()
        kept = {0}
        if self.weights[0] < LEAST_OUTSIDE * sum(self.weights) and 0 not in self.articles:
            # An article's own element speaks for a branch, but comments can have such elements too.
            kept.add(max(range(len(self.weights)), key=lambda frame: self.weights[frame] * (3 if frame in self.articles else 1)))
        self.blocks = [block for block, frame in self.found if frame in kept]

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            around = next(x for x in reversed(self.open) if x.tag not in INLINE)
            self.found.append((Block(around.path, text, self.links, " ".join(self.children)), around.frame))
            self.weights[around.frame] += max(0, len(text) - self.links)
            if around.in_text:
                self.articles.add(around.frame)
        self.text, self.links, self.children = [], 0, []

    def end_from(self, at: int) -> None:
        self.tags.subtract(x.tag for x in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in INLINE:
            self.children.append(tag)
        else:
            self.end_block()
            ended = SIBLINGS.get(tag, {"p"})
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag in ended:
                    self.end_from(at)
                    break
                if self.open[at].tag not in INLINE:
                    break
        above = self.open[-1]
        named = " ".join(value for key, value in attrs if key in ("class", "id", "role") and value)
        frame = above.frame
        if (tag in FRAME_ELEMENTS or tag == "header" and not above.in_text
                or tag not in {"html", "body", *TEXT_ELEMENTS} and FRAME_WORDS.search(named)):
            self.weights.append(0)
            frame = len(self.weights) - 1
        classes = ".".join(sorted(re.sub(r"\d+", "", dict(attrs).get("class") or "").split()))
        self.open.append(Element(
            tag, above.path if tag in INLINE else _path(above.path, f"{tag}.{classes}"),
            above.hidden or tag in HIDDEN or any(key == "hidden" for key, _ in attrs), frame,
            above.in_text or tag in TEXT_ELEMENTS, above.in_link or tag == "a"))
        self.tags[tag] += 1

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        if not self.tags[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self.end_from(at)
                break
            if tag in INLINE and self.open[at].tag not in INLINE:
                break

    def handle_data(self, data):
        if not self.open[-1].hidden:
            self.text.append(data)
            if self.open[-1].in_link:
                self.links += len(data)


_BLOCKS = "array<struct<path: long, text: string, links: long, children: string, first: boolean>>"


def _parsed(batches):
    """The blocks of each page and a digest of them all, in place of its html.  ``first``
    is true once for each text of a node, however often the page repeats it."""
    for batch in batches:
        *others, html = batch.columns
        blocks, digests, sizes = [], [], [0]
        for page in html.to_pylist():
            own, seen = PageBlocks(page or "").blocks, set()
            for block in own:
                blocks.append((*block, (block.path, block.text) not in seen))
                seen.add((block.path, block.text))
            digests.append(int.from_bytes(blake2b(repr(own).encode(), digest_size=8).digest(), "big", signed=True))
            sizes.append(len(blocks))
        kinds = {"path": pa.int64(), "text": pa.string(), "links": pa.int64(), "children": pa.string(), "first": pa.bool_()}
        columns = zip(*blocks, strict=True) if blocks else [[]] * len(kinds)
        rows = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))
        yield pa.RecordBatch.from_arrays([*others, pa.array(digests, pa.int64()), pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), rows)],
                                         ["page_id", "url", "host", "page", "blocks"])


def style_trees(pages: DataFrame) -> DataFrame:
    """``host, path, importance`` (0 to 1) of the nodes of each host's merged pages.

    ``pages`` has ``host``, the ``blocks`` of each page and ``page``, a digest of them.
    Pages of a host that read the same, such as one article under several addresses,
    count as one page, and those without text not at all.  A text that one page repeats
    is no more shared than one it holds once.  With a single page there is nothing to
    compare, and only links lower a node's importance."""
    light = F.transform("blocks", lambda b: F.struct(
        b["path"].alias("path"), F.xxhash64(b["text"]).alias("text"), F.xxhash64(b["children"]).alias("children"),
        b["links"].alias("links"), F.char_length(b["text"]).alias("chars"), b["first"].cast("int").alias("held")))
    distinct = pages.select("host", "page", light.alias("blocks")).dropDuplicates(["host", "page"])
    shared = (distinct.select("host", F.posexplode("blocks").alias("at", "block")).select("host", "at", "block.*")
              .groupBy("host", "path", "text", "children")
              .agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in ("held", "links", "chars")],
                   F.count_if(F.col("at") == 0).alias("opens")).checkpoint())
    counts = shared.groupBy("host").agg(F.sum("opens").alias("pages"))

    def spread(by: str, count: str):  # mean of log(n) over what is counted, n for each value of a column
        return (shared.groupBy("host", "path", by).agg(F.sum(count).alias("n")).where("n > 0")
                .groupBy("host", "path").agg((F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias(by)))

    nodes = shared.groupBy("host", "path").agg(F.sum("n").alias("n"), F.sum("links").alias("links"), F.sum("chars").alias("chars"))
    same = [F.col("a.host").eqNullSafe(F.col("b.host")), F.col("a.path") == F.col("b.path")]
    for by, count in (("text", "held"), ("children", "n")):
        nodes = nodes.alias("a").join(spread(by, count).alias("b"), same).select("a.*", f"b.{by}")
    rows = nodes.alias("a").join(counts.alias("b"), F.col("a.host").eqNullSafe(F.col("b.host"))).select("a.*", "b.pages")
    scale = F.log(F.greatest("n", F.lit(2)))
    content = 1 - F.least(F.lit(1.0), F.col("text") / F.log(F.greatest("pages", F.lit(2))))
    presentation = F.when(F.col("pages") < 2, 1.0).otherwise((F.log("n") - F.col("children")) / scale)
    mixed = CONTENT_WEIGHT * content + (1 - CONTENT_WEIGHT) * presentation
    return rows.select("host", "path", (mixed * (1 - F.least(F.lit(1.0), F.col("links") / F.col("chars")))).alias("importance"))


# Nodes without importance are sent to every executor up to this number; beyond, pages are joined by host.
BROADCAST_NODES = 1_000_000


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    Blocks are joined in page order by one space, with white space inside a block
    turned into single spaces and character references decoded.  A page without
    main text, or with null html, has an empty text.  Pages with a null or odd url
    make up one site.  Repeated rows are extracted each."""
    spark = pages.sparkSession
    staged = run_folder(spark, "staging", "pages")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/?#]*://([^/?#]*)", 1)), F.lit(""))
    ids = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, host string"
    # Parsing costs most, so it is done once and its result kept, in files that compress the text.
    parsed = pages.select("page_id", "url", host.alias("host"), "html").mapInArrow(_parsed, f"{ids}, page long, blocks {_BLOCKS}")
    parsed.write.option("compression", "zstd").parquet(staged)
    parsed = spark.read.schema(parsed.schema).parquet(staged)
    low = (style_trees(parsed).where(F.col("importance") < LEAST_IMPORTANCE)
           .groupBy("host").agg(F.collect_list("path").alias("dropped")).checkpoint())
    if (low.agg(F.sum(F.size("dropped"))).first()[0] or 0) <= BROADCAST_NODES:
        low = F.broadcast(low)
    kept = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("dropped", b["path"]), F.lit(False)))
    return parsed.join(low, "host", "left").select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), " ").alias("text"))
