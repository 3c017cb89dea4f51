"""Main text of web pages with site style trees.

Pages of one site share their frame: the same elements at the same places hold
menus, notices and adverts. All pages of a host are merged into one tree of
element nodes, named by the tags, classes and ids that lead to them. A node's
importance combines two entropies over the host's pages. Its presentation:
do the element's children differ from page to page? Its content: is its text
a page's own, or the same everywhere? Branches of low importance are removed
from each page, inside articles too. Pages with the same article count once, so
copies of a page don't make their own text look like a frame.

Where the markup itself names a frame part (a navigation element, a footer, a
class such as ``ad``), that settles the matter, however much its text varies. Only
a whole name counts, as ``with-sidebar`` may well name the article's column, and
what holds the article is no frame, whatever its name.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators.joins import sized_broadcast

#: Nodes below this importance are removed; 0 is the same on all pages, 1 always differs.
LEAST_IMPORTANCE = 0.3
#: How much a node's content counts; the rest is its presentation.
CONTENT_WEIGHT = 0.8
#: Pages of a host that must have a node before its importance is judged.
LEAST_PAGES = 4

# Elements that end at their end tag only, whatever is inside, and aren't shown as text.
RAW = "script|style|textarea|iframe|title"
# Elements that aren't part of the text either, but end with their parent if not before.
CONTROLS = frozenset("noscript template select datalist option button svg object".split())
# Elements that stand in a page's head; any other one ends it.
HEAD_TAGS = frozenset("base link meta noscript template".split())
# Elements that only mark up text within a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark"
    " meta link q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr"
    .split())
# Elements without content.
VOID = frozenset("area base col embed hr param source track wbr br img input meta link".split())
# Elements and roles that hold the article.
ARTICLE = frozenset("article main".split())
# Elements that belong to a page's frame.
FRAME_TAGS = frozenset("nav footer aside form header menu dialog".split())
# Classes, ids and roles that name a part of a page's frame.
FRAME_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent"
    " contentinfo cookie cookies disqus footer gdpr header login masthead menu menubar modal nav navbar"
    " navigation newsletter notice popup promo related search share sharing sidebar signup social"
    " sponsor sponsored subscribe toolbar".split())
# Words that may follow in such a name, as in ``comment-list``.
PART_WORDS = frozenset(
    "area bar block body box button buttons container feed form group inner item items link links list"
    " outer panel section thread widget wrap wrapper".split())
_CLOSES_PARAGRAPH = "p"

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<raw>{RAW})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*+|))*+)>
    |<[!?/][^>]*(?:>|\Z)
    |<[a-z][^>]*\Z""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.I)
_WORD = re.compile(r"[a-z]+")
_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in CONTROLS}


@dataclass
class Node:
    """An open element: its place in the site's tree and what its markup says about it."""

    tag: str
    path: int
    parent: Node | None = None
    is_article: bool = False
    in_article: bool = False
    is_frame: bool = False
    in_frame: bool = False
    children: int = 0


@dataclass
class Block:
    node: Node
    text: str


def names_frame(name: str) -> bool:
    """Whether a class, id or role is that of a frame part: ``ad``, ``comment-list``."""
    first, *others = re.split("[-_]+", name)
    return first in FRAME_WORDS and PART_WORDS.issuperset(others)


def _open(tag: str, attributes: str, parent: Node) -> Node:
    names = [] if not attributes else " ".join("".join(found) for found in _NAMES.findall(attributes)).lower().split()
    words = _WORD.findall(" ".join(names))
    path = zlib.crc32(f"{tag} {' '.join(words)}".encode(), parent.path)
    is_article = tag in ARTICLE or "main" in names and "role" in attributes.lower()
    # An article's own header holds its title.
    frame = {name for name in names if names_frame(name)} | ({tag} & (FRAME_TAGS | CONTROLS))
    if parent.in_article:
        frame.discard("header")
    return Node(tag, path, parent, is_article, parent.in_article or is_article, bool(frame))


def _settle_frame(nodes: list[Node]) -> None:
    """Mark what stands in frame elements; ``nodes`` has parents before their children."""

    def spread() -> None:
        for node in nodes:
            node.in_frame = node.is_frame or node.parent is not None and node.parent.in_frame

    spread()
    articles = [node for node in nodes if node.is_article and not node.is_frame]
    if articles and all(node.in_frame for node in articles):
        # The page's article comes first; later ones may be comments or teasers.
        around = articles[0].parent
        while around is not None:
            around.is_frame = False
            around = around.parent
        spread()


def parse(page: str) -> tuple[list[Block], list[Node]]:
    """The text blocks of a page in order, and all its elements."""
    root = Node("", 0)
    open_, nodes, blocks, text = [root], [root], [], []

    def flush() -> None:
        words = html.unescape("".join(text)).split()
        if words:
            blocks.append(Block(open_[-1], " ".join(words)))
        text.clear()

    at, unclosed = 0, set()
    while match := _MARKUP.search(page, at):
        if match.start() > at:
            text.append(page[at : match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag in CONTROLS and not match["end"] and tag not in unclosed:
            if end := _END[tag].search(page, at):
                at = end.end()
                continue
            unclosed.add(tag)
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        flush()
        if match["end"]:
            places = [place for place, node in enumerate(open_) if node.tag == tag and place]
            if places:
                del open_[places[-1] :]
            continue
        if open_[-1].tag == _CLOSES_PARAGRAPH or open_[-1].tag == "head" and tag not in HEAD_TAGS:
            open_.pop()  # a block ends an open paragraph, and a page's body its head
        node = _open(tag, match["attributes"], open_[-1])
        open_[-1].children = zlib.crc32(tag.encode(), open_[-1].children)
        nodes.append(node)
        if tag not in VOID:
            open_.append(node)
    text.append(page[at:])
    flush()
    _settle_frame(nodes)
    return blocks, nodes


_OBSERVED = pa.schema([
    ("host", pa.string()), ("article", pa.int64()), ("path", pa.int64()), ("kind", pa.int32()),
    ("value", pa.int64())])


def _article(blocks: list[Block]) -> int:
    """A hash of the page's article, or of all its text outside the frame if it names none."""
    shown = [block for block in blocks if not block.node.in_frame]
    own = [block.text for block in shown if block.node.in_article] or [block.text for block in shown]
    digest = hashlib.blake2b("\n".join(own).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def _observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a page shows at each node of its site's tree: presentation 0, content 1."""
    for batch in batches:
        columns: list[list] = [[] for _ in _OBSERVED]
        for host, page in zip(
            batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True
        ):
            blocks, nodes = parse(page)
            seen = {(node.path, 0, node.children) for node in nodes if not node.in_frame}
            seen |= {
                (block.node.path, 1, zlib.crc32(block.text.encode()))
                for block in blocks if not block.node.in_frame}
            article = _article(blocks)
            for path, kind, value in seen:
                for column, item in zip(columns, (host, article, path, kind, value), strict=True):
                    column.append(item)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(columns, _OBSERVED, strict=True)],
            schema=_OBSERVED)


def node_importance(pages: DataFrame) -> DataFrame:
    """(host, path, importance) of the merged trees; ``pages`` has ``host`` and ``html``.

    For a node on m pages, presentation is the entropy of its children's
    sequences to the base m. Content is 1 minus the mean entropy of its texts:
    a text on all m pages has entropy 1, one on a single page has 0. Pages of a host
    with the same article count as one.
    """
    observed = pages.mapInArrow(
        _observe, "host string, article long, path long, kind int, value long").distinct()
    values = observed.groupBy("host", "path", "kind", "value").agg(F.count("*").alias("n"))
    is_look, n = F.col("kind") == 0, F.col("n")
    nodes = values.groupBy("host", "path").agg(
        F.sum(F.when(is_look, n)).alias("pages"),
        F.sum(F.when(is_look, n * F.log(n))).alias("look"),
        F.sum(F.when(~is_look, n)).alias("texts"),
        F.sum(F.when(~is_look, n * F.log(n))).alias("content"))
    base = F.log("pages")
    presentation = (base - F.col("look") / F.col("pages")) / base
    content = 1 - F.least(F.col("content") / F.col("texts") / base, F.lit(1.0))
    return nodes.where((F.col("pages") >= LEAST_PAGES) & F.col("texts").isNotNull()).select(
        "host", "path",
        (CONTENT_WEIGHT * content + (1 - CONTENT_WEIGHT) * presentation).alias("importance"))


def _main_text(pages: pa.Array, removed: pa.Array) -> pa.Array:
    texts = []
    for page, low in zip(pages.to_pylist(), removed.to_pylist(), strict=True):
        low = set(low or ())
        blocks, _ = parse(page or "")
        texts.append(" ".join(
            block.text for block in blocks
            if not block.node.in_frame and block.node.path not in low))
    return pa.array(texts, pa.string())


def with_main_text(
    pages: DataFrame, html_col: str = "html", url_col: str = "url", text_col: str = "text"
) -> DataFrame:
    """Add the article's text of every page: blocks in page order, joined by one space.

    Character references are decoded and white space within a block becomes one
    space. Null, empty and frame-only pages give an empty text. Pages whose url
    is null or names no host are judged by their markup alone, as are elements that
    fewer than ``LEAST_PAGES`` different pages of a host have. All other columns
    stay; an existing ``text_col`` is replaced.
    """
    host = F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    known = pages.select(host.alias("host"), F.col(html_col).alias("html")).where(
        (F.col("host") != "") & F.col("html").isNotNull())
    low = node_importance(known).where(F.col("importance") < LEAST_IMPORTANCE).groupBy(
        F.col("host").alias("_site")).agg(F.collect_set("path").alias("_low_nodes"))
    low = sized_broadcast(low)
    joined = pages.join(low, host == low["_site"], "left")
    extract = F.arrow_udf(_main_text, returnType=T.StringType()).asNondeterministic()
    return joined.select(
        *(pages[name] for name in pages.columns if name != text_col),
        extract(pages[html_col], low["_low_nodes"]).alias(text_col))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
