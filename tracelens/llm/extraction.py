"""Main text of web pages, with the site's own template removed.

1. Every page is read into its element tree.  Containers that a template could
   fill (everything but running text) are hashed with all they contain.
2. Spark counts, per host, under how many different page texts each subtree
   occurs.  One that recurs under a good share of them is part of the site, not
   of a page.  Copies of a page do not count, and what stands inside an article
   or main element is never taken for a template.
3. Pages are read again without the recurring subtrees, without parts that
   their tag or class marks as menus, adverts, forms or comments, and outside
   running text.  What is left becomes one line per block.

Defined results: a null or empty page has an empty text; a page without an
article or main element gives the rest of its body; unclosed and stray tags
are read as browsers do, as far as blocks go; pages without a host share one.
Class names count whole (menu-planning is no menu), and never for a paragraph
or heading of an article.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tracelens.llm.compression import pack, packed_slices, release
from tracelens.llm.words import derive

#: A subtree belongs to the site from this many different pages, if they are this share of its host's.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.1

#: Stands for the page itself among its subtrees, to count the pages of a host.
_PAGE = 0

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)

#: Elements whose content is not markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: Elements that stand in the line; all others separate blocks.
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
              "strike strong sub sup time tt u var wbr br".split())

#: Running text, which is never taken for a template.
_FLOW = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "tr", "blockquote", "pre"}

_MAIN = {"article", "main"}
_ROOT = {"html", "body"}

_DROPPED = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}

#: Running text in the narrow sense, which no class name can remove from an article.
_PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"}

_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[^\W\d_]+")

_COMMENTS = set("comment comments disqus reply replies".split())

#: Parts of class names, ids and roles that mark what is not main text.
_MARKS = _COMMENTS | set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "notice notices sidebar menu nav navbar navigation breadcrumb breadcrumbs footer share sharing social newsletter "
    "subscribe signup related popup modal complementary contentinfo".split())

#: Parts that say only where or in what shape it stands.
_SHAPES = set(
    "area articles bar block body bottom box btn button buttons card container content form global group header icon "
    "icons inner item items left link links list main new node outer page panel post posts primary region right row "
    "secondary section site slot stories text thread title top unit user widget wrap wrapper x".split())


@lru_cache(4096)
def _marks(names: str, marks: frozenset[str]) -> bool:
    """Whether one of the names consists of ``marks`` and words for shape only, such as cookie-notice or top_menu."""
    for name in names.split():
        parts = {part.lower() for part in _NAME_PART.findall(name)}
        if parts & marks and parts <= _MARKS | _SHAPES:
            return True
    return False


def _is_marked(attributes: str, marks: frozenset[str]) -> bool:
    return any(match[1].lower() in {"class", "id", "role"} and _marks(match[2] or match[3] or match[4] or "", marks)
               for match in _ATTRIBUTE.finditer(attributes))


_ANY_MARK, _COMMENT_MARK = frozenset(_MARKS), frozenset(_COMMENTS)


class _Element:
    __slots__ = ("tag", "start", "end", "dropped", "main", "prose", "parent")

    def __init__(self, tag: str, start: int, attributes: str, parent: _Element | None):
        self.tag, self.start, self.end, self.parent = tag, start, None, parent
        self.main = tag in _MAIN or bool(parent and parent.main)
        self.prose = tag in _PROSE or tag in _INLINE and bool(parent and parent.prose)
        judged = "=" in attributes and tag != "main" and tag not in _ROOT and not (self.main and self.prose)
        # An article may be a reader's comment on another, but is no advert or menu.
        self.dropped = tag in _DROPPED or tag in _RAW or judged and _is_marked(
            attributes, _COMMENT_MARK if tag == "article" else _ANY_MARK)


def _read(page: str) -> tuple[list[_Element], list[tuple[_Element | None, int, int, bool]]]:
    """The elements of a page, and its stretches of text: owner, start, end, and whether a block ends before it."""
    elements, texts, current, at, broken = [], [], None, 0, True

    def close(element: _Element, where: int) -> _Element | None:
        nonlocal current
        while current is not element:
            current.end = where
            current = current.parent
        element.end = where
        return element.parent

    position = 0
    while match := _TOKEN.search(page, position):
        if match.start() > at:
            texts.append((current, at, match.start(), broken))
            broken = False
        at = position = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag == "br":
            texts.append((current, -1, -1, False))
        broken = broken or tag not in _INLINE
        if match[1]:
            opened = current
            while opened and opened.tag != tag:
                opened = opened.parent
            if opened:
                current = close(opened, match.end())
            continue
        if tag not in _INLINE:
            # A new block ends an open paragraph; list items and the like end their predecessor.
            opened = current
            while opened and opened.tag in _INLINE:
                opened = opened.parent
            if opened and (opened.tag == "p" or opened.tag == tag and tag in {"li", "dt", "dd", "tr", "td", "th"}):
                current = close(opened, match.start())
        if tag in _VOID or match[3].endswith("/") and tag in _RAW:
            continue
        current = _Element(tag, match.start(), match[3], current)
        elements.append(current)
        if tag in _RAW:
            closing = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = position = closing.end() if closing else len(page)
            current = close(current, at)
    if at < len(page):
        texts.append((current, at, len(page), broken))
    while current:
        current = close(current, len(page))
    return elements, texts


def _subtree(page: str, element: _Element) -> int:
    source = page[element.start:element.end].encode()
    return int.from_bytes(hashlib.blake2b(source, digest_size=8).digest(), "little", signed=True)


def _blocks(page: str, elements: list[_Element], texts: list, templates: set[int]) -> str:
    """The text left of a page, one line per block."""
    for element in elements:
        element.dropped = element.dropped or bool(element.parent and element.parent.dropped) or bool(
            templates and _may_be_template(element) and _subtree(page, element) in templates)
    only_main = any(e.tag in _MAIN and not e.dropped for e in elements)
    blocks, line = [], []
    for owner, start, end, broken in texts:
        if broken and line:
            blocks.append("".join(line))
            line = []
        if owner is None and only_main or owner and (owner.dropped or only_main and not owner.main):
            continue
        line.append(" " if start < 0 else page[start:end])
    blocks.append("".join(line))
    tidy = (" ".join(unescape(block).split()) for block in blocks)
    return "\n".join(block for block in tidy if block)


def _may_be_template(element: _Element) -> bool:
    return not (element.main or element.tag in _INLINE or element.tag in _FLOW or element.tag in _ROOT)


def _host(url: str):
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))


def site_templates(pages: DataFrame) -> DataFrame:
    """Per page the subtrees (hashes) that recur across its site."""
    def compute(part: pa.RecordBatch) -> list:
        subtrees, contexts = [], []
        for page in part.column("__text").to_pylist():
            page = page or ""
            elements, texts = _read(page)
            # Parts dropped for their tag or class need no count; nor does what lies inside them.
            for element in elements:
                element.dropped = element.dropped or bool(element.parent and element.parent.dropped)
            subtrees.append([_PAGE, *{_subtree(page, e) for e in elements if _may_be_template(e)
                                      and not (e.parent and e.parent.dropped)}])
            text = _blocks(page, elements, texts, set())
            contexts.append(int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little",
                                           signed=True))
        version = [0 if x is None else int.from_bytes(
            hashlib.blake2b(x.encode(), digest_size=8).digest(), "little", signed=True)
            for x in part.column("__text").to_pylist()]
        return [version, contexts, pa.array(subtrees, pa.list_(pa.int64()))]

    fields = [StructField("version", LongType()), StructField("context", LongType()),
              StructField("subtrees", ArrayType(LongType()))]
    found = (derive(pages.withColumn("host", _host("url")), "html", ["page_id", "host"], fields, compute)
             .select("page_id", "host", "version", "context", F.explode("subtrees").alias("subtree")))
    recurring = (found.select("host", "subtree", "context").distinct().groupBy("host", "subtree")
                 .agg(F.count("*").alias("pages")).where(F.col("pages") >= TEMPLATE_PAGES)
                 .withColumn("all_pages", F.max(F.when(F.col("subtree") == _PAGE, F.col("pages"))).over(
                     Window.partitionBy("host")))
                 .where((F.col("subtree") != _PAGE) & (F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages"))))
    return (found.where(F.col("subtree") != _PAGE).join(recurring, ["host", "subtree"]).groupBy("page_id", "host", "version")
            .agg(F.collect_set("subtree").alias("__templates")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with the main text of each in place of html."""
    packed = pack(pages.drop("text").withColumn("__host", _host("url")), "html")
    templates = site_templates(pages).select(
        F.col("page_id").alias("__page"), F.col("host").alias("__site"), F.col("version").alias("__page_version"),
        "__templates")
    joined = packed.join(templates, (F.col("page_id") == F.col("__page")) & (F.col("__host") == F.col("__site"))
                         & (F.col("__version") == F.col("__page_version")), "left")
    kept = [c for c in packed.columns if not c.startswith("__")]
    schema = StructType([packed.schema[c] for c in kept] + [StructField("text", StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in packed_slices(batches):
            texts = []
            for value, found in zip(batch.column("__packed").to_pylist(), batch.column("__templates").to_pylist()):
                page = "" if value is None else release(value).decode()
                texts.append(_blocks(page, *_read(page), set(found or ())))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())],
                                             [*kept, "text"])

    return joined.select(*kept, "__packed", "__templates").mapInArrow(read, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of ``folder``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
