"""Main text of web pages, without what a site puts around its articles.

Markup says much: menus, footers, forms and the like are left out by their
elements and class names, and an article is preferred to what surrounds it.
For the rest, the pages of a host are merged into a style tree. A node of the
tree (a path of elements and classes) matters if what stands below it varies
between pages, in its texts or in their order, or if a node below it matters. Branches without importance are dropped whole: a menu of many entries
goes if it is the same on nearly all pages, whatever its elements are called.
Copies of a page count once, so a host full of copies keeps its articles.
"""

from __future__ import annotations

import html as entities
import re
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songmood.operators.common import broadcast_if_small

#: The node above all others.
ROOT = 0
MIN_PAGES = 10
MIN_IMPORTANCE = 0.1

#: Elements whose content is never part of an article.
LEFT_OUT = frozenset("""head title nav footer aside form script style noscript template iframe object embed
    svg canvas math button select textarea datalist dialog menu audio video map""".split())
#: Elements with raw text, in which tags are not read.
RAW = "script|style|noscript|template|textarea|title|iframe|svg"
#: Elements that stand within a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter
    output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Parts of class names, ids and roles that mark what is not the article.
SURROUNDING = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner
    sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead contentinfo complementary cookie cookies
    consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login search share
    sharing social related recommended recommendations comment comments commentlist disqus reply replies respond widget
    toolbar pagination pager copyright skip hidden""".split())

_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>"""
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S | re.I)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Names that tell of the layout around an article, such as "has-sidebar".
_LAYOUT = re.compile(r"(?:has|with|without|no)[-_]", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.I)


class Block(NamedTuple):
    path: tuple[int, ...]  # the nodes of the style tree down to this block's own
    in_article: bool
    text: str
    wrapped: bool = False


class _Element(NamedTuple):
    tag: str
    left_out: bool
    in_article: bool
    style: int
    by_name: bool = False
    wrapped: bool = False


def _names(attrs: str) -> list[str]:
    return [name for _, value in _NAMES.findall(attrs) for name in value.strip("\"'").split()]


def _is_surrounding(tag: str, attrs: str, parent: _Element) -> bool:
    if tag in LEFT_OUT or tag == "header" and not parent.in_article:
        return True
    if not attrs or tag in ("html", "body", "main"):
        return False
    if tag == "article":  # "has-sidebar" tells of the layout, "comment" of the element
        return any(name.lower() in SURROUNDING for name in _names(attrs))
    return any(part.lower() in SURROUNDING for name in _names(attrs) if not _LAYOUT.match(name) for part in _WORD.findall(name)) or bool(_HIDDEN.search(attrs))


def blocks(page: str) -> list[Block]:
    """The visible blocks of text of a page, in order, with white space made single spaces."""
    found, line = [], []
    stack = [_Element("", False, False, ROOT)]

    def end_block() -> None:
        if line:
            if text := " ".join(entities.unescape("".join(line)).split()):
                found.append(Block(tuple(dict.fromkeys(e.style for e in stack)), stack[-1].in_article, text, stack[-1].wrapped))
            line.clear()

    at = 0
    for m in _TOKEN.finditer(page):
        if m.start() > at and not stack[-1].left_out:
            line.append(page[at:m.start()])
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag in ("br", "img", "wbr"):
            line.append(" " if tag == "br" else "")
            continue
        inline = tag in INLINE
        if not inline:
            end_block()
        if m["close"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if not inline:
            # A new block ends an open paragraph, and with it whatever was left open inside.
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == "p":
                    del stack[depth:]
                elif stack[depth].tag not in INLINE:
                    break
        if tag in VOID or m["attrs"].endswith("/") and tag not in ("p", "div"):
            continue
        above = stack[-1]
        attrs = m["attrs"]
        style = above.style if inline else xxhash.xxh64_intdigest(f"{above.style}/{tag}.{'.'.join(_names(attrs)) if attrs else ''}") >> 1
        article = tag in ("article", "main")
        surrounding = _is_surrounding(tag, attrs, above)
        # A name alone doesn't settle that an article inside is left out, see main_blocks.
        freed = article and above.by_name and not above.in_article and not surrounding
        left_out = surrounding or above.left_out and not freed
        by_name = left_out and tag not in LEFT_OUT and tag != "header" and (above.by_name or not above.left_out)
        stack.append(_Element(tag, left_out, above.in_article or article, style, by_name, above.wrapped or freed))
    if not stack[-1].left_out:
        line.append(page[at:])
    end_block()
    return found


def important_blocks(found: list[Block], dull: frozenset[int], lively: frozenset[int]) -> list[Block]:
    """Blocks outside of branches that begin with a ``dull`` node and hold no ``lively`` one."""
    holding = {node for b in found for k, last in enumerate(b.path) if last in lively for node in b.path[:k + 1]}
    return [b for b in found if not any(node in dull and node not in holding for node in b.path)]


def main_blocks(page: str, dull: frozenset[int] = frozenset(), lively: frozenset[int] = frozenset()) -> list[Block]:
    """The blocks of a page's article, or of its whole body if it marks no article.

    An article within an element named like a menu or sidebar counts only if no
    other is marked and it is longer than the rest: it may be a mere teaser.
    """
    found = important_blocks(blocks(page), dull, lively)
    kept, wrapped = [b for b in found if not b.wrapped], [b for b in found if b.wrapped]
    return [b for b in kept if b.in_article] or max(kept, wrapped, key=lambda part: sum(len(b.text) for b in part))


def branch_contents(found: list[Block]) -> dict[int, int]:
    """For each node of a page a hash of the texts below it, in order. Names that
    differ by page, such as a number for the current entry, don't count."""
    contents: dict[int, xxhash.xxh64] = {}
    for b in found:
        text = f"{b.text}\n".encode()
        for node in b.path:
            contents.setdefault(node, xxhash.xxh64()).update(text)
    return {node: h.intdigest() >> 1 for node, h in contents.items()}


def judged_nodes(pages: DataFrame, min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """(host, dull, lively): the nodes of each host's style tree whose own content
    hardly varies, and the others.

    A node's variation is the entropy of its contents over the different pages
    that have it, relative to contents that all differ. Nodes on fewer than
    ``min_pages`` different pages are not judged; they go or stay with the branch that they are in.
    """

    @F.arrow_udf("array<struct<node:long,content:long,page:long>>")
    def nodes(htmls: pa.Array) -> pa.Array:
        rows = []
        for page in htmls:
            contents = branch_contents(main_blocks(page.as_py() or ""))
            whole = contents.get(ROOT)
            rows.append([{"node": node, "content": c, "page": whole} for node, c in contents.items() if node != ROOT])
        return pa.array(rows, pa.list_(pa.struct([("node", pa.int64()), ("content", pa.int64()), ("page", pa.int64())])))

    seen = pages.select("host", F.explode(nodes("html")).alias("n")).select("host", "n.*").distinct()
    contents = seen.groupBy("host", "node", "content").agg(F.count("*").alias("c"))
    total = F.sum("c")
    entropy = 1 - F.sum(F.col("c") * F.log("c")) / (total * F.log(total))
    judged = contents.groupBy("host", "node").agg(total.alias("pages"), entropy.alias("varies")).filter(F.col("pages") >= min_pages)
    low = F.col("varies") < min_importance
    return judged.groupBy("host").agg(F.collect_list(F.when(low, F.col("node"))).alias("dull"), F.collect_list(F.when(~low, F.col("node"))).alias("lively"))


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^.*?://([^/?#]*)", 1))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text`` of every page: its blocks joined by blank lines,
    empty if it has none or its html is null. Pages without a url share a host."""
    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    judged = broadcast_if_small(judged_nodes(hosted))

    @F.arrow_udf("string")
    def text(htmls: pa.Array, dull: pa.Array, lively: pa.Array) -> pa.Array:
        return pa.array(["\n\n".join(b.text for b in main_blocks(page.as_py() or "", *(frozenset(x.as_py() or ()) for x in nodes)))
                         for page, *nodes in zip(htmls, dull, lively)], pa.string())

    return hosted.join(judged, "host", "left").select("page_id", "url", text("html", "dull", "lively").alias("text"))
