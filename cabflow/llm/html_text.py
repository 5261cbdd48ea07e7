"""Main text of web pages by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. A classifier gives each block evidence for content or
boilerplate, from its containers, links and length; that is the capacity of its edge to one
of two terminals. Edges between neighbouring blocks, and between a block and the last one in
the same container, make it costly to part what stands together. The minimum cut labels
all blocks at once.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.common import read_table, text_or_empty

# A quote opens a value only after "="; elsewhere it is a character like others.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_VALUE_TO_END = re.compile(r"""=\s*[^\s"']+\Z""")
_LINK_TAG = re.compile(r"<(/?)a(?=[\s/>])", re.I)
_PARTS = re.compile(r"[a-z]+")
# "has-sidebar" and "ad-free" tell what stands beside or in a container, not what it is.
_BESIDE = re.compile(r"(?<![a-z])(?:(?:has|with|without|no)[-_]+[a-z]+|[a-z]+[-_]+free(?![a-z]))")

# Elements whose content is never text of the page.
UNREAD = {"script", "style", "title", "template", "noscript", "iframe", "object", "svg", "textarea", "select", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
BOILERPLATE_TAGS = {"nav", "footer", "header", "aside", "form", "menu", "button", "dialog"}
CONTENT_TAGS = {"article", "main"}
# Start tags that end an open paragraph, and those that end an open element of their own kind.
ENDS_PARAGRAPH = set(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr main menu nav ol p pre search section summary table ul".split()
)
ENDS_ITS_KIND = {"li", "tr", "td", "th", "dt", "dd", "option"}
# Words in a class, id or role that tell what a container holds.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer"
    " header login menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related replies"
    " share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
NAMING = {"class", "id", "role"}
CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story"}


# Capacities below this are left over from rounding.
ROUNDING = 1e-9


@dataclass
class Block:
    text: str
    container: int
    evidence: float


def _kind(tag: str, attributes: str) -> int:
    """1 for a content container, -1 for boilerplate, 0 if the element does not tell.

    An id counts before a class or role. In each, a name for content alone outweighs others.
    """
    if tag in BOILERPLATE_TAGS:
        return -1
    found = [] if tag in ("html", "body") else [own for own in _ATTRIBUTE.findall(attributes) if own[0].lower() in NAMING]
    found.sort(key=lambda own: own[0].lower() != "id")
    values = [[set(_PARTS.findall(name)) for name in _BESIDE.sub("", "".join(own[1:]).lower()).split()] for own in found]
    if any(name & {"comment", "comments"} for names in values for name in names):
        return -1
    if tag in CONTENT_TAGS:
        return 1
    for names in values:
        if any(name & CONTENT_NAMES and not name & BOILERPLATE_NAMES for name in names):
            return 1
        if any(name & BOILERPLATE_NAMES for name in names):
            return -1
    return 0


def _evidence(kind: int, words: int, linked: int) -> float:
    """Log-odds that a block is content.

    Without links and outside boilerplate they exceed the weight of all edges that a block
    can have, so such a block is content however short it is.
    """
    return 9.0 * kind + 2.5 + min(words / 20, 2.0) - 7.0 * linked / max(words, 1)


def _end_open(stack: list[tuple[str, int, int]], tag: str, through: set[str]) -> None:
    """End the innermost open ``tag`` if only elements of ``through`` are open inside it."""
    depth = len(stack) - 1
    while depth and stack[depth][0] != tag and stack[depth][0] in through:
        depth -= 1
    if depth and stack[depth][0] == tag:
        del stack[depth:]


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order. Unclosed elements end where their parent does."""
    blocks: list[Block] = []
    # Open elements: tag, what its nearest telling container is, number of the container.
    stack: list[tuple[str, int, int]] = [("", 0, 0)]
    pieces: list[str] = []
    linked = containers = position = 0
    # 2 in a link that has an end tag, 1 in one that has none and so ends with its block.
    link = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            _, kind, container = stack[-1]
            blocks.append(Block(text, container, _evidence(kind, text.count(" ") + 1, linked)))
        pieces.clear()
        linked = 0

    def read(piece: str) -> None:
        nonlocal linked
        if piece:
            piece = unescape(piece)
            pieces.append(piece)
            if link:
                linked += len(piece.split())

    while found := _TAG.search(html, position):
        read(html[position : found.start()])
        position = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if tag == "a":
                link = 0
            if tag not in INLINE:
                finish()
                link = link if link == 2 else 0
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            # An inline end tag does not close blocks around it.
            if depth and (tag not in INLINE or all(t in INLINE for t, _, _ in stack[depth:])):
                del stack[depth:]
            continue
        closed = found[3].endswith("/") and not _VALUE_TO_END.search(found[3])
        if tag in UNREAD:
            if closed and tag not in ("script", "style"):
                continue
            end = re.compile(f"</{tag}[^>]*(?:>|\\Z)", re.I).search(html, position)
            position = end.end() if end else len(html)
            continue
        if tag not in INLINE:
            finish()
            link = link if link == 2 else 0
            if tag in ENDS_PARAGRAPH:
                _end_open(stack, "p", INLINE)
            if tag in ENDS_ITS_KIND:
                _end_open(stack, tag, INLINE | {"p"})
        if tag == "a":
            following = _LINK_TAG.search(html, position)
            link = 2 if following and following[1] else 1
        if tag in VOID or closed:
            continue
        _, kind, container = stack[-1]
        own = _kind(tag, found[3])
        if tag not in INLINE and tag != "p":
            containers += 1
            container = containers
        stack.append((tag, own or kind, container))
    read(html[position:])
    finish()
    return blocks


def content_side(evidence: list[float], edges: list[tuple[int, int, float]]) -> set[int]:
    """Nodes on the content side of the minimum cut; the fewest, if several cuts cost the least.

    A node whose evidence outweighs all its edges is settled at once, and its edges become
    evidence for its neighbours. Only what is left then goes through the flow.
    """
    near: list[dict[int, float]] = [{} for _ in evidence]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    value, content = list(evidence), set()
    waiting, open_nodes = deque(range(len(value))), set(range(len(value)))
    while waiting:
        node = waiting.popleft()
        if node not in open_nodes or abs(value[node]) <= sum(near[node].values()) + ROUNDING:
            continue
        open_nodes.remove(node)
        if value[node] > 0:
            content.add(node)
        for other, weight in near[node].items():
            value[other] += weight if value[node] > 0 else -weight
            del near[other][node]
            waiting.append(other)
    return content | _cut({node: value[node] for node in open_nodes}, near)


def _cut(value: dict[int, float], near: list[dict[int, float]]) -> set[int]:
    """The content side among the nodes of ``value``, by blocking flows over shortest paths."""
    source, sink = -1, -2
    free = {node: dict(near[node]) for node in value} | {source: {}, sink: {}}
    for node, own in value.items():
        a, b = (source, node) if own > 0 else (node, sink)
        free[a][b], free[b][a] = abs(own), 0.0
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for other, room in free[node].items():
                if room > ROUNDING and other not in level:
                    level[other] = level[node] + 1
                    queue.append(other)
        if sink not in level:
            return set(level) - {source}
        untried = {node: list(free[node]) for node in level}
        path = [source]
        while path:
            node = path[-1]
            if node == sink:
                steps = list(zip(path, path[1:], strict=False))
                flow = min(free[a][b] for a, b in steps)
                for a, b in steps:
                    free[a][b] -= flow
                    free[b][a] += flow
                full = next(k for k, (a, b) in enumerate(steps) if free[a][b] <= ROUNDING)
                del path[full + 1 :]
                continue
            onward = untried[node]
            while onward and (free[node][onward[-1]] <= ROUNDING or level.get(onward[-1]) != level[node] + 1):
                onward.pop()
            if onward:
                path.append(onward[-1])
            else:
                path.pop()
                if path:
                    untried[path[-1]].pop()


def main_text(html: str) -> str:
    """The page's content blocks, joined by one space; empty if there are none."""
    blocks = page_blocks(html)
    edges = []
    last_in: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if k:
            edges.append((k - 1, k, 0.3))
        if (before := last_in.get(block.container)) is not None:
            edges.append((before, k, 0.7))
        last_in[block.container] = k
    content = content_side([block.evidence for block in blocks], edges)
    return " ".join(block.text for k, block in enumerate(blocks) if k in content)


def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", url_col: str = "url") -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` of every page; a NULL page has an empty text."""
    extract = F.pandas_udf(_main_texts, "string")
    texts = pages.select(id_col, url_col, extract(text_or_empty(html_col)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(read_table(spark, source_dir, "pages"))
