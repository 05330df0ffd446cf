"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is read as a row of text blocks. A classifier gives each block a cost for
being called content and one for being called boilerplate, from the elements it
is in, their class and id words, its length and how much of it is links. Neighbouring blocks, and
blocks of the same element, pay for being labelled differently. The labelling with the
lowest total cost is the minimum cut of the graph whose terminal capacities are
the costs, and is found with augmenting paths. On long pages, blocks with at most two
open neighbours are first replaced by an edge between these, which leaves the cut as it is.

Class and id words only lean a block towards boilerplate, since layouts are named
after their parts too ("has-sidebar"): a long text without links outweighs one such
element around it, and an article or main element sets the cost anew.

Nulls and odd rows: a null or empty page has an empty text. Unclosed elements end
with the one around them. Repeated rows are each returned; other columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict, deque

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.sources.tables import read_table

BOILERPLATE = 12.0  # cost of a block as content in an element that is never content
NAMED = 4.0         # the same for each element around it with a boilerplate word as its class or id
SMOOTHNESS = 1.0    # between neighbouring blocks, and again between blocks of one element
FLOW_BLOCKS = 60    # the flow is computed over at most so many open blocks, where the page's elements are nested

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|head|textarea|select|iframe)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
_BOILERPLATE_ELEMENTS = frozenset("nav footer aside form button dialog menu".split())
_CONTENT_ELEMENTS = frozenset("article main".split())
_NEVER_AROUND_CONTENT = _BOILERPLATE_ELEMENTS - {"form"}    # some sites put the whole page in a form
_REPLY_NAMES = frozenset("comment comments disqus replies".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "login masthead menu modal nav navbar navigation newsletter notice popup promo promoted related replies share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split())


def page_blocks(page: str) -> list[tuple[str, int, float]]:
    """Each block's text, the element that it lies in, and its cost as content minus that as boilerplate."""
    page = re.sub(r"\A.*?<body\b", "<body", page, count=1, flags=re.IGNORECASE | re.DOTALL) if "<body" in page.lower() else page
    blocks, parts, linked, in_link = [], [], 0, 0
    stack: list[tuple[str, float, int]] = [("", 0.0, 0)]    # element, lean towards boilerplate, number
    opened = 0

    def end_block():
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            around = stack[-1][1]
            lean = around + 3.0 * min(1.0, linked / len(text)) - min(2.0, len(text) / 100)
            if 0 < around < BOILERPLATE:
                lean -= min(NAMED, max(0, len(text) - linked) / 100)
            blocks.append((text, stack[-1][2], lean))
        linked = 0

    at = 0
    for match in [*_MARKUP.finditer(page), None]:
        text = page[at:match.start() if match else len(page)]
        if text:
            parts.append(text)
            linked += len(text) if in_link else 0
        if match is None:
            break
        at = match.end()
        name = (match[3] or "").lower()
        if not name:
            if match[1]:
                end_block()
            continue
        if name == "a":
            in_link = 0 if match[2] else 1
        if name == "br":
            parts.append(" ")
        if name in _INLINE or name == "br":
            continue
        end_block()
        if match[2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            if depth:
                del stack[depth:]
        elif name not in _VOID:
            if name in _CLOSED_BY_NEXT and stack[-1][0] == name:
                stack.pop()
            around, opened = stack[-1][1], opened + 1
            named = {word for value in _NAMES.findall(match[4]) for word in _WORD.findall(value.lower())}
            lean = around
            if name in _BOILERPLATE_ELEMENTS or name == "header" and around >= 0:
                lean = BOILERPLATE
            elif name in _CONTENT_ELEMENTS:
                # Replies are often articles too, in an element named after them.
                if not (around > 0 and named & _REPLY_NAMES or any(element in _NEVER_AROUND_CONTENT for element, _, _ in stack)):
                    lean = -8.0
            elif named & _BOILERPLATE_NAMES and name not in ("body", "html") and around < BOILERPLATE:
                lean = min(max(around, 0.0) + NAMED, BOILERPLATE - 1)
            # Paragraph-like elements belong to the element around them.
            number = stack[-1][2] if name in _CLOSED_BY_NEXT or re.fullmatch("h[1-6]", name) else opened
            stack.append((name, lean, number))
    end_block()
    return blocks


def minimum_cut(leans: list[float], edges: dict[int, dict[int, float]]) -> list[bool]:
    """Which nodes are on the content side: node ``k`` costs ``leans[k]`` more there, cut edges their capacity."""
    source, sink = len(leans), len(leans) + 1
    room: dict[int, dict[int, float]] = defaultdict(dict)
    for a, near in edges.items():
        room[a].update(near)
    for k, lean in enumerate(leans):
        if lean < 0:
            room[source][k], room[k][source] = -lean, 0.0
        elif lean > 0:
            room[k][sink], room[sink][k] = lean, 0.0
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            a = queue.popleft()
            for b, free in room[a].items():
                if free > 1e-9 and b not in came:
                    came[b] = a
                    queue.append(b)
        if sink not in came:
            return [k in came for k in range(len(leans))]
        path, b = [], sink
        while b != source:
            path.append((came[b], b))
            b = came[b]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] = room[b].get(a, 0.0) + flow


def contract_chains(leans: list[float], edges: dict[int, dict[int, float]], nodes: set[int], limit: int) -> list[tuple[int, dict[int, float]]]:
    """Take nodes with at most two neighbours out of a graph until ``limit`` are left, and return them with their edges.

    Whatever its neighbours' labels, a node takes the cheaper one. That cost is the
    same as changed leans of the neighbours and an edge between them. Elements are nested, so
    the edges of a page never cross, and such a node is always left.
    """
    taken, queue = [], deque(sorted(nodes))
    while queue and len(nodes) > limit:
        k = queue.popleft()
        if k not in nodes or len(edges[k]) > 2:
            continue
        lean, near = leans[k], edges.pop(k)
        nodes.discard(k)
        taken.append((k, near))
        (a, to_a), (b, to_b) = [*near.items(), (None, 0.0), (None, 0.0)][:2]
        both, neither = min(lean, to_a + to_b), min(lean + to_a + to_b, 0.0)
        only_a, only_b = min(lean + to_b, to_a), min(lean + to_a, to_b)
        link = max(0.0, (only_a + only_b - both - neither) / 2)
        for end, other, alone in ((a, b, only_a), (b, a, only_b)):
            if end is not None:
                del edges[end][k]
                leans[end] += alone - neither - link
                if other is not None and link:
                    edges[end][other] = edges[end].get(other, 0.0) + link
                queue.append(end)
    return taken


def label_blocks(blocks: list[tuple[str, int, float]], smoothness: float = SMOOTHNESS, flow_blocks: int = FLOW_BLOCKS) -> list[bool]:
    """Whether each block is content, at the lowest total cost."""
    edges: dict[int, dict[int, float]] = defaultdict(dict)
    last_of: dict[int, int] = {}
    for k, (_, element, _) in enumerate(blocks):
        for near in ({k - 1} if k else set()) | ({last_of[element]} if element in last_of else set()):
            weight = smoothness * ((near == k - 1) + (last_of.get(element) == near))
            edges[k][near] = edges[near][k] = weight
        last_of[element] = k
    # A block whose own costs outweigh all its edges keeps its label in every minimum cut; only the rest needs the flow.
    leans, open_nodes, fixed = [lean for _, _, lean in blocks], set(range(len(blocks))), {}
    queue = deque(open_nodes)
    while queue:
        k = queue.popleft()
        if k in open_nodes and abs(leans[k]) > sum(w for near, w in edges[k].items() if near in open_nodes):
            fixed[k] = leans[k] < 0
            open_nodes.discard(k)
            for near, weight in edges[k].items():
                if near in open_nodes:
                    leans[near] += -weight if fixed[k] else weight
                    queue.append(near)
    among = {k: {near: w for near, w in edges[k].items() if near in open_nodes} for k in open_nodes}
    taken = contract_chains(leans, among, open_nodes, flow_blocks)
    number = {k: i for i, k in enumerate(sorted(open_nodes))}
    cut = minimum_cut([leans[k] for k in number], {number[k]: {number[n]: w for n, w in among[k].items()} for k in number}) if number else []
    labels = fixed | {k: cut[i] for k, i in number.items()}
    for k, near in reversed(taken):
        labels[k] = leans[k] + sum(-w if labels[n] else w for n, w in near.items()) < -1e-9
    return [labels[k] for k in range(len(blocks))]


def extract_text(page: str | None) -> str:
    """The content blocks of a page in order, joined by one space."""
    blocks = page_blocks(page or "")
    return " ".join(text for (text, _, _), content in zip(blocks, label_blocks(blocks), strict=True) if content)


def main_text(page: Column) -> Column:
    """The main text of an HTML column."""
    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([extract_text(page) for page in pages], dtype=object)
    return extracted(page)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table, and its length in characters."""
    texts = read_table(spark, data_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
