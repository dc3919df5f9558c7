"""Main text of web pages by wrappers learned from pages of the same host.

A page becomes a small tree of its block elements, like neighbours merged into one node. Each
layout of a host is aligned with the host's most frequent layout by simple tree matching, so
that nodes of different pages can be compared. What stands in the same node of nearly all pages
is template; slots that vary are content. Menus, adverts and the like vary between pages too,
so elements that say what they are, by name, role or class, are left out beforehand.
"""

from __future__ import annotations

import re
from collections.abc import Generator, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.url_filters import url_host
from ticketlens.session import materialize

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|<[/!?][^>]*(?:>|\Z)|<[a-zA-Z][^>]*(?:>|\Z)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
#: Class names that begin so tell what an element holds or lacks, not what it is.
_HOLDS = re.compile(r"(?:has|have|with|without|no)[-_]\S*")
_RAW = {name: re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I) for name in ("script", "style", "textarea", "title", "iframe", "noscript")}

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_LEFT_OUT = set("aside button dialog fieldset footer form head menu nav search select svg template object canvas audio video".split())
_HEADERS = {"header", "masthead", "topbar"}
_NAMES_LEFT_OUT = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist complementary "
    "contentinfo cookie cookies disqus footer menu menubar modal nav navbar navigation newsletter notice notices pagination popup "
    "promo promoted promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_MAIN = {"article", "main"}
#: Open elements that a new one of the same group ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: A text is template if it stands in the same node on this share of a host's distinct pages.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.8, 8


class _Node:
    def __init__(self, label: str):
        self.label = label
        self.children: list[_Node] = []

    def child(self, label: str) -> _Node:
        """The node for a new element; one like its neighbour shares its node."""
        if not self.children or self.children[-1].label != label:
            self.children.append(_Node(label))
        return self.children[-1]


#: Whether an element is left out: not at all, because of its names, or whatever it holds.
_KEPT, _BY_NAME, _WHOLLY = range(3)


def _left_out(tag: str, attributes: str, in_main: bool, by_class: bool) -> int:
    if tag in _LEFT_OUT or (tag == "header" and not in_main):
        return _WHOLLY
    if not by_class or not attributes or tag in ("html", "body", "main", "article"):
        return _KEPT
    out = _KEPT
    for match in _ATTRIBUTE.finditer(attributes):
        name = match[1].lower()
        if name == "hidden":
            return _WHOLLY
        if name in ("class", "id", "role"):
            value = _HOLDS.sub(" ", (match[2] or match[3] or match[4] or "").lower())
            words = set(re.split(r"[^a-z]+", value))
            if words & _NAMES_LEFT_OUT or (words & _HEADERS and not in_main):
                out = _BY_NAME
    return out


def read_blocks(html: str, by_class: bool = True) -> tuple[_Node, list[tuple[_Node, str]]]:
    """The page's tree and its blocks of text in page order, each with its node.

    An article in an element that is left out by its names is read only if no other is found,
    since such an element may be a wrapper of the whole page or a list of other articles.
    """
    root = _Node("")
    # Each open element: tag, node, how it is left out, and its part: 0 outside of the main part,
    # 1 in an article within an element left out by its names, 2 in the main part.
    stack: list[tuple[str, _Node, int, int]] = [("", root, _KEPT, 0)]
    blocks: list[tuple[_Node, str, int]] = []
    parts: list[str] = []

    def flush() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append((stack[-1][1], text, stack[-1][3]))
            parts.clear()

    at = 0
    while True:
        match = _TAG.search(html, at)
        if not stack[-1][2]:
            parts.append(html[at : match.start()] if match else html[at:])
        if not match:
            break
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag in _BLOCKS:
            flush()
        if match[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        if tag in _RAW:
            end = _RAW[tag].search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in _VOID:
            if tag == "br" and not stack[-1][2]:
                parts.append(" ")
            continue
        ends = _ENDS.get(tag) or ({"p"} if tag in _BLOCKS else set())
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in ends:
                del stack[depth:]
                break
            if stack[depth][0] in _BLOCKS:
                break
        _, node, out, part = stack[-1]
        if tag in _MAIN and not part and out != _WHOLLY:
            part = 1 if out and tag == "article" else 2
            out = _KEPT
        out = max(out, _left_out(tag, match[3], part > 0, by_class))
        if tag in _BLOCKS and not out:
            node = node.child(tag)
        if not match[0].endswith("/>") or tag in _BLOCKS:
            stack.append((tag, node, out, part))
    flush()
    best = max((part for _, _, part in blocks), default=0)
    found = [(node, text) for node, text, part in blocks if part == best]
    return (root, found) if found or not by_class else read_blocks(html, by_class=False)


def layout(root: _Node) -> tuple[str, dict[int, int]]:
    """The tree written as text, and the number of each node in it."""
    out, numbers = [], {}
    todo: list[_Node | str] = [root]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            out.append(node)
            continue
        numbers[id(node)] = len(numbers)
        out.append(f"<{node.label}")
        todo.append(">")
        todo.extend(reversed(node.children))
    return "".join(out), numbers


class _Part(NamedTuple):
    """A node of a layout with all below it; parts of equal shape have the same layout."""

    label: str
    number: int
    children: list[_Part]
    shape: int
    size: int


def _tree(text: str, shapes: dict[tuple, int]) -> _Part:
    """Read a layout. Nodes are numbered from the top, each before those below it."""
    top: list[_Part] = []
    open_nodes: list[tuple[str, int, list[_Part]]] = [("", -1, top)]
    count = 0
    for label in re.findall(r"<[^<>]*|>", text):
        if label != ">":
            open_nodes.append((label[1:], count, []))
            count += 1
            continue
        name, number, children = open_nodes.pop()
        shape = shapes.setdefault((name, *[c.shape for c in children]), len(shapes))
        open_nodes[-1][2].append(_Part(name, number, children, shape, 1 + sum(c.size for c in children)))
    return top[0]


def _equal_ends(a: list[_Part], b: list[_Part]) -> tuple[int, int]:
    """How many parts two lists have in common at their start, and then at their end."""
    shorter = min(len(a), len(b))
    start = next((i for i in range(shorter) if a[i].shape != b[i].shape), shorter)
    end = next((i for i in range(shorter - start) if a[-1 - i].shape != b[-1 - i].shape), shorter - start)
    return start, end


def _match(a: _Part, b: _Part) -> Generator[tuple[_Part, _Part], tuple[int, tuple], tuple[int, tuple]]:
    """Match two parts of one label: the number of matched nodes, and which they are.

    Yields pairs of children whose match it needs and is sent that, so deep pages need no
    recursion. Equal parts match whole, and so do equal children at both ends of the two lists.
    """
    if a.shape == b.shape:
        return a.size, ((a.number, b.number, a.size), None)
    start, end = _equal_ends(a.children, b.children)
    size, chain = 1, None
    ends = [*range(start), *range(-end, 0)]
    for i in ends:
        x, y = a.children[i], b.children[i]
        size, chain = size + x.size, (chain, ((x.number, y.number, x.size), None))
    left, right = a.children[start : len(a.children) - end], b.children[start : len(b.children) - end]
    above = [(0, chain)] * (len(right) + 1)
    for x in left:
        row = [(0, chain)]
        for j, y in enumerate(right, 1):
            best = max(above[j], row[-1], key=lambda cell: cell[0])
            if x.label == y.label:
                more, nodes = (yield x, y) if x.children and y.children else (1, ((x.number, y.number, 1), None))
                if above[j - 1][0] + more > best[0]:
                    best = (above[j - 1][0] + more, (above[j - 1][1], nodes))
            row.append(best)
        above = row
    return size + above[-1][0], ((a.number, b.number, 1), above[-1][1])


@lru_cache(maxsize=4096)
def align(page: str, reference: str) -> dict[int, int]:
    """Simple tree matching: the largest order-keeping match of like nodes below like parents."""
    shapes: dict[tuple, int] = {}
    top = _tree(page, shapes), _tree(reference, shapes)
    if top[0].label != top[1].label:
        return {}
    running, result = [_match(*top)], None
    while running:
        try:
            running.append(_match(*running[-1].send(result)))
            result = None
        except StopIteration as done:
            running.pop()
            result = done.value
    found, todo = {}, [result[1]]
    while todo:
        (first, other, size), chain = todo.pop()
        found.update(zip(range(first, first + size), range(other, other + size), strict=True))
        while chain:
            chain, nodes = chain
            todo.append(nodes)
    return found


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) >> 1


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's layout, and its different blocks as node numbers and hashes of their texts."""
    for batch in batches:
        for begin in range(0, batch.num_rows, 256):
            part = batch.slice(begin, 256)
            layouts, nodes, hashes = [], [], []
            for html in part.column(1).to_pylist():
                root, blocks = read_blocks(html or "")
                text, numbers = layout(root)
                found = sorted({(numbers[id(node)], _hash(text)) for node, text in blocks})
                layouts.append(text)
                nodes.append([node for node, _ in found])
                hashes.append([text for _, text in found])
            columns = [part.column(0), pa.array(layouts), pa.array(nodes, pa.list_(pa.int32())), pa.array(hashes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "layout", "nodes", "hashes"])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = []
        for page, reference in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            found = align(page, reference)
            slots.append([found.get(i, -1) for i in range(page.count("<"))])
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(slots, pa.list_(pa.int32()))], names=["host", "layout", "slots"])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 256):
            part = batch.slice(begin, 256)
            html, references, templates = (part.column(part.num_columns - k).to_pylist() for k in (3, 2, 1))
            texts = []
            for page, reference, template in zip(html, references, templates, strict=True):
                root, blocks = read_blocks(page or "")
                if template:
                    known = {(t["slot"], t["hash"]) for t in template}
                    text, numbers = layout(root)
                    slots = align(text, reference)
                    blocks = [b for b in blocks if (slots.get(numbers[id(b[0])], -1), _hash(b[1])) not in known]
                texts.append("\n".join(text for _, text in blocks))
            yield pa.RecordBatch.from_arrays([*part.columns[:-3], pa.array(texts, pa.string())], names=[*part.schema.names[:-3], "text"])


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """For each host with template texts: its ``reference`` layout and those texts' ``template`` slots.

    ``pages`` has the columns host and html; pages with the same content count once.
    """
    described = pages.mapInArrow(_described, "host string, layout string, nodes array<int>, hashes array<long>")
    described = materialize(described.dropDuplicates(), "layouts")
    layouts = described.groupBy("host", "layout").agg(F.count(F.lit(1)).alias("n"))
    hosts = layouts.groupBy("host").agg(
        F.max(F.struct("n", "layout"))["layout"].alias("reference"), F.sum("n").alias("pages")
    )
    hosts = materialize(hosts.where(F.col("pages") >= TEMPLATE_PAGES), "hosts")
    slots = layouts.join(hosts, "host").select("host", "layout", "reference")
    slots = materialize(slots.mapInArrow(_aligned, "host string, layout string, slots array<int>"), "slots")
    texts = described.join(slots, ["host", "layout"]).select(
        "host", F.explode(F.arrays_zip(F.transform("nodes", lambda n: F.get("slots", n)).alias("slot"), F.col("hashes").alias("hash"))).alias("t")
    )
    counts = texts.groupBy("host", "t").agg(F.count(F.lit(1)).alias("n")).where((F.col("n") >= TEMPLATE_SHARE * TEMPLATE_PAGES) & (F.col("t.slot") >= 0))
    constant = counts.join(hosts, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    return constant.groupBy("host").agg(F.first("reference").alias("reference"), F.collect_list("t").alias("template"))


def extract_page_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Replace the html column by ``text``, the main text with one line a block.

    Where a page has articles or a main part, the text is theirs; else all that isn't left out.
    Null and empty pages have an empty text. Pages without a host share one wrapper. Other
    columns stay, but one already named ``text`` is replaced.
    """
    host = url_host(F.col(f"`{url_column}`"))
    html = F.col(f"`{html_column}`")
    wrappers = learn_wrappers(pages.select(host.alias("host"), html.alias("html")))
    wrappers = materialize(wrappers, "wrappers").withColumnRenamed("host", "__host")
    others = [F.col(f"`{c}`") for c in pages.columns if c not in (html_column, "text")]
    joined = pages.join(wrappers, host == F.col("__host"), "left")
    rows = joined.select(*others, html.alias("__html"), F.col("reference").alias("__reference"), F.col("template").alias("__template"))
    schema = rows.drop("__html", "__reference", "__template").schema.add("text", "string")
    return rows.mapInArrow(_extracted, schema)
