"""Visible text of HTML pages, laid out as a reader sees it.

A small tree builder supplies the tags that HTML lets authors leave out, drops what is never
shown, and renders the rest: blocks on lines of their own, paragraphs and headings apart, list
items with bullets or numbers, and table cells in aligned columns.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, declarations, tags, text. A quote counts only after "=" and if another one ends it. What the page's end cuts off is no text.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|\Z)|[^<]++|<""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/=>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")
_MAY_HIDE = re.compile("hidden|none", re.I)

# Elements by how they behave.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe".split())
HIDDEN = frozenset("head script style title noscript template iframe textarea select object defs desc metadata symbol".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCK = SPACED | frozenset("html body div section article main header footer nav aside address form fieldset li dt dd tr caption thead tbody tfoot hr figcaption text".split())
HEAD = frozenset("head html title meta link base style script noscript template".split())  # tags that leave an open head open
SECTIONS = frozenset("thead tbody tfoot tr".split())
CELLS = frozenset({"td", "th"})
IN_TABLE = SECTIONS | frozenset("caption colgroup col td th".split())  # tags that may stand in a table outside its cells
BLANKS = " \t\n\r\f"
NESTED_TABLES = 20  # deeper ones are laid out as plain blocks
WIDEST_COLUMN = 200  # longer cells don't push the next column out
# An opening tag closes these open elements, up to the nearest element of the second set.
IMPLIED_END = {
    "li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"),
    "th": ("td th", "tr table"), "thead": ("thead tbody tfoot tr td th", "table"), "tbody": ("thead tbody tfoot tr td th", "table"),
    "tfoot": ("thead tbody tfoot tr td th", "table"), "option": ("option", "select"),
    "caption": ("thead tbody tfoot tr td th caption", "table"), "table": ("table p", "td th caption button"), "body": ("head", "html"),
}
IMPLIED_END = {tag: (frozenset(ends.split()), frozenset(within.split())) for tag, (ends, within) in IMPLIED_END.items()}


@dataclass
class Node:
    tag: str
    hidden: bool = False
    number: int | None = None  # that a list or an item states
    children: list = field(default_factory=list)  # of Node and str


def _element(tag: str, attributes: str) -> Node:
    """An element isn't shown if its tag never is, if it has the attribute hidden, or if its style says so."""
    node = Node(tag, tag in HIDDEN)
    if tag not in ("ol", "li") and not _MAY_HIDE.search(attributes):
        return node
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), html.unescape("".join(values)).strip().lower()
        if name == "hidden":
            node.hidden = True
        elif name == "style":
            rules = (rule.partition(":") for rule in value.split(";"))
            style = {rule.strip(): what.replace("!important", "").strip() for rule, _, what in rules}
            node.hidden |= style.get("display") == "none" or style.get("visibility") == "hidden"
        elif (tag, name) in (("ol", "start"), ("li", "value")) and re.fullmatch("-?[0-9]{1,9}", value):
            node.number = int(value)
    return node


class OpenElements(list):
    """The open elements from the root inwards, and at which depths each tag is open."""

    def __init__(self, root: Node):
        super().__init__([root])
        self.depths: dict[str, list[int]] = defaultdict(list)

    def push(self, node: Node) -> None:
        self.depths[node.tag].append(len(self))
        self.append(node)

    def close(self, depth: int) -> None:
        """Close the element at ``depth`` and all in it."""
        while len(self) > depth:
            self.depths[self.pop().tag].pop()

    def innermost(self, tags: frozenset[str]) -> int:
        """The depth of the innermost open element with one of the tags, or 0."""
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)

    def outermost(self, tags: frozenset[str], within: int) -> int:
        """The same for the outermost one inside the element at depth ``within``."""
        inside = (self.depths[tag][bisect_right(self.depths[tag], within):][:1] for tag in tags if self.depths.get(tag) and self.depths[tag][-1] > within)
        return min((depth for found in inside for depth in found), default=0)


def _add(stack: OpenElements, item: Node | str, in_table: bool) -> None:
    """Add to the innermost open element. What can't stand in a table outside its cells moves before the table."""
    depth = len(stack) - 1
    while stack[depth].tag in SECTIONS:
        depth -= 1
    if stack[depth].tag == "table" and not in_table:
        siblings = stack[depth - 1].children  # the open table is the last one
        siblings.insert(len(siblings) - 1, item)
    else:
        stack[-1].children.append(item)


def _open_row(stack: OpenElements, tag: str) -> None:
    """Before a part of a table: close what was moved out of the table, and supply the row of a cell without one."""
    depth = stack.innermost(CELLS | SECTIONS | {"table"})
    if depth and stack[depth].tag not in CELLS:
        stack.close(depth + 1)
        if tag in CELLS and stack[-1].tag != "tr":
            row = Node("tr")
            stack[-1].children.append(row)
            stack.push(row)


def parse(page: str) -> Node:
    """The element tree of a page; unknown closing tags are ignored and open elements closed at the end."""
    root = Node("html")
    stack, at = OpenElements(root), 0
    while at < len(page):
        token = _TOKEN.match(page, at)
        at = token.end()
        closing, tag = token[1], (token[2] or "").lower()
        if not tag:
            if not re.match(r"<[!?]", token[0]):
                text = html.unescape(token[0])
                if stack[-1].tag == "head" and text.strip(BLANKS):
                    stack.close(len(stack) - 1)
                _add(stack, text, not text.strip(BLANKS))
            continue
        if closing:
            if depth := stack.innermost(frozenset({tag})):
                stack.close(depth)
            continue
        if stack[-1].tag == "head":
            if tag in ("head", "html"):
                continue
            if tag not in HEAD:
                stack.close(len(stack) - 1)
        ends, within = IMPLIED_END.get(tag, (frozenset(), frozenset()))
        if not ends and tag in BLOCK:
            ends, within = frozenset({"p"}), frozenset({"table", "td", "th", "button"})
        if depth := stack.outermost(ends, stack.innermost(within)):
            stack.close(depth)
        if tag in IN_TABLE:
            _open_row(stack, tag)
        node = _element(tag, token[3])
        _add(stack, node, tag in IN_TABLE)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not token[3].endswith("/"):
            stack.push(node)
    return root


class Lines:
    """Text as it flows into lines, with the breaks, the space and the list marker that are owed to the next word."""

    def __init__(self):
        self.out: list[str] = []
        self.breaks, self.space = 1, False
        self.margin, self.marker = "", None

    def end_line(self, breaks: int) -> None:
        if self.marker is None:  # a marker waits for its text
            self.breaks = max(self.breaks, breaks)

    def start(self) -> None:
        if self.breaks or self.marker is not None:
            self.out.append("\n" * self.breaks if self.out else "")
            self.out.append(self.margin if self.marker is None else self.marker)
            self.breaks, self.space, self.marker = 0, False, None

    def add(self, text: str) -> None:
        """Text whose white space counts as single spaces."""
        words = " ".join(text.split())
        self.space |= text[:1].isspace()
        if words:
            self.start()
            self.out.append(f" {words}" if self.space else words)
            self.space = text[-1].isspace()

    def add_as_is(self, text: str) -> None:
        if text:
            self.start()
            self.out.append(text.replace("\n", f"\n{self.margin}"))

    def open_item(self, marker: str) -> None:
        self.end_line(1)
        self.marker = (self.margin if self.marker is None else self.marker) + marker
        self.margin += " " * len(marker)

    def close_item(self, marker: str) -> None:
        if self.marker is not None:
            self.start()
        self.margin = self.margin[: -len(marker)]
        self.end_line(1)

    def text(self) -> str:
        return "\n".join(line.rstrip() for line in "".join(self.out).split("\n")).strip("\n")


def _table(node: Node, depth: int) -> str:
    rows, loose, todo = [], [], [node]
    shown = lambda part: [c for c in part.children if isinstance(c, Node) and not c.hidden]
    while todo:
        part = todo.pop()
        if part.tag == "tr":
            rows.append([" ".join(render(c, depth + 1).split()) for c in shown(part) if c.tag in CELLS])
        elif part is node or part.tag in SECTIONS:
            todo.extend(c for c in reversed(shown(part)) if part is node or c.tag == "tr")
        else:
            loose.append(render(part, depth + 1))
    widths = [min(max(len(r[i]) for r in rows if i < len(r)), WIDEST_COLUMN) for i in range(max(map(len, rows), default=0))]
    lines = ["  ".join(cell.ljust(w) for cell, w in zip(row, widths)).rstrip() for row in rows]
    return "\n".join([*filter(None, loose), *lines]).strip("\n")


def render(root: Node, depth: int = 0) -> str:
    """The visible text of a tree. Works through a list of its own; only tables in tables go deeper."""
    lines, lists, as_is = Lines(), 0, 0
    todo: list = [root]
    while todo:
        item = todo.pop()
        if callable(item):
            item()
        elif isinstance(item, str):
            lines.add_as_is(item) if as_is else lines.add(item)
        elif isinstance(item, int):  # the end of a list, or of text that stands as it is
            lists, as_is = lists - (item == 1), as_is - (item == 2)
            if item == 2 and lines.out:
                lines.out[-1] = lines.out[-1].rstrip()
        elif item.hidden:
            continue
        elif item.tag == "br":
            lines.breaks = min(lines.breaks + 1, 2) if lines.marker is None else 0
        elif item.tag == "table" and item is not root and depth < NESTED_TABLES:
            lines.end_line(2)
            lines.add_as_is(_table(item, depth))
            lines.end_line(2)
        else:
            edge = 0 if item.tag not in BLOCK else 1 if item.tag not in SPACED or (lists and item.tag in ("ul", "ol")) else 2
            end = partial(lines.end_line, edge)
            end()
            inside: list = list(item.children)
            if item.tag in ("ul", "ol"):
                lists += 1
                inside = [*_numbered(item, lines), 1]
            elif item.tag == "pre":
                as_is += 1
                if inside and isinstance(inside[0], str):
                    inside[0] = inside[0].removeprefix("\n")
                inside.append(2)
            todo.append(end)
            todo.extend(reversed(inside))
    return lines.text()


def _numbered(of: Node, lines: Lines) -> Iterator:
    """A list's children, with the steps that begin and end each item."""
    number = 1 if of.number is None else of.number
    for child in of.children:
        if isinstance(child, Node) and child.tag == "li" and not child.hidden:
            number = number if child.number is None else child.number
            marker = f"{number}. " if of.tag == "ol" else "- "
            yield partial(lines.open_item, marker)
            yield from child.children
            yield partial(lines.close_item, marker)
            number += 1
        else:
            yield child


def visible_text(page: str | None) -> str:
    """What a reader sees of a page; null and empty pages give an empty text."""
    return render(parse(page)) if page else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (with a column html) with ``text`` in place of the html; every row is kept.
    A column text of the input is replaced."""
    names = [c for c in pages.columns if c.lower() not in ("html", "text")]
    rows = pages.select(*names, F.col("html").cast("string").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(p.as_py()) for p in batch.column(len(names))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], texts], names=[*names, "text"])

    return rows.mapInArrow(extract, rows.schema)
