"""Visible text of HTML pages, laid out in lines much as a browser shows it."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|[^<]+|<", re.S)
# A tag with a quote that nothing closes ends at the next sign >.
BROKEN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
REST = re.compile(r".+", re.S)
ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S+)))?")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp".split())
UNSEEN = frozenset("head script style template noscript datalist title object iframe svg audio video canvas select".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure fieldset".split())
BLOCKS = PARAGRAPHS | frozenset("html body div section article aside nav header footer main address li dt dd tr caption form "
                                "figcaption details summary hr legend center thead tbody tfoot".split())
# All that can stand in a head; anything else ends it.
HEAD = frozenset("head html base basefont bgsound link meta noframes noscript script style template title".split())
GROUPS = frozenset("thead tbody tfoot".split())
# An opening tag ends these open elements, unless one of the others stands between them.
IMPLIED = {
    "li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
    "tr": ("tr td th caption", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
    "thead": ("thead tbody tfoot caption", "table"), "tbody": ("thead tbody tfoot caption", "table"),
    "tfoot": ("thead tbody tfoot caption", "table"), "body": ("head", "html"),
}
MAX_DEPTH = 150


class Node:
    __slots__ = ("children", "columns", "hidden", "rows", "tag")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.hidden, self.children = tag, tag in UNSEEN, []
        self.columns = self.rows = 1
        if attributes.strip():
            given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
            self.hidden |= "hidden" in given or bool(HIDDEN_STYLE.search(given.get("style", "")))
            self.columns, self.rows = _span(given.get("colspan")), _span(given.get("rowspan"))


def _span(value: str | None) -> int:
    """Columns or rows that a cell covers; what is no number from 1 to 1000 counts as the nearest one."""
    return min(1000, max(1, int(value[:9]))) if value and value.isascii() and value.isdigit() else 1


def parse(source: str) -> Node:
    """Tree of the page, with tags that authors may leave out put in.

    Elements nested deeper than ``MAX_DEPTH`` pass what they hold to the last one within it,
    unless they are hidden.
    """
    root = Node("html")
    stack, at, last, broken = [root], 0, source.rfind(">"), False
    opened: Counter[str] = Counter()

    def close(depth: int) -> None:
        opened.subtract(node.tag for node in stack[depth:])
        del stack[depth:]

    while at < len(source):
        if at > last and not source.startswith("<!--", at):
            # No tag ends after this place.
            end = source.find("<!--", at)
            match = REST.match(source, at, end if end > 0 else len(source))
        else:
            match = (broken and BROKEN_TAG.match(source, at)) or TOKEN.match(source, at)
            if match[0] == "<" and (tag := BROKEN_TAG.match(source, at)):
                match, broken = tag, True
        at = match.end()
        if match.re.groups == 0:
            while stack[-1].tag == "head" and match[0].strip():
                close(len(stack) - 1)
            stack[-1].children.append(html.unescape(match[0]))
            continue
        tag = (match[2] or "").lower()
        if not tag:
            if not match[0].startswith(("<!", "<?")):
                while stack[-1].tag == "head" and match[0].strip():
                    close(len(stack) - 1)
                stack[-1].children.append(html.unescape(match[0]))
            continue
        if match[1]:
            if opened[tag] > 0:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag))
            continue
        while stack[-1].tag == "head" and tag not in HEAD:
            close(len(stack) - 1)
        ends, until = IMPLIED.get(tag, ("", ""))
        if tag in BLOCKS and tag not in IMPLIED:
            ends, until = "p", "table td th li dd button"
        ends, until = ends.split(), until.split()
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in until or not any(opened[end] > 0 for end in ends):
                break
            if stack[depth].tag in ends:
                close(depth)
        if tag in ("td", "th") and (stack[-1].tag == "table" or stack[-1].tag in GROUPS):
            row = Node("tr")
            stack[-1].children.append(row)
            stack.append(row)
            opened["tr"] += 1
        node = Node(tag, match[3])
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(source, at)
            node.children.append(html.unescape(source[at:end.start() if end else len(source)]))
            at = end.end() if end else len(source)
        elif tag not in VOID and not match[3].endswith("/"):
            if len(stack) >= MAX_DEPTH:
                deep, node = node, Node(tag)
                node.children = deep.children if deep.hidden else stack[-1].children
            stack.append(node)
            opened[tag] += 1
    return root


class _Lines:
    """Text under construction; white space between words collapses, gaps between blocks do not add up."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line, self.gap = "", 0

    def write(self, text: str, keep: bool = False) -> None:
        if keep:
            first, *more = text.split("\n")
            self.line += first
            for line in more:
                self.end_line(force=True)
                self.line = line
            return
        words = " ".join(text.split())
        if text[:1].isspace() and self.line and not self.line.endswith(" "):
            self.line += " "
        self.line += words + (" " if words and text[-1:].isspace() else "")

    def end_line(self, gap: int = 0, force: bool = False) -> None:
        if self.line.strip() or force:
            if self.lines:
                self.lines.extend([""] * self.gap)
            self.lines.append(self.line.rstrip())
            self.gap = 0
        self.line, self.gap = "", max(self.gap, gap if self.lines else 0)


def _rows(table: Node) -> Iterator[Node]:
    for child in table.children:
        if isinstance(child, Node) and not child.hidden:
            if child.tag in GROUPS:
                yield from _rows(child)
            elif child.tag in ("tr", "caption"):
                yield child


def _stray(part: Node) -> Iterator[Node | str]:
    """Content of a table, row group or row that is in no cell or caption."""
    for child in part.children:
        if isinstance(child, Node) and (child.tag in GROUPS or child.tag == "tr"):
            if not child.hidden:
                yield from _stray(child)
        elif not isinstance(child, Node) or child.tag not in ("td", "th", "caption"):
            yield child


def _render_table(table: Node, out: _Lines) -> None:
    """Cells side by side, each column as wide as its widest cell; stray content comes first."""
    rows, stray = [], Node("div")
    stray.children = list(_stray(table))
    _render(stray, out)
    below: dict[int, int] = {}  # for each column, how many of the next rows a cell from above covers
    for row in _rows(table):
        out.end_line()
        if row.tag == "caption":
            _render(row, out)
            continue
        cells, column = [], 0
        for cell in row.children:
            if not isinstance(cell, Node) or cell.tag not in ("td", "th") or cell.hidden:
                continue
            while below.get(column, 0) > 0:
                column += 1
            cells.append((column, cell.columns, layout(cell).split("\n")))
            for _ in range(cell.columns):
                below[column] = cell.rows
                column += 1
        for column in below:
            below[column] -= 1
        if cells:
            rows.append(cells)
    widths = [0] * (1 + max((column for row in rows for column, _, _ in row), default=-1))
    # Cells of one column set the widths; where a wider cell needs more room, its last column grows.
    for wide in (False, True):
        for column, columns, lines in (cell for row in rows for cell in row if (cell[1] > 1) == wide):
            covered = widths[column:column + columns]
            missing = max(map(len, lines)) - sum(covered) - 2 * (len(covered) - 1)
            widths[column + len(covered) - 1] += max(0, missing)
    starts = [sum(widths[:k]) + 2 * k for k in range(len(widths))]
    for row in rows:
        for k in range(max(len(lines) for _, _, lines in row)):
            out.end_line()
            for column, _, lines in row:
                out.line = out.line.ljust(starts[column]) + (lines[k] if k < len(lines) else "")
    out.end_line()


def _render(node: Node, out: _Lines, keep: bool = False) -> None:
    number = 0
    for child in node.children:
        if isinstance(child, str):
            out.write(child, keep)
        elif child.hidden:
            continue
        elif child.tag == "br":
            out.end_line(force=True)
        else:
            gap = 1 if child.tag in PARAGRAPHS else 0
            if child.tag in BLOCKS:
                out.end_line(gap)
            if child.tag == "table":
                _render_table(child, out)
            elif child.tag == "li":
                number += 1
                mark = f"{number}. " if node.tag == "ol" else "- "
                first, *more = layout(child).split("\n")
                for line in (mark + first, *(" " * len(mark) + line for line in more)):
                    out.line = line
                    out.end_line()
            else:
                _render(child, out, keep or child.tag == "pre")
            if child.tag in BLOCKS:
                out.end_line(gap)


def layout(node: Node) -> str:
    """Visible text below a node."""
    out = _Lines()
    _render(node, out)
    out.end_line()
    return "\n".join(out.lines).strip("\n")


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace or add ``text``, the visible text of ``html``, and drop ``html``; one row per page.

    A missing page has a missing text and an empty one an empty text.  Broken markup
    never fails: unclosed elements end with the page, unknown tags count as inline.
    """
    @F.pandas_udf("string")
    def text(sources: pd.Series) -> pd.Series:
        return sources.map(lambda s: layout(parse(s)) if isinstance(s, str) else None)

    others = [c for c in pages.columns if c not in ("html", "text")]
    return pages.select(*others, text("html").alias("text"))
