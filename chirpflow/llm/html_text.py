"""Text of web pages as a reader sees it: block spacing, lists and aligned table cells.

A page is read once.  The stack of open elements closes those whose end tag
is implied, and each element lays out its text as it opens and closes, so
depth and length of a page are not limited.
"""

from __future__ import annotations

import re
from collections import Counter
from html import escape, unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chirpflow.llm.tables import map_batches

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is plain text up to their end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head title script style template noscript iframe noembed noframes datalist object audio video canvas".split())
# Elements that may stand in a head; anything else ends it.
HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
# Line ends around a block; two give a blank line.
BLOCKS = dict.fromkeys("address article aside body center details dialog dd div dt fieldset figcaption figure footer form header "
                       "hgroup html legend li main nav option optgroup section summary".split(), 1)
BLOCKS |= dict.fromkeys("blockquote dl h1 h2 h3 h4 h5 h6 menu ol p pre ul".split(), 2)
CELLS = frozenset(("td", "th", "caption"))
GROUPS = frozenset(("thead", "tbody", "tfoot"))
TABLE = CELLS | GROUPS | {"tr", "table"}
# What a table part may stand in; everything else open above that ends.
PARENTS = {"td": GROUPS | {"tr", "table"}, "th": GROUPS | {"tr", "table"}, "tr": GROUPS | {"table"}, **dict.fromkeys((*GROUPS, "caption"), frozenset(("table",)))}
# The start of these ends an open element of the same list or choice; the start of any other block ends a paragraph.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "optgroup": ("option", "optgroup")}
LISTS = frozenset("ul ol menu dl select".split())
# Parts of an svg that are not drawn where they stand.
UNDRAWN = frozenset("defs symbol clippath mask pattern marker desc metadata".split())
# The start of these ends an open svg.
NOT_IN_SVG = TABLE | LISTS | frozenset(BLOCKS) | frozenset(
    "b big br code em embed font head hr i img listing meta nobr ruby s small span strike strong sub sup tt u var".split())
# Only directly after "=" does a quote start a value, in which ">" is text; one that never closes is part of a name.
_ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)?+)?+""")
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_ATTRIBUTE.pattern})*+)>")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_NAME = re.compile("</?[a-zA-Z]")
_HIDING = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.I)
# What an invisible element adds to the hidden ones around a text; unlike those, its children can be visible again.
DIM = 1 << 32
_COMMENT = re.compile(r"<!--(?:-?>|(?s:.*?)(?:--!?>|\Z))")
_BLANKS = re.compile(r"[ \t\n\r\f]+")
# Columns are padded up to this width; a longer cell pushes the next one to the right.
COLUMN_WIDTH = 60
# Levels of lists that are shown by indentation.
INDENTS = 16


class _Flow:
    """Lines of text being laid out."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.ends = 0  # line ends owed before the next text
        self.space = False  # a blank owed before the next text
        self.indents: list[str] = []
        self.marker = ""

    def block(self, ends: int) -> None:
        if self.parts:
            self.ends = max(self.ends, ends)
        self.space = False

    def write(self, text: str) -> None:
        if self.ends or not self.parts:
            indent = "".join(self.indents[-INDENTS:])
            lead = indent[: max(0, len(indent) - len(self.marker))] + self.marker
            self.parts.append("\n" * self.ends + lead + text)
        else:
            self.parts.append(" " + text if self.space else text)
        self.ends, self.space, self.marker = 0, False, ""

    def line_end(self) -> None:
        if self.parts:
            self.ends += 1
        self.space = False

    def text(self, data: str) -> None:
        words = _BLANKS.sub(" ", data)
        inner = words.strip(" ")
        if not inner:
            self.space = self.space or bool(words)
            return
        self.space = self.space or words[0] == " "
        self.write(inner)
        self.space = words[-1] == " "

    def lines(self, text: str) -> None:
        """Keep text as it is, line by line."""
        for i, line in enumerate(text.split("\n")):
            if i:
                self.line_end()
            if line:
                self.write(line)


class _Table:
    """Cells by row and first column; columns that only wide cells pass over take no room."""

    def __init__(self) -> None:
        self.rows: list[list[tuple[int, str]]] = []
        self.column = 0  # where the next cell of the last row goes
        self.above: list[tuple[int, int, int]] = []  # columns that cells from above still fill: first, end, last row
        self.next_above = 0
        self.tall: list[tuple[int, int, int]] = []  # the same for cells of the last row

    def add_row(self) -> None:
        self.rows.append([])
        self.above = sorted(span for span in self.above + self.tall if span[2] >= len(self.rows) - 1)
        self.column, self.next_above, self.tall = 0, 0, []

    def add(self, text: str, columns: int, rows: int) -> None:
        if not self.rows:
            self.add_row()
        while self.next_above < len(self.above) and self.above[self.next_above][0] <= self.column:
            self.column = max(self.column, self.above[self.next_above][1])
            self.next_above += 1
        self.rows[-1].append((self.column, text))
        if rows > 1:
            self.tall.append((self.column, self.column + columns, len(self.rows) + rows - 2))
        self.column += columns

    def render(self) -> str:
        widths: dict[int, int] = {}
        for row in self.rows:
            for column, cell in row:
                widths[column] = max(widths.get(column, 0), min(COLUMN_WIDTH, max(map(len, cell.split("\n")))))
        offsets, offset = {}, 0
        for column in sorted(widths):
            offsets[column] = offset
            offset += widths[column] + 2
        lines = []
        for row in self.rows:
            for parts in zip_longest(*(cell.split("\n") for _, cell in row), fillvalue=""):
                line = ""
                for (column, _), part in zip(row, parts):
                    if part:
                        line = (line + "  " if line else "").ljust(offsets[column]) + part
                lines.append(line.rstrip())
        return "\n".join(line for line in lines if line)


class _Page:
    """Open elements, and the layout of the text between their tags.

    Inline elements change nothing here, so only blocks, lists, table parts
    and hidden elements are kept open.
    """

    def __init__(self) -> None:
        self.open: list[tuple[str, dict, int, str]] = []  # name, attributes, what it adds to hidden, the drawing it stands in
        self.in_cell = [Counter()]  # open names since each enclosing table part
        self.in_list = [Counter()]  # open names since each enclosing list
        self.hidden = 0
        self.drawing = ""  # "svg" among shapes, "text" in a text of an svg
        self.flows = [_Flow()]
        self.tables: list[_Table] = []
        self.lists: list[int | None] = []  # number of the last item, None for bullets
        self.pre = 0
        self._limits: list[str] = []  # the enclosing tables and cells

    def text(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and _BLANKS.sub("", data):
            self._close()
        if self.hidden:
            return
        if self.pre:
            self.flows[-1].lines(unescape(data).replace("\r\n", "\n"))
        else:
            self.flows[-1].text(unescape(data))

    def start(self, name: str, given: str) -> bool:
        """Open an element; true if its tag closes it too, as only those of an svg can."""
        if self.open and self.open[-1][0] == "head" and name not in HEAD:
            self._close()
        found = list(_ATTRIBUTE.finditer(given)) if given.strip(" /") else []
        attributes = {m[1].lower(): unescape((m[2] or "").strip("\"'")) for m in found}
        style = attributes.get("style", "")
        hides = int(name in UNSEEN or "hidden" in attributes or bool(_HIDING.search(style)))
        told, dim = _VISIBILITY.search(style), self.hidden >= DIM
        if told and (told[1].lower() == "visible") == dim:
            hides += -DIM if dim else DIM
        if self.drawing and name in NOT_IN_SVG:
            while self.drawing:
                self._close()
        if self.drawing or name == "svg":
            # A slash at the end of an unquoted value belongs to the value.
            closed = given.endswith("/") and not (found and found[-1][2] and found[-1].end() == len(given))
            self._draw(name, attributes, hides)
            if closed:
                self._close()
            return closed
        if name in VOID:
            if not self.hidden + hides:
                self._void(name, attributes)
            return False
        if name in PARENTS:
            if not self.tables:
                return False
            while self.open[-1][0] not in PARENTS[name]:
                self._close()
            if name in ("td", "th") and self.open[-1][0] != "tr":
                self._open("tr", {}, False)
        else:
            ended = SIBLINGS.get(name, ("p",) if name in BLOCKS or name == "table" else ())
            if any(self.in_list[-1][n] for n in ended):
                while self._close() not in ended:
                    pass
        if self.hidden or hides or name in BLOCKS or name in LISTS or name in TABLE:
            self._open(name, attributes, hides)
        return False

    def _draw(self, name: str, attributes: dict, hides: int) -> None:
        """Open an svg or a part of it; only its texts and the HTML in it are read."""
        hides = hides or name in UNDRAWN or attributes.get("display") == "none" or attributes.get("visibility") in ("hidden", "collapse")
        if self.drawing and self.open[-1][0] == "switch":
            # One child of a switch is drawn: the first.
            hides = hides or "" in self.open[-1][1]
            self.open[-1][1][""] = ""
        shows = self.drawing == "svg" and name in ("text", "foreignobject")
        self._open(name, attributes, hides + (name == "svg" and self.drawing != "svg") - shows)
        if name == "svg":
            self.drawing = "svg"
        elif shows:
            self.drawing = "text" if name == "text" else ""
            self.flows[-1].space = True

    def end(self, name: str) -> None:
        if name == "br":
            self.start("br", "")
        within = len(self.in_cell) - 1
        if name in TABLE:
            # An end tag of a table part also ends the cell it stands in, and one of a table all of its parts.
            within -= bool(self._limits) and self._limits[-1] in CELLS
            within -= name == "table"
        if within >= 0 and self.in_cell[within][name]:
            while self._close() != name:
                pass

    def finish(self) -> str:
        while self.open:
            self._close()
        return "".join(self.flows[0].parts)

    def _void(self, name: str, attributes: dict) -> None:
        flow = self.flows[-1]
        if name == "br":
            flow.line_end()
        elif name == "hr":
            flow.block(2)
        elif name == "input" and attributes.get("type", "").lower() in ("submit", "button", "reset"):
            flow.text(f" {attributes.get('value', '')} ")

    def _open(self, name: str, attributes: dict, hides: int) -> None:
        self.open.append((name, attributes, hides, self.drawing))
        self.in_cell[-1][name] += 1
        self.in_list[-1][name] += 1
        self.hidden += hides
        if name in CELLS or name == "table":
            self._limits.append(name)
            self.in_cell.append(Counter())
        if name in CELLS or name == "table" or name in LISTS:
            self.in_list.append(Counter())
        flow = self.flows[-1]
        if name == "table":
            self.tables.append(_Table())
        elif name == "tr":
            self.tables[-1].add_row()
        elif name in CELLS:
            self.flows.append(_Flow())
        elif name in LISTS:
            self.lists.append(0 if name == "ol" else None)
        elif name == "pre":
            self.pre += 1
        if self.hidden or name not in BLOCKS:
            return
        flow.block(1 if name in LISTS and len(self.lists) > 1 else BLOCKS[name])
        if name == "li":
            marker = "- "
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
                marker = f"{self.lists[-1]}. "
            flow.marker = flow.marker[-2 * INDENTS:] + marker
            flow.indents.append(" " * len(marker))

    def _close(self) -> str:
        name, attributes, hides, around = self.open.pop()
        if around == "svg" != self.drawing:
            self.flows[-1].space = True
        self.drawing = around
        if name in CELLS or name == "table" or name in LISTS:
            self.in_list.pop()
        if name in CELLS or name == "table":
            self.in_cell.pop()
            self._limits.pop()
        self.in_cell[-1][name] -= 1
        self.in_list[-1][name] -= 1
        shown = not self.hidden
        self.hidden -= hides
        if name in CELLS:
            text = "".join(self.flows.pop().parts)
            if name == "caption":
                self.flows[-1].block(2)
                self.flows[-1].lines(text)
            elif shown:
                self.tables[-1].add(text, _span(attributes, "colspan"), _span(attributes, "rowspan"))
        elif name == "table":
            text = self.tables.pop().render()
            if text:
                self.flows[-1].block(2 if not self.tables else 1)
                self.flows[-1].lines(text)
                self.flows[-1].block(2)
        elif name in LISTS:
            self.lists.pop()
        elif name == "pre":
            self.pre -= 1
        if shown and name in BLOCKS:
            flow = self.flows[-1]
            flow.block(1 if name in LISTS and self.lists else BLOCKS[name])
            if name == "li":
                flow.indents.pop()
                flow.marker = ""
        return name


def _span(attributes: dict, name: str) -> int:
    value = attributes.get(name, "1")
    return min(1000, max(1, int(value))) if value.isascii() and value.isdigit() and len(value) < 10 else 1


def visible_text(html: str) -> str:
    """Text of a page as it is shown, with block spacing, list marks and aligned table cells."""
    page, at, tag = _Page(), 0, _TAG
    while True:
        start = html.find("<", at)
        if start < 0:
            page.text(html[at:])
            return page.finish()
        if start > at:
            page.text(html[at:start])
        if html.startswith("<!--", start):
            at = _COMMENT.match(html, start).end()
            continue
        if page.drawing and html.startswith("<![CDATA[", start):
            end = html.find("]]>", start)
            page.text(escape(html[start + 9:end if end >= 0 else len(html)]))
            at = len(html) if end < 0 else end + 3
            continue
        if html[start + 1:start + 2] in ("!", "?"):
            end = html.find(">", start)
            at = len(html) if end < 0 else end + 1
            continue
        if not _NAME.match(html, start):
            page.text("<")
            at = start + 1
            continue
        found = tag.match(html, start)
        if not found:
            # Every ">" from here on stands in a quoted value, so quotes no longer protect one.
            tag = _LOOSE_TAG
            found = tag.match(html, start)
        if not found:
            return page.finish()
        at, name = found.end(), found[2].lower()
        if found[1]:
            page.end(name)
            continue
        closed = page.start(name, found[3])
        if name in RAW and not closed:
            close = re.compile(f"</{name}(?=[\\s/>])", re.I).search(html, at)
            end = close.start() if close else len(html)
            page.text(html[at:end])
            at = end


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``doc_id`` and ``text``, the visible text of every page.

    Missing end tags are implied, a tag that never closes ends the page, scripts, styles and hidden elements are
    left out, of drawings only the text is kept, and unknown or broken markup never stops a page.  A null or
    empty page has an empty text.  Other columns of the input are not read.
    """
    source = pages.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    schema = StructType(source.schema.fields[:1]).add("text", "string")

    def rendered(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [visible_text(html) for html in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=schema.names)

    return map_batches(source, rendered, schema)
