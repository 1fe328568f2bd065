"""Rendering web pages as the plain text a reader sees.

A small tree builder supplies the tags that authors leave out. Walking the tree, all visible text is
laid out: blocks on lines of their own, paragraphs with blank lines between them, list items marked
and indented, and table cells aligned in columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.corpus import read_table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*'|["'])*+)>""", re.S)
#: Name and quoted or bare value of an attribute, and property and value of a style declaration.
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
DECLARATION = re.compile(r"""(?<![\w-])([\w-]+)\s*:((?:[^;"'(]|"[^"]*"|'[^']*'|\([^)]*\))*+)""")
HIDING = re.compile("hidden|style", re.I)
BLANKS = re.compile(r"[ \t\n\r\f]+")

#: Elements whose content is no markup, and elements that are never shown.
RAW = {"script", "style", "textarea", "title", "xmp"}
UNSEEN = {"head", "script", "style", "template", "noscript", "title", "datalist", "object", "iframe",
          "defs", "desc", "metadata", "symbol"}  # the last four are parts of drawings
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that can stand in a head; any other ends it.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Elements that start on a new line, and how many line ends set them off.
BLOCKS = dict.fromkeys(("address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption",
                        "footer", "form", "header", "hr", "legend", "li", "main", "nav", "option", "search", "section", "summary", "tr"), 1) | dict.fromkeys(
                        ("blockquote", "dl", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "ol", "p", "pre", "table", "ul"), 2)
#: An opening tag ends these open elements first, unless one of the elements in the second set lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th", "caption"}, {"table"}), "th": ({"td", "th", "caption"}, {"table"}), "tr": ({"tr", "caption"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "caption"}, {"table"})), "body": ({"head"}, set()),
}
#: A paragraph ends where any block begins, but not from inside these.
KEEPS_PARAGRAPH = {"td", "th", "caption", "button", "object"}
#: The longest line of a cell that others of its column are padded to, and the most columns that a cell can span.
WIDEST_COLUMN, MOST_COLUMNS = 60, 1000


def attribute_values(attributes: str) -> dict[str, str]:
    """The attributes of a tag by name; of those of one name, the first counts."""
    values: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))
    return values


def visibility(attributes: str) -> str:
    """``none`` for an element that hides all it holds, through ``hidden`` or its own style; else its own ``visibility``, if any.

    What is in an element with ``visibility: hidden`` can still make itself visible.
    """
    if not HIDING.search(attributes):
        return ""
    values = attribute_values(attributes)
    style: dict[str, tuple[bool, str]] = {}
    for name, value in DECLARATION.findall(unescape(values.get("style", "")).lower()):
        value, _, important = value.partition("!")
        if important or not style.get(name, (False,))[0]:
            style[name] = bool(important), value.strip()
    gone = "hidden" in values or style.get("display", ("", ""))[1] == "none"
    return "none" if gone else style.get("visibility", ("", ""))[1]


def columns_spanned(attributes: str) -> int:
    """How many columns a table cell takes."""
    span = attribute_values(attributes).get("colspan", "").strip()
    return min(max(int(span[:9]), 1), MOST_COLUMNS) if span.isdecimal() else 1


class Element:
    __slots__ = ("tag", "visibility", "span", "children")

    def __init__(self, tag: str, visibility: str = "", span: int = 1):
        self.tag, self.visibility, self.span, self.children = tag, visibility, span, []


def build_tree(page: str) -> Element:
    """Elements and texts of a page, with implied tags opened and closed."""
    root = Element("html")
    open_: list[Element] = [root]
    held: dict[str, int] = defaultdict(int)  # open elements by tag

    def end(tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, and all in it, unless one of ``within`` comes first."""
        if not any([held[tag] for tag in tags]):
            return
        for depth in range(len(open_) - 1, 0, -1):
            if open_[depth].tag in tags:
                for element in open_[depth:]:
                    held[element.tag] -= 1
                del open_[depth:]
                return
            if open_[depth].tag in within:
                return

    def end_head() -> None:
        if open_[-1].tag == "head":
            end({"head"}, set())

    def write(text: str) -> None:
        if text.strip(" \t\n\r\f"):
            end_head()
        if open_[-1].tag == "pre" and not open_[-1].children:
            text = re.sub(r"^\r?\n", "", text)  # a line end right after the tag is not shown
        open_[-1].children.append(text)

    def start(tag: str, visibility: str = "", span: int = 1) -> None:
        if tag not in IN_HEAD:
            end_head()
        if tag in ENDS:
            end(*ENDS[tag])
        if tag in BLOCKS:
            end({"p"}, KEEPS_PARAGRAPH)
        if tag in ("td", "th") and open_[-1].tag != "tr":
            start("tr")
        element = Element(tag, visibility, span)
        open_[-1].children.append(element)
        if tag not in VOID:
            open_.append(element)
            held[tag] += 1

    at, last = 0, page.rfind(">") + 1
    while token := TOKEN.search(page, at, last):
        if token.start() > at:
            write(page[at:token.start()])
        at = token.end()
        closing, tag, attributes = token[1], (token[2] or "").lower(), token[3] or ""
        if tag == "html" or not tag:
            continue
        if closing:
            end({tag}, {"table"} if tag != "table" else set())
            continue
        start(tag, "none" if tag in UNSEEN else visibility(attributes), columns_spanned(attributes) if tag in ("td", "th") else 1)
        if held["svg"] and attributes.endswith("/") and tag not in VOID:  # only parts of drawings can close themselves
            held[open_.pop().tag] -= 1
        elif tag in RAW:
            close = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            open_[-1].children.append(page[at:close.start() if close else len(page)])
            at = close.end() if close else len(page)
            held[open_.pop().tag] -= 1
    if at < len(page):
        write(page[at:])
    return root


class Flow:
    """Text laid out so far. Line ends and blanks wait for the next visible text, so none trail."""

    def __init__(self):
        self.parts: list[str] = []
        self.gap, self.blank, self.mark, self.indent = 0, False, "", 0

    def apart(self, lines: int) -> None:
        self.gap, self.blank = max(self.gap, lines), False

    def write(self, text: str, preformatted: bool = False) -> None:
        text, after = unescape(text), 0
        if preformatted:  # line ends around a piece of text wait as well, so that all between two pieces count
            text = text.replace("\r\n", "\n")
            plain = text.strip("\n")
            self.gap += len(text) - len(text.lstrip("\n"))
            after = len(text) - len(text.rstrip("\n")) if plain else 0
        else:
            plain = BLANKS.sub(" ", text).strip(" ")
        if plain:
            starts_line = self.gap or not self.parts
            if self.parts:
                self.parts.append("\n" * self.gap or " " * (self.blank or not preformatted and text[0] in " \t\n\r\f"))
            if starts_line:
                self.parts.append(" " * (self.indent - len(self.mark)) + self.mark)
                self.mark = ""
            self.parts.append(plain.replace("\n", "\n" + " " * self.indent))
            self.gap, self.blank = after, not preformatted and text[-1] in " \t\n\r\f"
        elif text:
            self.blank = not self.gap

    def text(self) -> str:
        return "".join(self.parts)


def aligned(rows: list[list[tuple[str, int]]]) -> str:
    """Rows of cells, each a text and the columns it spans, as lines in which the cells of a column begin at the same place.

    The lines of a cell stay lines, beside those of its neighbours. Lines above the widest column stick out.
    """
    widths: dict[int, int] = defaultdict(int)
    placed: list[list[tuple[list[str], int, int]]] = []
    for row in rows:
        column, cells = 0, []
        for text, span in row:
            lines = text.split("\n")
            cells.append((lines, column, span))
            if span == 1:
                widths[column] = max(widths[column], min(WIDEST_COLUMN, max(map(len, lines))))
            column += span
        placed.append(cells)
    out = []
    for cells in placed:
        if not any(any(lines) for lines, _, _ in cells):
            continue
        room = [widths.get(at, 0) if span == 1 else sum(widths[c] + 2 for c in range(at, at + span) if c in widths) - 2 for _, at, span in cells]
        for nth in range(max(len(lines) for lines, _, _ in cells)):
            left = max(i for i, (lines, _, _) in enumerate(cells) if nth < len(lines)) + 1  # cells after it have no such line
            out.append("  ".join((lines[nth] if nth < len(lines) else "").ljust(width)
                                 for (lines, _, _), width in zip(cells[:left], room)).rstrip())
    return "\n".join(out)


def page_text(page: str | None) -> str:
    """The visible text of a page; empty for a null or empty one."""
    flows, tables, lists = [Flow()], [], []
    steps: list[tuple[bool, Element | str, bool, bool]] = [(True, build_tree(page or ""), False, True)]
    while steps:
        entering, node, preformatted, shown = steps.pop()
        flow = flows[-1]
        if isinstance(node, str):
            if shown:
                flow.write(node, preformatted)
            continue
        tag, in_table = node.tag, bool(tables)
        if entering:
            if node.visibility == "none":
                continue
            shown = node.visibility not in ("hidden", "collapse") if node.visibility in ("hidden", "collapse", "visible") else shown
            flow.apart(BLOCKS.get(tag, 0) if tag not in ("ul", "ol") or not lists else 1) if tag in BLOCKS else None
            if tag == "br":
                flow.gap, flow.blank = flow.gap + 1, False
            elif tag in ("ul", "ol"):
                lists.append(0 if tag == "ol" else None)
                flow.indent += 3 if tag == "ol" else 2
            elif tag == "li" and lists:
                lists[-1] = None if lists[-1] is None else lists[-1] + 1
                flow.mark = "- " if lists[-1] is None else f"{lists[-1]}. "
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and in_table:
                tables[-1].append([])
            elif tag in ("td", "th") and in_table:
                flows.append(Flow())
            preformatted = preformatted or tag == "pre"
            steps.append((False, node, preformatted, shown))
            steps.extend((True, child, preformatted, shown) for child in reversed(node.children))
        else:
            if tag in ("ul", "ol"):
                flow.indent -= 3 if lists.pop() is not None else 2
            elif tag in ("td", "th") and in_table:
                tables[-1][-1].append((flows.pop().text(), node.span))
                continue
            elif tag == "table":
                table = aligned(tables.pop())
                if table:
                    flow.apart(2)
                    flow.parts += ["\n" * flow.gap if flow.parts else "", table]
                    flow.gap = 0
            elif tag == "li":
                flow.mark = ""
            if tag in BLOCKS:
                flow.apart(BLOCKS[tag] if tag not in ("ul", "ol") or not lists else 1)
    return flows[0].text()


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the visible text of each page; it is empty for null or empty pages and pages that show nothing.

    Pages of any length are rendered whole; a table without rows has no text.
    """
    @F.pandas_udf("string")
    def rendered(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(page_text, na_action=None)

    return pages.withColumn("text", rendered(F.col(html_col)))


def visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text that a reader of each page sees."""
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text")
