"""The visible text of web pages, laid out as a reader sees it: paragraphs apart, lists marked, table cells aligned."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([A-Za-z][^\s/>]*+)((?>[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([A-Za-z][^\s/>]*+)([^>]*+)>""", re.S)
SPACE = re.compile(r"[ \t\n\r\f]+")
ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]++)))?""")
MAY_HIDE = re.compile(r"hidden|style", re.I)
COLSPAN = re.compile(r"""colspan\s*=\s*["']?(\d{1,3})""", re.I)

#: Elements without an end tag, and those whose content is no markup and not shown.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW = {"script", "style", "template", "noscript", "iframe", "object", "svg", "title"}
#: What can stand in a head; anything else ends it.
IN_HEAD = {"base", "head", "html", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Elements set apart by an empty line, and those that only begin a new line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure", "hr", "form"}
LINES = {"address", "article", "aside", "body", "caption", "dd", "details", "div", "dt", "fieldset", "figcaption", "footer", "header", "html",
         "legend", "li", "main", "nav", "option", "section", "summary", "tr"}
#: A start tag ends the open elements named here, unless one of the second set stands between.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
} | {tag: ({"p"}, {"td", "th", "li", "div", "table", "button"}) for tag in (SPACED | LINES) - {"li", "dt", "dd", "option", "tr", "body", "html", "caption"}}


class Page:
    """Lines of text that grow by runs of characters, line ends and empty lines."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def write(self, text: str) -> None:
        if text == " " and (not self.line or self.line[-1].endswith(" ")):
            return
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.line.append(text.lstrip(" ") if not self.line or self.line[-1].endswith(" ") else text)

    def end_line(self, gap: bool = False, keep: bool = False) -> None:
        if self.line or keep:
            self.lines.append("".join(self.line).rstrip(" "))
            self.line = []
        self.gap |= gap

    def add(self, lines: list[str]) -> None:
        self.end_line()
        if lines and self.gap and self.lines:
            self.lines.append("")
        self.gap &= not lines
        self.lines += lines


class Element:
    def __init__(self, tag: str, shown: bool, page: Page):
        self.tag, self.shown, self.page = tag, shown, page
        self.rows: list[list[list[str]]] = []
        self.items = 0


def _table(rows: list[list[list[str]]]) -> list[str]:
    """Rows of cells as lines; each column is as wide as its widest line."""
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], *map(len, cell), 0) if cell else widths[i]
    out = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            out.append("  ".join((cell[k] if k < len(cell) else "").ljust(widths[i]) for i, cell in enumerate(row)).rstrip(" "))
    return out


def _hides(attributes: str) -> bool:
    """Whether the attributes of a start tag hide its element."""
    if not MAY_HIDE.search(attributes):
        return False
    values: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))
    rules = (x.partition(":") for x in unescape(values.get("style", "")).lower().split(";"))
    style = {name.strip(): value.partition("!")[0].strip() for name, _, value in rules}
    return "hidden" in values or style.get("display") == "none" or style.get("visibility") == "hidden"


class Renderer:
    """Builds the tree one open path at a time and lays out each element when it ends; nesting costs no recursion."""

    def __init__(self) -> None:
        self.open = [Element("", True, Page())]
        self.head = 0

    def end_head(self) -> None:
        if 0 < self.head < len(self.open) and self.open[self.head].tag == "head":
            self.end_to(self.head)
        self.head = 0

    def start(self, tag: str, attributes: str) -> None:
        if self.head and tag not in IN_HEAD:
            self.end_head()
        if tag in IMPLIED:
            self.end_within(*IMPLIED[tag])
        if tag in ("td", "th") and self.open[-1].tag != "tr":
            self.start("tr", "")
        top = self.open[-1]
        if tag in SPACED or tag in LINES:
            top.page.end_line(tag in SPACED and not (tag in ("ul", "ol") and top.tag == "li"))
        if tag == "br" and top.shown:
            top.page.end_line(keep=True)
        if tag in VOID:
            return
        shown = top.shown and tag not in RAW and tag != "head" and not _hides(attributes)
        element = Element(tag, shown, Page() if tag in ("table", "td", "th", "li", "pre") else top.page)
        if tag in ("td", "th") and (span := COLSPAN.search(attributes)):
            element.items = max(0, int(span[1]) - 1)
        if tag == "head":
            self.head = len(self.open)
        self.open.append(element)

    def end_within(self, tags: set[str], barriers: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                self.end_to(i)
                return
            if self.open[i].tag in barriers:
                return

    def end(self, tag: str) -> None:
        if tag == "p" and all(x.tag != "p" for x in self.open):
            self.open[-1].page.end_line(True)
        self.end_within({tag}, {"td", "th", "table"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html") else {"table"} - {tag})

    def end_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            tag, parent = element.tag, self.open[-1]
            if element.page is not parent.page:
                element.page.end_line()
            if tag in ("td", "th"):
                table = next((x for x in reversed(self.open) if x.tag == "table"), None)
                if table and element.shown:
                    table.rows = table.rows or [[]]
                    table.rows[-1] += [element.page.lines, *[[]] * element.items]
                else:
                    parent.page.add(element.page.lines)
            elif tag == "tr":
                for x in reversed(self.open):
                    if x.tag == "table":
                        x.rows.append([])
                        break
            elif tag == "table":
                parent.page.add(element.page.lines + _table([x for x in element.rows if x]))
            elif tag == "li":
                listing = next((x for x in reversed(self.open) if x.tag in ("ul", "ol")), parent)
                if element.page.lines:
                    listing.items += 1
                    mark = f"{listing.items}. " if listing.tag == "ol" else "- "
                    parent.page.add([(mark if i == 0 else " " * len(mark) if x else "") + x for i, x in enumerate(element.page.lines)])
            elif tag == "pre":
                parent.page.add(element.page.lines)
            if tag in SPACED or tag in LINES:
                parent.page.end_line(tag in SPACED)

    def text(self, raw: str) -> None:
        if self.open[-1].tag == "head" and SPACE.sub("", raw):
            self.end_head()
        top = self.open[-1]
        if not raw or not top.shown:
            return
        if any(x.tag == "pre" for x in self.open[-8:]):
            first, *rest = unescape(raw).split("\n")
            top.page.line.append(first)
            for line in rest:
                top.page.end_line(keep=True)
                top.page.line.append(line)
        elif text := SPACE.sub(" ", unescape(SPACE.sub(" ", raw))):
            top.page.write(text)


def visible_text(html: str) -> str:
    """The page's visible text, laid out by lines."""
    renderer, at, size = Renderer(), 0, len(html)
    while at < size and (found := MARKUP.search(html, at)):
        renderer.text(html[at:found.start()])
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        if found[1] or found[4]:
            renderer.end(tag)
        elif tag in RAW and not (found[3] or found[6] or "").endswith("/"):
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = close.end() if close else size
        elif tag != "svg":  # one that closes itself holds nothing
            renderer.start(tag, found[3] or found[6] or "")
    renderer.text(html[at:])
    renderer.end_to(1)
    page = renderer.open[0].page
    page.end_line()
    return "\n".join(page.lines).strip("\n")


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 256):
            part = batch.slice(low, 256)
            texts = [None if x.as_py() is None else visible_text(x.as_py()) for x in part.column("html")]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the visible text of each page.

    ``pages`` has page_id, url and html; other columns are ignored.  Scripts, styles, comments, titles and hidden elements are left out.  Tags that authors leave
    out are implied, and wrong end tags are passed over.  A null page gives a null text, an empty one an empty text.  Each input row gives a row.
    """
    columns = [F.col("page_id").cast("long").alias("page_id"), *(F.col(x).cast("string").alias(x) for x in ("url", "html"))]
    return pages.select(*columns).mapInArrow(_render, "page_id long, url string, text string")


def page_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet"))
