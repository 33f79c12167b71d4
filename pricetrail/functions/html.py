"""Reading listing fields and links out of fetched HTML pages.

Spark's XPath functions need well-formed XML, which real pages are not, so
pages are parsed by a vectorised Arrow UDF running the standard library's
lenient ``html.parser`` on the executors: each page is parsed once for all
fields, in Arrow batches, and only the extracted lists come back to the JVM.
Everything after extraction (first match, cleaning, ids, fingerprints) is
native Spark.

Fields are selectors given as data, in the shapes that the marketplace's product
pages need; ``LISTING_FIELDS`` holds those of a listing. A page is walked once for
all selectors asked for. A class test compares the whole class attribute text, not
one token, and a field's matches are the direct text nodes of the elements found
(text inside child elements is left out), in document order.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Mapping
from dataclasses import dataclass
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Class attribute values that locate the price, shipping and condition text.
PRICE_CONTAINER_CLASS = "ui-pdp-price__second-line"
PRICE_CLASS = "andes-money-amount__fraction"
SHIPPING_CLASS = "ui-pdp-color--GREEN ui-pdp-family--SEMIBOLD"
CONDITION_CLASS = "ui-pdp-subtitle"
# The storage value sits in a highlighted-specs block, after a labelled span.
SPECS_BLOCK_CLASS = "ui-vpp-highlighted-specs__key-value"
STORAGE_LABEL = "Memoria interna:"
STORAGE_VALUE_CLASS = "ui-pdp-color--BLACK ui-pdp-size--XSMALL ui-pdp-family--SEMIBOLD"
# Table-row labels (th > div text) of the other specification fields.
SPEC_LABELS = {"brand": "Marca", "product_line": "Línea", "model": "Modelo", "ram": "Memoria RAM"}

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Opening one of these closes an open <p>, as HTML parsers do.
_CLOSES_P = {
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3",
    "h4", "h5", "h6", "header", "hr", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
}
# Opening a key closes the nearest open element of the listed kinds, if any,
# up to (not past) the given boundary kinds.
_IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}


class _Node:
    __slots__ = ("tag", "attrs", "parent", "children", "place")

    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, attrs, parent, []
        self.place = 0  # in document order; set by iter()

    def cls(self):
        return self.attrs.get("class")

    def texts(self):
        """Direct text nodes, in order."""
        return [c for c in self.children if isinstance(c, str)]

    def elements(self):
        return [c for c in self.children if isinstance(c, _Node)]

    def string_value(self):
        """All text below the node, in order, however deeply it is nested."""
        out, stack = [], [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                out.append(n)
            else:
                stack.extend(reversed(n.children))
        return "".join(out)

    def iter(self):
        """The node and all elements below it, in document order."""
        stack, place = [self], 0
        while stack:
            n = stack.pop()
            n.place = place = place + 1
            yield n
            stack.extend(reversed(n.elements()))

    def inside(self, tag, cls):
        """Whether an ancestor has this tag and exactly this class (None: any)."""
        p = self.parent
        while p is not None:
            if p.tag == tag and cls in (None, p.cls()):
                return True
            p = p.parent
        return False

    def following(self):
        """Elements after this one below the same parent."""
        siblings = self.parent.elements() if self.parent is not None else []
        return siblings[siblings.index(self) + 1:]


class _TreeBuilder(HTMLParser):
    """Builds a lenient element tree: void and unclosed tags are tolerated,
    stray end tags ignored, entities decoded as HTML does."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", {}, None)
        self.stack = [self.root]
        self._text_open = False

    def _close_to(self, idx):
        del self.stack[idx:]
        self._text_open = False

    def handle_starttag(self, tag, attrs):
        if tag == "p" or tag in _CLOSES_P:
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i].tag == "p":
                    self._close_to(i)
                    break
                if self.stack[i].tag in ("table", "td", "th", "li", "button"):
                    break
        if tag in _IMPLIED_END:
            kinds, bounds = _IMPLIED_END[tag]
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t in kinds:
                    self._close_to(i)
                    break
                if t in bounds:
                    break
        first_wins: dict[str, str] = {}
        for k, v in attrs:
            first_wins.setdefault(k, v if v is not None else "")
        node = _Node(tag, first_wins, self.stack[-1])
        self.stack[-1].children.append(node)
        self._text_open = False
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        parent = self.stack[-1]
        if self._text_open and parent.children and isinstance(parent.children[-1], str):
            parent.children[-1] += data
        else:
            parent.children.append(data)
        self._text_open = True

    def handle_comment(self, data):
        self._text_open = False

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)  # marks such as <![if x]> are comments in HTML


def _drop_cut_tag(html: str) -> str:
    """A page cut off inside a tag ends with an unterminated ``<name ...``;
    HTML parsers discard such a tag at end of input rather than read it as
    text."""
    i = html.rfind("<")
    if i != -1 and html.find(">", i) == -1 and i + 1 < len(html) and (html[i + 1].isalpha() or html[i + 1] in "/!?"):
        return html[:i]
    return html


# Character references of so many digits name no character, and Python refuses to read them.
_LONG_REFERENCE = re.compile("&#0*([0-9]{0,9})[0-9]*")


def parse(html: str) -> _Node:
    b = _TreeBuilder()
    if re.search("&#[0-9]{1000}", html):
        html = _LONG_REFERENCE.sub(lambda m: f"&#{m[1]}", html)
    b.feed(_drop_cut_tag(html))
    b.close()
    return b.root


@dataclass(frozen=True)
class Element:
    """Elements of a tag, with exactly the class ``cls`` if one is given, and
    anywhere inside an element (tag, class or None for any) if one is given."""

    tag: str
    cls: str | None = None
    inside: tuple[str, str | None] | None = None
    first_only: bool = False  # keep the first text alone

    def found(self, node: _Node) -> list[_Node]:
        right = self.cls in (None, node.cls()) and (self.inside is None or node.inside(*self.inside))
        return [node] if right else []


@dataclass(frozen=True)
class AfterLabel:
    """Elements ``value`` (tag, class) that follow, below the same parent, an element
    ``tag`` whose first text contains the label, anywhere inside an element."""

    label: str
    value: tuple[str, str]
    inside: tuple[str, str | None]
    tag: str = "span"
    first_only: bool = False

    def found(self, node: _Node) -> list[_Node]:
        if self.label not in "".join(node.texts()[:1]) or not node.inside(*self.inside):
            return []
        return [s for s in node.following() if (s.tag, s.cls()) == self.value]


@dataclass(frozen=True)
class TableRow:
    """The ``span`` children of the cells after a heading cell that has a ``div``
    child with exactly this text."""

    label: str
    tag: str = "th"
    first_only: bool = False

    def found(self, node: _Node) -> list[_Node]:
        if all(d.tag != "div" or d.string_value() != self.label for d in node.elements()):
            return []
        return [s for td in node.following() if td.tag == "td" for s in td.elements() if s.tag == "span"]


Selector = Element | AfterLabel | TableRow

#: The fields of a listing on a product page.
LISTING_FIELDS: dict[str, Selector] = {
    "title": Element("h1"),
    "price": Element("span", PRICE_CLASS, ("div", PRICE_CONTAINER_CLASS), first_only=True),
    "shipping": Element("span", SHIPPING_CLASS, first_only=True),
    "condition": Element("span", CONDITION_CLASS),
    "storage": AfterLabel(STORAGE_LABEL, ("span", STORAGE_VALUE_CLASS), ("div", SPECS_BLOCK_CLASS)),
    **{field: TableRow(label) for field, label in SPEC_LABELS.items()},
}


def extract_page(html: str | None, base_url: str | None = None, fields: Mapping[str, Selector] = LISTING_FIELDS,
                 links: bool = True) -> dict | None:
    """The matches of every field on one page and, with ``links``, its absolute
    http(s) link targets. An element that a field finds twice counts once."""
    if html is None:
        return None
    by_tag: dict[str, list[tuple[str, Selector]]] = {}
    for name, selector in fields.items():
        by_tag.setdefault(selector.tag, []).append((name, selector))
    found: dict[str, dict[int, _Node]] = {name: {} for name in fields}
    hrefs, nodes = [], list(parse(html).iter())
    for node in nodes:
        for name, selector in by_tag.get(node.tag, ()):
            found[name].update((n.place, n) for n in selector.found(node))
        if links and node.tag in ("a", "area"):
            hrefs.append(node.attrs.get("href"))
    out = {name: [t for place in sorted(found[name]) for t in found[name][place].texts()] for name in fields}
    out = {name: texts[:1] if fields[name].first_only else texts for name, texts in out.items()}
    for node in nodes:
        node.parent = None  # frees the tree now; parents and children hold each other
    return out | {"links": resolve_links(hrefs, base_url)} if links else out


_URL_SPACE = " \t\n\r\f"


def resolve_links(hrefs, base_url: str | None) -> list[str]:
    """Absolute http(s) targets of ``href`` values: stripped, resolved against
    the page URL, fragment removed; other schemes dropped."""
    out = []
    for h in hrefs:
        if h is None:
            continue
        h = h.strip(_URL_SPACE)
        try:
            target = urljoin(base_url or "", h)
            target = target.split("#", 1)[0]
            if h.split("#", 1)[0].endswith("?") and not target.endswith("?"):
                target += "?"  # joining drops an empty query
            scheme = urlsplit(target).scheme.lower()
        except ValueError:
            continue
        if scheme in ("http", "https"):
            out.append(target)
    return out


# Ship this module's code with the UDF, so executors need no installed copy of
# the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


#: Pages that are Python objects at a time. An Arrow batch holds thousands.
PAGES_AT_ONCE = 50


def _parser(fields: dict[str, Selector], links: bool):
    names = [*fields, "links"] if links else list(fields)
    matches = pa.struct([(n, pa.list_(pa.string())) for n in names])

    @F.arrow_udf(StructType([StructField(n, ArrayType(StringType())) for n in names]))
    def parse_pages(html: pa.Array, url: pa.Array) -> pa.Array:
        parts = [pa.array([], matches)]
        for i in range(0, len(html), PAGES_AT_ONCE):
            pages = zip(html.slice(i, PAGES_AT_ONCE).to_pylist(), url.slice(i, PAGES_AT_ONCE).to_pylist())
            parts.append(pa.array([extract_page(h, u, fields, links) for h, u in pages], matches))
        return pa.concat_arrays(parts)

    # Parsing is costly: marked non-deterministic so the optimiser never copies the
    # call into a pushed-down filter and evaluates it twice.
    return parse_pages.asNondeterministic()


def extract_fields(html: Column | str, url: Column | str, fields: Mapping[str, Selector] = LISTING_FIELDS,
                   links: bool = False) -> Column:
    """Struct with the list of matches of every field per page and, with ``links``,
    the resolved link targets; NULL for a NULL page."""
    html = F.col(html) if isinstance(html, str) else html
    url = F.col(url) if isinstance(url, str) else url
    return F.when(html.isNotNull(), _parser(dict(fields), links)(html, url))
