"""Page parsing on a hand-written product page and its variants."""

import datetime as dt
import tracemalloc

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.functions.html import  _parser, extract_page
from pricetrail.operators import links

# A product page made up for the test: decoy price, heading child, a
# "Modelo detallado" row that must not match "Modelo", and assorted links.
PAGE = """<!DOCTYPE html><meta charset="utf-8">
<h1> Acme Nova 5 <small>promo</small></h1>
<span class="ui-pdp-subtitle">Nuevo | +100 vendidos</span>
<s><span class="andes-money-amount__fraction">1.500.000</span></s>
<div class="ui-pdp-price__second-line"><b><span class="andes-money-amount__fraction">1.299.999</span></b></div>
<p><span class="ui-pdp-color--GREEN ui-pdp-family--SEMIBOLD">Env&iacute;o gratis</span><br>
<div class="ui-vpp-highlighted-specs__key-value"><span>Memoria interna: </span>
<span class="ui-pdp-color--BLACK ui-pdp-size--XSMALL ui-pdp-family--SEMIBOLD">128 GB</span></div>
<table>
<tr><th><div>Marca</div></th><td><span>Acme</span></td></tr>
<tr><th><div>Línea</div></th><td><span>Acme Nova</span></td></tr>
<tr><th><div>Modelo detallado</div></th><td><span>N5-X</span></td></tr>
<tr><th><div>Modelo</div></th><td><span>Acme Nova 5</span></td></tr>
<tr><th><div>Memoria RAM</div></th><td><span>8 GB</span></td></tr>
</table>
<a href="/_Desde_51">next</a> <a href=" /help#top ">help</a> <a href="#">self</a>
<a href="javascript:void(0)">js</a> <a href="mailto:a@b.c">mail</a> <area href="https://other.example/MLA-9">
"""
URL = "https://shop.example.com/MLA-1001-acme"


def test_selectors_on_product_page():
    got = extract_page(PAGE, URL)
    assert got["title"] == [" Acme Nova 5 "]
    assert got["price"] == ["1.299.999"]
    assert got["shipping"] == ["Envío gratis"]
    assert got["condition"] == ["Nuevo | +100 vendidos"]
    assert got["storage"] == ["128 GB"]
    assert got["brand"] == ["Acme"] and got["product_line"] == ["Acme Nova"]
    assert got["model"] == ["Acme Nova 5"] and got["ram"] == ["8 GB"]
    assert got["links"] == [
        "https://shop.example.com/_Desde_51", "https://shop.example.com/help", URL, "https://other.example/MLA-9",
    ]


def test_variants():
    assert extract_page(PAGE.replace('class="ui-pdp-price__second-line"', 'class="ui-pdp-price__second-line x"'), URL)["price"] == []
    assert extract_page(PAGE.replace("<h1> Acme Nova 5 <small>promo</small></h1>", ""), URL)["title"] == []
    cut = extract_page(PAGE[:300], URL)
    assert cut["title"] == [" Acme Nova 5 "]
    assert extract_page("<h1>Acme Nova <spa", URL)["title"] == ["Acme Nova "]
    assert extract_page("<h1>A < B</h1>", URL)["title"] == ["A < B"]
    entities = extract_page("<h1>A &amp B &nbsp;C\r\nD</h1>", URL)
    assert entities["title"] == ["A & B  C\r\nD"]


def _pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id bigint, source string, snapshot_at timestamp, url string, html string, fetched_at timestamp"
    )


def test_links_and_frontier(spark):
    t0 = dt.datetime(2024, 5, 1)
    search = '<a href="/MLA-1001-acme#x">p</a><a href="/_Desde_51?b=2&a=1">n</a><a href="/help">h</a>'
    pages = _pages(spark, [
        (1, "acme", t0, "https://s.example/_Desde_1", search, t0),
        (2, "acme", t0, "https://s.example/_Desde_51?a=1&b=2", search, t0),
        (3, "acme", t0, URL, PAGE, t0),
    ])
    classified = links.classify_links(links.page_links(pages))
    kinds = sorted((r.page_id, r.target, r.kind) for r in classified.collect() if r.page_id == 1)
    assert kinds == [
        (1, "https://s.example/MLA-1001-acme", "product"), (1, "https://s.example/_Desde_51?b=2&a=1", "page"),
    ]
    frontier = sorted(tuple(r) for r in links.next_frontier(pages, classified).collect())
    assert frontier == [("https://s.example/MLA-1001-acme", "product")]
    seeds = spark.createDataFrame([("https://s.example/_Desde_1#top",)], "url string")
    closure = {r.target_key: (r.depth, r.kind, r.fetched) for r in links.frontier_closure(seeds, pages, classified).collect()}
    assert closure == {
        "https://s.example/_Desde_1": (0, "seed", True),
        "https://s.example/_Desde_51?a=1&b=2": (1, "page", True),
        "https://s.example/MLA-1001-acme": (1, "product", False),
    }


def render(values: dict) -> str:
    """A product page rendered from field values (made up for the test); a
    None value leaves its block out."""
    import html as h

    e = {k: (h.escape(v) if v is not None else None) for k, v in values.items()}
    parts = ["<!DOCTYPE html><html><body>"]
    if e["title"] is not None:
        parts.append(f"<h1>{e['title']}<small>promo</small></h1>")
    if e["condition"] is not None:
        parts.append(f'<span class="ui-pdp-subtitle">{e["condition"]} | +5 vendidos</span>')
    parts.append('<s><span class="andes-money-amount__fraction">9.999.999</span></s>')
    if e["price"] is not None:
        parts.append(f'<div class="ui-pdp-price__second-line"><span class="andes-money-amount__fraction">{e["price"]}</span></div>')
    if e["shipping"] is not None:
        parts.append(f'<p><span class="ui-pdp-color--GREEN ui-pdp-family--SEMIBOLD">{e["shipping"]}</span><br>')
    if e["storage"] is not None:
        parts.append('<div class="ui-vpp-highlighted-specs__key-value"><span>Memoria interna: </span>'
                     f'<span class="ui-pdp-color--BLACK ui-pdp-size--XSMALL ui-pdp-family--SEMIBOLD">{e["storage"]}</span></div>')
    parts.append("<table>")
    for field, label in (("brand", "Marca"), ("product_line", "Línea"), ("model", "Modelo"), ("ram", "Memoria RAM")):
        if e[field] is not None:
            parts.append(f"<tr><th><div>{label}</div></th><td><span>{e[field]}</span></td></tr>")
    parts.append("</table></body></html>")
    return "\n".join(parts)


text = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), min_size=1, max_size=30)
maybe = st.one_of(st.none(), text)


@settings(max_examples=200, deadline=None)
@given(title=maybe, price=maybe, shipping=maybe, condition=maybe, storage=maybe, brand=maybe,
       product_line=maybe, model=maybe, ram=maybe)
def test_rendered_pages_give_back_their_values(**values):
    got = extract_page(render(values), URL)
    for field in ("price", "shipping", "storage", "brand", "product_line", "model", "ram"):
        assert got[field] == ([] if values[field] is None else [values[field]]), field
    assert got["title"] == ([] if values["title"] is None else [values["title"]])
    assert got["condition"] == ([] if values["condition"] is None else [values["condition"] + " | +5 vendidos"])


def test_broken_marks_keep_the_rest_of_the_page():
    for mark in ("<![bad[x]]>", "<![CDATA[x]]>", "<!bad", "<![if !IE]>", "&#" + "9" * 5000 + ";", "</ x>", "<!-->", "<?x>"):
        got = extract_page(f"<h1>one</h1>{mark}<p></p><h1>two</h1>", URL)["title"]
        assert got == ["one", "two"], mark
    assert extract_page("<h1>&#" + "0" * 5000 + "65;</h1>", URL)["title"] == ["A"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<", ">", "!", "[", "]", "--", "/", "?", "&#", "x", "9", ";", "&", '"', "=", "h1", "div ", "DOCTYPE", "CDATA[", "script", "<!", "</"]), max_size=30))
def test_no_markup_ends_the_job(parts):
    assert extract_page("<h1>one</h1>" + "".join(parts), URL)["title"][0] == "one"


def test_memory_does_not_grow_with_the_pages_of_a_batch():
    page = "<p>" + "".join(f"<a href='/p/MLA{i}'>x</a>" for i in range(40))

    def peak(pages):
        html, urls = pa.array([page] * pages), pa.array([URL] * pages)
        parse = _parser({}, True).func
        tracemalloc.start()
        got = parse(html, urls)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert len(got) == pages and len(got[-1]["links"]) == 40
        return most

    peak(10)
    assert peak(2000) < 1.5 * peak(200)
