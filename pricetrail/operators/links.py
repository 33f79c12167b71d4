"""The crawl's link graph: seed URLs, page links, their classes, and the
frontier a crawl reaches through the fetched pages.

Link targets are extracted by the page parser (relative references resolved
against the page URL); everything else here is native Spark: canonical URL
keys, classification, anti-joins and the breadth-first closure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.html import extract_fields

# Result pages to follow, then product pages to parse; the first rule wins.
PAGE_PATTERN = "/_Desde_[0-9]+"
PRODUCT_MARK = "/MLA"

# Placeholders of a search URL template and the settings column each takes.
PLACEHOLDERS = ("{brand}", "{condition}", "{page_number}", "{memory}", "{ram}")


def seed_urls(settings: DataFrame) -> DataFrame:
    """One start URL per settings row. Placeholders are first swapped for
    control characters, then filled, so inserted text is never rescanned for
    placeholders; unset facets (NULL) count as ''."""
    values = [
        F.col("source"), F.col("condition"), F.col("page_offset").cast("string"),
        F.coalesce(F.col("storage_facet"), F.lit("")), F.coalesce(F.col("ram_facet"), F.lit("")),
    ]
    url: Column = F.col("url_template")
    marks = [chr(1 + i) for i in range(len(PLACEHOLDERS))]
    for ph, m in zip(PLACEHOLDERS, marks):
        url = F.replace(url, F.lit(ph), F.lit(m))
    for m, v in zip(marks, values):
        url = F.replace(url, F.lit(m), v)
    return settings.select("source", "condition", url.alias("url"))


def page_links(pages: DataFrame) -> DataFrame:
    """Distinct absolute http(s) link targets of every page with a body."""
    bodies = pages.where(F.col("html").isNotNull()).select("page_id", "url", "html")
    parsed = bodies.select("page_id", "url", extract_fields("html", "url", {}, links=True).alias("_x"))
    return parsed.select("page_id", "url", F.explode(F.array_distinct("_x.links")).alias("target"))


def link_kind(target: Column | str) -> Column:
    target = F.col(target) if isinstance(target, str) else target
    return F.when(target.rlike(PAGE_PATTERN), F.lit("page")).when(target.contains(PRODUCT_MARK), F.lit("product"))


def classify_links(links: DataFrame) -> DataFrame:
    """Keeps links to result pages ('page') and products ('product')."""
    return links.select("page_id", "target", link_kind("target").alias("kind")).where(F.col("kind").isNotNull())


def canonical_key(url: Column | str) -> Column:
    """The URL without its fragment and with its query parameters sorted by
    name, then value; all other text unchanged."""
    url = F.col(url) if isinstance(url, str) else url
    no_frag = F.substring_index(url, "#", 1)
    has_query = no_frag.contains("?")
    base = F.substring_index(no_frag, "?", 1)
    query = F.substring(no_frag, F.length(base) + 2, 1 << 30)
    params = F.transform(
        F.split(query, "&"),
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("name"),
            F.when(p.contains("="), F.substring(p, F.length(F.substring_index(p, "=", 1)) + 2, 1 << 30)).otherwise(F.lit("")).alias("value"),
            p.alias("text"),
        ),
    )
    joined = F.array_join(F.transform(F.array_sort(params), lambda s: s["text"]), "&")
    return F.when(has_query, F.concat(base, F.lit("?"), joined)).otherwise(base)


def not_products(pages: DataFrame) -> DataFrame:
    """Fetched pages whose links a crawl follows. Filter before reading links, so
    that product pages are not parsed for nothing."""
    return pages.where(~F.col("url").contains(PRODUCT_MARK))


def followed_pages(pages: DataFrame) -> DataFrame:
    """Fetched pages that are not product pages, keyed canonically."""
    return not_products(pages).select("page_id", canonical_key("url").alias("key"))


def next_frontier(pages: DataFrame, classified: DataFrame) -> DataFrame:
    """One hop: classified targets of followed pages whose canonical key no
    fetched page has."""
    followed = followed_pages(pages).select("page_id")
    fetched = pages.select(canonical_key("url").alias("target_key")).distinct()
    cand = classified.join(followed, "page_id", "left_semi").select(canonical_key("target").alias("target_key"), "kind")
    return cand.join(fetched, "target_key", "left_anti").distinct()


def frontier_closure(seeds: DataFrame, pages: DataFrame, classified: DataFrame) -> DataFrame:
    """Everything reachable from the seed URLs through fetched pages, with the
    least hop count and the kind of the link that reached it first.

    Breadth first: each hop joins the newly reached keys with the followed
    pages that carry them and their classified links, then keeps keys not yet
    reached (ties at one depth resolved to the smaller kind). The edge list is
    built once; each hop's reached set is checkpointed to cut lineage, and a
    check for emptiness decides whether to go on. Products are reached but
    never followed. Needs the session's checkpoint directory.
    """
    edges = (
        classified.join(followed_pages(pages), "page_id")
        .select(F.col("key").alias("src"), canonical_key("target").alias("target_key"), "kind")
        .distinct()
    )
    edges = edges.checkpoint()
    reached = seeds.select(canonical_key("url").alias("target_key")).distinct().select(
        "target_key", F.lit(0).alias("depth"), F.lit("seed").alias("kind")
    )
    frontier = reached
    depth = 0
    while True:
        depth += 1
        step = (
            frontier.select(F.col("target_key").alias("src"))
            .join(edges, "src")
            .groupBy("target_key").agg(F.min("kind").alias("kind"))
            .join(reached.select("target_key"), "target_key", "left_anti")
            .select("target_key", F.lit(depth).alias("depth"), "kind")
        )
        step = step.checkpoint()
        if step.isEmpty():
            break
        reached = reached.unionByName(step).checkpoint()
        frontier = step
    fetched = pages.select(canonical_key("url").alias("target_key")).distinct().withColumn("fetched", F.lit(True))
    return reached.join(fetched, "target_key", "left").select(
        "target_key", F.col("depth").cast("int").alias("depth"), "kind", F.coalesce("fetched", F.lit(False)).alias("fetched")
    )
