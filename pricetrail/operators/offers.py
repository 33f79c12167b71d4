"""Comparing offers: listings of the same phone, offers that no other beats, sellers
of one catalog product, and phones named in titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions import text as T
from pricetrail.operators.runs import BATCH_ORDER, reduce_greatest

PHONE = ["brand", "model", "storage", "condition"]

#: A catalog page's id in a url, and a seller's number in its filters.
CATALOG_PATTERN = "/p/(MLA-?[0-9]+)"
SELLER_PATTERN = "seller_([0-9]+)"

#: Sizes as sellers write them, once spaces are gone and letters are small.
SIZE_PATTERN = r"^[0-9]{1,6}(gb|tb)\z"

#: Bits of the largest size, 999999 tb in gb.
SIZE_BITS = 30

#: Tasks over which the offers of one catalog id are spread.
SPREAD = 32


def best_offer_per_phone(batch: DataFrame) -> DataFrame:
    """The cheapest listing of each phone beside the phone's median price.

    ``batch`` holds one row per listing. Phones are told apart by brand, model,
    storage and condition in lower case without whitespace, the model without the
    brand at its start. Rows that lack one of the four or have no price above 0 are
    left out. The median is the lower one of an even number. It comes from counts of
    equal prices, which tasks merge, so no phone's rows are gathered in one place.
    """
    spelled = batch.select("listing_id", "url", "price", *[T.compact_text(c).alias(c) for c in PHONE])
    model = F.when(F.col("model").startswith(F.col("brand")), F.substring("model", F.length("brand") + 1, F.lit(1 << 30))).otherwise(F.col("model"))
    phones = spelled.withColumn("model", model).where(" and ".join(f"{c} != ''" for c in PHONE) + " and price > 0")
    return phones.groupBy(*PHONE).agg(
        F.count(F.lit(1)).alias("listings"),
        F.expr("percentile_disc(0.5) within group (order by price)").cast("int").alias("median_price"),
        F.min(F.struct("price", "listing_id", "url")).alias("best"),
    ).select(*PHONE, "listings", "median_price", F.col("best.price").alias("lowest_price"), "best.listing_id", "best.url")


def seller_offers(silver: DataFrame) -> DataFrame:
    """Per run, every offer under a shared catalog id, with the price range of that id.

    The catalog id, the offer (parameter ``item``) and the seller are read from the
    url. An offer found repeatedly in a run counts once, by its latest row. The price
    ranges return to their offers by a join that spreads the offers of one catalog id
    over many tasks, since one id can hold a tenth of all rows.
    """
    found = silver.select(
        "snapshot_at", F.regexp_extract("url", CATALOG_PATTERN, 1).alias("catalog_id"), T.query_parameter("url", "item").alias("offer_id"),
        F.regexp_substr(T.query_parameter("url", "pdp_filters"), F.lit(SELLER_PATTERN)).alias("seller"), *BATCH_ORDER, "title", "price")
    offers = reduce_greatest(found.where("catalog_id != '' and offer_id != ''"), ["snapshot_at", "catalog_id", "offer_id"], (*BATCH_ORDER, "title", "price"))
    ranges = offers.groupBy("snapshot_at", "catalog_id").agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    ranges = ranges.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    spread = offers.withColumn("_part", F.pmod(F.xxhash64("offer_id"), F.lit(SPREAD)).cast("int"))
    return spread.join(ranges, ["snapshot_at", "catalog_id", "_part"]).select(
        "snapshot_at", "catalog_id", "offer_id", F.substring("seller", len("seller_") + 1, 1 << 30).alias("seller"), "price", "min_price", "max_price")


def size_gb(c: str) -> Column:
    """'128 GB' as 128 and '1 TB' as 1024; NULL for any other text."""
    text = T.compact_text(c)
    number = F.substring(text, F.lit(1), F.length(text) - 2).try_cast("int")
    return F.when(text.rlike(SIZE_PATTERN), number * F.when(text.endswith("tb"), 1024).otherwise(1))


def best_value_offers(batch: DataFrame) -> DataFrame:
    """The listings that no other of the same condition beats on price, storage and RAM.

    ``batch`` holds one row per listing. One listing beats another when it is nowhere
    worse and somewhere better; equal ones stay side by side. Rows without a condition,
    a readable storage and RAM, or a price above 0 are left out.

    Only the lowest price of each (condition, storage, RAM) can stay, so the search
    runs over these few rows.
    """
    offers = batch.select("listing_id", T.compact_text("condition").alias("condition"), "brand", "model",
                          size_gb("storage").alias("storage_gb"), size_gb("ram").alias("ram_gb"), "price", "url")
    offers = offers.where("condition != '' and storage_gb is not null and ram_gb is not null and price > 0")
    spec = ["condition", "storage_gb", "ram_gb"]
    cheapest = offers.groupBy(*spec).agg(F.min("price").alias("price"))
    return offers.join(_unbeaten(cheapest), [*spec, "price"], "left_semi")


def _unbeaten(cheapest: DataFrame) -> DataFrame:
    """Rows for which no row with as much storage and RAM costs as little.

    Comparing every two rows is avoided by halving the range of RAM sizes again and
    again. All sizes above a given one are the upper halves beside the lower halves it
    lies in, at most one for each bit. In every half, a running minimum from the
    largest storage down gives the lowest price among rows with as much storage.
    """
    spec = ["condition", "storage_gb", "ram_gb"]
    half = lambda bit: F.shiftright("ram_gb", bit)
    halves = F.array(*[F.struct(F.lit(b).alias("bit"), half(b).alias("half"), (half(b) % 2 == 1).alias("upper")) for b in range(SIZE_BITS)])
    spread = cheapest.select(*spec, "price", F.inline(halves))
    # An upper half offers its rows to the lower half beside it.
    pair = Window.partitionBy("condition", "bit", F.expr("half div 2")).orderBy(F.desc("storage_gb"))
    rival = F.min(F.when(F.col("upper"), F.col("price"))).over(pair.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    more_ram = spread.withColumn("rival", rival).where("not upper").groupBy(*spec, "price").agg(F.min("rival").alias("rival"))
    same_ram = Window.partitionBy("condition", "ram_gb").orderBy(F.desc("storage_gb")).rowsBetween(Window.unboundedPreceding, -1)
    return (more_ram.withColumn("larger", F.min("price").over(same_ram))
            .where("(rival is null or rival > price) and (larger is null or larger > price)").select(*spec, "price"))


def known_phones(silver: DataFrame) -> DataFrame:
    """The distinct phones that listings name in full, as (phone, n_words): the words of
    the brand, then those of the model without the brand at its start."""
    words = silver.select(T.words("brand").alias("brand"), T.words("model").alias("model")).distinct()
    n = F.size("brand")
    repeated = F.slice("model", F.lit(1), n) == F.col("brand")
    model = F.when(repeated, F.slice("model", n + 1, F.size("model"))).otherwise(F.col("model"))
    named = words.where("size(brand) > 0 and size(model) > 0").withColumn("model", model).where("size(model) > 0")
    return named.select(F.array_join(F.concat("brand", "model"), " ").alias("phone"), F.size(F.concat("brand", "model")).alias("n_words")).distinct()


def phones_from_titles(batches: DataFrame, silver: DataFrame) -> DataFrame:
    """The phone that each listing without a brand or model names in its title.

    ``batches`` holds one row per run and listing, ``silver`` the rows that phones are
    learnt from. A title names a phone when it holds the phone's words side by side;
    the phone with most words counts, then the leftmost. NULL if it names none.

    Runs of title words meet the phones in a join on the text. Only runs as long as
    some phone are formed; the distinct lengths are a handful of numbers.
    """
    phones = known_phones(silver)
    lengths = sorted(r["n_words"] for r in phones.select("n_words").distinct().collect())
    nameless = lambda c: F.coalesce(F.size(T.words(c)) <= 0, F.lit(True))
    unnamed = batches.where(nameless("brand") | nameless("model")).select("listing_id", "snapshot_at", "title")
    titles = unnamed.select("title").distinct().withColumn("words", T.words("title"))
    runs = titles.select("title", "words", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("n")).where("size(words) >= n")
    runs = runs.select("title", "n", "words", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("n") + 1)).alias("at"))
    runs = runs.select("title", "n", "at", F.array_join(F.slice("words", F.col("at"), F.col("n")), " ").alias("phone"))
    found = runs.join(phones.select("phone"), "phone").groupBy("title").agg(F.max(F.struct("n", -F.col("at"), "phone"))["phone"].alias("phone"))
    return unnamed.join(found, "title", "left").select("listing_id", "snapshot_at", "title", "phone")
