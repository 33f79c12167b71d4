"""Analyses over the stored history of runs: price lags, change events,
presence spans, snapshot diffs, daily counts and missed runs.

Inputs are silver rows of any number of runs, or their per-run batches
(``runs.run_batches``); outputs are ordinary DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.pricing import change_pct
from pricetrail.operators.clean import to_silver, typed_price
from pricetrail.operators.merge import accepted_rows
from pricetrail.operators.runs import previous_and_newest, reduce_greatest, snapshot_filter


def price_history(batches: DataFrame) -> DataFrame:
    """Per listing and run, the price and the price at the listing's previous
    appearance (gaps do not matter; NULL for the first appearance).

    The lag window partitions by listing id; each group holds one row per run
    the listing appeared in."""
    w = Window.partitionBy("listing_id").orderBy("snapshot_at")
    return batches.select(
        "listing_id", "snapshot_at", "price", "observed_at",
        F.lag("snapshot_at").over(w).alias("previous_snapshot_at"),
        F.lag("price").over(w).alias("previous_price"),
    )


def price_change_events(history: DataFrame) -> DataFrame:
    """Every price change between consecutive appearances, with its size."""
    return history.where(
        F.col("previous_price").isNotNull() & (F.col("previous_price") != F.col("price"))
    ).select(
        "listing_id", "snapshot_at", "previous_snapshot_at", "previous_price", "price",
        change_pct("price", "previous_price").alias("change_pct"),
        F.when(F.col("price") > F.col("previous_price"), F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )


def presence_spans(history: DataFrame, last_run) -> DataFrame:
    """First and last run, runs seen and price range per listing.

    ``last_run`` is a Column holding the greatest run of the whole table (a
    scalar subquery, evaluated once)."""
    spans = history.groupBy("listing_id").agg(
        F.min("snapshot_at").alias("first_seen"),
        F.max("snapshot_at").alias("last_seen"),
        F.count(F.lit(1)).alias("runs_seen"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return spans.withColumn("in_last_run", F.coalesce(F.col("last_seen") == last_run, F.lit(False)))


def _last_two_snapshots(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each source's newest and previous snapshot time, and per (source, listing_id)
    what the source showed at both: ``newest`` and ``previous`` hold the price and time
    of the greatest silver row by (observed_at, fingerprint, url), or are NULL.

    The times, one row per source, are collected and become a literal filter, so one
    scan reads the two snapshots alone and one aggregation compares them.
    """
    times = [r for r in previous_and_newest(raw).select(
        "source", F.unix_micros("newest_snapshot_at").alias("newest"), F.unix_micros("previous_snapshot_at").alias("previous")).collect()]
    newest = [(r["source"], r["newest"]) for r in times]
    previous = [(r["source"], r["previous"]) for r in times if r["previous"] is not None]
    rows = to_silver(raw.where(snapshot_filter(newest + previous)))
    row = F.struct("observed_at", "fingerprint", "url", "price", "snapshot_at")
    is_newest = snapshot_filter([(source.strip(" "), us) for source, us in newest])  # silver trims names
    shown = rows.groupBy("source", "listing_id").agg(
        F.max(F.when(is_newest, row)).alias("newest"), F.max(F.when(~is_newest, row)).alias("previous"))
    snaps = raw.sparkSession.createDataFrame([(s.strip(" "), n, p) for s, n, p in times], "source string, newest bigint, previous bigint")
    return snaps.select("source", F.timestamp_micros("previous").alias("previous_snapshot_at"),
                        F.timestamp_micros("newest").alias("newest_snapshot_at")), shown


def delisted_since_last_run(raw: DataFrame) -> DataFrame:
    """Per source, listings in its previous snapshot but not in its newest."""
    _, shown = _last_two_snapshots(raw)
    return shown.where("newest is null").select(
        "source", "listing_id", F.col("previous.snapshot_at").alias("previous_snapshot_at"), F.col("previous.price").alias("last_price"))


def new_since_last_run(raw: DataFrame) -> DataFrame:
    """Per source, listings in its newest snapshot but not in its previous."""
    _, shown = _last_two_snapshots(raw)
    return shown.where("previous is null").select("source", "listing_id", "newest.snapshot_at", "newest.price")


def snapshot_diff_counts(raw: DataFrame) -> DataFrame:
    """Per source with two or more snapshots: listings added, removed,
    repriced and unchanged between its previous and newest snapshot."""
    snaps, shown = _last_two_snapshots(raw)
    before, now = F.col("previous.price"), F.col("newest.price")
    counts = shown.groupBy("source").agg(
        F.count_if(before.isNull()).alias("added"), F.count_if(now.isNull()).alias("removed"),
        F.count_if(before != now).alias("repriced"), F.count_if(before == now).alias("unchanged"))
    return snaps.where("previous_snapshot_at is not null").join(counts, "source", "left").select(
        "source", "previous_snapshot_at", "newest_snapshot_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "repriced", "unchanged")],
    )


def daily_change_counts(history: DataFrame, state: DataFrame) -> DataFrame:
    """Per run: rows new, up, down or same against the reference price (the
    previous appearance's price, else the starting state's price)."""
    ref = history.join(state.select("listing_id", F.col("price").alias("_state_price")), "listing_id", "left")
    ref_price = F.coalesce(F.col("previous_price"), F.col("_state_price"))
    return ref.groupBy("snapshot_at").agg(
        F.count_if(ref_price.isNull()).alias("new_count"),
        F.count_if(F.col("price") > ref_price).alias("up_count"),
        F.count_if(F.col("price") < ref_price).alias("down_count"),
        F.count_if(F.col("price") == ref_price).alias("same_count"),
    )


def missed_runs(raw: DataFrame) -> DataFrame:
    """Per source, the runs it missed while other sources ran, and how many of
    its own runs came after each miss.

    Each source carries the array of its runs and compares it with the array
    of all runs (a scalar subquery). Both arrays are as long as the number of
    runs, which grows by one a day, not with the rows, and no source x run
    grid is formed.
    """
    pairs = raw.select("source", "snapshot_at").distinct()
    all_runs = pairs.select(F.sort_array(F.collect_set("snapshot_at"))).scalar()
    per_source = pairs.groupBy("source").agg(F.collect_set("snapshot_at").alias("own"))
    missed = per_source.select(
        "source", "own", F.explode(F.array_except(all_runs, F.col("own"))).alias("snapshot_at")
    )
    behind = F.size(F.filter("own", lambda r: r > F.col("snapshot_at")))
    return missed.select("source", "snapshot_at", behind.cast("bigint").alias("runs_behind"))


def duplicate_listing_rows(silver: DataFrame) -> DataFrame:
    """Listings with two or more silver rows in one run, with how many rows,
    distinct prices and distinct sources the copies have."""
    g = silver.groupBy("listing_id", "snapshot_at").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("price").alias("distinct_prices"),
        F.count_distinct("source").alias("source_count"),
    )
    return g.where(F.col("row_count") >= 2)


_ID_FORM = r"^MLA(-?)([0-9]+)\z"


def hyphen_variant_ids(raw: DataFrame) -> DataFrame:
    """Listing numbers that occur both as MLA-digits and as MLAdigits."""
    forms = raw.where(F.col("listing_id").rlike(_ID_FORM)).select(
        F.regexp_extract("listing_id", _ID_FORM, 2).alias("digits"),
        (F.regexp_extract("listing_id", _ID_FORM, 1) == "-").alias("hyphen"),
    )
    g = forms.groupBy("digits").agg(
        F.count_if("hyphen").alias("hyphen_rows"), F.count_if(~F.col("hyphen")).alias("plain_rows")
    )
    return g.where((F.col("hyphen_rows") > 0) & (F.col("plain_rows") > 0))


def run_ordinals(raw: DataFrame) -> DataFrame:
    """Each distinct run with its position (1 = first). One row per run, so
    the global numbering sorts a handful of rows, never the data."""
    runs = raw.select("snapshot_at").distinct()
    return runs.withColumn("run_no", F.row_number().over(Window.orderBy("snapshot_at")))


def reappearances(history: DataFrame, ordinals: DataFrame) -> DataFrame:
    """Listings that were absent from one or more runs and came back: per
    return, the runs missed in between and the price change across the gap.

    ``ordinals`` has one row per run, few enough to send to every task; a shuffle by
    run time would put all rows of a run into one."""
    ordinals = F.broadcast(ordinals)
    at = ordinals.select("snapshot_at", F.col("run_no").alias("_now"))
    before = ordinals.select(F.col("snapshot_at").alias("previous_snapshot_at"), F.col("run_no").alias("_then"))
    back = history.where(F.col("previous_snapshot_at").isNotNull()).join(at, "snapshot_at").join(before, "previous_snapshot_at")
    return back.where(F.col("_now") - F.col("_then") > 1).select(
        "listing_id", "snapshot_at", "previous_snapshot_at",
        (F.col("_now") - F.col("_then") - 1).cast("bigint").alias("missed_runs"),
        "previous_price", "price", change_pct("price", "previous_price").alias("change_pct"),
    )


def price_drop_alerts(events: DataFrame, last_run, min_drop_pct: float = 10.0) -> DataFrame:
    """Price cuts of at least ``min_drop_pct`` percent seen at the latest run,
    for notifying buyers; cuts from a price of 0 have no percent and are left out."""
    return events.where(
        (F.col("snapshot_at") == last_run) & (F.col("direction") == "down") & (F.col("change_pct") <= -min_drop_pct)
    ).select("listing_id", "snapshot_at", "previous_snapshot_at", "previous_price", "price", "change_pct")


def source_overlap(raw: DataFrame) -> DataFrame:
    """Per run: distinct listings found, how many were found under more than
    one searched source, and how many raw rows those repeated finds cost.
    Two aggregations: per (run, listing), then per run; both combine
    map-side."""
    per_listing = raw.groupBy("snapshot_at", "listing_id").agg(
        F.count_distinct("source").alias("_sources"), F.count(F.lit(1)).alias("_rows")
    )
    return per_listing.groupBy("snapshot_at").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("_sources") > 1).alias("multi_source_listings"),
        F.sum(F.when(F.col("_sources") > 1, F.col("_rows")).otherwise(F.lit(0))).cast("bigint").alias("multi_source_rows"),
    )


def price_volatility(history: DataFrame) -> DataFrame:
    """Per listing over the stored runs: runs seen, how many times the price
    changed between consecutive appearances, lowest and highest price, and the
    spread as a percent of the lowest (NULL when the lowest is 0)."""
    changed = F.col("previous_price").isNotNull() & (F.col("previous_price") != F.col("price"))
    g = history.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("runs_seen"),
        F.count_if(changed).alias("price_changes"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return g.withColumn("spread_pct", change_pct("max_price", "min_price"))


#: What a listing's version is made of; its url and previous price are not part of it.
VERSION_COLUMNS = ["price", "brand", "product_line", "model", "storage", "ram", "condition", "shipping"]


def version_history(runs: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Every version of a listing's price and attributes with the time it was valid.

    ``runs`` holds one row per (snapshot_at, listing_id). A version is a stretch of
    successive state rows with equal values (NULL equals NULL); it starts at its first
    row's observed_at and ends where the next one starts. Rows that a merge ignores
    are no state rows, so late ones open no version, and neither does an absence.
    """
    w = Window.partitionBy("listing_id").orderBy("_origin", "_run")
    values = F.struct(*VERSION_COLUMNS)
    changed = ~values.eqNullSafe(F.lag(values).over(w))
    starts = accepted_rows(runs, state).withColumn("_changed", changed).where("_changed")
    return starts.select(
        "listing_id", F.col("observed_at").alias("valid_from"), F.lead("observed_at").over(w).alias("valid_to"), *VERSION_COLUMNS)


def highest_price_before(silver: DataFrame, asked: DataFrame) -> DataFrame:
    """For each (listing_id, snapshot_at) of ``asked`` the listing's highest price in
    any earlier run, NULL if it was in none.

    An as-of join without pairs: both sides are reduced to one row per listing and
    run, put in one sequence per listing, and a running maximum passes along it. At
    the same time questions come before prices, so a run never answers its own.
    """
    questions = asked.select("listing_id", "snapshot_at").distinct().select("*", F.lit(0).alias("kind"), F.lit(None).cast("int").alias("price"))
    prices = silver.groupBy("listing_id", "snapshot_at").agg(F.max("price").alias("price"))
    w = Window.partitionBy("listing_id").orderBy("snapshot_at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sequence = questions.unionByName(prices.withColumn("kind", F.lit(1)))
    return sequence.withColumn("highest_price", F.max("price").over(w)).where("kind = 0").select("listing_id", "snapshot_at", "highest_price")


def discount_check(advertised: DataFrame, silver: DataFrame) -> DataFrame:
    """Was a page's crossed-out price ever charged before? ``advertised`` holds pages
    with listing_id, snapshot_at, and price and list_price as text.

    ``genuine`` when the listing cost at least the list price in an earlier run,
    ``inflated`` when it never did, ``unknown`` without a list price or earlier runs.
    """
    pages = advertised.select("page_id", "listing_id", "snapshot_at", typed_price("price").alias("price"), typed_price("list_price").alias("list_price"))
    verdict = (F.when(F.col("list_price").isNull() | F.col("highest_price").isNull(), "unknown")
               .when(F.col("highest_price") >= F.col("list_price"), "genuine").otherwise("inflated"))
    return pages.join(highest_price_before(silver, pages), ["listing_id", "snapshot_at"]).select(
        *pages.columns, "highest_price", verdict.alias("verdict"))
