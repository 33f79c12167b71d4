"""Ready-to-run jobs over a folder of input tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the input tables
as ``<name>.parquet`` (raw_listings, listing_state, listing_registry,
storage_objects, ...), and returns a DataFrame. Jobs that store layers write
them into a fresh lake under the session's checkpoint directory and return
what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.text import fingerprint
from pricetrail.operators import clean, extract, history, links, merge, offers, price_index, report, runs, stats
from pricetrail.plans import pipeline as P
from pricetrail.plans import recovery, standing
from pricetrail.schemas import (
    BRONZE_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
    REGISTRY_REQUIRED,
    STATE_COLUMNS,
    STATE_REQUIRED,
)
from pricetrail.sources import lake as L
from pricetrail.sources import objects, workspace
from pricetrail.sources.tables import read_input


# --- inputs --------------------------------------------------------------------


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows of every run, in canonical column order."""
    return read_input(spark, data_dir, "raw_listings").select(*RAW_COLUMNS)


def listing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing state to start from."""
    return read_input(spark, data_dir, "listing_state").select(*STATE_COLUMNS)


def listing_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id registry to start from."""
    return read_input(spark, data_dir, "listing_registry").select("listing_id", "url")


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row of every snapshot, cleaned, typed and filtered to silver."""
    return clean.to_silver(raw_listings(spark, data_dir))


def run_batches(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Per run, one silver row per listing id (optionally narrowed)."""
    return runs.run_batches(silver_rows(spark, data_dir), columns)


def _utc(t: dt.datetime):
    """A timestamp literal for a naive datetime read as UTC, whatever the
    session or process time zone."""
    return F.make_timestamp(
        F.lit(t.year), F.lit(t.month), F.lit(t.day), F.lit(t.hour), F.lit(t.minute),
        F.lit(t.second + t.microsecond / 1e6).cast("decimal(16,6)"), F.lit("UTC"),
    )


def _lake(spark: SparkSession) -> P.Lake:
    return P.Lake(workspace.new_lake(spark))


# --- layers ----------------------------------------------------------------------


def raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's newest raw snapshot cleaned and typed into bronze; only
    those sources' bronze data is replaced, and row counts are audited."""
    lake = _lake(spark)
    newest, pairs = P.newest_raw_and_pairs(raw_listings(spark, data_dir))
    return P.write_bronze(spark, newest, lake, pairs).select(*BRONZE_SCHEMA.fieldNames())


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete bronze rows of each source's newest snapshot, stored as a
    silver snapshot per source and run, sorted by listing id."""
    lake = _lake(spark)
    newest, pairs = P.newest_raw_and_pairs(raw_listings(spark, data_dir))
    bronze = P.write_bronze(spark, newest, lake, pairs)
    return P.write_silver(spark, bronze, lake, pairs).select(*BRONZE_SCHEMA.fieldNames())


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: every raw snapshot cleaned, typed and filtered into silver in
    one job, stored partitioned by source and snapshot."""
    lake = _lake(spark)
    L.write_snapshots(silver_rows(spark, data_dir), lake.silver, sort_key="listing_id")
    return L.read_snapshots(spark, lake.silver, BRONZE_SCHEMA).select(*BRONZE_SCHEMA.fieldNames())


def rejected_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: raw rows silver drops, with the reason, stored per source
    and run."""
    lake = _lake(spark)
    rejected = clean.rejected_rows(raw_listings(spark, data_dir))
    L.write_snapshots(rejected, lake.rejected)
    cols = ["listing_id", "source", "snapshot_at", "fingerprint", "raw_price", "reason"]
    return spark.read.schema(L.with_snapshot(rejected).schema).option("basePath", lake.rejected).parquet(lake.rejected).select(*cols)


def write_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores raw rows as one snapshot folder per source and run; a rewrite of
    the same batch replaces its own folders and adds nothing."""
    lake = _lake(spark)
    L.write_snapshots(raw_listings(spark, data_dir), lake.raw)
    return L.read_snapshots(spark, lake.raw, RAW_SCHEMA).select(*RAW_COLUMNS, "snapshot")


def union_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw rows of each source's own newest snapshot, read through a
    predicate that reaches the scan."""
    return P.newest_raw(raw_listings(spark, data_dir))


def retain_recent_snapshots(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                            days: int = 7) -> DataFrame:
    """Retention over a raw lake: keeps snapshots at or after ``as_of - days``
    (``as_of`` defaults to the newest run) and always each source's newest;
    removes the other snapshot folders, then returns the remaining rows."""
    lake = _lake(spark)
    L.write_snapshots(raw_listings(spark, data_dir), lake.raw)
    stored = L.read_snapshots(spark, lake.raw, RAW_SCHEMA)
    cutoff = _utc(as_of) if as_of is not None else stored.select(F.max("snapshot_at")).scalar()
    snaps = stored.select("source", "snapshot", "snapshot_at").distinct()
    kept = runs.retained(snaps, cutoff, days).select("source", "snapshot")
    dropped = [(r["source"], r["snapshot"]) for r in snaps.join(kept, ["source", "snapshot"], "left_anti").collect()]
    L.drop_snapshot_folders(spark, lake.raw, dropped, lake.root)
    return L.read_snapshots(spark, lake.raw, RAW_SCHEMA).select(*RAW_COLUMNS)


# --- state, registry, report ----------------------------------------------------


def _newest_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.to_silver(P.newest_raw(raw_listings(spark, data_dir)))


def merge_run_into_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts every source's newest silver snapshot into the state (created
    from listing_state), storing the result as a new version."""
    lake = _lake(spark)
    return P.merge_state(spark, _newest_silver(spark, data_dir), listing_state(spark, data_dir), lake)


def merge_despite_failed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges every source's newest snapshot into the state but those of failed
    sources, and says for each source what it changed or why it failed."""
    lake = _lake(spark)
    newest, pairs = P.newest_raw_and_pairs(raw_listings(spark, data_dir))
    L.write_snapshots(newest, lake.raw)
    return recovery.merge_sound_sources(spark, pairs, listing_state(spark, data_dir), lake)


def correct_false_report_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces state and report by ones in which an id's hyphen and a price's cents
    make no difference, and returns the report entries that were false."""
    return recovery.correct_report(spark, raw_listings(spark, data_dir), listing_state(spark, data_dir), _lake(spark))


def merge_run_unconditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unconditional merge: every batch id found in the state is updated,
    whatever its time."""
    batch = runs.merge_batch(_newest_silver(spark, data_dir))
    merged = merge.upsert_with_previous(listing_state(spark, data_dir), batch, only_newer=False)
    return merge.enforce_not_null(merged, STATE_REQUIRED, "listings")


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges listing_state into listing_registry and stores a new version."""
    lake = _lake(spark)
    return P.merge_registry(spark, listing_state(spark, data_dir), listing_registry(spark, data_dir), lake)


def registry_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry links that the next registry merge would replace."""
    return merge.link_changes(listing_registry(spark, data_dir), listing_state(spark, data_dir))


def check_gold_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the state's and the registry's required columns."""
    return merge.null_counts(listing_state(spark, data_dir), "listing_state", STATE_REQUIRED).unionByName(
        merge.null_counts(listing_registry(spark, data_dir), "listing_registry", REGISTRY_REQUIRED)
    )


def price_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of new and repriced listings over listing_state, stored as a
    fresh table version and delivered in status, listing_id order."""
    lake = _lake(spark)
    return P.replace_report(spark, listing_state(spark, data_dir), lake)


def listing_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each listing's latest price rose, fell or held since the previous run, or is new."""
    return report.price_trends(listing_state(spark, data_dir))


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily run: bronze, silver, state, registry and report."""
    lake = _lake(spark)
    return P.daily_run(spark, raw_listings(spark, data_dir), listing_state(spark, data_dir),
                       listing_registry(spark, data_dir), lake)


def daily_runs_on_standing_lake(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Runs the daily job for every stored run that the lake at ``root`` has not
    completed, and summarises all completed runs. By default the lake is a new one."""
    lake = P.Lake(root) if root else _lake(spark)
    return standing.run_pending(spark, raw_listings(spark, data_dir), listing_state(spark, data_dir),
                                listing_registry(spark, data_dir), lake)


def expire_table_versions(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, days: int = 7,
                          root: str | None = None) -> DataFrame:
    """Brings a standing lake up to date, then removes the versions of its gold tables
    that were replaced more than ``days`` before ``as_of`` (UTC; default: the newest run).
    Returns the versions that remain."""
    lake = P.Lake(root) if root else _lake(spark)
    daily_runs_on_standing_lake(spark, data_dir, lake.root)
    last = as_of.replace(tzinfo=dt.timezone.utc) if as_of else None
    us = round(last.timestamp() * 1_000_000) if last else max(run["run"] for run in standing.completed_runs(spark, lake))
    return standing.expire_versions(spark, lake, us, days)


def register_layer_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs a daily run, registers every layer as a SQL view, and returns a
    SQL query over the views: the row count of each."""
    lake = _lake(spark)
    L.write_snapshots(raw_listings(spark, data_dir), lake.raw)
    P.daily_run(spark, L.read_snapshots(spark, lake.raw, RAW_SCHEMA).drop("snapshot"),
                listing_state(spark, data_dir), listing_registry(spark, data_dir), lake).count()
    names = P.register_views(spark, lake)
    sql = " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names)
    return spark.sql(sql)


# --- replay and time travel -------------------------------------------------------


def replay_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state after merging every stored run in time order."""
    return merge.replay_runs(run_batches(spark, data_dir), listing_state(spark, data_dir)).select(*STATE_COLUMNS)


def rebuild_state_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery: the state rebuilt from the stored runs alone, stored as a new
    version of a fresh state table."""
    lake = _lake(spark)
    rebuilt = merge.replay_runs(run_batches(spark, data_dir)).select(*STATE_COLUMNS)
    edition = P.Edition(spark, lake)
    edition.write("listings", merge.enforce_not_null(rebuilt, STATE_REQUIRED, "listings"))
    edition.publish()
    return lake.listings(spark).read()


DEFAULT_AS_OF = dt.datetime(2024, 5, 14, 23, 59, 59)


def state_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The state as it stood after the last run at or before ``as_of`` (UTC)."""
    limit = _utc(as_of)
    batches = run_batches(spark, data_dir).where(F.col("snapshot_at") <= limit)
    return merge.replay_runs(batches, listing_state(spark, data_dir)).select(*STATE_COLUMNS)


def report_after_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new-or-repriced report on the state left by merging every stored run in order."""
    return report.price_updates(replay_all_runs(spark, data_dir))


def _report_rows_after_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.report_rows(replay_all_runs(spark, data_dir))


def _last_run(spark: SparkSession, data_dir: str):
    return raw_listings(spark, data_dir).select(F.max("snapshot_at")).scalar()


def stale_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows of listings absent from the latest run."""
    seen = silver_rows(spark, data_dir).where(F.col("snapshot_at") == _last_run(spark, data_dir)).select("listing_id").distinct()
    return _report_rows_after_replay(spark, data_dir).join(seen, "listing_id", "left_anti").select(
        "listing_id", "status", "price", "previous_price", "entered_at"
    )


def fresh_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows whose change was accepted at the latest run."""
    last = run_batches(spark, data_dir, []).where(F.col("snapshot_at") == _last_run(spark, data_dir)).select(
        "listing_id", F.col("observed_at").alias("entered_at")
    )
    return _report_rows_after_replay(spark, data_dir).join(last, ["listing_id", "entered_at"], "left_semi").orderBy(
        "status", "listing_id"
    )


def top_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand, the ten steepest price cuts in the report after replaying every run."""
    return report.top_price_drops(_report_rows_after_replay(spark, data_dir))


def rebuild_report_from_pages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every run rebuilt from its fetched pages, through raw and silver snapshots and
    the gold tables to the report."""
    lake = P.Lake(root) if root else _lake(spark)
    return recovery.rebuild_from_pages(spark, fetched_pages(spark, data_dir), listing_state(spark, data_dir),
                                       listing_registry(spark, data_dir), lake)


# --- history analyses -------------------------------------------------------------


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing and run, the price and the price at the listing's previous appearance."""
    return history.price_history(run_batches(spark, data_dir, ["price"]))


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price change between consecutive appearances, with its size and direction."""
    return history.price_change_events(price_history(spark, data_dir))


def listing_presence_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: first and last run seen, runs seen, price range, and whether it is in the latest run."""
    return history.presence_spans(price_history(spark, data_dir), _last_run(spark, data_dir))


def delisted_since_last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, listings of its previous snapshot missing from its newest one."""
    return history.delisted_since_last_run(raw_listings(spark, data_dir))


def new_since_last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, listings of its newest snapshot missing from its previous one."""
    return history.new_since_last_run(raw_listings(spark, data_dir))


def snapshot_diff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, listings added, removed, repriced and unchanged between its last two snapshots."""
    return history.snapshot_diff_counts(raw_listings(spark, data_dir))


def listing_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each listing's price and attributes, with the time it was valid."""
    return history.version_history(run_batches(spark, data_dir), listing_state(spark, data_dir))


def advertised_discount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product page that shows a crossed-out price, whether the listing ever cost that much."""
    pages = extract.listing_fields(fetched_pages(spark, data_dir), list_price=extract.LIST_PRICE)
    return history.discount_check(pages.where(F.col("list_price").isNotNull()), silver_rows(spark, data_dir))


def listing_reappearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that vanished for one or more runs and came back, with the gap
    and the price change across it."""
    return history.reappearances(price_history(spark, data_dir), history.run_ordinals(raw_listings(spark, data_dir)))


def price_drop_alerts(spark: SparkSession, data_dir: str, min_drop_pct: float = 10.0) -> DataFrame:
    """Price cuts of at least ``min_drop_pct`` percent at the latest run."""
    return history.price_drop_alerts(price_change_events(spark, data_dir), _last_run(spark, data_dir), min_drop_pct)


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, listings found under more than one searched source, to size
    duplicate crawling work."""
    return history.source_overlap(raw_listings(spark, data_dir))


def listing_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing, how often its price changed over the stored runs and how
    wide its price range is, to flag unstable offers."""
    return history.price_volatility(price_history(spark, data_dir))


def daily_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, rows new, up, down or unchanged against the previous price (or the starting state's)."""
    return history.daily_change_counts(price_history(spark, data_dir), listing_state(spark, data_dir))


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, the runs it missed while others ran, and how many of its runs came later."""
    return history.missed_runs(raw_listings(spark, data_dir))


def duplicate_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with several silver rows in one run, and whether the copies disagree."""
    return history.duplicate_listing_rows(silver_rows(spark, data_dir))


def hyphen_variant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing numbers that occur both with and without the hyphen."""
    return history.hyphen_variant_ids(raw_listings(spark, data_dir))


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stage, source and run for raw, bronze and silver, appended to
    an audit table and read back."""
    lake = _lake(spark)
    P.append_audit(P.layer_counts(raw_listings(spark, data_dir)), lake.audit)
    return P.read_audit(spark, lake.audit)


# --- statistics ----------------------------------------------------------------------


def brand_model_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, brand and model: listings and lowest, highest and mean price."""
    return stats.brand_model_price_stats(run_batches(spark, data_dir, ["brand", "model", "price"]))


def approx_price_quantiles_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per brand and model over silver."""
    return stats.approx_price_quantiles(silver_rows(spark, data_dir))


def approx_distinct_listings_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct listings per run and source (exact for small groups)."""
    return stats.approx_distinct_listings(silver_rows(spark, data_dir))


def shipping_mix_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and source, silver rows with free and with paid shipping."""
    return stats.shipping_mix(silver_rows(spark, data_dir))


def best_offer_per_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest current listing of each phone, and the phone's median price."""
    return offers.best_offer_per_phone(runs.merge_batch(_newest_silver(spark, data_dir)))


def best_value_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A buyer's shortlist: current listings that no other beats on price, storage and RAM together."""
    batch = runs.merge_batch(_newest_silver(spark, data_dir))
    columns = ["listing_id", "condition", "brand", "model", "storage_gb", "ram_gb", "price", "url"]
    return offers.best_value_offers(batch).select(*columns)


def phones_from_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phone that each listing without a brand or model names in its title."""
    return offers.phones_from_titles(run_batches(spark, data_dir, ["brand", "model"]), silver_rows(spark, data_dir))


def phone_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each brand's prices moved from run to run, whichever listings came, went or missed runs."""
    return price_index.phone_price_index(run_batches(spark, data_dir, ["brand", "price"]))


def seller_offers_on_catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the offers under each shared catalog id, with the id's price range."""
    return offers.seller_offers(silver_rows(spark, data_dir))


# --- raw history migration ----------------------------------------------------------


def rededupe_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrates a raw lake to the plain fingerprint: one row per run and new
    fingerprint, the least by (observed_at as integer, source, url); each
    snapshot is rewritten in place of the old one."""
    lake = _lake(spark)
    L.write_snapshots(raw_listings(spark, data_dir), lake.raw)
    stored = L.read_snapshots(spark, lake.raw, RAW_SCHEMA).drop("snapshot")
    keyed = stored.withColumn("fingerprint", fingerprint("title", "price", "listing_id")).withColumn(
        "_obs", F.col("observed_at").try_cast("bigint")
    )
    one = runs.reduce_greatest(keyed, ["snapshot_at", "fingerprint"], ("_obs", "source", "url"), least=True)
    # Materialise before overwriting the folders the plan reads from.
    migrated = one.select(*RAW_COLUMNS).checkpoint()
    L.replace_snapshots(migrated, lake.raw, L.snapshot_folders(spark, lake.raw))
    return L.read_snapshots(spark, lake.raw, RAW_SCHEMA).select(*RAW_COLUMNS)


# --- object listing -------------------------------------------------------------------


def list_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid dated snapshot folders found in the lake's object listing, with object counts and bytes."""
    return objects.list_snapshots(read_input(spark, data_dir, "storage_objects"))


def latest_snapshot_per_source(spark: SparkSession, data_dir: str, layer: str | None = None,
                               sources: list[str] | None = None) -> DataFrame:
    """Newest valid snapshot per (layer, source). With ``layer`` and
    ``sources``, only those, and an error when one of them has none."""
    latest = objects.latest_snapshot(list_snapshots(spark, data_dir))
    if layer is not None and sources is not None:
        return objects.require_sources(latest, layer, sources)
    return latest


def list_stored_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources with at least one valid snapshot, per layer."""
    return objects.list_sources(list_snapshots(spark, data_dir))



# --- crawl side ------------------------------------------------------------------------


def fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fetched pages."""
    return read_input(spark, data_dir, "fetched_pages")


def pages_with_listing_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched pages whose URL carries a listing id, with the id."""
    return extract.pages_with_listing_id(fetched_pages(spark, data_dir)).select("page_id", "url", "listing_id")


def stamp_page_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fetched page's URL and fetch time as whole epoch seconds text."""
    return extract.stamp_provenance(fetched_pages(spark, data_dir)).select("page_id", "url", "observed_at")


def page_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned heading texts of every fetched page, and the first as title."""
    return extract.page_headings(fetched_pages(spark, data_dir))


def page_price_shipping_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price text, shipping banner and condition of every fetched page."""
    return extract.page_price_shipping_condition(fetched_pages(spark, data_dir))


def page_spec_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage, brand, line, model and RAM from the specification blocks of every page."""
    return extract.page_spec_fields(fetched_pages(spark, data_dir))


def custom_page_fields(spark: SparkSession, data_dir: str, fields=extract.EXTRA_FIELDS) -> DataFrame:
    """Fields of the caller's choice from every fetched page: by default the crossed-out
    price, the price's cents and the detailed model."""
    return extract.custom_page_fields(fetched_pages(spark, data_dir), fields)


def extract_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine listing fields of each product page, with its id and fetch time."""
    return extract.listing_fields(fetched_pages(spark, data_dir))


def extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and source: pages, and how many yield an id, a title and a price."""
    return extract.extraction_health(fetched_pages(spark, data_dir))


def items_to_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped item matches flattened and deduplicated into raw rows, written
    as one raw snapshot per source and run, and read back."""
    lake = _lake(spark)
    L.write_snapshots(extract.items_to_raw_rows(read_input(spark, data_dir, "scraped_items")), lake.raw)
    return L.read_snapshots(spark, lake.raw, RAW_SCHEMA).select(*RAW_COLUMNS)


def pages_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole crawl-side job: fetched product pages parsed, flattened and
    deduplicated into raw rows, written as one snapshot per source and run."""
    lake = _lake(spark)
    L.write_snapshots(extract.pages_to_raw(fetched_pages(spark, data_dir)), lake.raw)
    return L.read_snapshots(spark, lake.raw, RAW_SCHEMA).select(*RAW_COLUMNS)


def seed_search_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The start URL of every configured search."""
    return links.seed_urls(read_input(spark, data_dir, "search_settings"))


def extract_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct absolute link targets of every fetched page."""
    return links.page_links(fetched_pages(spark, data_dir))


def classify_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page links sorted into result pages to follow and product pages to parse."""
    return links.classify_links(extract_page_links(spark, data_dir))


def crawl_next_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One crawl hop: classified links of followed pages that no fetched page covers."""
    pages = fetched_pages(spark, data_dir)
    return links.next_frontier(pages, links.classify_links(links.page_links(links.not_products(pages))))


def crawl_frontier_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything a crawl from the seed URLs reaches through the fetched pages, with hop counts."""
    workspace.checkpoint_root(spark)
    pages = fetched_pages(spark, data_dir).select("page_id", "url", "html")
    classified = links.classify_links(links.page_links(links.not_products(pages)))
    seeds = seed_search_urls(spark, data_dir)
    return links.frontier_closure(seeds, pages.drop("html"), classified)
