"""Jobs that bring the gold tables up to date when something went wrong: merging
the sources that are sound while others failed, rebuilding all from the pages, and
mending a report that took spellings for changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.text import fingerprint, without_cents, without_hyphen
from pricetrail.operators import clean, extract, merge, report, runs
from pricetrail.plans.pipeline import Edition, Lake, append_audit, stamp
from pricetrail.schemas import BRONZE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, REGISTRY_REQUIRED, STATE_COLUMNS, STATE_REQUIRED
from pricetrail.sources import lake as L


def _silver_of(spark: SparkSession, lake: Lake, folders: list[tuple[str, str]]) -> DataFrame:
    """Silver rows of the given raw snapshots (source, snapshot) of a lake."""
    if not folders:
        return spark.createDataFrame([], BRONZE_SCHEMA)
    paths = L.snapshot_paths(spark, lake.raw)
    raw = L.read_snapshots_at(spark, lake.raw, RAW_SCHEMA, [paths[f] for f in folders])
    return clean.to_silver(raw.select(*RAW_COLUMNS))


def failed_sources(spark: SparkSession, lake: Lake, folders: dict[str, tuple[str, str]]) -> dict[str, str]:
    """Sources whose raw snapshot cannot be merged, with the error.

    All snapshots are checked in one plan. Only when it cannot read them are the
    sources checked one by one, to find those to blame.
    """
    def check(some: list[str]) -> dict[str, str]:
        rows = _silver_of(spark, lake, [folders[s] for s in some])
        whole = F.max(F.xxhash64(*rows.columns))  # so that every column is read
        bad = rows.groupBy("source").agg(F.count_if(F.col("observed_at").isNull()).alias("n"), whole.alias("_")).where("n > 0").collect()
        names = {s.strip(" "): s for s in some}  # silver trims them
        return {names[r["source"]]: f"observed_at is missing in {r['n']} rows" for r in bad}

    stored = L.snapshot_paths(spark, lake.raw)
    failed = {s: "the snapshot is missing" for s, f in folders.items() if f not in stored}
    rest = [s for s in folders if s not in failed]
    try:
        return failed | check(rest)
    except Exception:
        unreadable = {}
        for source in rest:
            try:
                failed |= check([source])
            except Exception as err:
                unreadable[source] = f"the snapshot cannot be read: {str(err).splitlines()[0][:300]}"
        if not unreadable:
            raise
        return failed | unreadable


def merge_sound_sources(spark: SparkSession, pairs: list[tuple[str, int]], start_state: DataFrame, lake: Lake) -> DataFrame:
    """Merges the raw snapshots (source, snapshot_at in epoch microseconds) of a lake
    into the state, leaving out the sources that fail.

    A source fails when its snapshot cannot be read or a silver row has no valid
    observed_at, which the state forbids. The others are merged in one plan, as if the
    failed ones had no rows. Returns, and appends to the run audit, one row per source
    with the listings it added and updated, or its error.
    """
    folders = {source: (source, stamp(us)) for source, us in pairs}
    failed = failed_sources(spark, lake, folders)
    good = sorted(set(folders) - set(failed))
    gold = Edition(spark, lake)
    state = gold.start("listings", merge.enforce_not_null(start_state.select(*STATE_COLUMNS), STATE_REQUIRED, "listings"))
    silver = _silver_of(spark, lake, [folders[s] for s in good])
    merged = merge.merge_outcomes(state, runs.merge_batch(silver), carried=("source",))
    seen = Observation()
    of = lambda source, outcome: (F.col("source") == source.strip(" ")) & (F.col("outcome") == outcome)
    counts = [F.count_if(of(s, o)).alias(f"{o}{n}") for n, s in enumerate(good) for o in ("inserted", "updated")]
    merged = merged.observe(seen, F.count(F.lit(1)).alias("rows"), *counts)
    gold.write("listings", merge.enforce_not_null(merged.select(*STATE_COLUMNS), STATE_REQUIRED, "listings"))
    found = seen.get

    rows = []
    for source, us in sorted(pairs):
        n = good.index(source) if source in good else None
        inserted, updated = (0, 0) if n is None else (found[f"inserted{n}"], found[f"updated{n}"])
        rows.append((source, us, "ERROR" if source in failed else "INFO", inserted, updated,
                     failed.get(source) or f"{inserted} listings added, {updated} updated"))
    out = spark.createDataFrame(rows, "source string, us bigint, level string, inserted bigint, updated bigint, message string").select(
        "source", F.timestamp_micros("us").alias("snapshot_at"), "level", "inserted", "updated", "message")
    append_audit(out.select("*", F.lit("listings").alias("stage"), (F.col("inserted") + F.col("updated")).alias("row_count")), lake.audit)
    gold.publish()
    return out


def pages_to_history(pages: DataFrame) -> DataFrame:
    """Raw rows of every run from its fetched pages: one per run and fingerprint, the
    first by (observed_at, source, url, page_id)."""
    priced = extract.listing_fields(pages).where(F.col("price").isNotNull())
    keyed = priced.withColumn("fingerprint", fingerprint("title", "price", "listing_id")).withColumn("_seen", F.col("observed_at").cast("bigint"))
    return runs.reduce_greatest(keyed, ["snapshot_at", "fingerprint"], ("_seen", "source", "url", "page_id"), least=True).select(*RAW_COLUMNS)


def rebuild_from_pages(spark: SparkSession, pages: DataFrame, start_state: DataFrame, start_registry: DataFrame, lake: Lake) -> DataFrame:
    """Rebuilds everything from stored pages, for instance after selectors were mended.

    Pages are parsed once. The lake gets new raw and silver snapshots of every run,
    then a state, registry and report that replay all runs from the start tables;
    these are published together. A second call gives the same report.
    """
    raw = pages_to_history(pages).checkpoint()
    L.replace_snapshots(raw, lake.raw, L.snapshot_folders(spark, lake.raw))
    L.replace_snapshots(clean.to_silver(raw), lake.silver, L.snapshot_folders(spark, lake.silver), sort_key="listing_id")
    silver = L.read_snapshots(spark, lake.silver, BRONZE_SCHEMA).drop("snapshot")
    return rebuild_gold(spark, silver, start_state, start_registry, lake).orderBy("status", "listing_id")


def rebuild_gold(spark: SparkSession, silver: DataFrame, start_state: DataFrame | None, start_registry: DataFrame, lake: Lake) -> DataFrame:
    """Replays every run of ``silver`` from the start tables (no state: from nothing) into
    a new state, registry and report, published together. Returns the report's rows."""
    gold = Edition(spark, lake)
    replayed = merge.replay_runs(runs.run_batches(silver), start_state).select(*STATE_COLUMNS)
    state = gold.write("listings", merge.enforce_not_null(replayed, STATE_REQUIRED, "listings"))
    gold.write("listing_ids", merge.enforce_not_null(merge.upsert_ids(start_registry, state), REGISTRY_REQUIRED, "listing_ids"))
    rows = gold.write("price_updates", report.report_rows(state))
    gold.publish()
    return rows


def mended_history(raw: DataFrame) -> DataFrame:
    """Silver rows in which an id's hyphen and a price's cents make no difference."""
    silver = clean.to_silver(raw.withColumn("price", without_cents("price")))
    return silver.withColumn("listing_id", without_hyphen("listing_id"))


def mended_state(state: DataFrame) -> DataFrame:
    """The state with one row for both spellings of an id: the later one by
    observed_at, in ties the one that had no hyphen."""
    spelled = state.withColumn("_plain", ~F.col("listing_id").startswith("MLA-")).withColumn("listing_id", without_hyphen("listing_id"))
    return runs.reduce_greatest(spelled, ["listing_id"], ("observed_at", "_plain")).drop("_plain")


def correct_report(spark: SparkSession, raw: DataFrame, start_state: DataFrame, lake: Lake) -> DataFrame:
    """Replaces state and report by ones that two faults no longer distort, and returns
    the entries of the uncorrected report that were false.

    A hyphen that comes and goes in an id made a known listing look new, and cents read
    as pesos made its price jump. An entry is false when the corrected report has none
    with the same id, previous price and price; the corrected state's prices stand
    beside it, NULL if it does not know the listing.
    """
    faulty = report.report_rows(merge.replay_runs(runs.run_batches(clean.to_silver(raw)), start_state))
    gold = Edition(spark, lake)
    replayed = merge.replay_runs(runs.run_batches(mended_history(raw)), mended_state(start_state)).select(*STATE_COLUMNS)
    state = gold.write("listings", merge.enforce_not_null(replayed, STATE_REQUIRED, "listings"))
    gold.write("price_updates", report.report_rows(state))
    gold.publish()
    # The report holds the state's changed and new rows, so one join with the state tells both.
    right = state.select(F.col("listing_id").alias("mended_id"), F.col("previous_price").alias("mended_previous_price"),
                         F.col("price").alias("mended_price"), report.is_changed_or_new().alias("_reported"))
    entries = faulty.select("listing_id", "previous_price", "price", without_hyphen("listing_id").alias("mended_id"))
    same = F.col("_reported") & F.col("previous_price").eqNullSafe(F.col("mended_previous_price")) & (F.col("price") == F.col("mended_price"))
    return entries.join(right, "mended_id", "left").where(~F.coalesce(same, F.lit(False))).select(
        "listing_id", "previous_price", "price", "mended_id", "mended_previous_price", "mended_price")
