"""A lake that lasts: daily runs that start from the gold tables the run before
left, and the clean-up of versions that later runs replaced.

Each run publishes its versions of the state, the registry and the report together
with its own summary (see ``pricetrail.plans.pipeline.Lake``). These publications
are the ledger of completed runs: a run that is in it is never repeated, and one that
failed is not in it, so the next call begins with that run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators import clean, merge, report, runs
from pricetrail.plans.pipeline import Edition, Lake, stamp
from pricetrail.schemas import BRONZE_SCHEMA, REGISTRY_REQUIRED, STATE_COLUMNS, STATE_REQUIRED
from pricetrail.sources import lake as L

COUNTS = ["inserted", "updated", "state_rows", "registry_rows", "new_rows", "changed_rows"]
#: Names of the gold tables in reports about them.
TABLES = {"listings": "state", "listing_ids": "registry", "price_updates": "report"}


def completed_runs(spark: SparkSession, lake: Lake) -> list[dict]:
    """The ledger: publications made by runs, in the order of their runs."""
    return [p for p in lake.publications(spark) if p.get("run") is not None]


def run_summaries(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row per completed run: what it inserted and updated, and the tables' sizes."""
    rows = [(p["run"], *[p[c] for c in COUNTS]) for p in completed_runs(spark, lake)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} bigint" for c in ["us", *COUNTS]))
    return df.select(F.timestamp_micros("us").alias("snapshot_at"), *COUNTS)


def write_silver_runs(spark: SparkSession, raw: DataFrame, snapshots: dict[int, list[tuple[str, str]]], lake: Lake) -> None:
    """Writes the silver snapshots of all the given runs in one pass over the raw rows.
    ``snapshots`` holds each run's (source, stamp) pairs."""
    rows = raw.where(F.col("snapshot_at").isin([F.timestamp_micros(F.lit(us)) for us in snapshots]))
    L.replace_snapshots(clean.to_silver(rows), lake.silver, sorted({p for pairs in snapshots.values() for p in pairs}), sort_key="listing_id")


def merge_one_run(spark: SparkSession, silver: DataFrame, us: int, lake: Lake) -> None:
    """Carries the silver rows of one run (``snapshot_at`` in epoch microseconds) through
    state, registry and report. The counts are observed while the tables are written."""
    gold = Edition(spark, lake)
    of_state, of_registry, of_report = Observation(), Observation(), Observation()
    count = lambda condition, name: F.count_if(condition).alias(name)
    merged = merge.merge_outcomes(gold.read("listings"), runs.merge_batch(silver)).observe(
        of_state, count(F.col("outcome") == "inserted", "inserted"), count(F.col("outcome") == "updated", "updated"),
        F.count(F.lit(1)).alias("state_rows"))
    state = gold.write("listings", merge.enforce_not_null(merged.select(*STATE_COLUMNS), STATE_REQUIRED, "listings"))
    ids = merge.upsert_ids(gold.read("listing_ids"), state).observe(of_registry, F.count(F.lit(1)).alias("registry_rows"))
    gold.write("listing_ids", merge.enforce_not_null(ids, REGISTRY_REQUIRED, "listing_ids"))
    gold.write("price_updates", report.report_rows(state).observe(
        of_report, count(F.col("status") == "new", "new_rows"), count(F.col("status") == "changed", "changed_rows")))
    gold.publish(run=us, **of_state.get, **of_registry.get, **of_report.get)


def run_pending(spark: SparkSession, raw: DataFrame, start_state: DataFrame, start_registry: DataFrame, lake: Lake) -> DataFrame:
    """Runs every stored run that the lake has not completed, oldest first.

    The start tables serve a new lake only. The raw rows are read once for all runs, into
    silver snapshots; each run then reads its own. A run merges the snapshots taken at its own
    time; sources that missed it add nothing, as their older rows were merged before.
    Returns the summaries of all completed runs. When a run fails, the tables stay as
    the run before left them, and the next call resumes with the failed one.
    """
    if not lake.current_versions(spark):
        gold = Edition(spark, lake)
        gold.write("listings", merge.enforce_not_null(start_state.select(*STATE_COLUMNS), STATE_REQUIRED, "listings"))
        gold.write("listing_ids", merge.enforce_not_null(start_registry.select("listing_id", "url"), REGISTRY_REQUIRED, "listing_ids"))
        gold.publish()
    done = {p["run"] for p in completed_runs(spark, lake)}
    sources: dict[int, set[str]] = {}
    for r in raw.select(F.unix_micros("snapshot_at").alias("us"), "source").distinct().collect():  # a row per run and source
        sources.setdefault(r["us"], set()).add(r["source"].strip(" "))
    pending = {us: [(source, stamp(us)) for source in sorted(sources[us])] for us in sorted(set(sources) - done)}
    if pending:
        write_silver_runs(spark, raw, pending, lake)
    paths = L.snapshot_paths(spark, lake.silver)
    for us, pairs in pending.items():
        stored = [paths[p] for p in pairs if p in paths]  # a snapshot without complete rows may have no folder
        silver = L.read_snapshots_at(spark, lake.silver, BRONZE_SCHEMA, stored) if stored else spark.createDataFrame([], BRONZE_SCHEMA)
        # runs within one second share their folders
        merge_one_run(spark, silver.where(F.col("snapshot_at") == F.timestamp_micros(F.lit(us))), us, lake)
    return run_summaries(spark, lake)


def expire_versions(spark: SparkSession, lake: Lake, as_of_us: int, days: int = 7) -> DataFrame:
    """Removes gold table versions that were replaced more than ``days`` before
    ``as_of_us`` (epoch microseconds); returns the versions that remain, with their rows.

    A version is replaced at the time of the next run; the last run's stays. What
    remains can be read as it stood at any time since then. Catalog entries go with
    the versions. Files go only if this process wrote them: those of earlier
    processes are left for the storage's own life-cycle rules.
    """
    published = lake.publications(spark)
    cutoff = as_of_us - days * 86_400_000_000
    kept = []
    for name, label in TABLES.items():
        table = getattr(lake, name)(spark)
        with_table = [p for p in published if name in p["versions"]]
        for entry, following in zip(with_table, [*with_table[1:], None]):
            version = entry["versions"][name]
            if following is not None and following["run"] < cutoff:
                if version in table.committed_versions():
                    table.drop_version(version)
            elif entry.get("run") is not None:
                kept.append(table.read(version).agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(label).alias("table_name"), F.timestamp_micros(F.lit(entry["run"])).alias("snapshot_at"), "row_count"))
    if not kept:
        return spark.createDataFrame([], "table_name string, snapshot_at timestamp, row_count bigint")
    out = kept[0]
    for df in kept[1:]:
        out = out.unionAll(df)
    return out
