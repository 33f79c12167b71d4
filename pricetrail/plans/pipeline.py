"""One daily run through every layer, the run audit, and SQL views.

A run is one Spark application with one plan per layer for all sources:
newest raw snapshots -> bronze -> silver -> state -> registry -> report.
Each stage reads what the previous stage wrote, so nothing is computed twice,
and each stage appends audit rows. A failed stage appends an ERROR row and
raises; later stages do not run.

The three gold tables change together. A run writes a new version of each and then
one small publication that names them; readers take the versions of the newest
publication. A run that fails before that leaves all three as they were.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricetrail.operators import clean, merge, report, runs
from pricetrail.schemas import (
    AUDIT_SCHEMA,
    BRONZE_SCHEMA,
    RAW_SCHEMA,
    REGISTRY_REQUIRED,
    REGISTRY_SCHEMA,
    REPORT_SCHEMA,
    STATE_COLUMNS,
    STATE_REQUIRED,
    STATE_SCHEMA,
)
from pricetrail.sources import lake as L
from pricetrail.sources import workspace
from pricetrail.sources.tables import VersionedTable


@dataclass(frozen=True)
class Lake:
    """Folder layout of one lake root."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"

    @property
    def audit(self) -> str:
        return f"{self.root}/run_audit"

    def listings(self, spark: SparkSession) -> VersionedTable:
        return self._gold(spark, "listings", STATE_SCHEMA, "listing_id")

    def listing_ids(self, spark: SparkSession) -> VersionedTable:
        return self._gold(spark, "listing_ids", REGISTRY_SCHEMA, "listing_id")

    def price_updates(self, spark: SparkSession) -> VersionedTable:
        return self._gold(spark, "price_updates", REPORT_SCHEMA)

    def _gold(self, spark: SparkSession, name: str, schema: StructType, key: str | None = None) -> VersionedTable:
        return VersionedTable(spark, f"{self.root}/{name}", schema, bucket_key=key,
                              published=lambda: self.current_versions(spark).get(name))

    def publications(self, spark: SparkSession) -> list[dict]:
        """Every publication, oldest first: ``versions`` by table name, and what the
        run that made it noted. There is one per run, so the list stays short."""
        folder = f"{self.root}/published"
        names = sorted(n for n in workspace.list_files(spark, folder) if n.endswith(".json") and not n.startswith("."))
        return [json.loads(workspace.read_text(spark, f"{folder}/{n}")) for n in names]

    def last_publication(self, spark: SparkSession) -> dict:
        folder = f"{self.root}/published"
        names = [n for n in workspace.list_files(spark, folder) if n.endswith(".json") and not n.startswith(".")]
        return json.loads(workspace.read_text(spark, f"{folder}/{max(names)}")) if names else {"versions": {}}

    def current_versions(self, spark: SparkSession) -> dict[str, int]:
        return self.last_publication(spark)["versions"]

    def publish(self, spark: SparkSession, versions: dict[str, int], **notes) -> None:
        """Makes the given versions current, all at once; other tables keep theirs."""
        folder = f"{self.root}/published"
        count = len([n for n in workspace.list_files(spark, folder) if n.endswith(".json") and not n.startswith(".")])
        entry = {"versions": self.current_versions(spark) | versions, **notes}
        workspace.write_text(spark, f"{folder}/{count:08d}.json", json.dumps(entry))


@dataclass
class Edition:
    """The gold tables as one run sees them: the versions it wrote itself, else the
    published ones. ``publish`` makes what it wrote current."""

    spark: SparkSession
    lake: Lake
    versions: dict[str, int] = field(default_factory=dict)

    def _table(self, name: str) -> VersionedTable:
        return getattr(self.lake, name)(self.spark)

    def read(self, name: str) -> DataFrame:
        return self._table(name).read(self.versions.get(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        self.versions[name] = self._table(name).write(df)
        return self.read(name)

    def start(self, name: str, df: DataFrame) -> DataFrame:
        """The table's rows; ``df`` when it has none yet."""
        exists = name in self.versions or self._table(name).current_version() is not None
        return self.read(name) if exists else self.write(name, df)

    def publish(self, **notes) -> None:
        self.lake.publish(self.spark, self.versions, **notes)


# --- audit -----------------------------------------------------------------


def audit_rows(counts: DataFrame, stage: str, level: str = "INFO") -> DataFrame:
    """Audit rows from per-(source, snapshot_at) ``row_count``s."""
    return counts.select(
        "snapshot_at", F.lit(stage).alias("stage"), "source", F.lit(level).alias("level"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.format_string("%s rows for %s at %s", F.lit(stage), F.col("source"), F.col("snapshot_at").cast("string")).alias("message"),
    )


def append_audit(rows: DataFrame, path: str) -> None:
    rows.select(*AUDIT_SCHEMA.fieldNames()).write.mode("append").parquet(path)


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).parquet(path)


def layer_counts(raw: DataFrame) -> DataFrame:
    """Rows per (snapshot_at, stage, source) for raw, bronze and silver, zeros
    included, in one pass over raw: bronze keeps every raw row and silver
    keeps the complete ones."""
    kept = clean.silver_condition()
    typed = clean.to_bronze(raw).select("source", "snapshot_at", kept.alias("_kept"))
    g = typed.groupBy("snapshot_at", "source").agg(
        F.count(F.lit(1)).alias("n_raw"), F.count_if("_kept").alias("n_silver")
    )
    stacked = g.selectExpr(
        "snapshot_at", "source",
        "stack(3, 'raw', n_raw, 'bronze', n_raw, 'silver', n_silver) as (stage, row_count)",
    )
    return stacked.select(
        "snapshot_at", "stage", "source", F.lit("INFO").alias("level"), F.col("row_count").cast("bigint").alias("row_count"),
        F.format_string("%s: %d rows", F.col("stage"), F.col("row_count")).alias("message"),
    )


def zero_filled(counts: DataFrame, universe: DataFrame | None) -> DataFrame:
    """Per-(source, snapshot_at) counts with a 0 for every pair of
    ``universe`` that has none, so a source with no rows still shows."""
    if universe is None:
        return counts
    return universe.select("source", "snapshot_at").distinct().join(counts, ["source", "snapshot_at"], "left").fillna(
        0, ["row_count"]
    )


def _error_row(spark: SparkSession, stage: str, err: Exception) -> DataFrame:
    return spark.createDataFrame(
        [(None, stage, None, "ERROR", None, f"{type(err).__name__}: {err}")], AUDIT_SCHEMA
    ).withColumn("snapshot_at", F.current_timestamp())


class StageFailed(RuntimeError):
    pass


def _stage(spark: SparkSession, lake: Lake, name: str, fn):
    try:
        return fn()
    except Exception as err:
        append_audit(_error_row(spark, name, err), lake.audit)
        raise StageFailed(f"stage {name} failed; later stages skipped") from err


# --- stages -------------------------------------------------------------------


def newest_raw(raw: DataFrame) -> DataFrame:
    """Each source's newest raw snapshot, selected by a literal predicate that
    reaches the scan (folder pruning on a lake, row-group skipping on files)."""
    return runs.select_newest(raw)


def newest_raw_and_pairs(raw: DataFrame) -> tuple[DataFrame, list[tuple[str, int]]]:
    """``newest_raw`` plus the collected (source, snapshot_at micros) pairs it
    selects, so later stages need not scan the data again to learn them."""
    pairs = runs.newest_snapshot_pairs(raw)
    return runs.select_newest(raw, pairs), pairs


def trimmed(pairs: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """The pairs with their sources as bronze stores them, without outer spaces."""
    return sorted({(source.strip(" "), us) for source, us in pairs})


def stamp(us: int) -> str:
    """The folder stamp of a run time in epoch microseconds."""
    moment = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)
    return moment.strftime("%Y-%m-%d_%H-%M-%S")


def write_bronze(spark: SparkSession, newest: DataFrame, lake: Lake,
                 pairs: list[tuple[str, int]] | None = None) -> DataFrame:
    """Cleans and types the given raw rows, replaces those sources' bronze
    data only, records row counts; returns the written rows. ``pairs`` (from
    ``newest_raw_and_pairs``) saves a pass over the rows to find the sources."""
    L.overwrite_sources(clean.to_bronze(newest), lake.bronze)
    if pairs is not None:
        sources = sorted({src for src, _ in trimmed(pairs)})
    else:
        sources = [r["source"] for r in newest.select(F.trim("source").alias("source")).distinct().collect()]
    written = L.read_sources(spark, lake.bronze, BRONZE_SCHEMA).where(F.col("source").isin(sources))
    counts = written.groupBy("source", "snapshot_at").agg(F.count(F.lit(1)).alias("row_count"))
    append_audit(audit_rows(counts, "bronze"), lake.audit)
    return written


def write_silver(spark: SparkSession, bronze: DataFrame, lake: Lake,
                 pairs: list[tuple[str, int]] | None = None) -> DataFrame:
    """Keeps complete bronze rows and writes them as silver snapshots sorted by
    listing id; earlier snapshots stay. Returns the written rows. ``pairs``
    names the (source, snapshot) folders without another pass over bronze."""
    silver = clean.drop_incomplete(bronze)
    if pairs is not None:
        folders = sorted({(src, stamp(us)) for src, us in trimmed(pairs)})
        universe = runs.pairs_frame(spark, trimmed(pairs))
    else:
        folders = [tuple(r) for r in L.with_snapshot(bronze).select("source", "snapshot").distinct().collect()]
        universe = bronze
    L.replace_snapshots(silver, lake.silver, folders, sort_key="listing_id")
    written = L.read_snapshot_folders(spark, lake.silver, BRONZE_SCHEMA, folders).drop("snapshot")
    counts = written.groupBy("source", "snapshot_at").agg(F.count(F.lit(1)).alias("row_count"))
    append_audit(audit_rows(zero_filled(counts, universe), "silver"), lake.audit)
    return written


def merge_state(spark: SparkSession, silver: DataFrame, start_state: DataFrame, lake: Lake,
                only_newer: bool = True, universe: DataFrame | None = None, edition: Edition | None = None) -> DataFrame:
    """Upserts the silver rows into the state table (created from
    ``start_state`` if it does not exist) as a new version; returns it. Rows
    merged per source are audited, zero for the (source, snapshot_at) pairs of
    ``universe`` that had none. Without an ``edition``, which its owner
    publishes, the version is published once it has been audited."""
    own = edition or Edition(spark, lake)
    state = own.start("listings", merge.enforce_not_null(start_state.select(*STATE_COLUMNS), STATE_REQUIRED, "listings"))
    batch = runs.merge_batch(silver)
    merged = merge.upsert_with_previous(state, batch, only_newer=only_newer)
    written = own.write("listings", merge.enforce_not_null(merged, STATE_REQUIRED, "listings"))
    counts = batch.groupBy("source", "snapshot_at").agg(F.count(F.lit(1)).alias("row_count"))
    append_audit(audit_rows(zero_filled(counts, universe), "listings"), lake.audit)
    if edition is None:
        own.publish()
    return written


def merge_registry(spark: SparkSession, state: DataFrame, start_registry: DataFrame, lake: Lake,
                   audit_counts: DataFrame | None = None, edition: Edition | None = None) -> DataFrame:
    """Upserts the state into the id registry (created from ``start_registry``
    if it does not exist) as a new version; returns it. ``audit_counts``
    (per source and run) are recorded for the stage when given."""
    own = edition or Edition(spark, lake)
    start = merge.enforce_not_null(start_registry.select("listing_id", "url"), REGISTRY_REQUIRED, "listing_ids")
    new = merge.upsert_ids(own.start("listing_ids", start), state)
    written = own.write("listing_ids", merge.enforce_not_null(new, REGISTRY_REQUIRED, "listing_ids"))
    if audit_counts is not None:
        append_audit(audit_rows(audit_counts, "listing_ids"), lake.audit)
    if edition is None:
        own.publish()
    return written


def replace_report(spark: SparkSession, state: DataFrame, lake: Lake, batch: DataFrame | None = None,
                   universe: DataFrame | None = None, edition: Edition | None = None) -> DataFrame:
    """Writes the report as a fresh version (rows and schema replaced) and
    returns it in status, listing_id order. With the run's ``batch``, records
    per source how many of its listings the report holds."""
    own = edition or Edition(spark, lake)
    written = own.write("price_updates", report.report_rows(state))
    if batch is not None:
        hits = batch.select("listing_id", "source", "snapshot_at").join(written.select("listing_id"), "listing_id", "left_semi")
        counts = hits.groupBy("source", "snapshot_at").agg(F.count(F.lit(1)).alias("row_count"))
        append_audit(audit_rows(zero_filled(counts, universe if universe is not None else batch), "price_updates"), lake.audit)
    if edition is None:
        own.publish()
    return written.orderBy("status", "listing_id")


def daily_run(spark: SparkSession, raw: DataFrame, start_state: DataFrame, start_registry: DataFrame,
              lake: Lake) -> DataFrame:
    """Newest raw snapshots through bronze, silver, state, registry and report;
    every stage appends audit rows per source. The gold tables change together,
    after the last stage."""
    edition = Edition(spark, lake)
    newest, pairs = newest_raw_and_pairs(raw)
    bronze = _stage(spark, lake, "bronze", lambda: write_bronze(spark, newest, lake, pairs))
    universe = runs.pairs_frame(spark, trimmed(pairs))
    silver = _stage(spark, lake, "silver", lambda: write_silver(spark, bronze, lake, pairs))
    state = _stage(spark, lake, "listings", lambda: merge_state(spark, silver, start_state, lake, universe=universe, edition=edition))
    batch = runs.merge_batch(silver)
    counts = zero_filled(batch.groupBy("source", "snapshot_at").agg(F.count(F.lit(1)).alias("row_count")), universe)
    _stage(spark, lake, "listing_ids", lambda: merge_registry(spark, state, start_registry, lake, counts, edition))
    rows = _stage(spark, lake, "price_updates", lambda: replace_report(spark, state, lake, batch, universe, edition))
    edition.publish()
    return rows


def register_views(spark: SparkSession, lake: Lake) -> list[str]:
    """Makes every stored layer queryable by name in SQL: raw, bronze, silver,
    listings, listing_ids and price_updates (those that exist)."""
    names = []
    readers = {
        "raw": (lake.raw, lambda p: L.read_snapshots(spark, p, RAW_SCHEMA)),
        "bronze": (lake.bronze, lambda p: L.read_sources(spark, p, BRONZE_SCHEMA)),
        "silver": (lake.silver, lambda p: L.read_snapshots(spark, p, BRONZE_SCHEMA)),
    }
    for name, (path, read) in readers.items():
        if workspace.exists(spark, path):
            read(path).createOrReplaceTempView(name)
            names.append(name)
    for name, table in (
        ("listings", lake.listings(spark)), ("listing_ids", lake.listing_ids(spark)),
        ("price_updates", lake.price_updates(spark)),
    ):
        if table.current_version() is not None:
            table.read().createOrReplaceTempView(name)
            names.append(name)
    return names
