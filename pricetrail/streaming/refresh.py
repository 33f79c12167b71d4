"""Incremental refresh: raw snapshots arriving in a lake are folded into the
listing state, the id registry and the report with Structured Streaming.

The stream reads new raw files (a file source over the snapshot lake, its
progress kept in a checkpoint), and each micro-batch runs the batch pipeline
on what arrived: clean to silver, reduce to one row per listing and run,
fold those runs into the current state (a join on the bucketed state, so
only the micro-batch is shuffled), then write new versions of the
state, registry and report and append audit rows.

The gold tables themselves are the streaming state, so no watermark or state
store is needed. A micro-batch may hold part of a run, several runs or a run seen
before. The newest run stays open: its rows are kept, and so is the version of the
state from before it. The next micro-batch starts from that version and merges the
kept rows together with the new ones, so a run whose files arrive in two batches
counts as one merge. Rows of closed runs change nothing, as a merge needs a later
observed_at, and neither does a batch that is replayed after a crash. The final
state equals merging every run once, in order, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetrail.operators import clean, merge, report, runs
from pricetrail.plans.pipeline import Edition, Lake, append_audit, audit_rows
from pricetrail.schemas import BRONZE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, REGISTRY_REQUIRED, STATE_COLUMNS, STATE_REQUIRED
from pricetrail.sources import lake as L
from pricetrail.sources import workspace


def raw_stream(spark: SparkSession, raw_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New raw snapshot files under a lake root, as a stream."""
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType(
        [f for f in RAW_SCHEMA.fields if f.name != "source"]
        + [StructField("source", StringType()), StructField("snapshot", StringType())]
    )
    reader = spark.readStream.schema(schema).option("basePath", raw_root)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(raw_root)


def fold_batch(spark: SparkSession, batch: DataFrame, lake: Lake, start_state: DataFrame,
               start_registry: DataFrame) -> None:
    """Folds one micro-batch of raw rows into the gold tables."""
    gold, last = Edition(spark, lake), lake.last_publication(spark)
    silver = clean.to_silver(batch.select(*RAW_COLUMNS))
    counts = silver.groupBy("source", F.unix_micros("snapshot_at").alias("us")).agg(F.count(F.lit(1)).alias("row_count")).collect()
    if not counts:  # nothing that a run could merge
        return
    before = gold.start("listings", merge.enforce_not_null(start_state.select(*STATE_COLUMNS), STATE_REQUIRED, "listings"))
    closed = last.get("before_open_run", gold.versions.get("listings", last["versions"].get("listings")))
    registry = gold.start("listing_ids", merge.enforce_not_null(
        start_registry.select("listing_id", "url"), REGISTRY_REQUIRED, "listing_ids"))
    if "open_rows" in last:
        before = lake.listings(spark).read(closed)
        silver = silver.unionByName(spark.read.schema(BRONZE_SCHEMA).parquet(last["open_rows"]))
    rows = runs.run_batches(silver)

    newest = max(last.get("open_run", 0), *[r["us"] for r in counts])
    is_open = F.unix_micros("snapshot_at") == newest
    if any(us < newest for us in [last.get("open_run", newest), *[r["us"] for r in counts]]):
        done = merge.fold_runs(before, rows.where(~is_open)).select(*STATE_COLUMNS)
        before = gold.write("listings", merge.enforce_not_null(done, STATE_REQUIRED, "listings"))
        closed = gold.versions["listings"]
    open_rows = workspace.new_folder(f"{lake.root}/open_run")
    rows.where(is_open).select(*BRONZE_SCHEMA.fieldNames()).write.parquet(open_rows)
    merged = merge.fold_runs(before, spark.read.schema(BRONZE_SCHEMA).parquet(open_rows)).select(*STATE_COLUMNS)
    state = gold.write("listings", merge.enforce_not_null(merged, STATE_REQUIRED, "listings"))
    gold.write("listing_ids", merge.enforce_not_null(merge.upsert_ids(registry, state), REGISTRY_REQUIRED, "listing_ids"))
    gold.write("price_updates", report.report_rows(state))
    found = spark.createDataFrame(counts, "source string, us bigint, row_count bigint")
    append_audit(audit_rows(found.withColumn("snapshot_at", F.timestamp_micros("us")), "listings"), lake.audit)
    gold.publish(open_run=newest, open_rows=open_rows, before_open_run=closed)


def start_refresh(spark: SparkSession, raw_root: str, lake: Lake, checkpoint: str, start_state: DataFrame,
                  start_registry: DataFrame, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts the refresh over everything available now; it stops by itself
    once caught up. Restarting with the same checkpoint resumes after the last
    committed micro-batch."""
    stream = raw_stream(spark, raw_root, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(lambda df, _id: fold_batch(spark, df, lake, start_state, start_registry))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_refresh(spark: SparkSession, raw_root: str, lake: Lake, checkpoint: str, start_state: DataFrame,
                start_registry: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the refresh until caught up and returns the current state."""
    q = start_refresh(spark, raw_root, lake, checkpoint, start_state, start_registry, max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return lake.listings(spark).read()


def write_run(raw: DataFrame, raw_root: str) -> None:
    """Adds raw snapshots to the lake the refresh reads."""
    L.write_snapshots(raw, raw_root)
