"""Storage: versioned tables keep the old version on a failed write,
snapshot writes replace only their own folders, retention and compaction keep
rows, a failing stage stops the daily run, and plans push work to the scan."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from pricetrail.operators import clean, merge
from pricetrail.plans import jobs
from pricetrail.plans import pipeline as P
from pricetrail.schemas import BRONZE_SCHEMA, RAW_SCHEMA, REGISTRY_SCHEMA
from pricetrail.sources import lake as L
from pricetrail.sources import workspace
from pricetrail.sources.tables import VersionedTable


def fresh(spark):
    return f"{workspace.checkpoint_root(spark)}/t-{uuid.uuid4().hex[:8]}"


def test_failed_write_keeps_previous_version(spark):
    t = VersionedTable(spark, fresh(spark), REGISTRY_SCHEMA).ensure()
    good = spark.createDataFrame([("MLA1", "u")], REGISTRY_SCHEMA)
    t.write(merge.enforce_not_null(good, ["listing_id", "url"], "listing_ids"))
    bad = spark.createDataFrame([("MLA2", None)], REGISTRY_SCHEMA)
    with pytest.raises(Exception):
        t.write(merge.enforce_not_null(bad, ["listing_id", "url"], "listing_ids"))
    assert [tuple(r) for r in t.read().collect()] == [("MLA1", "u")]


def raw_rows(spark, source, day, n):
    """Made-up raw rows of one source and run."""
    snap = dt.datetime(2024, 5, day, 6, 0, 0)
    rows = [(f"MLA{i}", f"https://x/MLA{i}", "t", None, "Nuevo", "1.000", None, "Acme", None, None, None,
             f"fp{i}", "1714543200", source, snap) for i in range(n)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_snapshot_writes_replace_only_their_folders(spark):
    root = fresh(spark)
    L.write_snapshots(raw_rows(spark, "acme", 1, 3), root)
    L.write_snapshots(raw_rows(spark, "acme", 2, 2), root)
    L.write_snapshots(raw_rows(spark, "acme", 2, 2), root)
    L.write_snapshots(raw_rows(spark, "zeta", 2, 1), root)
    got = L.read_snapshots(spark, root, RAW_SCHEMA).groupBy("source", "snapshot").count().collect()
    assert sorted(tuple(r) for r in got) == [
        ("acme", "2024-05-01_06-00-00", 3), ("acme", "2024-05-02_06-00-00", 2), ("zeta", "2024-05-02_06-00-00", 1),
    ]
    assert L.snapshots_in(spark, root).count() == 3
    assert sorted(L.snapshot_folders(spark, root)) == [
        ("acme", "2024-05-01_06-00-00"), ("acme", "2024-05-02_06-00-00"), ("zeta", "2024-05-02_06-00-00"),
    ]


def test_retention_and_compaction_keep_rows(spark, sf0001):
    raw = jobs.raw_listings(spark, sf0001)
    kept = jobs.retain_recent_snapshots(spark, sf0001)
    last = raw.select(F.max("snapshot_at")).first()[0]
    newest = {r.source: r.m for r in raw.groupBy("source").agg(F.max("snapshot_at").alias("m")).collect()}
    want = [r for r in raw.collect() if r.snapshot_at >= last - dt.timedelta(days=7) or r.snapshot_at == newest[r.source]]
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, want))
    root = fresh(spark)
    silver = clean.to_silver(raw)
    L.with_snapshot(silver).repartition(16).write.partitionBy("source", "snapshot").parquet(f"{root}/silver")
    compacted = L.compact(spark, f"{root}/silver", f"{root}/compacted", BRONZE_SCHEMA).select(*silver.columns)
    assert sorted(map(repr, compacted.collect())) == sorted(map(repr, silver.collect()))
    files = spark.read.parquet(f"{root}/compacted").select(F.input_file_name()).distinct().count()
    folders = silver.select("source", "snapshot_at").distinct().count()
    assert files <= folders


def test_daily_run_audits_every_stage_and_source(spark, sf0001):
    lake = P.Lake(fresh(spark))
    P.daily_run(spark, jobs.raw_listings(spark, sf0001), jobs.listing_state(spark, sf0001),
                jobs.listing_registry(spark, sf0001), lake).collect()
    audit = P.read_audit(spark, lake.audit).collect()
    sources = {r.source for r in jobs.raw_listings(spark, sf0001).select("source").distinct().collect()}
    for stage in ("bronze", "silver", "listings", "listing_ids", "price_updates"):
        assert {r.source for r in audit if r.stage == stage} == sources, stage
    assert all(r.level == "INFO" for r in audit)


def test_failing_stage_stops_the_run(spark, sf0001):
    lake = P.Lake(fresh(spark))
    raw = jobs.raw_listings(spark, sf0001)
    # a state holding a NULL price, made up for the test: the state write must fail
    bad_state = jobs.listing_state(spark, sf0001).withColumn("price", F.lit(None).cast("int"))
    with pytest.raises(P.StageFailed):
        P.daily_run(spark, raw, bad_state, jobs.listing_registry(spark, sf0001), lake)
    audit = P.read_audit(spark, lake.audit)
    levels = {(r.stage, r.level) for r in audit.collect()}
    assert ("listings", "ERROR") in levels and ("bronze", "INFO") in levels
    assert lake.price_updates(spark).current_version() is None
    assert lake.listing_ids(spark).current_version() is None


def test_newest_snapshot_filter_reaches_the_scan(spark, sf0001):
    df = jobs.union_latest_snapshots(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(snapshot_at), In(snapshot_at" in plan or "In(snapshot_at" in plan


def test_no_python_outside_page_parsing(spark, sf0001):
    for name in ("report_after_replay", "daily_change_counts", "snapshot_diff_counts", "items_to_raw_rows"):
        plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_read_snapshot_defaults_to_each_sources_newest(spark):
    root = fresh(spark)
    L.write_snapshots(raw_rows(spark, "acme", 1, 3), root)
    L.write_snapshots(raw_rows(spark, "acme", 2, 2), root)
    L.write_snapshots(raw_rows(spark, "zeta", 1, 1), root)
    got = L.read_snapshot(spark, root, RAW_SCHEMA).groupBy("source", "snapshot").count().collect()
    assert sorted(tuple(r) for r in got) == [("acme", "2024-05-02_06-00-00", 2), ("zeta", "2024-05-01_06-00-00", 1)]
    one = L.read_snapshot(spark, root, RAW_SCHEMA, source="acme", snapshot="2024-05-01_06-00-00").count()
    assert one == 3
    with pytest.raises(FileNotFoundError):
        L.read_snapshot(spark, root, RAW_SCHEMA, source="nobody")


def test_to_raw_fills_missing_fields(spark):
    df = spark.createDataFrame([("MLA1", 5, dt.datetime(2024, 5, 1))], "listing_id string, price int, snapshot_at timestamp")
    row = L.to_raw(df).first()
    assert row.listing_id == "MLA1" and row.price == "5" and row.title is None and L.to_raw(df).columns == RAW_SCHEMA.fieldNames()


def test_missing_source_snapshot_is_an_error(spark, sf0001):
    from pricetrail.sources import objects

    latest = objects.latest_snapshot(jobs.list_snapshots(spark, sf0001))
    some = latest.where("layer = 'raw'").first().source
    assert objects.require_sources(latest, "raw", [some]).count() == 1
    with pytest.raises(LookupError):
        objects.require_sources(latest, "raw", [some, "no-such-source"])
    assert jobs.latest_snapshot_per_source(spark, sf0001, "raw", [some]).count() == 1
    with pytest.raises(LookupError):
        jobs.latest_snapshot_per_source(spark, sf0001, "raw", ["no-such-source"])


def test_bucketed_state_is_not_shuffled_by_a_merge(spark, sf0001):
    from pricetrail.operators import runs

    lake = P.Lake(fresh(spark))
    table = lake.listings(spark)
    lake.publish(spark, {"listings": table.write(jobs.listing_state(spark, sf0001))})
    # a later session knows only the folder: forget the catalog entry
    spark.sql(f"DROP TABLE IF EXISTS {table._table_name(0)}")
    assert not workspace.exists(spark, f"{table.path}/v=00000001")
    state = lake.listings(spark).read()
    assert state.count() == jobs.listing_state(spark, sf0001).count()
    batch = runs.merge_batch(clean.to_silver(jobs.raw_listings(spark, sf0001)))
    plan = merge.upsert_with_previous(state, batch)._jdf.queryExecution().executedPlan().toString()
    scan_side = [line for line in plan.splitlines() if table._table_name(0) in line]
    assert scan_side and "Bucketed: true" in scan_side[0]
    # one shuffle: the batch's one-row-per-id aggregate, whose partitioning the join reuses
    assert plan.count("Exchange hashpartitioning") == 1


def test_newest_selection_of_many_sources_reaches_the_scan(spark):
    from pricetrail.operators import runs

    path = workspace.new_lake(spark, "many")
    spark.range(600).selectExpr(
        "concat('s', id % 300) as source", "timestamp_seconds(86400 * (id div 300 + id % 3)) as snapshot_at", "id").write.parquet(path)
    newest = runs.select_newest(spark.read.parquet(path))
    assert sorted(r["id"] for r in newest.collect()) == list(range(300, 600))
    assert "In(snapshot_at" in newest._jdf.queryExecution().executedPlan().toString()


def test_sources_with_quotes_and_spaces_keep_their_rows(spark, sf0001):
    from pricetrail.plans import pipeline

    raw = jobs.raw_listings(spark, sf0001).where("source in ('acmefon', 'zentro')").withColumn(
        "source", F.expr("if(source = 'zentro', \"o'neil\", 'acme ')"))
    newest, pairs = pipeline.newest_raw_and_pairs(raw)
    lake = pipeline.Lake(workspace.new_lake(spark, "names"))
    bronze = pipeline.write_bronze(spark, newest, lake, pairs)
    silver = pipeline.write_silver(spark, bronze, lake, pairs)
    assert bronze.count() == newest.count()
    assert {r["source"] for r in silver.select("source").distinct().collect()} == {"acme", "o'neil"}


@pytest.fixture
def named_lake(spark, sf0001):
    """Input tables whose busiest source has a name that folder names escape."""
    folder = workspace.new_lake(spark, "named")
    raw = jobs.raw_listings(spark, sf0001).withColumn("source", F.expr("if(source = 'zentro', \"o'neil: a/b\", source)"))
    raw.write.parquet(f"{folder}/raw_listings.parquet")
    return folder


def test_retention_finds_escaped_folders(spark, named_lake):
    raw = jobs.raw_listings(spark, named_lake)
    last = raw.agg(F.max("snapshot_at")).first()[0]
    newest = raw.groupBy("source").agg(F.max("snapshot_at").alias("newest"))
    want = raw.join(newest, "source").where((F.col("snapshot_at") >= F.lit(last - dt.timedelta(days=7))) | (F.col("snapshot_at") == F.col("newest")))
    assert jobs.retain_recent_snapshots(spark, named_lake).count() == want.count() < raw.count()


def test_rededupe_leaves_one_row_for_an_item_under_two_sources(spark):
    """All rows of zeta are copies of acme's, so its snapshot is left without rows."""
    folder = workspace.new_lake(spark, "copies")
    raw_rows(spark, "zeta", 1, 2).union(raw_rows(spark, "acme", 1, 3)).write.parquet(f"{folder}/raw_listings.parquet")
    rows = jobs.rededupe_raw_history(spark, folder).collect()
    assert sorted((r["listing_id"], r["source"]) for r in rows) == [("MLA0", "acme"), ("MLA1", "acme"), ("MLA2", "acme")]


def test_run_audit_counts_zeros(spark):
    folder = workspace.new_lake(spark, "audit")
    junk = raw_rows(spark, "zeta", 2, 2).withColumn("price", F.lit("Consultar"))
    raw_rows(spark, "acme", 1, 3).union(raw_rows(spark, "acme", 2, 1)).union(junk).write.parquet(f"{folder}/raw_listings.parquet")
    rows = jobs.run_audit(spark, folder).collect()
    assert sorted((r["snapshot_at"].day, r["source"], r["stage"], r["row_count"]) for r in rows) == [
        (1, "acme", "bronze", 3), (1, "acme", "raw", 3), (1, "acme", "silver", 3), (2, "acme", "bronze", 1), (2, "acme", "raw", 1), (2, "acme", "silver", 1),
        (2, "zeta", "bronze", 2), (2, "zeta", "raw", 2), (2, "zeta", "silver", 0)]
    assert {r["level"] for r in rows} == {"INFO"}


def test_snapshots_are_compared_in_one_filtered_scan(spark, sf0001):
    for job in (jobs.delisted_since_last_run, jobs.new_since_last_run, jobs.snapshot_diff_counts):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == 1 and "In(snapshot_at" in plan


def test_skew_safe_plans(spark, sf0001):
    """A listing or brand holding a large share of rows is reduced before any
    shuffle: one-row-per-key reductions aggregate partially, and top-k per
    brand limits each input partition first."""
    batches = jobs.run_batches(spark, sf0001)
    plan = batches._jdf.queryExecution().executedPlan().toString()
    assert "partial_max(struct(" in plan
    drops = jobs.top_price_drops(spark, sf0001)
    plan = drops._jdf.queryExecution().executedPlan().toString()
    partial = plan.find("WindowGroupLimit") != -1 and "Partial" in plan
    assert partial and plan.index("Partial") > plan.index("Exchange hashpartitioning(brand")
