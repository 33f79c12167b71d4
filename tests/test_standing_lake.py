"""Daily runs on a lasting lake, worked out by hand on made-up rows of three runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricetrail.operators import merge, runs
from pricetrail.operators.clean import to_silver
from pricetrail.plans import pipeline as P
from pricetrail.plans import standing
from pricetrail.schemas import RAW_SCHEMA, REGISTRY_SCHEMA, STATE_COLUMNS, STATE_SCHEMA
from pricetrail.sources import workspace

DAYS = [dt.datetime(2024, 5, d, 6) for d in (1, 2, 12)]
# (listing, price) by run and source; zeta misses the second run
PRICES = [
    {"acme": [("MLA1", "100"), ("MLA2", "200")], "zeta": [("MLA3", "300")]},
    {"acme": [("MLA1", "110"), ("MLA4", "400")]},
    {"acme": [("MLA1", "110"), ("MLA2", "junk")], "zeta": [("MLA3", "270"), ("MLA5", "5")]},
]


def raw_rows(spark, until=3, broken=False):
    rows = []
    for day, sources in zip(DAYS[:until], PRICES):
        seen = str(int(day.replace(tzinfo=dt.timezone.utc).timestamp()) + 60)
        for source, listings in sources.items():
            rows += [(i, f"https://x/{i}", "title", None, "Nuevo", price, None, "Acme", None, None, None, f"fp{i}{day}",
                      "never" if broken and day == DAYS[-1] else seen, source, day) for i, price in listings]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture
def start(spark):
    old = dt.datetime(2024, 4, 1)
    state = spark.createDataFrame([("MLA1", None, 90, *[None] * 7, "https://x/old", old), ("MLA9", 1, 2, *[None] * 7, "https://x/MLA9", old)], STATE_SCHEMA)
    return state, spark.createDataFrame([("MLA1", "https://x/old"), ("MLA8", "https://x/MLA8")], REGISTRY_SCHEMA)


WANT = [  # inserted, updated, state rows, registry rows, new, changed
    (2, 1, 4, 5, 2, 2),
    (1, 1, 5, 6, 3, 2),
    (1, 2, 6, 7, 3, 2),
]


def summary(df):
    return [tuple(r)[1:] for r in df.orderBy("snapshot_at").collect()]


def test_separate_calls_carry_prices_forward(spark, start):
    lake = P.Lake(workspace.new_lake(spark, "standing"))
    assert summary(standing.run_pending(spark, raw_rows(spark, 1), *start, lake)) == WANT[:1]
    # a later call knows only the folder; its start tables are not used
    again = P.Lake(lake.root)
    assert summary(standing.run_pending(spark, raw_rows(spark), start[0].limit(0), start[1].limit(0), again)) == WANT
    state = {r["listing_id"]: (r["previous_price"], r["price"]) for r in again.listings(spark).read().collect()}
    assert state == {"MLA1": (110, 110), "MLA2": (None, 200), "MLA3": (300, 270), "MLA4": (None, 400), "MLA5": (None, 5), "MLA9": (1, 2)}
    replayed = merge.replay_runs(runs.run_batches(to_silver(raw_rows(spark))), start[0]).select(*STATE_COLUMNS)
    assert sorted(map(repr, again.listings(spark).read().collect())) == sorted(map(repr, replayed.collect()))
    before = again.current_versions(spark), len(again.publications(spark))
    assert summary(standing.run_pending(spark, raw_rows(spark), *start, again)) == WANT
    assert (again.current_versions(spark), len(again.publications(spark))) == before


def test_all_runs_together_read_the_raw_rows_once(spark, start):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(title):
        read.add(1)
        return title

    raw = raw_rows(spark)
    lake = P.Lake(workspace.new_lake(spark, "standing"))
    seen = raw.withColumn("title", counted.asNondeterministic()("title"))
    assert summary(standing.run_pending(spark, seen, *start, lake)) == WANT
    assert read.value == raw.count()


def test_runs_within_one_second_are_merged_one_by_one(spark, start):
    raw = raw_rows(spark, 1)
    later = F.col("snapshot_at") + F.expr("interval 5 milliseconds")
    again = raw.withColumn("snapshot_at", later).withColumn("price", F.lit("7")).withColumn("observed_at", (F.col("observed_at").cast("long") + 1).cast("string"))
    lake = P.Lake(workspace.new_lake(spark, "standing"))
    assert summary(standing.run_pending(spark, raw.union(again), *start, lake)) == [WANT[0], (0, 3, 4, 5, 0, 4)]


def test_a_failed_run_changes_no_table_and_is_resumed(spark, start, monkeypatch):
    lake = P.Lake(workspace.new_lake(spark, "standing"))
    standing.run_pending(spark, raw_rows(spark, 2), *start, lake)
    tables = lake.current_versions(spark)
    rows = lake.price_updates(spark).read().count()

    def fail(*_):
        raise OSError("storage is away")

    with monkeypatch.context() as broken:  # the state of the run is written, its registry is not
        broken.setattr(standing.merge, "upsert_ids", fail)
        with pytest.raises(OSError):
            standing.run_pending(spark, raw_rows(spark), *start, lake)
    assert lake.current_versions(spark) == tables and lake.price_updates(spark).read().count() == rows
    assert summary(standing.run_pending(spark, raw_rows(spark), *start, lake)) == WANT


def test_a_failed_late_stage_of_a_daily_run_changes_no_table(spark, start, monkeypatch):
    lake = P.Lake(workspace.new_lake(spark, "daily"))
    P.daily_run(spark, raw_rows(spark, 1), *start, lake)
    tables = lake.current_versions(spark)
    monkeypatch.setattr(P, "replace_report", lambda *_, **__: 1 / 0)
    with pytest.raises(P.StageFailed):
        P.daily_run(spark, raw_rows(spark, 2), *start, lake)
    assert lake.current_versions(spark) == tables and set(tables) == {"listings", "listing_ids", "price_updates"}


def test_expired_versions_leave_and_the_rest_stays_readable(spark, start):
    lake = P.Lake(workspace.new_lake(spark, "standing"))
    standing.run_pending(spark, raw_rows(spark), *start, lake)
    last = int(DAYS[-1].replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    listed = lambda days: sorted((r["table_name"], r["snapshot_at"].day, r["row_count"]) for r in standing.expire_versions(spark, lake, last, days).collect())
    everything = listed(30)
    assert everything == [("registry", 1, 5), ("registry", 2, 6), ("registry", 12, 7), ("report", 1, 4), ("report", 2, 5), ("report", 12, 5),
                          ("state", 1, 4), ("state", 2, 5), ("state", 12, 6)]
    # the first run's versions were replaced on the 2nd, ten days before; the second run's on the 12th
    assert listed(7) == [r for r in everything if r[1] != 1] == listed(7)
    table = lake.listings(spark)
    assert table.committed_versions() == [2, 3] and not spark.catalog.tableExists(table._table_name(1))
    assert lake.listings(spark).read().count() == 6
    silver = spark.read.parquet(lake.silver)
    assert silver.select("snapshot").distinct().count() == 3


def test_a_rerun_without_valid_rows_empties_the_snapshot(spark):
    lake = P.Lake(workspace.new_lake(spark, "rerun"))
    raw = raw_rows(spark, 1)
    for rows, count in ((raw, 3), (raw.withColumn("title", F.when(F.col("source") != "acme", F.col("title"))), 1)):
        newest, pairs = P.newest_raw_and_pairs(rows)
        silver = P.write_silver(spark, P.write_bronze(spark, newest, lake, pairs), lake, pairs)
        assert silver.count() == count
