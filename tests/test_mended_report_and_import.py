"""Correcting false report entries and importing an older lake, on made-up rows with
expected results written by hand."""

import datetime as dt

import pytest

from pricetrail.plans import migration, recovery
from pricetrail.plans.pipeline import Lake
from pricetrail.schemas import RAW_COLUMNS, RAW_SCHEMA, STATE_SCHEMA
from pricetrail.sources import lake as L
from pricetrail.sources import workspace

DAYS = [dt.datetime(2024, 5, d, 6) for d in range(1, 5)]


def raw(spark, rows):
    """rows: (listing_id, day, price text[, source])"""
    full = []
    for n, (lid, day, price, *source) in enumerate(rows):
        seen = str(int(DAYS[day].replace(tzinfo=dt.timezone.utc).timestamp()) + 60)
        full.append((lid, f"https://x/{lid}", "t", None, "Nuevo", price, "128 GB", "Acme", None, "Nova", None, f"fp{n}", seen, *(source or ["acme"]), DAYS[day]))
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_entries_caused_by_hyphens_and_cents_are_false(spark):
    before = DAYS[0] - dt.timedelta(days=9)
    known = lambda lid, price, seen=before: (lid, price, price, "Acme", None, "Nova", None, None, None, "free", "u", seen)
    state = spark.createDataFrame([known("MLA1", 100), known("MLA-4", 5), known("MLA4", 6)], STATE_SCHEMA)
    rows = [("MLA-1", 0, "100"),                         # known without the hyphen, same price: not new
            ("MLA2", 0, "1.299"), ("MLA2", 1, " 1.299,50 "),  # cents: no change
            ("MLA3", 0, "10"), ("MLA3", 1, "20"),        # a true change
            ("MLA5", 0, "30"),                           # truly new
            ("MLA6", 0, ",50")]                          # no pesos at all
    lake = Lake(workspace.new_lake(spark))
    got = sorted(map(tuple, recovery.correct_report(spark, raw(spark, rows), state, lake).collect()))
    assert got == [("MLA-1", None, 100, "MLA1", 100, 100), ("MLA2", 1299, 129950, "MLA2", 1299, 1299), ("MLA6", None, 50, "MLA6", None, None)]
    stored = {r["listing_id"]: r["price"] for r in lake.listings(spark).read().collect()}
    assert stored == {"MLA1": 100, "MLA2": 1299, "MLA3": 20, "MLA4": 6, "MLA5": 30}
    assert sorted(r["listing_id"] for r in lake.price_updates(spark).read().collect()) == ["MLA3", "MLA5"]


def test_import_of_an_older_lake(spark):
    root = workspace.new_lake(spark, "older")
    rows = [("MLA1", 0, "10"), ("MLA1", 0, "10"), ("MLA1", 1, "12"), ("MLA2", 1, " 7 ", "a+b%c/d é")]
    history = raw(spark, rows)
    older = history.select(*[history[new].alias(old) for old, new in migration.COLUMNS.items()], "snapshot_at")
    put = lambda path, day, lid: older.where((older.snapshot_at == DAYS[day]) & (older.id == lid)).drop("snapshot_at").write.parquet(f"{root}/raw/{path}")
    put("acme/acme_2024-05-01_06-00-00", 0, "MLA1")
    put("acme/acme_2024-05-02_06-00-00", 1, "MLA1")
    put("a+b%25c%2Fd é/a+b%25c%2Fd é_2024-05-02_06-00-00", 1, "MLA2")
    for skipped in ("acme/acme_2024-05-02_06-00-00_tmp", "acme/acme_2024-13-02_06-00-00", "acme/2024-05-02_06-00-00", "acme/zeta_2024-05-02_06-00-00"):
        put(skipped, 0, "MLA1")
    lake = Lake(workspace.new_lake(spark))
    want = sorted(map(repr, history.select(*RAW_COLUMNS).collect()))
    for _ in range(2):  # importing again adds nothing
        assert sorted(map(repr, migration.import_lake(spark, root, lake).collect())) == want
    assert L.read_snapshots(spark, lake.raw, RAW_SCHEMA).count() == 4
    report = lake.price_updates(spark).read().select("listing_id", "previous_price", "price").collect()
    assert sorted(map(tuple, report)) == [("MLA1", 10, 12), ("MLA2", None, 7)]
    assert lake.listing_ids(spark).read().count() == 2


def test_an_import_copies_snapshots_without_a_shuffle(spark, monkeypatch):
    root = workspace.new_lake(spark, "older")
    history = raw(spark, [("MLA2", 0, "10"), ("MLA1", 0, "11")])
    history.select(*[history[new].alias(old) for old, new in migration.COLUMNS.items()]).write.parquet(f"{root}/raw/acme/acme_2024-05-01_06-00-00")
    plans, writer = [], L._writer
    monkeypatch.setattr(L, "_writer", lambda df, by: plans.append(df._jdf.queryExecution().executedPlan().toString()) or writer(df, by))
    assert migration.import_lake(spark, root, Lake(workspace.new_lake(spark))).count() == 2
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)


def test_import_of_nothing(spark):
    with pytest.raises(FileNotFoundError):
        migration.import_lake(spark, workspace.new_lake(spark), Lake(workspace.new_lake(spark)))
