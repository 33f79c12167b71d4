"""Versions, discounts, offers and recovery jobs with expected rows worked out by
hand on made-up listings."""

import datetime as dt
from pathlib import Path

import pytest

from pricetrail.operators import history, offers, runs
from pricetrail.plans import pipeline as P
from pricetrail.plans import recovery
from pricetrail.schemas import BRONZE_SCHEMA, RAW_SCHEMA, REGISTRY_SCHEMA, STATE_SCHEMA
from pricetrail.sources import lake as L
from pricetrail.sources import workspace

DAYS = [dt.datetime(2024, 5, d, 6) for d in range(1, 6)]
MINUTE = dt.timedelta(minutes=1)


def silver(spark, rows):
    """rows: dicts with listing_id, day, price and any other silver column."""
    full = []
    for n, r in enumerate(rows):
        base = dict(title="t", brand="Acme", product_line=None, model="Nova", storage="128 GB", ram="8 GB", condition="Nuevo", shipping="free",
                    fingerprint=f"fp{n:03}", url=f"https://x/{r['listing_id']}", observed_at=DAYS[r["day"]] + MINUTE, source="acme")
        full.append({**base, "snapshot_at": DAYS[r["day"]], **{k: v for k, v in r.items() if k != "day"}})
    return spark.createDataFrame([tuple(r[c] for c in BRONZE_SCHEMA.fieldNames()) for r in full], BRONZE_SCHEMA)


def test_versions_of_a_listing(spark):
    rows = [dict(listing_id="MLA1", day=d, price=p, **more) for d, p, more in (
        (0, 10, {}),                              # as the state says, so no new version
        (1, 12, {}),                              # a new price
        (2, 99, {"observed_at": DAYS[0]}),        # late: ignored
        (3, 12, {"ram": None, "url": "other"}),   # a value vanished
        (4, 10, {}))]                             # an old value came back
    rows += [dict(listing_id="MLA2", day=0, price=5), dict(listing_id="MLA2", day=4, price=5, url="moved")]
    before = DAYS[0] - dt.timedelta(days=9)
    state = spark.createDataFrame([("MLA1", 1, 10, "Acme", None, "Nova", "128 GB", "8 GB", "Nuevo", "free", "u", before)], STATE_SCHEMA)
    found = history.version_history(runs.run_batches(silver(spark, rows)), state).collect()
    got = sorted((r["listing_id"], r["valid_from"], r["valid_to"], r["price"], r["ram"]) for r in found)
    a, b, c = DAYS[1] + MINUTE, DAYS[3] + MINUTE, DAYS[4] + MINUTE
    assert got == [("MLA1", before, a, 10, "8 GB"), ("MLA1", a, b, 12, "8 GB"), ("MLA1", b, c, 12, None), ("MLA1", c, None, 10, "8 GB"),
                   ("MLA2", DAYS[0] + MINUTE, None, 5, "8 GB")]


def test_discounts_are_judged_by_earlier_runs_alone(spark):
    sold = silver(spark, [dict(listing_id="MLA1", day=0, price=900), dict(listing_id="MLA1", day=1, price=1000, source="zeta"), dict(listing_id="MLA1", day=2, price=5000)])
    pages = spark.createDataFrame([
        (1, "MLA1", DAYS[0], "800", "1.000"),      # nothing earlier
        (2, "MLA1", DAYS[1], "800", "1.000"),      # 900 before; the 1000 of the same run is no proof
        (3, "MLA1", DAYS[2], "8,00", "1.000"),     # 1000 before
        (4, "MLA1", DAYS[2], None, "Consultar"),   # no list price
        (5, "MLA-1", DAYS[4], "1", "1"),           # another id
    ], "page_id long, listing_id string, snapshot_at timestamp, price string, list_price string")
    got = sorted(tuple(r)[:1] + tuple(r)[3:] for r in history.discount_check(pages, sold).collect())
    assert got == [(1, 800, 1000, None, "unknown"), (2, 800, 1000, 900, "inflated"), (3, 800, 1000, 1000, "genuine"), (4, None, None, 1000, "unknown"),
                   (5, 1, 1, None, "unknown")]


def test_best_offer_of_each_phone(spark):
    spelled = [("ACME", "Acme Nova 5", "128GB "), ("Acme", "Nova 5", "128 GB"), ("acme", "nova5", "128gb"), ("Acme", "NOVA 5", "128 GB")]
    rows = [dict(listing_id=f"MLA{n}", day=0, price=p, brand=b, model=m, storage=s) for n, (p, (b, m, s)) in enumerate(zip((300, 100, 100, 200), spelled))]
    rows += [dict(listing_id="MLA7", day=0, price=0, model="Nova 5"), dict(listing_id="MLA8", day=0, price=7, model="Acme"), dict(listing_id="MLA9", day=0, price=7, storage=None),
             dict(listing_id="MLA10", day=0, price=7, model="Acme Acme X", condition="Usado")]
    got = sorted(map(tuple, offers.best_offer_per_phone(silver(spark, rows)).collect()))
    assert got == [("acme", "acmex", "128gb", "usado", 1, 7, 7, "MLA10", "https://x/MLA10"), ("acme", "nova5", "128gb", "nuevo", 4, 100, 100, "MLA1", "https://x/MLA1")]


def test_offers_under_a_catalog_id(spark):
    url = "https://www.x/p/MLA99?{}"
    rows = [dict(listing_id="MLA99", day=0, price=p, url=url.format(q)) for p, q in (
        (50, "item=A&pdp_filters=seller_7"), (40, "x=1&item=B&item=C#item=D"), (0, "item=E&pdp_filters=new&pdp_filters=seller_8"), (1, "item="), (1, "other=A"), (1, "#?item=A"))]
    rows += [dict(listing_id="MLA99", day=0, price=60, url=url.format("item=A&pdp_filters=seller_7"), source="zeta", observed_at=DAYS[0] + 2 * MINUTE),
             dict(listing_id="MLA99", day=1, price=9, url=url.format("item=A")), dict(listing_id="MLA5", day=1, price=9, url="https://x/MLA5?item=A")]
    plan = offers.seller_offers(silver(spark, rows))
    got = sorted(tuple(r) for r in plan.collect())
    assert got == [(DAYS[0], "MLA99", "A", "7", 60, 0, 60), (DAYS[0], "MLA99", "B", None, 40, 0, 60), (DAYS[0], "MLA99", "E", None, 0, 0, 60), (DAYS[1], "MLA99", "A", None, 9, 9, 9)]


def test_sound_sources_are_merged_and_failed_ones_named(spark):
    seen = str(int(DAYS[0].replace(tzinfo=dt.timezone.utc).timestamp()) + 60)
    row = lambda i, source, observed=seen: (i, f"https://x/{i}", "t", None, None, "5", *[None] * 5, f"fp{source}", observed, source, DAYS[0])
    raw = spark.createDataFrame([row("MLA1", "good"), row("MLA2", "good"), row("MLA2", "fine"), row("MLA3", "late", "yesterday"), row("MLA4", "late"), row("MLA5", "torn")], RAW_SCHEMA)
    lake = P.Lake(workspace.new_lake(spark, "sources"))
    L.write_snapshots(raw, lake.raw)
    for file in Path(L.snapshot_paths(spark, lake.raw)["torn", "2024-05-01_06-00-00"].removeprefix("file:")).glob("part-*"):
        file.write_bytes(b"made up: not a table")
        (file.parent / f".{file.name}.crc").unlink(missing_ok=True)
    us = int(DAYS[0].replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    start = spark.createDataFrame([("MLA1", None, 4, *[None] * 7, "u", dt.datetime(2024, 4, 1))], STATE_SCHEMA)
    found = recovery.merge_sound_sources(spark, [(s, us) for s in ("good", "fine", "late", "torn", "gone")], start, lake)
    got = {r["source"]: (r["level"], r["inserted"], r["updated"]) for r in found.collect()}
    assert got == {"good": ("INFO", 1, 1), "fine": ("INFO", 0, 0), "late": ("ERROR", 0, 0), "torn": ("ERROR", 0, 0), "gone": ("ERROR", 0, 0)}
    assert {r["listing_id"] for r in lake.listings(spark).read().collect()} == {"MLA1", "MLA2"}
    audit = {r["source"]: r["message"] for r in P.read_audit(spark, lake.audit).collect()}
    assert "observed_at" in audit["late"] and "cannot be read" in audit["torn"] and "missing" in audit["gone"]


def test_report_rebuilt_from_pages(spark):
    body = '<h1>{}</h1><div class="ui-pdp-price__second-line"><span class="andes-money-amount__fraction">{}</span></div>'
    fetched = [("MLA1", 0, 1, "A", "1.000"), ("MLA1", 0, 5, "A", "1.000"), ("MLA1", 1, 1, "A", "900"), ("MLA2", 1, 1, "B", "7"), ("MLA3", 1, 1, "C", "Consultar"), ("help", 1, 1, "D", "1")]
    pages = spark.createDataFrame([(n, "acme", DAYS[d], f"https://x/{i}", body.format(t, p), DAYS[d] + m * MINUTE) for n, (i, d, m, t, p) in enumerate(fetched)]
                                  + [(99, "acme", DAYS[1], "https://x/MLA4", "<h1>no price", DAYS[1])],
                                  "page_id long, source string, snapshot_at timestamp, url string, html string, fetched_at timestamp")
    start, registry = spark.createDataFrame([], STATE_SCHEMA), spark.createDataFrame([("MLA9", "https://x/MLA9")], REGISTRY_SCHEMA)
    lake = P.Lake(workspace.new_lake(spark, "rebuild"))
    for _ in range(2):
        report = recovery.rebuild_from_pages(spark, pages, start, registry, lake).collect()
        assert [(r["listing_id"], r["previous_price"], r["price"], r["status"], r["entered_at"]) for r in report] == [
            ("MLA1", 1000, 900, "changed", DAYS[1] + MINUTE), ("MLA2", None, 7, "new", DAYS[1] + MINUTE)]
        assert lake.listing_ids(spark).read().count() == 3
        assert L.read_snapshots(spark, lake.raw, RAW_SCHEMA).count() == 4
