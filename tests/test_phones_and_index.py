"""Shortlist, phones in titles and the price index on made-up listings, against
expected rows worked out by hand or plain calculations."""

import itertools
import random

import numpy as np
import pytest

from pricetrail.operators import offers, price_index, runs
from tests.test_offers_and_versions import DAYS, silver


def test_offers_that_no_other_beats(spark):
    rng = random.Random(3)
    sizes = ["64GB", "128 GB ", "1 TB", "1024gb", "8 gb", "6GB", "0GB", "12 GB", None, "1234567GB", "GB", "8 GB DDR"]
    rows = [dict(listing_id=f"MLA{i}", day=0, price=rng.choice([0, 5, 6, 7, 8, 9]), storage=rng.choice(sizes), ram=rng.choice(sizes),
                 condition=rng.choice(["Nuevo", "nue vo", "Usado", None, " "])) for i in range(300)]
    gb = {"64GB": 64, "128 GB ": 128, "1 TB": 1024, "1024gb": 1024, "8 gb": 8, "6GB": 6, "0GB": 0, "12 GB": 12}
    valid = [(r["listing_id"], (r["condition"] or "").lower().replace(" ", ""), gb.get(r["storage"]), gb.get(r["ram"]), r["price"]) for r in rows]
    valid = [v for v in valid if v[1] and v[2] is not None and v[3] is not None and v[4] > 0]
    beats = lambda x, y: x[1] == y[1] and x[2] >= y[2] and x[3] >= y[3] and x[4] <= y[4] and x[2:] != y[2:]
    want = sorted(v for v in valid if not any(beats(x, v) for x in valid))
    got = offers.best_value_offers(silver(spark, rows)).select("listing_id", "condition", "storage_gb", "ram_gb", "price").collect()
    assert sorted(map(tuple, got)) == want
    assert len({v[1:] for v in want}) > 2


def test_phones_named_in_titles(spark):
    known = [("Acme", "ACME Nova 5"), ("Acme", "Nova  5 Pro"), ("Zeta Fon", "zeta fon"), ("Zeta", "One"), (" ", "Ghost")]
    rows = [dict(listing_id=f"MLA{i}", day=0, price=1, brand=b, model=m, title="x") for i, (b, m) in enumerate(known)]
    titles = {"Celular ACME Nova 5 pro  nuevo": "acme nova 5 pro", "acme nova 55": None, "zeta one o acme nova 5": "acme nova 5",
              "Zeta One, zeta  one": "zeta one", "zeta fon": None, "": None, "ghost": None}
    unnamed = [(None, "Nova"), ("Acme", None), ("Acme", " "), (" ", "Nova")]
    for i, (title, (brand, model)) in enumerate(zip(titles, itertools.cycle(unnamed))):
        rows += [dict(listing_id=f"MLA9{i}", day=d, price=1, brand=brand, model=model, title=title) for d in (0, 1)]
    history = silver(spark, rows)
    got = offers.phones_from_titles(runs.run_batches(history), history).collect()
    # "Zeta One," keeps its comma, so only the second "zeta  one" counts
    assert sorted((r["title"], r["phone"] or "") for r in got if r["title"] != "x") == sorted((t, p or "") for t, p in titles.items() for _ in range(2))


def test_titles_without_any_known_phone(spark):
    history = silver(spark, [dict(listing_id="MLA1", day=0, price=1, brand=None, title="acme nova")])
    assert [r["phone"] for r in offers.phones_from_titles(runs.run_batches(history), history).collect()] == [None]


def test_price_index_is_the_least_squares_fit(spark):
    rng = random.Random(5)
    rows = [dict(listing_id=f"MLA{i}", day=d, price=rng.randint(50, 5000), brand=rng.choice(["Acme", "AC ME"])) for i in range(12) for d in range(4) if rng.random() < .6]
    alone = [dict(listing_id="MLA99", day=4, price=7)]  # links its run with no other
    skipped = [dict(listing_id="MLA98", day=0, price=0), dict(listing_id="MLA97", day=0, price=9, brand=" "), dict(listing_id="MLA96", day=0, price=9, brand=None)]
    got = price_index.phone_price_index(silver(spark, rows + alone + skipped)).orderBy("snapshot_at").collect()
    design = np.zeros((len(rows), 12 + 4))
    for i, r in enumerate(rows):
        design[i, [int(r["listing_id"][3:]), 12 + r["day"]]] = 1
    fit = np.linalg.lstsq(design, np.log([r["price"] for r in rows]), rcond=None)[0][12:]
    assert [(r["brand"], r["snapshot_at"], r["listings"]) for r in got] == [
        ("acme", day, sum(r["day"] == d for r in rows + alone)) for d, day in enumerate(DAYS)]
    assert [r["price_index"] for r in got[:4]] == pytest.approx(list(100 * np.exp(fit - fit[0])), rel=1e-9)
    assert got[4]["price_index"] is None


def test_a_dear_newcomer_does_not_move_the_index(spark):
    rows = [dict(listing_id="MLA1", day=d, price=p) for d, p in ((0, 100), (1, 110), (3, 121))]
    rows += [dict(listing_id="MLA2", day=1, price=90_000)]
    got = price_index.phone_price_index(silver(spark, rows)).orderBy("snapshot_at").collect()
    assert [r["price_index"] for r in got] == pytest.approx([100, 110, 121])
    assert price_index.phone_price_index(silver(spark, rows).limit(0)).count() == 0
