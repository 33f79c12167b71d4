"""Merges, replays and the report on the three-day case worked out by hand,
plus properties: replaying equals merging one run at a time, reruns change
nothing, and results do not depend on partitioning."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricetrail.operators import merge, report, runs
from pricetrail.schemas import BRONZE_SCHEMA, STATE_SCHEMA

# Three made-up daily runs of six listings.
DAYS = [dt.datetime(2024, 1, 1) + dt.timedelta(days=d) for d in range(3)]
# id -> price per day (None: not seen that day)
PRICES = {
    "MLA1": [1000, 1100, 990], "MLA2": [300, 200, 200], "MLA3": [400, 500, None],
    "MLA4": [None, None, 700], "MLA5": [10, 0, 50], "MLA6": [800, None, None],
}


def silver_row(lid, day, price, ram="8 GB", seconds=60, fp=None):
    return (lid, f"title {lid}", price, "Acme", "Nova", "N5", "128 GB", ram, "Nuevo", "free",
            fp or f"fp-{lid}-{day}-{price}", f"https://x/{lid}", DAYS[day] + dt.timedelta(seconds=seconds), "acme", DAYS[day])


def silver_df(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def three_days(spark):
    rows = [silver_row(i, d, p) for i, ps in PRICES.items() for d, p in enumerate(ps) if p is not None]
    return silver_df(spark, rows)


def empty_state(spark):
    return spark.createDataFrame([], STATE_SCHEMA)


def merge_each(spark, silver, state, only_newer=True):
    for day in DAYS:
        batch = runs.merge_batch(silver.where(F.col("snapshot_at") == day))
        state = merge.upsert_with_previous(state, batch, only_newer=only_newer).checkpoint()
    return state


def pairs(df):
    return {r.listing_id: (r.previous_price, r.price) for r in df.collect()}


def test_three_days_by_merges_and_by_replay(spark):
    silver = three_days(spark)
    want = {"MLA1": (1100, 990), "MLA2": (200, 200), "MLA3": (400, 500), "MLA4": (None, 700),
            "MLA5": (0, 50), "MLA6": (None, 800)}
    assert pairs(merge_each(spark, silver, empty_state(spark))) == want
    assert pairs(merge.replay_runs(runs.run_batches(silver))) == want


def test_report_and_trends(spark):
    state = merge.replay_runs(runs.run_batches(three_days(spark)))
    rows = report.price_updates(state).collect()
    assert [(r.listing_id, r.status, r.change_pct) for r in rows] == [
        ("MLA1", "changed", -10.0), ("MLA3", "changed", 25.0), ("MLA5", "changed", None),
        ("MLA4", "new", None), ("MLA6", "new", None),
    ]
    trends = {r.listing_id: r.trend for r in report.price_trends(state).collect()}
    assert trends == {"MLA1": "down", "MLA2": "same", "MLA3": "up", "MLA4": "new", "MLA5": "up", "MLA6": "new"}


def test_rerun_changes_nothing_unless_unconditional(spark):
    silver = three_days(spark)
    state = merge.replay_runs(runs.run_batches(silver)).checkpoint()
    day3 = runs.merge_batch(silver.where(F.col("snapshot_at") == DAYS[2]))
    again = merge.upsert_with_previous(state, day3)
    assert pairs(again) == pairs(state)
    forced = pairs(merge.upsert_with_previous(state, day3, only_newer=False))
    assert forced["MLA1"] == (990, 990) and forced["MLA4"] == (700, 700) and forced["MLA5"] == (50, 50)


def test_null_replaces_and_latest_copy_wins(spark):
    rows = [silver_row(i, d, p) for i, ps in PRICES.items() for d, p in enumerate(ps) if p is not None and i == "MLA1"]
    rows[-1] = silver_row("MLA1", 2, 990, ram=None)
    rows.append(silver_row("MLA1", 2, 950, ram=None, seconds=120))
    state = merge.replay_runs(runs.run_batches(silver_df(spark, rows))).first()
    assert (state.previous_price, state.price, state.ram) == (1100, 950, None)


def test_late_rows_are_ignored(spark):
    rows = [silver_row("MLA1", 0, 100, seconds=600), silver_row("MLA1", 1, 200, seconds=-86400 + 10)]
    state = merge.replay_runs(runs.run_batches(silver_df(spark, rows))).first()
    assert (state.previous_price, state.price) == (None, 100)


ids = st.sampled_from(["MLA1", "MLA-1", "MLA2", "MLA999000042"])
events = st.lists(
    st.tuples(ids, st.integers(0, 2), st.integers(0, 5), st.integers(-200000, 200000)), min_size=1, max_size=25
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=events, with_state=st.booleans())
def test_replay_equals_sequential_merges(spark, events, with_state):
    rows = [silver_row(i, d, p, seconds=s, fp=f"fp{n}") for n, (i, d, p, s) in enumerate(events)]
    silver = silver_df(spark, rows)
    start = spark.createDataFrame(
        [("MLA1", None, 5, None, None, None, None, None, None, None, "u", DAYS[0] + dt.timedelta(seconds=90))],
        STATE_SCHEMA,
    ) if with_state else empty_state(spark)
    sequential = pairs(merge_each(spark, silver, start))
    replayed = merge.replay_runs(runs.run_batches(silver), start)
    assert pairs(replayed) == sequential
    assert pairs(merge.replay_runs(runs.run_batches(silver.repartition(7)), start.repartition(3))) == sequential
    folded = merge.fold_runs(start, runs.run_batches(silver))
    assert sorted(map(repr, folded.collect())) == sorted(map(repr, replayed.select(*folded.columns).collect()))


def test_registry_upsert_and_not_null(spark):
    registry = spark.createDataFrame([("MLA1", "old"), ("MLA9", "keep")], "listing_id string, url string")
    state = spark.createDataFrame([("MLA1", "new"), ("MLA-1", "other")], "listing_id string, url string")
    got = sorted(tuple(r) for r in merge.upsert_ids(registry, state).collect())
    assert got == [("MLA-1", "other"), ("MLA1", "new"), ("MLA9", "keep")]
    changes = [tuple(r) for r in merge.link_changes(registry, state).collect()]
    assert changes == [("MLA1", "old", "new")]
    bad = spark.createDataFrame([("MLA1", None)], "listing_id string, url string")
    with pytest.raises(Exception):
        merge.enforce_not_null(bad, ["listing_id", "url"], "listing_ids").collect()
