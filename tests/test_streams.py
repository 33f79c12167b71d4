"""Streams whose micro-batches cut a run in two, or end between write and commit,
on made-up listings."""

import datetime as dt

import pytest

from pricetrail.functions.text import snapshot_name
from pricetrail.operators import merge, runs
from pricetrail.operators.clean import to_silver
from pricetrail.plans.pipeline import Lake
from pricetrail.schemas import RAW_SCHEMA, REGISTRY_SCHEMA, STATE_COLUMNS, STATE_SCHEMA
from pricetrail.sources import workspace
from pricetrail.streaming import refresh

DAYS = [dt.datetime(2024, 5, d, 6) for d in range(1, 5)]


def raw(spark, rows):
    """rows: (listing, day, price, minutes after the run's start)"""
    epoch = lambda day, m: str(int(day.replace(tzinfo=dt.timezone.utc).timestamp()) + 60 * m)
    return spark.createDataFrame([(i, f"https://x/{i}", "t", None, None, str(p), *[None] * 5, f"fp{p}", epoch(DAYS[d], m), "acme", DAYS[d])
                                  for i, d, p, m in rows], RAW_SCHEMA)


@pytest.mark.parametrize("batches", [
    [[("MLA1", 0, 5, 1)], [("MLA1", 1, 10, 1)], [("MLA1", 1, 12, 2)], [("MLA1", 2, 9, 1)]],             # the second run arrives in two parts
    [[("MLA1", 0, 5, 1), ("MLA1", 1, 10, 2)], [("MLA1", 1, 12, 1), ("MLA1", 2, 9, 1), ("MLA2", 1, 3, 1)], [("MLA2", 2, 4, 1)]],
    [[("MLA1", 0, 5, 1)], [("MLA1", 1, 10, 1)], [("MLA1", 0, 5, 1)], [("MLA1", 1, 10, 1)], []],          # runs arrive again
    [[("MLA1", 0, 5, 1)], [("MLA1", 0, 6, 2)], [("MLA1", 0, 7, 3), ("MLA1", 3, 8, 1)]],
])
def test_a_run_cut_in_two_counts_as_one_merge(spark, batches):
    lake = Lake(workspace.new_lake(spark, "cut"))
    start = spark.createDataFrame([("MLA1", None, 1, *[None] * 7, "u", dt.datetime(2024, 4, 1))], STATE_SCHEMA)
    for rows in batches:
        refresh.fold_batch(spark, raw(spark, rows), lake, start, spark.createDataFrame([], REGISTRY_SCHEMA))
    everything = raw(spark, [r for rows in batches for r in rows])
    replayed = merge.replay_runs(runs.run_batches(to_silver(everything)), start).select(*STATE_COLUMNS)
    assert sorted(map(repr, lake.listings(spark).read().collect())) == sorted(map(repr, replayed.collect()))
