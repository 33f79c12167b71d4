"""A price index per brand that compares each listing only with itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions import text as T

#: Listings whose prices are laid out in one matrix at a time.
BLOCK = 1024


def phone_price_index(batches: DataFrame) -> DataFrame:
    """How each brand's prices moved from run to run; the brand's first run is 100.

    ``batches`` holds one row per run and listing. Every listing has a level of its own
    and every run a factor that all its prices share; both are fitted to the logarithms
    of the prices by least squares. So a listing that comes, goes or misses runs does
    not move the index, and neither does a dear or a cheap one. Brands are compared in
    lower case without whitespace; rows without a brand or a price above 0 are left out.
    The index is NULL for runs that no chain of listings links with the first.

    Listings' levels drop out of the equations, which leaves one unknown for each run.
    Tasks add up the equations of their own listings, so what is gathered for a brand
    depends on the number of runs alone.
    """
    priced = batches.select(T.compact_text("brand").alias("brand"), "listing_id", "snapshot_at", "price").where("brand != '' and price > 0")
    times = [r["us"] for r in priced.select(F.unix_micros("snapshot_at").alias("us")).distinct().orderBy("us").collect()]  # one per run
    place = {us: i for i, us in enumerate(times)}

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for brand, listings in frame.groupby("brand"):
                for start in range(0, len(listings), BLOCK):
                    yield _equations(brand, listings["prices"].iloc[start:start + BLOCK], place)

    def solve(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        runs, factors = _solved(rows)
        counts = rows[rows["a"] == rows["b"]].set_index("a")["listings"]
        index = [None if np.isnan(f) else 100 * np.exp(f) for f in factors]
        return pd.DataFrame({"brand": key[0], "us": [times[r] for r in runs], "listings": counts[runs].to_numpy(), "price_index": index})

    seen = F.struct(F.unix_micros("snapshot_at").alias("us"), F.ln("price").alias("log_price"))
    listings = priced.groupBy("brand", "listing_id").agg(F.collect_list(seen).alias("prices")).select("brand", "prices")  # at most a price per run
    parts = listings.mapInPandas(equations, "brand string, a int, b int, weight double, moved double, listings long")
    sums = parts.groupBy("brand", "a", "b").agg(*[F.sum(c).alias(c) for c in ("weight", "moved", "listings")])
    solved = sums.groupBy("brand").applyInPandas(solve, "brand string, us long, listings long, price_index double")
    return solved.select("brand", F.timestamp_micros("us").alias("snapshot_at"), "listings", "price_index")


def _equations(brand: str, prices: pd.Series, place: dict[int, int]) -> pd.DataFrame:
    """What some listings of a brand add to its equations: the weight between runs a
    and b and, where these are the same run, its prices' distance from their listings'
    means and the number of its listings."""
    present = np.zeros((len(prices), len(place)))
    logs = np.zeros_like(present)
    for i, seen in enumerate(prices):
        at = [place[s["us"]] for s in seen]
        present[i, at] = 1
        logs[i, at] = [s["log_price"] for s in seen]
    n = present.sum(axis=1, keepdims=True)
    several = present * (n > 1)  # a listing seen once tells nothing
    moved = ((logs - logs.sum(axis=1, keepdims=True) / n) * several).sum(axis=0)
    weight = np.diag(several.sum(axis=0)) - (several / n).T @ several
    listings = present.sum(axis=0).astype(np.int64)
    a, b = np.nonzero((weight != 0) | np.diag(listings > 0))
    same = a == b
    return pd.DataFrame({"brand": brand, "a": a.astype(np.int32), "b": b.astype(np.int32), "weight": weight[a, b],
                         "moved": np.where(same, moved[a], 0.0), "listings": np.where(same, listings[a], 0)})


def _solved(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A brand's runs in order, and each one's factor as a logarithm: 0 for the first,
    NaN for runs that are not linked with it."""
    runs = np.unique(rows["a"])
    a, b = np.searchsorted(runs, rows["a"]), np.searchsorted(runs, rows["b"])
    weight, moved = np.zeros((len(runs), len(runs))), np.zeros(len(runs))
    weight[a, b] = rows["weight"]
    np.add.at(moved, a, rows["moved"])
    linked, fresh = np.zeros(len(runs), bool), np.arange(len(runs)) == 0
    while fresh.any():
        linked |= fresh
        fresh = (weight[fresh] != 0).any(axis=0) & ~linked
    factors = np.where(linked, 0.0, np.nan)
    rest = np.flatnonzero(linked)[1:]
    factors[rest] = np.linalg.solve(weight[np.ix_(rest, rest)], moved[rest])
    return runs, factors
