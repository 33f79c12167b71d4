"""Approximate statistics against exact answers computed in DuckDB."""

import math

from pricetrail.plans import jobs, reference_sql
from tests.compare import duck


def test_quantiles_within_tolerance(spark, sf001):
    got = {(r.brand, r.model): r for r in jobs.approx_price_quantiles_by_model(spark, sf001).collect()}
    con = duck(sf001)
    prices = con.execute(
        f"SELECT brand, model, list(price ORDER BY price) FROM ({reference_sql.SILVER_ROWS}) s GROUP BY brand, model"
    ).fetchall()
    assert len(prices) == len(got)
    for brand, model, ps in prices:
        r = got[(brand, model)]
        assert r.rows == len(ps)
        tol = max(1, int(0.01 * len(ps)))
        for q, val in ((0.5, r.p50), (0.9, r.p90)):
            pos = math.ceil(q * len(ps))
            window = ps[max(0, pos - 1 - tol): pos + tol]
            assert val in window, (brand, model, q)


def test_distinct_counts_within_tolerance(spark, sf001):
    got = {(r.snapshot_at.isoformat(), r.source): r.listings for r in jobs.approx_distinct_listings_per_run(spark, sf001).collect()}
    con = duck(sf001)
    exact = con.execute(
        f"SELECT strftime(snapshot_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S'), source, count(DISTINCT listing_id) "
        f"FROM ({reference_sql.SILVER_ROWS}) s GROUP BY 1, 2"
    ).fetchall()
    assert len(exact) == len(got)
    for ts, source, n in exact:
        est = got[(ts, source)]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n
