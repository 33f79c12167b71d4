"""Results do not depend on the session time zone: stamps are formatted and
parsed in UTC, and as-of times are read as UTC."""

import pytest

from pricetrail.plans import jobs, reference_sql
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", [
    "write_raw_snapshots", "latest_snapshot_per_source", "list_snapshots", "state_as_of", "retain_recent_snapshots",
    "bronze_to_silver", "daily_run",
])
def test_same_results_in_another_time_zone(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Argentina/Buenos_Aires")
    try:
        assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), reference_sql.QUERIES[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
