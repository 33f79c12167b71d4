"""Every job that has reference SQL returns exactly what the SQL states, on
the sf0.01 tables and on the small table set with nulls and repeated keys."""

import pytest

from pricetrail.plans import jobs, reference_sql
from tests.compare import assert_same, duck
from tests.conftest import data_root

# Streaming jobs stage their own arrivals and are checked elsewhere.
BATCH_QUERIES = sorted(n for n in reference_sql.QUERIES if hasattr(jobs, n))

# Jobs whose rows come in a defined order.
ORDERED = {"price_update_report", "report_after_replay", "daily_run", "fresh_report_rows"}

# Jobs that take a minute, as they run once per stored run; the small tables have as many runs.
LONG = {"daily_runs_on_standing_lake"}

# The small tables have no rows for these.
CAN_BE_EMPTY = {"price_drop_alerts", "stale_report_rows", "missed_runs", "hyphen_variant_ids", "source_overlap"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_job_matches_reference_sql(spark, name, folder):
    if not (data_root() / folder).exists():
        pytest.skip(f"no {folder} tables")
    if name in LONG and folder != "odd":
        pytest.skip("compared on the small tables")
    data_dir = str(data_root() / folder)
    df = getattr(jobs, name)(spark, data_dir)
    con = duck(data_dir)
    n = assert_same(df, con, reference_sql.QUERIES[name], ordered=name in ORDERED)
    assert n > 0 or name in CAN_BE_EMPTY
