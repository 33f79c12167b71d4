"""The command-line runner lists the jobs and writes a job's result."""

import uuid

from pricetrail.__main__ import job_names, main
from pricetrail.sources import workspace


def test_job_names_cover_the_jobs():
    names = job_names()
    assert "daily_run" in names and "price_update_report" in names
    assert all(not n.startswith("_") for n in names)


def test_main_writes_the_result(spark, sf0001):
    out = f"{workspace.checkpoint_root(spark)}/cli-{uuid.uuid4().hex[:8]}"
    main(["listing_price_trends", sf0001, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["listing_id", "previous_price", "price", "trend"]
    assert written.count() == spark.read.parquet(f"{sf0001}/listing_state.parquet").count()
