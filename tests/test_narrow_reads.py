"""Jobs read only the fields of movies and credited people that they use."""

import pytest

from reelcat.plans import jobs


@pytest.mark.parametrize("name", ["feed_listings", "batch_readiness", "stage_audit", "namesakes", "frequent_cast_members"])
def test_scans_leave_long_fields_out(spark, data_root, name):
    setting = "spark.sql.maxMetadataStringLength"
    spark.conf.set(setting, 100_000)  # plans otherwise cut long schemas off
    try:
        plan = getattr(jobs, name)(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(setting)
    read = "".join(line.partition("ReadSchema: ")[2] for line in plan.splitlines())
    assert "results:array<struct<" in read or "cast:array<struct<" in read
    assert not any(field in read for field in ("overview", "credit_id", "character"))
