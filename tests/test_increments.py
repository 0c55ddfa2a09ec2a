"""Tests for incremental warehouse updates after a full refresh."""

import re

import pytest
from loanloom.plans import jobs as load_jobs
from loanloom.plans.refresh import load_outcomes
from loanloom.schema.star import FACT
from tests.samples import values


@pytest.mark.parametrize("job", [load_jobs.merge_fact, load_jobs.late_outcome_upsert])
def test_fact_table_is_fully_scanned_and_shuffled_only_once(
    spark, data_dir, as_if_large, written_plans, job
):
    job(spark, str(data_dir / "sf0.001"))
    full_scan_pattern = rf"FileScan.*loan_purpose.*{FACT}\.parquet"
    full_scan_plans = [
        plan for plan in written_plans for _ in re.findall(full_scan_pattern, plan)
    ]
    assert len(full_scan_plans) == 1 and full_scan_plans[0].count("Join") == 1
