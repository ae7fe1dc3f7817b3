"""Compare every job with an exact result to its SQL or brute-force reference implementation."""

import pytest

from sluicegate.plans import all_jobs
from sluicegate.plans.sql import get_equivalent_sql, list_jobs_with_sql
from tests.brute_force import jobs as brute_force
from tests.support import Tables, assert_same_rows, collect_rows, run_sql

JOBS = all_jobs()
WITH_BRUTE_FORCE = sorted(name for name in JOBS if hasattr(brute_force, name))
# These jobs have no exact expected result and are tested separately.
APPROXIMATE_JOBS = {
    "ack_latency_model",
    "approx_ack_latency",
    "approx_distinct_records",
    "approx_message_sizes",
    "cluster_dead_letters",
    "frequent_assets",
    "ingest_with_backpressure",
}


def test_every_job_has_test_coverage():
    assert set(JOBS) == {*list_jobs_with_sql(), *WITH_BRUTE_FORCE, *APPROXIMATE_JOBS}


@pytest.mark.parametrize("name", list_jobs_with_sql())
def test_job_matches_equivalent_sql(spark, data_dir, name):
    columns, expected = run_sql(get_equivalent_sql(name), data_dir)
    result = JOBS[name](spark, data_dir)
    assert expected
    assert result.columns == columns
    assert_same_rows(collect_rows(result), expected)


@pytest.mark.parametrize("name", WITH_BRUTE_FORCE)
def test_job_matches_brute_force(spark, data_dir, name):
    expected = getattr(brute_force, name)(Tables(data_dir))
    assert expected
    assert_same_rows(collect_rows(JOBS[name](spark, data_dir)), expected)
