"""Tests that each job with a SQL definition returns the same result as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from crystalyard.definitions import list_definitions, load_definition
from crystalyard.jobs import discover_jobs
from tests.compare import assert_results_equal, run_sql, find_unscalable_operators
from tests.tables import LARGE_DATA_CONFIG, get_scale_dir

JOBS = {
    name: job for name, job in discover_jobs().items() if name in list_definitions()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, empty_dir):
    """Yield a future per selected comparison, run concurrently because query planning leaves most cores idle."""
    input_dirs = {
        "shared": get_scale_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def compare_with_definition(name: str, tables: str) -> None:
        session = spark.newSession()
        for key, value in LARGE_DATA_CONFIG.items() if tables == "awkward" else ():
            session.conf.set(key, value)
        result_df = JOBS[name](session, input_dirs[tables])
        assert_results_equal(
            result_df, run_sql(load_definition(name), input_dirs[tables])
        )
        assert not find_unscalable_operators(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare_with_definition, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["shared", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
