"""Test that text jobs with a reference SQL definition return the same results as that SQL."""

from __future__ import annotations

import pytest

from crystalyard.llm import definitions, queries
from tests.compare import assert_results_equal, run_sql, find_unscalable_operators
from tests.tables import get_scale_dir


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.quality_verdicts, definitions.QUALITY_VERDICTS),
        (queries.archived_pages, definitions.ARCHIVED_PAGES),
        (queries.infilled_documents, definitions.INFILLED_DOCUMENTS),
    ],
    ids=["quality_verdicts", "archived_pages", "infilled_documents"],
)
def test_job_matches_reference_sql(spark, job, sql):
    result_df = job(spark, get_scale_dir("sf0.01"))
    assert_results_equal(result_df, run_sql(sql, get_scale_dir("sf0.01")))
    assert not find_unscalable_operators(result_df)
