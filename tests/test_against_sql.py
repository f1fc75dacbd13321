"""Tests that each job with a reference SQL query returns exactly that query's rows and types."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rotaledger import streaming
from rotaledger.crosscheck import render_sql, sql_files
from rotaledger.defaults import REPORT_DATE
from rotaledger.jobs import get_all_jobs
from tests.compare import assert_same_rows, run_sql

BATCH_JOBS = sorted(
    (get_all_jobs().keys() & sql_files().keys()) - set(streaming.__all__)
)
REPORTS = [name for name in BATCH_JOBS if name.endswith("_report")]
TIME_DEPENDENT_JOBS = {
    "report_batch_run",
    "statement_late_interest",
    "ticket_statement_report",
}


def compare(spark, folder, name: str) -> None:
    expected = run_sql(render_sql(name), folder)
    assert expected.num_rows > 0
    job_kwargs = {"now": REPORT_DATE} if name in TIME_DEPENDENT_JOBS else {}
    assert_same_rows(get_all_jobs()[name](spark, folder, **job_kwargs), expected)


@pytest.fixture(scope="module")
def comparisons(request, spark, tangle_folder):
    """Compare the selected batch jobs concurrently, as each uses only one core on so few rows."""
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(compare, spark, tangle_folder, name) for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_job_matches_sql_on_fuzzed_data(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", streaming.__all__)
def test_streaming_job_matches_sql_on_fuzzed_data(spark, tangle_folder, name):
    compare(spark, tangle_folder, name)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_sample_data(spark, sample_root, name):
    compare(spark, sample_root / "sf0.01", name)
