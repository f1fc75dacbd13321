"""Empty-input tests for jobs that fit models, iterate or branch on their input data."""

import pytest

from rotaledger.jobs import get_all_jobs, get_jobs_by_subject
from rotaledger.plans.audits import orphan_reference_audit
from rotaledger.plans.audits.links import FOREIGN_KEY_CHECKS
from tests.books import Books

MODEL_AND_SKETCH_JOBS = [
    name
    for subject in ("models", "sketches")
    for name in get_jobs_by_subject()[subject]
]


@pytest.fixture(scope="module")
def nothing(tmp_path_factory):
    return Books().write(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "name", [*MODEL_AND_SKETCH_JOBS, "monthly_collections_refresh"]
)
def test_empty_input_returns_no_rows(spark, nothing, name):
    assert get_all_jobs()[name](spark, nothing).collect() == []


def test_orphan_audit_reports_every_foreign_key_on_empty_input(spark, nothing):
    actual = sorted(orphan_reference_audit(spark, nothing).collect())
    assert actual == sorted((check.name, 0, 0, 0, 0) for check in FOREIGN_KEY_CHECKS)
