"""Test that jobs match their reference SQL when run with non-default dates and other parameters."""

import pytest

from rotaledger.crosscheck import render_sql
from rotaledger.jobs import get_all_jobs
from tests.compare import assert_same_rows, run_sql

EARLIER_CUTOFF = ({"as_of": "2024-04-01"}, {"2024-06-30": "2024-04-01"})

CASES = {
    "backdated_restatement": EARLIER_CUTOFF,
    "cash_flow_projection": EARLIER_CUTOFF,
    "member_exposure": EARLIER_CUTOFF,
    "top_defaulters_per_area": EARLIER_CUTOFF,
    "unallocated_credit_allocation": EARLIER_CUTOFF,
    "unspent_credit_aging": EARLIER_CUTOFF,
    "branch_cash_book": (
        {"date_from": "2024-03-09", "date_to": "2024-04-01"},
        {"2024-01-01": "2024-03-09", "range(366)": "range(24)"},
    ),
    "delinquency_roll_rates": (
        {"first_month": "2023-11-15", "last_month": "2024-02-01", "worst_state": 2},
        {"2024-01-01": "2023-11-01", "2025-01-01": "2024-03-01", ", 4)": ", 2)"},
    ),
    "receipt_audit_sample": (
        {"first_point": 1000, "interval": 1000},
        {"75000": "0", "100000": "1000"},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql_with_non_default_parameters(spark, tangle_folder, name):
    parameters, replacements = CASES[name]
    sql = render_sql(name)
    for default, override in replacements.items():
        assert default in sql
        sql = sql.replace(default, override)
    expected = run_sql(sql, tangle_folder)
    assert expected.num_rows > 0
    assert_same_rows(get_all_jobs()[name](spark, tangle_folder, **parameters), expected)
