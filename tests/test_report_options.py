"""Test report sorting, pagination and filtering against the unfiltered results."""

import pytest

from rotaledger.crosscheck import render_sql
from rotaledger.defaults import REPORT_DATE
from rotaledger.functions.text import BINARY_COLLATION, CASE_INSENSITIVE_COLLATION
from rotaledger.ledger.statement import TicketFilters
from rotaledger.plans.collection import area_collection_report
from rotaledger.plans.outstanding import area_outstanding_report
from rotaledger.plans.position import group_position_report, reportable_groups_page
from rotaledger.plans.statement import ticket_statement_report
from tests.books import Books
from tests.compare import run_sql, to_tuples

GROUP_ORDER_SQL = "g.sort_number NULLS FIRST, g.groupno NULLS FIRST"


def run_report_sql(folder, report_name: str, clauses: str) -> list[tuple]:
    """Run a report's SQL as subquery `r` with extra JOIN, WHERE and ORDER BY clauses."""
    clauses = clauses.replace("{groups}", f"({render_sql('group_sort_numbers')})")
    rows = to_tuples(
        run_sql(f"SELECT r.* FROM ({render_sql(report_name)}) r {clauses}", folder)
    )
    assert rows
    return rows


def test_outstanding_report_filters_by_branch_and_sorts_by_area_name(
    spark, tangle_folder
):
    report_df = area_outstanding_report(spark, tangle_folder, branch_id=1)
    clauses = """JOIN areas a ON a.id = area_id WHERE a.branch_id = 1
              ORDER BY area_name NULLS FIRST, a.id"""
    assert to_tuples(report_df.toArrow()) == run_report_sql(
        tangle_folder, "area_outstanding_report", clauses
    )


def test_collection_report_filters_by_area_ids_and_sorts_by_area_name(
    spark, tangle_folder
):
    report_df = area_collection_report(spark, tangle_folder, area_ids=[1, 2, 3, 6, 404])
    clauses = "WHERE area_id IN (1, 2, 3, 6) ORDER BY area_name NULLS FIRST, area_id"
    assert to_tuples(report_df.toArrow()) == run_report_sql(
        tangle_folder, "area_collection_report", clauses
    )
    assert area_collection_report(spark, tangle_folder, area_ids=[]).isEmpty()


@pytest.mark.parametrize(("offset", "limit"), [(1, 3), (2, None)])
def test_position_report_page_matches_slice_of_full_result(
    spark, tangle_folder, offset, limit
):
    page_df = group_position_report(spark, tangle_folder, offset=offset, limit=limit)
    clauses = f"JOIN {{groups}} g ON g.id = group_id ORDER BY {GROUP_ORDER_SQL}, g.id"
    all_rows = run_report_sql(tangle_folder, "group_position_report", clauses)
    assert to_tuples(page_df.toArrow()) == all_rows[offset:][:limit]


def test_reportable_groups_are_paginated_within_branch(spark, tangle_folder):
    page_df = reportable_groups_page(
        spark, tangle_folder, branch_id=1, offset=1, limit=2
    )
    clauses = (
        "JOIN chit_groups g ON g.id = group_id WHERE g.branchid = 1 ORDER BY row_no"
    )
    all_rows = run_report_sql(tangle_folder, "reportable_groups_paged", clauses)
    assert to_tuples(page_df.toArrow()) == [row[:-2] for row in all_rows[1:3]]


@pytest.mark.parametrize(
    ("filters", "condition"),
    [
        (TicketFilters(group_id=2, member_id=1), "g.id = 2 AND m.id = 1"),
        (
            TicketFilters(member_name="R_e", area_ids=[1, 2, 3, 4, 5], group_no="a"),
            "m.member_name ILIKE '%r_e%' AND m.area_id <= 5 AND g.groupno ILIKE '%a%'",
        ),
        (TicketFilters(fcno=2, branch_id=1), "m.fcno = 2 AND g.branchid = 1"),
    ],
)
def test_filtered_statement_matches_subset_of_full_result(
    spark, tangle_folder, filters, condition
):
    report_df = ticket_statement_report(
        spark, tangle_folder, now=REPORT_DATE, filters=filters
    )
    clauses = f"""JOIN {{groups}} g ON g.id = group_id JOIN members m ON m.id = member_id
               WHERE {condition}
               ORDER BY {GROUP_ORDER_SQL}, holder_id, debit, advance_paid_due, payment_due"""
    assert to_tuples(report_df.toArrow()) == run_report_sql(
        tangle_folder, "ticket_statement_report", clauses
    )


@pytest.mark.parametrize(
    ("report", "parameters"),
    [
        (area_collection_report, {"date_from": "2024-02-01", "date_to": "2024-01-31"}),
        (area_outstanding_report, {"prized_rate": 24}),
        (area_outstanding_report, {"as_of": "2024-06-30T00:00+02:00"}),
        (group_position_report, {"limit": -1}),
    ],
)
def test_rejects_invalid_parameters(spark, tangle_folder, report, parameters):
    with pytest.raises(ValueError):
        report(spark, tangle_folder, **parameters)


@pytest.fixture
def mixed_case(store) -> str:
    books = Books().add("members")
    for group_id, name in enumerate(
        ["beta", "Gamma", None, "Échos", "BETA", "alpha"], start=1
    ):
        books.add("areas", areaname=name).add("holders", groupid=group_id, memberid=1)
        books.add(
            "chit_groups", groupno=name and f"3/{name}", group_registered_or_not=0
        )
    return store(books)


@pytest.mark.parametrize(
    "report, collation, ids",
    [
        (area_collection_report, BINARY_COLLATION, [3, 5, 2, 6, 1, 4]),
        (area_collection_report, CASE_INSENSITIVE_COLLATION, [3, 6, 1, 5, 2, 4]),
        (area_outstanding_report, CASE_INSENSITIVE_COLLATION, [3, 6, 1, 5, 2, 4]),
        (area_outstanding_report, "UNICODE_CI_AI", [3, 6, 1, 5, 4, 2]),
    ],
)
def test_collation_sorts_area_names_without_changing_column_type(
    spark, mixed_case, report, collation, ids
):
    areas_df = report(spark, mixed_case, collation=collation)
    assert [area.area_id for area in areas_df.collect()] == ids
    assert dict(areas_df.dtypes)["area_name"] == "string"


def test_collation_applies_to_group_sorting_and_pagination(spark, mixed_case):
    page_df = group_position_report(
        spark, mixed_case, offset=1, limit=3, collation=CASE_INSENSITIVE_COLLATION
    )
    assert [group.group_id for group in page_df.collect()] == [6, 1, 5]
    statement_df = ticket_statement_report(
        spark, mixed_case, collation=CASE_INSENSITIVE_COLLATION
    )
    assert [ticket.group_id for ticket in statement_df.collect()] == [3, 6, 1, 5, 2, 4]
