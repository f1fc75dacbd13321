"""Tests for dunning notices and member record merges. All names and numbers are synthetic."""

from datetime import date, datetime

import pytest

from rotaledger.crosscheck import render_sql
from rotaledger.plans.upkeep import dunning_notice_run, member_record_merge
from rotaledger.plans.upkeep.dunning import NoticeRegister
from rotaledger.plans.upkeep.merge import MEMBER_COLUMNS, MergedSource
from rotaledger.sources.schemas import create_summary_df
from rotaledger.sources.tables import Tables
from tests.books import Books
from tests.compare import assert_same_rows, run_sql, to_tuples
from tests.funds import SECOND, Fund, days
from tests.stops import get_file_mtimes, stopping_at

MARCH = datetime(2024, 3, 1)


def test_notices_escalate_after_grace_period_and_are_numbered_case_insensitively(run):
    fund = (
        Fund()
        .enrol(2, member_name="Zed")
        .enrol(3, member_name="abe")
        .enrol(4, is_active=0)
    )
    fund.auction(1, MARCH - days(31)).auction(2, MARCH - days(31) + SECOND)
    fund.pay(1, 1, "2024-04-01").pay(1, 2, MARCH + SECOND, tktno=2)
    march, april = date(2024, 3, 1), date(2024, 4, 1)
    assert run(
        "dunning_notice_run", fund, first_month="2024-02-01", last_month=april
    ) == [
        (march, 1, 1, 1, None, 1, 1, 100),
        (march, 2, 3, 1, "Zed", 1, 1, 100),
        (march, 3, 2, 1, "abe", 1, 1, 100),
        (april, 1, 4, 1, None, 1, 1, 100),
        (april, 3, 5, 1, "abe", 2, 2, 200),
    ]


def test_register_is_consistent_across_incremental_runs_and_retries(
    spark, tangle_folder, tmp_path
):
    def issue_notices(first: int, last: int):
        months = {
            "first_month": date(2024, first, 1),
            "last_month": date(2024, last, 1),
        }
        return dunning_notice_run(spark, tangle_folder, folder=tmp_path, **months)

    issue_notices(1, 4)
    with stopping_at("notices/v000002"):
        issue_notices(3, 9)
    issue_notices(5, 5)
    register = NoticeRegister(spark, tmp_path)
    total_due_count = sum(notice.due_count for notice in register.notices().collect())
    assert register.listed_dues().count() == total_due_count
    with pytest.raises(ValueError, match="goes on with 2024-06-01"):
        issue_notices(7, 7)
    issue_notices(6, 12)
    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(
        issue_notices(1, 12), run_sql(render_sql("dunning_notice_run"), tangle_folder)
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.fixture
def doubles(store) -> str:
    books = Books()
    for name, phone, area_id, is_active in [
        ("Ode Marn", "555-010-0001", 1, 0),
        (" ode  MARN", "(555) 0100001", 1, 1),
        ("ODE MARN", "5550100001", 1, 1),
        ("Ode Marn", "5550100001", 2, 1),
        *[("Ilo", "0000000", 1, 1)] * 2,
    ]:
        books.add(
            "members",
            member_name=name,
            mapped_phone=phone,
            area_id=area_id,
            is_active=is_active,
        )
    for member_id in (1, 2, 3, 3, 404, None):
        books.add("holders", memberid=member_id).add(
            "running_account", member_id=member_id, credit=10
        )
    books.add("running_account", member_id=1, debit=99, is_active=0)
    return store(books.add("transfers", newmember_id=3))


def test_merge_remaps_references_to_survivor_and_is_idempotent(
    spark, doubles, tmp_path
):
    merged_source = MergedSource(str(tmp_path), doubles)

    def snapshot_tables() -> dict[str, list]:
        read_table = Tables(spark, merged_source).as_stored
        names = ["members", *MEMBER_COLUMNS]
        return {name: sorted(read_table(name).collect(), key=str) for name in names}

    expected = [
        (2, " ode  MARN", 2, 4, 1, 5, 40),
        (4, "Ode Marn", 0, 0, 0, 0, 0),
        (5, "Ilo", 0, 0, 0, 0, 0),
        (6, "Ilo", 0, 0, 0, 0, 0),
    ]
    with stopping_at("members/v"):
        member_record_merge(spark, doubles, folder=tmp_path)
    survivors_df = member_record_merge(spark, doubles, folder=tmp_path)
    assert sorted(to_tuples(survivors_df.toArrow())) == expected
    first_snapshot = snapshot_tables()
    assert [holder.memberid for holder in first_snapshot["holders"]] == [
        2,
        2,
        2,
        2,
        404,
        None,
    ]

    member_record_merge(spark, merged_source, folder=tmp_path)
    assert snapshot_tables() == first_snapshot
    assert sorted(merged_source.table(spark, "merge_log").read().collect()) == [
        (1, 2),
        (3, 2),
    ]


def test_merge_that_would_duplicate_rows_commits_nothing(
    spark, doubles, tmp_path, monkeypatch
):
    invalid_mapping_df = create_summary_df(
        spark, [(3, 2), (3, 4)], "removed_id bigint, survivor_id bigint"
    )
    monkeypatch.setattr(
        "rotaledger.plans.upkeep.merge._removals", lambda members_df: invalid_mapping_df
    )
    with pytest.raises(RuntimeError, match="would change the totals of holders"):
        member_record_merge(spark, doubles, folder=tmp_path)
    assert not list(tmp_path.rglob("_COMMITTED"))
