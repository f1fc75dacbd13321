"""Tests for the report detail jobs against hand-computed expected rows. Names are synthetic."""

from datetime import date, datetime

import pytest

from rotaledger.crosscheck import render_sql
from rotaledger.plans.audits import area_report_reconciliation
from rotaledger.sources.stored import StoredTable
from tests.compare import assert_same_rows, run_sql
from tests.funds import CUTOFF, SECOND, TICKET, Fund, days, make_winning_bids

APRIL = datetime(2024, 4, 1)
ACCOUNT = {"group_id": 1, "member_id": 1, "ticket_no": 1}


@pytest.fixture
def quarter() -> Fund:
    """Build a fund with auctions at both period boundaries and a receipt just missing each one."""
    fund = (
        Fund(groupno="7/A")
        .plan(1, "2024-03-01", 95)
        .plan(2, APRIL, 85)
        .plan(3, CUTOFF, 75)
    )
    fund.auction(
        1, APRIL - SECOND, dividend=10, dividend_for=2, bids=make_winning_bids(1, 200)
    )
    fund.auction(2, APRIL, dividend=20, dividend_for=3)
    fund.auction(3, CUTOFF + days(1) - SECOND, dividend=30, dividend_for=4)
    return fund.pay(1, 1, APRIL, credit_value=100).pay(
        2, 2, CUTOFF + SECOND, credit_value=60
    )


def test_last_day_receipt_counts_as_paid_but_does_not_cover_installment(run, quarter):
    assert run("ticket_roll_forward", quarter) == [(1, "7/A", 1, 200, 100, 160, 140)]
    [balance_row] = run("closing_balance", quarter)
    assert balance_row[12:] == (
        170,
        100,
        160,
        110,
        30,
        170,
        "2-3",
        "Not Prized",
        None,
        None,
    )


def test_four_adjustments_reconcile_outstanding_and_collection_balances(run, quarter):
    quarter.enrol(2, is_active=0).enrol(3).pay(
        1, 3, APRIL, tktno=3, credit_value=300
    ).add("areas")
    # Holder 1's balance goes from 160 to 110, holder 2's from 255 to 0; holder 3 overpaid by 30.
    assert run("area_report_reconciliation", quarter) == [
        (1, 3, 2, 160 + 255, -255, 10, -60 - 30, 30, 110),
        (2, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_reconciliation_stores_mismatched_holders_for_branch(
    spark, tangle_folder, tmp_path
):
    area_report_reconciliation(spark, tangle_folder, folder=tmp_path, branch_id=1)
    mismatch_sql = f"""FROM ({render_sql("holder_reconciliation")})
        WHERE outstanding_balance != collection_balance
          AND area_id IN (SELECT id FROM areas WHERE branch_id = 1)"""
    expected = run_sql(mismatch_sql, tangle_folder)
    assert expected.num_rows > 0
    assert_same_rows(StoredTable(spark, tmp_path).read(), expected)


def test_installment_appears_once_per_dividend(run):
    fund = Fund().auction(1, APRIL, dividend=10, dividend_for=2)
    fund.auction(2, None, dividend=None, dividend_for=2).auction(3, APRIL, is_active=0)
    assert run("installment_schedule", fund) == [
        (1, 1, None, 1, APRIL, 100, 0, 100),
        (1, 2, 1, 2, None, 100, 10, 90),
        (1, 2, 2, 2, None, 100, 0, 100),
    ]


def test_statement_debits_discount_until_prize_is_paid_out(run, quarter):
    assert run("statement_position", quarter) == [
        (1, 1, 100, None, 10, 11, 200, 100, 10)
    ]
    quarter.add("payouts", **TICKET, payout_date=CUTOFF, debit_value=500)
    quarter.add("payouts", **TICKET, payout_date=CUTOFF + SECOND, debit_value=300)
    assert run("statement_position", quarter) == [(1, 1, 100, 500, 10, 11, 900, 0, 10)]


def test_position_is_booked_once_per_payout(run, quarter):
    for payout_date, amount in [(APRIL, 500), (CUTOFF, None), (CUTOFF + SECOND, 300)]:
        quarter.add("payouts", **TICKET, payout_date=payout_date, debit_value=amount)
    expected_payouts = [(1, 1, "A", 1, APRIL, 500), (1, 1, "A", 1, CUTOFF, None)]
    assert run("prize_payouts", quarter) == expected_payouts
    assert run("ticket_position", quarter) == [
        (1, 1, 1, "A", 1, 2, 900 + 200, 100, 2 * 30)
    ]


def test_dividends_are_unclaimed_in_arrears_and_prepaid_when_paid_in_advance(
    run, quarter
):
    quarter.enrol(2).pay(1, 5, CUTOFF, tktno=2)
    assert run("unclaimed_dividend", quarter) == [(1, 1, "A", 1, 2, 30)]
    assert run("prepaid_dividend", quarter) == [(2, 1, 2, 30, 170)]


def test_group_completion_uses_last_entered_auction_even_if_cancelled(run, quarter):
    quarter.auction(10, None, is_active=0).add("chit_groups")
    assert run("group_auction_progress", quarter) == [
        (1, True, 2, 3, 10, 1, 4, True),
        (2, False, 0, None, None, None, None, False),
    ]


def test_variance_accumulates_over_estimated_and_actual_installments(run, quarter):
    quarter.plan(1, "2024-03-09", 90).plan(4, "2024-08-01", 70)
    assert run("estimate_variance", quarter) == [
        (1, 1, date(2024, 3, 1), date(2024, 3, 31), 30, 90, 100, 10, 10),
        (1, 2, APRIL.date(), APRIL.date(), 0, 85, 90, 5, 15),
        (1, 3, CUTOFF.date(), CUTOFF.date(), 0, 75, 80, 5, 20),
        (1, 4, date(2024, 8, 1), None, None, 70, None, None, 20),
    ]


def test_open_ended_receipt_covers_full_range_and_delays_truncate_toward_zero(run):
    fund = Fund().pay(2, 9999, APRIL).auction(1, APRIL)
    due_dates = {
        2: APRIL - days(3) + SECOND,
        64: APRIL + days(1) - SECOND,
        9999: APRIL + days(5),
    }
    for installment_no, due_date in due_dates.items():
        fund.auction(installment_no, due_date)
    assert run("installment_receipts", fund) == [
        (1, 1, "A", *installment, 1, APRIL, delay)
        for installment, delay in zip(due_dates.items(), (2, 0, -5))
    ]
    assert run("approx_payment_delay_quantiles", fund) == [
        (None, date(2024, 1, 1), 1, 2, 2, 2),
        (None, date(2024, 4, 1), 2, -5, 0, 0),
    ]


def test_installment_is_overdue_unless_paid_by_cutoff(run, quarter):
    assert run("overdue_installments", quarter) == [
        (1, 1, 1, 1, "A", 2, APRIL, 90, 100)
    ]


def test_fees_are_rounded_twice_and_conflicting_payouts_produce_two_rows(run):
    fund = (
        Fund(emdue="106.34")
        .plan(2, CUTOFF - days(100), 90)
        .plan(2, CUTOFF - days(100), 90)
    )
    fund.plan(None, CUTOFF, None).plan(3, CUTOFF + days(1), 90)
    fund.add("payouts", **TICKET, installment_no=1).add(
        "payouts", **TICKET, installment_no=2
    )
    # At 12% the fee is 3.496, and at 24% it is 6.992.
    row_prefix = (1, 2, date(2024, 3, 22), 106.34, 90, 16.34, 100)
    assert run("unpaid_installment_fees", fund) == [
        (1, None, CUTOFF.date(), 106.34, None, None, 0, 0),
        (*row_prefix, 4),
        (*row_prefix, 7),
    ]


def test_overdrawn_account_is_in_arrears_even_if_all_installments_are_paid(
    run, quarter
):
    quarter.enrol(2).pay(1, 3, CUTOFF, tktno=2)
    quarter.add("running_account", **ACCOUNT, transaction_date=CUTOFF, credit=200)
    overdrawn_account = {**ACCOUNT, "member_id": 2, "ticket_no": 2}
    quarter.add("running_account", **overdrawn_account, transaction_date=APRIL, debit=7)
    assert run("ticket_arrears", quarter) == [
        (1, 1, 2, 200, 160, 200, -40),
        (2, 1, 0, 0, 0, -7, 7),
    ]


def test_undated_entries_count_only_toward_total_balance(run):
    fund = Fund().entry(CUTOFF, credit=1000)
    for transaction_date, credit, debit in [
        (CUTOFF, 50, None),
        (CUTOFF + SECOND, None, 5),
        (None, 1, 3),
    ]:
        fund.add(
            "running_account",
            **ACCOUNT,
            transaction_date=transaction_date,
            credit=credit,
            debit=debit,
        )
    fund.add("running_account", **ACCOUNT, tkt_suffix="a", credit=9)
    expected_balances = [(1, 1, 1, "A", 50, 43, True), (1, 1, 1, "a", 0, 9, False)]
    assert run("account_balances", fund) == expected_balances


def test_unallocated_balance_counts_once_per_active_member(run, quarter):
    quarter.enrol(2).enrol(3, is_active=0).add(
        "holders", groupid=1, memberid=1, tktno=9
    )
    quarter.entry(CUTOFF, debit=8).entry(CUTOFF + SECOND, credit=99).entry(
        APRIL, 3, credit=5
    )
    assert run("member_unallocated_balance", quarter) == [(1, 1, -8, 8), (2, 1, 0, 0)]


def test_transfer_at_cutoff_is_both_recorded_and_pending(run):
    fund = Fund().add("holders", **TICKET, memberid=5, active_tkt=0)
    ticket = {"groupid": 1, "old_tktno": 1, "group_member_id": 2}
    for member_id, joining_date in [(8, CUTOFF), (1, CUTOFF), (9, None)]:
        fund.add(
            "transfers",
            **ticket,
            newmember_id=member_id,
            newmem_joiningdate=joining_date,
        )
    assert run("latest_ticket_transfer", fund) == [
        (1, 1, "A", 3, 2, 1, CUTOFF.date(), 1)
    ]
    assert run("transfer_context", fund) == [
        (1, 1, 1, 1, "A", 1, CUTOFF.date(), True, None, True),
        (2, 1, 5, 1, "A", 0, CUTOFF.date(), True, None, False),
    ]


def test_search_preserves_wildcards_and_sorts_labels_numerically(run):
    fund = Fund(groupno="10/A", branchid=1).add(
        "members", member_name="Dorle", area_id=4
    )
    fund.add("chit_groups", groupno=" 9/b", emdue=80)
    fund.add(
        "holders", groupid=2, memberid=2, tktno=4, tkt_suffix="B", tkt_percentage=25
    )
    fund.add("holders", groupid=2, memberid=404).add(
        "holders", groupid=2, memberid=1, active_tkt=0
    )
    full_ticket_label = "1 - A / 100.00%"
    partial_ticket_label = "4 - B / 25.00%"
    assert run("statement_search", fund) == [
        (1, 1, None, "10/A", "1", 2),
        (1, 2, "Dorle", " 9/b", "4", 1),
        (2, 2, "Dorle", " 9/b", partial_ticket_label, 1),
        (3, 1, None, "10/A", full_ticket_label, 1),
        (5, 1, None, "10/A", full_ticket_label, 1),
    ]
    assert run("active_tickets", fund) == [
        (1, 1, "10/A", full_ticket_label, 1, None, 1, 100),
        (2, 2, " 9/b", partial_ticket_label, 2, "Dorle", 4, 20),
    ]


def test_orphan_receipt_is_included_in_totals_but_excluded_from_bound_report(run):
    fund = (
        Fund()
        .enrol(2, member_name="x' OR '1'='1")
        .pay(1, 1, APRIL - SECOND, credit_value=1)
    )
    for holder_id, amount in [(1, 10), (1, None), (2, 20), (404, 40)]:
        fund.pay(1, 1, CUTOFF + SECOND, group_member_id=holder_id, credit_value=amount)
    assert run("branch_area_collection_totals", fund) == [
        ("area", None, None, None, 1, 0, 40),
        ("area", None, 1, None, 3, 2, 30),
        ("branch", None, None, None, 4, 2, 70),
        ("collector", None, None, None, 1, 0, 40),
        ("collector", None, 1, 1, 2, 1, 10),
        ("collector", None, 1, 2, 1, 1, 20),
        ("total", None, None, None, 4, 2, 70),
    ]
    assert run("bound_report_query", fund) == [
        (1, 1, 2, 10),
        (1, 2, 1, 20),
        (3, 1, 2, 10),
        (3, 2, 1, 20),
        (5, 2, 1, 20),
    ]
