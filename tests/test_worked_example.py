"""Check the four reports on a small, hand-calculated fund, varying one input at a time."""

from datetime import date, datetime

import pytest

from rotaledger.plans.collection import (
    area_collection_report,
    pending_installment_status,
)
from rotaledger.plans.outstanding import area_outstanding_report
from rotaledger.plans.position import (
    group_position_report,
    holders_as_of,
    ticket_debit_credit,
)
from rotaledger.plans.statement import (
    statement_dates,
    statement_fees_and_advances,
    statement_late_interest,
    ticket_statement_report,
)
from tests.books import Books
from tests.compare import assert_row_values, index_by_key

CUTOFF = "2024-03-11"
PERIOD = {"date_from": "2024-02-01", "date_to": CUTOFF}
TIME_OPTIONS = {"as_of": CUTOFF, "now": "2024-03-21"}

WHOLE_TICKET = {"groupid": 1, "tktno": 1}
HALF_TICKET = {"groupid": 1, "tktno": 2}
TERMS = {
    "emdue": 1000,
    "late_interest_option": "Y",
    "pm_late_fee_perc": 24,
    "npm_late_fee_perc": 12,
}


@pytest.fixture
def fund() -> Books:
    """A four-installment group. The whole ticket won auction 1; the half ticket is in arrears."""
    books = Books()
    for name in ("North", "South"):
        books.add("areas", areaname=name, branch_id=1, branch_name="Main")
        books.add("members", area_id=1)
    books.add(
        "chit_groups",
        groupno="12/A",
        branchid=1,
        duration=4,
        emdue=1000,
        amount=4000,
        is_finished=0,
        group_registered_or_not=0,
    )
    books.add("holders", **WHOLE_TICKET, **TERMS, memberid=1)
    books.add("holders", **HALF_TICKET, **TERMS, memberid=2, tkt_percentage=50)
    winning_bid = {"tktno": 1, "installno": 1, "maxaucdisc": 400, "is_prizedmember": 1}
    for number, dividend in enumerate([100, 80, 60], start=1):
        books.add(
            "auctions",
            groupid=1,
            installno=number,
            auctiondate=date(2024, number, 1),
            dividend=dividend,
            dividend_for=number + 1,
            bids=[winning_bid] if number == 1 else [],
        )
    for number, due in enumerate([1000, 900, 920, 940], start=1):
        books.add(
            "estimates",
            groupid=1,
            instno=number,
            auctiondate=date(2024, number, 1),
            dueamount=due,
        )
    books.add(
        "payouts",
        **WHOLE_TICKET,
        installment_no=1,
        payout_date="2024-01-08",
        debit_value=3600
    )
    pay(books, WHOLE_TICKET, 1, 2, "2024-02-05", 1900)
    pay(books, HALF_TICKET, 1, 1, "2024-01-01", 500)
    for group_id, member_id, day, amounts in [
        (1, 1, "2024-02-10", {"credit": 200}),
        (1, 2, "2024-04-02", {"credit": 30}),
        (-1, 2, "2024-02-15", {"debit": 50}),
    ]:
        account = {"group_id": group_id, "member_id": member_id, "ticket_no": member_id}
        books.add("running_account", **account, transaction_date=day, **amounts)
    return books


def pay(
    books: Books, ticket: dict, first: int, last: int, paid_at: str, amount: int = 900
) -> Books:
    installments = {"installfrom": first, "installto": last}
    return books.add(
        "receipts", **ticket, **installments, receipt_date=paid_at, credit_value=amount
    )


def test_outstanding_report(spark, store, fund):
    areas = index_by_key(
        area_outstanding_report(spark, store(fund), as_of=CUTOFF), "area_name"
    )
    assert_row_values(
        areas["North"], running_bal=200, others=-50, debit_others=50, dividend=170
    )
    assert_row_values(
        areas["North"], amount=2000, late_fee_amt=7 + 6 + 2, balance=1830, arrear=1630
    )
    assert_row_values(
        areas["South"], amount=0, arrear=0, others=0, office_branch_name="Main"
    )


@pytest.mark.parametrize(("mode", "fees"), [("Y", 15), ("N", 8), ("", 0)])
def test_fee_mode_controls_which_holders_are_charged(spark, store, fund, mode, fees):
    fund.rows["holders"][0]["late_interest_option"] = "N"
    report = area_outstanding_report(spark, store(fund), as_of=CUTOFF, fee_mode=mode)
    assert_row_values(
        index_by_key(report, "area_name")["North"], late_fee_amt=fees, amount=2000
    )


def test_payouts_with_different_fees_double_count_installment(spark, store, fund):
    fund.add(
        "payouts",
        **WHOLE_TICKET,
        installment_no=3,
        payout_date="2025-01-01",
        debit_value=1
    )
    report = area_outstanding_report(spark, store(fund), as_of=CUTOFF)
    assert_row_values(
        index_by_key(report, "area_name")["North"], amount=3000, late_fee_amt=18
    )


def test_collection_report(spark, store, fund):
    areas = index_by_key(
        area_collection_report(spark, store(fund), **PERIOD), "area_name"
    )
    assert_row_values(
        areas["North"], added=2730, prev_bal=1000, paid=1900, balance=1830, dividend=170
    )
    assert_row_values(areas["North"], running_bal=230, running_bal_value=200)
    assert_row_values(areas["South"], added=0, paid=0, balance=0, running_bal=0)


def test_gross_dues_include_soft_deleted_duplicate_holder(spark, store, fund):
    fund.add(
        "holders", **HALF_TICKET, **TERMS, memberid=2, tkt_percentage=50, is_active=0
    )
    report = area_collection_report(spark, store(fund), **PERIOD, gross=True)
    assert_row_values(
        index_by_key(report, "area_name")["North"], added=2000 + 1000 + 1000
    )


def test_receipt_at_noon_on_end_date_counts_as_paid_but_covers_no_installment(
    spark, store, fund
):
    pay(fund, WHOLE_TICKET, 3, 3, "2024-03-11 12:00", 920)
    report = area_collection_report(spark, store(fund), **PERIOD)
    assert_row_values(
        index_by_key(report, "area_name")["North"], paid=2820, dividend=170
    )


def test_finished_status_requires_unpaid_last_installment(spark, store, fund):
    fund.rows["chit_groups"][0]["duration"] = 3
    pay(fund, WHOLE_TICKET, 3, 3, "2024-03-02")
    status = index_by_key(
        pending_installment_status(spark, store(fund), date_to=CUTOFF), "holder_id"
    )
    assert_row_values(status[1], pending_label=None, prize_status="Prized")
    assert_row_values(status[2], pending_label="2-3", prize_status="Finished")


@pytest.mark.parametrize("agreements", [0, 2])
def test_position_report_counts_group_once_per_agreement(
    spark, store, fund, agreements
):
    fund.rows["chit_groups"][0]["agreements"] = [{"id": 1, "is_active": 1}] * agreements
    fanout = max(agreements, 1)
    report = index_by_key(
        group_position_report(spark, store(fund), as_of=CUTOFF), "group_no"
    )
    assert_row_values(
        report["12/A"], debit=2000 * fanout, credit=500 * fanout, dividend=260 * fanout
    )


def test_ticket_without_receipts_has_null_credit(spark, store, fund):
    fund.rows["receipts"].pop()
    holders = index_by_key(
        ticket_debit_credit(spark, store(fund), as_of=CUTOFF), "holder_id"
    )
    assert_row_values(holders[1], payout=3600, debit=2000, credit=0)
    assert_row_values(holders[2], payout=None, debit=None, credit=None)


@pytest.mark.parametrize(
    ("transfers", "kept"),
    [
        ([(2, "2024-04-01")], {1, 2, 3}),
        ([(9, "2024-04-01")], {1, 3}),
        ([(2, "2024-02-01"), (2, "2024-04-01")], {1, 2}),
    ],
    ids=[
        "future transfer keeps both",
        "misnumbered transfer keeps former",
        "first entered decides",
    ],
)
def test_holders_as_of_cutoff(spark, store, fund, transfers, kept):
    fund.add("holders", **HALF_TICKET, memberid=1, active_tkt=0)
    for ticket_no, day in transfers:
        fund.add(
            "transfers",
            group_member_id=3,
            groupid=1,
            old_tktno=ticket_no,
            newmem_joiningdate=day,
        )
    assert (
        index_by_key(
            holders_as_of(spark, store(fund), as_of=CUTOFF), "holder_id"
        ).keys()
        == kept
    )


def test_statement_report(spark, store, fund):
    report = ticket_statement_report(spark, store(fund), **TIME_OPTIONS)
    whole, half = index_by_key(report, "holder_id").values()
    assert len(report.columns) == 28
    assert_row_values(
        whole, paid_through=2, debit_value=3600, divi=180, credit_v=182, val=1900
    )
    assert_row_values(whole, debit=2000, credit=0, dividend=80, payment_due=1)
    assert_row_values(whole, total_late_days=35 + 4 + 10, total_interest=32.22)
    assert_row_values(
        half, paid_through=1, debit_value=None, divi=90, credit_v=91, val=500
    )
    assert_row_values(
        half,
        debit=0,
        credit=500,
        dividend=90,
        payment_due=0,
        ticket_label="2 - A / 50.00%",
    )
    assert_row_values(half, total_late_days=39 + 10, total_interest=11.34)
    for row in (whole, half):
        assert_row_values(
            row,
            start_date=None,
            first_auction_at=datetime(2024, 1, 1),
            last_auction_at=None,
        )
        assert_row_values(
            row, is_member_transfer=0, paid_interest=0, advance_paid_due=0
        )


def test_flags_only_latest_transfer_in_fund_unless_per_ticket_is_set(
    spark, store, fund
):
    for ticket_no, day in [(1, "2024-02-01"), (2, "2024-01-15")]:
        fund.add(
            "transfers",
            groupid=1,
            old_tktno=ticket_no,
            newmember_id=ticket_no,
            newmem_joiningdate=day,
        )
    folder = store(fund)
    fund_wide = index_by_key(statement_dates(spark, folder), "holder_id")
    per_ticket = index_by_key(
        statement_dates(spark, folder, transfer_per_ticket=True), "holder_id"
    )
    assert_row_values(
        fund_wide[1], is_member_transfer=1, first_auction_at=datetime(2024, 2, 1)
    )
    assert_row_values(
        fund_wide[2], is_member_transfer=0, first_auction_at=datetime(2024, 1, 1)
    )
    assert_row_values(
        per_ticket[2], is_member_transfer=1, first_auction_at=datetime(2024, 1, 15)
    )


@pytest.mark.parametrize("as_of", [CUTOFF, None])
def test_interest_stops_accruing_at_cutoff_when_now_equals_cutoff(
    spark, store, fund, as_of
):
    interest = statement_late_interest(spark, store(fund), as_of=as_of, now=CUTOFF)
    assert_row_values(
        index_by_key(interest, "tktno")[2], total_late_days=49, total_interest=8.05
    )


@pytest.mark.parametrize(
    ("number", "day", "late_days"),
    [(2, "2024-02-11", 59), (3, "2024-03-31", 69)],
    ids=["overlapping receipt counts again", "receipt after the cutoff counts"],
)
def test_late_days_sum_over_all_covering_receipts(
    spark, store, fund, number, day, late_days
):
    interest = statement_late_interest(
        spark, store(pay(fund, WHOLE_TICKET, number, number, day)), **TIME_OPTIONS
    )
    assert_row_values(index_by_key(interest, "tktno")[1], total_late_days=late_days)


@pytest.mark.parametrize(("as_of", "collected"), [(CUTOFF, 1.25), (None, 7.25)])
def test_late_fees_collected(spark, store, fund, as_of, collected):
    fees = [
        {"fee_date": CUTOFF, "amount": 1.25},
        {"fee_date": "2024-03-12", "amount": 2},
        {"amount": 4},
    ]
    fund.add("holders", groupid=1, tktno=3, memberid=1, late_fees=fees)
    holders = index_by_key(
        statement_fees_and_advances(spark, store(fund), as_of=as_of), "holder_id"
    )
    assert_row_values(holders[3], paid_interest=collected)
