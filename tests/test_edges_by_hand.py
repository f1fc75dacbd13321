"""Boundary tests that compare job output with hand-computed expected rows."""

from datetime import date, datetime

import pytest

from rotaledger.jobs import get_all_jobs
from rotaledger.plans.shop.coverage import (
    SETTINGS_SCHEMA,
    ZONES_SCHEMA,
    checkout_coverage,
)
from rotaledger.plans.shop.upgrade import STORE_LISTENER_SCHEMA
from rotaledger.sources.schemas import create_summary_df
from rotaledger.sources.stored import StoredTable
from rotaledger.sources.tables import DataFrameSource, Tables
from tests.books import Books
from tests.compare import to_tuples
from tests.funds import CUTOFF, SECOND, TICKET, Fund, days, make_winning_bids


def test_aging_buckets_use_whole_days(run):
    fund = Fund()
    ages = [
        -SECOND,
        days(0),
        days(31) - SECOND,
        days(31),
        days(180),
        days(181),
        days(300),
    ]
    for installment_no, age in enumerate(ages, start=1):
        fund.auction(installment_no, CUTOFF - age)
    fund.pay(7, 7, CUTOFF).pay(6, 6, CUTOFF + SECOND)
    assert run("arrears_aging", fund) == [
        (1, "0-30", 2, 1, 200, 30),
        (1, "181+", 1, 1, 100, 181),
        (1, "31-60", 1, 1, 100, 31),
        (1, "91-180", 1, 1, 100, 180),
    ]


def test_payment_at_exactly_thirty_days_is_on_time_and_ties_share_rank(run):
    due_at = datetime(2024, 3, 1, 18)
    fund = Fund().enrol(2).enrol(3).auction(1, due_at).pay(1, 1, due_at + days(30))
    fund.pay(1, 1, due_at - days(9), tktno=2).pay(
        1, 1, due_at + days(30) + SECOND, tktno=3
    )
    march = date(2024, 3, 1)
    assert run("collector_efficiency", fund) == [
        (1, march, 1, 1, 100, 1, 1),
        (2, march, 1, 1, 100, 1, 1),
        (3, march, 1, 0, 100, 0, 3),
    ]


def test_installment_defaults_after_ninety_days(run):
    due_at = datetime(2024, 3, 31)
    fund = Fund().auction(1, due_at).auction(2, due_at).auction(3, "2024-10-01")
    fund.pay(1, 1, due_at + days(90)).pay(2, 2, due_at + days(90) + SECOND)
    cohort = date(2024, 1, 1)
    assert run("group_vintage_curves", fund) == [
        (cohort, 1, 1, 0, 0),
        (cohort, 2, 1, 1, 0.5),
    ]


def test_roll_rates_count_payment_at_month_start_in_that_month(run):
    fund = (
        Fund().auction(1, "2024-01-01").auction(2, "2024-02-10").pay(1, 2, "2024-02-01")
    )
    assert run("delinquency_roll_rates", fund) == [
        (date(2024, 1, 1), 0, 1, 1, 1),
        (date(2024, 2, 1), 1, 0, 1, 1),
    ]


def test_top_defaulters_breaks_ties_by_id_and_excludes_covered_debt(run):
    fund = Fund().enrol(2).enrol(3).enrol(4).auction(1, "2024-01-05")
    fund.entry(CUTOFF, 1, credit=100).entry(CUTOFF, 4, debit=0.01)
    fund.entry(CUTOFF + SECOND, 2, credit=9)
    assert run("top_defaulters_per_area", fund) == [
        (1, 1, 4, None, 100, -0.01, 100.01),
        (1, 2, 2, None, 100, 0, 100),
        (1, 3, 3, None, 100, 0, 100),
    ]


def test_only_receipts_entered_after_cutoff_cause_restatement(run):
    fund = Fund()
    for n, entered_at in enumerate([None, CUTOFF, CUTOFF + SECOND], start=1):
        fund.auction(n, "2024-01-05").pay(n, n, credit_value=100, entered_at=entered_at)
    assert run("backdated_restatement", fund) == [(1, 1, 200, 300, 1, 0)]


def test_reports_shortfalls_of_at_least_one(run):
    fund = Fund().auction(1, None, dividend=10, dividend_for=2).auction(2, None)
    fund.pay(1, 9999, credit_value=189).pay(1, 2, credit_value=189.01).pay(2, 2).pay(
        3, 3
    )
    assert run("short_paid_receipts", fund) == [(1, 2, 190, 1), (3, 1, 90, 90)]


def test_adjacent_reversed_and_ticketless_receipts_do_not_overlap(run):
    fund = Fund().pay(1, 3).pay(1, 3).pay(4, 9999).pay(5000, 5000).pay(3, 2)
    fund.pay(1, 3, tkt_suffix="a").pay(1, 3, tktno=None).pay(1, 3, tktno=None)
    assert run("overlapping_receipts", fund) == [
        (1, 2, 1, 3, True),
        (3, 4, 5000, 5000, False),
    ]


def test_reports_gaps_below_highest_paid_installment(run):
    fund = (
        Fund()
        .pay(3, 60)
        .pay(10, 20)
        .pay(61, 63)
        .pay(66, 70)
        .pay(64, 64, CUTOFF + SECOND)
    )
    assert run("skipped_installment_ranges", fund.pay(5, 5, tktno=None)) == [
        (1, 1, "A", 1, 2, 70),
        (1, 1, "A", 64, 65, 70),
    ]


def test_split_audit_reports_first_matching_finding_per_ticket_number(run):
    fund = Fund().add("holders", **TICKET, is_active=None)
    fund.add("holders", groupid=1, tktno=2, active_tkt=0)
    for _ in range(2):
        fund.add("holders", groupid=1, tktno=3, tkt_suffix=None, tkt_percentage=60)
    fund.add("holders", groupid=1, tktno=4, tkt_percentage=99.99).add(
        "holders", tktno=9
    ).enrol(5)
    assert run("ticket_split_audit", fund) == [
        (1, 1, 1, 100, "ghost"),
        (1, 2, 0, 0, "vacant"),
        (1, 3, 2, 120, "doubled"),
        (1, 4, 1, 99.99, "bad_total"),
    ]


def test_payout_is_settled_when_difference_is_below_one(run):
    fund = Fund().enrol(2).enrol(3)
    for tktno, paid_amount in enumerate([800.99, 801, 799, 800], start=1):
        fund.auction(tktno, None, bids=make_winning_bids(tktno, 200))
        fund.add("payouts", groupid=1, tktno=tktno, debit_value=paid_amount)
    fund.auction(5, None, bids=make_winning_bids(5)).add("payouts", groupid=1, tktno=6)
    assert [row[1:2] + row[3:] for row in run("payout_reconciliation", fund)] == [
        (1, 1, 1, 800, 800.99, "settled"),
        (2, 1, 1, 800, 801, "overpaid"),
        (3, 1, 1, 800, 799, "underpaid"),
        (4, 1, 1, None, 800, "unknown"),
        (5, 1, 0, None, 0, "not_paid"),
        (6, 0, 1, None, 0, "no_win"),
    ]


def test_winner_arrears_count_payments_up_to_auction_time(run):
    won_at = datetime(2024, 3, 5, 11)
    fund = Fund().auction(1, "2024-01-05").auction(2, "2024-02-05").auction(3, won_at)
    fund.auction(4, won_at, bids=make_winning_bids(1)).pay(1, 1, won_at).pay(
        2, 2, won_at + SECOND
    )
    assert run("winners_in_arrears", fund) == [(4, 1, "A", 1, 2, 0)]


def test_transfer_takes_effect_at_start_of_joining_date(run):
    fund = Fund().pay(1, 1, datetime(2024, 3, 1) - SECOND).pay(2, 2, "2024-03-01")
    for member_id in (8, 9):
        new_holder = {"newmember_id": member_id, "newmem_joiningdate": "2024-03-01"}
        fund.add("transfers", group_member_id=1, groupid=1, old_tktno=1, **new_holder)
    assert run("receipt_holder_attribution", fund) == [
        (1, None, 1, 1, False),
        (2, 2, 9, 1, True),
    ]


def test_overdraft_ends_at_zero_balance(run):
    day1, day2, day3, day4 = (date(2024, 1, day) for day in (1, 2, 3, 4))
    fund = Fund().entry(day1, debit=5).entry(day2, credit=2).entry(day2, credit=2)
    fund.entry(day3, credit=1).entry(day4, debit=0.01).entry(None, credit=50)
    assert run("member_daily_balance", fund) == [
        (1, day1, 0, 5, -5, day1),
        (1, day2, 4, 0, -1, day1),
        (1, day3, 1, 0, 0, None),
        (1, day4, 0, 0.01, -0.01, day4),
    ]


def test_withdrawals_use_oldest_deposit_first(run):
    fund = Fund().entry("2024-05-01", debit=130).entry("2024-06-01", credit=100)
    fund.entry("2024-06-20", credit=60, debit=10).entry(CUTOFF, credit=7)
    assert run("unspent_credit_aging", fund.entry(CUTOFF + SECOND, credit=1)) == [
        (1, date(2024, 6, 20), 50, 20, 10),
        (1, date(2024, 6, 30), 7, 7, 0),
    ]


def test_unallocated_funds_settle_oldest_due_first(run):
    fund = (
        Fund()
        .auction(2, "2024-01-05")
        .auction(1, "2024-02-05")
        .auction(3, "2024-03-05")
    )
    assert run("unallocated_credit_allocation", fund.entry(CUTOFF, credit=150)) == [
        (1, 1, 1, 50, 50, 0),
        (1, 1, 2, 100, 0, 50),
    ]


def test_exposure_caps_paid_installments_at_group_duration(run):
    fund = Fund().add("holders", groupid=1, memberid=1, tktno=2, tkt_percentage=50)
    fund.pay(1, 4).pay(1, 9999, tktno=2).add("payouts", **TICKET, payout_date=CUTOFF)
    assert run("member_exposure", fund.entry(CUTOFF, credit=30)) == [
        (1, 2, 1, 1, 600, 500, 30, 70)
    ]


def test_settlement_splits_pot_into_prize_dividends_and_commission(run):
    fund = (
        Fund()
        .add("chit_groups")
        .auction(1, CUTOFF, dividend=99, bids=make_winning_bids(1, 500))
    )
    fund.auction(
        1,
        CUTOFF,
        dividend=15,
        bids=make_winning_bids(1, 200) + make_winning_bids(2, 150),
    )
    fund.auction(1, CUTOFF, dividend=1).auction(
        2, CUTOFF + SECOND, bids=make_winning_bids(3, 100)
    )
    fund.pay(1, 1, credit_value=840).add(
        "payouts", groupid=1, payout_date=CUTOFF, debit_value=300
    )
    assert run("group_settlement", fund) == [
        (1, 1, 800, 150, 50, 840, 300, 500, -10),
        (2, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_unpaid_interest_accrues_until_now_which_defaults_to_current_time(run):
    """At 36.5% a year, an installment of 100 accrues 0.10 of interest a day."""
    fund = Fund().auction(1, "2024-12-21")
    params = {"as_of": "2024-12-31"}
    assert run("statement_late_interest", fund, **params, now="2025-01-10") == [
        (1, 1, 1, "A", 10, 2)
    ]
    elapsed_days = (date.today() - date(2024, 12, 21)).days
    [(*_, late_days, interest)] = run("statement_late_interest", fund, **params)
    assert late_days == 10 and interest in (elapsed_days / 10, (elapsed_days + 1) / 10)
    for job_name in ("statement_late_interest", "ticket_statement_report"):
        with pytest.raises(ValueError, match="before the cutoff"):
            run(job_name, fund, **params, now="2024-07-31")


def test_triggers_are_upgraded_and_only_asterisk_is_a_wildcard(spark, store, tmp_path):
    fired_events = ["c/a.b/before", "c/a.b/before", "c/x/after\nline", "c/50%/go", None]
    request_log = Books().add("shop_requests", request_id=1, fired=fired_events)
    request_log.add("shop_requests", request_id=1, fired=fired_events)
    triggers = [
        "c/a|b/*",
        "c/x|index/*",
        "c/a_b/*",
        "*e*",
        "c/50%/go",
        "c/a.index/b.index.index/",
    ]
    listeners = [(None, trigger, True) for trigger in triggers] + [
        (7, "*", True),
        (0, "*", False),
    ]
    source_dfs = {
        "event_listeners": create_summary_df(spark, listeners, STORE_LISTENER_SCHEMA),
        "shop_requests": Tables(spark, store(request_log)).requests,
    }
    for _ in range(2):
        result_df = get_all_jobs()["listener_trigger_upgrade"](
            spark, DataFrameSource(source_dfs), folder=tmp_path
        )
    assert StoredTable(spark, tmp_path).read().count() == len(listeners)
    assert sorted(to_tuples(result_df.toArrow())) == [
        (0, "*", "*", 0, 0, "silent"),
        (0, "*e*", "*e*", 3, 3, "ok"),
        (0, "c/50%/go", "c/50%/go", 1, 1, "ok"),
        (0, "c/a.index/b.index.index/", "c/a.index/b.index/", 0, 0, "silent"),
        (0, "c/a_b/*", "c/a_b/*", 0, 0, "silent"),
        (0, "c/a|b/*", "c/a.b/*", 0, 2, "repaired"),
        (0, "c/x|index/*", "c/x/*", 0, 1, "repaired"),
        (7, "*", "*", 0, 0, "silent"),
    ]


def test_checkout_method_zone_is_leading_integer_of_setting(spark):
    settings = [
        (1, "courier", "courier_status", "1"),
        (1, "courier", "courier_geo_zone_id", "  002 (north)"),
        (1, "courier", "courier_cost", " 4,50"),
        (1, "wallet", "wallet_status", "1"),
        (2, "courier", "courier_status", "1"),
        (2, "courier", "courier_geo_zone_id", "1" + "0" * 40),
        (2, "courier", "wallet_status", "1"),
    ]
    zones_df = create_summary_df(spark, [(10, 0), (11, 2)], ZONES_SCHEMA)
    result_df = checkout_coverage(
        create_summary_df(spark, settings, SETTINGS_SCHEMA), zones_df
    )
    assert sorted(to_tuples(result_df.toArrow())) == [
        (1, 10, False, True, None),
        (1, 11, True, False, " 4,50"),
        (2, 10, False, False, None),
        (2, 11, False, False, None),
    ]
