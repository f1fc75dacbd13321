"""Test that strict reports fail on an ambiguous lookup only when the output uses its value."""

from datetime import date

import pytest

from rotaledger.operators.joins import scalar_lookup
from rotaledger.sources.schemas import create_summary_df
from tests.funds import CUTOFF, SECOND, TICKET, Fund, make_winning_bids

START = {"firstauctiondate": "2024-01-05"}


def test_scalar_lookup_returns_value_or_null_and_raises_on_multiple_matches(spark):
    keys_df = create_summary_df(spark, [(1,), (2,), (3,), (None,)], "key int")
    lookup_df = create_summary_df(
        spark, [(1, 5), (2, 6), (2, 6), (None, 7), (None, 8)], "key int, v int"
    )
    result_df = scalar_lookup(keys_df, lookup_df, ["key"], "v", needed="NOT key <=> 2")
    assert dict(result_df.collect()) == {1: 5, 2: None, 3: None, None: None}
    with pytest.raises(Exception, match='2 rows give the v of {"key":2}'):
        scalar_lookup(keys_df, lookup_df, ["key"], "v").collect()


def test_strict_statement_fails_on_multiple_active_setups(run):
    fund = Fund(last_auction_date="2024-10-05", setups=[START, START])
    assert run("ambiguous_lookup_audit", fund) == [("start_date", 1, None, None, 2, 1)]
    assert run("statement_dates", fund)[0][1] == date(2024, 1, 5)
    for job in ("statement_dates", "ticket_statement_report"):
        with pytest.raises(
            Exception, match='2 rows give the start_date of {"groupid":1}'
        ):
            run(job, fund, strict=True)


def test_strict_statement_ignores_unused_duplicate_setups(run):
    fund = Fund(
        last_auction_date="2024-10-05", setups=[START, {**START, "is_active": 0}, None]
    )
    fund.add("chit_groups", setups=[START, START]).add("holders", groupid=2, memberid=1)
    fund.add("chit_groups", last_auction_date="2024-10-05", setups=[START, START])
    start_dates = [row[:2] for row in run("statement_dates", fund, strict=True)]
    assert start_dates == [(1, date(2024, 1, 5)), (2, None)]
    assert run("ambiguous_lookup_audit", fund) == []


def test_strict_position_report_fails_on_multiple_wins_until_prize_is_paid(run):
    fund = Fund(group_registered_or_not=0).pay(1, 1)
    fund.auction(1, "2024-01-05", dividend_for=1, bids=make_winning_bids(1, 30))
    fund.auction(2, CUTOFF, bids=make_winning_bids(1, 40)).auction(
        3, CUTOFF + SECOND, bids=make_winning_bids(1, 50)
    )
    assert run("ambiguous_lookup_audit", fund) == [("discount", 1, 1, "A", 2, 1)]
    assert run("group_position_report", fund)[0][3] == 40
    with pytest.raises(
        Exception, match='2 rows give the discount of {"groupid":1,"tktno":1'
    ):
        run("group_position_report", fund, strict=True)

    fund.add("payouts", **TICKET, payout_date=CUTOFF, debit_value=900)
    assert run("group_position_report", fund, strict=True)[0][3] == 2 * 900


def test_audit_reports_duplicate_transfers_and_holders_only_when_values_conflict(run):
    transfer = {"groupid": 1, "old_tktno": 1, "newmem_joiningdate": "2024-02-01"}
    fund = Fund().add("transfers", **transfer).add("transfers", **transfer)
    fund.add("transfers", groupid=1, old_tktno=1, is_active=0)
    fund.add("holders", **TICKET, memberid=1, is_active=0)
    assert run("ambiguous_lookup_audit", fund) == []

    fund.add("transfers", groupid=1, old_tktno=1)
    fund.add("holders", **TICKET, memberid=1, tkt_percentage=50)
    assert run("ambiguous_lookup_audit", fund) == [
        ("percentage", 1, 1, "A", 3, 2),
        ("transfer_date", 1, 1, "A", 3, 2),
    ]
