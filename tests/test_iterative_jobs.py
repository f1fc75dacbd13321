"""Test clusters, contagion scores and borrowing rates against brute force on the `tangle` data."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from statistics import fmean

import pytest

from rotaledger.crosscheck import render_sql
from rotaledger.plans.networks import (
    arrears_contagion_score,
    duplicate_member_clusters,
    transfer_network_clusters,
)
from rotaledger.plans.treasury import prize_borrowing_rate
from tests.books import Books
from tests.compare import index_by_key, run_sql, to_tuples
from tests.graphs import find_connected_components


def test_transfer_clusters(spark, tangle, tangle_folder):
    member_by_holder = {
        holder["id"]: holder["memberid"] for holder in tangle.rows["holders"]
    }
    edges = [
        (member_by_holder.get(transfer["group_member_id"]), transfer["newmember_id"])
        for transfer in tangle.rows["transfers"]
        if transfer["is_active"] == 1
    ]
    components = find_connected_components(edges)
    sizes = Counter(components.values())
    edge_counts = Counter(
        components[src] for src, dst in edges if None not in (src, dst) and src != dst
    )
    assert sorted(
        to_tuples(transfer_network_clusters(spark, tangle_folder).toArrow())
    ) == sorted(
        (member, root, sizes[root], edge_counts[root])
        for member, root in components.items()
    )


def test_duplicate_member_clusters(spark, tangle, tangle_folder):
    def get_match_keys(member: dict) -> set:
        digits = re.sub("[^0-9]", "", member["mapped_phone"] or "")
        name = " ".join(filter(None, (member["member_name"] or "").lower().split(" ")))
        phone_keys = {digits} if len(digits) >= 7 and len(set(digits)) > 1 else set()
        return phone_keys | (
            {(name, member["area_id"])} if name and member["area_id"] else set()
        )

    pairs = combinations(tangle.rows["members"], 2)
    components = find_connected_components(
        (a["id"], b["id"]) for a, b in pairs if get_match_keys(a) & get_match_keys(b)
    )
    sizes = Counter(components.values())
    assert len(sizes) > 1
    assert sorted(
        to_tuples(duplicate_member_clusters(spark, tangle_folder).toArrow())
    ) == sorted((member, root, sizes[root]) for member, root in components.items())


def test_contagion_scores(spark, tangle, tangle_folder):
    group_ids = {group["id"] for group in tangle.rows["chit_groups"]}
    groups_by_member = defaultdict(set)
    members_by_group = defaultdict(set)
    for holder in run_sql(render_sql("current_holders"), tangle_folder).to_pylist():
        if holder["groupid"] in group_ids and holder["memberid"] is not None:
            groups_by_member[holder["memberid"]].add(holder["groupid"])
            members_by_group[holder["groupid"]].add(holder["memberid"])
    defaulters = {
        due["member_id"]
        for due in run_sql(render_sql("open_dues"), tangle_folder).to_pylist()
        if datetime(2024, 6, 30) - due["due_at"] >= timedelta(days=90)
    }
    in_default = scores = {
        member: int(member in defaulters) for member in groups_by_member
    }
    for _ in range(10):
        means = {
            group: fmean(scores[m] for m in members)
            for group, members in members_by_group.items()
        }
        scores = {
            m: 0.3 * in_default[m] + 0.7 * fmean(means[g] for g in groups_by_member[m])
            for m in in_default
        }

    actual = index_by_key(arrears_contagion_score(spark, tangle_folder), "member_id")
    assert set(in_default.values()) == {0, 1}
    assert {member: row["in_default"] for member, row in actual.items()} == in_default
    assert {member: row["score"] for member, row in actual.items()} == pytest.approx(
        scores, abs=1e-12
    )


def solve_loans_by_bisection(books: Books) -> dict:
    groups = {group["id"]: group for group in books.rows["chit_groups"]}
    auctions = [
        a
        for a in books.rows["auctions"]
        if a["is_active"] == 1 and a["groupid"] in groups
    ]
    dividends = Counter()
    for auction in auctions:
        dividends[auction["groupid"], auction["dividend_for"]] += (
            auction["dividend"] or 0
        )
    loans = {}
    for auction in auctions:
        group, installment_no = groups[auction["groupid"]], auction["installno"]
        bids = [
            bid
            for bid in auction["bids"] or []
            if bid and bid["maxaucdisc"] is not None
        ]
        discounts = [
            b["maxaucdisc"] for b in bids if b["is_active"] == b["is_prizedmember"] == 1
        ]
        required_values = (
            installment_no,
            group["duration"],
            group["emdue"],
            group["amount"],
        )
        if not discounts or None in required_values or installment_no < 1:
            continue
        payments = [
            max(group["emdue"] - dividends[group["id"], n + 1], 0)
            for n in range(group["duration"])
        ]
        principal = group["amount"] - max(discounts) - sum(payments[:installment_no])
        if principal > 0 and any(payments[installment_no:]):
            low, high = 1e-12, 1e12
            for _ in range(200):
                factor, present_value = (low * high) ** 0.5, 0.0
                for payment in reversed(payments[installment_no:]):
                    present_value = (present_value + float(payment)) / factor
                low, high = (
                    (factor, high) if present_value > principal else (low, factor)
                )
            loans[auction["id"]] = (principal, pytest.approx(low, rel=1e-11))
    return loans


def test_borrowing_rates(spark, tangle, tangle_folder):
    actual = to_tuples(prize_borrowing_rate(spark, tangle_folder).toArrow())
    assert actual
    assert {row[0]: row[1:] for row in actual} == solve_loans_by_bisection(tangle)


def test_borrowing_rates_when_dividends_fully_offset_installments(spark, store):
    books = Books().add("chit_groups", duration=6, emdue=100, amount=600)
    for installment_no, dividend in enumerate([20, 100, 0, 35.55, 250, 9], start=1):
        bids = [{"maxaucdisc": 200 - 30 * installment_no, "is_prizedmember": 1}]
        dividend_fields = {"dividend": dividend, "dividend_for": installment_no + 1}
        books.add(
            "auctions",
            groupid=1,
            installno=installment_no,
            bids=bids,
            **dividend_fields
        )
    actual = {
        row[0]: row[1:]
        for row in to_tuples(prize_borrowing_rate(spark, store(books)).toArrow())
    }
    assert actual.keys() == {1, 2, 3, 4}
    assert actual == solve_loans_by_bisection(books)
