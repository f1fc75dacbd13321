"""Test that sketch estimates are within their stated error bounds of the exact counts."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from rotaledger.plans.sketches import approx_busiest_members, approx_transacting_members
from rotaledger.sources.stored import StoredTable
from tests.books import write_rows
from tests.compare import index_by_key, to_tuples


@pytest.fixture(scope="module")
def crowd(tangle, tmp_path_factory):
    """Write the `tangle` ledger to three files, adding more members than either sketch counts exactly."""
    rng = random.Random(4)
    member_ids = [
        *range(1000, 91_000),
        *(100 + n for n in range(150) for _ in range(n)),
        *[1] * 40_000,
    ]
    entries = tangle.rows["running_account"] + [
        {
            "member_id": member_id,
            "group_id": rng.randint(-1, 4),
            "transaction_date": datetime(2024, rng.randint(1, 2), 5),
            "is_active": 1,
        }
        for member_id in member_ids
    ]
    rng.shuffle(entries)
    folder = tmp_path_factory.mktemp("crowd")
    write_rows(
        "chit_groups", tangle.rows["chit_groups"], folder / "chit_groups.parquet"
    )
    for part in range(3):
        write_rows(
            "running_account",
            entries[part::3],
            folder / f"running_account.parquet/{part}.parquet",
        )
    return folder, [
        e for e in entries if e["is_active"] == 1 and e["member_id"] is not None
    ]


def test_approx_busiest_members_within_error_bounds(spark, crowd):
    folder, entries = crowd
    exact_counts = Counter(entry["member_id"] for entry in entries)
    total = len(entries)
    actual = index_by_key(approx_busiest_members(spark, folder), "member_id")
    assert {
        member_id
        for member_id in exact_counts
        if exact_counts[member_id] > 0.0004 * total
    } <= actual.keys()
    for member_id, row in actual.items():
        assert exact_counts[member_id] >= 0.0002 * total
        assert abs(row["entry_estimate"] - exact_counts[member_id]) <= 0.0002 * total
        assert row["total_entries"] == total


def test_approx_transacting_members_within_error_bounds(spark, tangle, crowd, tmp_path):
    folder, entries = crowd
    branch_by_group = {
        g["id"]: g["branchid"] for g in tangle.rows["chit_groups"] if g["id"] != -1
    }
    members_by_key = defaultdict(list)
    for entry in entries:
        if entry["transaction_date"]:
            branch = branch_by_group.get(entry["group_id"])
            month = entry["transaction_date"].date().replace(day=1)
            members_by_key["branch_month", branch, month].append(entry["member_id"])
            members_by_key["branch", branch, None].append(entry["member_id"])
            members_by_key["month", None, month].append(entry["member_id"])
            members_by_key["total", None, None].append(entry["member_id"])

    actual = to_tuples(
        approx_transacting_members(spark, folder, folder=tmp_path).toArrow()
    )
    assert Counter(row[:3] for row in actual) == Counter(members_by_key.keys())
    for *grouping_key, entry_count, estimate in actual:
        member_ids = members_by_key[tuple(grouping_key)]
        assert entry_count == len(member_ids)
        assert abs(estimate - len(set(member_ids))) <= max(
            2, 0.05 * len(set(member_ids))
        )
    assert (
        StoredTable(spark, tmp_path).read().filter("length(members) > 17000").isEmpty()
    )
