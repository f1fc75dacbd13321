"""Test that ledger data split into flat tables round-trips through the normalized source."""

import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rotaledger.crosscheck import render_sql
from rotaledger.defaults import REPORT_DATE
from rotaledger.jobs import get_all_jobs
from rotaledger.ledger.auctions import winning_bids
from rotaledger.plans.exchange import flat_ledger_reports
from rotaledger.sources.normalized import NORMALIZED_SCHEMAS, NormalizedSource
from rotaledger.sources.stored import StoredTable
from rotaledger.sources.tables import FolderSource, Tables
from tests.compare import assert_same_rows, run_sql

# Flat child rows reference holders by account key, so only one row per complete key can round-trip.
HOLDERS_SQL = """(SELECT DISTINCT ON (groupid, memberid, tktno, tkt_suffix) * FROM holders
    WHERE COLUMNS(['groupid', 'memberid', 'tktno', 'tkt_suffix']) IS NOT NULL ORDER BY id)"""
ACCOUNT_COLUMNS_SQL = "groupid AS group_id, memberid AS member_id, tkt_suffix"
FEES_SQL = f"""(SELECT 100 * id + generate_subscripts(late_fees, 1) AS chit_late_fee_id, {ACCOUNT_COLUMNS_SQL},
    tktno AS ticket_no, unnest(late_fees, recursive := true) FROM {HOLDERS_SQL})"""


def build_unnest_sql(keys: str, array_column: str, parent_table: str) -> str:
    return (
        f"SELECT {keys}, unnest({array_column}, recursive := true) FROM {parent_table}"
    )


FLAT_TABLE_QUERIES = {
    "branch": "FROM (VALUES (1, 'Office 1'), (2, 'Office 2')) branch (id, name)",
    "area": "SELECT * EXCLUDE (branch_name) FROM areas",
    "member": "SELECT * RENAME (member_name AS name) FROM members",
    "group_new": "SELECT * EXCLUDE (branch_name, agreements, setups) FROM chit_groups",
    "group_agr": build_unnest_sql("id AS groupid", "agreements", "chit_groups"),
    "group_auction": build_unnest_sql("id AS group_id", "setups", "chit_groups"),
    "group_member": f"SELECT * EXCLUDE (joinings, advances, late_fees) FROM {HOLDERS_SQL}",
    "group_member_transfer": "FROM transfers",
    "group_member_transfer_members": build_unnest_sql(
        f"{ACCOUNT_COLUMNS_SQL}, tktno AS tkt_no", "joinings", HOLDERS_SQL
    ),
    "chit_estimate": "FROM estimates",
    "auction_entry": "SELECT * EXCLUDE (bids) FROM auctions",
    "auction_member_detail": build_unnest_sql(
        "id AS auctionentryid, groupid", "bids", "auctions"
    ),
    "chit_receipt": "SELECT * EXCLUDE (entered_at) RENAME (receipt_date AS date) FROM receipts",
    "chit_payment": "SELECT * RENAME (payout_date AS date) FROM payouts",
    "chit_advance": f"""SELECT * RENAME (advance_type AS type)
        FROM ({build_unnest_sql(f"{ACCOUNT_COLUMNS_SQL}, tktno AS tkt_no", "advances", HOLDERS_SQL)})""",
    "chit_late_fee": f"SELECT chit_late_fee_id AS id, fee_date AS date FROM {FEES_SQL}",
    "chit_late_fee_detail": f"SELECT * EXCLUDE (fee_date) FROM {FEES_SQL}",
    "running_account": "SELECT * EXCLUDE (entered_at) FROM running_account",
}

NESTED_TABLE_QUERIES = {
    "areas": "SELECT * REPLACE ('Office ' || branch_id AS branch_name) FROM areas",
    "members": "FROM members",
    "chit_groups": "SELECT * REPLACE ('Office ' || branchid AS branch_name) FROM chit_groups",
    "holders": f"FROM {HOLDERS_SQL}",
    "transfers": "FROM transfers",
    "estimates": "FROM estimates",
    "auctions": "FROM auctions",
    "receipts": "SELECT * REPLACE (NULL AS entered_at) FROM receipts",
    "payouts": "FROM payouts",
    "running_account": "SELECT * REPLACE (NULL AS entered_at) FROM running_account",
}

ARRAY_COLUMNS = {"agreements", "setups", "joinings", "advances", "late_fees", "bids"}


@pytest.fixture(scope="module")
def source(tangle_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("flat")
    for name in NORMALIZED_SCHEMAS:
        pq.write_table(
            run_sql(FLAT_TABLE_QUERIES[name], tangle_folder),
            folder / f"tbl_{name}.parquet",
        )
    return NormalizedSource(FolderSource(str(folder), "tbl_"))


@pytest.fixture(scope="module")
def nested_folder(tangle_folder, tmp_path_factory):
    """Write the same data with nested array columns for the reports' reference SQL."""
    folder = tmp_path_factory.mktemp("nested")
    for name, sql in NESTED_TABLE_QUERIES.items():
        pq.write_table(run_sql(sql, tangle_folder), folder / f"{name}.parquet")
    return folder


def canonicalize_rows(table) -> Counter:
    """Count rows, ignoring array order and null or all-null elements. Null arrays count as empty."""

    def normalize_array(items):
        non_null_items = (
            item for item in items or [] if item and set(item.values()) != {None}
        )
        return tuple(sorted(map(str, non_null_items)))

    return Counter(
        tuple(
            normalize_array(value) if name in ARRAY_COLUMNS else value
            for name, value in row.items()
        )
        for row in table.to_pylist()
    )


@pytest.mark.parametrize("name", NESTED_TABLE_QUERIES)
def test_each_table_round_trips(spark, source, tangle_folder, name):
    actual = Tables(spark, source).as_stored(name).toArrow()
    assert canonicalize_rows(actual) == canonicalize_rows(
        run_sql(NESTED_TABLE_QUERIES[name], tangle_folder)
    )


def test_child_tables_are_pruned_for_unselected_array_columns(spark, source):
    files = Tables(spark, source).holders.select("holder_id", "advances").inputFiles()
    assert {file.rpartition("/")[2] for file in files} == {
        "tbl_group_member.parquet",
        "tbl_chit_advance.parquet",
    }


@pytest.mark.parametrize("name", ["area_outstanding_report", "area_collection_report"])
def test_area_reports_run_on_flat_tables(spark, source, nested_folder, name):
    assert_same_rows(
        get_all_jobs()[name](spark, source), run_sql(render_sql(name), nested_folder)
    )


def test_flat_ledger_job_writes_position_and_statement_reports(
    spark, source, nested_folder, tmp_path
):
    summary = flat_ledger_reports(
        spark, source.flat, folder=tmp_path, now=REPORT_DATE
    ).toArrow()
    for name in ("group_position_report", "ticket_statement_report"):
        expected = run_sql(render_sql(name), nested_folder)
        assert_same_rows(StoredTable(spark, tmp_path / name).read(), expected)
    assert sum(summary["statement_rows"].to_pylist()) == expected.num_rows


@pytest.mark.parametrize("name", ["group_position_report", "ticket_statement_report"])
def test_reports_do_not_collect_child_rows_into_arrays(spark, source, name):
    report_df = get_all_jobs()[name](spark, source)
    assert (
        "collect_list" not in report_df._jdf.queryExecution().optimizedPlan().toString()
    )


@pytest.mark.parametrize(
    "table, column", [("chit_late_fee", "date"), ("auction_member_detail", "groupid")]
)
def test_missing_flat_column_fails_before_writing_output(
    spark, source, tmp_path, table, column
):
    flat_folder = shutil.copytree(source.flat.root, tmp_path / "flat")
    path = flat_folder / f"tbl_{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(ValueError, match=f"{table} lacks the columns: {column}"):
        flat_ledger_reports(
            spark, FolderSource(str(flat_folder), "tbl_"), folder=tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()


def test_flat_winning_bid_uses_bid_group_instead_of_auction_group(
    spark, source, tmp_path
):
    flat_folder = shutil.copytree(source.flat.root, tmp_path / "flat")
    reassigned_bids = run_sql(
        "SELECT * REPLACE (77::BIGINT AS groupid) FROM tbl_auction_member_detail",
        flat_folder,
    )
    pq.write_table(reassigned_bids, flat_folder / "tbl_auction_member_detail.parquet")
    tables = Tables(spark, NormalizedSource(FolderSource(str(flat_folder), "tbl_")))
    win_count = winning_bids(Tables(spark, source)).count()
    assert winning_bids(tables.of_group(77)).count() == win_count > 0
    assert winning_bids(tables.of_group(1)).isEmpty()
