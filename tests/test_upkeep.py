"""Stored tables reach the same state regardless of batching, replays or interruptions."""

from datetime import date

import pytest

from rotaledger.crosscheck import render_sql
from rotaledger.defaults import REPORT_DATE
from rotaledger.plans.upkeep import (
    ledger_year_close,
    merge_ledger_batch,
    merge_transfer_batch,
    month_end_arrears_backfill,
    monthly_collections_refresh,
    report_batch_run,
)
from rotaledger.plans.upkeep.balances import BalanceTable
from rotaledger.plans.upkeep.refresh import CollectionTotals
from rotaledger.plans.upkeep.tenure import TenureHistory
from rotaledger.plans.upkeep.year_close import LedgerArchive
from rotaledger.sources.stored import MonthlyTable, StoredTable
from rotaledger.sources.tables import DataFrameSource, Tables
from tests.books import Books
from tests.compare import assert_same_rows, index_by_key, run_sql, to_tuples
from tests.stops import get_file_mtimes, stopping_at


def test_balances_recover_from_interruption_and_skip_replays(
    spark, tangle_folder, tmp_path
):
    entries = Tables(spark, tangle_folder).entries
    is_early = "entered_at < DATE '2024-04-01'"
    early_df = entries.filter(is_early)
    late_df = entries.filter(f"({is_early}) IS NOT TRUE")
    table = BalanceTable(spark, tmp_path)
    assert table.add_entries(early_df, 1)
    snapshot = table.read().toArrow()
    with stopping_at("v000002"):
        table.add_entries(late_df, 2)
    assert_same_rows(table.read(), snapshot)

    restarted = BalanceTable(spark, tmp_path)
    assert restarted.add_entries(late_df, 2)
    assert not restarted.add_entries(early_df, 1)
    expected = run_sql(render_sql("merge_ledger_batch"), tangle_folder)
    assert_same_rows(
        restarted.read().drop("last_batch"), expected.drop_columns("last_batch")
    )


def test_tenure_does_not_depend_on_how_transfers_are_batched(
    spark, tangle_folder, tmp_path
):
    tables = Tables(spark, tangle_folder)
    history = TenureHistory(spark, tmp_path)
    for batch_id, bucket in [(1, 2), (2, 0), (2, 0), (3, 1), (4, 2)]:
        history.add_transfers(
            tables.transfers.filter(f"transfer_id % 3 = {bucket}"),
            tables.holders,
            batch_id,
        )
    assert_same_rows(
        history.periods(), run_sql(render_sql("merge_transfer_batch"), tangle_folder)
    )


def test_backfill_resumes_missing_months_and_recomputes_on_request(
    spark, store, tangle_folder, tmp_path
):
    with stopping_at("v000002"):
        month_end_arrears_backfill(spark, tangle_folder, folder=tmp_path)
    table = MonthlyTable(spark, tmp_path, "month_end")
    first_year = table.months()
    assert len(first_year) == 12

    full_sql = render_sql("month_end_arrears_backfill")
    resumed = month_end_arrears_backfill(
        spark, tangle_folder, folder=tmp_path, months_per_write=7
    )
    assert_same_rows(resumed, run_sql(full_sql, tangle_folder))
    assert {month: table.months()[month] for month in first_year} == first_year

    june = {"first_month": "2024-06-01", "last_month": "2024-06-01"}
    rebuilt = month_end_arrears_backfill(
        spark, store(Books()), folder=tmp_path, redo=True, **june
    )
    assert_same_rows(
        rebuilt,
        run_sql(f"FROM ({full_sql}) WHERE month_end <> '2024-06-30'", tangle_folder),
    )


def test_refresh_rewrites_only_months_with_new_receipts(spark, store, tmp_path):
    books = Books()
    for paid_on, entered in [
        ("2024-04-09", None),
        ("2024-05-09", "2024-05-09"),
        ("2024-05-20", "2024-08-01"),
    ]:
        books.add(
            "receipts",
            group_member_id=1,
            receipt_date=paid_on,
            entered_at=entered,
            credit_value=10,
        )
    source = store(books)
    monthly_collections_refresh(
        spark, source, folder=tmp_path, load_ends=["2024-07-01"]
    )
    april_version = CollectionTotals(spark, tmp_path).months()[date(2024, 4, 1)]

    refreshed = monthly_collections_refresh(spark, source, folder=tmp_path)
    assert sorted(to_tuples(refreshed.toArrow())) == [
        (date(2024, 4, 1), None, 1, 1, 10, 1),
        (date(2024, 5, 1), None, 2, 1, 20, 2),
    ]
    assert CollectionTotals(spark, tmp_path).months()[date(2024, 4, 1)] == april_version
    mtimes = get_file_mtimes(tmp_path)
    monthly_collections_refresh(spark, source, folder=tmp_path)
    assert get_file_mtimes(tmp_path) == mtimes


def test_refresh_rerun_picks_up_source_changes(spark, store, tmp_path):
    books = Books()
    for month in (3, 4, 5):
        books.add("receipts", receipt_date=date(2024, month, 9), credit_value=10)
    monthly_collections_refresh(spark, store(books), folder=tmp_path)
    mtimes = get_file_mtimes(tmp_path)

    books.rows["receipts"][0]["is_active"] = 0
    books.add(
        "receipts", receipt_date="2024-05-20", entered_at="2024-09-01", credit_value=5
    )
    books.add("receipts", receipt_date="2024-06-01", credit_value=7)
    refreshed = monthly_collections_refresh(spark, store(books), folder=tmp_path)
    assert sorted(to_tuples(refreshed.drop("revision").toArrow())) == [
        (date(2024, 4, 1), None, 1, 0, 10),
        (date(2024, 5, 1), None, 2, 0, 15),
        (date(2024, 6, 1), None, 1, 0, 7),
    ]
    assert mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert (
        CollectionTotals(spark, tmp_path).months()[date(2024, 4, 1)].name == "v000001"
    )


@pytest.mark.parametrize("job", [merge_ledger_batch, merge_transfer_batch])
def test_merge_into_folder_requires_batch_number(spark, tangle_folder, tmp_path, job):
    with pytest.raises(ValueError, match="number of its batch"):
        job(spark, tangle_folder, folder=tmp_path)


def test_year_close_is_incremental_idempotent_and_resumable(
    spark, tangle_folder, tmp_path
):
    def close(ledger, **options):
        source = (
            tangle_folder
            if ledger is None
            else DataFrameSource({"running_account": ledger})
        )
        return ledger_year_close(spark, source, folder=tmp_path, **options)

    first_close_df = close(None)
    with stopping_at("ledger/v000002"):
        close(first_close_df, closing_date="2024-04-01")
    rerun_df = close(
        close(first_close_df, closing_date="2024-04-01"), closing_date="2024-04-01"
    )
    single_close_sql = render_sql("ledger_year_close").replace(
        "2024-01-01", "2024-04-01"
    )
    assert_same_rows(rerun_df, run_sql(single_close_sql, tangle_folder))
    assert_same_rows(close(None, closing_date="2024-04-01"), rerun_df.toArrow())
    archived = run_sql(
        "FROM running_account WHERE transaction_date < '2024-04-01'", tangle_folder
    )
    assert_same_rows(LedgerArchive(spark, tmp_path / "archive").read(), archived)


def test_year_close_is_not_published_on_balance_mismatch(
    spark, tangle_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "rotaledger.plans.upkeep.year_close.clamp_zero", lambda amount: amount
    )
    with pytest.raises(RuntimeError, match="would change the balance"):
        ledger_year_close(spark, tangle_folder, folder=tmp_path)
    assert StoredTable(spark, tmp_path / "ledger").live_versions() == []
    assert not (tmp_path / "archive").exists()


def test_report_batch_writes_only_missing_or_stale_reports(
    spark, tangle_folder, tmp_path
):
    def write_reports(**parameters) -> set[str]:
        run = report_batch_run(
            spark, tangle_folder, folder=tmp_path, now=REPORT_DATE, **parameters
        )
        reports = index_by_key(run, "report")
        assert len(reports) == 4
        return {name for name, row in reports.items() if row["status"] == "written"}

    with stopping_at("area_collection_report/v"):
        write_reports()
    assert write_reports() == {"area_collection_report"}
    for report in tmp_path.glob("2024-04-01_2024-06-30/*"):
        assert_same_rows(
            StoredTable(spark, report).read(),
            run_sql(render_sql(report.name), tangle_folder),
        )
    assert write_reports(gross=True) == {"area_collection_report"}


@pytest.mark.parametrize(
    "parameters",
    [
        {"date_from": "2024-07-01"},
        {"now": "2024-01-01"},
        {"fee_mode": "yes"},
        {"regular_rate": -1},
    ],
)
def test_report_batch_validates_parameters_first(
    spark, tangle_folder, tmp_path, parameters
):
    with pytest.raises(ValueError):
        report_batch_run(spark, tangle_folder, folder=tmp_path, **parameters)
    assert not get_file_mtimes(tmp_path)
