"""Test that streams match batch results across micro-batches, restarts and mid-batch failures."""

import random
import threading
import time
from collections import Counter
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rotaledger import streaming
from rotaledger.crosscheck import render_sql
from rotaledger.sources.stored import KeyedTable
from rotaledger.sources.tables import FolderSource, MissingColumnsError, Tables
from rotaledger.streaming.running import DEFAULT_SALT_BUCKETS, TriggerConfig
from tests.books import Books, write_rows
from tests.compare import assert_same_rows, run_sql, to_tuples
from tests.stops import get_file_mtimes, stopping_at

SINGLE_FILE_TRIGGER = TriggerConfig(files_per_batch=1)
PARTS = 3

STREAMED_TABLE_BY_JOB = {
    "stream_area_daily_collections": "receipts",
    "stream_denied_save_bursts": "shop_requests",
    "stream_installment_coverage": "receipts",
    "stream_member_balances": "running_account",
    "stream_receipt_double_entries": "receipts",
    "stream_route_traffic": "shop_requests",
}


class IncrementalSource:
    """A file source that delivers streamed tables in random splits and writes the others in full."""

    def __init__(self, books: Books, folder: Path, *streamed_tables: str) -> None:
        self.folder = folder
        self._rows = {}
        for name, rows in books.rows.items():
            if name in streamed_tables:
                (folder / f"{name}.parquet").mkdir(parents=True)
                self._rows[name] = random.Random(5).sample(rows, len(rows))
            else:
                write_rows(name, rows, folder / f"{name}.parquet")

    def deliver(self, name: str, part: int, without: str | None = None) -> None:
        path = self.folder / f"{name}.parquet/{part}.parquet"
        write_rows(name, self._rows[name][part::PARTS], path)
        if without:
            pq.write_table(pq.read_table(path).drop_columns(without), path)


@pytest.mark.parametrize("name", STREAMED_TABLE_BY_JOB)
def test_batch_replayed_after_failure_is_applied_exactly_once(
    spark, settings, tangle, tmp_path, name
):
    settings({"spark.sql.shuffle.partitions": "2"})
    table = STREAMED_TABLE_BY_JOB[name]
    source = IncrementalSource(tangle, tmp_path / "in", table)

    def run_stream():
        return getattr(streaming, name)(
            spark,
            source.folder,
            folder=tmp_path / "out",
            pace=SINGLE_FILE_TRIGGER,
            buckets=3,
        )

    source.deliver(table, 0)
    source.deliver(table, 1)
    with stopping_at("v000002", after_commit=True):
        run_stream()
    source.deliver(table, 2)
    assert_same_rows(run_stream(), run_sql(render_sql(name), source.folder))
    assert (
        KeyedTable(spark, tmp_path / "out/table", []).live_versions()[0].note["buckets"]
        == 3
    )


def test_batch_interrupted_before_commit_is_not_lost(spark, settings, tangle, tmp_path):
    settings({"spark.sql.shuffle.partitions": "2"})
    source = IncrementalSource(tangle, tmp_path / "in", "shop_requests")

    def run_stream():
        return streaming.stream_route_traffic(
            spark, source.folder, folder=tmp_path / "out"
        )

    assert run_stream().isEmpty()
    source.deliver("shop_requests", 0)
    with stopping_at("v000001"):
        run_stream()
    assert_same_rows(
        run_stream(), run_sql(render_sql("stream_route_traffic"), source.folder)
    )


@pytest.mark.parametrize(
    "name, table",
    [*STREAMED_TABLE_BY_JOB.items(), ("stream_prize_payout_match", "payouts")],
)
def test_stream_rejects_file_with_missing_column(
    spark, settings, tangle, tmp_path, name, table
):
    settings({"spark.sql.shuffle.partitions": "1"})
    source = IncrementalSource(tangle, tmp_path / "in", table)
    column = list(tangle.rows[table][0])[-1]
    source.deliver(table, 0, without=column)
    with pytest.raises(
        MissingColumnsError, match=f"0.parquet of table {table} lacks .*: {column}"
    ):
        getattr(streaming, name)(spark, source.folder, folder=tmp_path / "out")
    assert not (tmp_path / "out/table").exists()


def test_stream_fails_on_later_invalid_file_and_resumes_once_fixed(
    spark, settings, tangle, tmp_path
):
    settings({"spark.sql.shuffle.partitions": "2"})
    source = IncrementalSource(tangle, tmp_path / "in 100%", "running_account")

    def run_stream():
        return streaming.stream_member_balances(
            spark, source.folder, folder=tmp_path / "out"
        )

    source.deliver("running_account", 0)
    run_stream()
    mtimes_before = get_file_mtimes(tmp_path / "out/table")
    source.deliver("running_account", 1)
    source.deliver("running_account", 2, without="debit")
    with pytest.raises(
        MissingColumnsError, match="2.parquet .* lacks the columns: debit"
    ):
        run_stream()
    assert get_file_mtimes(tmp_path / "out/table") == mtimes_before

    source.deliver("running_account", 2)
    assert_same_rows(
        run_stream(), run_sql(render_sql("stream_member_balances"), source.folder)
    )
    assert len(list(tmp_path.glob("out/progress/sources/*"))) == 1


def test_stream_validates_nested_array_fields_unless_disabled(
    spark, settings, tangle, tmp_path
):
    settings({"spark.sql.shuffle.partitions": "1"})
    source = tangle.write(tmp_path)
    bids_expr = "list_transform(bids, lambda bid: {'tktno': bid.tktno}) AS bids"
    auctions = run_sql(f"SELECT * REPLACE ({bids_expr}) FROM auctions", source)
    pq.write_table(auctions, tmp_path / "auctions.parquet")
    with pytest.raises(
        MissingColumnsError, match="lacks the columns: bids.tkt_suffix, bids.installno"
    ):
        streaming.stream_prize_payout_match(spark, source)
    assert streaming.stream_prize_payout_match(
        spark, FolderSource(source, checked=False)
    ).isEmpty()


def test_stream_reads_table_partitioned_by_declared_column(
    spark, tangle_folder, tmp_path
):
    source = FolderSource(str(tmp_path), file_format="orc")
    entries = Tables(spark, tangle_folder).as_stored("running_account")
    entries.write.partitionBy("is_active").orc(source.path("running_account"))
    expected = run_sql(render_sql("stream_member_balances"), tangle_folder)
    assert_same_rows(streaming.stream_member_balances(spark, source), expected)


def test_single_day_batch_does_not_rewrite_other_partitions(spark, settings, tmp_path):
    settings({"spark.sql.shuffle.partitions": "2"})

    def ingest_batch(batch_id: int, days: list[int]):
        books = Books()
        for index, day in enumerate(sorted(days * 100)):
            request = {"requested_at": f"2024-06-0{day}", "route": f"r{index % 100}"}
            books.add("shop_requests", request_id=1000 * batch_id + index, **request)
        path = tmp_path / f"shop_requests.parquet/{batch_id}.parquet"
        write_rows("shop_requests", books.rows["shop_requests"], path)
        return streaming.stream_route_traffic(
            spark, tmp_path, folder=tmp_path / "out", buckets=2
        )

    ingest_batch(0, [1, 2, 3])
    traffic = ingest_batch(1, [2])
    assert sorted(file.split("/")[-3:-1] for file in traffic.inputFiles()) == [
        [version, f"key_bucket=2024-06-0{day}_{bucket}"]
        for version, day in [("v000001", 1), ("v000001", 3), ("v000002", 2)]
        for bucket in range(2)
    ]
    assert dict(traffic.groupBy("request_count").count().collect()) == {1: 200, 2: 100}


def test_stream_rejects_existing_table_without_checkpoint(
    spark, tangle_folder, tmp_path
):
    KeyedTable(spark, tmp_path / "table", ["id"]).upsert(spark.range(1), batch=0)
    with pytest.raises(RuntimeError, match="cannot resume"):
        streaming.stream_member_balances(spark, tangle_folder, folder=tmp_path)


def test_wins_and_payouts_match_regardless_of_arrival_order(
    spark, settings, tangle, tmp_path
):
    settings({"spark.sql.shuffle.partitions": "2"})
    source = IncrementalSource(tangle, tmp_path / "in", "auctions", "payouts")
    for part in range(PARTS):
        source.deliver("auctions", part)
        source.deliver("payouts", part)
        matches = streaming.stream_prize_payout_match(
            spark, source.folder, folder=tmp_path / "out", lanes=3
        )
    assert_same_rows(
        matches, run_sql(render_sql("stream_prize_payout_match"), source.folder)
    )


def test_join_state_holds_win_per_salt_bucket_and_payout_in_two_time_buckets(
    spark, store, settings, tmp_path
):
    settings({"spark.sql.shuffle.partitions": "2"})
    books = Books().add(
        "auctions",
        groupid=1,
        auctiondate="2024-01-05",
        bids=[{"tktno": 1, "is_prizedmember": 1}],
    )
    books.add("payouts", groupid=1, tktno=1, payout_date="2024-01-09")
    assert (
        streaming.stream_prize_payout_match(
            spark, store(books), folder=tmp_path
        ).count()
        == 1
    )

    def count_state_rows(side: str) -> int:
        return spark.read.load(
            f"{tmp_path}/progress", "statestore", joinSide=side
        ).count()

    assert (count_state_rows("left"), count_state_rows("right")) == (
        DEFAULT_SALT_BUCKETS,
        2,
    )


@pytest.mark.parametrize("days", [0, 2, 45])
def test_join_matches_duplicates_but_not_nulls_across_time_bucket_boundaries(
    spark, store, settings, days
):
    settings({"spark.sql.shuffle.partitions": "2"})
    books = Books()
    window = timedelta(days)
    epsilon = timedelta(microseconds=1)
    bids = [{"tktno": tktno, "is_prizedmember": 1} for tktno in (1, 1, None)]
    win_times = [datetime(1969, 12, 10, 18) + timedelta(day) for day in range(50)]
    payout_times = [
        won_at + delay
        for won_at in win_times
        for delay in (-epsilon, timedelta(0), window, window + epsilon)
    ]
    for group_id in (1, 1, None):
        for auction_id, won_at in enumerate([*win_times, None]):
            books.add(
                "auctions",
                id=auction_id,
                groupid=group_id,
                auctiondate=won_at,
                bids=bids,
            )
        for tktno, paid_at in product([1, None], [*payout_times, None]):
            books.add("payouts", groupid=group_id, tktno=tktno, payout_date=paid_at)

    matches = streaming.stream_prize_payout_match(spark, store(books), within_days=days)
    expected = [
        (auction_id, 1, "A", paid_at, None, (paid_at - won_at).days)
        for (auction_id, won_at), paid_at in product(enumerate(win_times), payout_times)
        if won_at <= paid_at <= won_at + window
    ]
    assert Counter(to_tuples(matches.toArrow())) == Counter(expected * 2 * 2)


def test_duplicate_payouts_are_distributed_across_tasks_with_rocksdb_state(
    spark, store, settings, tmp_path
):
    # No two staged files share an input split, so each output file corresponds to one join task.
    settings({"spark.sql.files.maxPartitionBytes": "4MB"})
    books = Books().add(
        "auctions",
        groupid=1,
        auctiondate="2024-01-05",
        bids=[{"tktno": 1, "is_prizedmember": 1}],
    )
    for _ in range(800):
        books.add(
            "payouts", groupid=1, tktno=1, payout_date="2024-01-09", debit_value=5
        )
    provider_conf_key = "spark.sql.streaming.stateStore.providerClass"
    assert spark.conf.get(provider_conf_key, None) is None
    matches = streaming.stream_prize_payout_match(spark, store(books), folder=tmp_path)

    rows_per_task = [
        count for _, count in matches.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == 800 and max(rows_per_task) < 400
    assert "RocksDBStateStoreProvider" in (tmp_path / "progress/offsets/0").read_text()
    assert spark.conf.get(provider_conf_key, None) is None


def test_job_with_trigger_interval_runs_until_query_is_stopped(
    spark, tangle_folder, tmp_path
):
    job_thread = threading.Thread(
        target=streaming.stream_member_balances,
        args=(spark, tangle_folder),
        kwargs={"folder": tmp_path, "pace": TriggerConfig(interval="200 milliseconds")},
    )
    table = KeyedTable(spark, tmp_path / "table", ["member_id"])
    job_thread.start()
    deadline = time.monotonic() + 120
    while time.monotonic() < deadline and not any(
        q.lastProgress for q in spark.streams.active
    ):
        time.sleep(0.2)
    was_running = job_thread.is_alive()
    for query in spark.streams.active:
        query.stop()
    job_thread.join(60)
    assert was_running and not job_thread.is_alive()
    assert_same_rows(
        table.read(), run_sql(render_sql("stream_member_balances"), tangle_folder)
    )
