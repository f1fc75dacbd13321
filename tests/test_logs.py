"""Test that logs are append-only and deduplicate replayed rows."""

import shutil
from datetime import date
from unittest.mock import patch

import pytest

from rotaledger.sources.logs import BatchLog, DailyLog
from rotaledger.sources.schemas import create_summary_df
from tests.compare import to_tuples
from tests.stops import get_file_mtimes, stopping_at

MONDAY = date(2024, 6, 3)
TUESDAY = date(2024, 6, 4)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "the log"


@pytest.fixture
def log(spark, folder):
    return DailyLog(spark, folder, ["key"])


@pytest.fixture
def append(spark, log):
    return lambda *rows: log.append(
        create_summary_df(spark, rows, "key int, value int, at date"), "at"
    )


def content(df) -> list[tuple]:
    return sorted(to_tuples(df.toArrow()), key=str)


def test_append_keeps_first_record_per_key(log, append, folder):
    assert append((1, 2, MONDAY), (1, 1, MONDAY), (None, 1, MONDAY), (2, 1, None)) == 3
    mtimes_before = get_file_mtimes(folder)
    assert append((1, 9, MONDAY), (None, 9, MONDAY), (2, 9, None)) == append() == 0
    assert get_file_mtimes(folder) == mtimes_before

    assert append((1, 9, MONDAY), (3, 1, MONDAY), (4, 1, TUESDAY)) == 2
    assert mtimes_before.items() < get_file_mtimes(folder).items()
    assert content(log.read()) == [(1, 1), (2, 1), (3, 1), (4, 1), (None, 1)]
    assert content(log.on_days([TUESDAY, None])) == [(2, 1), (4, 1)]
    assert log.superseded() == []


def test_append_does_not_read_other_day_partitions(log, append, folder):
    append((1, 1, MONDAY), (2, 1, TUESDAY))
    for file in folder.glob(f"*/day={MONDAY}/*.parquet"):
        file.write_text("damaged on purpose, so that any read fails")
    assert append((2, 1, TUESDAY), (3, 1, TUESDAY)) == 1
    assert content(log.on_days([TUESDAY])) == [(2, 1), (3, 1)]


def test_files_from_interrupted_append_are_ignored(log, append):
    assert append() == 0 and log.read().isEmpty()
    with stopping_at("v000002"):
        append((1, 1, MONDAY))
    assert log.read().isEmpty()
    assert append((1, 2, MONDAY)) == 1
    assert content(log.read()) == [(1, 2)]


def test_opening_log_makes_no_extra_py4j_calls_per_version(spark, log, append, folder):
    def count_py4j_calls() -> int:
        client = spark.sparkContext._gateway._gateway_client
        with patch.object(
            client, "send_command", wraps=client.send_command
        ) as send_spy:
            log.on_days([MONDAY])
        return sum(call.args[0].startswith("c\n") for call in send_spy.call_args_list)

    append((1, 1, MONDAY))
    baseline_calls = count_py4j_calls()
    for version in range(2, 31):
        shutil.copytree(folder / "v000001", folder / f"v{version:06d}")
    # The only per-version cost is one Py4J call to pass each input path to Spark.
    assert 0 < count_py4j_calls() <= baseline_calls + 30
    assert log.read().count() == 30


def test_append_is_idempotent_per_batch_id(spark, folder):
    log = BatchLog(spark, folder)
    assert log.append(spark.range(2), 0)
    with stopping_at("v000002"):
        log.append(spark.range(1), 1)
    assert [log.append(spark.range(1), batch_id) for batch_id in (1, 1, 0)] == [
        True,
        False,
        False,
    ]
    assert content(log.read()) == [(0,), (0,), (1,)]
