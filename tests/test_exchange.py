"""Tests for the output and input validation of loads, extracts, SQL templates and exports."""

import json
import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit, sequence

from rotaledger.crosscheck import render_sql
from rotaledger.plans.exchange import (
    ledger_load_validate,
    member_statement_json_export,
)
from rotaledger.plans.exchange.load import MONEY_TABLES
from rotaledger.plans.exchange.templates import COLLECTOR_TOTALS, run_template
from rotaledger.sources.jdbc import JdbcSource
from rotaledger.sources.stored import StoredTable
from rotaledger.sources.tables import DataFrameSource, Tables
from tests.books import Books
from tests.compare import assert_same_rows, run_sql
from tests.stops import get_file_mtimes, stopping_at


def test_retried_load_writes_each_row_once_as_loaded_or_quarantined(
    spark, tangle, tangle_folder, tmp_path
):
    with stopping_at("payouts/v"):
        ledger_load_validate(spark, tangle_folder, folder=tmp_path)
    ledger_load_validate(spark, tangle_folder, folder=tmp_path)
    for table_name in MONEY_TABLES:
        [version] = StoredTable(spark, tmp_path / table_name).live_versions()
        loaded = pq.read_table(f"{version.path}/destination=loaded")
        quarantined = pq.read_table(f"{version.path}/destination=quarantine")
        assert loaded.num_rows + quarantined.num_rows == len(tangle.rows[table_name])
        assert {"groupid", "tktno", "tkt_suffix"} <= set(loaded.column_names)
        assert 0 in loaded["is_active"].to_pylist()
        assert "loaded" not in quarantined["outcome"].to_pylist()


def test_missing_column_fails_load_before_any_write(spark, store, tangle, tmp_path):
    source = store(tangle)
    entries_path = f"{source}/running_account.parquet"
    pq.write_table(pq.read_table(entries_path).drop_columns("debit"), entries_path)
    with pytest.raises(ValueError, match="running_account lacks the columns: debit"):
        ledger_load_validate(spark, source, folder=tmp_path)
    assert not get_file_mtimes(tmp_path)


def test_jdbc_source_rejects_invalid_settings():
    with pytest.raises(ValueError, match="url"):
        JdbcSource.from_settings({})
    with pytest.raises(ValueError, match="prefix"):
        JdbcSource("jdbc:derby:memory:unused", prefix="x; DROP TABLE ")


def test_bound_parameters_prevent_sql_injection(spark, tangle, tangle_folder):
    member_names = [member["member_name"] for member in tangle.rows["members"]]
    # The injection payloads are synthetic test data.
    for payload in [
        "x' OR '1'='1",
        "\\' OR 1=1 --",
        "{members} :other ${x}",
        '"Ö"\\\n😀',
    ]:
        result_df = run_template(
            spark,
            tangle_folder,
            "SELECT 1 FROM {members} WHERE member_name = ?",
            [payload],
        )
        assert result_df.count() == member_names.count(payload)


def test_long_list_binds_as_single_parameter(spark, tangle, tangle_folder):
    query = "SELECT * FROM {members} WHERE array_contains(:ids, member_id)"
    result_df = run_template(spark, tangle_folder, query, {"ids": range(3, 1500)})
    assert result_df.count() == len(tangle.rows["members"]) - 2


def test_missing_template_parameter_raises(spark, tangle_folder):
    with pytest.raises(ValueError, match="lacks a value"):
        run_template(
            spark, tangle_folder, COLLECTOR_TOTALS, {"first_day": date(2024, 1, 1)}
        )


def read_exported_documents(spark, export_dir) -> list[dict]:
    [version] = StoredTable(spark, export_dir).live_versions()
    part_files = Path(version.path).glob("*.json")
    return [
        json.loads(line)
        for file in part_files
        for line in file.read_bytes().splitlines()
    ]


def test_export_has_one_line_per_member_after_rerun(spark, tangle_folder, tmp_path):
    expected = run_sql(render_sql("member_statement_json_export"), tangle_folder)
    member_statement_json_export(spark, tangle_folder, folder=tmp_path)
    assert_same_rows(
        member_statement_json_export(spark, tangle_folder, folder=tmp_path), expected
    )
    member_ids = [
        document["member_id"] for document in read_exported_documents(spark, tmp_path)
    ]
    assert sorted(member_ids) == sorted(set(expected["member_id"].to_pylist()))


def test_export_writes_one_line_for_member_with_many_tickets(spark, store, tmp_path):
    books = (
        Books().add("members", member_name="House").add("holders", memberid=1, tktno=1)
    )
    read_table = Tables(spark, store(books)).as_stored
    holders_df = read_table("holders").withColumn(
        "id", explode(sequence(lit(120_000), lit(1)))
    )
    source_dfs = {
        "holders": holders_df,
        "members": read_table("members"),
        "receipts": read_table("receipts"),
    }
    member_statement_json_export(spark, DataFrameSource(source_dfs), folder=tmp_path)
    [document] = read_exported_documents(spark, tmp_path)
    assert list(document) == ["member_id", "member_name", "tickets"]
    assert [ticket["holder_id"] for ticket in document["tickets"]] == list(
        range(1, 120_001)
    )
