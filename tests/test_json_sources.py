"""Test that malformed or incomplete JSON tables fail the job instead of being read as nulls.

All records are synthetic, and the malformed ones are intentional.
"""

import json
from pathlib import Path

import pytest

from rotaledger import cli, streaming
from rotaledger.crosscheck import render_sql
from rotaledger.sources.tables import FolderSource, MissingColumnsError, Tables
from tests.books import Books
from tests.compare import assert_same_rows, run_sql
from tests.stops import get_file_mtimes


def line(table_name: str, without: str | None = None, **values) -> str:
    [row] = Books().add(table_name, **values).rows[table_name]
    return json.dumps(
        {key: value for key, value in row.items() if key != without}, default=float
    )


def entry(without: str | None = None) -> str:
    return line("running_account", without, member_id=1, group_id=1, credit=10, debit=4)


def deliver(source: FolderSource, table_name: str, filename: str, *lines: str) -> None:
    table_dir = Path(source.path(table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    (table_dir / filename).write_text("\n".join(lines))


@pytest.fixture
def explicit(tmp_path) -> FolderSource:
    return FolderSource(
        str(tmp_path / "in 100%"), file_format="json", explicit_nulls=True
    )


@pytest.mark.parametrize("damaged", [entry()[:-20], entry().replace("4.0", '"four"')])
def test_malformed_record_raises_unless_validation_is_disabled(
    spark, tmp_path, damaged
):
    source = FolderSource(str(tmp_path), file_format="json")
    deliver(source, "running_account", "a.json", entry(), damaged)
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        Tables(spark, source).entries.collect()
    permissive_source = FolderSource(str(tmp_path), file_format="json", checked=False)
    assert len(Tables(spark, permissive_source).entries.collect()) == 2


def test_record_with_missing_field_is_rejected_only_with_explicit_nulls(
    spark, explicit
):
    deliver(explicit, "running_account", "a.json", entry(), "", entry())
    assert Tables(spark, explicit).entries.count() == 2
    invalid_line = entry("credit").replace('"debit"', '"Debit"')
    deliver(explicit, "running_account", "b [late].json", entry(), invalid_line)
    with pytest.raises(
        MissingColumnsError, match=r"b \[late].json of table .*: credit, debit$"
    ):
        Tables(spark, explicit).as_stored("running_account")
    assert (
        Tables(spark, FolderSource(explicit.root, file_format="json")).entries.count()
        == 4
    )


def test_nested_fields_are_validated_for_non_null_array_elements(spark, explicit):
    valid_lines = [
        line("auctions", bids=bids) for bids in (None, [], [None], [None, {"tktno": 1}])
    ]
    deliver(explicit, "auctions", "a.json", *valid_lines)
    assert Tables(spark, explicit).auctions.count() == 4
    deliver(
        explicit, "auctions", "b.json", valid_lines[-1].replace('"tktno"', '"ticket"')
    )
    with pytest.raises(
        MissingColumnsError, match="b.json of table auctions lacks .*: bids.tktno$"
    ):
        Tables(spark, explicit).as_stored("auctions")


def test_partitioned_json_stream_matches_batch_result(
    spark, settings, tangle_folder, explicit
):
    settings({"spark.sql.shuffle.partitions": "2"})
    entries_df = Tables(spark, tangle_folder).as_stored("running_account")
    writer = entries_df.write.partitionBy("is_active").option("ignoreNullFields", False)
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(
        explicit.path("running_account")
    )
    expected = run_sql(render_sql("stream_member_balances"), tangle_folder)
    assert_same_rows(streaming.stream_member_balances(spark, explicit), expected)


def test_invalid_new_file_fails_stream_until_fixed(spark, settings, explicit, tmp_path):
    settings({"spark.sql.shuffle.partitions": "1"})

    def ingest_file(filename: str, *lines: str):
        deliver(explicit, "running_account", filename, *lines)
        return streaming.stream_member_balances(
            spark, explicit, folder=tmp_path / "out"
        )

    ingest_file("a.json", entry())
    mtimes_before = get_file_mtimes(tmp_path / "out/table")
    with pytest.raises(MissingColumnsError, match="b.json .* lacks the columns: debit"):
        ingest_file("b.json", entry(), entry(without="debit"))
    with pytest.raises(Exception, match="FAILED_READ_FILE.*b.json"):
        ingest_file("b.json", entry(), entry()[:-20])
    assert get_file_mtimes(tmp_path / "out/table") == mtimes_before
    [balance] = ingest_file("b.json", entry(), entry()).collect()
    assert (balance.entry_count, balance.allocated_balance) == (3, 18)


def test_cli_explicit_nulls_flag_enables_column_validation(
    spark, explicit, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    deliver(explicit, "running_account", "a.json", entry(without="debit"))
    source_args = [
        "--tables",
        explicit.root,
        "--tables-format",
        "json",
        "--explicit-nulls",
    ]
    with pytest.raises(MissingColumnsError, match="lacks the columns: debit"):
        cli.main(["run", "member_daily_balance", *source_args])
