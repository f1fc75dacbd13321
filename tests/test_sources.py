"""Tests for reading tables from each source type and for fault-tolerant table writes."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, raise_error, to_json, year

from rotaledger.plans.arrears import arrears_aging
from rotaledger.sources.folders import materialize, materialized, create_scratch_folder
from rotaledger.sources.schemas import create_summary_df
from rotaledger.sources.stored import KeyedTable, MonthlyTable, StoredTable
from rotaledger.sources.tables import (
    CatalogSource,
    FolderSource,
    DataFrameSource,
    Tables,
)
from tests.books import Books
from tests.compare import assert_same_rows, to_tuples
from tests.stops import stopping_at

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_summary_df(spark, rows, "key int, value int")


def content(table) -> list[tuple]:
    return sorted(to_tuples(table.read().toArrow()), key=str)


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_folder_source_reads_prefixed_tables_in_other_formats(
    spark, tangle_folder, tmp_path, file_format
):
    source = FolderSource(str(tmp_path), "fund_", file_format)
    Tables(spark, tangle_folder).as_stored("holders").write.format(file_format).save(
        source.path("holders")
    )
    columns = [
        "holder_id",
        "member_id",
        "tkt_suffix",
        "tkt_percentage",
        to_json("late_fees"),
    ]
    expected = Tables(spark, tangle_folder).holders.select(*columns).toArrow()
    assert_same_rows(Tables(spark, source).holders.select(*columns), expected)


def test_catalog_tables_and_dataframes_are_cast_to_declared_schema(
    spark, tangle_folder
):
    nonconforming_df = (
        Tables(spark, tangle_folder)
        .as_stored("estimates")
        .withColumn("INSTNO", expr("bigint(instno)"))
    )
    nonconforming_df.withColumn("remark", lit("ignored")).createOrReplaceGlobalTempView(
        "fund_estimates"
    )
    expected = Tables(spark, tangle_folder).estimates.toArrow()
    for source in (
        CatalogSource("global_temp", "fund_"),
        DataFrameSource({"estimates": nonconforming_df}),
    ):
        assert_same_rows(Tables(spark, source).estimates, expected)


def test_table_can_be_partitioned_by_undeclared_column(spark, tangle_folder, tmp_path):
    estimates = Tables(spark, tangle_folder).as_stored("estimates")
    writer = estimates.withColumn("year", year("auctiondate")).write.partitionBy("year")
    writer.parquet(str(tmp_path / "estimates.parquet"))
    assert_same_rows(
        Tables(spark, tmp_path).as_stored("estimates"), estimates.toArrow()
    )


def test_job_with_path_source_rejects_table_with_missing_column(spark, store):
    folder = store(Books())
    arrears_aging(spark, folder)
    path = f"{folder}/receipts.parquet"
    pq.write_table(pq.read_table(path).drop_columns("installto"), path)
    with pytest.raises(ValueError, match="receipts lacks the columns: installto"):
        arrears_aging(spark, folder)


def test_folder_source_can_validate_schema_of_every_file(
    spark, tangle_folder, tmp_path
):
    estimates = pq.read_table(f"{tangle_folder}/estimates.parquet")
    folder = tmp_path / "estimates.parquet"
    folder.mkdir()
    pq.write_table(estimates, folder / "a.parquet")
    pq.write_table(estimates.drop_columns("instno"), folder / "b [late].parquet")
    with pytest.raises(
        ValueError, match="late..parquet of table estimates lacks .*: instno"
    ):
        Tables(spark, FolderSource(str(tmp_path), every_file=True)).as_stored(
            "estimates"
        )


def test_materialize_writes_to_shared_checkpoint_dir(spark, pairs):
    files = materialize(pairs((1, 1))).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session, "step")


def test_materialized_cleans_up_on_exit(spark, pairs):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with materialized(pairs((1, 1))) as df:
        assert df.count() == 1
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_group_ids_are_broadcast_only_within_threshold(
    spark, tangle_folder, monkeypatch
):
    tables = Tables(spark, tangle_folder)
    selected_holders = tables.holders.filter("groupid IN (1, 2)")
    expected = tables.receipts.filter("groupid IN (1, 2)").count()
    assert tables.enough_for(selected_holders).receipts.count() == expected
    monkeypatch.setattr("rotaledger.sources.tables.MAX_BROADCAST_IDS", 1)
    assert tables.enough_for(selected_holders) is tables


def test_failed_write_preserves_previous_version_and_unrelated_files(
    spark, pairs, tmp_path
):
    (tmp_path / "other.dat").write_text("not ours")
    table = StoredTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(pairs((1, 1)))
    with pytest.raises(Exception, match="power cut"):
        table.write(
            pairs((2, 2)).withColumn("value", raise_error("power cut").cast("int"))
        )
    assert content(table) == [(1, 1)]
    table.write(pairs((3, 3)))
    assert content(StoredTable(spark, tmp_path)) == [(3, 3)]
    assert [Path(path).name for path in table.superseded()] == ["v000001"]
    assert (tmp_path / "other.dat").exists()


def test_upsert_replaces_all_rows_for_matching_keys_and_is_idempotent(
    spark, pairs, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["key"], buckets=1)
    table.upsert(pairs((1, 1), (1, 2), (2, 1), (None, 1)), "first")
    table.upsert(pairs((1, 3), (None, 2), (None, 3)), "second")
    table.upsert(pairs((1, 4)), "third")
    assert content(table) == [(1, 4), (2, 1), (None, 2), (None, 3)]
    assert [Path(path).name for path in table.superseded()] == ["v000002", "v000001"]

    table.upsert(pairs((3, 1), (None, 4)), "fourth")
    assert not table.upsert(pairs((1, 9)), "second")
    assert content(table) == [(1, 4), (2, 1), (3, 1), (None, 4)]
    assert table.applied_batches() == ["first", "second", "third", "fourth"]
    assert len(table.superseded()) == 3


def test_consecutive_batch_ids_are_stored_as_range_and_skipped_id_still_applies(
    spark, pairs, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["key"])
    empty_df = pairs((1, 1)).filter("false")
    batch_ids = [0, 1, 2, 4, "repair", 3]
    assert all(table.upsert(empty_df, batch_id) for batch_id in batch_ids)
    assert not any(table.upsert(pairs((1, 1)), batch_id) for batch_id in batch_ids)
    assert table.applied_batches() == batch_ids
    assert table.live_versions()[0].note["batches"] == [[0, 2], 4, "repair", 3]


def test_upsert_rewrites_only_affected_partition_and_keeps_initial_granularity(
    spark, tmp_path
):
    def make_df(*rows):
        return create_summary_df(spark, rows, "day date, value int")

    january_end = date(2024, 1, 31)
    leap_day = date(2024, 2, 29)
    table = KeyedTable(spark, tmp_path, ["day"], buckets=1, dated="day", period="month")
    table.upsert(make_df((january_end, 1), (FEBRUARY, 1), (leap_day, 1), (None, 1)))
    KeyedTable(spark, tmp_path, ["day"], buckets=1, dated="day").upsert(
        make_df((leap_day, 2))
    )
    assert dict(content(table)) == {january_end: 1, FEBRUARY: 1, leap_day: 2, None: 1}
    assert sorted(file.split("/")[-3:-1] for file in table.read().inputFiles()) == [
        ["v000001", "key_bucket=2024-01-01_0"],
        ["v000001", "key_bucket=undated_0"],
        ["v000002", "key_bucket=2024-02-01_0"],
    ]
    with pytest.raises(ValueError, match="not fortnight"):
        KeyedTable(spark, tmp_path, ["day"], dated="day", period="fortnight")


def test_single_key_batch_reads_and_rewrites_only_its_bucket(spark, pairs, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], buckets=4)
    table.upsert(spark.range(20_000).selectExpr("int(id) AS key", "1 AS value"))
    [file] = KeyedTable(spark, tmp_path, ["key"]).matching(pairs((7, 0))).inputFiles()

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").cast("int").alias("value"))

    for _ in range(3):
        table.merge(pairs((7, 10)), sum_by_key)
    assert {path.name for path in tmp_path.glob("v00000[2-9]/*/")} == {
        Path(file).parent.name
    }
    assert [version.name for version in table.live_versions()] == ["v000004", "v000001"]
    assert dict(content(table)) == {**dict.fromkeys(range(20_000), 1), 7: 31}


def test_increasing_bucket_count_rebuckets_table_once_even_after_failure(
    spark, pairs, tmp_path
):
    two_bucket_table, five_bucket_table = (
        KeyedTable(spark, tmp_path, ["key"], buckets=count) for count in (2, 5)
    )
    two_bucket_table.upsert(
        spark.range(500).selectExpr("int(id) AS key", "1 AS value"), "load"
    )
    with stopping_at("v000002"):
        five_bucket_table.upsert(pairs((7, 2)), "raise")
    assert dict(content(five_bucket_table)) == dict.fromkeys(range(500), 1)

    assert five_bucket_table.upsert(
        pairs((7, 2)), "raise"
    ) and not five_bucket_table.upsert(pairs((7, 9)), "load")
    assert [version.name for version in five_bucket_table.live_versions()] == [
        "v000003"
    ]
    two_bucket_table.upsert(pairs((8, 3)))
    assert [len(list(tmp_path.glob(f"v00000{number}/*/"))) for number in (1, 3, 4)] == [
        2,
        5,
        1,
    ]
    expected = {**dict.fromkeys(range(500), 1), 7: 2, 8: 3}
    assert sorted(content(two_bucket_table)) == list(expected.items())


def test_keyed_table_files_contain_only_current_rows(spark, pairs, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], buckets=2)
    table.upsert(pairs((1, 1), (2, 1), (3, 1)))
    table.upsert(pairs((1, 2)))
    table.upsert(pairs((1, 3)).filter("false"))
    stored_df = spark.read.parquet(*table.read().inputFiles())
    assert sorted(map(tuple, stored_df.collect())) == [(1, 2), (2, 1), (3, 1)]


def test_replacing_month_with_empty_dataframe_clears_it(spark, tmp_path):
    df = create_summary_df(
        spark, [(JANUARY, 1), (FEBRUARY, 2)], "month date, value int"
    )
    table = MonthlyTable(spark, tmp_path, "month")
    table.replace_months(df, [JANUARY, FEBRUARY])
    table.replace_months(df.filter("false"), [FEBRUARY])
    assert content(table) == [(JANUARY, 1)]
    assert table.months().keys() == {JANUARY, FEBRUARY}
