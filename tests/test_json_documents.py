"""Test that streamed and aggregated JSON lines are byte-identical. All names are synthetic."""

import json

import pytest
from pyspark.sql.functions import lit

from rotaledger.crosscheck import render_sql
from rotaledger.plans.exchange import member_statement_json_export
from rotaledger.sources.documents import JsonDocuments
from rotaledger.sources.schemas import create_summary_df
from rotaledger.sources.stored import StoredTable
from tests.compare import assert_same_rows, run_sql
from tests.stops import stopping_at

# Mimics the delimiters used to concatenate and split streamed lines.
JSON_INJECTION_TEXT = '}]}\n{"n":1,"items":[{"n":'


def read_sorted_lines(folder, pattern: str = "*.json") -> list[bytes]:
    return sorted(
        line for file in folder.glob(pattern) for line in file.read_bytes().splitlines()
    )


def test_streamed_and_aggregated_statements_are_byte_identical(
    spark, tangle_folder, tmp_path
):
    expected = run_sql(render_sql("member_statement_json_export"), tangle_folder)
    member_statement_json_export(spark, tangle_folder, folder=tmp_path)
    streamed_df = member_statement_json_export(
        spark, tangle_folder, folder=tmp_path, row_tickets=1
    )
    assert_same_rows(streamed_df, expected)

    assert not read_sorted_lines(tmp_path / "v000001", "line-*")
    assert read_sorted_lines(tmp_path / "v000002") == read_sorted_lines(
        tmp_path / "v000001"
    )
    aggregated_documents = map(
        json.loads, read_sorted_lines(tmp_path / "v000002", "part-*")
    )
    assert {len(document["tickets"]) for document in aggregated_documents} == {1}
    assert StoredTable(spark, tmp_path, "json").read().count() == len(
        read_sorted_lines(tmp_path / "v000001")
    )


@pytest.fixture
def documents(spark, tmp_path):
    return JsonDocuments(
        spark, tmp_path, "key int, name string", "items", "n bigint, note string"
    )


def test_long_line_is_read_in_order_across_partitions(
    spark, settings, documents, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "300k"})
    headers_df = create_summary_df(
        spark, [(1, JSON_INJECTION_TEXT), (2, "no items")], "key int, name string"
    )
    items_df = spark.range(60_000).selectExpr(
        "if(id < 50000, 1, 404) AS key", "id AS n"
    )
    documents.write_lists(
        headers_df,
        items_df.repartition(3).withColumn("note", lit(JSON_INJECTION_TEXT)),
        100,
    )

    [line] = read_sorted_lines(tmp_path / "v000001")
    expected_items = [{"n": n, "note": JSON_INJECTION_TEXT} for n in range(50_000)]
    assert json.loads(line) == {
        "key": 1,
        "name": JSON_INJECTION_TEXT,
        "items": expected_items,
    }
    assert documents.read_elements("place").toArrow().sort_by("place").to_pylist() == [
        {"key": 1, "name": JSON_INJECTION_TEXT, "place": item["n"] + 1, **item}
        for item in expected_items
    ]


def test_interrupted_export_preserves_previous_version(spark, documents):
    headers_df = create_summary_df(spark, [(1, None)], "key int, name string")
    items_df = spark.range(3).selectExpr("1 AS key", "id AS n", "'' AS note")
    documents.write_lists(headers_df, items_df.filter("false"))
    with stopping_at("v000002"):
        documents.write_lists(headers_df, items_df, 2)
    assert documents.read_elements("place").isEmpty()
