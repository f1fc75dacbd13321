"""Tests that the audit reports files with missing or all-null columns. All rows are synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rotaledger.plans.audits import column_fill_audit, column_fill_by_file
from rotaledger.sources.tables import FolderSource, DataFrameSource

BIDS_TYPE = pa.list_(pa.struct({"tktno": pa.int32(), "tkt_suffix": pa.string()}))
DELIVERIES = {
    "whole": {
        "id": [1, 2],
        "groupid": [7, None],
        "bids": pa.array([[{"tktno": 1, "tkt_suffix": "A"}, None], None], BIDS_TYPE),
    },
    "lacking": {"id": [3], "bids": [[{"tkt_suffix": "B"}]]},
    "emptied": {
        "id": [4],
        "groupid": pa.nulls(1, pa.int64()),
        "bids": pa.array([[]], BIDS_TYPE),
    },
}
COLUMN_FILTER = "column_name IN ('id', 'groupid', 'bids', 'bids.tktno')"


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_counts_and_lists_files_with_missing_or_all_null_columns(
    spark, tmp_path, file_format
):
    folder = tmp_path / f"auctions.{file_format}"
    folder.mkdir()
    for name, columns in DELIVERIES.items():
        if file_format == "json":
            (folder / name).write_text(
                "\n".join(map(json.dumps, pa.table(columns).to_pylist()))
            )
        else:
            pq.write_table(pa.table(columns), folder / name)
    source = FolderSource(str(tmp_path), file_format=file_format)

    totals_df = column_fill_audit(spark, source, names=["auctions"]).filter(
        COLUMN_FILTER
    )
    assert sorted(map(tuple, totals_df.collect())) == [
        ("auctions", "bids", 4, 1, 0),
        ("auctions", "bids.tktno", 3, 2, 1),
        ("auctions", "groupid", 4, 3, 2),
        ("auctions", "id", 4, 0, 0),
    ]
    blank_columns_df = column_fill_by_file(spark, source, names=["auctions"]).filter(
        f"is_blank AND {COLUMN_FILTER}"
    )
    assert sorted(
        (row.file.rpartition("/")[2], row.column_name)
        for row in blank_columns_df.collect()
    ) == [
        ("emptied", "groupid"),
        ("lacking", "bids.tktno"),
        ("lacking", "groupid"),
    ]


def test_rejects_source_not_backed_by_files(spark):
    with pytest.raises(TypeError, match="folder"):
        column_fill_audit(spark, DataFrameSource({}))
