"""Deduplicate the records of members who were enrolled more than once."""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from rotaledger.functions.money import total
from rotaledger.functions.text import normalize_name, normalize_phone
from rotaledger.ledger.accounts import balance
from rotaledger.ledger.terms import IS_ACTIVE
from rotaledger.operators.joins import lookup, union_all
from rotaledger.sources.folders import materialized, create_scratch_folder
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.stored import StoredTable
from rotaledger.sources.tables import Source, Tables, as_source, conform_to_schema

# The foreign key column that references a member in each source table.
MEMBER_COLUMNS = {
    "holders": "memberid",
    "transfers": "newmember_id",
    "running_account": "member_id",
}


@dataclass(frozen=True)
class MergedSource:
    """A source for any job that overlays the merged tables on the original source."""

    folder: str
    original: Source

    def read(self, spark: SparkSession, name: str, columns: str) -> DataFrame:
        if name == "members" or name in MEMBER_COLUMNS:
            return conform_to_schema(self.table(spark, name).read(), name, columns)
        return as_source(self.original).read(spark, name, columns)

    def table(self, spark: SparkSession, name: str) -> StoredTable:
        """Return a merged table, or the `merge_log` that maps `removed_id` to `survivor_id`."""
        return StoredTable(spark, f"{self.folder}/{name}")


def member_record_merge(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """Deduplicate members, write the merged tables and return each survivor's holdings.

    Records are duplicates if their normalized phone, name and area are all non-null and equal.
    The survivor is the active record with the lowest id, or the lowest id if none is active. The
    duplicates' tickets, transfers and ledger entries are reassigned to it. The input is not
    modified; read the result through `MergedSource`.

    Nothing is committed until all tables have been read back and the row counts and ledger balance
    validated. The log is committed first and the members last, so that an interrupted run leaves
    no orphaned references.
    """
    tables = Tables(spark, source)
    merged_source = MergedSource(
        folder or create_scratch_folder(spark, "merge"), source
    )
    with materialized(
        _removals(tables.members)
    ) as id_mapping, ExitStack() as staged_writes:

        def stage_table(name: str, df: DataFrame) -> DataFrame:
            table = merged_source.table(spark, name)
            return table.rows_of(staged_writes.enter_context(table.writing(df)))

        members = tables.as_stored("members")
        stage_table(
            "members", members.join(id_mapping, expr("id = removed_id"), "left_anti")
        )
        for name, column in MEMBER_COLUMNS.items():
            df = tables.as_stored(name)
            remapped = df.join(id_mapping, col(column) == col("removed_id"), "left")
            remapped = remapped.withColumn(column, coalesce("survivor_id", column))
            _check_totals(name, df, stage_table(name, remapped.select(*df.columns)))
        merge_log = merged_source.table(spark, "merge_log")
        previous_mappings = map(merge_log.rows_of, merge_log.live_versions())
        stage_table("merge_log", union_all([id_mapping, *previous_mappings]).distinct())
    return _summarize_holdings(Tables(spark, merged_source), merge_log.read())


def _removals(members: DataFrame) -> DataFrame:
    match_keys = ["phone", "name", "area_id"]
    records = members.select(
        normalize_phone("mapped_phone").alias("phone"),
        normalize_name("member_name").alias("name"),
        "area_id",
        expr(f"struct(({IS_ACTIVE}) IS NOT TRUE AS is_inactive, member_id) AS record"),
    ).dropna()
    duplicate_groups = (
        records.groupBy(*match_keys)
        .agg(F.min("record").alias("survivor"), count("*").alias("records"))
        .filter("records > 1")
    )
    return (
        lookup(records, duplicate_groups, match_keys, "inner")
        .selectExpr(
            "record.member_id AS removed_id", "survivor.member_id AS survivor_id"
        )
        .filter("removed_id != survivor_id")
    )


def _check_totals(name: str, before: DataFrame, after: DataFrame) -> None:
    aggregates = [
        count("*"),
        *([balance(IS_ACTIVE)] if name == "running_account" else []),
    ]
    old, new = (tuple(df.agg(*aggregates).first()) for df in (before, after))
    if old != new:
        raise RuntimeError(
            f"merging would change the totals of {name} from {old} to {new}"
        )


def _summarize_holdings(merged: Tables, merge_log: DataFrame) -> DataFrame:
    inputs = {
        "merged_count": merge_log.selectExpr("survivor_id AS member_id"),
        "holder_rows": merged.holders.select("member_id"),
        "transfer_rows": merged.transfers.selectExpr("newmember_id AS member_id"),
        "ledger_rows": merged.entries.select(
            "member_id", "credit", "debit", "is_active"
        ),
    }
    tagged_dfs = (df.withColumn(name, lit(1)) for name, df in inputs.items())
    member_totals = (
        union_all([*tagged_dfs, merged.members.select("member_id")])
        .groupBy("member_id")
        .agg(
            *(total(name).alias(name) for name in inputs),
            balance(IS_ACTIVE).alias("balance"),
        )
    )
    return select_and_cast(
        merged.members.join(member_totals, "member_id"),
        """member_id bigint, member_name string, merged_count bigint, holder_rows bigint,
        transfer_rows bigint, ledger_rows bigint, balance decimal(30,2)""",
    )
