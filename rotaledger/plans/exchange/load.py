"""Validation and loading of the three transaction tables, with invalid rows quarantined."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rotaledger.functions.dates import month_start
from rotaledger.functions.money import total
from rotaledger.ledger.terms import IS_UNALLOCATED, HAS_TICKET_KEY
from rotaledger.operators.joins import union_all
from rotaledger.sources.folders import create_scratch_folder
from rotaledger.sources.stored import StoredTable
from rotaledger.sources.tables import FolderSource, Source, Tables, as_source


@dataclass(frozen=True)
class LoadRules:
    """Row validation rules for a transaction table, as SQL expressions over its columns."""

    date: str
    amount: str
    has_key: str = HAS_TICKET_KEY
    needs_no_group: str = "false"
    has_range: str = "true"

    def outcome(self) -> str:
        """Return a SQL expression for a row's first failed rule, or `loaded` if all rules pass."""
        return f"""CASE WHEN {self.date} IS NULL THEN 'no_date'
                        WHEN ({self.has_key}) IS NOT TRUE THEN 'no_key'
                        WHEN has_group IS NOT TRUE THEN 'unknown_group'
                        WHEN {self.amount} IS NULL THEN 'no_amount'
                        WHEN ({self.has_range}) IS NOT TRUE THEN 'bad_range'
                        ELSE 'loaded' END"""


MONEY_TABLES = {
    "receipts": LoadRules(
        "receipt_date", "credit_value", has_range="installfrom <= installto"
    ),
    "payouts": LoadRules("payout_date", "debit_value"),
    "running_account": LoadRules(
        "transaction_date",
        "coalesce(credit - debit, credit, -debit)",
        has_key=f"member_id IS NOT NULL AND ({IS_UNALLOCATED} OR {HAS_TICKET_KEY})",
        needs_no_group=IS_UNALLOCATED,
    ),
}


def validate_and_route(tables: Tables, table_name: str) -> DataFrame:
    """Validate a transaction table, adding `outcome` and `destination` columns.

    Rows exempt from the group check all share one join key, so they bypass the join to avoid skew.
    """
    df = tables[table_name]
    rules = MONEY_TABLES[table_name]
    known_groups = tables.groups.selectExpr("groupid", "true AS has_group")
    joined_df = df.filter(f"({rules.needs_no_group}) IS NOT TRUE").join(
        known_groups, "groupid", "left"
    )
    exempt_df = df.filter(rules.needs_no_group).selectExpr("*", "true AS has_group")
    return union_all([joined_df, exempt_df]).selectExpr(
        *df.columns,
        f"{rules.outcome()} AS outcome",
        "if(outcome = 'loaded', 'loaded', 'quarantine') AS destination",
    )


def ledger_load_validate(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """Load receipts, payouts and ledger entries, and return totals per table, month and outcome.

    A missing column fails the load before anything is written. Each table is then written in one
    pass to `<folder>/<table>` with normalized keys. Valid rows, including soft-deleted ones, go to
    the `destination=loaded` partition; invalid rows go to `destination=quarantine` with their
    `outcome`. Totals are computed from the written data.
    """
    source = as_source(source)
    if isinstance(source, FolderSource):
        source = replace(source, checked=True)
    tables = Tables(spark, source)
    validated_dfs = {name: validate_and_route(tables, name) for name in MONEY_TABLES}

    folder = folder or create_scratch_folder(spark, "load")
    written_dfs = []
    for name, rules in MONEY_TABLES.items():
        table = StoredTable(spark, f"{folder}/{name}")
        table.write(validated_dfs[name], partition_by=["destination"])
        written_dfs.append(
            table.read().selectExpr(
                f"'{name}' AS source_table",
                f"{rules.date} AS at",
                f"{rules.amount} AS amount",
                "outcome",
            )
        )
    return (
        union_all(written_dfs)
        .groupBy("source_table", month_start("at").alias("month_start"), "outcome")
        .agg(
            count("*").alias("row_count"),
            total("amount").cast("decimal(30,2)").alias("amount"),
        )
    )
