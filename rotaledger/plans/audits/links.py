"""Referential integrity and ticket ownership audits."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rotaledger.functions.money import total
from rotaledger.ledger.terms import ACCOUNT_KEY, IS_CURRENT, TICKET_KEY, IS_UNALLOCATED
from rotaledger.operators.joins import union_all
from rotaledger.sources.schemas import create_summary_df, select_and_cast
from rotaledger.sources.tables import Source, Tables


@dataclass(frozen=True)
class ForeignKeyCheck:
    """A check that the `keys` of every `table` row satisfying `where` exist in `target`."""

    name: str
    table: str
    keys: Sequence[str]
    target: str
    where: str = "true"


FOREIGN_KEY_CHECKS = (
    ForeignKeyCheck("member_area", "members", ["area_id"], "areas"),
    ForeignKeyCheck("holder_member", "holders", ["member_id"], "members"),
    ForeignKeyCheck("holder_group", "holders", ["groupid"], "chit_groups"),
    ForeignKeyCheck("estimate_group", "estimates", ["groupid"], "chit_groups"),
    ForeignKeyCheck("auction_group", "auctions", ["groupid"], "chit_groups"),
    ForeignKeyCheck("transfer_holder", "transfers", ["holder_id"], "holders"),
    ForeignKeyCheck("receipt_ticket", "receipts", TICKET_KEY, "holders"),
    ForeignKeyCheck("payout_ticket", "payouts", TICKET_KEY, "holders"),
    ForeignKeyCheck("ledger_member", "running_account", ["member_id"], "members"),
    ForeignKeyCheck(
        "ledger_account",
        "running_account",
        ACCOUNT_KEY,
        "holders",
        f"({IS_UNALLOCATED}) IS NOT TRUE",
    ),
)


def orphan_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per foreign key, the rows that joins drop because the key is null or orphaned.

    The referencing and target rows of all checks are unioned and counted per key, so the audit
    needs only one large shuffle, and skewed keys are partially aggregated before it.
    """
    tables = Tables(spark, source)
    key_aliases = [
        f"key_{i}" for i in range(max(len(check.keys) for check in FOREIGN_KEY_CHECKS))
    ]
    projections = []
    for check in FOREIGN_KEY_CHECKS:
        key_exprs = [
            f"'{check.name}' AS check_name",
            *map("{} AS {}".format, check.keys, key_aliases),
        ]
        has_null = " OR ".join(f"{column} IS NULL" for column in check.keys)
        referencing_df = tables[check.table].filter(check.where)
        projections.append(
            referencing_df.selectExpr(*key_exprs, f"{has_null} AS has_null")
        )
        projections.append(
            tables[check.target].selectExpr(*key_exprs, "true AS is_target")
        )
    per_key = (
        union_all(projections)
        .groupBy("check_name", *key_aliases)
        .agg(
            expr("count(has_null) AS referring"),
            expr("count_if(has_null) AS with_null"),
            expr("if(bool_or(is_target), 0, count_if(NOT has_null)) AS orphans"),
        )
    )
    check_names = create_summary_df(
        spark, [(check.name,) for check in FOREIGN_KEY_CHECKS], "check_name string"
    )
    return (
        union_all([per_key, check_names])
        .groupBy("check_name")
        .agg(
            total("referring").alias("rows_checked"),
            total("with_null").alias("null_rows"),
            total("orphans").alias("orphan_rows"),
            expr("count_if(orphans > 0) AS orphan_keys"),
        )
    )


def ticket_split_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find ticket numbers whose current holders are missing, duplicated or do not total 100%.

    A `ghost` is a soft-deleted row still marked as the current holder, which the collection
    report continues to bill.
    """
    per_ticket_number = (
        Tables(spark, source)
        .holders.filter("groupid IS NOT NULL AND tktno IS NOT NULL")
        .groupBy(*TICKET_KEY)
        .agg(
            expr(f"count_if({IS_CURRENT}) AS holders"),
            total("tkt_percentage", IS_CURRENT).alias("percentage"),
            expr("bool_or(active_tkt = 1 AND NOT is_active <=> 1) AS has_ghost"),
        )
        .groupBy("groupid", "tktno")
        .agg(
            F.sum("holders").alias("current_count"),
            F.sum("percentage").alias("total_percentage"),
            expr("""CASE WHEN sum(holders) = 0 THEN 'vacant'
                        WHEN max(holders) > 1 THEN 'doubled'
                        WHEN sum(percentage) != 100 THEN 'bad_total'
                        WHEN bool_or(has_ghost) THEN 'ghost' END AS finding"""),
        )
    )
    return select_and_cast(
        per_ticket_number.filter("finding IS NOT NULL"),
        """groupid bigint, tktno int, current_count bigint, total_percentage decimal(30,2),
        finding string""",
    )
