"""Reconciliation of area balances between the outstanding and collection reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, zeroifnull

from rotaledger.defaults import CUTOFF, PERIOD_START
from rotaledger.functions.dates import DateLike, validate_period
from rotaledger.functions.money import total
from rotaledger.ledger.estimates import FeePolicy, aggregate_unpaid_estimates
from rotaledger.ledger.rollforward import with_roll_forward
from rotaledger.ledger.roster import (
    get_reportable_areas,
    get_started_groups,
    holder_rows,
    join_groups,
    get_members_in_areas,
    join_members,
)
from rotaledger.ledger.terms import IS_ACTIVE, TICKET_KEY
from rotaledger.operators.joins import (
    AggregationSpec,
    aggregate_tables_by_key,
    union_all,
)
from rotaledger.sources.folders import materialize, create_scratch_folder
from rotaledger.sources.stored import StoredTable
from rotaledger.sources.tables import Source, Tables

# Per-holder bridge from the outstanding balance to the collection balance.
_BRIDGE_STEPS = {
    "outstanding_balance": "planned",
    "roster_effect": "if(in_both, 0, closing - planned)",
    "dues_effect": "if(in_both, pending - planned, 0)",
    "cash_effect": "if(in_both, rolled - pending, 0)",
    "floor_effect": "if(in_both, closing - rolled, 0)",
    "collection_balance": "closing",
}

_MONEY_TYPE = "decimal(30,6)"
_BALANCE_MISMATCH = "outstanding_balance != collection_balance"


def area_report_reconciliation(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    date_from: DateLike = PERIOD_START,
    date_to: DateLike = CUTOFF,
    branch_id: int = 0,
    policy: FeePolicy = FeePolicy(),
) -> DataFrame:
    """Reconcile each active area's outstanding balance with its closing balance.

    Four effects sum exactly to the difference:

    - `roster_effect`: holders included in only one report.
    - `dues_effect`: unpaid installments valued at auctioned rather than planned amounts.
    - `cash_effect`: payments measured by cash received rather than installments covered.
    - `floor_effect`: advances dropped when the collection report floors balances at zero.

    Holders with mismatched balances are written to `folder` with the same six amount columns.
    `policy` applies to the outstanding report, which counts an installment once per distinct fee.
    """
    validate_period(date_from, date_to)
    tables = Tables(spark, source)
    areas = get_reportable_areas(tables, branch_id)
    roster = materialize(
        _holders_in_either_report(tables, get_members_in_areas(tables, areas), date_to)
    )
    if branch_id:
        tables = tables.enough_for(roster)
    holder_bridges = materialize(
        _build_balance_bridges(roster, tables, date_from, date_to, policy)
    )
    mismatch_table = StoredTable(
        spark, folder or create_scratch_folder(spark, "differences")
    )
    mismatch_table.write(holder_bridges.filter(_BALANCE_MISMATCH))
    return (
        union_all([holder_bridges, areas.select("area_id")])
        .groupBy("area_id")
        .agg(
            count("holder_id").alias("holder_count"),
            count_if(F.expr(_BALANCE_MISMATCH)).alias("differing_count"),
            *(total(name).cast(_MONEY_TYPE).alias(name) for name in _BRIDGE_STEPS),
        )
    )


def _holders_in_either_report(
    tables: Tables, members: DataFrame, as_of: DateLike
) -> DataFrame:
    """Return the holders included in either report, with an inclusion flag for each report."""
    group_status = get_started_groups(tables, as_of).selectExpr(
        "groupid", "is_finished = 0 AS is_running"
    )
    groups = tables.groups.selectExpr("*", f"{IS_ACTIVE} AS is_open").join(
        group_status, "groupid", "left"
    )
    holders = join_members(
        holder_rows(tables), members.selectExpr("*", f"{IS_ACTIVE} AS is_enrolled")
    )
    return (
        join_groups(holders, groups)
        .selectExpr(
            *(
                "holder_id",
                "area_id",
                *TICKET_KEY,
                "pct",
                "share",
                "late_interest_option",
            ),
            "is_running <=> true AS in_outstanding",
            "(is_open AND is_enrolled) <=> true AS in_collection",
        )
        .filter("in_outstanding OR in_collection")
    )


def _build_balance_bridges(
    roster: DataFrame,
    tables: Tables,
    date_from: DateLike,
    date_to: DateLike,
    policy: FeePolicy,
) -> DataFrame:
    unpaid_estimates = aggregate_unpaid_estimates(
        roster.filter("in_outstanding"), tables, date_to, policy
    )
    collection_holders = roster.filter("in_collection")
    roll_forward = with_roll_forward(
        collection_holders, tables, date_from, date_to, gross=False
    )
    roll_forward_exprs = {
        "pending": "pending_due",
        "rolled": "added + prev_bal - paid",
        "closing": "balance",
    }
    holder_balances = aggregate_tables_by_key(
        ["holder_id", "area_id"],
        AggregationSpec(
            roster, highest={"in_both": "in_outstanding AND in_collection"}
        ),
        AggregationSpec(unpaid_estimates, {"planned": "balance"}),
        AggregationSpec(roll_forward, roll_forward_exprs),
    )
    amount_cols = {
        name: zeroifnull(name).cast(_MONEY_TYPE)
        for name in ("planned", *roll_forward_exprs)
    }
    bridge_cols = (
        F.expr(expr).cast(_MONEY_TYPE).alias(name)
        for name, expr in _BRIDGE_STEPS.items()
    )
    return holder_balances.withColumns(amount_cols).select(
        "holder_id", "area_id", *bridge_cols
    )
