"""Outstanding balances per collection area as of a cutoff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collate

from rotaledger.defaults import CUTOFF, PRIZED_RATE, REGULAR_RATE
from rotaledger.functions.dates import DateLike
from rotaledger.functions.money import Rate, clamp_zero, total
from rotaledger.functions.text import BINARY_COLLATION
from rotaledger.ledger.estimates import FeePolicy, compute_holder_arrears
from rotaledger.ledger.roster import (
    get_reportable_areas,
    holder_rows,
    get_members_in_areas,
    join_members,
)
from rotaledger.operators.joins import union_all
from rotaledger.plans.outstanding.detail import (
    IS_RUNNING,
    started_tickets,
    unallocated_funds,
)
from rotaledger.sources.folders import materialize
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source, Tables

_SUM_COLUMNS = (
    "running_bal",
    "others",
    "debit_others",
    "dividend",
    "amount",
    "balance",
)


def area_outstanding_report(
    spark: SparkSession,
    source: Source,
    *,
    as_of: DateLike = CUTOFF,
    fee_mode: str = "N",
    prized_rate: Rate = PRIZED_RATE,
    regular_rate: Rate = REGULAR_RATE,
    branch_id: int = 0,
    collation: str = BINARY_COLLATION,
) -> DataFrame:
    """Aggregate ledger balances, unpaid scheduled dues, late fees and arrears per active area.

    Tickets are attributed to their member's area. `arrear` sums only tickets in arrears, so one
    member's credit never offsets another's debt. See `FeePolicy` for the fee modes; a `branch_id`
    of 0 means all branches. Rows are sorted by area name using `collation`, such as `UTF8_LCASE`
    to ignore case.
    """
    policy = FeePolicy(fee_mode, prized_rate, regular_rate)
    tables = Tables(spark, source)
    areas = get_reportable_areas(tables, branch_id)
    members = get_members_in_areas(tables, areas)
    if branch_id:
        tables = tables.enough_for(join_members(holder_rows(tables), members))
    tickets = materialize(started_tickets(tables, members, as_of))
    area_totals = (
        union_all(
            [
                compute_holder_arrears(
                    tickets.filter(IS_RUNNING), tables, as_of, policy
                ),
                unallocated_funds(tickets, tables, as_of),
                areas.select("area_id"),
            ]
        )
        .groupBy("area_id")
        .agg(
            *(total(name).alias(name) for name in _SUM_COLUMNS),
            total("late_fee").alias("late_fee_amt"),
            total(clamp_zero("arrear")).alias("arrear"),
        )
    )
    return select_and_cast(
        areas.join(area_totals, "area_id"),
        """area_id bigint, area_name string, running_bal decimal(30,2), others decimal(30,2),
        debit_others decimal(30,2), dividend decimal(30,6), amount decimal(30,6),
        late_fee_amt decimal(30,2), balance decimal(30,6), arrear decimal(30,6),
        office_branch_name string""",
    ).orderBy(collate("area_name", collation), "area_id")
