"""Arrears roll-forward per collection area over a reporting period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collate

from rotaledger.defaults import CUTOFF, PERIOD_START
from rotaledger.functions.dates import DateLike
from rotaledger.functions.money import total
from rotaledger.functions.text import BINARY_COLLATION
from rotaledger.ledger.accounts import get_cutoff_and_total_balances
from rotaledger.ledger.rollforward import with_roll_forward
from rotaledger.ledger.roster import (
    get_reportable_areas,
    holder_rows,
    join_groups,
    get_members_in_areas,
    join_members,
)
from rotaledger.ledger.terms import ACCOUNT_KEY, IS_ACTIVE
from rotaledger.operators.joins import lookup, union_all
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source, Tables


def area_collection_report(
    spark: SparkSession,
    source: Source,
    *,
    date_from: DateLike = PERIOD_START,
    date_to: DateLike = CUTOFF,
    gross: bool = False,
    area_ids: Sequence[int] | None = None,
    branch_id: int = 0,
    collation: str = BINARY_COLLATION,
) -> DataFrame:
    """Return opening arrears, dues added, collections and closing balance per active area.

    Aggregates `with_roll_forward` over the current tickets of active members in active groups.
    `running_bal` is their account balance with no cutoff; `running_bal_value` is the balance at
    period end. `branch_id=0` and `area_ids=None` disable those filters. Rows are sorted by area
    name using `collation`, e.g. `UTF8_LCASE` for case-insensitive order.
    """
    tables = Tables(spark, source)
    areas = get_reportable_areas(tables, branch_id, area_ids)
    holders = join_members(
        holder_rows(tables), get_members_in_areas(tables, areas).filter(IS_ACTIVE)
    )
    if branch_id or area_ids is not None:
        tables = tables.enough_for(holders)
    tickets = join_groups(holders, tables.groups.filter(IS_ACTIVE))
    ticket_balances = lookup(
        with_roll_forward(tickets, tables, date_from, date_to, gross),
        get_cutoff_and_total_balances(tables.entries, date_to),
        ACCOUNT_KEY,
    ).selectExpr(
        "area_id",
        "added",
        "prev_bal",
        "paid",
        "balance",
        "dividend",
        "balance_total AS running_bal",
        "balance_at_cutoff AS running_bal_value",
    )
    area_totals = (
        union_all([ticket_balances, areas.select("area_id")])
        .groupBy("area_id")
        .agg(*(total(name).alias(name) for name in ticket_balances.columns[1:]))
    )
    return select_and_cast(
        areas.join(area_totals, "area_id"),
        """area_name string, area_id bigint, added decimal(30,6), prev_bal decimal(30,6),
        paid decimal(30,2), balance decimal(30,6), dividend decimal(30,6),
        running_bal decimal(30,2), running_bal_value decimal(30,2), office_branch_name string""",
    ).orderBy(collate("area_name", collation), "area_id")
