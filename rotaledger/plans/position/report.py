"""Financial position of each group as of a cutoff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rotaledger.defaults import CUTOFF
from rotaledger.functions.dates import DateLike
from rotaledger.functions.text import BINARY_COLLATION, natural_sort_keys
from rotaledger.ledger.position import get_holder_classes, with_bookings
from rotaledger.ledger.roster import get_reportable_groups
from rotaledger.ledger.terms import IS_ACTIVE, TICKET_KEY, HAS_TICKET_KEY
from rotaledger.ledger.transfers import get_holders_as_of
from rotaledger.operators.joins import single_value_or_raise
from rotaledger.operators.ordering import paginate
from rotaledger.sources.folders import materialize
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source, Tables

_MEASURES = ("debit", "credit", "dividend")
_GROUP_COLUMNS = ("groupid", "groupno", "office_branch_name", "copies", "sort_number")


def group_position_report(
    spark: SparkSession,
    source: Source,
    *,
    as_of: DateLike = CUTOFF,
    branch_id: int = 0,
    offset: int = 0,
    limit: int | None = None,
    strict: bool = False,
    collation: str = BINARY_COLLATION,
) -> DataFrame:
    """Aggregate debit, credit and dividend per reportable group, in natural label order.

    Each holder at the cutoff contributes the positions of all holder rows with the same ticket and
    status (current or former). Groups without holders are omitted, inactive groups have null
    totals, and groups with several active agreements are counted once per agreement.

    A ticket with several auction wins and no payout is debited the largest discount, or raises an
    error if `strict` is set. Labels with the same number are ordered by `collation`.

    When filtering by branch or paginating, groups are selected first so only their data is
    processed.
    """
    tables = Tables(spark, source)
    groups = get_reportable_groups(tables, branch_id).selectExpr(
        *_GROUP_COLUMNS, "duration", "emdue", f"{IS_ACTIVE} AS is_running"
    )
    sort_keys = [*natural_sort_keys(collation), "groupid"]
    if branch_id or offset or limit is not None:
        groups_with_holders = (
            get_holders_as_of(tables, as_of).select("groupid").distinct()
        )
        groups = materialize(
            paginate(
                groups.join(groups_with_holders, "groupid"), sort_keys, offset, limit
            )
        )
        tables = tables.enough_for(groups)
    report = _group_sums(groups, tables, as_of, strict).orderBy(*sort_keys)
    return select_and_cast(
        report.selectExpr(
            "groupid AS group_id",
            "groupno AS group_no",
            "office_branch_name",
            *(f"copies * {name} AS {name}" for name in _MEASURES),
        ),
        """group_id bigint, group_no string, office_branch_name string, debit decimal(30,6),
        credit decimal(30,6), dividend decimal(30,6)""",
    )


def _group_sums(
    groups: DataFrame, tables: Tables, as_of: DateLike, strict: bool
) -> DataFrame:
    """Sum each ticket's holder-position pairs per group, weighting positions by pair count."""
    holder_classes = get_holder_classes(tables, as_of).filter("peers > 0")
    has_position = (
        f"is_running AND has_member AND {HAS_TICKET_KEY} AND active_tkt IS NOT NULL"
    )
    sum_exprs = (
        f"sum(if({has_position}, peers * row_count * {name}, NULL))"
        for name in _MEASURES
    )
    positions = with_bookings(holder_classes, groups, tables, as_of)
    if strict:
        discount_count = f"if({has_position}, discount_count, NULL)"
        positions = positions.withColumn(
            "debit",
            single_value_or_raise("debit", discount_count, "discount", TICKET_KEY),
        )
    return (
        positions.groupBy(*_GROUP_COLUMNS)
        .agg(*map(expr, sum_exprs))
        .toDF(*_GROUP_COLUMNS, *_MEASURES)
    )
