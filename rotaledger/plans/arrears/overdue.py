"""Reports on dues outstanding as of a cutoff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, desc, expr, lit

from rotaledger.defaults import CUTOFF
from rotaledger.functions.dates import DateLike, is_on_or_before, days_between, instant
from rotaledger.functions.money import total
from rotaledger.ledger.accounts import get_member_balances
from rotaledger.ledger.coverage import with_coverage
from rotaledger.ledger.dues import get_debtors, get_due_schedule, open_dues
from rotaledger.ledger.payments import get_receipts_as_of
from rotaledger.ledger.roster import (
    get_reportable_areas,
    get_members_in_areas,
    join_members,
)
from rotaledger.ledger.terms import IS_ACTIVE
from rotaledger.operators.ordering import top_per_key
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source, Tables

_AGE_BUCKET = """CASE WHEN age <= 30 THEN '0-30'
                      WHEN age <= 60 THEN '31-60'
                      WHEN age <= 90 THEN '61-90'
                      WHEN age <= 180 THEN '91-180'
                      ELSE '181+' END"""


def overdue_installments(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """List the auctioned installments that current holders have not paid, for dunning letters."""
    overdue = open_dues(Tables(spark, source), as_of)
    return select_and_cast(
        overdue.withColumn("days_overdue", days_between("due_at", instant(as_of))),
        """holder_id bigint, member_id bigint, groupid bigint, tktno int, tkt_suffix string,
        installno int, due_at timestamp_ntz, days_overdue bigint, share decimal(30,6)""",
    )


def arrears_aging(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """Aggregate open dues by area and days-overdue bucket. Unknown members have a null area."""
    tables = Tables(spark, source)
    per_holder = (
        open_dues(tables, as_of)
        .withColumn("age", days_between("due_at", instant(as_of)))
        .groupBy("holder_id", "member_id", expr(f"{_AGE_BUCKET} AS age_bucket"))
        .agg(
            F.count("*").alias("dues"),
            F.sum("share").alias("amount"),
            F.max("age").alias("age"),
        )
    )
    per_area = (
        join_members(per_holder, tables.members, "left")
        .groupBy("area_id", "age_bucket")
        .agg(
            F.sum("dues").alias("due_count"),
            F.count("*").alias("holder_count"),
            total("amount").alias("amount"),
            F.max("age").alias("oldest_days"),
        )
    )
    return select_and_cast(
        per_area,
        """area_id bigint, age_bucket string, due_count bigint, holder_count bigint,
        amount decimal(30,6), oldest_days bigint""",
    )


def top_defaulters_per_area(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF, count: int = 10
) -> DataFrame:
    """Build a call list of the active members who owe the most net of deposits, per active area."""
    tables = Tables(spark, source)
    overdue = (
        open_dues(tables, as_of)
        .groupBy("member_id")
        .agg(total("share").alias("overdue"))
    )
    defaulters = (
        get_members_in_areas(tables, get_reportable_areas(tables))
        .filter(IS_ACTIVE)
        .join(overdue, "member_id")
        .join(get_member_balances(tables, as_of), "member_id", "left")
        .withColumn("ledger_balance", expr("coalesce(ledger_balance, 0)"))
        .withColumn("net_owed", expr("overdue - ledger_balance"))
        .filter("overdue > 0 AND net_owed > 0")
    )
    return select_and_cast(
        top_per_key(
            defaulters, ["area_id"], [desc("net_owed"), "member_id"], count, "area_rank"
        ),
        """area_id bigint, area_rank int, member_id bigint, mapped_phone string,
        overdue decimal(30,6), ledger_balance decimal(30,2), net_owed decimal(30,6)""",
    )


def backdated_restatement(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """Find groups whose figures as of the cutoff changed because receipts were entered after it.

    The `*_then` columns exclude those backdated receipts, matching a report run at the cutoff.
    """
    tables = Tables(spark, source)
    is_backdated = coalesce(~is_on_or_before("entered_at", as_of), lit(False))
    receipts = get_receipts_as_of(tables, as_of)
    restated = (
        receipts.groupBy("groupid")
        .agg(
            count_if(is_backdated).alias("late_receipts"),
            total("credit_value", ~is_backdated).alias("received_then"),
            total("credit_value").alias("received_now"),
        )
        .filter("late_receipts > 0")
        .join(tables.groups, "groupid", "left_semi")
    )
    schedule = get_due_schedule(tables).filter(is_on_or_before("due_at", as_of))
    installments = with_coverage(
        get_debtors(tables),
        schedule,
        receipts,
        paid_then=~is_backdated,
        paid_now=lit(True),
    )
    open_counts = installments.groupBy("groupid").agg(
        expr("count_if(NOT paid_then) AS open_then"),
        expr("count_if(NOT paid_now) AS open_now"),
    )
    return select_and_cast(
        restated.join(open_counts, "groupid", "left").fillna(
            0, ["open_then", "open_now"]
        ),
        """groupid bigint, late_receipts bigint, received_then decimal(30,2),
        received_now decimal(30,2), open_then bigint, open_now bigint""",
    )
