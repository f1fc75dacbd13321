"""Monthly dunning notices for members in arrears, stored with numbers and escalation levels."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    least,
    posexplode,
    zeroifnull,
)

from rotaledger.defaults import YEAR_END, YEAR_START
from rotaledger.functions.dates import (
    DateLike,
    days_between,
    instant,
    month_range,
    shift_month,
)
from rotaledger.functions.money import total
from rotaledger.ledger.dues import dues
from rotaledger.ledger.roster import holder_rows, join_members
from rotaledger.ledger.terms import IS_ACTIVE
from rotaledger.operators.joins import lookup
from rotaledger.operators.ordering import with_row_number
from rotaledger.sources.folders import materialized, create_scratch_folder
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.stored import MonthlyTable
from rotaledger.sources.tables import Source, Tables

_NOTICE_SCHEMA = """run_date date, member_id bigint, notice_no bigint, area_id bigint, member_name string,
    notice_level int, due_count bigint, amount decimal(30,6)"""
_LISTED_DUE_SCHEMA = """run_date date, member_id bigint, holder_id bigint, installno int,
    due_at timestamp_ntz, share decimal(30,6), times_listed int"""

_DUE_KEYS = ["holder_id", "installno"]


class NoticeRegister:
    """A store of issued notices and the dues listed on each. Issued months are immutable.

    Dues are written first; a month counts as issued only once its notices are committed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._notices = MonthlyTable(spark, f"{folder}/notices", "run_date")
        self._dues = MonthlyTable(spark, f"{folder}/dues", "run_date")

    def notices(self) -> DataFrame:
        """Return one row per notice."""
        return self._notices.read()

    def listed_dues(self) -> DataFrame:
        """Return one row per notice and due. Notices are keyed by `run_date` and `member_id`."""
        return self._dues.read().filter(
            col("run_date").isin(list(self._notices.months()))
        )

    def issue(self, tables: Tables, months: Sequence[date], grace_days: int) -> None:
        """Issue notices for consecutive months in one pass, skipping months already issued."""
        issued_months = self._notices.months()
        if not (run_dates := [month for month in months if month not in issued_months]):
            return
        if issued_months and run_dates[0] != (
            next_month := shift_month(max(issued_months), 1)
        ):
            raise ValueError(
                f"the register goes on with {next_month}, not with {run_dates[0]}"
            )

        notice_dues = _list_dues_per_run(tables, run_dates, grace_days)
        last_notice_no = 0
        if issued_months:
            prior_counts = self.listed_dues().groupBy(*_DUE_KEYS).count()
            level = col("times_listed") + zeroifnull("count")
            notice_dues = lookup(notice_dues, prior_counts, _DUE_KEYS).withColumn(
                "times_listed", level
            )
            last_notice_no = self.notices().count()
        with materialized(
            select_and_cast(notice_dues, _LISTED_DUE_SCHEMA)
        ) as notice_dues:
            self._dues.replace_months(notice_dues, run_dates)
            self._notices.replace_months(
                _notices(notice_dues, tables, last_notice_no), run_dates
            )


def dunning_notice_run(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    first_month: DateLike = YEAR_START,
    last_month: DateLike = YEAR_END,
    grace_days: int = 30,
) -> DataFrame:
    """Issue notices on the first of each month and return all notices in the `NoticeRegister`.

    Each active member gets one notice covering all dues more than `grace_days` overdue on the run
    date. Its level is the maximum number of notices any of those dues has appeared on. Notices are
    numbered without gaps by date, area and member, with names compared in lower case. Months must
    be consecutive. The job is idempotent and produces the same register whether months are
    processed together, individually or after an interruption.
    """
    if grace_days < 0:
        raise ValueError(f"the days of grace must not be negative: {grace_days}")
    register = NoticeRegister(spark, folder or create_scratch_folder(spark, "notices"))
    register.issue(
        Tables(spark, source), month_range(first_month, last_month), grace_days
    )
    return register.notices()


def _list_dues_per_run(
    tables: Tables, run_dates: Sequence[date], grace_days: int
) -> DataFrame:
    """Return one row per overdue installment and run; `times_listed` counts only these runs."""

    def is_overdue(run_date: Column) -> Column:
        is_unpaid = isnull("paid_at") | (col("paid_at") > run_date)
        return is_unpaid & (days_between("due_at", run_date) > grace_days)

    holders = join_members(
        holder_rows(tables), tables.members.filter(IS_ACTIVE).select("member_id")
    )
    overdue_run_dates = F.filter(array(*map(instant, run_dates)), is_overdue)
    return (
        dues(tables, holders)
        .filter(
            days_between("due_at", least("paid_at", instant(run_dates[-1])))
            > grace_days
        )
        .select("*", posexplode(overdue_run_dates).alias("times_listed", "run_date"))
        .withColumn("times_listed", col("times_listed") + 1)
    )


def _notices(notice_dues: DataFrame, tables: Tables, last_notice_no: int) -> DataFrame:
    member_totals = notice_dues.groupBy("run_date", "member_id").agg(
        F.max("times_listed").alias("notice_level"),
        count("*").alias("due_count"),
        total("share").alias("amount"),
    )
    members = tables.members.selectExpr(
        "member_id", "area_id", "member_name", "lower(member_name) AS member_order"
    )
    areas = tables.areas.selectExpr("area_id", "lower(area_name) AS area_order")
    sort_keys = ["run_date", "area_order", "area_id", "member_order", "member_id"]
    enriched = join_members(member_totals, members).join(areas, "area_id", "left")
    ranked = with_row_number(enriched, [], sort_keys, "n")
    return select_and_cast(
        ranked.withColumn("notice_no", col("n") + last_notice_no), _NOTICE_SCHEMA
    )
