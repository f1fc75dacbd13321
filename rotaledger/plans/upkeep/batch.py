"""The period close: all four ledger reports in one resumable run."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rotaledger.defaults import CUTOFF, PERIOD_START, PRIZED_RATE, REGULAR_RATE
from rotaledger.functions.dates import (
    DateLike,
    as_datetime,
    validate_period,
    resolve_accrual_end,
)
from rotaledger.functions.money import Rate, parse_rate
from rotaledger.ledger.statement import TicketFilters
from rotaledger.plans.collection import area_collection_report
from rotaledger.plans.outstanding import area_outstanding_report
from rotaledger.plans.position import group_position_report
from rotaledger.plans.statement import ticket_statement_report
from rotaledger.sources.folders import create_scratch_folder
from rotaledger.sources.schemas import create_summary_df
from rotaledger.sources.stored import StoredTable
from rotaledger.sources.tables import Source


def report_batch_run(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    date_from: DateLike = PERIOD_START,
    date_to: DateLike = CUTOFF,
    now: DateLike | None = None,
    gross: bool = False,
    fee_mode: str = "N",
    prized_rate: Rate = PRIZED_RATE,
    regular_rate: Rate = REGULAR_RATE,
    branch_id: int = 0,
    redo: bool = False,
) -> DataFrame:
    """Store the period's four reports under `<folder>/<period>/<report>`, and list them.

    The parameters are checked before anything is written. A report that is already complete for
    the same parameters is `kept` unless `redo` is set, so a run after a stop does only the rest.
    The reports run side by side, and one that fails does not stop the others. The statement's
    clock defaults to today's midnight, so that a rerun on the same day keeps it.
    """
    date_from = as_datetime(date_from)
    date_to = as_datetime(date_to)
    now = resolve_accrual_end(now or date.today(), date_to)
    rates = {
        "prized_rate": parse_rate(prized_rate),
        "regular_rate": parse_rate(regular_rate),
    }
    validate_period(date_from, date_to)
    if fee_mode not in ("Y", "N", ""):
        raise ValueError(f"the fee mode is 'Y', 'N' or empty, not {fee_mode!r}")

    at_end = {"as_of": date_to, "branch_id": branch_id}
    period = {"date_from": date_from, "date_to": date_to, "branch_id": branch_id}
    in_branch = TicketFilters(branch_id=branch_id)
    reports = {
        area_outstanding_report: {**at_end, **rates, "fee_mode": fee_mode},
        area_collection_report: {**period, "gross": gross},
        group_position_report: at_end,
        ticket_statement_report: {"as_of": date_to, "now": now, "filters": in_branch},
    }
    root = f"{folder or create_scratch_folder(spark, 'reports')}/{date_from.date()}_{date_to.date()}"

    def deliver(
        report: Callable[..., DataFrame], parameters: dict
    ) -> tuple[str, str, int]:
        table = StoredTable(spark, f"{root}/{report.__name__}")
        note = {name: str(value) for name, value in parameters.items()}
        is_done = not redo and any(
            version.note == note for version in table.live_versions()
        )
        if not is_done:
            table.write(report(spark, source, **parameters), **note)
        return report.__name__, "kept" if is_done else "written", table.read().count()

    with ThreadPoolExecutor(len(reports)) as pool:
        runs = [
            pool.submit(inheritable_thread_target(spark)(deliver), report, parameters)
            for report, parameters in reports.items()
        ]
    listing = [run.result() for run in runs]
    return create_summary_df(
        spark, listing, "report string, status string, row_count bigint"
    )
