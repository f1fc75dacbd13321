"""Maintenance jobs that update stored tables and are safe to rerun after an interruption."""

from rotaledger.plans.upkeep.backfill import month_end_arrears_backfill
from rotaledger.plans.upkeep.balances import merge_ledger_batch
from rotaledger.plans.upkeep.batch import report_batch_run
from rotaledger.plans.upkeep.dunning import dunning_notice_run
from rotaledger.plans.upkeep.merge import member_record_merge
from rotaledger.plans.upkeep.refresh import monthly_collections_refresh
from rotaledger.plans.upkeep.tenure import merge_transfer_batch
from rotaledger.plans.upkeep.year_close import ledger_year_close

__all__ = [
    "dunning_notice_run",
    "ledger_year_close",
    "member_record_merge",
    "merge_ledger_batch",
    "merge_transfer_batch",
    "month_end_arrears_backfill",
    "monthly_collections_refresh",
    "report_batch_run",
]
