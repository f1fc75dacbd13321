"""Treasury reports: historical and projected branch cash flow, and auction costs versus plan."""

from rotaledger.plans.treasury.borrowing import prize_borrowing_rate
from rotaledger.plans.treasury.cash import (
    branch_area_collection_totals,
    branch_cash_book,
)
from rotaledger.plans.treasury.planning import cash_flow_projection, estimate_variance
from rotaledger.plans.treasury.settlement import group_settlement

__all__ = [
    "branch_area_collection_totals",
    "branch_cash_book",
    "cash_flow_projection",
    "estimate_variance",
    "group_settlement",
    "prize_borrowing_rate",
]
