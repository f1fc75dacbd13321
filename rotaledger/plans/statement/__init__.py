"""The ticket statement report, its standalone column groups, and ticket search."""

from rotaledger.plans.statement.parts import (
    active_tickets,
    installment_receipts,
    latest_ticket_transfer,
    statement_dates,
    statement_fees_and_advances,
    statement_late_interest,
    statement_position,
)
from rotaledger.plans.statement.report import ticket_statement_report
from rotaledger.plans.statement.search import statement_search

__all__ = [
    "active_tickets",
    "installment_receipts",
    "latest_ticket_transfer",
    "statement_dates",
    "statement_fees_and_advances",
    "statement_late_interest",
    "statement_position",
    "statement_search",
    "ticket_statement_report",
]
