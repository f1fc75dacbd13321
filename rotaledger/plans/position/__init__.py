"""The group position report and its holder, ticket and group breakdowns."""

from rotaledger.plans.position.groups import (
    group_auction_progress,
    reportable_groups_page,
    reportable_groups_paged,
)
from rotaledger.plans.position.holders import (
    holders_as_of,
    prepaid_dividend,
    prize_payouts,
    ticket_debit_credit,
    ticket_position,
    transfer_context,
    unclaimed_dividend,
)
from rotaledger.plans.position.report import group_position_report

__all__ = [
    "group_auction_progress",
    "group_position_report",
    "holders_as_of",
    "prepaid_dividend",
    "prize_payouts",
    "reportable_groups_page",
    "reportable_groups_paged",
    "ticket_debit_credit",
    "ticket_position",
    "transfer_context",
    "unclaimed_dividend",
]
