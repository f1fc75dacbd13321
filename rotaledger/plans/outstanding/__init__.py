"""The area outstanding report and its member, ticket and installment breakdowns."""

from rotaledger.plans.outstanding.detail import (
    account_balances,
    member_unallocated_balance,
    ticket_arrears,
    unpaid_installment_fees,
)
from rotaledger.plans.outstanding.report import area_outstanding_report
from rotaledger.plans.outstanding.scenarios import late_fee_scenarios

__all__ = [
    "account_balances",
    "area_outstanding_report",
    "late_fee_scenarios",
    "member_unallocated_balance",
    "ticket_arrears",
    "unpaid_installment_fees",
]
