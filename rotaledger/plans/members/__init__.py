"""Member-level balances, credit and exposure across all tickets."""

from rotaledger.plans.members.exposure import (
    member_exposure,
    unallocated_credit_allocation,
)
from rotaledger.plans.members.passbook import member_daily_balance, unspent_credit_aging

__all__ = [
    "member_daily_balance",
    "member_exposure",
    "unallocated_credit_allocation",
    "unspent_credit_aging",
]
