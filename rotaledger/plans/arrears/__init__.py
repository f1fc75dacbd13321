"""Arrears reports: overdue installments, aging and delinquency trends."""

from rotaledger.plans.arrears.overdue import (
    arrears_aging,
    backdated_restatement,
    overdue_installments,
    top_defaulters_per_area,
)
from rotaledger.plans.arrears.trends import (
    collector_efficiency,
    delinquency_roll_rates,
    group_vintage_curves,
)

__all__ = [
    "arrears_aging",
    "backdated_restatement",
    "collector_efficiency",
    "delinquency_roll_rates",
    "group_vintage_curves",
    "overdue_installments",
    "top_defaulters_per_area",
]
