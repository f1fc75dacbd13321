"""The area collection report and its underlying ticket-level collector sheets."""

from rotaledger.plans.collection.report import area_collection_report
from rotaledger.plans.collection.sheets import (
    closing_balance,
    installment_schedule,
    pending_installment_status,
    ticket_roll_forward,
)

__all__ = [
    "area_collection_report",
    "closing_balance",
    "installment_schedule",
    "pending_installment_status",
    "ticket_roll_forward",
]
