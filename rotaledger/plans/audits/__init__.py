"""Data quality audits for source data that the reports use without validation."""

from rotaledger.plans.audits.columns import column_fill_audit, column_fill_by_file
from rotaledger.plans.audits.links import orphan_reference_audit, ticket_split_audit
from rotaledger.plans.audits.lookups import ambiguous_lookup_audit
from rotaledger.plans.audits.prizes import payout_reconciliation, winners_in_arrears
from rotaledger.plans.audits.receipts import (
    overlapping_receipts,
    receipt_audit_sample,
    receipt_holder_attribution,
    short_paid_receipts,
    skipped_installment_ranges,
)
from rotaledger.plans.audits.reconciliation import area_report_reconciliation

__all__ = [
    "ambiguous_lookup_audit",
    "area_report_reconciliation",
    "column_fill_audit",
    "column_fill_by_file",
    "orphan_reference_audit",
    "overlapping_receipts",
    "payout_reconciliation",
    "receipt_audit_sample",
    "receipt_holder_attribution",
    "short_paid_receipts",
    "skipped_installment_ranges",
    "ticket_split_audit",
    "winners_in_arrears",
]
