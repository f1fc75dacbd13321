"""Ledger ingestion and export: loads, database extracts, SQL templates and JSON exports."""

from rotaledger.plans.exchange.export import member_statement_json_export
from rotaledger.plans.exchange.flat import flat_ledger_reports
from rotaledger.plans.exchange.load import ledger_load_validate
from rotaledger.plans.exchange.templates import bound_report_query

__all__ = [
    "bound_report_query",
    "flat_ledger_reports",
    "ledger_load_validate",
    "member_statement_json_export",
]
