"""Statements for the default period, pinned to the print date so reruns are deterministic."""

from pyspark.sql import DataFrame, SparkSession

from rotaledger.defaults import REPORT_DATE
from rotaledger.plans.statement.parts import statement_late_interest
from rotaledger.plans.statement.report import ticket_statement_report
from rotaledger.sources.tables import Source


def statement_as_of_print_date(spark: SparkSession, source: Source) -> DataFrame:
    """Run `ticket_statement_report` with `now` fixed to the print date."""
    return ticket_statement_report(spark, source, now=REPORT_DATE)


def late_interest_as_of_print_date(spark: SparkSession, source: Source) -> DataFrame:
    """Run `statement_late_interest` with `now` fixed to the print date."""
    return statement_late_interest(spark, source, now=REPORT_DATE)
