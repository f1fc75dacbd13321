"""Position and statement reports built directly from a ledger database's flat tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rotaledger.defaults import CUTOFF
from rotaledger.functions.dates import DateLike
from rotaledger.functions.money import total
from rotaledger.operators.joins import union_all
from rotaledger.plans.position import group_position_report
from rotaledger.plans.statement import ticket_statement_report
from rotaledger.sources.folders import create_scratch_folder
from rotaledger.sources.normalized import NormalizedSource
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.stored import StoredTable
from rotaledger.sources.tables import Source, as_source


def flat_ledger_reports(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    as_of: DateLike = CUTOFF,
    now: DateLike | None = None,
) -> DataFrame:
    """Write both full reports to `<folder>/<report>` and return a summary per group.

    The source must contain the tables in `NORMALIZED_SCHEMAS`; a `FolderSource` may prefix their
    names. A missing table or column fails the job before either report is written.
    """
    if not isinstance(source, NormalizedSource):
        source = NormalizedSource(as_source(source))
    reports = {
        "group_position_report": group_position_report(spark, source, as_of=as_of),
        "ticket_statement_report": ticket_statement_report(
            spark, source, as_of=as_of, now=now
        ),
    }
    folder = folder or create_scratch_folder(spark, "flat-reports")
    position_table, statement_table = output_tables = [
        StoredTable(spark, f"{folder}/{name}") for name in reports
    ]
    for table, report in zip(output_tables, reports.values()):
        table.write(report)

    statement_lines = statement_table.read().drop("credit", "dividend")
    statement_lines = statement_lines.withColumnRenamed("debit", "statement_debit")
    group_level_cols = (
        "office_branch_name",
        "debit",
        "credit",
        "dividend",
        "start_date",
    )
    sum_cols = ("statement_debit", "total_interest", "paid_interest")
    grouped = union_all([position_table.read(), statement_lines]).groupBy("group_id")
    return select_and_cast(
        grouped.agg(
            count("holder_id").alias("statement_rows"),
            *(F.max(name).alias(name) for name in group_level_cols),
            *(total(name).alias(name) for name in sum_cols),
        ),
        """group_id bigint, office_branch_name string, debit decimal(30,6), credit decimal(30,6),
        dividend decimal(30,6), statement_rows bigint, start_date date,
        statement_debit decimal(30,6), total_interest decimal(30,2), paid_interest decimal(30,2)""",
    )
