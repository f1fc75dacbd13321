"""JSON export of member statements."""

from pyspark.sql import DataFrame, SparkSession

from rotaledger.defaults import CUTOFF
from rotaledger.functions.dates import DateLike
from rotaledger.ledger.payments import aggregate_receipts_by_ticket
from rotaledger.ledger.roster import holder_rows
from rotaledger.ledger.terms import TICKET_KEY
from rotaledger.operators.joins import lookup
from rotaledger.sources.documents import ROW_ELEMENTS, JsonDocuments
from rotaledger.sources.folders import create_scratch_folder
from rotaledger.sources.tables import Source, Tables

MEMBER_FIELDS = "member_id bigint, member_name string"
TICKET_FIELDS = """holder_id bigint, groupid bigint, tktno int, tkt_suffix string,
    paid_through int, received decimal(30,2)"""


def member_statement_json_export(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    as_of: DateLike = CUTOFF,
    row_tickets: int = ROW_ELEMENTS,
) -> DataFrame:
    """Write one JSON line per member with their current tickets, then read back the export.

    Rows are limited to `row_tickets` tickets on both write and read. Documents for members over
    that limit, such as the house account, are streamed; see `JsonDocuments`.
    """
    tables = Tables(spark, source)
    tickets = lookup(
        holder_rows(tables), aggregate_receipts_by_ticket(tables, as_of), TICKET_KEY
    )
    folder = folder or create_scratch_folder(spark, "statements")
    export = JsonDocuments(spark, folder, MEMBER_FIELDS, "tickets", TICKET_FIELDS)
    export.write_lists(tables.members, tickets, row_tickets)
    return export.read_elements("ticket_index")
