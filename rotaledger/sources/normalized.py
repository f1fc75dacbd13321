"""Read ledger tables from a normalized accounting system with separate child tables."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit, struct

from rotaledger.sources.schemas import SCHEMAS, TableSchema
from rotaledger.sources.tables import TableSource, conform_to_schema

_ACCOUNT_COLUMN_RENAMES = {
    "group_id": "groupid",
    "tkt_no": "tktno",
    "ticket_no": "tktno",
}

# Schemas of the accounting system's tables, keyed by unprefixed table name.
NORMALIZED_SCHEMAS = {
    "branch": TableSchema(
        "id bigint, name string", {"id": "branch_id", "name": "branch_name"}
    ),
    "area": TableSchema("id bigint, areaname string, branch_id bigint, is_active int"),
    "member": TableSchema(
        """id bigint, name string, area_id bigint, area_name string, fcno bigint,
        mapped_phone string, is_active int""",
        {"name": "member_name"},
    ),
    "group_new": TableSchema(
        """id bigint, groupno string, branchid bigint, duration int, emdue decimal(15,2),
        amount decimal(15,2), is_finished int, is_active int, group_registered_or_not int,
        last_auction_date date"""
    ),
    "group_agr": TableSchema("id bigint, groupid bigint, is_active int"),
    "group_auction": TableSchema(
        "group_id bigint, firstauctiondate date, is_active int", {"group_id": "groupid"}
    ),
    "group_member": TableSchema(
        """id bigint, groupid bigint, memberid bigint, tktno int, tkt_suffix string,
        tkt_percentage decimal(5,2), emdue decimal(15,2), active_tkt int, is_active int,
        late_interest_option string, pm_late_fee_perc decimal(5,2),
        npm_late_fee_perc decimal(5,2)"""
    ),
    "group_member_transfer": TableSchema(SCHEMAS["transfers"].columns),
    "group_member_transfer_members": TableSchema(
        """group_id bigint, member_id bigint, tkt_no int, tkt_suffix string, joining_date date,
        is_active int""",
        _ACCOUNT_COLUMN_RENAMES,
    ),
    "chit_estimate": TableSchema(SCHEMAS["estimates"].columns),
    "auction_entry": TableSchema(
        """id bigint, groupid bigint, installno int, auctiondate timestamp_ntz,
        dividend decimal(15,2), dividend_for int, is_active int"""
    ),
    "auction_member_detail": TableSchema(
        """auctionentryid bigint, groupid bigint, tktno int, tkt_suffix string, installno int,
        maxaucdisc decimal(15,2), is_prizedmember int, is_active int""",
        {"auctionentryid": "auction_id"},
    ),
    "chit_receipt": TableSchema(
        """id bigint, group_member_id bigint, groupid bigint, tktno int, tkt_suffix string,
        installfrom int, installto int, date timestamp_ntz, credit_value decimal(15,2),
        is_active int""",
        {"date": "receipt_date"},
    ),
    "chit_payment": TableSchema(
        """groupid bigint, tktno int, tkt_suffix string, installment_no int, date timestamp_ntz,
        debit_value decimal(15,2), is_active int""",
        {"date": "payout_date"},
    ),
    "chit_advance": TableSchema(
        """group_id bigint, member_id bigint, tkt_no int, tkt_suffix string, inst_no int,
        type string, is_active int""",
        {**_ACCOUNT_COLUMN_RENAMES, "type": "advance_type"},
    ),
    "chit_late_fee": TableSchema(
        "id bigint, date date", {"id": "chit_late_fee_id", "date": "fee_date"}
    ),
    "chit_late_fee_detail": TableSchema(
        """chit_late_fee_id bigint, group_id bigint, member_id bigint, ticket_no int,
        tkt_suffix string, amount decimal(15,2)""",
        _ACCOUNT_COLUMN_RENAMES,
    ),
    "running_account": TableSchema(
        """group_member_id bigint, group_id bigint, member_id bigint, ticket_no int,
        tkt_suffix string, transaction_date timestamp_ntz, credit decimal(15,2),
        debit decimal(15,2), is_active int"""
    ),
}

# Maps each library table to its flat source table.
FLAT_TABLE_NAMES = {
    "areas": "area",
    "members": "member",
    "chit_groups": "group_new",
    "holders": "group_member",
    "transfers": "group_member_transfer",
    "estimates": "chit_estimate",
    "auctions": "auction_entry",
    "receipts": "chit_receipt",
    "payouts": "chit_payment",
    "running_account": "running_account",
}

_BRANCH_COLUMNS = {"areas": "branch_id", "chit_groups": "branchid"}


class ChildTable(NamedTuple):
    """The flat source table of an array column, with its parent table and canonical join keys."""

    flat_name: str
    parent: str
    keys: tuple[str, ...]


_ACCOUNT_KEY = ("groupid", "tktno", "tkt_suffix", "member_id")

CHILD_TABLES = {
    "agreements": ChildTable("group_agr", "chit_groups", ("groupid",)),
    "setups": ChildTable("group_auction", "chit_groups", ("groupid",)),
    "joinings": ChildTable("group_member_transfer_members", "holders", _ACCOUNT_KEY),
    "advances": ChildTable("chit_advance", "holders", _ACCOUNT_KEY),
    "late_fees": ChildTable("chit_late_fee_detail", "holders", _ACCOUNT_KEY),
    "bids": ChildTable("auction_member_detail", "auctions", ("auction_id",)),
}


@dataclass(frozen=True)
class NormalizedSource:
    """A source that builds ledger tables from another source's flat `NORMALIZED_SCHEMAS` tables.

    Reports aggregate `child_rows` directly. Other jobs read child rows as an array column on the
    parent, which must fit in a single row, as with other sources; Spark prunes the join for any
    unused array. A bid retains its own `groupid` only in `child_rows`. Branch names are joined
    in. The source system does not record entry timestamps, so `entered_at` is null.
    """

    flat: TableSource

    def read(self, spark: SparkSession, name: str, columns: str) -> DataFrame:
        if name not in FLAT_TABLE_NAMES:
            raise KeyError(f"the bookkeeping system has no table for {name}")
        df = self._table(spark, FLAT_TABLE_NAMES[name]).withColumn(
            "entered_at", lit(None)
        )
        if branch_key := _BRANCH_COLUMNS.get(name):
            branches = self._table(spark, "branch").withColumnRenamed(
                "branch_id", branch_key
            )
            df = df.join(branches, branch_key, "left")
        df = df.withColumns(
            {new: col(old) for old, new in SCHEMAS[name].renames.items()}
        )
        for array_column, child in CHILD_TABLES.items():
            if child.parent == name:
                element = col("child").dropFields("groupid")
                grouped_children = self.child_rows(spark, array_column).groupBy(
                    *child.keys
                )
                child_arrays = grouped_children.agg(
                    collect_list(element).alias(array_column)
                )
                df = df.join(child_arrays, list(child.keys), "left")
        return conform_to_schema(df, name, columns)

    def child_rows(self, spark: SparkSession, array_column: str) -> DataFrame:
        """Return one row per array element: the parent join keys, then a `child` struct."""
        flat_name, _, join_keys = CHILD_TABLES[array_column]
        df = self._table(spark, flat_name)
        if array_column == "late_fees":
            vouchers = self._table(spark, "chit_late_fee")
            df = vouchers.join(df, "chit_late_fee_id").drop("chit_late_fee_id")
        fields = (column for column in df.columns if column not in join_keys)
        return df.select(*join_keys, struct(*fields).alias("child"))

    def _table(self, spark: SparkSession, name: str) -> DataFrame:
        schema = NORMALIZED_SCHEMAS[name]
        return self.flat.read(spark, name, schema.columns).withColumnsRenamed(
            schema.renames
        )
