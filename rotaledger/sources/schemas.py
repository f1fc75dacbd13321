"""Declared schemas of the input tables and the canonical column names applied on load."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


@cache
def parse_schema(columns: str) -> StructType:
    """Parse a DDL string such as `id bigint, name string` into a StructType."""
    return StructType.fromDDL(columns)


def select_and_cast(df: DataFrame, columns: str) -> DataFrame:
    """Select and cast the listed columns, in that order. A missing column is an error."""
    return df.selectExpr(
        *(
            f"CAST(`{column.name}` AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in parse_schema(columns)
        )
    )


def create_summary_df(
    spark: SparkSession, rows: Sequence[tuple], columns: str
) -> DataFrame:
    """Create a small job summary DataFrame from literals, so no Python worker is needed."""
    schema = parse_schema(columns)
    structs = [
        struct(
            *(
                lit(value).cast(f.dataType).alias(f.name)
                for value, f in zip(row, schema)
            )
        )
        for row in rows
    ]
    struct_array = array(*structs).cast(ArrayType(schema))
    return spark.range(1, numPartitions=1).select(inline(struct_array))


@dataclass(frozen=True)
class TableSchema:
    """A table's source schema and a mapping from source to canonical column names."""

    columns: str
    renames: Mapping[str, str] = field(default_factory=dict)


SCHEMAS = {
    "areas": TableSchema(
        "id bigint, areaname string, branch_id bigint, branch_name string, is_active int",
        {"id": "area_id", "areaname": "area_name", "branch_name": "office_branch_name"},
    ),
    "members": TableSchema(
        """id bigint, member_name string, area_id bigint, area_name string, fcno bigint,
        mapped_phone string, is_active int""",
        {"id": "member_id", "area_name": "member_area_name"},
    ),
    "chit_groups": TableSchema(
        """id bigint, groupno string, branchid bigint, branch_name string, duration int,
        emdue decimal(15,2), amount decimal(15,2), is_finished int, is_active int,
        group_registered_or_not int, last_auction_date date,
        agreements array<struct<id: bigint, is_active: int>>,
        setups array<struct<firstauctiondate: date, is_active: int>>""",
        {"id": "groupid", "amount": "pot", "branch_name": "office_branch_name"},
    ),
    "holders": TableSchema(
        """id bigint, groupid bigint, memberid bigint, tktno int, tkt_suffix string,
        tkt_percentage decimal(5,2), emdue decimal(15,2), active_tkt int, is_active int,
        late_interest_option string, pm_late_fee_perc decimal(5,2),
        npm_late_fee_perc decimal(5,2),
        joinings array<struct<joining_date: date, is_active: int>>,
        advances array<struct<inst_no: int, advance_type: string, is_active: int>>,
        late_fees array<struct<fee_date: date, amount: decimal(15,2)>>""",
        {"id": "holder_id", "memberid": "member_id", "emdue": "own_emdue"},
    ),
    "transfers": TableSchema(
        """id bigint, group_member_id bigint, groupid bigint, old_tktno int, tkt_suffix string,
        newmember_id bigint, newmem_joiningdate date, is_active int""",
        {
            "id": "transfer_id",
            "group_member_id": "holder_id",
            "old_tktno": "tktno",
            "newmem_joiningdate": "joining_date",
        },
    ),
    "estimates": TableSchema(
        "groupid bigint, instno int, auctiondate date, dueamount decimal(15,2)",
        {"instno": "installno"},
    ),
    "auctions": TableSchema(
        """id bigint, groupid bigint, installno int, auctiondate timestamp_ntz,
        dividend decimal(15,2), dividend_for int, is_active int,
        bids array<struct<tktno: int, tkt_suffix: string, installno: int,
            maxaucdisc: decimal(15,2), is_prizedmember: int, is_active: int>>""",
        {"id": "auction_id"},
    ),
    "receipts": TableSchema(
        """id bigint, group_member_id bigint, groupid bigint, tktno int, tkt_suffix string,
        installfrom int, installto int, receipt_date timestamp_ntz, credit_value decimal(15,2),
        is_active int, entered_at timestamp_ntz""",
        {"id": "receipt_id", "group_member_id": "holder_id"},
    ),
    "payouts": TableSchema(
        """groupid bigint, tktno int, tkt_suffix string, installment_no int,
        payout_date timestamp_ntz, debit_value decimal(15,2), is_active int"""
    ),
    "running_account": TableSchema(
        """group_member_id bigint, group_id bigint, member_id bigint, ticket_no int,
        tkt_suffix string, transaction_date timestamp_ntz, credit decimal(15,2),
        debit decimal(15,2), is_active int, entered_at timestamp_ntz""",
        {"group_member_id": "holder_id", "group_id": "groupid", "ticket_no": "tktno"},
    ),
    "shop_products": TableSchema(
        """product_id bigint, product_name string, is_active int, category_ids array<bigint>,
        sku string, upc string, ean string, jan string, isbn string, mpn string,
        keywords array<string>"""
    ),
    "shop_requests": TableSchema(
        """request_id bigint, requested_at timestamp_ntz, store_id bigint, session_id string,
        user_group string, url string, route string, fired array<string>, setting_group string,
        post array<struct<setting_key: string, setting_value: string>>"""
    ),
    "customer": TableSchema(
        "c_custkey bigint, c_nationkey int",
        {"c_custkey": "customer_id", "c_nationkey": "country_id"},
    ),
    "nation": TableSchema(
        "n_nationkey int, n_regionkey int",
        {"n_nationkey": "country_id", "n_regionkey": "geo_zone_id"},
    ),
    "lineitem": TableSchema(
        "l_orderkey bigint, l_extendedprice double, l_discount double, l_tax double",
        {
            "l_orderkey": "order_id",
            "l_extendedprice": "price",
            "l_discount": "discount_rate",
            "l_tax": "tax_rate",
        },
    ),
}
