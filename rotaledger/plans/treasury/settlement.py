"""Group settlement: how auctioned pots were allocated and whether collections cover them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, max_by, zeroifnull

from rotaledger.defaults import CUTOFF
from rotaledger.functions.dates import DateLike
from rotaledger.ledger.auctions import auctions_held, has_winning_bid, winning_discount
from rotaledger.ledger.payments import get_payouts_as_of, get_receipts_as_of
from rotaledger.operators.joins import AggregationSpec, aggregate_tables_by_key
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source, Tables


def group_settlement(
    spark: SparkSession, source: Source, *, as_of: DateLike = CUTOFF
) -> DataFrame:
    """Split each group's auctioned pots into prizes, dividends and commission as of the cutoff.

    The winner receives the pot minus the discount. The discount pays every ticket's dividend, and
    the remainder is the fund's commission. Won auctions are deduplicated per installment, keeping
    the highest `auction_id`. `prizes_owed` is the prize amount not yet paid out, and `surplus` is
    collections minus prizes and commission. Nulls are treated as 0.
    """
    tables = Tables(spark, source)
    wins = (
        auctions_held(tables, as_of)
        .filter(isnotnull("installno") & has_winning_bid())
        .groupBy("groupid", "installno")
        .agg(
            max_by(winning_discount(), "auction_id").alias("discount"),
            max_by("dividend", "auction_id").alias("dividend"),
        )
    )
    group_totals = aggregate_tables_by_key(
        ["groupid"],
        AggregationSpec(
            wins,
            {"auction_count": "1", "discounts": "discount", "per_ticket": "dividend"},
        ),
        AggregationSpec(
            get_receipts_as_of(tables, as_of), {"collected": "credit_value"}
        ),
        AggregationSpec(get_payouts_as_of(tables, as_of), {"paid_out": "debit_value"}),
    )
    accounts = tables.groups.join(group_totals, "groupid", "left").withColumns(
        {
            name: zeroifnull(name)
            for name in ["pot", "duration", *group_totals.columns[1:]]
        }
    )
    return select_and_cast(
        accounts.selectExpr(
            "*",
            "groupid AS group_id",
            "auction_count * pot - discounts AS prizes",
            "per_ticket * duration AS dividends",
            "discounts - dividends AS commission",
            "prizes - paid_out AS prizes_owed",
            "collected - prizes - commission AS surplus",
        ),
        """group_id bigint, auction_count bigint, prizes decimal(30,2), dividends decimal(30,2),
        commission decimal(30,2), collected decimal(30,2), paid_out decimal(30,2),
        prizes_owed decimal(30,2), surplus decimal(30,2)""",
    )
