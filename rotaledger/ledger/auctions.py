"""Installments, dividends and winners derived from auctions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from rotaledger.functions.dates import DateLike, is_on_or_before
from rotaledger.ledger.terms import IS_ACTIVE, TICKET_KEY, HAS_TICKET_KEY
from rotaledger.sources.children import ChildCollection
from rotaledger.sources.tables import Tables

_WINNING_BIDS = "filter(bids, bid -> bid.is_active = 1 AND bid.is_prizedmember = 1)"


def auctions_held(tables: Tables, as_of: DateLike | None = None) -> DataFrame:
    """Return active auctions at or before `as_of`, or all active auctions if it is None."""
    return tables.auctions.filter(IS_ACTIVE).filter(
        is_on_or_before("auctiondate", as_of)
    )


def winning_bids(tables: Tables) -> DataFrame:
    """Return each winning bid with its auction columns, ticket, `bid_installno` and `maxaucdisc`.

    A bid from a flat table has its own `groupid`, which takes precedence over the auction's.
    """
    bids = ChildCollection(tables, "bids")
    if bids.are_flat:
        bids_df = bids.each(tables.whole("auctions")).withColumn(
            "groupid", col("child.groupid")
        )
        bids_df = tables.narrowed_like("auctions", bids_df)
    else:
        bids_df = bids.each(tables.auctions)
    return bids_df.filter(
        "child.is_active = 1 AND child.is_prizedmember = 1"
    ).selectExpr(
        "* EXCEPT (child)",
        "child.tktno",
        "child.tkt_suffix",
        "child.installno AS bid_installno",
        "child.maxaucdisc",
    )


def get_ticket_wins(tables: Tables, as_of: DateLike | None) -> DataFrame:
    """Summarize winning bids for statements as `win_count` per ticket, `won_at` and `discount`.

    `won_at` is null for cancelled auctions, and `discount` is null for those the cutoff excludes.
    """
    discount = when(
        is_on_or_before("auctiondate", as_of), zeroifnull("maxaucdisc")
    ).alias("discount")
    return (
        winning_bids(tables)
        .groupBy(
            *TICKET_KEY, expr(f"if({IS_ACTIVE}, installno, NULL) AS won_at"), discount
        )
        .agg(count("*").alias("win_count"))
    )


def get_winning_tickets(auctions: DataFrame) -> DataFrame:
    """Return one row per dated, active auction and distinct winning ticket. Supports streaming."""
    tickets_expr = (
        f"transform({_WINNING_BIDS}, bid -> struct(bid.tktno, bid.tkt_suffix))"
    )
    return (
        auctions.filter(f"{IS_ACTIVE} AND auctiondate IS NOT NULL")
        .selectExpr(
            "auction_id",
            "groupid",
            "installno",
            "auctiondate",
            f"inline(array_distinct({tickets_expr})) AS (tktno, tkt_suffix)",
        )
        .filter(HAS_TICKET_KEY)
    )


def has_winning_bid() -> Column:
    """Check whether an auction row has a winning bid."""
    return expr(f"array_size({_WINNING_BIDS}) > 0")


def winning_discount() -> Column:
    """Return the largest discount among an auction row's winning bids."""
    return expr(f"array_max({_WINNING_BIDS}.maxaucdisc)")


def build_installment_schedule(tables: Tables, **count_conditions: Column) -> DataFrame:
    """Build one row per group and installment that an active auction makes due or reduces.

    An auction makes its own installment due, and its dividend reduces another. Unpivoting these
    two roles handles both in one aggregation and avoids a self-join that would multiply rows.
    `auction_count` and `due_at` describe the first role, `dividend_count` and `dividend` the
    second. Each keyword argument adds a count of the auctions that make the installment due and
    match its condition.
    """
    unpivoted_df = tables.auctions.filter(IS_ACTIVE).selectExpr(
        "groupid",
        "auctiondate",
        "dividend",
        "stack(2, true, installno, false, dividend_for) AS (makes_due, installno)",
    )
    return (
        unpivoted_df.filter("makes_due OR installno IS NOT NULL")
        .groupBy("groupid", "installno")
        .agg(
            expr("count_if(makes_due) AS auction_count"),
            expr("min(auctiondate) FILTER (WHERE makes_due) AS due_at"),
            expr("count_if(NOT makes_due) AS dividend_count"),
            expr("sum(dividend) FILTER (WHERE NOT makes_due) AS dividend"),
            *(
                count_if(col("makes_due") & condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )


def get_auction_progress(tables: Tables, as_of: DateLike) -> DataFrame:
    """Return `auctions_held`, `declared_dividend` and `auctioned_through` per group.

    `auctioned_through` is the last installment that has a dividend.
    """
    return (
        auctions_held(tables, as_of)
        .groupBy("groupid")
        .agg(
            expr("count(*) AS auctions_held"),
            expr("sum(dividend) AS declared_dividend"),
            expr("max(dividend_for) AS auctioned_through"),
        )
    )


def get_dividends_to_date(tables: Tables, as_of: DateLike | None) -> DataFrame:
    """Return `dividend_to_date` per group, summing each held auction's installment dividends."""
    return (
        build_installment_schedule(tables, held=is_on_or_before("auctiondate", as_of))
        .filter("held > 0")
        .groupBy("groupid")
        .agg(expr("CAST(sum(held * dividend) AS decimal(30,2)) AS dividend_to_date"))
    )


def get_first_and_last_auctions(tables: Tables) -> DataFrame:
    """Return each group's first and last auction by `auction_id`, including inactive auctions."""
    return tables.auctions.groupBy("groupid").agg(
        F.min("auction_id").alias("first_auction_id"),
        min_by("auctiondate", "auction_id").alias("first_held_at"),
        F.max("auction_id").alias("last_auction_id"),
        max_by("auctiondate", "auction_id").alias("last_held_at"),
        max_by("installno", "auction_id").alias("last_installno"),
    )
