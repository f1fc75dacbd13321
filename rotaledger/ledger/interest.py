"""Late interest on auctioned installments, both paid late and still unpaid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct, zeroifnull

from rotaledger.functions.dates import (
    DateLike,
    resolve_accrual_end,
    days_between,
    instant,
)
from rotaledger.functions.money import percent_to_fraction, simple_interest, total
from rotaledger.ledger.auctions import auctions_held
from rotaledger.ledger.coverage import aggregate_unpaid_installments
from rotaledger.ledger.payments import filter_covering_receipts
from rotaledger.ledger.roster import holder_rows
from rotaledger.ledger.terms import ACCOUNT_KEY, TICKET_KEY, HAS_TICKET_KEY
from rotaledger.operators.joins import lookup, union_all
from rotaledger.operators.ranges import interval_join
from rotaledger.sources.folders import materialize
from rotaledger.sources.tables import Tables

# The only holder columns that affect the interest calculation.
_RATE_COLUMNS = ["pct", "prized_rate", "regular_rate"]
_TERM_COLUMNS = [*TICKET_KEY, *_RATE_COLUMNS]
_TOTAL_COLUMNS = ("total_late_days", "total_interest")

# Ticket number for keys containing a null: their installments still count but match no receipt.
_NO_TICKET_SENTINEL = 2**32

# With bins of 8 installments, each receipt is shuffled about once instead of once per installment.
_GRID_SIZE = 3


def compute_account_interest(
    tables: Tables,
    coverage_bitmaps: DataFrame,
    wins: DataFrame,
    as_of: DateLike | None,
    now: DateLike | None,
) -> DataFrame:
    """Compute `total_late_days` and `total_interest` for each current holder's account.

    The totals sum one line item per combination of holder, auction up to the cutoff, covering
    receipt (of any date) and winning bid, so overlapping receipts and repeated wins count multiple
    times. Days late run from the auction to the receipt, or to the cutoff if there is no receipt.
    A winner pays the prized rate unless its receipt ends at or before the installment it won.
    Unpaid installments at the regular rate accrue interest until `now`, although their days late
    stop at the cutoff. Without a cutoff, both run until `now`, which defaults to the current time.
    `coverage_bitmaps` comes from `build_coverage_bitmaps` and `wins` from `get_ticket_wins`.

    Interest is rounded per line item, so it cannot be derived from sums. Instead, identical line
    items are counted and their interest is computed once: per ticket and terms if paid, and per
    equivalence class (same group, terms and unpaid installments) if unpaid.
    """
    auctions = materialize(
        _get_days_since_auctions(tables, as_of, resolve_accrual_end(now, as_of))
    )
    holders = holder_rows(tables).select(
        struct(*ACCOUNT_KEY).alias("account"),
        "groupid",
        expr(f"if({HAS_TICKET_KEY}, tktno, {_NO_TICKET_SENTINEL}) AS tktno"),
        expr("coalesce(tkt_suffix, '') AS tkt_suffix"),
        expr("coalesce(pct, 0BD) AS pct"),
        percent_to_fraction("coalesce(pm_late_fee_perc, 0)").alias("prized_rate"),
        percent_to_fraction("coalesce(npm_late_fee_perc, 0)").alias("regular_rate"),
    )
    groups = tables.groups.select("groupid", "pot", "duration")
    terms = holders.select(*_TERM_COLUMNS).distinct().join(groups, "groupid")
    late_payments = _get_late_payments(auctions, tables.receipts, wins).join(
        terms, TICKET_KEY
    )
    late_payments = late_payments.select(
        *_TERM_COLUMNS, "copies", "days", _interest_expr().alias("interest")
    )
    totals_by_terms = (
        union_all(
            [
                late_payments,
                _compute_unpaid_interest(terms, auctions, coverage_bitmaps, wins),
            ]
        )
        .groupBy(*_TERM_COLUMNS)
        .agg(
            expr("sum(copies * days) AS total_late_days"),
            expr("sum(copies * interest) AS total_interest"),
        )
    )
    return (
        lookup(holders, totals_by_terms, _TERM_COLUMNS)
        .select("account.*", *_TOTAL_COLUMNS)
        .groupBy(*ACCOUNT_KEY)
        .agg(*(total(name).alias(name) for name in _TOTAL_COLUMNS))
    )


def with_late_interest(holders: DataFrame, interest: DataFrame) -> DataFrame:
    """Join `compute_account_interest` totals to holders, using 0 if the account key has a null."""
    totals = lookup(holders, interest, ACCOUNT_KEY)
    return totals.withColumns({name: zeroifnull(name) for name in _TOTAL_COLUMNS})


def _get_days_since_auctions(
    tables: Tables, as_of: DateLike | None, now: DateLike
) -> DataFrame:
    """Return auction counts as of the cutoff, with the days elapsed to the cutoff and to `now`."""
    return (
        auctions_held(tables, as_of)
        .groupBy("groupid", "installno", "auctiondate")
        .agg(
            count("*").alias("auction_count"),
            days_between("auctiondate", instant(now if as_of is None else as_of)).alias(
                "days"
            ),
            days_between("auctiondate", instant(now)).alias("days_until_now"),
        )
    )


def _interest_expr() -> Column:
    rate = "if(is_prized, prized_rate, regular_rate)"
    return simple_interest("pot * pct", rate, "days_charged", parts="duration")


def _get_late_payments(
    auctions: DataFrame, receipts: DataFrame, wins: DataFrame
) -> DataFrame:
    """Count late payment lines as `copies` by ticket, `is_prized`, `days` and `days_charged`."""
    interval_columns = ("installno", "installfrom", "installto")
    return (
        interval_join(
            auctions,
            filter_covering_receipts(receipts),
            ["groupid"],
            *interval_columns,
            grid=_GRID_SIZE,
        )
        .withColumn(
            "days", coalesce(days_between("auctiondate", "receipt_date"), "days")
        )
        .filter("days > 0 OR days = 0 AND receipt_date IS NULL")
        .join(wins, TICKET_KEY, "left")
        .selectExpr(
            "*",
            "won_at IS NOT NULL AND installto > won_at AS is_prized",
            "if(is_prized OR receipt_date IS NOT NULL, days, days_until_now) AS days_charged",
        )
        .groupBy(*TICKET_KEY, "is_prized", "days", "days_charged")
        .agg(expr("sum(auction_count * coalesce(win_count, 1)) AS copies"))
    )


def _compute_unpaid_interest(
    terms: DataFrame, auctions: DataFrame, coverage_bitmaps: DataFrame, wins: DataFrame
) -> DataFrame:
    """Return partial sums of unpaid `days` and `interest` per ticket, to multiply by `copies`."""
    tickets = terms.join(wins, TICKET_KEY, "left").selectExpr(
        *terms.columns,
        "won_at IS NOT NULL AS is_prized",
        "coalesce(win_count, 1) AS copies",
    )
    return aggregate_unpaid_installments(
        tickets,
        auctions.filter("days >= 0"),
        coverage_bitmaps,
        [*_RATE_COLUMNS, "pot", "duration", "is_prized"],
        lambda lines: lines.selectExpr(
            "*", "if(is_prized, days, days_until_now) AS days_charged"
        ),
        expr("sum(auction_count * days) AS days"),
        F.sum(col("auction_count") * _interest_expr()).alias("interest"),
    ).select(*_TERM_COLUMNS, "copies", "days", "interest")
