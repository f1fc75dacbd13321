"""Holder positions as of a cutoff: amount owed to the group, amount saved and dividend due."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, lead

from rotaledger.functions.dates import DateLike, is_on_or_before
from rotaledger.functions.money import cap_at
from rotaledger.ledger.auctions import get_auction_progress, auctions_held, winning_bids
from rotaledger.ledger.coverage import build_coverage_bitmaps, get_paid_installments
from rotaledger.ledger.payments import (
    get_payout_metrics,
    get_payouts_as_of,
    get_receipt_metrics,
    get_receipts_as_of,
)
from rotaledger.ledger.roster import holder_rows, join_groups, join_members
from rotaledger.ledger.terms import IS_ACTIVE, TICKET_KEY, HAS_TICKET_KEY
from rotaledger.ledger.transfers import with_times_counted
from rotaledger.operators.joins import AggregationSpec, lookup, aggregate_tables_by_key
from rotaledger.sources.tables import Tables

_UNCLAIMED_DIVIDEND_EXPR = """held_weight
    * CAST(coalesce(declared_dividend, 0) - coalesce(claimed_dividend, 0) AS decimal(30,2))"""


def get_wins_as_of(tables: Tables, as_of: DateLike) -> DataFrame:
    """Return winning bids from auctions on or before the cutoff, including inactive auctions."""
    return winning_bids(tables).filter(is_on_or_before("auctiondate", as_of))


def join_payouts_to_wins(tables: Tables, as_of: DateLike) -> DataFrame:
    """Join active payouts to wins on the ticket key, both as of the cutoff.

    Returns one row per (payout, win) pair, with the amount in `payout`.
    """
    wins = get_wins_as_of(tables, as_of).select(*TICKET_KEY, "auction_id")
    return (
        get_payouts_as_of(tables, as_of)
        .join(wins, TICKET_KEY)
        .withColumnRenamed("debit_value", "payout")
    )


def compute_positions(tables: Tables, as_of: DateLike) -> DataFrame:
    """Compute the position of each active holder row with a matching member and an active group.

    Former holders are included. Before the prize payout, `saved` is the value of the holder's
    settled installments, and a current holder that has won is debited the `discount`. After the
    payout, `owing` is the amount due for the rest of the term. Installments paid ahead of their
    auctions are not yet settled and are counted in `installments_ahead`.
    """
    holders = join_members(holder_rows(tables, IS_ACTIVE), tables.members)
    return _with_position(holders, tables.groups.filter(IS_ACTIVE), tables, as_of)


def compute_position_totals(tables: Tables, as_of: DateLike) -> DataFrame:
    """Return the rows of `compute_positions` with the columns added by `with_bookings`."""
    holders = with_weights(
        join_members(holder_rows(tables, IS_ACTIVE), tables.members), tables, as_of
    )
    return with_bookings(holders, tables.groups.filter(IS_ACTIVE), tables, as_of)


def with_weights(holders: DataFrame, tables: Tables, as_of: DateLike) -> DataFrame:
    """Add ticket weights to holder rows. See `get_holder_classes` for their definitions."""
    return lookup(holders, _get_ticket_weights(tables, as_of), TICKET_KEY)


def get_holder_classes(tables: Tables, as_of: DateLike) -> DataFrame:
    """Group active holder rows into equivalence classes that share the same position.

    The grouping key is the ticket, `active_tkt`, `pct` and `has_member`; `row_count` is the class
    size. `holder_count` counts the ticket's holders as of the cutoff, and `peers` counts those with
    the same `active_tkt`. `held_weight` is `holder_count` times the first holder's `pct`; `weight`
    is the same calculation over all of the ticket's active rows. A ticket has few classes
    regardless of its row count, so the window partitions stay small.
    """
    holders = with_times_counted(holder_rows(tables, IS_ACTIVE), tables, as_of)
    known_members = tables.members.selectExpr("member_id", "true AS has_member")
    ticket_partition = f"PARTITION BY {', '.join(TICKET_KEY)}"
    return (
        holders.join(known_members, "member_id", "left")
        .groupBy(*TICKET_KEY, "active_tkt", "pct", "has_member")
        .agg(
            expr("count(*) AS row_count"),
            expr("min(holder_id) AS first_row"),
            expr("sum(times_counted) AS counted"),
            expr("min(holder_id) FILTER (WHERE times_counted > 0) AS first_counted"),
        )
        .selectExpr(
            "* EXCEPT (first_row, counted, first_counted)",
            f"sum(counted) OVER ({ticket_partition}) AS holder_count",
            f"sum(row_count) OVER ({ticket_partition}) * min_by(pct, first_row) OVER ({ticket_partition}) AS weight",
            f"min_by(pct, first_counted) OVER ({ticket_partition}) AS held_pct",
            "counted",
        )
        .selectExpr(
            "* EXCEPT (held_pct, counted)",
            "holder_count * held_pct AS held_weight",
            f"sum(counted) OVER ({ticket_partition}, active_tkt) AS peers",
        )
    )


def with_bookings(
    holders: DataFrame, groups: DataFrame, tables: Tables, as_of: DateLike
) -> DataFrame:
    """Add the `debit`, `credit` and `dividend` each weighted holder row contributes to its group.

    A holder is booked once per (win, payout) pair of its ticket, or once if there are none. The
    pairs are counted rather than expanded into rows. When the debit includes a discount, it is the
    maximum over `discount_count` winning bids.
    """
    extra_metrics = get_payout_metrics(tables, as_of), _get_claimed_dividend_metrics(
        tables, as_of
    )
    positions = _with_position(holders, groups, tables, as_of, *extra_metrics)
    return with_advance_value(positions, tables, as_of).selectExpr(
        "*",
        "greatest(win_count * payout_count, 1) AS bookings",
        "nullif(win_count * valued_count, 0) AS drawn",
        "nullif(bookings - coalesce(drawn, 0), 0) AS undrawn",
        "if(active_tkt = 1 AND undrawn > 0, win_count, NULL) AS discount_count",
        f"{_null_safe_add('drawn * owing', 'undrawn * discount')} AS debit",
        f"{_null_safe_add('drawn * 0', 'undrawn * saved')} AS credit",
        f"""bookings * if(installments_ahead > 0, advance_value, coalesce({_UNCLAIMED_DIVIDEND_EXPR}, 0))
            AS dividend""",
    )


def with_advance_value(
    holders: DataFrame, tables: Tables, as_of: DateLike
) -> DataFrame:
    """Add the value of prepaid installments, net of future dividends, to weighted positions.

    `prepaid_dividend` counts once per active holder row of the ticket, using the first row's `pct`.
    """
    range_condition = expr("""groupid = step_group AND paid_through >= step_from
           AND (step_to IS NULL OR paid_through < step_to)""")
    return holders.join(
        _get_cumulative_future_dividends(tables, as_of), range_condition, "left"
    ).selectExpr(
        "* EXCEPT (step_group, step_from, step_to, future_dividend)",
        "coalesce(future_dividend * weight, 0) AS prepaid_dividend",
        "installments_ahead * share - prepaid_dividend AS advance_value",
    )


def compute_unclaimed_dividends(tables: Tables, as_of: DateLike) -> DataFrame:
    """Compute each ticket's declared dividend on unpaid installments as of the cutoff.

    The dividend counts once per holder of the ticket at the cutoff, using the first holder's `pct`.
    """
    held_tickets = _get_ticket_weights(tables, as_of).filter(
        f"{HAS_TICKET_KEY} AND holder_count > 0"
    )
    declared_dividends = lookup(
        held_tickets, get_auction_progress(tables, as_of), ["groupid"], "inner"
    )
    return (
        lookup(
            declared_dividends,
            aggregate_tables_by_key(
                TICKET_KEY, _get_claimed_dividend_metrics(tables, as_of)
            ),
            TICKET_KEY,
        )
        .selectExpr(
            *TICKET_KEY,
            "holder_count",
            "auctions_held - coalesce(claimed_count, 0) AS auction_count",
            f"{_UNCLAIMED_DIVIDEND_EXPR} AS unclaimed_dividend",
        )
        .filter("auction_count > 0")
    )


def _get_ticket_weights(tables: Tables, as_of: DateLike) -> DataFrame:
    holder_classes = get_holder_classes(tables, as_of)
    return holder_classes.select(
        *TICKET_KEY, "holder_count", "weight", "held_weight"
    ).distinct()


def _with_position(
    holders: DataFrame,
    groups: DataFrame,
    tables: Tables,
    as_of: DateLike,
    *extra_metrics: AggregationSpec,
) -> DataFrame:
    groups = groups.join(get_auction_progress(tables, as_of), "groupid", "left")
    win_metrics = AggregationSpec(
        get_wins_as_of(tables, as_of),
        sums={"win_count": "1"},
        highest={"best": "maxaucdisc"},
    )
    ticket_metrics = aggregate_tables_by_key(
        TICKET_KEY,
        get_receipt_metrics(get_receipts_as_of(tables, as_of)),
        win_metrics,
        *extra_metrics,
    )
    return (
        join_groups(lookup(holders, ticket_metrics, TICKET_KEY), groups)
        .withColumn(
            "settled", cap_at("paid_through", "auctioned_through").cast("bigint")
        )
        .selectExpr(
            "* EXCEPT (best)",
            "share * settled AS saved",
            "share * (duration - settled) AS owing",
            "if(active_tkt = 1, best, NULL) AS discount",
            "coalesce(paid_through, 0L) - coalesce(auctioned_through, 0L) AS installments_ahead",
        )
    )


def _get_claimed_dividend_metrics(tables: Tables, as_of: DateLike) -> AggregationSpec:
    """Return the aggregation spec for declared dividends on paid installments as of the cutoff."""
    declared_dividends = (
        auctions_held(tables, as_of)
        .groupBy("groupid", expr("dividend_for AS installno"))
        .agg(count("*").alias("auction_count"), F.sum("dividend").alias("dividend"))
    )
    claimed_dividends = get_paid_installments(
        declared_dividends, build_coverage_bitmaps(get_receipts_as_of(tables, as_of))
    )
    return AggregationSpec(
        claimed_dividends,
        sums={"claimed_count": "auction_count", "claimed_dividend": "dividend"},
    )


def _get_cumulative_future_dividends(tables: Tables, as_of: DateLike) -> DataFrame:
    """Return each group's running total of future dividends, by the installment they apply to.

    Future dividends are those beyond the auctions held as of the cutoff. The installment ranges do
    not overlap, so a ticket gets its full total from a single matching row.
    """
    installment_dividends = (
        auctions_held(tables)
        .groupBy("groupid", "dividend_for")
        .agg(
            F.sum("dividend").alias("dividend"),
            bool_or(is_on_or_before("auctiondate", as_of)).alias("declared"),
        )
    )
    group_window = Window.partitionBy("groupid")
    ordered_window = group_window.orderBy("dividend_for")
    last_declared_installment = expr("max(if(declared, dividend_for, NULL))").over(
        group_window
    )
    return (
        installment_dividends.withColumn("reach", last_declared_installment)
        .filter("dividend_for > reach")
        .select(
            expr("groupid AS step_group"),
            expr("dividend_for AS step_from"),
            lead("dividend_for").over(ordered_window).alias("step_to"),
            F.sum("dividend").over(ordered_window).alias("future_dividend"),
        )
    )


def _null_safe_add(left: str, right: str) -> str:
    """Build SQL that adds two terms like SUM: nulls are ignored unless both terms are null.

    The casts are required because Spark reduces the scale when unifying two wide decimal types.
    """
    left, right = (f"CAST({term} AS decimal(36,6))" for term in (left, right))
    return f"coalesce({left} + {right}, {left}, {right})"
