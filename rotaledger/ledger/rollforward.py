"""Per-ticket roll-forward over a period: opening arrears plus new dues minus payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by, zeroifnull

from rotaledger.functions.dates import (
    DateLike,
    as_date,
    validate_period,
    is_before,
    is_on_or_before,
    on_days,
    is_on_or_before_day,
)
from rotaledger.functions.money import clamp_zero, total
from rotaledger.ledger.auctions import build_installment_schedule, winning_bids
from rotaledger.ledger.coverage import with_coverage
from rotaledger.ledger.payments import get_receipts_as_of
from rotaledger.ledger.roster import holder_rows
from rotaledger.ledger.terms import TICKET_KEY, HAS_TICKET_KEY
from rotaledger.operators.joins import lookup
from rotaledger.sources.tables import Tables

_AMOUNT_COLUMNS = ("added", "prev_bal", "paid", "dividend", "pending_due")


def with_roll_forward(
    holders: DataFrame,
    tables: Tables,
    date_from: DateLike,
    date_to: DateLike,
    gross: bool,
) -> DataFrame:
    """Add each ticket's movements for the period to holder rows. Dues are net unless `gross`.

    - `prev_bal`: dues from earlier auctions not covered by a receipt before the period.
    - `added`: dues from auctions in the period, whether paid or not.
    - `paid`: amount received in the period.
    - `balance`: closing balance, floored at 0 so one ticket's advance never offsets another's debt.
    - `pending_due`, `dividend`, `first_pending`, `last_pending`: the dues, dividend and number
      range of installments unpaid at period end. A receipt after 00:00 on the last day is included
      in `paid` but does not yet cover its installments.
    """
    validate_period(date_from, date_to)
    holder_movements = lookup(
        holders,
        _compute_ticket_movements(tables, date_from, date_to, gross),
        TICKET_KEY,
    )
    zero_filled = holder_movements.withColumns(
        {name: zeroifnull(name) for name in _AMOUNT_COLUMNS}
    )
    return zero_filled.withColumn("balance", clamp_zero("added + prev_bal - paid"))


def _compute_ticket_movements(
    tables: Tables, date_from: DateLike, date_to: DateLike, gross: bool
) -> DataFrame:
    """Compute each ticket's movements for the period.

    All holder rows with `active_tkt = 1` are included, even soft-deleted duplicates. Each row owes
    its own `emdue`, scaled by the first row's `pct`, and is credited with the ticket's receipts.
    """
    holder_totals = (
        holder_rows(tables, f"active_tkt = 1 AND {HAS_TICKET_KEY}")
        .groupBy(*TICKET_KEY)
        .agg(
            count("*").alias("twins"),
            total("own_emdue").alias("twins_emdue"),
            min_by("pct", "holder_id").alias("pct"),
        )
    )
    schedule_totals = _compute_schedule_totals(
        holder_totals.select(*TICKET_KEY), tables, date_from, date_to
    )
    receipt_totals = (
        get_receipts_as_of(tables)
        .filter(on_days("receipt_date", date_from, date_to))
        .groupBy(*TICKET_KEY)
        .agg(F.sum("credit_value").alias("collected"))
    )

    def build_due_expr(category: str) -> str:
        dividend = "0" if gross else f"coalesce({category}_dividend, 0) * twins"
        return f"({category}_lines * twins_emdue - {dividend}) * pct"

    return (
        holder_totals.join(schedule_totals, TICKET_KEY, "left")
        .join(receipt_totals, TICKET_KEY, "left")
        .selectExpr(
            *TICKET_KEY,
            f"{build_due_expr('added')} AS added",
            f"{build_due_expr('opening')} AS prev_bal",
            f"{build_due_expr('pending')} AS pending_due",
            "collected * twins AS paid",
            "pending_dividend * twins * pct AS dividend",
            "first_pending",
            "last_pending",
        )
    )


def _compute_schedule_totals(
    tickets: DataFrame, tables: Tables, date_from: DateLike, date_to: DateLike
) -> DataFrame:
    """Aggregate opening, added and pending line counts and dividends per ticket in one pass.

    Each auction counts as one line per dividend applied to its installment, with a minimum of one.
    """
    schedule = build_installment_schedule(
        tables,
        held_before=is_before("auctiondate", as_date(date_from)),
        held_within=on_days("auctiondate", date_from, date_to),
    ).filter("held_before + held_within > 0")
    lines = with_coverage(
        tickets,
        schedule,
        tables.receipts,
        paid_at_start=is_before("receipt_date", date_from),
        paid_at_end=is_on_or_before("receipt_date", date_to),
    ).selectExpr(
        "*",
        "if(paid_at_start, 0, held_before) AS opening",
        "held_within AS added",
        "if(paid_at_end, 0, held_before + held_within) AS pending",
    )
    categories = ("opening", "added", "pending")
    return (
        lines.filter("opening + added + pending > 0")
        .groupBy(*TICKET_KEY)
        .agg(
            *(
                expr(f"sum({c} * greatest(dividend_count, 1)) AS {c}_lines")
                for c in categories
            ),
            *(
                expr(f"sum(nullif({c}, 0) * dividend) AS {c}_dividend")
                for c in categories
            ),
            expr("min(installno) FILTER (WHERE pending > 0) AS first_pending"),
            expr("max(installno) FILTER (WHERE pending > 0) AS last_pending"),
        )
    )


def with_prize_status(
    holders: DataFrame, tables: Tables, date_to: DateLike
) -> DataFrame:
    """Add `pending_label` and `prize_status` to `with_roll_forward` rows that include `duration`.

    A ticket is `Finished` when its last unpaid installment is the group's final installment, so a
    fully paid ticket is never marked `Finished`.
    """
    prize_flags = (
        winning_bids(tables)
        .filter(is_on_or_before_day("auctiondate", date_to))
        .groupBy(*TICKET_KEY)
        .agg(expr("max(bid_installno) > 0 AS is_prized"))
    )
    return lookup(holders, prize_flags, TICKET_KEY).selectExpr(
        "* EXCEPT (is_prized)",
        """if(first_pending = last_pending, CAST(first_pending AS string),
              concat(first_pending, '-', last_pending)) AS pending_label""",
        """CASE WHEN last_pending = duration THEN 'Finished'
                WHEN is_prized THEN 'Prized'
                ELSE 'Not Prized' END AS prize_status""",
    )
