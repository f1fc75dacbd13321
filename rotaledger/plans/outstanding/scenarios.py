"""What-if comparison of late-fee policies."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from rotaledger.defaults import CUTOFF
from rotaledger.functions.dates import DateLike, as_datetime, is_on_or_before, instant
from rotaledger.functions.money import total
from rotaledger.ledger.coverage import get_coverage_by_class
from rotaledger.ledger.estimates import (
    FEE_TERM_COLUMNS,
    FeePolicy,
    get_estimates_as_of,
    with_late_fees,
    with_payout_bounds,
)
from rotaledger.ledger.roster import get_current_tickets
from rotaledger.sources.schemas import select_and_cast
from rotaledger.sources.tables import Source, Tables


@dataclass(frozen=True)
class FeeScenario(FeePolicy):
    """A fee policy applied at a cutoff."""

    as_of: DateLike = CUTOFF


SCENARIOS = (
    FeeScenario("Y", "0.24", "0.12"),
    FeeScenario("N", "0.24", "0.12"),
    FeeScenario("Y", "0.18", "0.18"),
    FeeScenario("Y", "0.30", "0.10", as_of=date(2024, 9, 30)),
)


def late_fee_scenarios(
    spark: SparkSession, source: Source, *, scenarios: Sequence[FeeScenario] = SCENARIOS
) -> DataFrame:
    """Compute total late fees per branch and scenario, with scenarios numbered from 1.

    All scenarios share one pass over the source tables. Only installments unpaid at some cutoff
    are exploded per scenario, and only once for all tickets with the same terms and coverage.
    """
    if not scenarios:
        raise ValueError("give at least one scenario")
    tables = Tables(spark, source)
    cutoffs = sorted({as_datetime(scenario.as_of) for scenario in scenarios})
    paid_columns = {cutoff: f"paid_by_{index}" for index, cutoff in enumerate(cutoffs)}
    installments = get_coverage_by_class(
        with_payout_bounds(
            get_current_tickets(tables, groups="is_finished = 0"), tables
        ),
        get_estimates_as_of(tables, cutoffs[-1]),
        tables.receipts,
        [*FEE_TERM_COLUMNS, "branchid"],
        **{
            name: is_on_or_before("receipt_date", cutoff)
            for cutoff, name in paid_columns.items()
        },
    )
    scenario_structs = [
        struct(
            lit(scenario_no).alias("scenario_no"),
            instant(scenario.as_of).alias("cutoff"),
            scenario.as_column().alias("policy"),
            col(paid_columns[as_datetime(scenario.as_of)]).alias("is_paid"),
        )
        for scenario_no, scenario in enumerate(scenarios, start=1)
    ]
    totals = (
        installments.filter(f"NOT {paid_columns[cutoffs[0]]}")
        .select("*", inline(array(*scenario_structs)))
        .filter("auctiondate <= cutoff AND NOT is_paid")
        .transform(with_late_fees, col("policy"), col("cutoff"))
        .groupBy("scenario_no", "branchid")
        .agg(
            total("class_size", "fee_no = 0").alias("pair_count"),
            total("class_size * CAST(late_fee AS decimal(30,2))").alias(
                "late_fee_total"
            ),
        )
    )
    return select_and_cast(
        totals,
        "scenario_no int, branchid bigint, pair_count bigint, late_fee_total decimal(30,2)",
    )
