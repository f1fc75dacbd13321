"""Checkout shipping and payment methods, and order totals."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from rotaledger.functions.money import total
from rotaledger.sources.schemas import create_summary_df
from rotaledger.sources.tables import Source, Tables


@dataclass(frozen=True)
class CheckoutMethod:
    """A shipping or payment method available in one geo zone."""

    method_type: str
    code: str
    geo_zone_id: int
    cost: Decimal | None = None


METHOD_SCHEMA = (
    "method_type string, method_code string, geo_zone_id int, cost decimal(30,2)"
)

CHECKOUT_METHODS = (
    CheckoutMethod("shipping", "flat", 1, Decimal("4.50")),
    CheckoutMethod("shipping", "express", 1, Decimal("13.25")),
    CheckoutMethod("shipping", "freight", 2, Decimal("31.00")),
    CheckoutMethod("shipping", "pickup", 3, Decimal("0.00")),
    CheckoutMethod("payment", "cash", 1),
    CheckoutMethod("payment", "invoice", 2),
    CheckoutMethod("payment", "wallet", 4),
)

# Order total components in sequence, each mapped to the SQL expression for its line item amount.
TOTAL_COMPONENTS = {
    "sub_total": "price",
    "discount": "0 - price * discount_rate",
    "tax": "price * (1 - coalesce(discount_rate, 0)) * tax_rate",
}


def geo_zone_methods(
    spark: SparkSession,
    source: Source,
    *,
    methods: Sequence[CheckoutMethod] = CHECKOUT_METHODS,
    methods_table: str | None = None,
) -> DataFrame:
    """Return the shipping and payment methods whose geo zone contains each customer's country.

    If set, `methods_table` names a source table with `METHOD_SCHEMA` to use instead of `methods`.
    """
    if not methods:
        raise ValueError("give at least one method")
    tables = Tables(spark, source)
    if methods_table:
        methods_df = tables.source.read(spark, methods_table, METHOD_SCHEMA)
    else:
        methods_df = create_summary_df(
            spark, list(map(astuple, methods)), METHOD_SCHEMA
        )
    country_methods_df = tables["nation"].distinct().join(methods_df, "geo_zone_id")
    customer_methods_df = tables["customer"].join(country_methods_df, "country_id")
    return customer_methods_df.select(
        "customer_id", "method_type", "method_code", "cost"
    )


def order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order and component; the last `running_total` is the order total."""
    components = list(TOTAL_COMPONENTS)
    totals_df = (
        Tables(spark, source)["lineitem"]
        .groupBy("order_id")
        .agg(*(total(amount).alias(name) for name, amount in TOTAL_COMPONENTS.items()))
    )
    stack_args = ", ".join(
        f"{seq}, '{name}', {name}, {' + '.join(components[:seq])}"
        for seq, name in enumerate(components, start=1)
    )
    return totals_df.selectExpr(
        "order_id",
        f"stack({len(components)}, {stack_args}) AS (seq, component, amount, running_total)",
    )
