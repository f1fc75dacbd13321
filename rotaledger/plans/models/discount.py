"""Regression model for the winning discount of upcoming auctions."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from rotaledger.defaults import CUTOFF
from rotaledger.functions.dates import DateLike, is_on_or_before
from rotaledger.ledger.auctions import auctions_held, winning_discount
from rotaledger.operators.joins import lookup, union_all
from rotaledger.plans.models.training import (
    fit_and_save,
    report_evaluation_metrics,
    with_features,
)
from rotaledger.sources.folders import materialize, create_scratch_folder
from rotaledger.sources.schemas import create_summary_df
from rotaledger.sources.tables import Source, Tables

_FEATURES = ("term_left", "term_left * term_left", "appetite", "appetite * term_left")

# Smoothing term added to a group's expected discount so one auction cannot dominate `appetite`.
_SHRINKAGE = 0.1

# A single example with near-zero weight keeps the fit defined when there is no training history.
_PRIOR_EXAMPLES = [(0.0, 0.0, 0.0, 1e-6)]
_EXAMPLE_SCHEMA = "term_left double, appetite double, actual_rate double, weight double"


def auction_discount_model(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    as_of: DateLike = CUTOFF,
) -> DataFrame:
    """Return actual and predicted discounts, as fractions of the pot, for post-cutoff auctions.

    Bidders value the payout more when the remaining term is longer, and some groups bid more
    aggressively than others. A linear regression fits both effects on auctions up to the cutoff.
    The `appetite` feature is the leave-one-out fraction by which the group's auctions up to the
    cutoff exceeded the expected discount, or 0 for a new group.
    """
    folder = folder or create_scratch_folder(spark, "discount")
    auctions = materialize(
        _with_appetite(_auction_discount_rates(Tables(spark, source), as_of))
    )
    train_df = auctions.filter("is_past").withColumn("weight", lit(1.0))
    model, model_path = fit_and_save(
        LinearRegression(labelCol="actual_rate", weightCol="weight", regParam=1e-6),
        with_features(
            union_all(
                [train_df, create_summary_df(spark, _PRIOR_EXAMPLES, _EXAMPLE_SCHEMA)]
            ),
            _FEATURES,
        ),
        folder,
    )
    predictions = model.transform(
        with_features(auctions.filter("NOT is_past"), _FEATURES)
    ).selectExpr(
        "auction_id",
        "actual_rate",
        "least(greatest(prediction, 0), 1) AS predicted_rate",
    )
    report_evaluation_metrics(
        predictions,
        folder,
        model_path,
        "mean absolute error",
        model=expr("abs(actual_rate - predicted_rate)"),
        baseline=F.abs(col("actual_rate") - train_df.agg(avg("actual_rate")).scalar()),
    )
    return predictions


def _auction_discount_rates(tables: Tables, as_of: DateLike) -> DataFrame:
    return (
        auctions_held(tables)
        .withColumn("discount", winning_discount())
        .join(
            tables.groups.filter("pot > 0").select("groupid", "pot", "duration"),
            "groupid",
        )
        .filter("auctiondate IS NOT NULL AND installno BETWEEN 1 AND duration")
        .filter("discount BETWEEN 0 AND pot")
        .withColumn("is_past", is_on_or_before("auctiondate", as_of))
        .selectExpr(
            "auction_id",
            "groupid",
            "is_past",
            "1 - installno / duration AS term_left",
            "double(discount) / double(pot) AS actual_rate",
        )
    )


def _with_appetite(discount_rates: DataFrame) -> DataFrame:
    trend_coefficients = discount_rates.filter("is_past").selectExpr(
        """struct(regr_intercept(actual_rate, term_left) AS base,
                  regr_slope(actual_rate, term_left) AS slope)"""
    )
    residuals = discount_rates.withColumn(
        "line", trend_coefficients.scalar()
    ).selectExpr(
        "* EXCEPT (line)",
        "if(is_past, greatest(line.base + line.slope * term_left, 0), 0) AS usual",
        "if(is_past, actual_rate - usual, 0) AS excess",
    )
    group_totals = residuals.groupBy("groupid").agg(
        F.sum("usual").alias("group_usual"), F.sum("excess").alias("group_excess")
    )
    return lookup(residuals, group_totals, ["groupid"], "inner").selectExpr(
        *discount_rates.columns,
        f"(group_excess - excess) / (group_usual - usual + {_SHRINKAGE}) AS appetite",
    )
