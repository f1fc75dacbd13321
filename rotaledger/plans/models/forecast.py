"""Monthly collection forecasts per branch."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, explode, expr, lag, lit, when

from rotaledger.functions.dates import DateLike, month_start, month_range, shift_month
from rotaledger.functions.money import total
from rotaledger.ledger.payments import get_receipts_as_of
from rotaledger.ledger.roster import holder_rows
from rotaledger.operators.joins import union_all
from rotaledger.plans.models.training import (
    fit_and_save,
    report_evaluation_metrics,
    with_features,
)
from rotaledger.sources.folders import materialize, create_scratch_folder
from rotaledger.sources.schemas import create_summary_df
from rotaledger.sources.tables import Source, Tables

_RECENT_MONTHS = 3
_FEATURES = ("planned", "planned_before", "recent_planned", "recent_actual")


def branch_collection_forecast(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    history_from: DateLike = date(2022, 1, 1),
    first_month: DateLike = date(2024, 7, 1),
    months: int = 3,
) -> DataFrame:
    """Return each branch's `actual` and `forecast` monthly collections, starting at `first_month`.

    A single linear regression is trained on all branches' history. Its features are the planned
    dues for the current and previous month, and rolling averages of planned and actual collections.
    The averages are lagged by `months` to prevent leakage of receipts from `first_month` onward.
    """
    history_start = shift_month(history_from)
    forecast_start = shift_month(first_month)
    if months < 1 or history_start >= forecast_start:
        raise ValueError(
            "a forecast needs at least one month of history and one to forecast"
        )
    folder = folder or create_scratch_folder(spark, "forecast")
    calendar = month_range(history_start, shift_month(forecast_start, months - 1))

    branch_window = Window.partitionBy("branchid")
    ordered_window = branch_window.orderBy("month_start")
    rolling_window = ordered_window.rowsBetween(1 - months - _RECENT_MONTHS, -months)
    is_past = col("month_start") < forecast_start
    monthly_series = materialize(
        _monthly_branch_totals(Tables(spark, source), calendar)
        .withColumn(
            "has_history", bool_or(is_past & col("has_receipts")).over(branch_window)
        )
        .filter(
            col("has_history") & col("month_start").between(calendar[0], calendar[-1])
        )
        .withColumns(
            {
                "planned_before": lag("planned").over(ordered_window),
                "recent_planned": avg("planned").over(rolling_window),
                "recent_actual": avg("label").over(rolling_window),
                "usual": avg(when(is_past, col("label"))).over(branch_window),
            }
        )
        .fillna(0.0, list(_FEATURES))
    )

    # An all-zero row does not affect a no-intercept fit and keeps the training set non-empty.
    schema_fields = [f"{name} double" for name in [*_FEATURES, "label"]]
    zero_row = create_summary_df(
        spark, [(0.0,) * len(schema_fields)], ", ".join(schema_fields)
    )
    model, model_path = fit_and_save(
        LinearRegression(fitIntercept=False),
        with_features(union_all([monthly_series.filter(is_past), zero_row]), _FEATURES),
        folder,
    )
    predictions = model.transform(
        with_features(monthly_series.filter(~is_past), _FEATURES)
    ).withColumn("forecast", expr("greatest(prediction, 0)"))
    report_evaluation_metrics(
        predictions,
        folder,
        model_path,
        "mean absolute error",
        model=expr("abs(label - forecast)"),
        baseline=expr("abs(label - usual)"),
    )
    return predictions.select("branchid", "month_start", "actual", "forecast")


def _monthly_branch_totals(tables: Tables, calendar: list[date]) -> DataFrame:
    """Sum actual and planned collections per branch and month, zero-filling gaps in `calendar`."""
    group_branches = tables.groups.filter("branchid IS NOT NULL").select(
        "groupid", "branchid"
    )
    collected = (
        get_receipts_as_of(tables)
        .groupBy("groupid", month_start("receipt_date").alias("month_start"))
        .agg(total("credit_value").alias("collected"))
    )
    planned = (
        tables.estimates.dropna()
        .groupBy("groupid", "installno")
        .agg(F.max("auctiondate").alias("day"), F.min("dueamount").alias("due"))
        .join(
            holder_rows(tables).groupBy("groupid").agg(F.sum("pct").alias("tickets")),
            "groupid",
        )
        .selectExpr(
            "groupid",
            "trunc(day, 'month') AS month_start",
            "double(due * tickets) AS planned",
        )
    )
    month_spine = (
        group_branches.select("branchid")
        .distinct()
        .withColumn("month_start", explode(lit(calendar)))
    )
    return (
        union_all(
            [
                union_all([collected, planned]).join(group_branches, "groupid"),
                month_spine,
            ]
        )
        .groupBy("branchid", "month_start")
        .agg(
            total("collected").cast("decimal(30,2)").alias("actual"),
            total("planned").alias("planned"),
            expr("count(collected) > 0 AS has_receipts"),
        )
        .withColumn("label", col("actual").cast("double"))
    )
