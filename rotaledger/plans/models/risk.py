"""Late payment risk model for upcoming installments."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, expr, lit, log, rint

from rotaledger.defaults import CUTOFF
from rotaledger.functions.dates import DateLike, as_datetime, is_before, instant
from rotaledger.ledger.coverage import with_first_payment
from rotaledger.ledger.dues import get_debtors, get_due_schedule
from rotaledger.operators.joins import lookup, union_all
from rotaledger.plans.models.training import (
    fit_and_save,
    report_evaluation_metrics,
    with_features,
)
from rotaledger.sources.folders import materialize, create_scratch_folder
from rotaledger.sources.schemas import create_summary_df
from rotaledger.sources.tables import Source, Tables

_FEATURES = ("member_odds", "holder_odds", "prepaid")

# One pseudo-example per label, weighted 0.5, keeps the fit defined for a fund with no history.
_PRIOR_EXAMPLES = [(0.0, 0.0, False, 0.0, 0.5), (0.0, 0.0, False, 1.0, 0.5)]
_EXAMPLE_SCHEMA = "member_odds double, holder_odds double, prepaid boolean, label double, weight double"


def late_payment_risk_model(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    as_of: DateLike = CUTOFF,
    until: DateLike = date(2024, 10, 1),
    grace_days: int = 30,
) -> DataFrame:
    """Return the `was_late` label and predicted `risk` of dues after `as_of` and before `until`.

    Time is bucketed into seasons the length of that horizon, with season 1 starting at the cutoff.
    To avoid leakage, training and scoring features use only data available at the start of a due's
    season: the member's cumulative payment history, the holder's history in the previous season,
    and whether the due was prepaid. A logistic regression is trained on dues whose grace period
    ended by the cutoff.
    """
    if as_datetime(until) <= as_datetime(as_of):
        raise ValueError(f"the horizon ({until}) must lie after the cutoff ({as_of})")
    folder = folder or create_scratch_folder(spark, "risk")
    seasonal_dues = materialize(
        _seasonal_dues(Tables(spark, source), as_of, until, grace_days)
    )
    holder_features = _build_holder_features(seasonal_dues)
    examples = materialize(_build_training_examples(holder_features))
    model, model_path = fit_and_save(
        LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4),
        with_features(
            union_all(
                [examples, create_summary_df(spark, _PRIOR_EXAMPLES, _EXAMPLE_SCHEMA)]
            ),
            _FEATURES,
        ),
        folder,
    )

    upcoming_dues = seasonal_dues.filter("season = 1").join(
        holder_features.drop("member_id"), ["holder_id", "season"]
    )
    predictions = materialize(
        model.transform(with_features(upcoming_dues, _FEATURES)).select(
            "holder_id",
            "installno",
            "was_late",
            vector_to_array("probability")[1].alias("risk"),
        )
    )
    late_rate = examples.selectExpr("sum(label * weight) / sum(weight)").scalar()
    label = col("was_late").cast("double")
    report_evaluation_metrics(
        predictions,
        folder,
        model_path,
        "mean squared error",
        model=(label - col("risk")) ** 2,
        baseline=(label - late_rate) ** 2,
    )
    return predictions


def _seasonal_dues(
    tables: Tables, as_of: DateLike, until: DateLike, grace_days: int
) -> DataFrame:
    """Return dues with `season` and `known_from` (first season starting with the outcome known)."""
    cutoff = instant(as_of)
    season_length = instant(until) - cutoff

    def get_season(timestamp: Column) -> Column:
        full_seasons = call_function("div", timestamp - cutoff, season_length)
        return full_seasons + (timestamp > cutoff + season_length * full_seasons).cast(
            "int"
        )

    due_at = col("due_at")
    deadline = due_at + lit(timedelta(days=grace_days))
    schedule = (
        get_due_schedule(tables)
        .filter(is_before("due_at", until))
        .withColumns(
            {
                "deadline": deadline,
                "season": get_season(due_at),
                "season_start": cutoff + season_length * (get_season(due_at) - 1),
                "known_from": get_season(deadline) + 1,
            }
        )
    )
    return with_first_payment(
        get_debtors(tables), schedule, tables.receipts
    ).selectExpr(
        "holder_id",
        "member_id",
        "installno",
        "season",
        "known_from",
        "(paid_at <= deadline) IS NOT TRUE AS was_late",
        "(paid_at <= season_start) IS TRUE AS prepaid",
    )


def _build_holder_features(seasonal_dues: DataFrame) -> DataFrame:
    """Compute smoothed late-payment log odds and training label counts per holder and season.

    Each due is expanded into two rows: a training example in its own season, and a payment history
    update in season `known_from`.
    """
    stack_expr = "stack(2, season, known_from <= 1, false, known_from, false, true)"
    holder_counts = materialize(
        seasonal_dues.selectExpr(
            "* EXCEPT (season)", f"{stack_expr} AS (season, is_example, is_news)"
        )
        .filter("season <= 1")
        .groupBy("holder_id", "member_id", "season")
        .agg(
            expr("count_if(is_news AND was_late) AS late"),
            expr("count_if(is_news AND NOT was_late) AS timely"),
            expr("count_if(is_example AND was_late) AS late_examples"),
            expr(
                "count_if(is_example AND NOT was_late AND NOT prepaid) AS timely_examples"
            ),
            expr("count_if(is_example AND prepaid) AS prepaid_examples"),
        )
    )
    cumulative_window = Window.partitionBy("member_id").orderBy("season")
    log_odds = _log_odds(
        *(F.sum(F.sum(name)).over(cumulative_window) for name in ("late", "timely"))
    )
    member_features = holder_counts.groupBy("member_id", "season").agg(
        log_odds.alias("member_odds")
    )
    return (
        lookup(holder_counts, member_features, ["member_id", "season"])
        .fillna(0.0, ["member_odds"])
        .withColumn("holder_odds", _log_odds(col("late"), col("timely")))
    )


def _log_odds(late_count: Column, timely_count: Column) -> Column:
    return rint(log((late_count + 0.5) / (timely_count + 0.5)) * 10) / 10


def _build_training_examples(holder_features: DataFrame) -> DataFrame:
    """Sum example weights by features and label. Log odds rounded to 0.1 keep cardinality low."""
    stack_expr = """stack(3, false, 1D, late_examples,
                           false, 0D, timely_examples,
                           true, 0D, prepaid_examples)"""
    return (
        holder_features.selectExpr(
            "member_odds", "holder_odds", f"{stack_expr} AS (prepaid, label, weight)"
        )
        .filter("weight > 0")
        .groupBy(*_FEATURES, "label")
        .agg(F.sum("weight").alias("weight"))
    )
