"""Test that the models beat their baselines on held-out data and do not leak post-cutoff data."""

import copy
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from statistics import fmean

import numpy as np
import pytest

from rotaledger.crosscheck import render_sql
from rotaledger.plans.models import (
    auction_discount_model,
    branch_collection_forecast,
    late_payment_risk_model,
    member_payment_segments,
)
from rotaledger.plans.models.segments import fill_empty_segments
from rotaledger.sources.schemas import create_summary_df
from rotaledger.sources.stored import StoredTable
from tests.books import Books
from tests.compare import assert_same_rows, index_by_key, run_sql, to_tuples
from tests.tangled import generate_fuzzed_books

CUTOFF = datetime(2024, 6, 30)

LABELLED_DUES_SQL = f"""
SELECT *, paid_at IS NULL OR paid_at > due_at + INTERVAL 30 DAY AS was_late
FROM ({render_sql("dues")})
"""
UPCOMING_DUES_SQL = f"""
SELECT holder_id, installno, was_late FROM ({LABELLED_DUES_SQL})
WHERE due_at > TIMESTAMP '2024-06-30' AND due_at < TIMESTAMP '2024-10-01'
"""
AUCTION_RATES_SQL = f"""
SELECT auction_id, max(maxaucdisc)::DOUBLE / g.amount::DOUBLE AS actual_rate, auctiondate
FROM ({render_sql("winning_bids")}) w JOIN chit_groups g ON g.id = w.groupid
WHERE auction_is_active = 1 AND g.amount > 0 AND installno BETWEEN 1 AND g.duration
GROUP BY auction_id, auctiondate, g.amount
HAVING actual_rate BETWEEN 0 AND 1
"""
UPCOMING_AUCTIONS_SQL = f"""
SELECT auction_id, actual_rate FROM ({AUCTION_RATES_SQL}) WHERE auctiondate > TIMESTAMP '2024-06-30'
"""
BRANCH_MONTHLY_TOTALS_SQL = """
SELECT branchid, date_trunc('month', receipt_date)::DATE, coalesce(sum(credit_value), 0)
FROM receipts r JOIN chit_groups g ON g.id = r.groupid
WHERE r.is_active = 1 AND branchid IS NOT NULL AND receipt_date IS NOT NULL
GROUP BY ALL
"""
PAYMENT_BEHAVIOR_SQL = f"""
SELECT member_id, count(*) AS due_count,
       count(*) FILTER (paid_at IS NULL OR paid_at > TIMESTAMP '2024-06-30') / count(*)
         AS open_rate,
       count(*) FILTER (paid_at < due_at) / count(*) AS early_rate,
       count(*) FILTER (was_late AND paid_at <= TIMESTAMP '2024-06-30') / count(*) AS late_rate
FROM ({LABELLED_DUES_SQL})
WHERE member_id IS NOT NULL AND due_at <= TIMESTAMP '2024-06-30'
GROUP BY member_id
"""


@pytest.fixture
def sample(sample_root):
    return sample_root / "sf0.01"


def assert_stored_error_metrics(
    spark, folder, model_error: float, baseline_error: float
) -> None:
    metrics = StoredTable(spark, folder / "evaluation").read().first()
    assert (metrics.model_error, metrics.baseline_error) == pytest.approx(
        (model_error, baseline_error)
    )


def without_receipts_after(books: Books, cutoff: datetime) -> Books:
    truncated_books = copy.deepcopy(books)
    truncated_books.rows["receipts"] = [
        r for r in books.rows["receipts"] if (r["receipt_date"] or cutoff) <= cutoff
    ]
    return truncated_books


def test_risk_model_beats_late_rate_baseline(spark, sample, tmp_path):
    scored_df = late_payment_risk_model(spark, sample, folder=tmp_path)
    assert_same_rows(scored_df.drop("risk"), run_sql(UPCOMING_DUES_SQL, sample))
    baseline_sql = f"SELECT avg(was_late::INT) FROM ({LABELLED_DUES_SQL}) WHERE due_at <= DATE '2024-05-31'"
    [(late_rate,)] = to_tuples(run_sql(baseline_sql, sample))
    rows = scored_df.collect()
    model_error = fmean((row.risk - row.was_late) ** 2 for row in rows)
    baseline_error = fmean((late_rate - row.was_late) ** 2 for row in rows)
    assert model_error <= 0.9 * baseline_error
    assert_stored_error_metrics(spark, tmp_path, model_error, baseline_error)


def test_risk_model_ignores_receipts_after_cutoff(spark, store, tangle, tangle_folder):
    scored_df = late_payment_risk_model(spark, tangle_folder)
    assert_same_rows(
        scored_df.filter("risk BETWEEN 0 AND 1").drop("risk"),
        run_sql(UPCOMING_DUES_SQL, tangle_folder),
    )
    rescored_df = late_payment_risk_model(
        spark, store(without_receipts_after(tangle, CUTOFF))
    )
    assert_same_rows(rescored_df.drop("was_late"), scored_df.drop("was_late").toArrow())


def test_discount_model_beats_mean_baseline(spark, sample, tmp_path):
    scored_df = auction_discount_model(spark, sample, folder=tmp_path)
    assert_same_rows(
        scored_df.drop("predicted_rate"), run_sql(UPCOMING_AUCTIONS_SQL, sample)
    )
    baseline_sql = f"SELECT avg(actual_rate) FROM ({AUCTION_RATES_SQL}) WHERE auctiondate <= '{CUTOFF}'"
    [(mean_rate,)] = to_tuples(run_sql(baseline_sql, sample))
    rows = scored_df.collect()
    model_error = fmean(abs(row.actual_rate - row.predicted_rate) for row in rows)
    baseline_error = fmean(abs(row.actual_rate - mean_rate) for row in rows)
    assert model_error <= 0.8 * baseline_error
    assert_stored_error_metrics(spark, tmp_path, model_error, baseline_error)


def test_discount_model_ignores_bids_after_cutoff(spark, store):
    books = generate_fuzzed_books(seed=1)
    folder = store(books)
    scored_df = auction_discount_model(spark, folder).filter(
        "predicted_rate BETWEEN 0 AND 1"
    )
    assert_same_rows(
        scored_df.drop("predicted_rate"), run_sql(UPCOMING_AUCTIONS_SQL, folder)
    )
    upcoming_auctions = index_by_key(scored_df, "auction_id")
    assert upcoming_auctions
    for auction in books.rows["auctions"]:
        if auction["id"] in upcoming_auctions:
            auction["bids"] = [
                {"maxaucdisc": Decimal(1), "is_prizedmember": 1, "is_active": 1}
            ]
    rescored_df = auction_discount_model(spark, store(books))
    assert_same_rows(
        rescored_df.drop("actual_rate"), scored_df.drop("actual_rate").toArrow()
    )


def test_forecast_beats_monthly_mean_baseline(spark, sample, tmp_path):
    rows = branch_collection_forecast(spark, sample, folder=tmp_path).collect()
    monthly_totals = {
        (branch, month): amount
        for branch, month, amount in to_tuples(
            run_sql(BRANCH_MONTHLY_TOTALS_SQL, sample)
        )
    }
    mean_by_branch = defaultdict(float)
    for (branch, month), amount in monthly_totals.items():
        if month < date(2024, 7, 1):
            mean_by_branch[branch] += float(amount) / 30
    forecast_keys = [
        (branch, date(2024, month, 1))
        for branch in mean_by_branch
        for month in (7, 8, 9)
    ]
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, monthly_totals.get(key, 0)) for key in forecast_keys
    )
    model_error = fmean(abs(float(row.actual) - row.forecast) for row in rows)
    baseline_error = fmean(
        abs(float(row.actual) - mean_by_branch[row.branchid]) for row in rows
    )
    assert model_error <= 0.9 * baseline_error
    assert_stored_error_metrics(spark, tmp_path, model_error, baseline_error)


def test_forecast_ignores_receipts_in_forecast_horizon(
    spark, store, tangle, tangle_folder
):
    forecast_df = branch_collection_forecast(spark, tangle_folder).drop("actual")
    truncated_books = without_receipts_after(
        tangle, datetime(2024, 6, 30, 23, 59, 59, 999_999)
    )
    assert forecast_df.filter("forecast >= 0").count() == 6
    assert_same_rows(
        branch_collection_forecast(spark, store(truncated_books)).drop("actual"),
        forecast_df.toArrow(),
    )


@pytest.mark.parametrize("books", ["sample", "tangle_folder"])
def test_segments_explain_at_least_half_of_variance(spark, request, books, tmp_path):
    folder = request.getfixturevalue(books)
    segmented_df = member_payment_segments(spark, folder, folder=tmp_path)
    assert_same_rows(
        segmented_df.drop("segment"), run_sql(PAYMENT_BEHAVIOR_SQL, folder)
    )
    values = np.array(to_tuples(segmented_df.toArrow()))
    rates, labels = values[:, 2:5], values[:, 5]
    assert set(labels) == {0, 1, 2, 3}
    assert len(np.unique(values[:, 2:], axis=0)) == len(np.unique(rates, axis=0))

    def sum_squared_deviations(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert (
        sum(sum_squared_deviations(rates[labels == label]) for label in range(4))
        <= sum_squared_deviations(rates) / 2
    )
    for label, size, *means in (
        StoredTable(spark, tmp_path / "segments").read().collect()
    ):
        assert size == (labels == label).sum()
        assert means == pytest.approx(rates[labels == label].mean(axis=0))


def test_empty_cluster_centroid_moves_to_farthest_point(spark):
    points = [(0.0, 0.0, 0.0), (0.1, 0.0, 0.0), (1.0, 0.0, 0.0)]
    features_df = create_summary_df(
        spark, points, "open_rate double, early_rate double, late_rate double"
    )
    assert fill_empty_segments(features_df, [points[0], (9.0, 9.0, 9.0)], 2) == [
        points[0],
        points[2],
    ]
