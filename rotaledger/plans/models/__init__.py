"""Spark ML models. Each writes evaluation metrics for itself and a simple baseline to `folder`."""

from rotaledger.plans.models.discount import auction_discount_model
from rotaledger.plans.models.forecast import branch_collection_forecast
from rotaledger.plans.models.risk import late_payment_risk_model
from rotaledger.plans.models.segments import member_payment_segments

__all__ = [
    "auction_discount_model",
    "branch_collection_forecast",
    "late_payment_risk_model",
    "member_payment_segments",
]
