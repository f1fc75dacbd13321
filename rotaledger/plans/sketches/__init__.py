"""Metrics computed from compact, mergeable sketches instead of sorting or collecting the data."""

from rotaledger.plans.sketches.activity import (
    approx_busiest_members,
    approx_transacting_members,
)
from rotaledger.plans.sketches.delays import approx_payment_delay_quantiles

__all__ = [
    "approx_busiest_members",
    "approx_payment_delay_quantiles",
    "approx_transacting_members",
]
