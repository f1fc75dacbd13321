"""Structured Streaming jobs that update results incrementally as new files arrive.

Each job streams from a table's folder, stores its output and checkpoint under `folder`, and resumes
from there without losing or duplicating rows. None uses a watermark: entries can be backdated by
months, and all must be included. By default a job processes the available data and returns its
result; see `TriggerConfig` to run it continuously. A file missing a declared column fails the job
before any of its rows are committed.

A micro-batch rewrites only the output table `buckets` that its keys hash to. Results keyed by date
or timestamp have that many buckets per day, so files for other days are not rewritten.
"""

from rotaledger.streaming.balances import stream_member_balances
from rotaledger.streaming.prizes import stream_prize_payout_match
from rotaledger.streaming.receipts import (
    stream_area_daily_collections,
    stream_installment_coverage,
    stream_receipt_double_entries,
)
from rotaledger.streaming.requests import (
    stream_denied_save_bursts,
    stream_route_traffic,
)

__all__ = [
    "stream_area_daily_collections",
    "stream_denied_save_bursts",
    "stream_installment_coverage",
    "stream_member_balances",
    "stream_prize_payout_match",
    "stream_receipt_double_entries",
    "stream_route_traffic",
]
