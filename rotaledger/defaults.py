"""Default reporting period and rates for jobs."""

from datetime import date
from decimal import Decimal

PERIOD_START = date(2024, 4, 1)
CUTOFF = date(2024, 6, 30)

# The date the period's statements were generated. Jobs themselves use the current time.
REPORT_DATE = date(2024, 7, 31)

YEAR_START = date(2024, 1, 1)
YEAR_END = date(2024, 12, 31)

# Annual late-fee rates, as fractions, for installments after and before a prize is paid out.
PRIZED_RATE = Decimal("0.24")
REGULAR_RATE = Decimal("0.12")
