"""Cutoff filters and day counts for naive timestamps, independent of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    extract,
    hour,
    lit,
    make_dt_interval,
    to_date,
    trunc,
)

from rotaledger.functions import ColumnLike, as_column

DateLike = date | datetime | str


def as_datetime(moment: DateLike) -> datetime:
    """Convert a date, naive datetime or ISO string to a datetime. Dates map to midnight."""
    if not isinstance(moment, date):
        moment = datetime.fromisoformat(str(moment))
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time.min)
    if moment.tzinfo is not None:
        raise ValueError(f"the books keep times without a zone, but {moment} has one")
    return moment


def as_date(moment: DateLike) -> date:
    """Return the calendar date of `moment`."""
    return as_datetime(moment).date()


def validate_period(date_from: DateLike, date_to: DateLike) -> None:
    """Raise ValueError if the end date is before the start date."""
    if as_date(date_from) > as_date(date_to):
        raise ValueError(f"the period ends ({date_to}) before it starts ({date_from})")


def resolve_accrual_end(now: DateLike | None, cutoff: DateLike | None) -> datetime:
    """The time until which interest runs: `now`, or else the present; never before the cutoff."""
    now = datetime.now() if now is None else as_datetime(now)
    if cutoff is not None and now < as_datetime(cutoff):
        raise ValueError(f"the clock ({now}) lies before the cutoff ({cutoff})")
    return now


def shift_month(moment: DateLike, months: int = 0) -> date:
    """Return the first day of the month that is `months` months after `moment`."""
    base_date = as_date(moment)
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_range(date_from: DateLike, date_to: DateLike) -> list[date]:
    """Return the first day of each month in the period, including the start and end months."""
    start = shift_month(date_from)
    end = shift_month(date_to)
    validate_period(start, end)
    month_count = (end.year - start.year) * 12 + end.month - start.month + 1
    return [shift_month(start, offset) for offset in range(month_count)]


def instant(moment: DateLike) -> Column:
    """Return `moment` as a `timestamp_ntz` literal."""
    return expr(f"TIMESTAMP_NTZ '{as_datetime(moment).isoformat(' ')}'")


def is_on_or_before(column: ColumnLike, cutoff: DateLike | None) -> Column:
    """At or before the cutoff. Without a cutoff every row passes, undated ones too."""
    return lit(True) if cutoff is None else as_column(column) <= instant(cutoff)


def is_before(column: ColumnLike, moment: DateLike) -> Column:
    """Match values strictly before `moment`."""
    return as_column(column) < instant(moment)


def is_on_or_before_day(column: ColumnLike, date_to: DateLike) -> Column:
    """Match values on or before `date_to`, ignoring the time of day."""
    return is_before(column, as_date(date_to) + timedelta(days=1))


def on_days(column: ColumnLike, date_from: DateLike, date_to: DateLike) -> Column:
    """Match an inclusive date range, using bounds that allow predicate pushdown."""
    return (as_column(column) >= instant(as_date(date_from))) & is_on_or_before_day(
        column, date_to
    )


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Count full 24-hour periods, truncating toward zero: 18:00 to 06:00 the next day is 0 days."""
    return extract(lit("DAY"), as_column(end) - as_column(start)).cast("bigint")


def month_start(column: ColumnLike) -> Column:
    """Truncate to the first day of the month."""
    return trunc(to_date(as_column(column)), "month")


def calendar_months_since(origin: DateLike, column: ColumnLike) -> Column:
    """Return the number of calendar months since `origin`, or 0 within the same month."""
    start, value = as_date(origin), as_column(column)
    return F.year(value) * 12 + F.month(value) - (start.year * 12 + start.month)


def quarter_start(column: ColumnLike) -> Column:
    """Truncate to the first day of the calendar quarter."""
    return trunc(to_date(as_column(column)), "quarter")


def hour_start(column: ColumnLike) -> Column:
    """Truncate to the hour without `date_trunc`, which would apply the session time zone."""
    value = as_column(column)
    midnight = to_date(value).cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(value))
