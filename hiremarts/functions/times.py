"""Date and duration expressions for timezone-naive timestamps.

Source timestamps are ``TIMESTAMP_NTZ``. These functions never convert to a timezone-aware timestamp, so results
are independent of the session time zone and its daylight-saving gaps.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiremarts.functions.numbers import (
    ColumnOrName,
    as_column,
    clamp_at_zero,
    divide_truncate,
    divide_round,
)

EPOCH = datetime(1970, 1, 1)
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MILLIS_PER_DAY = MICROS_PER_DAY // 1000


def moment(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. Timezone-aware values are converted to UTC."""
    utc_value = value.replace(tzinfo=None) - (value.utcoffset() or timedelta())
    return F.lit(utc_value.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def format_date(timestamp: ColumnOrName) -> Column:
    """Format the date as a ``yyyy-MM-dd`` string."""
    return day_of(timestamp).cast("string")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(timestamp), "month")


def month_no(timestamp: ColumnOrName) -> Column:
    """Return the number of calendar months since January 1970."""
    return (F.year(timestamp) - EPOCH.year) * 12 + F.month(timestamp) - 1


def month_number_to_date(month_number: ColumnOrName) -> Column:
    return F.add_months(F.lit(EPOCH.date()), as_column(month_number))


def calendar_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar days, which is negative if ``end`` falls on an earlier date."""
    return F.datediff(day_of(end), day_of(start)).cast("long")


def date_range(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return an array of all dates from ``start_date`` to ``end_date``, inclusive."""
    return F.transform(
        F.sequence(F.unix_date(start_date), F.unix_date(end_date)),
        F.date_from_unix_date,
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional 24-hour days."""
    return micros_between(start, end) / MICROS_PER_DAY


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return micros_between(moment(EPOCH), timestamp)


def period_index(timestamp: ColumnOrName, window_duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    micros = epoch_micros(timestamp)
    window_micros = window_duration // timedelta(microseconds=1)
    return divide_truncate(micros - F.pmod(micros, window_micros), window_micros)


def epoch_millis(timestamp: ColumnOrName) -> Column:
    """Return milliseconds since the Unix epoch, rounded half away from zero."""
    return divide_round(epoch_micros(timestamp), 1000)


def elapsed_millis(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact difference rounded half up to milliseconds, or 0 if negative or null."""
    return clamp_at_zero(divide_truncate(micros_between(start, end) + 500, 1000))


def elapsed_millis_of_rounded_ends(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference after rounding each timestamp to the nearest millisecond, or 0 if negative or null.

    From 0.4 ms to 1.6 ms this returns 2, whereas ``elapsed_millis`` returns 1.
    """
    return clamp_at_zero(epoch_millis(end) - epoch_millis(start))
