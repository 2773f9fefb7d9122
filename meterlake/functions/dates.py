"""Date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start`, after truncating each to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def belongs_to_end_month(start: Column, end: Column) -> Column:
    """Return whether a period has more days in its end month than in its start month.

    Billing rules make one exception: if a period starts on the last day of a month, its start
    month counts as the length of the previous month instead of zero days. For example, 31 January
    to 29 February belongs to January. Ties and periods with a null `end` belong to the start
    month. Returns null if `start` is null.
    """
    days_left = F.datediff(F.last_day(start), start)
    previous_month_days = F.dayofmonth(F.trunc(start, "month") - 1)
    start_month_days = F.when(days_left > 0, days_left).otherwise(previous_month_days)
    return F.coalesce(F.dayofmonth(end), F.lit(0)) > start_month_days


def attributed_month(start: Column, end: Column) -> Column:
    """Return the first day of the billing month for the period from `start` to `end`."""
    return F.trunc(
        F.when(belongs_to_end_month(start, end), end).otherwise(start), "month"
    )


def subtract_months(month: Column | str, num_months: int) -> Column:
    """Subtract `num_months` calendar months from `month`, handling year boundaries."""
    return F.add_months(month, -num_months)
