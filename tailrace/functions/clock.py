"""Convert trading dates and period numbers to timestamps and local wall-clock times.

Periods count elapsed time from local midnight, so the hour that daylight saving skips or repeats
needs no special case. All arithmetic uses epoch seconds and no cast uses the session time zone,
so results are the same in every session.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    element_at,
    expr,
    from_utc_timestamp,
    lit,
    month,
    struct,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from tailrace.market import NZ, Market

_DAY_SECONDS = 86400


def _midnight_epoch_seconds(day: Column | str, market: Market) -> Column:
    local_time = timestamp_seconds(unix_date(day).cast("bigint") * _DAY_SECONDS)
    return unix_seconds(to_utc_timestamp(local_time, market.time_zone))


def _utc_offset(epoch_seconds: Column, market: Market) -> Column:
    local_time = from_utc_timestamp(timestamp_seconds(epoch_seconds), market.time_zone)
    return unix_seconds(local_time) - epoch_seconds


def day_clock(day: Column | str, market: Market = NZ) -> Column:
    """Build the per-date struct used by `period_start` and `wall_clock`.

    `midnight` is local midnight in epoch seconds. `offset` is the UTC offset, or null if it changes
    by the end of the last possible period. Time zone lookups are slow, so compute this before
    unpacking a day into periods.
    """
    midnight = _midnight_epoch_seconds(day, market)
    offset = _utc_offset(midnight, market)
    is_constant = offset == _utc_offset(
        midnight + market.max_period * market.period_seconds, market
    )
    return struct(midnight.alias("midnight"), when(is_constant, offset).alias("offset"))


def _start_epoch_seconds(clock: Column, period: Column, market: Market) -> Column:
    return clock["midnight"] + (period - 1) * market.period_seconds


def period_start(clock: Column, period: Column, market: Market = NZ) -> Column:
    """Return a period's start timestamp. Periods past the day's end roll over to the next day."""
    return timestamp_seconds(_start_epoch_seconds(clock, period, market))


def wall_clock(clock: Column, period: Column, market: Market = NZ) -> Column:
    """Return a period's start in the market's local time, as a TIMESTAMP_NTZ."""
    start = _start_epoch_seconds(clock, period, market)
    local_seconds = start + coalesce(clock["offset"], _utc_offset(start, market))
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + local_seconds.cast(
        "interval second"
    )


def periods_between(
    start: Column | str, end: Column | str, market: Market = NZ
) -> Column:
    """Return the number of periods from date `start` (inclusive) to date `end` (exclusive)."""
    seconds = _midnight_epoch_seconds(end, market) - _midnight_epoch_seconds(
        start, market
    )
    return (seconds / market.period_seconds).cast("int")


def periods_in_day(day: Column | str, market: Market = NZ) -> Column:
    """Return the number of periods in a trading day."""
    return periods_between(day, date_add(day, 1), market)


def days_since_close(
    day: Column | str, timestamp: Column | str, market: Market = NZ
) -> Column:
    """Return the fractional days elapsed from the end of a trading day to `timestamp`."""
    close = _midnight_epoch_seconds(date_add(day, 1), market)
    return (unix_micros(timestamp) / 1e6 - close) / _DAY_SECONDS


def is_within_day(day: Column | str, period: Column, market: Market = NZ) -> Column:
    """Check whether a period ends within its day. Only the last few need a time zone lookup."""
    return (period <= min(market.day_lengths)) | (period <= periods_in_day(day, market))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first of its month, aliased as `month`."""
    return trunc(day, "month").alias("month")


def season(day: Column | str, market: Market = NZ) -> Column:
    """Return the season name for a date, aliased as `season`."""
    return element_at(lit(list(market.seasons)), month(day)).alias("season")
