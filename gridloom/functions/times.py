"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

Spark's ``date_trunc``, ``date_format`` and ``unix_timestamp`` convert these timestamps using the
session time zone, which shifts values in a daylight-saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a timestamp literal; dates are converted to midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def month_start(ts: Column | str) -> Column:
    return F.trunc(F.to_date(ts), "month")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return exact elapsed microseconds. Intervals cast to whole seconds, so scale the remainder first."""
    seconds = seconds_between(start, end)
    remainder = end - start - F.lit(timedelta(seconds=1)) * seconds
    return seconds * 1_000_000 + (remainder * 1_000_000).cast("long")


def epoch_micros(ts: Column) -> Column:
    return micros_between(timestamp_literal(EPOCH), ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``."""
    return (seconds_between(start, end) / 60).cast("long")


def clock_hours_between(start: Column, end: Column) -> Column:
    """Count the hour boundaries crossed, e.g. 2 from 10:59 to 12:00."""
    return (seconds_between(hour_start(start), hour_start(end)) / 3600).cast("long")


def local_time(ts: Column, timezone: Column) -> Column:
    """Convert a UTC timestamp to local time in an IANA time zone; a null zone defaults to UTC."""
    return F.convert_timezone(F.lit("UTC"), F.coalesce(timezone, F.lit("UTC")), ts)


@dataclass(frozen=True)
class DateRange:
    """The inclusive date range covered by a load."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def up_to(cls, run_date: date, lookback_days: int) -> DateRange:
        """Return the range from ``lookback_days`` days before the run date through the run date."""
        return cls(run_date - timedelta(days=lookback_days), run_date)

    def batches(self, days: int) -> list[DateRange]:
        """Split into consecutive, non-overlapping ranges of ``days`` days; the last may be shorter."""
        span = (self.last - self.first).days
        return [
            DateRange(
                self.first + timedelta(offset),
                self.first + timedelta(min(offset + days - 1, span)),
            )
            for offset in range(0, span + 1, days)
        ]

    def contains(self, ts: Column) -> Column:
        """Check whether a timestamp falls within this range."""
        return self.overlaps(ts, ts)

    def overlaps(self, start: Column, end: Column) -> Column:
        """Check whether the closed interval from ``start`` to ``end`` overlaps this range."""
        last_instant = timestamp_literal(
            datetime.combine(self.last, datetime.max.time())
        )
        return (end >= timestamp_literal(self.first)) & (start <= last_instant)


ALL_DATES = DateRange(date.min, date.max)
