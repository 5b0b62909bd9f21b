"""Date and time attributes and dimension keys derived from timestamps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.functions.values import any_of, first_match

# Fixed-date national holidays of Poland, Germany and France, keyed by (month, day).
HOLIDAYS = {
    (1, 1): "New Year's Day",
    (1, 6): "Epiphany",
    (5, 1): "Labour Day",
    (5, 3): "Constitution Day",
    (5, 8): "Victory Day",
    (7, 14): "Bastille Day",
    (8, 15): "Assumption Day",
    (10, 3): "German Unity Day",
    (11, 1): "All Saints' Day",
    (11, 11): "Independence Day",
    (12, 25): "Christmas Day",
    (12, 26): "Second Day of Christmas",
}

# Meteorological seasons and their months.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}

# Inclusive hour ranges for each period of the day and for the two demand peaks.
DAY_PERIODS = {"Morning": (6, 11), "Afternoon": (12, 17), "Evening": (18, 21)}
PEAK_HOURS = ((7, 9), (17, 20))


def date_id(ts: Column | str) -> Column:
    """Return the date key as a yyyymmdd integer."""
    return F.year(ts) * 10_000 + F.month(ts) * 100 + F.dayofmonth(ts)


def time_id(ts: Column | str) -> Column:
    """Return the time key as minutes since midnight."""
    return F.hour(ts) * 60 + F.minute(ts)


def parse_minute_of_day(text: Column) -> Column:
    """Parse a strict HH:mm string into minutes since midnight, or null if invalid."""
    minute = F.substring(text, 1, 2).try_cast("int") * 60 + F.substring(
        text, 4, 2
    ).try_cast("int")
    return F.when(text.rlike(r"\A([01]\d|2[0-3]):[0-5]\d\z"), minute)


def format_minute_of_day(minute_of_day: Column) -> Column:
    """Format minutes since midnight as HH:mm."""
    return F.format_string("%02d:%02d", F.floor(minute_of_day / 60), minute_of_day % 60)


def season(day: Column | str) -> Column:
    return first_match(
        (F.month(day).isin(*months), name) for name, months in SEASONS.items()
    )


def holiday_name(day: Column | str) -> Column:
    """Return the holiday name for a date, or null if it is not a holiday."""
    month_day = F.month(day) * 100 + F.dayofmonth(day)
    return first_match(
        (month_day == month * 100 + day_of_month, name)
        for (month, day_of_month), name in HOLIDAYS.items()
    )


def is_holiday(day: Column | str) -> Column:
    month_day = F.month(day) * 100 + F.dayofmonth(day)
    return month_day.isin(
        [month * 100 + day_of_month for month, day_of_month in HOLIDAYS]
    )


def is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= 5


def day_type(day: Column | str) -> Column:
    return first_match(
        [(is_holiday(day), "holiday"), (is_weekend(day), "weekend")], "workday"
    )


def day_period(
    hour: Column, periods: Mapping[str, tuple[int, int]] = DAY_PERIODS
) -> Column:
    """Return the period of the day for an hour; hours outside all ``periods`` are 'Night'."""
    return first_match(
        ((hour.between(*bounds), name) for name, bounds in periods.items()), "Night"
    )


def is_peak_hour(hour: Column, peaks: Sequence[tuple[int, int]] = PEAK_HOURS) -> Column:
    return any_of(hour.between(*bounds) for bounds in peaks)
