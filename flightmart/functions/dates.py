"""Dates, weekdays and wall-clock times.

Flight times use a single time zone without daylight saving. Arithmetic is done in epoch minutes
(whole minutes since 1970-01-01 00:00), so it is independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.functions.clocks import MINUTES_PER_DAY, strict_day_minutes

# Names for weekday numbers 1 to 7.
WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def weekday_name_sql(weekday: str) -> str:
    """Return the SQL equivalent of `weekday_name` for the expression `weekday`."""
    names = ", ".join(f"'{name}'" for name in WEEKDAY_NAMES)
    return f"CASE WHEN {weekday} BETWEEN 1 AND 7 THEN get(array({names}), {weekday} - 1) END"


def calendar_date_sql(year: str, month: str, day: str) -> str:
    """Return SQL that builds a date, yielding null if it is invalid or outside years 1 to 9999."""
    last_day = f"dayofmonth(last_day(make_date({year}, {month}, 1)))"
    return (
        f"CASE WHEN {year} BETWEEN 1 AND 9999 AND {month} BETWEEN 1 AND 12 AND {day} >= 1 THEN "
        f"CASE WHEN {day} <= 28 OR {day} <= {last_day} THEN make_date({year}, {month}, {day}) END "
        "END"
    )


def weekday_name(column: str) -> Column:
    """Return 'Sunday' for 1 through 'Saturday' for 7, otherwise null."""
    return F.expr(weekday_name_sql(f"`{column}`"))


def flight_date() -> Column:
    """Build a date from a flight's year, month and day; null if invalid or incomplete."""
    return F.expr(calendar_date_sql("`year`", "`month`", "`day`"))


def scheduled_departure_minute() -> Column:
    """Return the scheduled departure in epoch minutes, or null without a valid date and time."""
    midnight = F.unix_date(flight_date()).cast("long") * MINUTES_PER_DAY
    return midnight + strict_day_minutes("scheduled_departure")


def minute_to_timestamp(epoch_minute: Column) -> Column:
    """Convert minutes since 1970-01-01 00:00 to a timestamp_ntz."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '1' MINUTE") * epoch_minute


def epoch_micros(timestamp_ntz: Column) -> Column:
    """Convert a timestamp_ntz to microseconds since 1970-01-01 00:00."""
    seconds = (timestamp_ntz - F.expr(_EPOCH)).cast("decimal(19, 6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def as_utc_instant(timestamp_ntz: Column) -> Column:
    """Interpret a timestamp_ntz as UTC. A plain cast would use the session time zone."""
    return F.timestamp_micros(epoch_micros(timestamp_ntz))


def period_number(ticks: Column, period_length: int) -> Column:
    """Return the period index of `ticks` using exact floor division, even before 1970."""
    return F.call_function(
        "div", ticks - F.pmod(ticks, period_length), F.lit(period_length)
    )
