"""Conversions for times stored as HHMM integers, such as 1745 for 5:45 PM.

There are two parsing modes. Lenient parsing is best-effort and feeds the silver layer's display
columns. Strict parsing accepts only valid times of day and is used for all time arithmetic.

The lenient conversions are defined as SQL strings so that the DataFrame jobs and the registered
SQL functions share one definition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440


def day_minutes_sql(hhmm: str) -> str:
    """Return the SQL equivalent of `day_minutes` for the expression `hhmm`."""
    return (
        f"CASE WHEN {hhmm} < 60 THEN {hhmm} "
        f"WHEN {hhmm} BETWEEN 100 AND 2399 THEN {_hhmm_to_minutes_sql(hhmm)} END"
    )


def twelve_hour_text_sql(minutes: str) -> str:
    """Return SQL that formats `minutes` after midnight as a 12-hour time, e.g. '02:15:00 AM'.

    The digits come from array lookups, which take a third of the time of string formatting.
    """
    hour_literals = ", ".join(f"'{hour:02}:'" for hour in (12, *range(1, 12)))
    minute_literals = ", ".join(f"'{minute:02}'" for minute in range(60))
    return (
        f"concat(get(array({hour_literals}), int(pmod({minutes}, 720) DIV 60)), "
        f"get(array({minute_literals}), pmod({minutes}, 60)), "
        f"if(pmod({minutes}, {MINUTES_PER_DAY}) < 720, ':00 AM', ':00 PM'))"
    )


def day_minutes(column: str) -> Column:
    """Leniently parse an HHMM value into minutes after midnight.

    Values below 60, including negatives, are unchanged. From 100 to 2399 the last two digits
    count as minutes even above 59, so 175 becomes 135. Anything else, including 2400, is null.
    """
    return F.expr(day_minutes_sql(f"`{column}`"))


def clock_text(column: str) -> Column:
    """Leniently format HHMM as a 12-hour time, wrapping at midnight: -5 is '11:55:00 PM'."""
    return F.expr(twelve_hour_text_sql(day_minutes_sql(f"`{column}`")))


def clock_hour(column: str) -> Column:
    """Return the hour (0 to 23) of the time formatted by `clock_text`."""
    return F.floor(F.pmod(day_minutes(column), MINUTES_PER_DAY) / 60).cast("int")


def is_time_of_day(column: str) -> Column:
    """Return whether an HHMM value has hours 0 to 23 and minutes 0 to 59; null for null input."""
    return F.expr(f"`{column}` >= 0 AND `{column}` < 2400 AND `{column}` % 100 < 60")


def strict_day_minutes(column: str) -> Column:
    """Return minutes after midnight for a valid HHMM time, otherwise null."""
    return F.when(is_time_of_day(column), F.expr(_hhmm_to_minutes_sql(f"`{column}`")))


def _hhmm_to_minutes_sql(hhmm: str) -> str:
    return f"int({hhmm} DIV 100) * 60 + {hhmm} % 100"
