"""Date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    trunc,
    unix_micros,
    when,
    year,
)

MICROS_PER_DAY = 86_400_000_000

_DAY_FIRST_PATTERN = r"\A([0-9]{2})/([0-9]{2})/((?!0000)[0-9]{4})\z"


def micros_to_days(micros: Column) -> Column:
    """Convert microseconds to whole 24-hour days, rounding down."""
    micros_per_day = lit(MICROS_PER_DAY)
    return call_function("div", micros - pmod(micros, micros_per_day), micros_per_day)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(micros_to_days(unix_micros(timestamp)).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return year(utc_date(timestamp))


def parse_day_first(text: Column) -> Column:
    """Parse a DD/MM/YYYY string as a date, returning null for any other input."""
    iso_date = regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1")
    return when(text.rlike(_DAY_FIRST_PATTERN), iso_date.try_cast("date"))
