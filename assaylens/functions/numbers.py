"""Parsing, dividing and rounding doubles. A missing value is always null, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, nullif, rint, signum, when

# Plain decimal or exponent notation. A bare cast would also accept '5d', '0x1p3' and 'NaN'.
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def parse_number(text: Column) -> Column:
    """Parse `text` as a finite double, returning null if it is invalid."""
    value = when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    # Unlike a `when` condition, `nullif` parses the text only once.
    return nullif(nullif(value, lit(math.inf)), lit(-math.inf))


def parse_whole_number(text: Column, integer_type: str) -> Column:
    """Parse `text` as `integer_type`, returning null if invalid, fractional or out of range."""
    value = parse_number(text)
    return when(value == rint(value), value.try_cast(integer_type))


def divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning signed infinity on division by zero and null for 0/0."""
    return nan_to_null(
        when(denominator == 0, numerator * math.inf).otherwise(numerator / denominator)
    )


def round_scaled(value: Column, places: int) -> Column:
    """Round as NumPy does: scale, round half to even, and scale back.

    Spark's `round` and `bround` use the decimal representation and differ on ties. Adding zero
    normalizes -0.0 to 0.0.
    """
    scale = 10.0**places
    return rint(value * scale) / scale + 0.0


def round_binary_to_tenths(value: Column) -> Column:
    """Round the exact binary value to one decimal place, as Python's `round` does.

    Multiplying by ten can introduce a false tie. Multiplying a double by eight or two is exact, so
    those products recover the rounding error, whose sign breaks the tie.
    """
    scaled = value * 10
    rounding_error = (value * 8 - scaled) + value * 2
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    return (
        rint(when(is_tie, scaled + signum(rounding_error) / 2).otherwise(scaled)) / 10
        + 0.0
    )


def round_columns(places: int, *names: str) -> dict[str, Column]:
    """Return a `withColumns` mapping that rounds the named columns."""
    return {name: round_scaled(col(name), places) for name in names}
