"""Number parsing and rounding on raw logger text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number in plain or exponent notation, with optional
# surrounding white space; anything else in a field (NA, NAN, INF, ERR, '*',
# '1.2.3', hex, type suffixes) is not a reading.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


# Any character that no number has. Where a whole line has none besides its commas, a plain cast follows the pattern above.
OTHER_CHARACTER = r"[^0-9+\-.,eE \t\n\x0B\f\r]"


def only_numbers(line: Column) -> Column:
    """True for comma-separated text whose fields can be read without being matched against the pattern one by one."""
    return ~line.rlike(OTHER_CHARACTER)


def parse_number(field: Column, plain: Column | None = None) -> Column:
    """Text field to DOUBLE; null unless the text is a number in plain or exponent notation.

    The pattern decides what counts as a number (a plain cast would also accept
    forms such as ``1d`` or ``Infinity``); the cast trims the surrounding white
    space. Where ``plain`` (:func:`only_numbers` of the field's line) is true the
    cast alone decides the same. An exponent that overflows still parses to
    infinity: apply :func:`finite_or_null` to the result.
    """
    matches = field.rlike(NUMBER_PATTERN)
    return F.when(matches if plain is None else plain | matches, field).try_cast("double")


def finite_or_null(x: Column) -> Column:
    """Null for infinite (or NaN) doubles, the value otherwise."""
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def is_whole(x: Column) -> Column:
    """True when a non-null DOUBLE has no fractional part (sentinels included)."""
    return x.isNotNull() & ((x % F.lit(1.0)) == F.lit(0.0))


def round_half_away(x: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, ties away from zero, after a first rounding to 9 decimals.

    Going through DECIMAL(38, 9) makes ties that are ties in decimal notation
    round the same way on every engine, instead of depending on the binary
    expansion of the double.
    """
    return F.round(x.cast("decimal(38,9)"), digits).cast("double")


def middle_value(values: Column) -> Column:
    """The median of an array of numbers without nulls: the middle one, or the mean of the two middle ones."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2
