"""Column expressions that turn raw text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation. Each parser returns a pair ``(value, bad)``: ``value`` is NULL when the
text is NULL, empty or malformed, and ``bad`` is true only for malformed text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ``\z`` is the very end; ``$`` would let a line break follow.
# Fixed-point text: an optional minus, digits, and optionally a point and digits.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# A calendar date written YYYY-MM-DD.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A date, optionally followed by one space and a 24-hour HH:MM:SS time.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def blank_to_null(c: Column) -> Column:
    """Empty text counts as NULL; text of spaces is kept."""
    return F.when(c != F.lit(""), c)


def parse_decimal(text: Column, precision: int, scale: int) -> tuple[Column, Column]:
    """Parse fixed-point text, rounding half away from zero to ``scale``.

    Text that is malformed, or whose rounded value does not fit
    ``decimal(precision, scale)``, is bad.
    """
    t = blank_to_null(text)
    well_formed = t.rlike(NUMBER_PATTERN)
    value = F.when(well_formed, t.try_cast(T.DecimalType(precision, scale)))
    bad = t.isNotNull() & value.isNull()
    return value, bad


def parse_count(n: Column, precision: int) -> tuple[Column, Column]:
    """An integer head count that must fit ``precision`` digits."""
    limit = 10 ** precision
    fits = F.abs(n.cast("long")) < F.lit(limit)
    value = F.when(fits, n.cast(T.DecimalType(precision, 0)))
    bad = n.isNotNull() & ~fits
    return value, bad


def parse_date(text: Column) -> tuple[Column, Column]:
    """YYYY-MM-DD naming a real calendar day."""
    t = blank_to_null(text)
    value = F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    bad = t.isNotNull() & value.isNull()
    return value, bad


def parse_timestamp(text: Column) -> tuple[Column, Column]:
    """A date with an optional HH:MM:SS time, as a timestamp without time zone.

    A bare date means midnight. The value is assembled from its fields, so the
    session time zone plays no part.
    """
    t = blank_to_null(text)
    shaped = t.rlike(TIMESTAMP_PATTERN)

    def part(pos, length):
        return F.substring(t, pos, length).try_cast("int")

    has_time = F.length(t) > 10
    seconds = F.when(has_time, part(18, 2)).otherwise(0)
    value = F.when(
        shaped & (seconds < 60),
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2),
            F.when(has_time, part(12, 2)).otherwise(0),
            F.when(has_time, part(15, 2)).otherwise(0),
            seconds.cast(T.DecimalType(8, 6)),
        ),
    )
    bad = t.isNotNull() & value.isNull()
    return value, bad


def too_long(text: Column, max_length: int) -> Column:
    """Longer than ``max_length`` characters, white space included, nothing trimmed."""
    return F.coalesce(F.char_length(text) > max_length, F.lit(False))


def contains_kind(capabilities: Column, kind: Column) -> Column:
    """Whether a capability code offers a kind; NULL when the code is NULL."""
    return F.instr(capabilities, kind) > 0


def cents(x: Column) -> Column:
    """Round half up to cents."""
    return F.round(x, 2)
