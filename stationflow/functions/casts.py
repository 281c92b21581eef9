"""Lenient text-to-number casts and the record-time parser.

Measurements arrive as JSON text.  The store keeps whole numbers for some
fields and 32-bit floats for others; these helpers give NULL instead of
failing on text that is not a number, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed around numbers: ASCII control characters, space and DEL.
_BLANK = r"[\x00-\x20\x7f]"

# A sign, digits and an optional fraction, with at least one digit somewhere.
_INTEGER_TEXT = (
    rf"^{_BLANK}*(?<sign>[+-]?)(?=\.?[0-9])(?<digits>[0-9]*)(?:\.[0-9]*)?{_BLANK}*\z"
)

# Plain decimal text: no exponent, no hexadecimal, no NaN or Infinity.
_DECIMAL_TEXT = rf"^{_BLANK}*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+){_BLANK}*\z"

# yyyy-MM-dd HH:mm:ss, zero-padded, nothing before or after.
_RECORD_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def lenient_integer(text: Column, type_name: str) -> Column:
    """Whole part of numeric text, truncated toward zero; NULL on junk or overflow.

    ``' 28 '`` gives 28, ``'28.7'`` 28, ``'-0.9'`` 0, ``'.5'`` 0; ``'1e2'``,
    ``'0x10'``, ``''`` and values outside the type give NULL.  Text that does
    not match the pattern is left as it is and fails the cast.
    """
    whole = F.regexp_replace(text, _INTEGER_TEXT, "${sign}0${digits}")
    return whole.try_cast(type_name)


def decimal_number(text: Column, type_name: str = "float") -> Column:
    """Decimal text with surrounding blanks as a float; anything else is NULL."""
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(type_name))


def parse_record_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a TIMESTAMP_NTZ wall clock, NULL otherwise.

    The shape check rejects ISO ``T`` separators, unpadded fields, fractions
    and surrounding blanks; the cast then rejects impossible dates and times.
    Both steps ignore the session time zone.
    """
    return F.when(text.rlike(_RECORD_TIME_TEXT), text.try_cast("timestamp_ntz"))
