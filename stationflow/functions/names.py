"""Place-name comparison that ignores letter case and accents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case- and accent-insensitive Unicode collation, the store's name comparison.
NAME_COLLATION = "UNICODE_CI_AI"


def trimmed(text: Column) -> Column:
    """The text without white space of any kind around it."""
    return F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def folded_name(name: Column, trim: bool = False) -> Column:
    """The name as a key that ignores letter case and accents and nothing else.

    Equality, grouping and joins on the result ignore case and diacritical
    marks (``Hà Nội`` equals ``ha noi``; ``Đ`` equals ``d``).  The collation also
    ignores invisible signs and writes some letters as two, so the number of
    characters without accents counts as well.  ``trim`` strips surrounding
    white space first.
    """
    value = trimmed(name) if trim else name
    letters = F.char_length(F.regexp_replace(value, r"\p{M}", ""))
    return F.when(value.isNotNull(), F.struct(F.collate(value, NAME_COLLATION).alias("name"), letters.alias("letters")))
