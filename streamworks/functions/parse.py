"""Parsing of text fields into typed values, NULL on failure.

ANSI mode is on by default, so plain casts raise on bad input; every helper
here uses the ``try_`` family instead. Instants are read as UTC wall-clock
text; callers run with the session time zone pinned to UTC
(:func:`streamworks.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType

#: Timestamp text formats, as Spark datetime patterns.
ISO_MILLIS_Z = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
PLAIN_SECONDS = "yyyy-MM-dd HH:mm:ss"

_WHOLE_NUMBER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def utc_timestamp(text: Column | str, *patterns: str) -> Column:
    """Read ``text`` with the first pattern that fits, as UTC; NULL if none does."""
    if not patterns:
        raise ValueError("at least one pattern is required")
    parsed = [F.try_to_timestamp(_col(text), F.lit(p)) for p in patterns]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(_col(ts))


def try_double(text: Column | str) -> Column:
    """Text as a double; anything but a written number (``10d``, ``NaN``, empty text) gives NULL."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(_NUMBER), trimmed.try_cast(DoubleType()))


def money(text: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Text as an exact decimal amount, surrounding spaces ignored; NULL if not a number."""
    return F.trim(_col(text)).try_cast(DecimalType(precision, scale))


def trimmed_int(text: Column | str) -> Column:
    """A whole number written as optional sign and digits; ``1.0`` or ``abc`` give NULL."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(_WHOLE_NUMBER), trimmed.try_cast(IntegerType()))


def decimal_text(amount: Column | str, scale: int = 2) -> Column:
    """A number rendered with exactly ``scale`` decimals and no grouping; NULL stays NULL.

    (Java formatting would otherwise print a NULL as a cut-off ``null``.)
    """
    value = _col(amount)
    return F.when(value.isNotNull(), F.format_string(f"%.{scale}f", value))
