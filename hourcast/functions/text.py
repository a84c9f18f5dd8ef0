"""Feed text: hour stamps and numeric values.

The demand feed sends hours as UTC text ``YYYY-MM-DDTHH`` and values as text
that is usually an integer but may be blank, ``NaN``, ``n/a``, ``-`` or junk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour stamps of the demand feed: four-digit year, month, day and hour 00-23.
HOUR_STAMP_FORMAT = "yyyy-MM-dd'T'HH"
HOUR_STAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3])\z"

# A plain decimal number: optional minus sign, digits, optional dot and digits.
PLAIN_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_hour_stamp(c: Column | str, strict: bool = True) -> Column:
    """UTC hour text ``YYYY-MM-DDTHH`` to ``TIMESTAMP_NTZ``.

    With ``strict`` (the default) text that is not an hour stamp raises an
    error naming it; otherwise it becomes NULL.
    """
    text = _col(c)
    parsed = F.to_timestamp_ntz(text, F.lit(HOUR_STAMP_FORMAT))
    valid = text.rlike(HOUR_STAMP_PATTERN)
    if strict:
        bad = F.raise_error(F.concat(F.lit("not an hour stamp: "), F.coalesce(text, F.lit("NULL"))))
        return F.when(valid, parsed).otherwise(bad.cast("timestamp_ntz"))
    # a cast reads a stamp several times faster than a format does
    return F.when(valid, F.concat(text, F.lit(":00:00")).try_cast("timestamp_ntz"))


def format_hour_stamp(c: Column | str) -> Column:
    """Timestamp to hour text ``YYYY-MM-DDTHH``."""
    return F.date_format(_col(c), HOUR_STAMP_FORMAT)


def coerce_numeric(c: Column | str) -> Column:
    """Text to DOUBLE when it is a plain decimal number, else NULL.

    ``'12'``, ``'-3'`` and ``'1637.0'`` convert; ``''``, ``' '``, ``'NaN'``,
    ``'n/a'``, ``'-'`` and ``'12d'`` do not. A bare cast would accept ``NaN``
    and, under ANSI mode, fail on the rest.
    """
    text = _col(c)
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double"))
