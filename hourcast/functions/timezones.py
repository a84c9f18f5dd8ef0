"""Converting between UTC and local wall-clock time.

All stored stamps are naive UTC (``TIMESTAMP_NTZ``); conversions never depend
on the session time zone. Zones may be literals or columns.

Local to UTC is ambiguous twice a year: when clocks go back one wall-clock
hour occurs twice, and when they go forward one never occurs. Both are found
by trying the zone's offsets from a day before and a day after each stamp:
clock changes are months apart, so no other offset can apply.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _day():
    return F.expr("INTERVAL 1 DAY")


def _zone(tz: Column | str) -> Column:
    return F.lit(tz) if isinstance(tz, str) else tz


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_to_local(c: Column | str, tz: Column | str) -> Column:
    """Naive UTC stamp to naive local wall-clock time in zone ``tz``."""
    return F.convert_timezone(F.lit("UTC"), _zone(tz), _col(c))


def _offset(utc: Column, tz: Column) -> Column:
    """Zone offset (local minus UTC) at a UTC instant, as an interval."""
    return utc_to_local(utc, tz) - utc


def utc_candidates(local: Column | str, tz: Column | str) -> tuple[Column, Column, Column]:
    """(status, utc_earlier, utc_later) for a local wall-clock stamp.

    status is ``'ok'`` when the wall time occurs once, ``'repeated'`` when it
    occurs twice (clock going back) and ``'skipped'`` when it never occurs
    (clock going forward). ``utc_earlier`` and ``utc_later`` are the UTC
    instants: equal when ``ok``, both NULL when ``skipped``.
    """
    loc = _col(local)
    zone = _zone(tz)
    # Reading the local stamp as if it were UTC gives an instant within a day
    # of the true one; the zone's offset a day either side covers both rules.
    before = loc - _offset(loc - _day(), zone)
    after = loc - _offset(loc + _day(), zone)
    before_ok = utc_to_local(before, zone) == loc
    after_ok = utc_to_local(after, zone) == loc
    earlier = F.when(before_ok & after_ok, F.least(before, after)).when(before_ok, before).when(after_ok, after)
    later = F.when(before_ok & after_ok, F.greatest(before, after)).when(before_ok, before).when(after_ok, after)
    repeated = before_ok & after_ok & (before != after)
    status = F.when(earlier.isNull(), F.lit("skipped")).when(repeated, F.lit("repeated")).otherwise(F.lit("ok"))
    return status, earlier, later


def local_to_utc(local: Column | str, tz: Column | str, on_dst: str = "raise") -> Column:
    """Local wall-clock stamp to naive UTC.

    ``on_dst`` decides repeated and skipped wall times: ``"raise"`` fails the
    query, ``"null"`` gives NULL, ``"earlier"`` and ``"later"`` pick that
    instant of a repeated hour and move a skipped hour forward by the jump.
    """
    status, earlier, later = utc_candidates(local, tz)
    loc = _col(local)
    shifted = F.convert_timezone(_zone(tz), F.lit("UTC"), loc)
    if on_dst == "raise":
        bad = F.raise_error(F.concat(F.lit("ambiguous or skipped local time: "), loc.cast("string")))
        return F.when(status == "ok", earlier).otherwise(bad.cast("timestamp_ntz"))
    if on_dst == "null":
        return F.when(status == "ok", earlier)
    if on_dst == "earlier":
        return F.when(status == "skipped", shifted).otherwise(earlier)
    if on_dst == "later":
        return F.when(status == "skipped", shifted).otherwise(later)
    raise ValueError(f"on_dst must be raise, null, earlier or later, not {on_dst!r}")
