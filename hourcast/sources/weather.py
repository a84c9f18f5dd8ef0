"""Weather inputs: forecast-service payloads and archive grids.

A payload holds parallel arrays for one weather point and pull: local
wall-clock stamps and four measures. An archive grid row holds one chunk of a
point's history as a start, an end (exclusive), a step in seconds and one array
per measure. Both are unpacked on the executors with array functions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.timezones import utc_candidates, utc_to_local
from hourcast.functions.weather import nan_to_null

MEASURES = ["temperature_2m", "precipitation", "rain", "snowfall"]



def _epoch():
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_seconds_to_ntz(c) -> F.Column:
    """Epoch seconds to a naive UTC stamp, independent of the session zone."""
    return F.timestamp_add("SECOND", c, _epoch())


def _lengths(prefix: str = "hourly.") -> list[F.Column]:
    return [F.size(F.col(prefix + name)) for name in ["time", *MEASURES]]


def payload_lengths_equal(prefix: str = "hourly.") -> F.Column:
    first, *rest = _lengths(prefix)
    cond = first.isNotNull()
    for other in rest:
        cond = cond & (other == first)
    return F.coalesce(cond, F.lit(False))


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """Landed payloads with repeats removed; repeats of a pull are identical copies."""
    return payloads.dropDuplicates(["pull_id"])


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads whose five arrays differ in length or are missing, with each length."""
    lengths = _lengths()
    return (
        distinct_payloads(payloads)
        .where(~payload_lengths_equal())
        .select(
            "pull_id",
            "point_id",
            *[length.alias(f"n_{name}") for length, name in zip(lengths, ["time", *MEASURES])],
        )
    )


def parse_parallel_arrays(payloads: DataFrame, keep: tuple[str, ...] = ("pull_id",)) -> DataFrame:
    """One row per position of each payload whose arrays have equal length.

    Element i of ``time`` pairs with element i of every measure; ``pos`` is
    0-based and ``local_time`` is the stamp as sent. NULL elements stay NULL.
    """
    good = distinct_payloads(payloads).where(payload_lengths_equal())
    zipped = F.arrays_zip(*[F.col(f"hourly.{name}").alias(name) for name in ["time", *MEASURES]])
    return good.select(*[F.col(c) for c in keep], F.posexplode(zipped).alias("pos", "z")).select(
        *[F.col(c) for c in keep],
        F.col("pos").cast("int").alias("pos"),
        F.col("z.time").alias("local_time"),
        *[F.col(f"z.{m}").alias(m) for m in MEASURES],
    )


def expand_time_grid(grids: DataFrame) -> DataFrame:
    """Hourly rows of each archive chunk on ``[start_s, end_s)`` at its step.

    Row i has UTC period ``start_s + i*step_s`` and element i of each measure;
    NaN becomes NULL. The chunk's ``timezone`` does not move stamps. Repeated
    chunks (equal point and start) are copies and expand once.
    """
    chunks = grids.dropDuplicates(["point_id", "start_s"])
    exploded = chunks.select("point_id", "start_s", "step_s", *MEASURES, F.explode(chunk_places()).alias("i"))
    return exploded.select("point_id", "start_s", chunk_period("i").alias("period"), *chunk_values("i"))


def chunk_places() -> F.Column:
    """The places of an archive chunk's hours, from 0; NULL if it has none."""
    n = ((F.col("end_s") - F.col("start_s")) / F.col("step_s")).cast("int")
    return F.when(n > 0, F.sequence(F.lit(0), n - 1))


def chunk_period(place: str) -> F.Column:
    """UTC period at a place of an archive chunk."""
    return epoch_seconds_to_ntz(F.col("start_s") + F.col(place) * F.col("step_s"))


def chunk_values(place: str) -> list[F.Column]:
    """The measures at a place of an archive chunk, NaN as NULL."""
    return [nan_to_null(F.try_element_at(F.col(m), F.col(place) + 1)).alias(m) for m in MEASURES]


LOCAL_STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm"


def local_stamp_conversions(stamps: DataFrame, tz_col: str = "timezone", local_col: str = "local_time") -> DataFrame:
    """Distinct (zone, local stamp) pairs with status and both UTC candidates.

    Zone conversions cost a rule lookup per row, so they run once per
    distinct pair; the pairs are bounded by zones x hours of the span, not by
    the number of payloads that repeat them.
    """
    pairs = stamps.select(tz_col, local_col).distinct()
    local = F.to_timestamp_ntz(F.col(local_col), F.lit(LOCAL_STAMP_FORMAT))
    status, earlier, later = utc_candidates(local, F.col(tz_col))
    forward = F.convert_timezone(F.col(tz_col), F.lit("UTC"), local)
    return pairs.select(
        tz_col,
        local_col,
        status.alias("status"),
        F.when(status == "skipped", forward).otherwise(earlier).alias("__first"),
        F.when(status == "skipped", forward).otherwise(later).alias("__second"),
    )


def payload_hours(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Hours of each valid payload with local stamps converted to UTC.

    A wall-clock stamp that occurs twice in one payload (clocks going back)
    is the earlier UTC instant at its first position and the later one at
    its second. A stamp the zone skips moves forward by the jump. Returns
    pull_id, point_id, pulled_at, pos, local_time, period (UTC), the measures and
    the payload columns named in ``keep``.
    """
    good = distinct_payloads(payloads).where(payload_lengths_equal())
    repeat_flags = F.transform(
        F.col("hourly.time"), lambda x, i: (F.array_position(F.col("hourly.time"), x) - 1) < i
    )
    zipped = F.arrays_zip(
        *[F.col(f"hourly.{name}").alias(name) for name in ["time", *MEASURES]],
        repeat_flags.alias("repeat"),
    )
    own = list(dict.fromkeys(["pull_id", "point_id", "pulled_at", "timezone", *keep]))
    rows = good.select(*own, F.posexplode(zipped).alias("pos", "z")).select(
        *own,
        F.col("pos").cast("int").alias("pos"),
        F.col("z.time").alias("local_time"),
        F.col("z.repeat").alias("repeat"),
        *[nan_to_null(F.col(f"z.{m}")).alias(m) for m in MEASURES],
    )
    conversions = local_stamp_conversions(rows)
    joined = rows.join(conversions, ["timezone", "local_time"], "left")
    utc = F.when(F.col("repeat"), F.col("__second")).otherwise(F.col("__first"))
    return joined.select(
        "pull_id", "point_id", "pulled_at", "pos", "local_time", utc.alias("period"), *MEASURES, *keep
    )


def drop_future(hours: DataFrame, period_col: str = "period", as_of_col: str = "pulled_at") -> DataFrame:
    """Keep hours at or before the pull time (not truncated); later hours are forecasts."""
    return hours.where(F.col(period_col) <= F.col(as_of_col))


def whole_local_days(payloads: DataFrame, as_of: dt.datetime, past_days: int = 2) -> DataFrame:
    """Payload hours of the local day of ``as_of`` (naive UTC) and of the ``past_days`` before it.

    Days run from midnight to midnight in each payload's zone, so hours of today that are
    still to come stay. Adds ``local_day`` to the columns of ``payload_hours``.
    """
    hours = payload_hours(payloads, keep=("timezone",))
    today = utc_to_local(F.lit(as_of).cast("timestamp_ntz"), F.col("timezone")).cast("date")
    day = F.to_timestamp_ntz("local_time", F.lit(LOCAL_STAMP_FORMAT)).cast("date")
    return hours.where(day.between(F.date_sub(today, past_days), today)).withColumn("local_day", day)
