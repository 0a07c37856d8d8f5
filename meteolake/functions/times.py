"""Time expressions: epoch and ISO-8601 conversion, UTC calendar parts, Bronze paths.

Every expression here is a built-in Spark column expression, so it runs inside
whole-stage codegen. Calendar parts are taken from the UTC wall clock explicitly, so the
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake.functions.common import col_of

# ISO-8601 instants accepted in Bronze: date, 'T' or one space, time, optional fraction,
# then 'Z', '+HH:MM', '-HH:MM' or nothing (meaning UTC).
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"

# Day-first request dates: day and month of one or two digits, a four-digit year.
DAY_FIRST_DATE_PATTERN = r"^\d{1,2}-\d{1,2}-\d{4}\z"
DAY_FIRST_DATE_FORMAT = "d-M-yyyy"

# Text forms written into Bronze.
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
ISO_UTC_SUFFIX = "+00:00"
BRONZE_HOUR_DIR_FORMAT = "yyyy/MM/dd/HH"
BRONZE_FILE_STAMP_FORMAT = "yyyyMMdd_HHmmss"

SECONDS_PER_HOUR = 3600
# Epoch seconds of the years 1 to 9999, the range of calendar times.
FIRST_SECOND = -62135596800
LAST_SECOND = 253402300799
SECONDS_PER_DAY = 86400


def floor_div(numerator, denominator: int) -> Column:
    """Integer division rounding towards minus infinity (``div`` truncates towards zero)."""
    n = col_of(numerator).cast("bigint")
    return ((n - F.pmod(n, F.lit(denominator))) / F.lit(denominator)).cast("bigint")


def ceil_div(numerator, denominator: int) -> Column:
    """Integer division rounding towards plus infinity."""
    return -floor_div(-col_of(numerator).cast("bigint"), denominator)


def utc_wall_clock(ts) -> Column:
    """The UTC wall-clock reading of an instant, as a zone-free timestamp."""
    return F.convert_timezone(None, F.lit("UTC"), col_of(ts).cast("timestamp_ntz"))


def iso_to_timestamp(text) -> Column:
    """Parse ISO-8601 text into an instant, applying its offset; anything else gives null.

    Text without a zone designator denotes UTC. Impossible dates and times give null.
    """
    t = col_of(text)
    zoned = F.when(t.rlike(_ZONE_SUFFIX_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(zoned))


def epoch_to_timestamp(seconds) -> Column:
    """Epoch seconds (negative values lie before 1970) to an instant.

    Seconds outside the years 1 to 9999 give null.
    """
    s = col_of(seconds).cast("bigint")
    return F.when(s.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(s))


def timestamp_to_iso(ts) -> Column:
    """An instant as ISO-8601 UTC text with an explicit ``+00:00`` offset, no fraction."""
    return F.concat(F.date_format(utc_wall_clock(ts), ISO_UTC_FORMAT), F.lit(ISO_UTC_SUFFIX))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(floor_div(F.unix_seconds(col_of(ts)), SECONDS_PER_DAY))


def utc_hour_of_day(ts) -> Column:
    """The UTC hour (0 to 23) of an instant."""
    secs = F.unix_seconds(col_of(ts))
    return (F.pmod(secs, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def hour_number(ts) -> Column:
    """Whole hours since the epoch, rounding down."""
    return floor_div(F.unix_seconds(col_of(ts)), SECONDS_PER_HOUR)


def hour_from_number(k) -> Column:
    """The instant that starts hour number ``k`` since the epoch."""
    return F.timestamp_seconds(col_of(k) * F.lit(SECONDS_PER_HOUR))


def partition_columns(ts) -> dict[str, Column]:
    """Zero-padded UTC ``year``, ``month``, ``day`` and ``hour`` strings; null for null."""
    wall = utc_wall_clock(ts)
    return {
        "year": F.date_format(wall, "yyyy"),
        "month": F.date_format(wall, "MM"),
        "day": F.date_format(wall, "dd"),
        "hour": F.date_format(wall, "HH"),
    }


def bronze_partition_path(ts) -> Column:
    """``YYYY/MM/DD/HH/weather_data_YYYYMMDD_HHMMSS.json`` for an instant, seconds truncated."""
    wall = F.date_trunc("second", utc_wall_clock(ts))
    return F.concat(
        F.date_format(wall, BRONZE_HOUR_DIR_FORMAT),
        F.lit("/weather_data_"),
        F.date_format(wall, BRONZE_FILE_STAMP_FORMAT),
        F.lit(".json"),
    )


def hour_of_bronze_path(path) -> Column:
    """The UTC hour encoded in the first four folders of a Bronze file path."""
    p = col_of(path)
    pattern = r"^(\d{4})/(\d{2})/(\d{2})/(\d{2})/"
    parts = [F.regexp_extract(p, pattern, i).cast("int") for i in range(1, 5)]
    return F.when(
        p.rlike(pattern),
        F.try_make_timestamp(parts[0], parts[1], parts[2], parts[3], F.lit(0), F.lit(0),
                             F.lit("UTC")),
    )


def parse_day_first_date(text) -> Column:
    """A ``d-M-yyyy`` date (one or two digit day and month, four-digit year) or null."""
    t = col_of(text)
    return F.when(t.rlike(DAY_FIRST_DATE_PATTERN), F.try_to_date(t, DAY_FIRST_DATE_FORMAT))


def date_start_utc(d) -> Column:
    """The instant at 00:00:00 UTC of a date."""
    return F.timestamp_seconds(F.unix_date(col_of(d)).cast("bigint") * SECONDS_PER_DAY)


def date_end_utc(d) -> Column:
    """The instant at 23:59:59 UTC of a date."""
    return F.timestamp_seconds(
        F.unix_date(col_of(d)).cast("bigint") * SECONDS_PER_DAY + (SECONDS_PER_DAY - 1))
