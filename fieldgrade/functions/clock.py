"""Helpers for interview timestamps and run dates, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    convert_timezone,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_add,
    try_to_timestamp,
    unix_seconds,
    when,
)

# Time zone used to derive the run date.
REPORTING_ZONE = "Asia/Ho_Chi_Minh"

_SECONDS_PER_DAY = 86_400
_TIMESTAMP_PATTERN = r"(?i)\A[a-z]{3} \d\d?, (?!0000)\d{4} \d\d?:\d\d:\d\d [ap]m\z"
_TIMESTAMP_FORMAT_WITH_ZONE = "MMM d, yyyy h:mm:ss a X"


def parse_epoch_seconds(text: Column) -> Column:
    """UTC text like "Mar 5, 2022 1:02:03 PM" as seconds since 1970; null if it is no such time."""
    text_with_zone = when(text.rlike(_TIMESTAMP_PATTERN), concat(text, lit(" Z")))
    return unix_seconds(
        try_to_timestamp(text_with_zone, lit(_TIMESTAMP_FORMAT_WITH_ZONE))
    )


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("SECOND", seconds, timestamp_literal(datetime(1970, 1, 1)))


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / _SECONDS_PER_DAY).cast("int"))


def interview_date(text: Column) -> Column:
    """Reformat a timestamp string as dd/MM/yyyy; null if it cannot be parsed."""
    return date_format(epoch_to_date(parse_epoch_seconds(text)), "dd/MM/yyyy")


def seconds_to_clock(seconds: Column) -> Column:
    """Format a duration as HH:MM:SS, floored to the second and wrapped at 24 hours."""
    second_of_day = pmod(floor(seconds), lit(_SECONDS_PER_DAY))
    parts = (
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    padded = [lpad(part.cast("string"), 2, "0") for part in parts]
    return when(seconds.isNotNull(), concat_ws(":", *padded))


def years_before(reference_date: date, years: Column) -> Column:
    """Return the year of ``reference_date`` minus ``years``."""
    return reference_date.year - years.cast("bigint")


def local_date(utc_timestamp: Column, zone: str = REPORTING_ZONE) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to the local date in ``zone``."""
    return convert_timezone(lit("UTC"), lit(zone), utc_timestamp).cast("date")


def now() -> datetime:
    return datetime.now(timezone.utc)


def run_date(instant: datetime, zone: str = REPORTING_ZONE) -> date:
    """Return the run date for ``instant`` in ``zone``. Naive datetimes are treated as UTC."""
    return _to_utc(instant).astimezone(ZoneInfo(zone)).date()


def timestamp_literal(instant: datetime) -> Column:
    """Return ``instant`` as a ``timestamp_ntz`` literal in UTC."""
    return lit(_to_utc(instant).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def _to_utc(instant: datetime) -> datetime:
    if instant.tzinfo is None:
        return instant.replace(tzinfo=timezone.utc)
    return instant.astimezone(timezone.utc)
