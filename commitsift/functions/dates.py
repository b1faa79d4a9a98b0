"""UTC date arithmetic and formatting, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    replace,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

# A commit dated before this day was made on a machine whose clock was not set.
EARLIEST_PLAUSIBLE_DAY = date(1980, 1, 1)

# Formats for run dates and run times in output names.
RUN_DATE_FORMAT = "%m%d%Y"
RUN_TIME_FORMAT = "%Y%m%d%H%M%S"

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_RUN_DATE_PATTERN = r"\A(\d\d)(\d\d)((?!0000)\d{4})\z"


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return the start of ``day`` in UTC, as a constant that allows predicate pushdown."""
    return timestamp_seconds(lit((day - date(1970, 1, 1)).days * SECONDS_PER_DAY))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(1_000_000))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """A timestamp written like ``2020-01-31T08:00:00Z``, cut to whole seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_string = timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
    return concat(replace(utc_string, lit(" "), lit("T")), lit("Z"))


def parse_iso_timestamp(text: Column) -> Column:
    """Read a time written exactly like ``2020-01-31T08:00:00Z``; anything else is null."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def run_stamp(day: Column | str) -> Column:
    """Format a date as ``MMddyyyy``."""
    return date_format(day, "MMddyyyy")


def parse_run_date(text: Column) -> Column:
    """Parse a valid ``MMddyyyy`` date; otherwise return null."""
    return when(
        text.rlike(_RUN_DATE_PATTERN),
        regexp_replace(text, _RUN_DATE_PATTERN, "$3-$1-$2").try_cast("date"),
    )
